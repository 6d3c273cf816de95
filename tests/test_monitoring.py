"""Monitoring reports on a few invented rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from codshield.functions.ordered import keyed_percentiles
from codshield.operators import monitoring
from codshield.plans import jobs

EVENTS = ("event_id long, event_type string, event_time timestamp_ntz, received_at timestamp_ntz, order_session_id string, "
          "props struct<order_id: string, outcome: string, rto_reason_code: string, model_version: string>")


def test_keyed_percentiles_equal_numpy(spark):
    r = np.random.default_rng(1)
    values = {"a": r.normal(size=300).round(2), "b": np.array([4.0]), "c": np.array([1.0, 1.0, 2.0, -7.5])}
    df = spark.createDataFrame([(k, float(v)) for k, vs in values.items() for v in vs] + [("a", None)], "k string, v double")
    got = {x.k: (x.mid, x.high) for x in keyed_percentiles(df, "k", "v", {"mid": 0.5, "high": 0.95}, width=0.3).collect()}
    assert got.keys() == values.keys()
    for k, vs in values.items():
        assert got[k] == pytest.approx(np.quantile(vs, [0.5, 0.95]))


def test_rising_cohort(spark):
    def week(day, n, k, tier="Tier 1"):
        return [("CoD", tier, "Toys", "Morning", dt.datetime(2024, 1, day, 9), i < k) for i in range(n)]
    rows = week(3, 40, 4) + week(17, 40, 20) + week(3, 5, 5, "Tier 2") + [("CoD", "Tier 1", "Toys", "Morning", dt.datetime(2024, 1, 17), None)]
    df = spark.createDataFrame(rows, "payment_method string, city_tier string, item_category string, time_of_day string, "
                                     "order_date timestamp_ntz, rto_status boolean")
    first, second, other = monitoring.cohort_rate_trend_flags(df).orderBy("city_tier", "week").collect()
    assert (first.week, first.trailing_orders, first.trailing_rate, first.z, first.rising) == (dt.date(2024, 1, 1), 0, None, None, False)
    assert (second.week, second.orders, second.rtos, second.trailing_orders, second.trailing_rtos) == (dt.date(2024, 1, 15), 40, 20, 40, 4)
    assert second.z == pytest.approx(0.4 / (0.3 * 0.7 * 0.05) ** 0.5) and second.rising
    assert (other.rto_rate, other.z) == (1.0, None)


def test_outcome_lag_uses_first_received_copies(spark):
    day = lambda d, h=0: dt.datetime(2024, 3, d, h)
    done = lambda i, o, t: (i, "checkout_completed", t, t, o, (o, None, None, None))
    out = lambda i, o, t, seen: (i, "order_delivery_outcome", t, seen, o, (o, "RTO", "address_issue", None))
    rows = [done(1, "A", day(1)), out(2, "A", day(3), day(4)), out(2, "A", day(3), day(9)), done(3, "B", day(1)), out(4, "B", day(5), day(5, 12)),
            done(5, "C", day(1)), out(6, "D", day(2), day(2))]
    orders = spark.createDataFrame([("A", "Tier 1"), ("B", "Tier 1")], "order_id string, city_tier string")
    found = monitoring.order_outcome_lag(orders, spark.createDataFrame(rows, EVENTS)).collect()
    assert [tuple(r)[:5] for r in found] == [("RTO", "address_issue", "Tier 1", 2, 3.0)]
    assert (found[0].max_days, found[0].max_known_days) == (4.0, 4.5) and found[0].p99_known_days == pytest.approx(3 + 0.99 * 1.5)


def test_margin_counts_an_order_with_two_sessions_once(spark):
    day = dt.datetime(2024, 5, 7, 9)
    orders = spark.createDataFrame([("A", day, "CoD", 1000, False), ("B", day, "CoD", 500, True), ("C", day, "CoD", 900, None)],
                                   "order_id string, order_date timestamp_ntz, payment_method string, order_value_inr long, rto_status boolean")
    sessions = spark.createDataFrame([("A", 20, 0), ("A", 50, None), ("B", 20, 20), (None, 99, 0)],
                                     "order_id string, fee_charged_inr long, refund_amount_inr long")
    (row,) = monitoring.contribution_margin(orders, sessions).collect()
    assert (row.month, row.orders, row.rtos, row.order_value_inr, row.net_fees_inr) == (dt.date(2024, 5, 1), 2, 1, 1500, 70)
    assert row.rto_loss_inr == pytest.approx(120) and row.contribution_inr == pytest.approx(270 - 90 - 120 + 70)
    assert row.contribution_pct == pytest.approx(100 * 130 / 1500)


def test_live_model_ranking(spark):
    day = dt.datetime(2024, 8, 2)
    rows = [("s1", 80.0, "RTO", None), ("s2", 40.0, "RTO", "No_Friction"), ("s3", 40.0, "Delivered", None), ("s4", 10.0, "Delivered", None),
            ("s5", 90.0, "Delivered", "Fee_20_COD"), ("s6", None, "RTO", None)]
    sessions = spark.createDataFrame([(*r, day) for r in rows],
                                     "order_session_id string, risk_score double, outcome string, intervention_type string, started_at timestamp_ntz")
    events = spark.createDataFrame([(i, "rto_risk_scored", day, day, f"s{i}", (None, None, None, "v1")) for i in range(1, 5)], EVENTS)
    (row,) = monitoring.live_model_performance(sessions, events).collect()
    assert (row.model_version, row.orders, row.rtos, row.roc_auc) == ("v1", 4, 2, 3.5 / 4)
    assert row.brier == pytest.approx((0.04 + 0.36 + 0.16 + 0.01) / 4) and row.mean_predicted == pytest.approx(0.425)


def test_reports_cover_all_labelled_orders(spark, sf001):
    labelled = jobs.upsert_order_outcomes(spark, sf001).filter("rto_status IS NOT NULL").count()
    assert jobs.contribution_margin_report(spark, sf001).agg(F.sum("orders")).first()[0] == labelled
    clean = jobs.ingest_orders(spark, sf001).filter("rto_status IS NOT NULL").count()
    assert jobs.cohort_rate_trend_flags(spark, sf001).agg(F.sum("orders")).first()[0] == clean
    areas = jobs.area_courier_quality(spark, sf001).agg(F.sum("rtos").alias("r"), F.sum("expected_rtos").alias("e")).first()
    assert areas.r > 0 and areas.e == pytest.approx(areas.r)


def test_effects_are_weighted_to_the_bands_of_treated_sessions(spark):
    def many(arm, band, action, completed, abandoned):
        return [(f"{arm}{band}{i}", arm, band, action, "completed" if i < completed else "abandoned", None) for i in range(completed + abandoned)]
    rows = many("Control", "High", None, 8, 2) + many("Control", "Very High", None, 5, 5) + many("Variant", "High", "Fee_20_COD", 3, 3) \
        + many("Variant", "Very High", "Fee_20_COD", 1, 1)
    sessions = spark.createDataFrame(rows, "user_hash string, experiment_variant string, risk_band string, intervention_type string, status string, outcome string")
    catalogue = spark.createDataFrame([("Fee_20_COD", 0.1, 0.2), ("Fee_50_COD", 0.2, 0.3)], "action string, conversion_drop double, rto_reduction double")
    fee, other = monitoring.intervention_effects(sessions, catalogue).orderBy("action").collect()
    assert fee.ended_sessions == 8 and fee.measured_conversion_drop == pytest.approx(1 - 0.5 / 0.725)
    spread = 0.25 / 8 + 0.75**2 * 0.16 / 10 + 0.25**2 * 0.25 / 10
    assert fee.conversion_margin == pytest.approx(1.959964 * spread**0.5 / 0.725)
    assert (fee.outcomes, fee.measured_rto_reduction, other.ended_sessions, other.measured_conversion_drop) == (0, None, 0, None)


def test_funnel_adds_up(spark, sf001):
    rows = jobs.checkout_funnel_report(spark, sf001).collect()
    sessions = jobs.build_checkout_sessions(spark, sf001)
    at = lambda stage: sum(r.sessions for r in rows if r.stage == stage)
    assert (at("started"), at("completed")) == (sessions.count(), sessions.filter("status = 'completed'").count())
    assert at("abandoned") == sessions.filter("status = 'abandoned'").count()
    assert all(r.median_time_on_step_ms is not None for r in rows if r.stage == "abandoned")
