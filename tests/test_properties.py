"""Laws the jobs must keep, checked on the test tables and on small rows built here."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from codshield.functions.ordered import keyed_running_totals
from codshield.operators import modeling, reports
from codshield.plans import jobs
from codshield.sources.sinks import write_csv, write_table
from codshield.sources.tables import read_orders_csv


def test_split_sizes_and_partition_independence(spark, sf01):
    frame = jobs.model_feature_frame(spark, sf01)
    a = modeling.stratified_split(frame)
    b = modeling.stratified_split(frame.repartition(5, "order_id"))
    assert {(r.order_id, r.split) for r in a.collect()} == {(r.order_id, r.split) for r in b.collect()}
    sizes = {r.label: r.n for r in frame.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {(r.label, r.split): r.n for r in a.groupBy("label", "split").agg(F.count(F.lit(1)).alias("n")).collect()}
    for label, m in sizes.items():
        hold = (15 * m + 50) // 100
        assert got[(label, "test")] == hold and got[(label, "validation")] == hold
        assert got[(label, "train")] == m - 2 * hold
    assert a.count() == frame.count() == a.select("order_id").distinct().count()


def test_keyed_running_totals_equal_plain_window(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        user = "hot" if i % 3 else f"u{i % 17}"
        day = dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.randrange(40), seconds=rng.randrange(3) * 3600)
        rows.append((f"o{i:04d}", user, day, rng.randrange(2), rng.randrange(1000)))
    df = spark.createDataFrame(rows, "order_id string, user_id string, order_date timestamp_ntz, r int, v int")
    got = keyed_running_totals(df, "user_id", ["order_date", "order_id"], ["r", "v"], F.to_date("order_date"))
    w = Window.partitionBy("user_id").orderBy("order_date", "order_id")
    want = df.select("order_id", F.row_number().over(w).alias("pos"),
                     F.sum("r").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("r_cum"),
                     F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("v_cum"))
    g = {r.order_id: (r._pos, r.r_cum, r.v_cum) for r in got.collect()}
    h = {r.order_id: (r.pos, r.r_cum, r.v_cum) for r in want.collect()}
    assert g == h


def test_policy_laws(spark, sf01):
    frame = jobs.policy_frame(spark, sf01)
    bad = frame.filter(F.col("profit_dynamic").isNotNull()
                       & (F.col("profit_dynamic") < F.col("profit_no_intervention") - 1e-9)).count()
    assert bad == 0
    from codshield.operators import policy

    audit = policy.guardrail_audit(frame, jobs.catalogue(spark, sf01)).first()
    assert audit.dynamic_harsh_high_ltv_orders == 0
    mix = policy.intervention_mix(frame).collect()
    assert sum(r.orders for r in mix) == frame.count()
    comp = {r.policy: r for r in policy.policy_comparison(frame).collect()}
    assert comp["Dynamic Intervention Engine"].total_expected_profit_inr >= comp["No Intervention"].total_expected_profit_inr
    assert all(r.lift_vs_none_inr >= -1e-6 for r in policy.cutoff_profit_sweep(frame).collect())
    decisions = jobs.checkout_policy(spark, sf01)
    assert decisions.filter(F.col("action") == "COD_Restriction").count() == 0
    assert decisions.count() == frame.count()


def test_loss_grains_add_up(spark, sf01):
    rows = jobs.report_loss_by_grain(spark, sf01).collect()
    overall = [r for r in rows if r.grain == "Overall"][0]
    for grain in ("By Payment Method", "By City Tier"):
        part = [r for r in rows if r.grain == grain]
        assert sum(r.total_orders for r in part) == overall.total_orders
        assert sum(r.total_rtos for r in part) == overall.total_rtos


def test_calendar_rate_equals_row_rate_without_gaps(spark):
    rows = []
    for d in range(20):
        for i in range(3 + d % 4):
            rows.append((f"o{d}-{i}", "CoD", "Tier 2", "Toys", "Morning", 500, (i + d) % 3 == 0,
                         dt.datetime(2024, 2, 1, 10) + dt.timedelta(days=d)))
    schema = ("order_id string, payment_method string, city_tier string, item_category string, time_of_day string, "
              "order_value_inr long, rto_status boolean, order_date timestamp_ntz")
    totals = reports.cohort_totals(spark.createDataFrame(rows, schema))
    a = {r.order_day: (r.rolling_7d_orders, r.rolling_7d_rto_rate_pct, r.rolling_rate_change_vs_prior_day_pp)
         for r in reports.rolling_rto_trend(totals).collect()}
    b = {r.order_day: (r.rolling_7d_orders, r.rolling_7d_rto_rate_pct, r.change_pp)
         for r in reports.rolling_calendar_rate(totals).collect()}
    assert a == b


def test_profile_intervals_and_as_of_join(spark, sf01, odd):
    for base in (sf01, odd):
        hist = jobs.shopper_profile_history(spark, base)
        assert hist.groupBy("user_id").agg(F.sum(F.col("is_current").cast("int")).alias("c")).filter("c != 1").count() == 0
        joined = jobs.orders_with_profile(spark, base)
        assert joined.count() == jobs.ingest_orders(spark, base).count() == joined.select("order_id").distinct().count()


def test_experiment_laws(spark, sf01):
    audit = jobs.arm_consistency_audit(spark, sf01)
    assert audit.filter(F.col("sessions") != F.col("control_sessions") + F.col("variant_sessions")).count() == 0
    assign = jobs.experiment_assignment(spark, sf01).filter(F.col("phase") == "full")
    assert assign.groupBy("user_hash").agg(F.count_distinct("arm").alias("n")).filter("n > 1").count() == 0
    weights = jobs.class_weights(spark, sf01).collect()
    assert sum(r.weight * r.rows for r in weights) == pytest.approx(sum(r.rows for r in weights))


def test_sinks_round_trip(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    write_csv(raw, f"{scratch}/orders_csv", ["order_date", "order_id"])
    back = read_orders_csv(spark, f"{scratch}/orders_csv")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, raw.collect()), key=str)
    clean = jobs.ingest_orders(spark, sf001).withColumn("order_day", F.to_date("order_date"))
    write_table(clean, f"{scratch}/clean", ["order_day"])
    write_table(clean, f"{scratch}/clean", ["order_day"])
    again = spark.read.parquet(f"{scratch}/clean").select(*clean.columns)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, clean.collect()), key=str)


KEYS = {
    "ingest_orders": ["order_id"], "normalize_order_amounts": ["order_id"], "time_of_day_bucket": ["order_id"],
    "report_rolling_rto_trend": ["city_tier", "order_day"], "rolling_calendar_rate": ["city_tier", "order_day"],
    "report_loss_by_grain": ["grain", "grain_value"], "scorecard_risk": ["order_id"], "heuristic_risk": ["order_id"],
    "risk_score_band": ["order_id"], "top_risk_factors": ["order_id"], "customer_history_asof": ["order_id"],
    "repeat_refusers": ["order_id"], "current_shopper_profiles": ["user_id"],
    "shopper_profile_history": ["user_id", "valid_from"], "orders_with_profile": ["order_id"],
    "orders_with_category_params": ["order_id"], "risk_value_segments": ["order_id"],
    "cohort_mean_risk": ["payment_method", "city_tier", "item_category"], "top_predicted_cohorts": ["rank"],
    "candidate_profits": ["order_id", "action"], "dynamic_policy_choice": ["order_id"],
    "compare_intervention_policies": ["order_id"], "policy_comparison": ["policy"],
    "intervention_mix": ["dynamic_intervention"], "segment_summary": ["segment"], "guardrail_audit": [],
    "guardrail_trigger_rate": [], "cutoff_profit_sweep": ["cutoff"], "checkout_policy": ["order_id"],
    "cold_start_prior": ["order_id"], "dedupe_checkout_events": ["event_id"],
    "build_checkout_sessions": ["order_session_id"], "upsert_order_outcomes": ["order_id"],
    "realized_profit": ["order_session_id"], "fee_refunds": ["order_session_id"],
    "order_event_reconciliation": ["issue", "order_session_id"], "rto_reason_mix": ["month", "rto_reason_code"],
    "scoring_latency_slo": ["model_version", "day"], "event_lateness_profile": ["event_type"],
    "experiment_assignment": ["order_session_id"], "experiment_readout": ["readout_window"],
    "power_analysis": [], "secondary_metrics": ["metric"], "repeat_purchase": ["arm"],
    "experiment_guardrails": ["metric"], "segment_effects": ["cut", "cut_value"], "arm_consistency_audit": ["user_hash"],
    "novelty_trend": ["day_index", "arm"], "roc_auc": [], "average_precision": [], "precision_recall_curve": ["threshold"],
    "threshold_metrics": [], "brier_score": [], "operating_threshold": [], "isotonic_calibration": ["score"],
    "band_calibration": ["risk_band"], "score_drift": ["month"], "model_feature_frame": ["order_id"],
    "stratified_split": ["order_id"], "split_balance": ["split"], "standardize_features": ["order_id"],
    "one_hot_features": ["order_id"], "class_weights": ["label"], "fit_logreg": ["feature"],
    "logreg_drivers": ["feature"], "daily_active_buyers_approx": ["order_day", "city_tier"],
    "order_value_quantiles_approx": ["item_category"], "order_contract_violations": ["rule"],
    "cohort_rto_stats": ["payment_method", "city_tier", "item_category", "time_of_day"],
}


@pytest.mark.parametrize("name", sorted(KEYS))
def test_job_runs_on_odd_rows_with_unique_keys(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    keys = KEYS[name]
    n = df.count()
    if keys:
        assert df.select(*keys).distinct().count() == n
    else:
        assert n == 1
