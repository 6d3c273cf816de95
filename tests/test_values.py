"""Reports and policies on a few rows made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from codshield.functions.economics import load_catalogue
from codshield.operators import experiment, metrics, policy, telemetry
from codshield.plans import jobs
from tests.test_cases import CATALOGUE

DAY = dt.datetime(2024, 7, 1, 10)
SESSION = ("order_session_id string, user_hash string, started_at timestamp_ntz, experiment_variant string, risk_band string, intervention_type string, "
           "status string, order_value_inr long, fee_charged_inr long, final_payment_method string, outcome string, rto_reason_code string, "
           "refund_amount_inr long, risk_score double")


def _sessions(spark, *rows):
    names = [f.split()[0] for f in SESSION.split(", ")]
    return spark.createDataFrame([tuple({"started_at": DAY, "status": "completed", "refund_amount_inr": 0, **r}.get(n) for n in names) for r in rows], SESSION)


@pytest.fixture()
def actions(spark):
    return load_catalogue(spark.createDataFrame(
        CATALOGUE, "action_ordinal int, action string, fee_inr long, conversion_drop double, rto_reduction double, harsh boolean"))


def test_outcomes_replace_labels(spark):
    orders = spark.createDataFrame([("A", "u", False), ("B", "u", True), ("C", "u", True), ("D", "v", None)], "order_id string, user_id string, rto_status boolean")
    event = lambda i, order, outcome, day: (i, "order_delivery_outcome", DAY + dt.timedelta(days=day), DAY + dt.timedelta(days=9), (order, outcome, None))
    rows = [event(1, "A", "Delivered", 3), event(2, "A", "RTO", 3), event(3, "A", "Delivered", 1), event(4, "B", "Cancelled", 2), event(5, "X", "RTO", 2)]
    events = spark.createDataFrame(rows + rows[:2], "event_id long, event_type string, event_time timestamp_ntz, received_at timestamp_ntz, "
                                                    "props struct<order_id: string, outcome: string, rto_reason_code: string>")
    found = telemetry.merge_outcomes(orders, telemetry.latest_outcomes(events)).orderBy("order_id").collect()
    assert [tuple(r)[2:] for r in found] == [(True, "event", DAY + dt.timedelta(days=3)), (None, "event", DAY + dt.timedelta(days=2)), (True, "feed", None), (None, "feed", None)]


def test_realized_and_expected_profit(spark, actions):
    rows = [{"order_session_id": "kept", "order_value_inr": 1000, "fee_charged_inr": 20, "outcome": "Delivered", "refund_amount_inr": 20, "risk_score": 20.0},
            {"order_session_id": "back", "order_value_inr": 1000, "fee_charged_inr": 50, "outcome": "RTO", "intervention_type": "Fee_50_COD", "risk_score": 20.0},
            {"order_session_id": "off", "order_value_inr": 1000, "outcome": "Cancelled"}, {"order_session_id": "open", "status": "open", "outcome": "RTO"}]
    found = {r.order_session_id: r for r in telemetry.realized_profit(_sessions(spark, *rows), actions).collect()}
    assert {i: r.realized_profit for i, r in found.items()} == {"kept": 120, "back": 120 - 140 + 50, "off": 0}
    assert (found["kept"].expected_profit, found["back"].expected_profit) == pytest.approx((92, 112.86)) and found["off"].expected_profit is None


def test_refund_rule(spark):
    case = lambda name, fee, action, outcome, reason, paid: {"order_session_id": name, "fee_charged_inr": fee, "intervention_type": action,
                                                             "outcome": outcome, "rto_reason_code": reason, "refund_amount_inr": paid}
    rows = [case("courier", 50, "Fee_50_COD", "RTO", "courier_fault", 50), case("refused", 50, "Fee_50_COD", "RTO", "customer_refused", 50),
            case("twenty", 20, "Fee_20_COD", "Delivered", None, 0), case("fifty", 50, "Fee_50_COD", "Delivered", None, 0), case("free", 0, None, "RTO", "courier_fault", 0)]
    found = {r.order_session_id: (r.refund_due_inr, r.mismatch) for r in telemetry.fee_refunds(_sessions(spark, *rows)).collect()}
    assert found == {"courier": (50, False), "refused": (0, True), "twenty": (20, True), "fifty": (0, False)}


def test_readout_by_hand(spark):
    """Control users earn 120 and 0 in one session each; Variant users 120 + 0 in two sessions, and 240 in one."""
    case = lambda user, arm, value, day=0, **more: {"order_session_id": f"{user}{value}{day}", "user_hash": user, "experiment_variant": arm, "order_value_inr": value,
                                                    "outcome": "Delivered", "started_at": DAY + dt.timedelta(days=day), **more}
    rows = [case("a", "Control", 1000), case("b", "Control", 0, status="abandoned", outcome=None), case("c", "Variant", 1000), case("c", "Variant", 0, status="abandoned", outcome=None),
            case("d", "Variant", 2000, 7), case("both", "Control", 9000), case("both", "Variant", 9000, 1), case("early", "Control", 5000, -1, outcome=None)]
    found = {r.readout_window: r for r in experiment.experiment_readout(_sessions(spark, *rows)).collect()}
    full = found["full"]
    assert (full.control_users, full.variant_users, full.control_sessions, full.variant_sessions) == (2, 2, 2, 3)
    assert (full.control_mean, full.variant_mean, full.effect) == pytest.approx((60, 120, 60))
    # Control: var(Y) 7200 over 2 users.  Variant: var(Y) 7200, var(N) 0.5, cov -60, mean N 1.5.
    assert full.se == pytest.approx((7200 / 2 + (7200 + 2 * 120 * 60 + 120**2 * 0.5) / (2 * 1.5**2)) ** 0.5)
    assert found["day8_plus"].variant_sessions == 1 and found["day8_plus"].control_users == 0 and found["day8_plus"].se is None


def test_repeat_purchase_counts_other_orders_within_the_horizon(spark):
    rows = [{"order_session_id": u, "user_hash": u, "experiment_variant": "Control"} for u in "abcd"]
    order = lambda user, session, days, seconds=0: (user.upper(), session, DAY + dt.timedelta(days=days, seconds=seconds))
    orders = spark.createDataFrame([order("a", "x1", 30), order("b", "x2", 30, 1), order("c", "c", 5), order("d", "x3", 0), order("d", "x4", 61)],
                                   "user_id string, order_session_id string, order_date timestamp_ntz")
    shoppers = spark.createDataFrame([(u.upper(), u) for u in "abcd"], "user_id string, user_hash string")
    (row,) = experiment.repeat_purchase(_sessions(spark, *rows), orders, shoppers).collect()
    assert (row.users, row.repeat_30d_rate, row.repeat_60d_rate) == (4, 0.25, 0.5)


def test_checkout_rules_in_order(spark, actions):
    rows = [("no score", None, None, "2", "CoD", 5, "no_score"), ("old app", 90.0, "Very High", "1", "CoD", 5, "unsupported_app"), ("low", 10.0, "Low", "2", "CoD", 0, "low_risk"),
            ("prepaid", 90.0, "Very High", "2", "Prepaid", 5, "not_cod"), ("first", 90.0, "Very High", "2", "CoD", 1, "cold_start"), ("best", 90.0, "Very High", "2", "CoD", 5, "best_profit")]
    orders = spark.createDataFrame([(*r[:6], 150, 10, r[1] and r[1] / 100) for r in rows],
                                   "order_id string, risk_score double, risk_band string, app_version string, payment_method string, historical_orders int, "
                                   "order_value_inr long, customer_lifetime_value long, rto_prob double")
    found = {r.order_id: (r.action, r.reason) for r in policy.with_checkout_policy(orders, actions, policy.Thresholds(None, 100.0), ["2"]).collect()}
    chosen = {"first": "Prepaid_Incentive", "best": "Fee_50_COD"}  # the best profit would be a restriction, which checkout never sets
    assert found == {r[0]: (chosen.get(r[0], "No_Friction"), r[6]) for r in rows}


def test_segments_and_bands(spark):
    rows = [("Other", 0.2, 100, 10.0, 14.0, "B"), ("Other", 0.4, 300, None, None, "A"), ("Other", 0.6, 200, 20.0, 20.0, "A"), ("New Users", 0.1, 0, 1.0, 1.5, "B")]
    frame = spark.createDataFrame(rows, "segment string, rto_prob double, customer_lifetime_value long, profit_no_intervention double, profit_dynamic double, dynamic_intervention string")
    found = {r.segment: r for r in policy.segment_summary(frame).collect()}
    other = found["Other"]
    assert (other.orders, other.avg_ltv, other.profit_no_intervention, other.profit_dynamic, other.profit_lift_per_order, other.most_common_intervention) == (3, 200, 15, 17, 2, "A")
    assert other.avg_rto_prob == pytest.approx(0.4) and found["New Users"].profit_lift_per_order == 0.5
    scored = spark.createDataFrame([("High", i < 1) for i in range(16)] + [("Low", None), ("Low", False), (None, True)], "risk_band string, rto_status boolean")
    assert {r.risk_band: (r.orders, r.observed_rto_rate) for r in metrics.band_calibration(scored).collect()} == {"High": (16, 0.062), "Low": (1, 0.0)}


def test_policies_fall_back_to_the_heuristic_without_scores(spark, sf001, monkeypatch):
    scored = jobs.scored
    with_scores = jobs.policy_frame(spark, sf001)
    monkeypatch.setattr(jobs, "scored", lambda *a: scored(*a).selectExpr("* EXCEPT (rto_prob)", "CAST(NULL AS double) AS rto_prob"))
    without = jobs.policy_frame(spark, sf001)
    assert without.filter("profit_dynamic IS NULL").isEmpty() and without.count() == with_scores.count()
    heuristic = {r.order_id: r.rto_prob for r in jobs.heuristic_risk(spark, sf001).collect()}
    assert {r.order_id: r.rto_prob for r in without.select("order_id", "rto_prob").collect()} == heuristic


def test_published_tables_are_the_same_after_a_second_run(spark, sf001):
    for job in (jobs.upsert_order_outcomes, jobs.build_checkout_sessions, jobs.current_shopper_profiles, jobs.compare_intervention_policies):
        first, second = job(spark, sf001), job(spark, sf001)
        assert first.inputFiles() != second.inputFiles() and first.schema == second.schema
        assert first.exceptAll(second).isEmpty() and first.count() == second.count()
