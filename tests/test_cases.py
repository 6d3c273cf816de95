"""Hand-computed cases: each operator on a few rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from codshield.functions import scorecard as sc
from codshield.functions.columns import pct_half_up, time_of_day
from codshield.functions.economics import load_catalogue
from codshield.functions.ordered import exact_percentile
from codshield.operators import experiment, metrics, policy, reports

HOURS = [4, 5, 11, 12, 16, 17, 21, 22]
BUCKETS = ["Late_Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening", "Late_Night"]


def test_time_of_day_bucket(spark):
    df = spark.createDataFrame([(h,) for h in HOURS] + [(None,)], "h int")
    got = [r[0] for r in df.select(time_of_day("h")).collect()]
    assert got == BUCKETS + [None]


def test_risk_band_is_right_closed(spark):
    scores = [0.0, 20.0, 20.1, 45.0, 70.0, 70.1, 100.0, 100.1, -0.1, None]
    want = ["Low", "Low", "Medium", "Medium", "High", "Very High", "Very High", None, None, None]
    df = spark.createDataFrame([(s,) for s in scores], "s double")
    assert [r[0] for r in df.select(sc.risk_band("s")).collect()] == want


def test_risk_score_rounds_half_to_even(spark):
    df = spark.createDataFrame([(0.2005,), (0.12345,), (None,)], "p double")
    assert [r[0] for r in df.select(sc.risk_score("p")).collect()] == [20.0, 12.3, None]


def test_rates_round_half_up_on_exact_ratio(spark):
    df = spark.createDataFrame([(201, 20000), (1, 3), (2, 3), (0, 0)], "k long, n long")
    assert [r[0] for r in df.select(pct_half_up("k", "n")).collect()] == [1.01, 33.33, 66.67, None]


def _orders(spark, rows):
    schema = ("order_id string, payment_method string, city_tier string, item_category string, time_of_day string, "
              "order_value_inr long, rto_status boolean, order_date timestamp_ntz")
    return spark.createDataFrame(rows, schema)


def test_significant_cohort_floor_and_bound(spark):
    day = dt.datetime(2024, 3, 1, 10)
    rows = [(f"A{i}", "CoD", "Tier 3", "Toys", "Morning", 500, i < 150, day) for i in range(1000)]
    rows += [(f"B{i}", "CoD", "Tier 1", "Toys", "Morning", 500, True, day) for i in range(999)]
    got = reports.significant_cohorts(reports.cohort_totals(_orders(spark, rows))).collect()
    assert len(got) == 1
    assert (got[0].rto_rate_pct, got[0].rto_rate_lower_bound_95ci_pct) == (15.0, 12.79)


def test_rolling_trend_change_uses_previous_rounded_rate(spark):
    rows = [(f"a{i}", "CoD", "Tier 1", "Toys", "Morning", 500, i < 1, dt.datetime(2024, 1, 1, 9)) for i in range(3)]
    rows += [(f"b{i}", "CoD", "Tier 1", "Toys", "Morning", 500, i < 2, dt.datetime(2024, 1, 2, 9)) for i in range(3)]
    got = reports.rolling_rto_trend(reports.cohort_totals(_orders(spark, rows))).orderBy("order_day").collect()
    assert [r.daily_rto_rate_pct for r in got] == [33.33, 66.67]
    assert [r.rolling_7d_rto_rate_pct for r in got] == [33.33, 50.0]
    assert [r.rolling_rate_change_vs_prior_day_pp for r in got] == [None, 16.67]


def test_loss_by_grain_keeps_overall_row_on_empty_input(spark):
    got = reports.loss_by_grain(reports.cohort_totals(_orders(spark, []))).collect()
    assert len(got) == 1 and got[0].grain == "Overall" and got[0].total_orders == 0 and got[0].rto_rate_pct is None


def test_exact_percentile_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    assert exact_percentile(df, "v", 0.75).first().value == pytest.approx(4.75)
    scored = spark.createDataFrame([(v, int(v * 10)) for v in [1.0, 2.0, 3.0, 10.0]],
                                   "rto_prob double, customer_lifetime_value long")
    r = policy.risk_ltv_thresholds(scored).first()
    assert (r.risk_p75, r.ltv_p75) == (pytest.approx(4.75), pytest.approx(47.5))


CATALOGUE = [(0, "No_Friction", 0, 0.0, 0.0, False), (1, "Fee_20_COD", 20, 0.05, 0.15, False),
             (2, "Fee_50_COD", 50, 0.10, 0.30, True), (3, "Prepaid_Incentive", 0, -0.03, 0.55, False),
             (4, "COD_Restriction", 0, 0.35, 1.0, True)]
PROFITS = [  # value, risk, five profits, choice, choice when high LTV
    (1000, 0.2, [92, 100.44, 112.86, 107.4, 15], "Fee_50_COD", "Prepaid_Incentive"),
    (500, 0.1, [48, 60.86, 77.94, 54.6, 7.5], "Fee_50_COD", "Fee_20_COD"),
    (10000, 0.5, [950, 866.175, 783, 1087.5, 150], "Prepaid_Incentive", "Prepaid_Incentive"),
    (150, 0.9, [-77.4, -43.2355, -6.102, -24.93, 2.25], "COD_Restriction", "Prepaid_Incentive"),
    (5000, 0.0, [600, 543.05, 490.5, 600, 75], "No_Friction", "No_Friction"),
    (1000, 1.0, [-17.2, 10, 42.3, 57, 15], "Prepaid_Incentive", "Prepaid_Incentive"),
]


@pytest.fixture()
def actions(spark):
    schema = "action_ordinal int, action string, fee_inr long, conversion_drop double, rto_reduction double, harsh boolean"
    return load_catalogue(spark.createDataFrame(CATALOGUE, schema))


def test_candidate_profits_and_choice(spark, actions):
    rows = []
    for i, (v, p, _, _, _) in enumerate(PROFITS):
        rows += [(f"L{i}", v, p, 0), (f"H{i}", v, p, 100)]
    rows.append(("N", 1000, None, 0))
    df = spark.createDataFrame(rows, "order_id string, order_value_inr long, rto_prob double, customer_lifetime_value long")
    th = policy.Thresholds(risk_p75=None, ltv_p75=100.0)
    cands = {(r.order_id, r.action): r.expected_profit for r in policy.candidate_profits(df, actions, th).collect()}
    choice = {r.order_id: r for r in policy.dynamic_policy_choice(df, actions, th).collect()}
    for i, (v, p, profits, best, best_high) in enumerate(PROFITS):
        for a, want in zip(actions, profits):
            assert cands[(f"L{i}", a.name)] == pytest.approx(want, abs=1e-9)
        assert (f"H{i}", "Fee_50_COD") not in cands and (f"H{i}", "COD_Restriction") not in cands
        assert choice[f"L{i}"].dynamic_intervention == best
        assert choice[f"H{i}"].dynamic_intervention == best_high
    assert not [k for k in cands if k[0] == "N"]
    assert choice["N"].dynamic_intervention == "No_Friction" and choice["N"].profit_dynamic is None
    assert choice["H0"].guardrail_applied and not choice["L0"].guardrail_applied


def _pairs(spark, scores, labels):
    return spark.createDataFrame(list(zip(scores, labels)), "score double, label int")


def test_ranking_and_threshold_metrics(spark):
    pairs = _pairs(spark, [0.1, 0.4, 0.35, 0.8], [0, 0, 1, 1])
    assert metrics.roc_auc(pairs).first().roc_auc == pytest.approx(0.75)
    assert metrics.average_precision(pairs).first().pr_auc == pytest.approx(0.833333, abs=1e-6)
    t = metrics.threshold_metrics(pairs, 0.5).first()
    assert (t.precision, t.recall) == (1.0, 0.5) and t.f1 == pytest.approx(0.666667, abs=1e-6)
    assert metrics.brier_score(pairs).first().brier == pytest.approx(0.158125)
    op = metrics.operating_threshold(metrics.precision_recall_curve(pairs), 0.6).first()
    assert (op.threshold, op.recall, op.found) == (0.35, 1.0, True)
    assert op.precision == pytest.approx(0.666667, abs=1e-6)
    none = metrics.operating_threshold(metrics.precision_recall_curve(pairs), 1.1).first()
    assert (none.threshold, none.precision, none.recall, none.found) == (0.5, None, None, False)


def test_roc_auc_matches_pairwise_count_with_ties(spark):
    import random

    rng = random.Random(7)
    scores = [round(rng.random(), 1) for _ in range(300)]
    labels = [int(rng.random() < s) for s in scores]
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    got = metrics.roc_auc(_pairs(spark, scores, labels)).first()
    assert got.roc_auc == pytest.approx(want) and (got.positives, got.negatives) == (len(pos), len(neg))


def test_single_class_gives_null_auc(spark):
    assert metrics.roc_auc(_pairs(spark, [0.1, 0.2], [0, 0])).first().roc_auc is None
    assert metrics.average_precision(_pairs(spark, [0.1, 0.2], [0, 0])).first().pr_auc is None


def test_isotonic_calibration(spark):
    pairs = _pairs(spark, [0.1, 0.2, 0.2, 0.4], [0, 1, 0, 1])
    got = {r.score: r.calibrated for r in metrics.isotonic_calibration(pairs).collect()}
    assert got == {0.1: 0.0, 0.2: 0.5, 0.4: 1.0}
    grouped = pairs.groupBy("score").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("k"))
    model = metrics.fit_isotonic(grouped, "score", "k", "n")
    probe = spark.createDataFrame([(0.0,), (0.3,), (0.9,)], "_f double")
    assert [r._iso for r in model.transform(probe).collect()] == [0.0, 0.75, 1.0]


def test_sample_size():
    n = experiment.required_sessions_per_arm(725, 47)
    assert n == 3736 and experiment.experiment_days(n, 2 * 295) == 13
