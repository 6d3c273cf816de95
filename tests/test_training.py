"""The model jobs with few trees, and their metrics against the ones computed one by one."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from codshield.operators import experiment, metrics, modeling
from codshield.plans import jobs, training


def test_grouped_quality_equals_single_metrics(spark, sf01):
    pairs = jobs.scorecard_pairs(spark, sf01).select("score", "label", F.when(F.col("score") * 1000 % 2 < 1, "a").otherwise("b").alias("part")).checkpoint()
    found = {r.part: r for r in metrics.quality_by_group(pairs, ["part"], threshold=0.3, min_precision=0.4).collect()}
    assert found.keys() == {"a", "b"}
    for part, row in found.items():
        own = pairs.filter(F.col("part") == part).select("score", "label")
        single = metrics.threshold_metrics(own, 0.3).first()
        assert row.roc_auc == pytest.approx(metrics.roc_auc(own).first().roc_auc)
        assert row.pr_auc == pytest.approx(metrics.average_precision(own).first().pr_auc)
        assert (row.precision, row.recall, row.f1) == pytest.approx((single.precision, single.recall, single.f1))
        assert row.brier == pytest.approx(metrics.brier_score(own).first().brier)
        best = metrics.operating_threshold(metrics.precision_recall_curve(own), 0.4).first()
        assert (row.operating is not None) == best.found
        if best.found:
            assert tuple(row.operating) == pytest.approx((best.threshold, best.precision, best.recall))


def test_training_keeps_scores_metrics_and_thresholds(spark, sf001, monkeypatch):
    folder = jobs.trained_models(spark, sf001, gbt_trees=3)
    monkeypatch.setattr(jobs, "trained_models", lambda *a: folder)
    quality = {(r.model, r.fold): r for r in jobs.model_comparison(spark, sf001).collect()}
    assert len(quality) == 5 and ("gradient_boosting_calibrated", "test") in quality
    assert all(0 <= value <= 1 for row in quality.values() for value in tuple(row)[2:] if value is not None)
    thresholds = {r.model: r for r in spark.read.parquet(f"{folder}/thresholds").collect()}
    assert len(thresholds) == 3 and all(r.precision is None or r.precision >= 0.35 for r in thresholds.values())
    test_fold = {r.order_id: r for r in spark.read.parquet(f"{folder}/scored_test").collect()}
    split = jobs.stratified_split(spark, sf001).filter("split = 'test'").collect()
    assert {r.order_id: r.label for r in split} == {i: r.actual_rto for i, r in test_fold.items()}
    scores = {r.order_id: r for r in jobs.batch_score_orders(spark, sf001).collect()}
    assert len(scores) == jobs.ingest_orders(spark, sf001).count()
    assert all((scores[i].rto_risk_score, scores[i].risk_band) == (r.rto_risk_score, r.risk_band) for i, r in test_fold.items())
    importances = {r.feature: r.importance for r in jobs.fit_gbt(spark, sf001).collect()}
    assert len(importances) == 38 and sum(importances.values()) == pytest.approx(1)
    top = jobs.gbt_drivers(spark, sf001, top_n=4).orderBy("rank").collect()
    assert [r.importance for r in top] == sorted(importances.values(), reverse=True)[:4]


def test_logistic_regression_equals_a_dense_solution(spark, sf001):
    frame = jobs.model_feature_frame(spark, sf001).checkpoint()
    fit = modeling.fit_logreg(frame)
    data = modeling.encode(modeling.complete_rows(frame), fit.standardizer).select(*[f"`{n}`" for n in modeling.FEATURE_NAMES], "label").toPandas()
    x, y = np.c_[data[modeling.FEATURE_NAMES].to_numpy(float), np.ones(len(data))], data.label.to_numpy(float)
    w = len(y) / (2 * np.where(y == 1, y.sum(), (1 - y).sum()))
    penalty, b = np.diag([2.0] * 38 + [0.0]), np.zeros(39)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ b))
        b += np.linalg.solve(x.T @ (x * (w * p * (1 - p))[:, None]) + penalty, x.T @ (w * (y - p)) - penalty @ b)
    assert [v for _, v in fit.coefficients()] == pytest.approx(list(b), abs=1e-6)
    assert [name for name, _ in fit.coefficients()][-1] == "intercept"


def test_backtest_scores_each_month_with_earlier_ones(spark, sf001):
    frame = modeling.model_feature_frame(jobs.clean(spark, sf001), keep=("order_date",)).filter("order_date < '2024-06-01'").checkpoint()
    found = {r.month: r for r in training.rolling_backtest_auc(frame).collect()}
    assert sorted(found) == [dt.date(2024, 4, 1), dt.date(2024, 5, 1)]
    for month, row in found.items():
        before, target = frame.filter(F.col("order_date") < F.lit(month)), frame.filter(F.trunc("order_date", "month") == F.lit(month))
        assert (row.train_rows, row.test_rows) == (before.count(), target.count())
        pairs = modeling.fit_logreg(before).probability(modeling.complete_rows(target)).select(F.col("prob").alias("score"), "label")
        assert row.roc_auc == pytest.approx(metrics.roc_auc(pairs).first().roc_auc, abs=1e-6)


def test_regressions_that_share_passes_equal_single_ones(spark, sf001):
    frame = modeling.model_feature_frame(jobs.clean(spark, sf001), keep=("order_date",)).checkpoint()
    month = F.month("order_date")
    shared = modeling.fit_logregs(frame, month, [3, 8, 1])
    for end, fit in zip([3, 8], shared):
        single = modeling.fit_logreg(frame.filter(month < end))
        assert fit.standardizer.means == pytest.approx(single.standardizer.means)
        assert fit.standardizer.scales == pytest.approx(single.standardizer.scales)
        assert [v for _, v in fit.coefficients()] == pytest.approx([v for _, v in single.coefficients()], abs=1e-6)
    assert {v for _, v in shared[2].coefficients()} == {0.0}  # no month comes before January


def test_uninstalls_count_within_seven_days_to_the_second(spark):
    start = dt.datetime(2024, 7, 10, 12)
    after = {"exact": [0], "week": [7 * 86400], "late": [7 * 86400 + 1], "early": [-1], "both": [-5, 8 * 86400, 3600], "none": []}
    sessions = spark.createDataFrame([(u, u, start, "completed", "Variant", "High", None) for u in after],
                                     "order_session_id string, user_hash string, started_at timestamp_ntz, status string, experiment_variant string, "
                                     "risk_band string, outcome string")
    rows = [(i * 10 + j, u, None, "app_uninstall", None, start + dt.timedelta(seconds=s)) for i, (u, times) in enumerate(after.items()) for j, s in enumerate(times)]
    signals = spark.createDataFrame(rows, "signal_id long, user_hash string, order_session_id string, signal_type string, rating int, signal_time timestamp_ntz")
    found = {r.metric: r.variant_value for r in experiment.experiment_guardrails(sessions, signals).collect()}
    assert found["uninstall_7d_rate"] == 3 / 6
