"""Physical-plan checks: no Python UDF on the order path, pruned scans, bounded windows."""

from __future__ import annotations

import pytest

from codshield.plans import jobs

JOBS = ["ingest_orders", "report_top_risk_cohorts", "report_rolling_rto_trend", "report_loss_by_grain",
        "customer_history_asof", "risk_score_band", "compare_intervention_policies", "checkout_policy",
        "build_checkout_sessions", "experiment_readout", "roc_auc", "stratified_split"]


@pytest.fixture(autouse=True)
def nothing_is_stored(spark, monkeypatch):
    """Plans reach down to the input tables, past what jobs store on the way."""
    monkeypatch.setattr(jobs, "published", lambda spark, base_dir, name, table: table)
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda df, eager=True: df)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udf(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "FileScan parquet" in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_cohort_report_reads_only_needed_columns(spark, sf001):
    df = jobs.report_top_risk_cohorts(spark, sf001)
    scan = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line][0]
    for unused in ("pincode", "device_os", "warehouse_zone", "courier", "customer_lifetime_value"):
        assert unused not in scan


def test_sessions_do_not_read_long_remarks(spark, sf001):
    plan = jobs.build_checkout_sessions(spark, sf001)._jdf.queryExecution().sparkPlan()
    read = plan.collectLeaves().head().requiredSchema().json()
    assert "refund_amount_inr" in read and "courier_remark" not in read
