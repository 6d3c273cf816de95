"""Jobs compared row by row with their DuckDB reference SQL at sf0.01 and on the odd copy."""

from __future__ import annotations

import pytest

from codshield.operators import cleaning, history, profiles, reports, scoring, telemetry
from codshield.plans import jobs
from tests.helpers import assert_same, duck

CASES = [
    ("ingest_orders", cleaning.INGEST_ORDERS_SQL, ["order_id"]),
    ("order_contract_violations", cleaning.ORDER_CONTRACT_VIOLATIONS_SQL, ["rule"]),
    ("time_of_day_bucket", cleaning.TIME_OF_DAY_BUCKET_SQL, ["order_id"]),
    ("cohort_rto_stats", reports.COHORT_RTO_STATS_SQL, ["payment_method", "city_tier", "item_category",
                                                         "time_of_day"]),
    ("significant_cohorts", reports.SIGNIFICANT_COHORTS_SQL, ["payment_method", "city_tier", "item_category",
                                                               "time_of_day"]),
    ("report_top_risk_cohorts", reports.TOP_RISK_COHORTS_SQL, ["payment_method", "city_tier", "item_category",
                                                                "time_of_day"]),
    ("report_rolling_rto_trend", reports.ROLLING_RTO_TREND_SQL, ["city_tier", "order_day"]),
    ("report_loss_by_grain", reports.LOSS_BY_GRAIN_SQL, ["grain", "grain_value"]),
    ("rto_rate_profile", reports.RTO_RATE_PROFILE_SQL, ["total_orders"]),
    ("cohort_slice", reports.COHORT_SLICE_SQL, ["order_id"]),
    ("scorecard_risk", scoring.SCORECARD_RISK_SQL, ["order_id"]),
    ("risk_score_band", scoring.RISK_SCORE_BAND_SQL, ["order_id"]),
    ("heuristic_risk", scoring.HEURISTIC_RISK_SQL, ["order_id"]),
    ("customer_history_asof", history.CUSTOMER_HISTORY_ASOF_SQL, ["order_id"]),
    ("current_shopper_profiles", profiles.CURRENT_SHOPPER_PROFILES_SQL, ["user_id"]),
    ("shopper_profile_history", profiles.SHOPPER_PROFILE_HISTORY_SQL, ["user_id", "valid_from"]),
    ("orders_with_category_params", profiles.ORDERS_WITH_CATEGORY_PARAMS_SQL, ["order_id"]),
    ("dedupe_checkout_events", telemetry.DEDUPE_CHECKOUT_EVENTS_SQL, ["event_id"]),
    ("build_checkout_sessions", telemetry.BUILD_CHECKOUT_SESSIONS_SQL, ["order_session_id"]),
]


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_job_matches_reference_sql(spark, request, folder, name, sql, keys):
    base = request.getfixturevalue(folder)
    result = getattr(jobs, name)(spark, base)
    assert_same(result, duck(base, sql), keys)


def test_top_cohorts_with_low_floor(spark, sf01):
    got = jobs.report_top_risk_cohorts(spark, sf01, min_orders=10)
    sql = reports.TOP_RISK_COHORTS_SQL.replace("order_count >= 1000", "order_count >= 10")
    assert_same(got, duck(sf01, sql), ["payment_method", "city_tier", "item_category", "time_of_day"])
    assert got.count() == 5
