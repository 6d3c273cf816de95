"""Deterministic risk scores of orders: the logistic scorecard and the fallback heuristic.

Both are projections over clean orders, so they run in one scan with no
shuffle.  The heuristic needs the table maximum of its raw score, a one-row
aggregate that is computed first and applied as a literal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codshield.functions import scorecard as sc
from codshield.functions.columns import clip

HEURISTIC_BOUNDS = (0.01, 0.9)
#: Order columns that the heuristic score reads.
HEURISTIC_INPUT = ["payment_method", "city_tier", "item_category", "order_hour", "is_first_order", "historical_rto_rate"]


def with_scorecard(orders: DataFrame, include_attempts: bool = True) -> DataFrame:
    """Orders plus ``logit``, ``scorecard_prob``, ``risk_score``, ``risk_band`` and ``rto_prob``.

    ``rto_prob`` is ``risk_score / 100``, the rounded probability the policy
    jobs act on.
    """
    return (
        orders.withColumn("logit", sc.scorecard_logit(include_attempts))
        .withColumn("scorecard_prob", sc.scorecard_probability("logit", include_attempts))
        .withColumn("risk_score", sc.risk_score("scorecard_prob"))
        .withColumn("risk_band", sc.risk_band("risk_score"))
        .withColumn("rto_prob", F.col("risk_score") / F.lit(100.0))
    )


def scorecard_risk(orders: DataFrame) -> DataFrame:
    scored = with_scorecard(orders)
    return scored.select("order_id", "logit", F.col("scorecard_prob").alias("rto_prob"))


def risk_score_band(orders: DataFrame) -> DataFrame:
    scored = with_scorecard(orders)
    return scored.select("order_id", "risk_score", "risk_band")


def with_heuristic(orders: DataFrame) -> DataFrame:
    """Orders plus ``raw_score`` and ``rto_prob`` = clip(raw / max(raw), 0.01, 0.9).

    The table maximum is a one-row aggregate applied as a literal; every
    probability is null when the maximum is 0 or there are no orders.
    """
    staged = orders.withColumn("raw_score", sc.heuristic_raw())
    top = staged.agg(F.max("raw_score")).first()[0]
    lo, hi = HEURISTIC_BOUNDS
    if top is None or top == 0:
        prob = F.lit(None).cast("double")
    else:
        prob = clip(F.col("raw_score") / F.lit(float(top)), lo, hi)
    return staged.withColumn("rto_prob", prob)


def heuristic_risk(orders: DataFrame) -> DataFrame:
    return with_heuristic(orders).select("order_id", "raw_score", "rto_prob")


def top_risk_factors(orders: DataFrame, k: int = 3) -> DataFrame:
    """Names of the ``k`` scorecard terms that push each order's risk up the most."""
    logit = sc.scorecard_logit()
    return orders.select(
        "order_id",
        F.when(logit.isNull(), F.lit(None).cast("array<string>")).otherwise(sc.top_terms(k=k))
        .alias("top_risk_factors"),
    )


def _clean_cte() -> str:
    from codshield.operators.cleaning import CLEAN_ORDERS_SQL

    return CLEAN_ORDERS_SQL


_SCORECARD_LOGIT = """
    -2.6 + CASE WHEN payment_method = 'CoD' THEN 0.55 ELSE -0.35 END
    + CASE city_tier WHEN 'Tier 1' THEN -0.25 WHEN 'Tier 2' THEN 0.05 WHEN 'Tier 3' THEN 0.45 ELSE 0.0 END
    + CASE item_category WHEN 'Electronics' THEN 0.30 WHEN 'Mobiles' THEN 0.20 WHEN 'Fashion' THEN 0.10 ELSE 0.0 END
    + CASE WHEN time_of_day = 'Late_Night' THEN 0.35 ELSE 0.0 END
    + CASE WHEN is_first_order THEN 0.30 ELSE -0.10 END
    + 0.15 * (delivery_attempts - 1)
    + CASE WHEN seller_type = 'Local_SmallSeller' THEN 0.20 ELSE 0.0 END
    + least(greatest((delivery_distance_km - 10) / 40, -0.2), 0.4)
    + least(greatest((order_value_inr - 3000) / 15000.0, -0.15), 0.5)
    - least(greatest(historical_orders / 25.0, 0.0), 0.5)
    + CASE WHEN payment_method = 'CoD' AND city_tier = 'Tier 3' AND item_category = 'Electronics'
           AND time_of_day = 'Late_Night' THEN 1.55 ELSE 0.0 END
    + CASE WHEN payment_method = 'CoD' AND is_first_order AND order_value_inr > 5000 THEN 0.65 ELSE 0.0 END
"""

_SCORECARD_NULLS = """(payment_method IS NULL OR city_tier IS NULL OR item_category IS NULL OR time_of_day IS NULL
    OR is_first_order IS NULL OR delivery_attempts IS NULL OR seller_type IS NULL OR delivery_distance_km IS NULL
    OR order_value_inr IS NULL OR historical_orders IS NULL)"""

# Reference SQL (DuckDB) for the scorecard log-odds and probability of each clean order.
SCORECARD_RISK_SQL = f"""
WITH clean AS ({_clean_cte()}), s AS (
    SELECT order_id, CASE WHEN {_SCORECARD_NULLS} THEN NULL ELSE CAST({_SCORECARD_LOGIT} AS DOUBLE) END AS logit
    FROM clean)
SELECT order_id, logit,
       CASE WHEN logit IS NOT NULL THEN least(greatest(1 / (1 + exp(-logit)), 0.01), 0.92) END AS rto_prob FROM s
"""

# Reference SQL (DuckDB) for the 0-100 score (halves to even) and right-closed bands.
RISK_SCORE_BAND_SQL = f"""
WITH p AS ({SCORECARD_RISK_SQL}), s AS (
    SELECT order_id, round_even(rto_prob * 100 * 10, 0) / 10 AS risk_score FROM p)
SELECT order_id, risk_score,
    CASE WHEN risk_score > -0.1 AND risk_score <= 20 THEN 'Low' WHEN risk_score > 20 AND risk_score <= 45 THEN 'Medium'
         WHEN risk_score > 45 AND risk_score <= 70 THEN 'High' WHEN risk_score > 70 AND risk_score <= 100
         THEN 'Very High' END AS risk_band
FROM s
"""

# Reference SQL (DuckDB) for the fallback heuristic risk.
HEURISTIC_RISK_SQL = f"""
WITH clean AS ({_clean_cte()}), r AS (
    SELECT order_id,
        0.30 * CASE WHEN payment_method = 'CoD' THEN 1 ELSE 0 END + 0.20 * CASE WHEN city_tier = 'Tier 3' THEN 1 ELSE 0 END
        + 0.15 * CASE WHEN item_category IN ('Electronics', 'Mobiles') THEN 1 ELSE 0 END
        + 0.15 * CASE WHEN order_hour >= 22 THEN 1 ELSE 0 END + 0.10 * CASE WHEN is_first_order THEN 1 ELSE 0 END
        + 0.10 * coalesce(historical_rto_rate, 0) AS raw_score
    FROM clean), m AS (SELECT max(raw_score) AS mx FROM r)
SELECT order_id, CAST(raw_score AS DOUBLE) AS raw_score,
       CASE WHEN mx IS NULL OR mx = 0 THEN NULL ELSE least(greatest(raw_score / mx, 0.01), 0.9) END AS rto_prob
FROM r, m
"""
