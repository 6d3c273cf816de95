"""Descriptive reports over clean orders: where returns concentrate and how they trend.

The reports add up daily totals per cohort (:func:`cohort_totals`), a table that is
tiny next to the orders and that can be kept current as orders arrive; only
:func:`cohort_slice` reads orders.  Rates are exact integer ratios rounded half away
from zero.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codshield.functions.columns import is_rto, mean_half_up, pct_change_half_up, pct_half_up, ratio

COHORT_KEYS = ["payment_method", "city_tier", "item_category", "time_of_day"]
RTO_LOSS_INR = 100
WALD_Z = 1.96

# The planted riskiest cohort, the default slice.
RISKY_COHORT = {
    "payment_method": ["CoD"],
    "city_tier": ["Tier 3"],
    "item_category": ["Electronics"],
    "time_of_day": ["Late_Night"],
}


def cohort_totals(orders: DataFrame) -> DataFrame:
    """Orders, RTOs, orders without an outcome and order value per day and cohort."""
    return orders.groupBy(F.to_date("order_date").alias("order_day"), *COHORT_KEYS).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(is_rto()).cast("long").alias("rtos"),
        F.count(F.when(F.col("rto_status").isNull(), 1)).alias("unresolved_orders"), F.sum("order_value_inr").alias("order_value_inr"))


def cohort_rto_stats(totals: DataFrame, keys: Sequence[str] = COHORT_KEYS) -> DataFrame:
    """Orders, RTOs, rate, mean value and loss for every cohort with an order."""
    agg = totals.groupBy(*keys).agg(
        F.sum("orders").alias("order_count"),
        F.sum("rtos").alias("rto_count"),
        F.sum("order_value_inr").alias("_value_sum"),
    )
    return agg.select(
        *keys, "order_count", "rto_count",
        pct_half_up("rto_count", "order_count").alias("rto_rate_pct"),
        mean_half_up("_value_sum", "order_count").alias("avg_order_value"),
        (F.col("rto_count") * RTO_LOSS_INR).cast("long").alias("estimated_rto_loss_inr"),
    )


def wald_lower_bound_pct(k: str, n: str) -> F.Column:
    """round(100 (r - 1.96 sqrt(r (1 - r) / n)), 2), not clamped at 0."""
    r = ratio(k, n)
    return F.round(F.lit(100.0) * (r - F.lit(WALD_Z) * F.sqrt(r * (F.lit(1.0) - r) / F.col(n))), 2)


def significant_cohorts(totals: DataFrame, min_orders: int = 1000) -> DataFrame:
    """Cohorts with at least ``min_orders`` orders, with the 95% Wald lower bound."""
    stats = cohort_rto_stats(totals).filter(F.col("order_count") >= min_orders)
    return stats.select(
        *COHORT_KEYS, "order_count", "rto_count", "rto_rate_pct",
        wald_lower_bound_pct("rto_count", "order_count").alias("rto_rate_lower_bound_95ci_pct"),
        "avg_order_value", "estimated_rto_loss_inr",
    )


def top_risk_cohorts(totals: DataFrame, min_orders: int = 1000, top_n: int = 5) -> DataFrame:
    """The ``top_n`` significant cohorts with the highest rounded rate, ties by key."""
    ranked = significant_cohorts(totals, min_orders).orderBy(F.desc("rto_rate_pct"), *COHORT_KEYS)
    return ranked.limit(top_n)


def daily_tier_stats(totals: DataFrame) -> DataFrame:
    return totals.groupBy("city_tier", "order_day").agg(F.sum("orders").alias("daily_orders"), F.sum("rtos").alias("daily_rtos"))


def rolling_rto_trend(totals: DataFrame, rows: int = 7) -> DataFrame:
    """Daily rate per tier with a rolling rate over the row and up to ``rows - 1`` before it."""
    daily = daily_tier_stats(totals)
    w = Window.partitionBy("city_tier").orderBy("order_day")
    frame = w.rowsBetween(-(rows - 1), 0)
    out = (
        daily.withColumn("rolling_7d_orders", F.sum("daily_orders").over(frame).cast("long"))
        .withColumn("rolling_7d_rtos", F.sum("daily_rtos").over(frame).cast("long"))
        .withColumn("rolling_7d_rto_rate_pct", pct_half_up("rolling_7d_rtos", "rolling_7d_orders"))
        .withColumn("_prev", F.lag("rolling_7d_rto_rate_pct").over(w))
    )
    return out.select(
        "city_tier", "order_day", "daily_orders",
        pct_half_up("daily_rtos", "daily_orders").alias("daily_rto_rate_pct"),
        "rolling_7d_orders", "rolling_7d_rtos", "rolling_7d_rto_rate_pct",
        pct_change_half_up("rolling_7d_rtos", "rolling_7d_orders", "_prev").alias("rolling_rate_change_vs_prior_day_pp"),
    )


def rolling_calendar_rate(totals: DataFrame, days: int = 7, rise_pp: float = 3.0) -> DataFrame:
    """Rolling rate over calendar days, empty days filled with 0, and a rise flag.

    A per-tier day spine from the first to the last order day is exploded from
    the daily table (bounded by the calendar), so the row frame spans days.
    """
    daily = daily_tier_stats(totals)
    spine = daily.groupBy("city_tier").agg(F.min("order_day").alias("_lo"), F.max("order_day").alias("_hi")).select(
        "city_tier", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("order_day"))
    filled = spine.join(daily, ["city_tier", "order_day"], "left").select(
        "city_tier", "order_day",
        F.coalesce("daily_orders", F.lit(0)).cast("long").alias("daily_orders"),
        F.coalesce("daily_rtos", F.lit(0)).cast("long").alias("daily_rtos"))
    w = Window.partitionBy("city_tier").orderBy("order_day")
    frame = w.rowsBetween(-(days - 1), 0)
    out = (
        filled.withColumn("rolling_7d_orders", F.sum("daily_orders").over(frame).cast("long"))
        .withColumn("rolling_7d_rtos", F.sum("daily_rtos").over(frame).cast("long"))
        .withColumn("rolling_7d_rto_rate_pct", pct_half_up("rolling_7d_rtos", "rolling_7d_orders"))
        .withColumn("_prev", F.lag("rolling_7d_rto_rate_pct").over(w))
        .withColumn("change_pp", pct_change_half_up("rolling_7d_rtos", "rolling_7d_orders", "_prev"))
    )
    return out.select(
        "city_tier", "order_day", "daily_orders", "daily_rtos", "rolling_7d_orders", "rolling_7d_rtos",
        "rolling_7d_rto_rate_pct", "change_pp", (F.col("change_pp") > rise_pp).alias("rise_flag"),
    )


def loss_by_grain(totals: DataFrame) -> DataFrame:
    """Orders, RTOs, rate and loss overall, by payment method and by tier, in one scan.

    Grouping sets expand each row once per grain.  The Overall row is re-derived
    with a global aggregate over the (tiny) grouped result, so it exists even
    when there are no orders.
    """
    gs = totals.select("payment_method", "city_tier", "orders", "rtos").groupingSets(
        [[], ["payment_method"], ["city_tier"]], "payment_method", "city_tier"
    ).agg(
        F.sum("orders").alias("total_orders"), F.sum("rtos").alias("total_rtos"),
        F.grouping_id().alias("_gid"),
    )
    per_grain = gs.filter(F.col("_gid") != 3).select(
        F.when(F.col("_gid") == 1, "By Payment Method").otherwise("By City Tier").alias("grain"),
        F.when(F.col("_gid") == 1, F.col("payment_method")).otherwise(F.col("city_tier")).alias("grain_value"),
        "total_orders", "total_rtos")
    overall = gs.filter(F.col("_gid") == 3).agg(
        F.coalesce(F.sum("total_orders"), F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce(F.sum("total_rtos"), F.lit(0)).cast("long").alias("total_rtos"),
    ).select(F.lit("Overall").alias("grain"), F.lit(None).cast("string").alias("grain_value"),
             "total_orders", "total_rtos")
    rows = overall.unionByName(per_grain)
    return rows.select(
        "grain", "grain_value", "total_orders", "total_rtos",
        pct_half_up("total_rtos", "total_orders").alias("rto_rate_pct"),
        (F.col("total_rtos") * RTO_LOSS_INR).cast("long").alias("total_rto_loss_inr"),
        pct_half_up("total_rtos", "total_orders").alias("rto_loss_per_order_inr"),
    )


def slice_predicate(predicate: Mapping[str, Sequence[str]]) -> F.Column:
    cond = F.lit(True)
    for column, values in predicate.items():
        cond = cond & F.coalesce(F.col(column).isin(*values), F.lit(False))
    return cond


def cohort_slice(orders: DataFrame, predicate: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Orders whose value in each named column is one of its allowed values."""
    pred = RISKY_COHORT if predicate is None else predicate
    return orders.filter(slice_predicate(pred)).select(
        "order_id", *COHORT_KEYS, "order_value_inr", "rto_status")


def rto_rate_profile(totals: DataFrame, cohort: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Overall, CoD, prepaid and one-cohort rates in one row (one scan, one global aggregate)."""
    in_cohort = slice_predicate(RISKY_COHORT if cohort is None else cohort)

    def count(where: F.Column = F.lit(True)) -> F.Column:
        return F.coalesce(F.sum(F.when(where, F.col("orders"))), F.lit(0))

    def rate(where: F.Column = F.lit(True)) -> F.Column:
        return F.try_divide(F.sum(F.when(where, F.col("rtos"))).cast("double"), count(where))

    return totals.agg(
        count().alias("total_orders"),
        rate().alias("overall_rto_rate"),
        rate(F.col("payment_method") == "CoD").alias("cod_rto_rate"),
        rate(F.col("payment_method") == "Prepaid").alias("prepaid_rto_rate"),
        count(in_cohort).alias("cohort_orders"),
        rate(in_cohort).alias("cohort_rto_rate"),
    )


def _clean_cte() -> str:
    from codshield.operators.cleaning import CLEAN_ORDERS_SQL

    return CLEAN_ORDERS_SQL


# Reference SQL (DuckDB) for per-cohort RTO statistics.  Rates are exact
# integer ratios rounded half away from zero: (20000 k + n) // (2 n) / 100.
COHORT_RTO_STATS_SQL = f"""
WITH clean AS ({_clean_cte()}), c AS (
    SELECT payment_method, city_tier, item_category, time_of_day, count(*) AS n,
           sum(CASE WHEN rto_status THEN 1 ELSE 0 END) AS k, sum(order_value_inr) AS v
    FROM clean GROUP BY ALL)
SELECT payment_method, city_tier, item_category, time_of_day, CAST(n AS BIGINT) AS order_count,
       CAST(k AS BIGINT) AS rto_count, CAST((20000 * k + n) // (2 * n) AS DOUBLE) / 100 AS rto_rate_pct,
       CAST((2 * v + n) // (2 * n) AS DOUBLE) AS avg_order_value, CAST(100 * k AS BIGINT) AS estimated_rto_loss_inr
FROM c
"""

# Reference SQL (DuckDB) for cohorts above the volume floor (floor 1000).
SIGNIFICANT_COHORTS_SQL = f"""
SELECT payment_method, city_tier, item_category, time_of_day, order_count, rto_count, rto_rate_pct,
       round(100 * (rto_count / order_count - 1.96 * sqrt((rto_count / order_count) * (1 - rto_count / order_count)
             / order_count)), 2) AS rto_rate_lower_bound_95ci_pct,
       avg_order_value, estimated_rto_loss_inr
FROM ({COHORT_RTO_STATS_SQL}) AS s WHERE order_count >= 1000
"""

# Reference SQL (DuckDB) for the five riskiest significant cohorts.
TOP_RISK_COHORTS_SQL = f"""
SELECT * FROM ({SIGNIFICANT_COHORTS_SQL}) AS s
ORDER BY rto_rate_pct DESC, payment_method, city_tier, item_category, time_of_day LIMIT 5
"""

# Reference SQL (DuckDB) for the seven-row rolling RTO trend per tier.
ROLLING_RTO_TREND_SQL = f"""
WITH clean AS ({_clean_cte()}), d AS (
    SELECT city_tier, CAST(order_date AS DATE) AS order_day, count(*) AS n,
           sum(CASE WHEN rto_status THEN 1 ELSE 0 END) AS k FROM clean GROUP BY ALL
), r AS (
    SELECT *, sum(n) OVER w AS sn, sum(k) OVER w AS sk FROM d
    WINDOW w AS (PARTITION BY city_tier ORDER BY order_day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
), q AS (
    SELECT *, CAST((20000 * sk + sn) // (2 * sn) AS BIGINT) AS rr FROM r
), c AS (
    SELECT *, CAST(10000 * sk - sn * lag(rr) OVER (PARTITION BY city_tier ORDER BY order_day) AS BIGINT) AS over FROM q
)
SELECT city_tier, order_day, CAST(n AS BIGINT) AS daily_orders,
       CAST((20000 * k + n) // (2 * n) AS DOUBLE) / 100 AS daily_rto_rate_pct,
       CAST(sn AS BIGINT) AS rolling_7d_orders, CAST(sk AS BIGINT) AS rolling_7d_rtos, rr / 100 AS rolling_7d_rto_rate_pct,
       sign(over) * CAST((2 * abs(over) + sn) // (2 * sn) AS DOUBLE) / 100 AS rolling_rate_change_vs_prior_day_pp
FROM c
"""

# Reference SQL (DuckDB) for RTO loss overall, by payment method and by tier.
LOSS_BY_GRAIN_SQL = f"""
WITH clean AS ({_clean_cte()}), b AS (
    SELECT payment_method, city_tier, CASE WHEN rto_status THEN 1 ELSE 0 END AS r FROM clean
), g AS (
    SELECT 'Overall' AS grain, CAST(NULL AS VARCHAR) AS grain_value, count(*) AS n, coalesce(sum(r), 0) AS k FROM b
    UNION ALL SELECT 'By Payment Method', payment_method, count(*), sum(r) FROM b GROUP BY payment_method
    UNION ALL SELECT 'By City Tier', city_tier, count(*), sum(r) FROM b GROUP BY city_tier
)
SELECT grain, grain_value, CAST(n AS BIGINT) AS total_orders, CAST(k AS BIGINT) AS total_rtos,
       CASE WHEN n > 0 THEN CAST((20000 * k + n) // (2 * n) AS DOUBLE) / 100 END AS rto_rate_pct,
       CAST(100 * k AS BIGINT) AS total_rto_loss_inr,
       CASE WHEN n > 0 THEN CAST((20000 * k + n) // (2 * n) AS DOUBLE) / 100 END AS rto_loss_per_order_inr
FROM g
"""

# Reference SQL (DuckDB) for the one-row rate profile.
RTO_RATE_PROFILE_SQL = f"""
WITH clean AS ({_clean_cte()}), b AS (
    SELECT *, CASE WHEN rto_status THEN 1.0 ELSE 0.0 END AS r,
           payment_method = 'CoD' AND city_tier = 'Tier 3' AND item_category = 'Electronics'
               AND time_of_day = 'Late_Night' AS in_cohort FROM clean)
SELECT CAST(count(*) AS BIGINT) AS total_orders, avg(r) AS overall_rto_rate,
       avg(r) FILTER (WHERE payment_method = 'CoD') AS cod_rto_rate,
       avg(r) FILTER (WHERE payment_method = 'Prepaid') AS prepaid_rto_rate,
       CAST(count(*) FILTER (WHERE in_cohort) AS BIGINT) AS cohort_orders,
       avg(r) FILTER (WHERE in_cohort) AS cohort_rto_rate
FROM b
"""

# Reference SQL (DuckDB) for the default cohort slice.
COHORT_SLICE_SQL = f"""
SELECT order_id, payment_method, city_tier, item_category, time_of_day, order_value_inr, rto_status
FROM ({_clean_cte()}) AS clean
WHERE payment_method = 'CoD' AND city_tier = 'Tier 3' AND item_category = 'Electronics' AND time_of_day = 'Late_Night'
"""
