"""Shopper history as of each order, derived from the order log itself.

One reseller account can place a large share of all orders, so the running
counts are not a window over the whole user: each user's orders are cut into
day blocks, blocks are totalled and offset per user, and the final window runs
within a (user, day) block (see :func:`codshield.functions.ordered.keyed_running_totals`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codshield.functions.columns import round_half_even
from codshield.functions.ordered import keyed_running_totals

LTV_RTO_DISCOUNT = 0.4


def customer_history_asof(orders: DataFrame) -> DataFrame:
    """Per order: position, earlier RTOs and CoD history, running value, tenure, rate and LTV."""
    rto = F.when(F.col("rto_status"), 1).otherwise(0)
    cod = F.when(F.col("payment_method") == "CoD", 1).otherwise(0)
    base = orders.select(
        "order_id", "user_id", "order_date",
        rto.alias("_rto"), cod.alias("_cod"), (rto * cod).alias("_cod_rto"),
        F.col("order_value_inr").cast("long").alias("_value"),
    )
    run = keyed_running_totals(base, "user_id", ["order_date", "order_id"], ["_rto", "_cod", "_cod_rto", "_value"],
                               F.to_date("order_date"))
    hist = F.col("_pos").cast("int")
    earlier_rtos = (F.col("_rto_cum") - F.col("_rto")).cast("int")
    rate = round_half_even(earlier_rtos / hist, 3)
    ltv = F.greatest(F.lit(0), (F.rint(F.col("running_value") * (F.lit(1.0) - F.lit(LTV_RTO_DISCOUNT) * F.col("rto_rate"))
                                        / F.lit(10.0)) * 10).cast("long"))
    return (
        run.select(
            "order_id", "user_id",
            hist.alias("hist_orders"),
            earlier_rtos.alias("earlier_rtos"),
            (F.col("_cod_cum") - F.col("_cod")).cast("int").alias("earlier_cod_orders"),
            (F.col("_cod_rto_cum") - F.col("_cod_rto")).cast("int").alias("earlier_cod_rtos"),
            F.col("_value_cum").cast("long").alias("running_value"),
            (F.datediff(F.to_date("order_date"), F.col("_first_block")) + 1).cast("int").alias("tenure_days"),
            rate.alias("rto_rate"),
        )
        .withColumn("derived_ltv", ltv)
        .withColumn("is_first", F.col("hist_orders") == 1)
    )


def repeat_refusers(scored: DataFrame, history: DataFrame, min_refusals: int = 3) -> DataFrame:
    """Very High risk orders of shoppers with at least ``min_refusals`` earlier CoD returns."""
    very_high = scored.filter(F.col("risk_band") == "Very High").select("order_id", "user_id", "order_date",
                                                                         "risk_score")
    refusers = history.filter(F.col("earlier_cod_rtos") >= min_refusals).select("order_id", "earlier_cod_rtos")
    return very_high.join(refusers, "order_id")


def _clean_cte() -> str:
    from codshield.operators.cleaning import CLEAN_ORDERS_SQL

    return CLEAN_ORDERS_SQL


# Reference SQL (DuckDB) for history as of each order, from the order log.
CUSTOMER_HISTORY_ASOF_SQL = f"""
WITH clean AS ({_clean_cte()}), b AS (
    SELECT order_id, user_id, order_date, order_value_inr,
        CASE WHEN rto_status THEN 1 ELSE 0 END AS r, CASE WHEN payment_method = 'CoD' THEN 1 ELSE 0 END AS c
    FROM clean
), h AS (
    SELECT order_id, user_id,
        CAST(row_number() OVER w AS INTEGER) AS hist_orders,
        CAST(coalesce(sum(r) OVER e, 0) AS INTEGER) AS earlier_rtos,
        CAST(coalesce(sum(c) OVER e, 0) AS INTEGER) AS earlier_cod_orders,
        CAST(coalesce(sum(r * c) OVER e, 0) AS INTEGER) AS earlier_cod_rtos,
        CAST(sum(order_value_inr) OVER i AS BIGINT) AS running_value,
        CAST(date_diff('day', CAST(min(order_date) OVER u AS DATE), CAST(order_date AS DATE)) + 1 AS INTEGER)
            AS tenure_days
    FROM b
    WINDOW w AS (PARTITION BY user_id ORDER BY order_date, order_id),
           e AS (PARTITION BY user_id ORDER BY order_date, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           i AS (PARTITION BY user_id ORDER BY order_date, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           u AS (PARTITION BY user_id)
), q AS (SELECT *, round_even(earlier_rtos / hist_orders * 1000, 0) / 1000 AS rto_rate FROM h)
SELECT *, CAST(greatest(0, round_even(running_value * (1 - 0.4 * rto_rate) / 10, 0) * 10) AS BIGINT) AS derived_ltv,
       hist_orders = 1 AS is_first
FROM q
"""
