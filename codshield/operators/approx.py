"""Bounded-memory approximate aggregates for dashboards over large order volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10_000


def daily_active_buyers_approx(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Orders (exact) and distinct buyers (HyperLogLog++, relative error ``rsd``) per day and tier."""
    return orders.groupBy(F.to_date("order_date").alias("order_day"), "city_tier").agg(
        F.count(F.lit(1)).alias("orders"), F.approx_count_distinct("user_id", rsd).alias("approx_buyers"))


def order_value_quantiles_approx(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of order value per category (rank error about n / accuracy)."""
    q = F.percentile_approx("order_value_inr", [0.5, 0.9, 0.99], accuracy)
    agg = orders.groupBy("item_category").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return agg.select("item_category", "orders", *[F.col("_q")[i].cast("long").alias(n)
                                                   for i, n in enumerate(["p50", "p90", "p99"])])
