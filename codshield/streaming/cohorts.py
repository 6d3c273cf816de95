"""Daily totals per cohort, kept current as the order feed arrives.

Three tables, each merged by key, so a delivery that is applied again changes nothing:

* versions: the latest version of each order in every cohort that it was ever sent for;
* orders: what each order adds to each of these cohorts (nothing to a former one);
* totals: the sums, added up anew for the cohorts that a delivery touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codshield.operators import cleaning
from codshield.sources.tables import read_stream
from codshield.streaming.jobs import StreamPaths
from codshield.streaming.upsert import read_current, run_available, upsert

COHORT = ["order_day", "payment_method", "city_tier", "item_category", "time_of_day"]
TOTALS = ["orders", "rtos", "unresolved_orders", "order_value_inr"]


def cohort_contributions(versions: DataFrame) -> DataFrame:
    """What each order adds to every cohort it was ever sent for: its latest version counts, if it is valid."""
    latest = versions.groupBy("order_id").agg(F.max("ingested_at").alias("_latest"))
    counts = F.col("is_valid") & (F.col("ingested_at") == F.col("_latest"))
    one = lambda flag: F.when(counts & flag, 1).otherwise(0).cast("long")
    return versions.join(latest, "order_id").select(
        "order_id", *COHORT, one(F.lit(True)).alias("orders"), one(F.coalesce("rto_status", F.lit(False))).alias("rtos"),
        one(F.col("rto_status").isNull()).alias("unresolved_orders"), F.when(counts, F.col("order_value_inr")).otherwise(0).cast("long").alias("order_value_inr"))


def keep_cohort_totals(spark: SparkSession, source: str, paths: StreamPaths, max_files: int | None = None):
    """Apply the deliveries of orders that have arrived since the last call."""
    versions_table, orders_table, totals_table = (f"{paths.table}/{name}" for name in ("versions", "orders", "totals"))
    stream = read_stream(spark, source, "shop_orders", max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = cleaning.canonicalize_orders(batch).select(
            "order_id", F.to_date("order_date").alias("order_day"), *COHORT[1:], "ingested_at", "order_value_inr", "rto_status",
            F.col("_reason").isNull().alias("is_valid")).checkpoint()
        upsert(checked, versions_table, ["order_id", *COHORT], "ingested_at")
        seen = read_current(spark, versions_table, within=checked.select("order_id"))
        changed = cohort_contributions(seen).withColumn("batch", F.lit(batch_id)).checkpoint()
        upsert(changed, orders_table, ["order_id", *COHORT], "batch")
        touched = read_current(spark, orders_table, within=changed.select(*COHORT))
        totals = touched.groupBy(*COHORT).agg(*[F.sum(c).alias(c) for c in TOTALS])
        upsert(totals.withColumn("batch", F.lit(batch_id)), totals_table, COHORT, "batch")

    return run_available(stream.writeStream.foreachBatch(write), paths.checkpoint)


def read_cohort_totals(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Totals of the cohorts that have orders."""
    return read_current(spark, f"{paths.table}/totals").filter("orders > 0").select(*COHORT, *TOTALS)
