"""Shopper risk profiles kept current from the order feed and checkout telemetry as both arrive.

Three tables, each merged by key, so a batch that runs again after a stop changes nothing:

* facts: the latest version of each order under each shopper it was ever sent for, and
  its outcome events;
* orders: what each order adds to each of these shoppers (nothing to a former one);
* shoppers: the sums, computed anew for the shoppers that a batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codshield.functions.columns import div_half_even
from codshield.operators import cleaning
from codshield.sources.tables import read_stream
from codshield.streaming.jobs import StreamPaths
from codshield.streaming.upsert import read_current, run_available, upsert

FACTS = ("order_id string, user_id string, event_id long, arrived timestamp_ntz, order_date timestamp_ntz, is_valid boolean, is_cod boolean, "
         "value long, rto_status boolean, event_time timestamp_ntz, outcome string, reason string")
COUNTS = ["orders", "cod_orders", "rtos", "cod_rtos", "cod_refusals", "total_value_inr"]


def _facts(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Orders and outcome events as rows of one stream."""
    checked = cleaning.canonicalize_orders(orders).select(
        "order_id", "user_id", F.col("ingested_at").alias("arrived"), "order_date", F.col("_reason").isNull().alias("is_valid"),
        (F.col("payment_method") == "CoD").alias("is_cod"), F.col("order_value_inr").alias("value"), "rto_status")
    outcomes = events.filter("event_type = 'order_delivery_outcome' AND props.order_id IS NOT NULL").select(
        F.col("props.order_id").alias("order_id"), "event_id", F.col("received_at").alias("arrived"), "event_time",
        F.col("props.outcome").alias("outcome"), F.col("props.rto_reason_code").alias("reason"))
    return checked.unionByName(outcomes, allowMissingColumns=True).select(*[f.split()[0] for f in FACTS.split(", ")])


def order_contributions(facts: DataFrame) -> DataFrame:
    """What each order adds to each shopper it was ever sent for: its counts for the current one, zeros for the others."""
    per_order = facts.groupBy("order_id").agg(
        F.max(F.when(F.col("event_id").isNull(), F.struct("arrived", "user_id"))).alias("current"),
        F.max(F.when(F.col("event_id").isNotNull(), F.struct("event_time", "event_id", "outcome", "reason"))).alias("heard"))
    rows = facts.filter("event_id IS NULL").join(per_order, "order_id")
    label = F.when(F.col("heard").isNull(), F.col("rto_status")).otherwise(F.col("heard.outcome") == "RTO")
    counts = F.col("is_valid") & (F.col("user_id") == F.col("current.user_id"))
    returned = F.coalesce(label, F.lit(False))
    refused = F.coalesce(F.col("heard.reason") == "customer_refused", F.lit(False))
    one = lambda flag: F.when(counts & flag, 1).otherwise(0).cast("long")
    return rows.select(
        "user_id", "order_id", one(F.lit(True)).alias("orders"), one(F.col("is_cod")).alias("cod_orders"), one(returned).alias("rtos"),
        one(returned & F.col("is_cod")).alias("cod_rtos"), one(returned & F.col("is_cod") & refused).alias("cod_refusals"),
        F.when(counts, F.col("value")).otherwise(0).cast("long").alias("total_value_inr"), F.when(counts, F.col("order_date")).alias("last_order_date"))


def shopper_profiles(contributions: DataFrame, review_refusals: int) -> DataFrame:
    """Sums per shopper, with the return rate, the discounted lifetime value and the mark for manual review."""
    sums = contributions.groupBy("user_id").agg(*[F.sum(c).alias(c) for c in COUNTS], F.max("last_order_date").alias("last_order_date"))
    per_mille = F.when(F.col("orders") > 0, div_half_even(1000 * F.col("rtos"), F.col("orders"))).otherwise(0)
    # total x (1 - 0.4 x rate) in tens, with the rate in thousandths.
    tens = div_half_even(F.col("total_value_inr") * (2500 - F.col("_rate")), F.lit(25_000))
    return sums.withColumn("_rate", per_mille).select(
        "user_id", *COUNTS, (F.col("_rate") / 1000).alias("rto_rate"), (10 * tens).cast("long").alias("lifetime_value_inr"),
        "last_order_date", (F.col("cod_refusals") >= review_refusals).alias("manual_review"))


def keep_shopper_profiles(spark: SparkSession, orders_source: str, events_source: str, paths: StreamPaths,
                          review_refusals: int = 3, max_files: int | None = None):
    """Process what has arrived in both sources since the last call.

    Rows may arrive in any order: an outcome waits in the facts for its order.
    """
    facts_table, orders_table, shoppers_table = (f"{paths.table}/{name}" for name in ("facts", "orders", "shoppers"))
    stream = _facts(read_stream(spark, orders_source, "shop_orders", max_files), read_stream(spark, events_source, "checkout_events", max_files))
    arrived = F.unix_micros(F.col("arrived").cast("timestamp"))
    # The latest version of an order wins, but the first received copy of an event.
    version = F.when(F.col("event_id").isNull(), arrived).otherwise(-arrived)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.checkpoint()
        upsert(batch, facts_table, ["order_id", "user_id", "event_id"], version)
        changed = order_contributions(read_current(spark, facts_table, within=batch.select("order_id"))) \
            .withColumn("batch", F.lit(batch_id)).checkpoint()
        upsert(changed, orders_table, ["order_id", "user_id"], "batch")
        touched = read_current(spark, orders_table, within=changed.select("user_id"))
        upsert(shopper_profiles(touched, review_refusals).withColumn("batch", F.lit(batch_id)), shoppers_table, ["user_id"], "batch")

    return run_available(stream.writeStream.foreachBatch(write), paths.checkpoint)


def read_shopper_profiles(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Profiles of all shoppers who have orders."""
    profiles = read_current(spark, f"{paths.table}/shoppers").filter("orders > 0")
    return profiles.select("user_id", *COUNTS, "rto_rate", "lifetime_value_inr", "last_order_date", "manual_review")
