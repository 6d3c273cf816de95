"""Continuous jobs over the order feed and checkout telemetry.

Each job reads its source as a file stream, so new Parquet files are picked up
as they land, keeps its progress in a checkpoint, and writes through
``foreachBatch`` into tables that a restart can neither lose nor duplicate.
Zone-less timestamps become instants for watermarks (the session runs in UTC).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codshield.functions.columns import ntz_to_instant
from codshield.functions.economics import Action
from codshield.operators import cleaning, policy, scoring, telemetry
from codshield.sources.tables import read_stream
from codshield.streaming.upsert import append_new, read_current, run_available, table_exists, upsert


@dataclass(frozen=True)
class StreamPaths:
    """Where a stream keeps its checkpoint and its output table."""

    checkpoint: str
    table: str


# ---- events -------------------------------------------------------------------------------

EVENT_TABLE_COLUMNS = telemetry.TOP_LEVEL


def ingest_events(spark: SparkSession, source: str, paths: StreamPaths, max_files: int | None = None,
                  lookback_days: int = 1):
    """Land telemetry into an event table partitioned by event day, each event_id once.

    Within a batch the first received copy wins; against earlier batches only
    rows received up to ``lookback_days`` before the batch are checked, since a
    re-delivery lands within minutes of its first copy.
    """
    stream = read_stream(spark, source, "checkout_events", max_files).select(*EVENT_TABLE_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        firsts = telemetry.first_received(batch).withColumn("event_day", F.to_date("event_time"))
        lo = batch.agg(F.min("received_at")).first()[0]
        lookback = None
        if lo is not None:
            lookback = F.col("received_at") >= F.lit(lo) - F.expr(f"INTERVAL {lookback_days} DAYS")
        append_new(firsts, paths.table, "event_id", "event_day", lookback)

    return run_available(stream.writeStream.foreachBatch(write), paths.checkpoint)


def read_events(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.parquet(paths.table).select(*EVENT_TABLE_COLUMNS)


# ---- orders --------------------------------------------------------------------------------

ORDER_TABLE_COLUMNS = ["order_id", "user_id", "order_date", "city_tier", "item_category", "payment_method",
                       "order_value_inr", "rto_status", "ingested_at"]


def _checked_orders(batch: DataFrame) -> DataFrame:
    """Latest version per order within the batch, canonicalised, with validity."""
    latest = cleaning.canonicalize_orders(cleaning.latest_versions(batch, per_column=False))
    return latest.withColumn("is_valid", F.col("_reason").isNull()).withColumnRenamed("_reason", "reason")


def upsert_orders(spark: SparkSession, source: str, paths: StreamPaths, max_files: int | None = None):
    """Keep the clean order table current; an order whose latest version is invalid is quarantined.

    The table keeps each order's latest version with ``is_valid`` and ``reason``: the
    clean orders are its valid rows, the quarantine its invalid ones, with the texts that
    no canonical value stands for.  Its files lie in folders by order day.
    The stream's checkpoint lists the files of the feed that are merged in, so each is
    cleaned once.
    """
    stream = read_stream(spark, source, "shop_orders", max_files)
    texts = ["city_tier", "item_category", "payment_method"]

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = _checked_orders(batch.withColumns({f"_{c}": F.col(c) for c in texts}))
        rows = checked.withColumns({c: F.coalesce(c, f"_{c}") for c in texts}) \
            .select(*cleaning.CLEAN_ORDER_COLUMNS, "is_valid", "reason", F.to_date("order_date").alias("order_day"))
        upsert(rows, paths.table, ["order_id"], "ingested_at", ["order_day"])

    return run_available(stream.writeStream.foreachBatch(write), paths.checkpoint)


def read_clean_orders(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_current(spark, paths.table, per_column=True).filter(F.col("is_valid"))


def read_quarantine(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_current(spark, paths.table, per_column=True).filter(~F.col("is_valid"))


def checkout_decisions(spark: SparkSession, source: str, paths: StreamPaths, actions: list[Action],
                       thresholds: policy.Thresholds, supported_versions: list[str], max_files: int | None = None):
    """Score arriving orders with the frozen scorecard (no delivery-attempts term) and decide.

    Thresholds, app versions and the catalogue are fixed before the stream starts.
    """
    stream = read_stream(spark, source, "shop_orders", max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = _checked_orders(batch)
        scored = scoring.with_scorecard(checked, include_attempts=False)
        decided = policy.with_checkout_policy(scored, actions, thresholds, supported_versions)
        rows = decided.select("order_id", "risk_score", "risk_band", "action", "reason", "ingested_at", "is_valid",
                              F.to_date("order_date").alias("order_day"))
        upsert(rows, paths.table, ["order_id"], "ingested_at")

    return run_available(stream.writeStream.foreachBatch(write), paths.checkpoint)


def read_decisions(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_current(spark, paths.table).filter(F.col("is_valid")).select(
        "order_id", "risk_score", "risk_band", "action", "reason")


# ---- outcome join --------------------------------------------------------------------------

def outcome_join(spark: SparkSession, orders_source: str, events_source: str, paths: StreamPaths,
                 order_delay: str = "60 days", event_delay: str = "4 days", horizon_days: int = 30,
                 max_files: int | None = None):
    """Match outcome events to orders within ``horizon_days`` of the order, as both arrive.

    Watermarks on both sides bound the join state.  Every order version and
    every copy of an event joins; the table ``pairs`` keeps for each order and event
    the pair of the latest order version and the first received copy.  The table
    ``orders`` keeps the latest version of every order, so a pair is withdrawn when a
    later version of its order no longer matches.
    """
    feed = read_stream(spark, orders_source, "shop_orders", max_files)

    def write_versions(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.select("order_id", "ingested_at"), f"{paths.table}/orders", ["order_id"], "ingested_at")

    run_available(feed.writeStream.foreachBatch(write_versions), f"{paths.checkpoint}/orders")
    orders = cleaning.canonicalize_orders(feed).select(
        "order_id", "order_date", "payment_method", "ingested_at", F.col("_reason").isNull().alias("is_valid"),
        ntz_to_instant("order_date").alias("_ot")).withWatermark("_ot", order_delay)
    events = read_stream(spark, events_source, "checkout_events", max_files)
    events = events.filter((F.col("event_type") == "order_delivery_outcome") & F.col("props.order_id").isNotNull()) \
        .select("event_id", "event_time", "received_at", F.col("props.order_id").alias("_eo"),
                F.col("props.outcome").alias("outcome"), F.col("props.rto_reason_code").alias("rto_reason_code"),
                ntz_to_instant("event_time").alias("_et")).withWatermark("_et", event_delay)
    cond = ((orders["order_id"] == events["_eo"]) & (events["_et"] >= orders["_ot"])
            & (events["_et"] <= orders["_ot"] + F.expr(f"INTERVAL {horizon_days} DAYS")))
    joined = orders.join(events, cond, "inner")
    days = F.floor((F.unix_micros("_et") - F.unix_micros("_ot")) / F.lit(86_400_000_000)).cast("int")
    out = joined.select("order_id", "event_id", "order_date", "event_time", "payment_method", "outcome",
                        "rto_reason_code", days.alias("days_to_outcome"), "ingested_at", "received_at", "is_valid",
                        F.to_date("order_date").alias("order_day"))
    # The latest order version wins; among copies of an event, the first received.
    version = F.struct(F.col("ingested_at"), (-F.unix_micros(F.col("received_at").cast("timestamp"))).alias("_r"))

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, f"{paths.table}/pairs", ["order_id", "event_id"], version)

    return run_available(out.writeStream.foreachBatch(write), f"{paths.checkpoint}/pairs")


OUTCOME_JOIN_COLUMNS = ["order_id", "event_id", "order_date", "event_time", "payment_method", "outcome",
                        "rto_reason_code", "days_to_outcome"]


def read_outcome_join(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Pairs of the latest order versions."""
    pairs = read_current(spark, f"{paths.table}/pairs").filter("is_valid")
    return pairs.join(read_current(spark, f"{paths.table}/orders"), ["order_id", "ingested_at"], "left_semi").select(*OUTCOME_JOIN_COLUMNS)


# ---- guardrail monitor ----------------------------------------------------------------------

def guardrail_monitor(spark: SparkSession, source: str, paths: StreamPaths, delay_days: int = 4, emergency_pp: float = 5.0,
                      max_files: int | None = None, ended: bool = False):
    """Daily abandonment per arm from live telemetry, with the emergency flag.

    A streaming aggregate keeps, per (day, arm, session), the session's latest
    ending event while the day is within the delay allowance.  Updated rows go into
    the table ``sessions``, and the days that they touch are counted anew in the table
    ``days``.  A day is provisional (``is_final`` false) until events arrive that are
    later than its end and the allowance, or until the stream has ended for good, which
    ``ended`` says.  Re-delivered copies change nothing, since the latest event is a maximum.
    """
    sessions, days = f"{paths.table}/sessions", f"{paths.table}/days"
    stream = read_stream(spark, source, "checkout_events", max_files)
    ends = stream.filter(F.col("event_type").isin("checkout_completed", "checkout_abandoned")
                         & F.col("experiment_variant").isNotNull()) \
        .withColumn("_et", ntz_to_instant("event_time")).withWatermark("_et", f"{delay_days} days")
    latest = ends.groupBy(F.window("_et", "1 day"), "experiment_variant", "order_session_id").agg(
        F.max(F.struct("event_time", "event_id", (F.col("event_type") == "checkout_abandoned").alias("abandoned")))
        .alias("last"))
    rows = latest.select(F.to_date(F.col("window.start")).alias("day"), "experiment_variant", "order_session_id",
                         "last")

    def close_days(before: Column) -> None:
        over = read_current(spark, days).filter(~F.col("is_final") & before)
        upsert(over.withColumn("is_final", F.lit(True)).withColumn("batch", F.col("batch") + 0.5), days, ["day", "experiment_variant"], "batch")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.checkpoint()
        newest = batch.agg(F.max("last.event_time")).first()[0]
        if newest is None:
            return
        upsert(batch, sessions, ["day", "experiment_variant", "order_session_id"], "last")
        touched = [r.day for r in batch.select("day").distinct().collect()]
        counted = daily_abandonment(read_current(spark, sessions, F.col("day").isin(*touched)), emergency_pp)
        upsert(counted.withColumn("is_final", F.lit(False)).withColumn("batch", F.lit(float(batch_id))), days, ["day", "experiment_variant"], "batch")
        close_days(F.date_add("day", 1 + delay_days) <= F.lit(newest))

    query = run_available(rows.writeStream.outputMode("update").foreachBatch(write), paths.checkpoint)
    if ended and table_exists(spark, days):
        close_days(F.lit(True))
    return query


def read_guardrail_days(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Counts and flag of each day and arm, and whether the day is final."""
    return read_current(spark, f"{paths.table}/days").drop("batch")


def daily_abandonment(session_days: DataFrame, emergency_pp: float = 5.0) -> DataFrame:
    """Per (day, arm): ended and abandoned sessions, rate, and the emergency flag of the day."""
    per_arm = session_days.groupBy("day", "experiment_variant").agg(
        F.count(F.lit(1)).alias("ended_sessions"),
        F.count(F.when(F.col("last.abandoned"), F.lit(1))).alias("abandoned_sessions"))
    per_arm = per_arm.withColumn("abandonment_rate_pct",
                                 F.lit(100.0) * F.col("abandoned_sessions") / F.col("ended_sessions"))
    per_day = per_arm.groupBy("day").agg(
        F.max(F.when(F.col("experiment_variant") == "Control", F.col("abandonment_rate_pct"))).alias("_c"),
        F.max(F.when(F.col("experiment_variant") == "Variant", F.col("abandonment_rate_pct"))).alias("_v"))
    flag = F.coalesce((F.col("_v") - F.col("_c")) > emergency_pp, F.lit(False))
    return per_arm.join(per_day.select("day", flag.alias("emergency_flag")), "day").select(
        "day", "experiment_variant", "ended_sessions", "abandoned_sessions", "abandonment_rate_pct", "emergency_flag")


def batch_daily_abandonment(events: DataFrame, emergency_pp: float = 5.0) -> DataFrame:
    """The same monitor computed in batch over all events."""
    ends = events.filter(F.col("event_type").isin("checkout_completed", "checkout_abandoned")
                         & F.col("experiment_variant").isNotNull())
    latest = ends.groupBy(F.to_date("event_time").alias("day"), "experiment_variant", "order_session_id").agg(
        F.max(F.struct("event_time", "event_id", (F.col("event_type") == "checkout_abandoned").alias("abandoned")))
        .alias("last"))
    return daily_abandonment(latest, emergency_pp)
