"""Streams fed in arrival order in two rounds (a stop and restart between them) equal their batch form."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from codshield.functions.economics import load_catalogue
from codshield.operators import cleaning, policy, scoring, telemetry
from codshield.streaming import jobs as sj
from tests.helpers import rows_of

PARTS = 4


def _stage(spark, base, table, order_col, scratch):
    """Split a table into PARTS files by arrival time; returns (source glob, writer of part i)."""
    df = spark.read.parquet(f"{base}/{table}.parquet")
    ranked = df.withColumn("_b", F.ntile(PARTS).over(Window.orderBy(order_col, *df.columns[:1])))
    src = f"{scratch}/{table}_src"

    def add(i):
        ranked.filter(F.col("_b") == i + 1).drop("_b").coalesce(1).write.parquet(f"{src}/b={i}")

    return f"{src}/b=*/*.parquet", add


def _two_rounds(run, add):
    add(0)
    add(1)
    run()
    add(2)
    add(3)
    run()
    run()


def _same(a, b, cols):
    assert sorted(rows_of(a.toPandas(), cols), key=str) == sorted(rows_of(b.toPandas(), cols), key=str)


def test_ingest_events_equals_dedupe(spark, sf001, scratch):
    src, add = _stage(spark, sf001, "checkout_events", "received_at", scratch)
    paths = sj.StreamPaths(f"{scratch}/ev_ckpt", f"{scratch}/ev_table")
    _two_rounds(lambda: sj.ingest_events(spark, src, paths, max_files=1), add)
    got = sj.read_events(spark, paths)
    want = telemetry.first_received(spark.read.parquet(f"{sf001}/checkout_events.parquet")).select(*sj.EVENT_TABLE_COLUMNS)
    assert got.count() == got.select("event_id").distinct().count()
    _same(got, want, sj.EVENT_TABLE_COLUMNS)


def test_upsert_orders_equals_ingest(spark, sf001, scratch):
    src, add = _stage(spark, sf001, "shop_orders", "ingested_at", scratch)
    paths = sj.StreamPaths(f"{scratch}/o_ckpt", f"{scratch}/o_table")
    _two_rounds(lambda: sj.upsert_orders(spark, src, paths, max_files=1), add)
    got = sj.read_clean_orders(spark, paths).select(*cleaning.CLEAN_ORDER_COLUMNS)
    want = cleaning.clean_orders(spark.read.parquet(f"{sf001}/shop_orders.parquet"))
    _same(got, want, cleaning.CLEAN_ORDER_COLUMNS)
    quarantined = sj.read_quarantine(spark, paths).select("order_id")
    want_q = cleaning.quarantined_orders(spark.read.parquet(f"{sf001}/shop_orders.parquet")).select("order_id")
    _same(quarantined, want_q, ["order_id"])


def test_checkout_decisions_equal_batch_policy(spark, sf001, scratch):
    src, add = _stage(spark, sf001, "shop_orders", "ingested_at", scratch)
    paths = sj.StreamPaths(f"{scratch}/d_ckpt", f"{scratch}/d_table")
    clean = cleaning.clean_orders(spark.read.parquet(f"{sf001}/shop_orders.parquet"))
    thresholds = policy.thresholds_of(scoring.with_scorecard(clean))
    actions = load_catalogue(spark.read.parquet(f"{sf001}/intervention_catalogue.parquet"))
    versions = policy.supported_app_versions(spark.read.parquet(f"{sf001}/app_releases.parquet"))
    _two_rounds(lambda: sj.checkout_decisions(spark, src, paths, actions, thresholds, versions, max_files=1), add)
    got = sj.read_decisions(spark, paths)
    want = policy.with_checkout_policy(scoring.with_scorecard(clean, include_attempts=False), actions, thresholds,
                                       versions).select("order_id", "risk_score", "risk_band", "action", "reason")
    _same(got, want, ["order_id", "risk_score", "risk_band", "action", "reason"])
    assert got.filter(F.col("action") == "COD_Restriction").count() == 0


def test_outcome_join_equals_batch_join(spark, sf001, scratch):
    osrc, oadd = _stage(spark, sf001, "shop_orders", "ingested_at", scratch)
    esrc, eadd = _stage(spark, sf001, "checkout_events", "received_at", scratch)
    paths = sj.StreamPaths(f"{scratch}/j_ckpt", f"{scratch}/j_table")

    def add(i):
        oadd(i)
        eadd(i)

    _two_rounds(lambda: sj.outcome_join(spark, osrc, esrc, paths, max_files=2), add)
    got = sj.read_outcome_join(spark, paths)
    clean = cleaning.clean_orders(spark.read.parquet(f"{sf001}/shop_orders.parquet"))
    ev = telemetry.first_received(spark.read.parquet(f"{sf001}/checkout_events.parquet").filter(
        (F.col("event_type") == "order_delivery_outcome") & F.col("props.order_id").isNotNull()))
    cond = ((clean["order_id"] == ev["props.order_id"]) & (ev["event_time"] >= clean["order_date"])
            & (ev["event_time"] <= clean["order_date"] + F.expr("INTERVAL 30 DAYS")))
    want = clean.join(ev, cond).select(
        clean["order_id"], "event_id", "order_date", "event_time", "payment_method", F.col("props.outcome").alias("outcome"),
        F.col("props.rto_reason_code").alias("rto_reason_code"),
        F.floor((F.unix_micros(F.col("event_time").cast("timestamp")) - F.unix_micros(F.col("order_date").cast("timestamp")))
                / F.lit(86_400_000_000)).cast("int").alias("days_to_outcome"))
    _same(got, want, sj.OUTCOME_JOIN_COLUMNS)


def test_guardrail_monitor_equals_batch(spark, sf01, scratch):
    src, add = _stage(spark, sf01, "checkout_events", "received_at", scratch)
    paths = sj.StreamPaths(f"{scratch}/g_ckpt", f"{scratch}/g_sessions")
    _two_rounds(lambda: sj.guardrail_monitor(spark, src, paths, max_files=1), add)
    cols = ["day", "experiment_variant", "ended_sessions", "abandoned_sessions", "abandonment_rate_pct",
            "emergency_flag"]
    got = sj.read_guardrail_days(spark, paths)
    want = sj.batch_daily_abandonment(spark.read.parquet(f"{sf01}/checkout_events.parquet"))
    assert want.count() > 0
    _same(got, want, cols)
    newest = got.agg(F.max("day")).first()[0]
    is_open = {r.day: not r.is_final for r in got.collect()}
    assert is_open == {day: (newest - day).days < 5 for day in is_open}
    sj.guardrail_monitor(spark, src, paths, ended=True)
    assert sj.read_guardrail_days(spark, paths).filter("NOT is_final").isEmpty()


def _order(spark, base, **values):
    """A clean order of the given table with some values replaced."""
    one = cleaning.clean_orders(spark.read.parquet(f"{base}/shop_orders.parquet")).select("order_id").first()[0]
    rows = spark.read.parquet(f"{base}/shop_orders.parquet").filter(F.col("order_id") == one).limit(1)
    return rows.withColumns({c: F.lit(v).cast(rows.schema[c].dataType) for c, v in values.items()})


def test_outcome_pair_is_withdrawn_when_its_order_moves(spark, sf001, scratch):
    outcome = spark.read.parquet(f"{sf001}/checkout_events.parquet").filter("event_type = 'order_delivery_outcome'").limit(1)
    outcome = outcome.withColumn("event_time", F.lit("2024-01-15").cast("timestamp_ntz")) \
        .withColumn("props", F.col("props").withField("order_id", F.lit("ORD1")))
    outcome.write.parquet(f"{scratch}/events")
    deliver = lambda n, date, arrived: _order(spark, sf001, order_id="ORD1", order_date=date, ingested_at=arrived).write.parquet(f"{scratch}/orders/n={n}")
    paths = sj.StreamPaths(f"{scratch}/ckpt", f"{scratch}/table")

    def pairs():
        sj.outcome_join(spark, f"{scratch}/orders/n=*", f"{scratch}/events", paths)
        return [(str(r.order_date)[:10], r.days_to_outcome) for r in sj.read_outcome_join(spark, paths).collect()]

    deliver(1, "2024-01-10", "2024-01-11")
    assert pairs() == [("2024-01-10", 5)]
    deliver(2, "2024-03-01", "2024-03-02")  # a correction: the outcome came before the order
    assert pairs() == []
    assert pairs() == []
    deliver(3, "2024-01-12", "2024-03-03")
    assert pairs() == [("2024-01-12", 3)]
