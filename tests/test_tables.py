"""Stored tables: cohort totals however the feed is cut, and CSV exports read back."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql import functions as F

from codshield.functions.columns import canonical_tier
from codshield.operators import cleaning, reports
from codshield.plans import jobs
from codshield.sources.sinks import export_csv, write_table
from codshield.streaming import cohorts
from codshield.streaming.jobs import StreamPaths, read_quarantine


def _totals_at_once(orders):
    one = lambda flag: F.count(F.when(flag, 1))
    return cleaning.clean_orders(orders).groupBy(F.to_date("order_date").alias("order_day"), *cohorts.COHORT[1:]).agg(
        F.count("*"), one(F.col("rto_status")), one(F.col("rto_status").isNull()), F.sum("order_value_inr"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_cohort_totals_follow_any_order_of_deliveries(spark, sf001, scratch):
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    later = F.col("ingested_at") + F.expr("INTERVAL 40 DAYS")
    number = F.substring("order_id", 4, 20).cast("long")
    moved = orders.filter(number % 9 == 0).withColumns({"ingested_at": later, "city_tier": F.lit("Tier 1"), "order_date": F.lit("2024-02-29").cast("timestamp_ntz")})
    broken = orders.filter(number % 9 == 1).withColumns({"ingested_at": later, "order_value_inr": F.lit(0).cast("long")})
    feed = orders.union(moved).union(broken).withColumn("_part", F.ntile(3).over(Window.orderBy(F.xxhash64("order_id", "ingested_at"))))
    paths = StreamPaths(f"{scratch}/checkpoint", f"{scratch}/table")
    for parts in ([1], [2, 3], [1]):  # the first one is delivered twice
        for part in parts:
            feed.filter(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        cohorts.keep_cohort_totals(spark, f"{scratch}/feed", paths, max_files=1)
        so_far = spark.read.parquet(f"{scratch}/feed")
        assert _rows(cohorts.read_cohort_totals(spark, paths)) == _rows(_totals_at_once(so_far))
    stats = reports.cohort_rto_stats(cohorts.read_cohort_totals(spark, paths))
    assert _rows(stats) == _rows(reports.cohort_rto_stats(reports.cohort_totals(cleaning.clean_orders(so_far))))


def test_jobs_read_stored_orders_and_merge_new_files(spark, sf001, scratch):
    feed = f"{scratch}/shop_orders.parquet"
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    orders.filter("ingested_at < '2024-07-01'").coalesce(1).write.parquet(feed)
    first = jobs.ingest_orders(spark, scratch)
    stored = set(first.inputFiles())
    assert _rows(first) == _rows(cleaning.clean_orders(spark.read.parquet(feed)))
    assert all("/order_day=2024-" in f for f in stored)
    # A later job reads what is stored and cleans nothing again.
    for job in (jobs.ingest_orders, jobs.scorecard_risk, jobs.cohort_slice):
        assert set(job(spark, scratch).inputFiles()) <= stored
    assert not any("shop_orders" in f for f in jobs.report_loss_by_grain(spark, scratch).inputFiles())

    late = orders.filter("ingested_at < '2024-07-01'").limit(40).withColumns({
        "ingested_at": F.lit("2025-01-01").cast("timestamp_ntz"), "city_tier": F.lit(" Tier 9"), "order_date": F.lit("2024-12-30").cast("timestamp_ntz")})
    orders.filter("ingested_at >= '2024-07-01'").union(late).coalesce(1).write.mode("append").parquet(feed)
    second = jobs.ingest_orders(spark, scratch)
    assert stored < set(second.inputFiles())
    whole = spark.read.parquet(feed)
    assert _rows(second) == _rows(cleaning.clean_orders(whole))
    held = read_quarantine(spark, jobs.feed_paths(spark, "orders", scratch)).select("order_id", "reason", "city_tier", "order_date")
    assert _rows(held) == _rows(cleaning.quarantined_orders(whole).select("order_id", "reason", *[
        F.when(F.col("reason") == "unknown_city_tier", F.col("city_tier")).otherwise(canonical_tier("city_tier"))], "order_date"))
    assert held.filter("city_tier = ' Tier 9'").count() == late.select("order_id").distinct().count()


def test_a_replaced_feed_file_starts_anew(spark, sf001, scratch):
    orders = pq.read_table(f"{sf001}/shop_orders.parquet")
    for size in (50, 20):
        pq.write_table(orders.slice(0, size), f"{scratch}/shop_orders.parquet")
        assert jobs.ingest_orders(spark, scratch).count() == cleaning.clean_orders(spark.read.parquet(f"{scratch}/shop_orders.parquet")).count()


def test_export_keeps_every_value_and_the_order(spark, scratch):
    texts = ["plain", "", None, 'a "quoted", text', "back\\slash", 'ends with \\"', "two\nlines", "two\r\nlines", " spaces ", "नमस्ते", '"', ","]
    start = dt.datetime(2024, 1, 31, 23, 59, 59)
    rows = [(n, text, start - dt.timedelta(hours=n, microseconds=500_000 * (n % 2)), n / 7 if n % 3 else None, n % 2 == 0) for n, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "id long, text string, at timestamp_ntz, share double, flag boolean").repartition(4)
    export_csv(table.limit(3), f"{scratch}/export", ["at"])
    read = export_csv(table, f"{scratch}/export", ["at", "id"], file_rows=3)
    found = sorted(tuple(r) for r in read.collect())
    assert [r[0] for r in found] == list(range(1, len(texts) + 1))
    assert [r[1:] for r in found] == sorted(rows, key=lambda r: r[2])
    newest = max(Path(f"{scratch}/export").glob("version=*"))
    files = sorted(newest.glob("*.csv"))
    assert len(files) > 1 and files[0].read_text().startswith("id,text,at,share,flag\n")
    lines = "".join(f.read_text() for f in files)
    assert "2024-01-31 23:59:59," in lines and "2024-01-31 22:59:58.5," in lines


def test_a_folder_gets_few_files_however_many_tasks_write(spark, scratch):
    rows = spark.range(900).repartition(9).select("id", (F.col("id") % 3).alias("day"))
    write_table(rows, f"{scratch}/days", ["day"])
    stored = spark.read.parquet(f"{scratch}/days")
    assert len(stored.inputFiles()) == 3 and stored.distinct().count() == 900
