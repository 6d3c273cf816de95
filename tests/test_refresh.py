"""Upserts of changed rows, repeated refreshes, and results that must not depend on the order of the input."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from codshield.functions.columns import pct_change_half_up
from codshield.operators import telemetry
from codshield.plans import refresh
from codshield.sources.schemas import TABLE_SCHEMAS
from codshield.streaming.upsert import read_current, upsert


def test_rate_change_rounds_half_away_from_zero(spark):
    rows = spark.createDataFrame([(3, 32, 10.34), (3, 32, 8.41), (1, 4, 25.0), (0, 0, 1.0), (1, 3, None)], "k long, n long, before double")
    found = rows.select(pct_change_half_up("k", "n", "before").alias("c")).collect()
    assert [r.c for r in found] == [-0.97, 0.97, 0.0, None, None]


def test_upsert_replaces_a_row_whose_day_moved(spark, scratch):
    schema = "order_id string, order_day date, ingested_at long"
    first = [(f"ORD{i}", dt.date(2024, 1, 1 + i % 9), 1) for i in range(50)]
    moved = [("ORD3", dt.date(2024, 2, 1), 2), ("ORD4", dt.date(2024, 1, 1), 0)]
    for batch in (first, moved, moved):  # the last one again, as after a restart
        upsert(spark.createDataFrame(batch, schema), f"{scratch}/orders", ["order_id"], "ingested_at")
    rows = read_current(spark, f"{scratch}/orders").collect()
    found = {r.order_id: r.order_day for r in rows}
    assert len(rows) == 50
    assert found == {i: day for i, day, _ in first} | {"ORD3": dt.date(2024, 2, 1)}


def test_first_received_copy_counts_in_any_input_order(spark, sf001):
    event = {"event_id": 1, "event_type": "rto_risk_scored", "event_time": dt.datetime(2024, 7, 1), "order_session_id": "s"}
    copy = lambda hour, latency: event | {"received_at": dt.datetime(2024, 7, 1, hour), "props": {"model_version": "v", "latency_ms": latency}}
    rows = [copy(1, 100), copy(2, 900)]
    results = [telemetry.scoring_latency_slo(spark.createDataFrame(r, TABLE_SCHEMAS["checkout_events"])).first() for r in (rows, rows[::-1])]
    assert results[0] == results[1] and results[0].p50_ms == 100


def test_second_refresh_shows_new_orders_only_and_a_stopped_one_resumes(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(refresh.training, "ensure_trained", lambda *a: None)
    monkeypatch.setattr(refresh.training, "load", lambda *a: None)
    monkeypatch.setattr(refresh.training, "batch_score", lambda models, orders: orders.select("order_id"))
    for name in TABLE_SCHEMAS:
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{scratch}/in/{name}.parquet")
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet")

    def published():
        paths = {r.table: r.path for r in spark.read.json(f"{scratch}/out/manifest").collect()}
        return spark.read.parquet(paths["clean_orders"])

    states = lambda: {r.step: r.state for r in refresh.end_to_end_refresh(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    assert set(states().values()) == {"done"}
    before = published().count()
    orders.filter("order_date >= '2024-07-01'").write.mode("overwrite").parquet(f"{scratch}/in/shop_orders.parquet")
    with monkeypatch.context() as broken:
        broken.setattr(refresh.reports, "loss_by_grain", lambda c: 1 / 0)
        try:
            states()
        except ZeroDivisionError:
            pass
    assert published().count() == before  # an unfinished run is not shown
    found = states()
    assert found["ingest"] == "skipped" and found["report"] == found["publish"] == "done"
    assert 0 < published().count() < before and published().agg(F.min("order_date")).first()[0] >= dt.datetime(2024, 7, 1)
