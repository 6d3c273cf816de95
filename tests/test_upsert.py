"""Tables merged by key: what a stop leaves, what a batch writes, and what readers see."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from codshield.streaming import upsert as up

ROWS = "id long, part string, value long, at long"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _files(path):
    return {str(f): f.stat().st_mtime_ns for f in Path(path).rglob("*.parquet")}


def test_batches_in_any_order_keep_the_latest_row(spark, scratch, monkeypatch):
    monkeypatch.setattr(up, "MERGED_RUNS", 3)
    r, latest = random.Random(2), {}
    stamps = r.sample(range(1000), 200)
    for n in range(11):
        batch = [(r.randrange(30), r.choice("ab"), r.randrange(9), stamps.pop()) for _ in range(12)]
        for row in batch:
            latest[row[:2]] = max(latest.get(row[:2], row), row, key=lambda x: x[3])
        table = spark.createDataFrame(batch, ROWS)
        up.upsert(table, scratch, ["id", "part"], "at")
        if n == 5:
            up.upsert(table, scratch, ["id", "part"], "at")  # a batch that runs again
    assert _rows(up.read_current(spark, scratch)) == sorted(latest.values())
    assert len(up._latest_version(spark, scratch)[1]["runs"]) <= 6
    assert _rows(up.read_current(spark, scratch, F.col("part") == "a")) == sorted(v for v in latest.values() if v[1] == "a")
    some = spark.createDataFrame([(1,), (2,), (2,)], "id long")
    assert _rows(up.read_current(spark, scratch, within=some)) == sorted(v for v in latest.values() if v[0] in (1, 2))


def test_a_small_batch_changes_no_file(spark, scratch):
    up.upsert(spark.range(5000).selectExpr("id", "'a' part", "1L value", "1L at"), scratch, ["id"], "at")
    before = _files(scratch)
    up.upsert(spark.range(100).selectExpr("id", "'a' part", "2L value", "2L at"), scratch, ["id"], "at")
    after = _files(scratch)
    assert before.items() <= after.items()
    new = [f for f in after if f not in before]
    assert sum(Path(f).stat().st_size for f in new) < sum(Path(f).stat().st_size for f in before)
    assert up.read_current(spark, scratch).agg(F.sum("value")).first()[0] == 5100


@pytest.mark.parametrize("step", ["_latest_rows", "_switch_version"])
def test_a_stop_while_writing_loses_nothing(spark, scratch, monkeypatch, step):
    first, second = (spark.createDataFrame([(1, "a", v, v), (v, "b", v, v)], ROWS) for v in (5, 6))
    up.upsert(first, scratch, ["id", "part"], "at")

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(up, step, stop)
        up.upsert(second, scratch, ["id", "part"], "at")
    assert _rows(up.read_current(spark, scratch)) == [(1, "a", 5, 5), (5, "b", 5, 5)]
    up.upsert(second, scratch, ["id", "part"], "at")
    assert _rows(up.read_current(spark, scratch)) == [(1, "a", 6, 6), (5, "b", 5, 5), (6, "b", 6, 6)]
