import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from codshield.llm import queries, topk


def slow_top(rows, asks, k):
    width = max((len(v) for _, v in rows), default=0)
    pad = lambda v: [int(x) for x in v] + [0] * (width - len(v))
    found = set()
    for q, v in rows:
        if asks(q):
            scores = sorted((-sum(a * b for a, b in zip(pad(v), pad(w), strict=True)), i) for i, w in rows if i != q)[:k]
            found |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    return found


@pytest.mark.parametrize("small_blocks", [False, True])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, small_blocks):
    if small_blocks:
        for name, value in {"SEED_ROWS": 7, "BLOCK_ROWS": 50, "QUERY_ROWS": 3, "_STEP": 16}.items():
            monkeypatch.setattr(topk, name, value)
    r = np.random.default_rng(4)
    rows = [(i, np.floor(r.normal(size=24) * r.choice([1, 20, 300])).tolist()) for i in range(400)]
    rows += [(400 + i, rows[i % 5][1]) for i in range(30)] + [(450, []), (451, [5.0]), (460, [0.0] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>").repartition(5)
    found = topk.top_inner_products(table, F.col("vec_id") % 10 == 0, 5).collect()
    assert {tuple(x) for x in found} == slow_top(rows, lambda q: q % 10 == 0, 5) and len(found) == 45 * 5


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, [None, 1.0]), (3, [math.nan, 1.0]), (4, [math.inf, 0.0]), (None, [9.0, 9.0]), (5, [3.0, 3.0]), (5, [3.0, 3.0]),
            (6, [2.0**40, 2.0**40]), (7, [-(2.0**40), 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>").withColumn("score", F.lit("x"))
    found = topk.top_inner_products(table, F.col("vec_id").isin(0, 1, 6), 3).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 6, 3 * 2**40), (0, 2, 5, 9), (0, 3, 5, 9), (6, 1, 5, 6 * 2**40), (6, 2, 5, 6 * 2**40), (6, 3, 0, 3 * 2**40)]
    assert topk.top_inner_products(table.limit(0), F.lit(True), 3).count() == 0


def test_job(spark, odd):
    rows = [(r.vec_id, [math.floor(256 * x) for x in r.embedding]) for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()
            if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]
    assert {tuple(r) for r in queries.nearest_embeddings(spark, odd).collect()} == slow_top(rows, lambda q: q % 50 == 0, 5)


def test_job_leaves_out_embeddings_that_are_not_finite(spark, scratch):
    rows = [(0, [1.0, -2.0]), (1, [math.inf, 0.0]), (2, [0.0, -math.inf]), (3, [math.nan, -9.0]), (4, [None, -9.0]), (5, [0.5, 0.0]), (6, [0.0, -1.0]),
            (50, [math.inf, 1.0]), (100, [math.nan, 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    found = queries.nearest_embeddings(spark, scratch).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 6, 2 * 256**2), (0, 2, 5, 256**2 // 2)]
