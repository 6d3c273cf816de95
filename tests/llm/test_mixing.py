import re

import pytest
from pyspark.sql import functions as F

from codshield.llm import mixing, queries
from tests.llm.samples import ODD_TEXTS, documents, prose


def shares(sizes, weights, share):
    """Targets by sharing out again and again what is above twice a source's size."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = {}, share * sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        left, sum_weights = total - sum(full.values()), sum(weight[s] for s in rest)
        target = full | {s: left * weight[s] / sum_weights for s in rest}
        above = [s for s in rest if target[s] > 2 * sizes[s]]
        if not above:
            return target
        full |= {s: 2.0 * sizes[s] for s in above}


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 900, "c": 50, "d": 10, None: 40}, {"a": 10}, {"a": 0, "b": 7}, {"B": 5, "a": 5, "é": 5, "": 5, None: 5},
    {str(i): (i * 7919) % 1000 for i in range(60)}])
def test_targets_equal_repeated_sharing(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(table, (3, 1, 2), 1.5, 2.0).collect()}
    assert found == pytest.approx(shares(sizes, (3, 1, 2), 1.5))


@pytest.mark.parametrize("size", [1, 2, 3, 10, 1000])
def test_permutation(spark, size):
    order = lambda seed: [r[0] for r in spark.range(size).select("id", mixing.permuted(F.col("id"), F.lit(size), F.lit(seed)).alias("p")).orderBy("id").select("p").collect()]
    assert sorted(order(1)) == list(range(size))
    if size == 1000:
        assert order(1) != order(2) and sum(abs(a - b) < 50 for a, b in zip(order(1), range(size), strict=True)) < 200


def test_word_counts(spark):
    rows = documents(spark, ODD_TEXTS).select("text", mixing.count_words(F.col("text")).alias("n")).collect()
    assert all(r.n == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in rows)


def test_shards_draw_multinomial_counts_and_sources_keep_their_totals(spark):
    taken, blocks = [6000, 3000, 900, 100, 1], [4000, 3000, 450, 100, 7]
    starts = [sum(taken[:i]) for i in range(len(taken))]
    sources = spark.createDataFrame([("abcde"[i], taken[i], blocks[i], starts[i], sum(taken)) for i in range(5)],
                                    "source string, taken_blocks long, blocks long, first_slot long, slots long")
    rows = mixing.draw_slots(sources, 100, seed=3).collect()
    assert sorted(r.slot for r in rows) == list(range(sum(taken))) and all(r.shard == r.slot // 100 for r in rows)
    for source, n, size in zip("abcde", taken, blocks, strict=True):
        times = [0] * size
        for r in rows:
            if r.source == source:
                times[r.block] += 1
        assert sum(times) == n and max(times) - min(times) <= 1  # every block before any is taken again
    per_shard = [sum(r.source == "a" for r in rows if r.shard == shard) for shard in range(100)]
    spread = sum((n - 60) ** 2 for n in per_shard) / 100
    assert 14 < spread < 38  # 24 for independent draws
    assert mixing.draw_slots(sources, 100, seed=3).exceptAll(spark.createDataFrame(rows)).isEmpty()


def taken_by_hand(slots, pieces):
    """Words taken from each row, by walking through the slots of the mix one after the other."""
    held = {}
    for p in pieces:
        held.setdefault((p.source, p.block), []).append(p)
    taken = {}
    for slot in slots:
        for p in held[slot.source, slot.block]:
            taken[p.source, p.first_word] = taken.get((p.source, p.first_word), 0) + p.words
    return taken


def test_blocks_and_texts(spark):
    texts = [prose(i, 10 + i * 37 % 400) for i in range(60)] + [*ODD_TEXTS, prose(3, 121), prose(3, 121)]
    ids = [*range(len(texts) - 2), 3, 3]
    docs = documents(spark, texts, doc_id=ids, source=[[None, "a", "b"][i % 3] for i in range(len(texts))]).withColumnRenamed("lang", "bucket")
    documents_, slots, pieces = mixing.plan_mix(docs, (3, 1, 2), 1.5, block_words=20, shard_slots=32)
    amounts = mixing.mixed_amounts(documents_, slots, pieces).collect()
    by_hand = taken_by_hand(slots.collect(), pieces.collect())
    assert all(r.taken == (by_hand.get((r.source, r.first_word), 0) if r["size"] else 0) for r in amounts)
    assert len(amounts) == len(texts) and all(0 <= r.taken <= 2 * r["size"] for r in amounts)
    assert sorted(str(r.doc_id) for r in amounts) == sorted(map(str, ids))
    for source in (None, "a", "b"):
        own = [r for r in amounts if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=0.02 * own[0].source_size)
    shards = slots.groupBy("shard").count().orderBy("shard").collect()
    assert all(r["count"] == 32 for r in shards[:-1]) and [r.shard for r in shards] == list(range(len(shards)))
    per_shard = {r["count"] for r in slots.filter("source = 'a'").groupBy("shard").count().collect()}
    assert len(per_shard) > 1  # counts are drawn, not fixed

    mixed = mixing.mixed_texts(docs, documents_, slots, pieces)
    assert mixed.columns == docs.columns
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t or "")
    taken = {}
    for r in mixed.collect():
        taken[r.doc_id] = taken.get(r.doc_id, 0) + len(words(r.text))
        own = set(words(" ".join(t for i, t in zip(ids, texts, strict=True) if i == r.doc_id)))
        assert set(words(r.text)) <= own
    expected = {}
    for r in amounts:
        expected[r.doc_id] = expected.get(r.doc_id, 0) + r.taken
    assert taken == {i: n for i, n in expected.items() if n}


def test_job_is_near_its_targets_and_repeatable(spark, sf01, odd):
    for folder in (sf01, odd):
        once = {r.doc_id: r for r in queries.source_mix(spark, folder).collect()}
        again = {r.doc_id: r for r in queries.source_mix(spark, folder).collect()}
        assert once == again
        for source in {r.source for r in once.values()}:
            own = [r for r in once.values() if r.source == source]
            assert sum(r["size"] for r in own) == own[0].source_size
            assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.02)


def test_empty_table(spark):
    assert mixing.mixed_amounts(*mixing.plan_mix(documents(spark, []), (1,), 1.5)).count() == 0
