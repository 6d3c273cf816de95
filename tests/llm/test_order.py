import glob

import numpy as np
import pytest

from codshield.llm import bpe, order, queries
from tests.llm.samples import ODD_TEXTS, documents, prose


@pytest.mark.parametrize("size", [1, 2, 3, 5, 64, 65, 1000, 4097])
def test_permutation(size):
    found = order.permute(np.arange(size), size, key=3)
    assert sorted(found.tolist()) == list(range(size))
    if size > 64:
        assert found.tolist() != order.permute(np.arange(size), size, key=4).tolist()
        assert abs(np.corrcoef(np.arange(size), found)[0, 1]) < 0.25


def test_shards_hold_every_token_in_slot_order(spark, scratch):
    texts = [*ODD_TEXTS, *(prose(i, 200) for i in range(40)), prose(0, 200)]
    docs = documents(spark, texts).repartition(3).withColumnRenamed("lang", "slot")
    ordered = order.training_order(docs, queries.vocabulary_file(), 64, queries.FREE_ID, 16, key=7)
    rows = {r.slot: bytes(r.tokens) for r in ordered.collect()}
    assert sorted(rows) == list(range(len(rows)))
    order.write_shards(ordered, f"{scratch}/shards")
    shards = [glob.glob(f"{scratch}/shards/shard={i}/part-*") for i in range(-(-len(rows) // 16))]
    assert all(len(files) == 1 for files in shards) and len(glob.glob(f"{scratch}/shards/shard=*")) == len(shards)
    records = np.concatenate([np.fromfile(files[0], order.record_type(64)) for files in shards])
    assert [r.tobytes() for r in records["tokens"]] == [rows[i] for i in range(len(rows))] and not records["end"].any()
    tokens = bpe.encode(docs, queries.vocabulary_file()).collect()
    expected = np.bincount(np.concatenate([np.frombuffer(r.token_ids, "<u4") for r in tokens]), minlength=50257)
    found = np.bincount(records["tokens"].ravel(), minlength=50257)
    assert (found[:queries.FREE_ID] == expected[:queries.FREE_ID]).all()
    assert 0 <= found[queries.FREE_ID] - sum(r.n_tokens > 0 for r in tokens) < 64 * 3


def test_empty_table(spark, scratch):
    assert order.training_order(documents(spark, []), queries.vocabulary_file(), 8, queries.FREE_ID, 4, key=1).count() == 0
    order.write_shards(order.assign_slots(spark.createDataFrame([], "tokens binary"), 4, key=1), f"{scratch}/shards")
    assert order.read_shards(spark, f"{scratch}/shards", 8, 4).count() == 0


def test_job_writes_the_shards_that_it_returns(spark, odd, scratch, monkeypatch):
    monkeypatch.setattr(queries, "SEQUENCE_TOKENS", 64)
    monkeypatch.setattr(queries, "SHARD_SEQUENCES", 16)
    rows = sorted(queries.shuffled_sequences(spark, odd, f"{scratch}/shards").collect(), key=lambda r: r.slot)
    assert len(rows) > 16 and [(r.shard, r.slot) for r in rows] == [(i // 16, i) for i in range(len(rows))]
    files = [glob.glob(f"{scratch}/shards/shard={i}/part-*") for i in range(-(-len(rows) // 16))]
    assert all(len(x) == 1 for x in files)
    records = np.concatenate([np.fromfile(x[0], order.record_type(64)) for x in files])
    assert [r.tobytes() for r in records["tokens"]] == [bytes(r.tokens) for r in rows]
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    expected = np.concatenate([np.frombuffer(r.token_ids, "<u4") for r in bpe.encode(docs, queries.vocabulary_file()).collect() if r.n_tokens])
    assert (np.bincount(records["tokens"].ravel(), minlength=50257)[:queries.FREE_ID] == np.bincount(expected, minlength=50257)[:queries.FREE_ID]).all()
