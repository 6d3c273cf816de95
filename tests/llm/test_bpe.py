import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from codshield.llm import bpe, queries
from tests.llm.samples import ODD_TEXTS, documents, prose


@pytest.fixture(scope="module")
def plain():
    with open(queries.vocabulary_file(), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_short_pieces_encode_like_the_whole_text(plain):
    r = random.Random(5)
    pieces = [" ", "\n", "\t", "\xa0", " ", "\x1c", "a", "É", "9", "'s", "!", "word", "🙂", "  ", " \n"]
    for _ in range(400):
        text = "".join(r.choice(pieces) for _ in range(r.randrange(60)))
        assert bpe.encode_text(plain, text, size=5).tolist() == plain.encode_ordinary(text), repr(text)


def test_long_runs_of_space_encode_like_the_whole_text(plain):
    for text in ["a" + " " * 3000 + "b", " " * 2000, "x" + "\n" * 1500 + "y", "\n" * 1200 + " z", " " * 1001 + "\tend"]:
        assert bpe.encode_text(plain, text).tolist() == plain.encode_ordinary(text)
    assert len(bpe.encode_text(plain, " " * 3_000_000 + "a")) > 1  # the plain call exhausts its stack here


def test_round_trip_of_odd_texts(spark, plain):
    texts = [*ODD_TEXTS, prose(1, 30_000), prose(1, 30_000), "<|endoftext|>"]
    docs = documents(spark, texts).withColumnRenamed("lang", "Token_IDs").withColumnRenamed("source", "decoded")
    rows = bpe.decode(bpe.encode(docs, queries.vocabulary_file()), queries.vocabulary_file()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert row.n_tokens == len(row.token_ids) // 4 and bytes(row.decoded) == text.encode()


def test_unfinished_characters_decode_to_raw_bytes(spark, plain):
    ids = np.array(plain.encode_ordinary("🙂")[:1], "<u4").tobytes()
    rows = bpe.decode(spark.createDataFrame([(ids,), (None,)], "token_ids binary"), queries.vocabulary_file()).collect()
    assert bytes(rows[0].decoded) == plain.decode_bytes(np.frombuffer(ids, "<u4").tolist()) and rows[1].decoded is None


def test_job_digests(spark, odd, plain):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    rows = queries.token_round_trip(spark, odd).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = np.array(plain.encode_ordinary(texts[r.doc_id]), "<u4")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_empty_table(spark):
    assert bpe.encode(documents(spark, []), os.fspath(queries.vocabulary_file())).count() == 0
