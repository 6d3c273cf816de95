import hashlib
import random
from time import process_time

import pyarrow as pa
import pytest

from codshield.llm import pieces, queries
from tests.llm.samples import ODD_TEXTS, documents, prose


@pytest.fixture(scope="module")
def encoder():
    with open(queries.piece_model_file(), "rb") as f:
        return pieces.PieceEncoder(f.read())


def same(encoder, texts):
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == encoder.library.encode(text or ""), repr(text)[:200]


def test_random_texts_encode_as_the_library_does(encoder):
    r = random.Random(3)
    vocabulary = [encoder.library.id_to_piece(i).replace("▁", " ") for i in range(259, encoder.size)]
    same(encoder, ["".join(r.choice(vocabulary) for _ in range(r.randrange(40))) for _ in range(500)])
    same(encoder, ["".join(r.choice("etaoinsrh") for _ in range(r.randrange(600))) for _ in range(200)])
    same(encoder, ["".join(chr(r.choice([r.randrange(0xd800), r.randrange(128), r.randrange(0x1f600, 0x1f650)])) for _ in range(30)) for _ in range(200)])


def test_repeated_pieces_merge_from_the_left(encoder):
    r = random.Random(4)
    common = [encoder.library.id_to_piece(i) for i in range(259, 400)]
    same(encoder, [(r.choice(common) + r.choice(common)) * r.randrange(150) for _ in range(500)])


def test_odd_and_long_texts(encoder):
    same(encoder, [*ODD_TEXTS, "\0", "a\0b", "<s>", "</s><0x0A>", "▁▁ a", "a▁b", " " * 20_000, "ation" * 10_000, prose(1, 300_000)])


def test_table_round_trip(spark, encoder):
    texts = [*ODD_TEXTS, prose(2, 500), prose(2, 500)]
    docs = documents(spark, texts).withColumnRenamed("lang", "Piece_Ids").withColumnRenamed("source", "decoded")
    rows = pieces.decode(pieces.encode(docs, queries.piece_model_file()), queries.piece_model_file()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = encoder.library.encode(texts[row.doc_id] or "")
        assert (row.piece_ids, row.n_pieces, row.decoded) == (want, len(want), encoder.library.decode(want))
    assert pieces.encode(documents(spark, []), queries.piece_model_file()).count() == 0


def test_decoding_costs_little_more_than_the_library_does(encoder):
    lists = [ids.tolist() for ids in encoder.encode([prose(n, 2_000) for n in range(200)])]
    column = pa.array([[1], *lists, None, []], pa.list_(pa.int32()))[1:]

    def timed(decode):
        start = process_time()
        return decode(), process_time() - start

    runs = [(timed(lambda: [encoder.library.decode(ids) for ids in lists]), timed(lambda: pieces.decode_lists(encoder.library, column))) for _ in range(3)]
    assert all(found.to_pylist() == [*want, None, ""] for (want, _), (found, _) in runs)
    assert min(t for _, (_, t) in runs) < 3 * min(t for (_, t), _ in runs)


def test_job_digests(spark, odd, encoder):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    rows = queries.piece_round_trip(spark, odd).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = encoder.library.encode(texts[r.doc_id])
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), digest(",".join(map(str, ids))), digest(encoder.library.decode(ids)))
