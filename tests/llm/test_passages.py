import hashlib
import random

import pytest

from codshield.llm import passages, queries
from tests.llm.samples import ODD_TEXTS, documents, prose


def slow_repeats(texts):
    """Removed runs of each text, by looking up every passage."""
    seen = {}
    data = [(t or "").encode() for t in texts]
    for t in data:
        for i in range(len(t) - 199):
            seen[t[i:i + 200]] = seen.get(t[i:i + 200], 0) + 1
    out = []
    for t in data:
        covered = bytearray(len(t))
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                covered[i:i + 200] = b"\1" * 200
        runs, at = [], 0
        while (start := covered.find(1, at)) >= 0:
            at = covered.find(0, start) if 0 in covered[start:] else len(t)
            runs.append((start, at))
        out.append(runs)
    return out


def hard_texts():
    r = random.Random(6)
    shared = prose(70, 90)
    texts = [prose(i, 120) for i in range(12)]
    for n in (199, 200, 201, 240, 380):
        for i in range(6):
            texts.append(prose(100 * n + i, r.randrange(60)) + shared[r.randrange(9):][:n] + prose(7 * n + i, r.randrange(60)))
    texts += ["ab" * 300, "ab" * 150, "x" * 199, "x" * 450, prose(1, 120), f"é{prose(2, 120)}", prose(5, 60) * 2, prose(3, 120)[:400] + prose(4, 120)[77:]]
    return [*ODD_TEXTS, *texts]


@pytest.mark.parametrize("sizes", [{}, {"CHUNK": 7, "_SLICE": 300}, {"CROWDED": 3}])
def test_equals_lookup_of_every_passage(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(passages, name, value)
    texts = hard_texts()
    docs = documents(spark, texts).withColumnsRenamed({"lang": "Removed", "source": "text_key"})
    rows = {r.doc_id: r for r in passages.remove_repeats(docs).collect()}
    assert len(rows) == len(texts)
    for i, runs in enumerate(slow_repeats(texts)):
        assert [tuple(r) for r in rows[i].removed] == runs, i
        data = (texts[i] or "").encode()
        gone = {p for a, b in runs for p in range(a, b)}
        assert bytes(rows[i].kept) == bytes(c for p, c in enumerate(data) if p not in gone)


def test_one_text_with_a_gram_at_very_many_places(spark, monkeypatch):
    monkeypatch.setattr(passages, "CROWDED", 100)
    frame = "| a row of a long table with the same words in each line, as reports have them | "
    rows = "".join(f"{frame}{i:06d}\n" for i in range(2000))
    texts = [rows + prose(1, 60), "".join(f"{frame}{i:06d}\n" for i in range(1000, 1010)), prose(2, 60)]
    found = {r.doc_id: [tuple(s) for s in r.removed] for r in passages.remove_repeats(documents(spark, texts)).collect()}
    assert [found[i] for i in range(3)] == slow_repeats(texts) and found[0] and found[1]


def test_deep_shallow_order():
    r = random.Random(1)
    for letters, size in [(b"a", 40), (b"ab", 300), (b"abc", 30), (bytes(range(256)), 300)]:
        strings = {bytes(r.choices(letters, k=r.randrange(90))) for _ in range(size)} | {b"p" * 70 + bytes(r.choices(letters, k=r.randrange(20))) for _ in range(size)}
        assert passages.deep_shallow_order(list(strings), 16) == sorted(strings)
        assert passages.trie_order(list(strings)) == sorted(strings)


def test_job(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").collect()
    expected = {d.doc_id: runs for d, runs in zip(docs, slow_repeats([d.text for d in docs]), strict=True)}
    texts = {d.doc_id: (d.text or "").encode() for d in docs}
    rows = queries.repeated_passages(spark, odd).collect()
    assert len(rows) == len(docs)
    for r in rows:
        runs, text = expected[r.doc_id], texts[r.doc_id]
        kept = b"".join(text[a:b] for a, b in zip([0, *(e for _, e in runs)], [*(s for s, _ in runs), len(text)], strict=True))
        assert tuple(r)[1:] == (len(text), sum(e - s for s, e in runs), len(runs), hashlib.sha256(kept).hexdigest())


def test_empty_table(spark):
    assert passages.remove_repeats(documents(spark, [])).count() == 0
