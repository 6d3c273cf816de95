import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from codshield.llm import divergence, queries
from tests.llm.samples import ODD_TEXTS, documents, prose


def plain_audit(docs, min_docs, top):
    """The same result from counts of every term."""
    seen, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    for text, lang, source in docs:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        groups.add((lang, source))
        seen[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = set()
    for lang in {g for g, _ in groups}:
        kept = [t for t, n in seen[lang].items() if n >= min_docs]
        sources = [s for g, s in groups if g == lang]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        apart = lambda p, q: (p - q) ** 2 // (p + q)
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        by_source = {s: shares(counts[lang, s]) for s in sources}
        for s, p in by_source.items():
            pairs = [(-sum(apart(p[t], q[t]) for t in kept), o.encode()) for o, q in by_source.items() if o != s]
            terms = [(-apart(p[t], whole[t]), t.encode()) for t in kept if counts[lang, s][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


def rows_of(df):
    rows = [tuple(r) for r in df.select("lang", "source", "part", "item", "value", "rank").collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def test_audit_equals_a_plain_one(spark):
    r = random.Random(8)
    texts = ODD_TEXTS + [prose(n, r.randrange(60)) + r.choice(["", " Ünï", " straße" * 3, " x" + "y" * 90, " ab abc abcd abcdef abcdefg"]) for n in range(150)]
    langs = [r.choice(["en", "de", None, ""]) for _ in texts]
    sources = [r.choice(["web", "news", None, "Ä"]) for _ in texts]
    table = documents(spark, texts, lang=langs, source=sources).withColumnRenamed("n_chars", "term").repartition(4)
    for min_docs in (1, 3, 12):
        assert rows_of(divergence.audit_sources(table, min_docs, 5)) == plain_audit(zip(texts, langs, sources), min_docs, 5)


def test_sources_without_kept_terms_are_compared_with_zero(spark):
    table = documents(spark, ["one", "two", None], source=["a", "b", "c"])
    rows = rows_of(divergence.audit_sources(table, 2, 5))
    assert len(rows) == 6 and {r[4] for r in rows} == {0}
    assert divergence.audit_sources(documents(spark, []), 2, 5).count() == 0


def test_terms_are_read_in_parts_of_bounded_size(monkeypatch):
    monkeypatch.setattr(divergence, "_PART_BYTES", 20)
    texts = [b" Ab, ab  c", b"", b"one two three four five six seven", b"7", "Ünï x\xa0y".encode(), b"ab" * 30, b"c ab "]
    whole = pa.RecordBatch.from_pydict({"text": pa.array([b"left out", *texts])})
    found, sizes = [], []
    for rows, row, place, terms in divergence._read_terms(iter([whole[1:], whole[:0]])):
        found += [[terms[p] for r, p in zip(row, place) if r == i] for i in range(len(rows))]
        sizes.append(len(rows))
    assert len(sizes) > 2 and found == [t.translate(divergence._LETTERS).split() for t in texts]
    longer = [terms[p] for _, _, place, terms in divergence._read_terms(iter([whole[1:]]), 5) for p in place]
    assert longer == [t for terms in found for t in terms if len(t) >= 5]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_job(spark, folder, odd):
    base = odd.replace("odd", folder)
    docs = [(r.text, r.lang, r.source) for r in spark.read.parquet(f"{base}/documents.parquet").collect()]
    assert rows_of(queries.source_divergence(spark, base)) == plain_audit(docs, 10, 10)
