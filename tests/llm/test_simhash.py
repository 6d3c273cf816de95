import random

import numpy as np
import xxhash

from codshield.llm import queries, simhash
from codshield.llm.components import connected_components
from tests.llm.samples import ODD_TEXTS, documents, prose


def slow_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] if len(words) >= 3 else [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(rows, distance):
    """Smallest id reachable for each row, by comparing all pairs."""
    group = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for i, a in rows:
            for j, b in rows:
                if (a ^ b).bit_count() <= distance and group[i] > group[j]:
                    group[i], changed = group[j], True
    return group


def test_groups_equal_comparison_of_all_pairs(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    prints = [(i, slow_fingerprint(t)) for i, t in texts.items()]
    expected = slow_groups(prints, 2)
    rows = queries.near_duplicate_groups(spark, odd).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{p:016x}", expected[i]) for i, p in prints}
    assert len(rows) == len(texts) and any(r.doc_id != r.component_id for r in rows)


def test_odd_rows(spark):
    texts = [*ODD_TEXTS, prose(1, 400), prose(1, 400), prose(2, 150_000)]
    ids = [*range(len(texts) - 3), 50, 50, None]
    docs = documents(spark, texts, doc_id=ids).withColumnRenamed("lang", "fingerprint").withColumnRenamed("source", "component_id")
    rows = simhash.near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.fingerprint % 2**64) for r in rows) == sorted((str(i), slow_fingerprint(t)) for i, t in zip(ids, texts, strict=True))
    assert {r.component_id for r in rows if r.fingerprint == 0} == {0}
    assert [r.component_id for r in rows if r.doc_id == 50] == [50, 50] and [r.component_id for r in rows if r.doc_id is None] == [None]
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_links_connect_what_all_pairs_connect(spark):
    r = random.Random(3)
    centres = [r.getrandbits(64) for _ in range(6)]
    values = {c ^ sum(1 << b for b in r.sample(range(64), r.randrange(5))) for c in centres for _ in range(60)} | {0, 2**64 - 1}
    signed = [(v - 2**64 if v >= 2**63 else v,) for v in values]
    expected = slow_groups([(v, v) for v in values], 2)
    links = simhash.link_fingerprints(spark.createDataFrame(signed, "fingerprint long"), 2)
    found = {x.node % 2**64: x.root for x in connected_components(links).collect()}
    together = lambda names: {frozenset(v for v in names if names[v] == n) for n in set(names.values())}
    assert together({v: found.get(v, f"alone {v}") for v in values}) == together(expected)


def test_close_pairs_need_no_luck_with_pivots():
    values = np.unique(np.random.default_rng(1).integers(0, 2**9, 300, dtype=np.uint64))
    left, right = simhash.close_pairs(values, 2)
    expected = {(i, j) for i in range(len(values)) for j in range(i) if int(values[i] ^ values[j]).bit_count() <= 2}
    assert {(max(p), min(p)) for p in zip(left.tolist(), right.tolist(), strict=True)} == expected


def test_components_of_a_long_chain(spark):
    chain = list(range(200))
    random.Random(1).shuffle(chain)
    edges = [*zip(chain, chain[1:], strict=False), (500, 501), (501, 501)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(200), 0) | {500: 500, 501: 500}
