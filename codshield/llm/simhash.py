"""Near-duplicates by SimHash fingerprints, with pivot distance tables to discard pairs.

A document's fingerprint has 64 bits; documents are linked when their fingerprints
differ in few bits.  Fingerprints are first dealt into buckets that share most of
their bits.  Inside a bucket, each fingerprint's distances to a set of reference
fingerprints (the pivots) are computed once: by the triangle inequality two
fingerprints are at least as far apart as their distances to any pivot differ, so
most pairs are discarded without comparing them, and only the rest is verified.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codshield.llm.components import connected_components
from codshield.llm.frames import with_fields

HASH_SEED = 42
N_PIVOTS = 24
#: The reference fingerprints: any fixed, well spread 64-bit values do.
PIVOTS = np.random.default_rng(20_240_701).integers(0, 2**64, N_PIVOTS, dtype=np.uint64)
_SLICE = 100_000


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles: a bit is 1 if it is set in over half of the shingles' hashes."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # on bytes, both are ASCII only
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for start in range(0, n, _SLICE):
        part = words[start:min(start + _SLICE, n) + width - 1]
        hashes = np.array([digest(join(s), HASH_SEED) for s in zip(*(part[i:] for i in range(width)), strict=False)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def with_fingerprint(df: DataFrame, shingle_words: int, text_col: str = "text") -> DataFrame:
    """Append ``fingerprint``, a 64-bit pattern held in a long, for the whole text of each row (no words: zero)."""
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint_of(t.as_py(), shingle_words) for t in texts], np.uint64)
        return pa.array(found.view(np.int64))

    return with_fields(df, F.struct(fingerprints(F.col(text_col)).alias("fingerprint")), ["fingerprint"])


def close_pairs(values: np.ndarray, max_distance: int, pivots: np.ndarray = PIVOTS) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of ``values`` (unsigned 64-bit) that differ in at most ``max_distance`` bits."""
    table = np.bitwise_count(values[:, None] ^ pivots[None, :]).astype(np.int16)
    order = np.argsort(table[:, 0], kind="stable")
    table, values = table[order], values[order]
    # Sorted by the first pivot, a row's partners lie in one range.
    until = np.searchsorted(table[:, 0], table[:, 0] + max_distance, side="right")
    left, right = [], []
    step = 256
    for start in range(0, len(values), step):
        rows = np.arange(start, min(start + step, len(values)))
        columns = np.arange(start, until[rows[-1]])
        near = columns[None, :] > rows[:, None]
        for pivot in range(len(pivots)):
            near &= np.abs(table[rows, pivot][:, None] - table[columns, pivot][None, :]) <= max_distance
        i, j = near.nonzero()
        i, j = rows[i], columns[j]
        real = np.bitwise_count(values[i] ^ values[j]) <= max_distance
        left.append(order[i[real]])
        right.append(order[j[real]])
    return np.concatenate(left), np.concatenate(right)


def _forest(left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Of the links, as few as keep connected what they connect."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = up
        return x

    kept = []
    for a, b in zip(left.tolist(), right.tolist(), strict=True):
        if (ra := root(a)) != (rb := root(b)):
            parent[ra] = rb
            kept.append((a, b))
    return kept


def link_fingerprints(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a, b`` that connect all of the distinct ``fingerprint`` values within ``max_distance`` bits.

    The 64 bits are cut into four times as many parts as bits may differ.  Two
    close fingerprints then agree outside some ``max_distance`` parts, so each is
    dealt out once per choice of ignored parts, keyed by its other bits.  A bucket
    holds only values that differ in the ignored quarter of the bits: at most
    65,536 whatever the corpus, and in practice a few.
    """
    if max_distance < 1:
        return distinct.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    parts = 4 * max_distance
    edges = [64 * i // parts for i in range(parts + 1)]
    blocks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:], strict=False)]
    masks = [~sum(ignored) & (2**64 - 1) for ignored in combinations(blocks, max_distance)]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    keyed = distinct.select("fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed]))
                            .alias("mask", "shared"))
    buckets = keyed.groupBy("mask", "shared").agg(F.collect_list("fingerprint").alias("members")).filter(F.size("members") > 1)

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def links(members: pa.Array) -> pa.Array:
        found = []
        for bucket in members:
            values = np.array(bucket.as_py(), np.int64)
            pairs = _forest(*close_pairs(values.view(np.uint64), max_distance))
            found.append([{"a": int(values[i]), "b": int(values[j])} for i, j in pairs])
        return pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return buckets.select(F.explode(links("members")).alias("link")) \
        .select(F.least("link.a", "link.b").alias("a"), F.greatest("link.a", "link.b").alias("b")).distinct()


def near_duplicates(df: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Rows ``doc_id, fingerprint, component_id``, one for each input row.

    Documents are linked if their fingerprints differ in at most ``max_distance``
    bits; ``component_id`` is the smallest id that links lead to, the row's own
    included.  Texts without words share fingerprint zero, and are linked like any
    other.  Repeated rows stay repeated.  A row without an id is linked too, but
    never names a component; if no row of a component has an id, its id is null.
    Other columns of the input are not read.
    """
    rows = with_fingerprint(df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), shingle_words) \
        .drop("text").checkpoint()
    groups = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(link_fingerprints(groups, max_distance)).withColumnRenamed("node", "fingerprint")
    rooted = groups.join(roots, "fingerprint", "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    names = rooted.join(ids, "root").select("fingerprint", "component_id")
    return rows.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")
