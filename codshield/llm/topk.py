"""Exact top-k search by inner product over vectors sorted by length.

Vectors are turned so that the first coordinates carry most of their length (the
right singular vectors of the whole table).  A partial sum over these coordinates,
plus the product of what is left of the two lengths, bounds the inner product from
above (Cauchy-Schwarz), so most vectors are ruled out early.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HEAD = 16
BLOCK_ROWS = 8192
QUERY_ROWS = 1024
QUERY_BLOCKS = 16
SEED_ROWS = 4096
_FIRST_STEP, _STEP = 64, 1024
_PAIRS = 32_768
_EXACT = 2.0**53
BLOCK = "longest double, ids binary, rows binary"


def matrix_of(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of one width; short rows end in zeros."""
    out = np.zeros((len(column), width))
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def find_rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of the whole table, the strongest first, from its width x width product matrix."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = matrix_of(batch.column(0), width)
            rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1)  # long vectors would drown the others
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"at": np.arange(width * width), "value": total.ravel()})

    sums = vectors.select("vector").mapInArrow(products, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    flat = np.zeros(width * width)
    for r in sums.collect():  # width squared numbers, whatever the table
        flat[r["at"]] = r["value"]
    return np.linalg.eigh(flat.reshape(width, width))[1][:, ::-1]


def _blocks(vectors: DataFrame, width: int, rows: int, partitions: int | None = None) -> DataFrame:
    """Vectors by descending length, packed into blocks of ``rows``, in at most ``partitions`` partitions."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), rows):
                part = batch.slice(start, rows)
                yield pa.RecordBatch.from_pydict({
                    "longest": [part.column(2)[0].as_py()], "ids": [part.column(0).to_numpy().tobytes()],
                    "rows": [matrix_of(part.column(1), width).tobytes()]})

    dealt = vectors.repartitionByRange(F.desc("length"))
    ordered = (dealt.coalesce(partitions) if partitions else dealt).sortWithinPartitions(F.desc("length"))
    return ordered.select("id", "vector", "length").mapInArrow(pack, BLOCK)


def exact_scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of paired integer rows; beyond the range of a long they are cut to it."""
    limit = np.linalg.norm(queries, axis=1) * np.linalg.norm(rows, axis=1)
    scores = np.zeros(len(rows), np.int64)
    small = limit < _EXACT
    scores[small] = np.einsum("ij,ij->i", queries[small], rows[small]).astype(np.int64)
    for i in np.flatnonzero(~small):
        exact = sum(int(a) * int(b) for a, b in zip(queries[i], rows[i], strict=True))
        scores[i] = max(-2**63, min(2**63 - 1, exact))
    return scores


def score_pairs(queries: np.ndarray, rows: np.ndarray, near: np.ndarray, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (query number, row number, score) among those marked in ``near`` whose exact score reaches the query's floor."""
    asks, meets = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
    left, right = queries[asks], rows[meets]
    if np.linalg.norm(left, axis=1).max(initial=0) * np.linalg.norm(right, axis=1).max(initial=0) < _EXACT:
        scores = left @ right.T  # every partial sum is a whole number that a double holds exactly
        a, b = np.nonzero(near[np.ix_(asks, meets)] & (scores >= floors[asks, None]))
        return asks[a], meets[b], scores[a, b].astype(np.int64)
    q, r = np.nonzero(near)
    pairs = [slice(i, i + _PAIRS) for i in range(0, len(q), _PAIRS)]  # paired rows are copies, so a few at a time
    return q, r, np.concatenate([np.empty(0, np.int64), *(exact_scores(queries[q[p]], rows[r[p]]) for p in pairs)])


def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, rotation: np.ndarray, k: int,
           floors: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best ``k`` rows of each query as parallel arrays (query number, row number, score).

    ``rows`` should come by descending length.  ``floors`` are scores that each
    query is known to reach k times.  A query's own id is left out, ties go to the
    smaller id.
    """
    floors = np.full(len(queries), -np.inf) if floors is None else floors.astype(float)
    turned, turned_rows = queries @ rotation, rows @ rotation
    rest, rest_rows = np.linalg.norm(turned[:, HEAD:], axis=1), np.linalg.norm(turned_rows[:, HEAD:], axis=1)
    lengths, row_lengths = np.linalg.norm(queries, axis=1), np.linalg.norm(rows, axis=1)
    best = (np.empty(0, np.int64),) * 3
    # A short first step finds floors, so that the long ones after it can rule rows out.
    starts = [0, *range(_FIRST_STEP, len(rows), _STEP)]
    for start, end in zip(starts, [*starts[1:], len(rows)], strict=True):
        part = slice(start, end)
        if start == end:
            continue
        slack = 1 + 1e-9 * lengths * row_lengths[part].max()  # the bound is in floating point
        alive = np.flatnonzero(lengths * row_lengths[part].max() + slack >= floors)
        if not len(alive):
            continue
        bound = turned[alive, :HEAD] @ turned_rows[part, :HEAD].T + np.outer(rest[alive], rest_rows[part])
        near = (bound + slack[alive, None] >= floors[alive, None]) & (query_ids[alive, None] != ids[None, part])
        q, r, scores = score_pairs(queries[alive], rows[part], near, floors[alive])
        q, r = alive[q], r + start
        found = [np.concatenate(x) for x in zip(best, (q, r, scores), strict=True)]
        order = np.lexsort((ids[found[1]], ~found[2], found[0]))  # ~ turns the order of whole numbers round
        q, r, s = (x[order] for x in found)
        first = np.searchsorted(q, np.arange(len(queries)))
        place = np.arange(len(q)) - first[q]
        full = place == k - 1
        floors[q[full]] = np.maximum(floors[q[full]], s[full])
        best = tuple(x[place < k] for x in (q, r, s))
    return best


def top_inner_products(vectors: DataFrame, is_query, k: int, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Rows ``query_id, rank, vec_id, score``: for each query its ``k`` rows of highest inner product.

    ``vectors`` holds lists of whole numbers as doubles; rows for which the column
    ``is_query`` holds are the queries, all other rows than the query's own are its
    candidates.  Ties go to the smaller id.  Rows without an id, a null vector and
    vectors with null or non-finite values take no part.  Short vectors count as
    if they ended in zeros.  A repeated row is a candidate each time, and a query
    once.  Other columns are not read.
    """
    value = F.col(vector_col)
    sound = F.col(id_col).isNotNull() & value.isNotNull() & F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    square = F.aggregate(value, F.lit(0.0), lambda s, x: s + x * x)
    rows = vectors.filter(sound).select(F.col(id_col).cast("long").alias("id"), value.alias("vector"), F.sqrt(square).alias("length"),
                                        is_query.alias("asks")).checkpoint()
    width = max(rows.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    rotation = find_rotation(rows, width)
    asked = rows.filter("asks").groupBy("id").agg(F.min(F.struct("vector", "length")).alias("v")).select("id", "v.vector", "v.length")
    unpack = lambda ids, data: (np.frombuffer(ids, np.int64), np.frombuffer(data).reshape(-1, width))

    # The longest rows tend to score highest: their k-th score is a floor for what is worth a look.
    seeds = rows.orderBy(F.desc("length"), "id").limit(SEED_ROWS).select("id", "vector").toArrow()
    seed_ids, seed_rows = seeds["id"].to_numpy(), matrix_of(seeds["vector"].combine_chunks(), width)

    def with_floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for longest, ids, data in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                own, queries = unpack(ids, data)
                q, _, s = search(own, queries, seed_ids, seed_rows, rotation, k)
                floors = np.full(len(own), -np.inf)
                last = np.flatnonzero(np.bincount(q, minlength=len(own)) == k)
                floors[last] = s[np.searchsorted(q, last, side="right") - 1]
                yield pa.RecordBatch.from_pydict({"q_longest": [longest], "q_ids": [ids], "q_rows": [data],
                                                  "floors": [floors.tobytes()], "lowest": [floors.min()]})

    # Each partition of queries meets each partition of rows in a task of its own, so those of queries are full ones.
    full = -(-asked.count() // (QUERY_ROWS * QUERY_BLOCKS))
    queries = _blocks(asked, width, QUERY_ROWS, max(full, 1)).mapInArrow(
        with_floors, "q_longest double, q_ids binary, q_rows binary, floors binary, lowest double").checkpoint()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q_ids, q_rows, floors, ids, data in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True):
                (own, asking), (theirs, values) = unpack(q_ids, q_rows), unpack(ids, data)
                q, r, s = search(own, asking, theirs, values, rotation, k, np.frombuffer(floors))
                yield pa.RecordBatch.from_pydict({"query_id": own[q], "vec_id": theirs[r], "score": s})

    # Blocks of the stated queries meet blocks of all rows, unless their lengths alone rule it out.
    reachable = F.col("q_longest") * F.col("longest") * (1 + 1e-9) + 1 >= F.col("lowest")
    met = queries.join(_blocks(rows, width, BLOCK_ROWS), reachable).select("q_ids", "q_rows", "floors", "ids", "rows")
    found = met.mapInArrow(compare, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
