"""Training-order materialisation: token sequences of fixed length, shuffled once and stored in reading order.

A keyed Feistel permutation gives every sequence a global slot.  Slots are cut into
shards, and each shard is a file of records of one size, so a trainer reads it from
front to back and can resume at any slot by seeking.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codshield.llm import bpe
from codshield.llm.frames import let
from codshield.session import work_dir

_ROUNDS = 6


def pack_sequences(df: DataFrame, length: int, end_id: int, ids_col: str = "token_ids") -> DataFrame:
    """Rows ``tokens``: the ids of all rows end to end, ``end_id`` after each, cut into sequences of ``length``.

    Ids are little-endian unsigned 16-bit integers.  Each partition fills up its
    last sequence with ``end_id``; a row without ids adds nothing.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, size = np.array([end_id], "<u2").tobytes(), 2 * length
        rest = b""
        for batch in batches:
            held = [rest]
            for ids in batch.column(0):
                if ids.as_py():
                    values = np.frombuffer(ids.as_py(), "<u4")
                    if values.max() > 0xFFFF:
                        raise ValueError("the vocabulary has ids beyond 16 bits")
                    held += [values.astype("<u2").tobytes(), end]
            data = b"".join(held)
            whole = len(data) // size * size
            rest = data[whole:]
            yield pa.RecordBatch.from_pydict({"tokens": pa.array([data[i:i + size] for i in range(0, whole, size)], pa.binary())})
        if rest:
            yield pa.RecordBatch.from_pydict({"tokens": pa.array([rest + end * ((size - len(rest)) // 2)], pa.binary())})

    return df.select(ids_col).mapInArrow(pack, "tokens binary")


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of the numbers below ``size``.

    A balanced Feistel network permutes the next power of four; what lands beyond
    ``size`` goes through it again until it is inside.
    """
    half = np.uint64(max(1, -(-(max(size - 1, 1)).bit_length() // 2)))
    mask = np.uint64((1 << int(half)) - 1)
    keys = np.random.default_rng(key).integers(0, 2**64, _ROUNDS, dtype=np.uint64)

    def network(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        return (left << half) | right

    out = network(index.astype(np.uint64))
    while len(outside := np.flatnonzero(out >= size)):
        out[outside] = network(out[outside])
    return out.astype(np.int64)


def assign_slots(sequences: DataFrame, shard_rows: int, key: int) -> DataFrame:
    """Rows ``shard, slot, tokens`` in training order, each shard inside one partition.

    The sequences are written once to the shared folder; a sequence's number is its
    place in its file plus the rows of the files before, so it needs no sort and
    stays the same if a task runs again.
    """
    path = f"{work_dir(sequences.sparkSession)}/sequences-{uuid4().hex}"
    sequences.write.option("compression", "zstd").parquet(path)
    stored = sequences.sparkSession.read.schema("tokens binary").parquet(path) \
        .select("tokens", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("place"))
    counts = stored.groupBy("file").agg(F.count("*").alias("rows"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = counts.select("file", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first")).checkpoint()  # a row for each file
    total = stored.count()

    @F.arrow_udf("long")
    def slot(index: pa.Array) -> pa.Array:
        return pa.array(permute(index.to_numpy(), total, key))

    # Sequences cross the network compressed, which the shuffle's own codec hardly does.
    @F.arrow_udf("binary")
    def squeeze(sequences: pa.Array) -> pa.Array:
        codec = pa.Codec("zstd", compression_level=3)
        return pa.array([codec.compress(x.as_buffer(), asbytes=True) for x in sequences], pa.binary())

    @F.arrow_udf("binary")
    def restore(squeezed: pa.Array, sizes: pa.Array) -> pa.Array:
        codec = pa.Codec("zstd")
        return pa.array([codec.decompress(x.as_buffer(), n.as_py(), asbytes=True) for x, n in zip(squeezed, sizes, strict=True)], pa.binary())

    slotted = stored.join(F.broadcast(files), "file").select(
        slot(F.col("first") + F.col("place")).alias("slot"), squeeze("tokens").alias("squeezed"), F.length("tokens").alias("size"))
    return slotted.select(F.floor(F.col("slot") / shard_rows).alias("shard"), "slot", "squeezed", "size") \
        .repartitionByRange("shard").select("shard", "slot", restore("squeezed", "size").alias("tokens")).sortWithinPartitions("shard", "slot")


def training_order(df: DataFrame, rank_file: str, length: int, end_id: int, shard_rows: int, key: int, text_col: str = "text") -> DataFrame:
    """Tokenize texts and put them into training order: ``shard, slot, tokens``.

    Null and empty texts add nothing, repeated rows are repeated, other columns are
    not read, and an empty table gives no sequences.  The same key and stored
    sequences give the same order.
    """
    tokens = bpe.encode(df.select(F.col(text_col).alias("text")), rank_file).select("token_ids")
    return assign_slots(pack_sequences(tokens, length, end_id), shard_rows, key)


def record_type(length: int) -> np.dtype:
    """Layout of a record in a shard file: the ids, then two zero bytes that end it."""
    return np.dtype([("tokens", "<u2", (length,)), ("end", "<u2")])


def write_shards(ordered: DataFrame, path: str) -> None:
    """Write each shard as one file of fixed-size records, ``shard=N/part-*``, through Spark's own committer.

    Slot ``s`` is record ``s % shard_rows`` of shard ``s // shard_rows``.
    """
    raw = ordered.select("shard", F.col("tokens").cast("string").alias("value"))  # the bytes stay as they are
    raw.write.partitionBy("shard").option("lineSep", "\0\0").text(path)


def read_shards(spark: SparkSession, path: str, length: int, shard_rows: int) -> DataFrame:
    """Rows ``shard, slot, tokens`` from the files of ``write_shards``; ``length`` is that of a sequence."""
    stride = record_type(length).itemsize
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    cut = lambda data: F.transform(F.sequence(F.lit(1), F.length(data), F.lit(stride)), lambda at: F.substring(data, at, F.lit(2 * length)))
    records = let(F.col("content"), cut)  # a column would be copied as a whole for each record
    return files.select(F.regexp_extract("path", r"/shard=(\d+)/[^/]*$", 1).cast("long").alias("shard"), F.posexplode(records).alias("place", "tokens")) \
        .select("shard", (F.col("shard") * shard_rows + F.col("place")).alias("slot"), "tokens")
