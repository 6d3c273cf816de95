"""Tables that streams keep current: merged by key on reading, switched from version to version at once.

A micro-batch is written as a run of files of its own, and a small version file then
names all runs of the table.  No file is ever changed, so a stop at any point leaves the
last version whole, and a batch costs what it holds, however large the table is.  Reading
keeps the latest row of each key.  Whenever a few runs of about the same size have come
together they are merged into one, so there are never many and each row is rewritten only
a few times.  A batch that runs again after a restart adds the same rows and changes nothing.

A table has one writer.  Files of earlier versions stay until you remove them.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from operator import and_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Runs of one size class that are merged into one of the next.
MERGED_RUNS = 8
_VERSION = "_version"


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def read_with_schema(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The table at ``path`` read with the batch's schema, so a table without data files reads as empty."""
    return spark.read.schema(like.schema).parquet(path)


def touched_partitions(batch: DataFrame, partition_col: str) -> list:
    return [r[0] for r in batch.select(partition_col).distinct().collect()]


def _latest_version(spark: SparkSession, path: str) -> tuple[int, dict | None]:
    """Number and content of the newest version file; 0 and None for a table that is not there yet."""
    fs, folder = _file_system(spark, f"{path}/_versions")
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    numbers = [int(n.removesuffix(".json")) for n in names if n.endswith(".json")]
    if not numbers:
        return 0, None
    stream = fs.open(_file_system(spark, f"{path}/_versions/{max(numbers)}.json")[1])
    try:
        return max(numbers), json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _switch_version(spark: SparkSession, path: str, number: int, content: dict) -> None:
    """Publish a version; the rename makes it visible as a whole or not at all."""
    fs, draft = _file_system(spark, f"{path}/_versions/{uuid4().hex}.draft")
    stream = fs.create(draft)
    stream.write(bytearray(json.dumps(content).encode()))
    stream.close()
    target = _file_system(spark, f"{path}/_versions/{number}.json")[1]
    if fs.exists(target) or not fs.rename(draft, target):
        raise RuntimeError(f"version {number} of {path} was published by another writer")


def _latest_rows(df: DataFrame, keys: Sequence[str], per_column: bool = False) -> DataFrame:
    """Per key the row with the largest version."""
    if per_column:
        return df.groupBy(*keys).agg(*[F.max_by(c, _VERSION).alias(c) for c in df.columns if c not in keys]).select(*df.columns)
    return df.groupBy(*keys).agg(F.max_by(F.struct(*df.columns), F.col(_VERSION)).alias("_r")).select("_r.*")


def _read_runs(spark: SparkSession, path: str, content: dict, runs: Sequence[dict]) -> DataFrame:
    schema = StructType.fromJson(content["schema"])
    read = lambda *paths: spark.read.schema(schema).parquet(*paths).select(*schema.names)
    paths = [f"{path}/{r['name']}" for r in runs]
    # Spark finds partition folders below one root only.
    return reduce(DataFrame.union, map(read, paths)) if content.get("partition_by") else read(*paths)


def upsert(batch: DataFrame, path: str, keys: Sequence[str], version: Column | str, partition_by: Sequence[str] = ()) -> None:
    """Merge ``batch`` into the table at ``path``: per key the row with the largest version counts.

    With ``partition_by`` the files of each run lie in folders by these columns.
    """
    spark = batch.sparkSession

    def write(rows: DataFrame, size_class: int) -> dict:
        name = f"run-{uuid4().hex}"
        latest = _latest_rows(rows, keys)
        if partition_by:  # few files in each folder, and a large folder is still written by several tasks
            latest = latest.hint("rebalance", *[F.col(c) for c in partition_by])
        latest.write.partitionBy(*partition_by).parquet(f"{path}/{name}")
        return {"name": name, "size_class": size_class}

    rows = batch.withColumn(_VERSION, F.col(version) if isinstance(version, str) else version)
    number, content = _latest_version(spark, path)
    content = content or {"keys": list(keys), "schema": json.loads(rows.schema.json()), "partition_by": list(partition_by), "runs": []}
    content["runs"].append(write(rows, 0))
    _switch_version(spark, path, number + 1, content)
    size_class = 0
    while len(alike := [r for r in content["runs"] if r["size_class"] == size_class]) >= MERGED_RUNS:
        merged = write(_read_runs(spark, path, content, alike), size_class + 1)
        content["runs"] = [r for r in content["runs"] if r not in alike] + [merged]
        number += 1
        _switch_version(spark, path, number + 1, content)
        size_class += 1


def read_current(spark: SparkSession, path: str, where: Column | None = None, within: DataFrame | None = None,
                 per_column: bool = False) -> DataFrame:
    """The latest row of each key.

    ``where`` (a condition on key columns) and ``within`` (a table of some of the key
    columns) narrow the rows before they are merged.  ``per_column`` merges each column
    by itself, so only those that a query uses are read; it is for tables in which rows
    equal in key and version are copies.
    """
    _, content = _latest_version(spark, path)
    if content is None:
        raise FileNotFoundError(path)
    rows = _read_runs(spark, path, content, content["runs"])
    if where is not None:
        rows = rows.filter(where)
    if within is not None:
        other = within.distinct().toDF(*[f"_{c}" for c in within.columns])
        rows = rows.join(other, reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in within.columns)), "left_semi")
    return (rows if len(content["runs"]) == 1 else _latest_rows(rows, content["keys"], per_column)).drop(_VERSION)


def append_new(batch: DataFrame, path: str, key: str, partition_col: str, lookback: Column | None = None) -> None:
    """Append rows whose key is not yet in the table; the batch must already hold one row per key.

    Only the partitions the batch touches are searched (optionally narrowed by
    ``lookback``), so the check stays bounded however large the table grows.
    A replayed batch finds its own rows and appends nothing twice.
    """
    spark = batch.sparkSession
    days = touched_partitions(batch, partition_col)
    if not days:
        return
    fresh = batch
    if table_exists(spark, path):
        seen = read_with_schema(spark, path, batch).filter(F.col(partition_col).isin(*days))
        if lookback is not None:
            seen = seen.filter(lookback)
        fresh = batch.join(seen.select(key), key, "left_anti")
    fresh = fresh.checkpoint(eager=True)
    fresh.write.mode("append").partitionBy(partition_col).parquet(path)


def run_available(stream_writer, checkpoint: str):
    """Start a ``DataStreamWriter`` on everything available now and wait for it to finish."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
