"""Writers for the published tables.

Writes overwrite whole partitions (dynamic partition overwrite), so a rerun of a
job after a stop replaces what an earlier attempt left and gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    if partition_by:  # few files in each folder, and a large folder is still written by several tasks
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    df.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def publish(df: DataFrame, folder: str) -> DataFrame:
    """Write the next version of the table in ``folder`` and return it as stored.

    Earlier versions stay, so readers of them are not disturbed; a reader of the whole
    folder finds the newest as the largest ``version``.
    """
    path = f"{folder}/version={datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


#: Standard CSV: quotes are doubled, line breaks may stand inside them, and a null differs from an empty text.
CSV_FORMAT = {"header": "true", "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def export_csv(df: DataFrame, folder: str, sort_by: Sequence[str], file_rows: int = 1_000_000) -> DataFrame:
    """Write the next version of a CSV export in ``folder`` and return it as read back, with each record's ``line``.

    Records stand in the order of ``sort_by`` in each file and over the names of the
    files, of at most ``file_rows`` each.  Every version is a folder of its own, so
    nothing of an earlier export is left in it.
    """
    path = f"{folder}/version={datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    # As texts, times have a fraction only where it isn't zero.
    times = [f.name for f in df.schema if f.dataType.typeName().startswith("timestamp")]
    texts = df.orderBy(*sort_by).withColumns({c: F.col(c).cast("string") for c in times})
    texts.write.options(**CSV_FORMAT, maxRecordsPerFile=file_rows).csv(path)
    # A file is never split, so its records have consecutive ids in their order.  Only a
    # missing value reads as null, since the mark for it is no text that occurs.
    read = df.sparkSession.read.schema(texts.schema).options(**CSV_FORMAT, nullValue="\0\0").csv(path) \
        .select("*", F.col("_metadata.file_name").alias("_file"), F.monotonically_increasing_id().alias("_id")).checkpoint()
    files = read.groupBy("_file").agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    files = files.select("_file", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return read.join(files, "_file").select((F.col("_id") + F.col("_shift")).alias("line"), *[F.col(c).cast(df.schema[c].dataType) for c in df.columns])


def write_csv(df: DataFrame, path: str, sort_by: Sequence[str] = ()) -> None:
    """Headed CSV export, ordered by ``sort_by`` (a distributed range sort)."""
    out = df.orderBy(*sort_by) if sort_by else df
    # Texts keep their spaces: the feed's dirty values must survive the round trip.
    out.write.mode("overwrite").option("header", "true").option(
        "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
    ).option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)
