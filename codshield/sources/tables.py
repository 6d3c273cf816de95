"""Read the tables of a data folder with their declared schemas.

A folder holds one Parquet dataset per table, named ``<table>.parquet`` (a file or
a directory of part files).  Declaring the schema keeps types stable across files
and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from codshield.sources.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one table; unknown names are read with the file's own schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a table's files; new files are picked up as they land."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    """The order feed as a headed CSV export, parsed with the declared schema."""
    from codshield.sources.schemas import SHOP_ORDERS

    return (
        spark.read.schema(SHOP_ORDERS)
        .option("header", "true")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def _status(spark: SparkSession, path: str):
    """Hadoop's status of a file or folder, or None if nothing is there."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p) if fs.exists(p) else None


def stream_source(spark: SparkSession, base_dir: str, name: str) -> str:
    """Path a file stream can watch for a table: its directory, or a glob for a one-file table."""
    path = table_path(base_dir, name)
    status = _status(spark, path)
    return path if status is not None and status.isDirectory() else path + "*"


def source_version(spark: SparkSession, base_dir: str, name: str) -> str:
    """Differs when a one-file table has been replaced.

    A directory only gains files, which a stream over it finds by itself, so it keeps one version.
    """
    status = _status(spark, table_path(base_dir, name))
    return "" if status is None or status.isDirectory() else f"{status.getModificationTime()}-{status.getLen()}"
