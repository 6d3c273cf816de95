"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codshield.sources.tables import table_path


def read_corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One corpus table (documents, embeddings, conversations) with the file's own schema."""
    return spark.read.parquet(table_path(base_dir, name))


def with_fields(df: DataFrame, result: Column, fields: Sequence[str]) -> DataFrame:
    """Append the named fields of the struct ``result``; input columns of the same names are replaced."""
    taken = {f.lower() for f in fields}
    kept = [c for c in df.columns if c.lower() not in taken]
    struct = f"_result_{uuid4().hex}"
    staged = df.select(*[F.col(f"`{c}`") for c in kept], result.alias(struct))
    return staged.select(*[F.col(f"`{c}`") for c in kept], *[F.col(f"{struct}.{f}").alias(f) for f in fields])


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]
