"""Turn a table of raw documents into tokens for training.

Each stage takes the documents that the one before has kept and returns documents,
the last one tokens.  ``run`` writes every stage to the cluster's shared folder and
reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codshield.llm import bpe, language, mixing, queries, secrets, simhash
from codshield.llm.frames import read_corpus_table
from codshield.session import work_dir


def _as_rows(docs: DataFrame) -> DataFrame:
    """Documents in one column ``row``, so that no column of theirs meets an operator's result of the same name."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def _with(rows: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The documents of ``_as_rows`` again, with some columns changed."""
    return rows.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Label documents without a language, as learned from the labelled ones; those in none go (null or no letters).

    If no document is labelled, those with letters stay as they are.
    """
    profiles = language.fit_profiles(docs)
    if not profiles.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.identify(_as_rows(docs), profiles, "row.text").filter(F.col("lang_pred") != language.UNDETERMINED)
    return _with(found, docs.columns, lang=F.coalesce("row.lang", "lang_pred"))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id stays, once if its row is repeated.

    Documents that share an id but not their text are different ones.  A document
    without an id comes after all that have one.
    """
    named = docs.withColumn("_name", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text")))
    first = simhash.near_duplicates(named, shingle_words=3, max_distance=2, id_col="_name") \
        .filter("doc_id <=> component_id").select(F.col("doc_id").alias("_name"))
    same = Window.partitionBy("_name").orderBy("source", "lang")
    return named.join(first, "_name", "left_semi").withColumn("_nth", F.row_number().over(same)).filter("_nth = 1").select(docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace every secret by a mark; all documents stay."""
    found = secrets.scan_secrets(_as_rows(docs), "row.text")
    clean = found.withColumn("clean", secrets.redact(F.col("row.text"), F.col("secret_spans")))
    return _with(clean, docs.columns, text=F.col("clean"), n_chars=F.length("clean").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents as the mix takes them: in part, as a whole, or twice."""
    plan = mixing.plan_mix(docs, queries.SOURCE_WEIGHTS, queries.MIX_SHARE)
    return mixing.mixed_texts(docs, *plan).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document, with its id, language and source."""
    return bpe.encode(docs, queries.vocabulary_file()).select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicates", keep_one_near_duplicate),
    ("secrets", remove_secrets),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    folder = f"{work_dir(spark)}/corpus-{uuid4().hex}"
    docs = read_corpus_table(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
