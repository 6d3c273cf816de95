"""Corpus jobs: each reads its whole table from a data folder and returns its full result."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codshield.llm import bpe, chats, divergence, language, mixing, order, passages, pieces, repetition, secrets, simhash, topk
from codshield.llm.frames import read_corpus_table
from codshield.session import work_dir

#: Weights of the sources in order of their names, and the size of the mix as a share of all words.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
#: Sequences for training: tokens in each, the vocabulary's free id that ends a document, and sequences in a shard.
SEQUENCE_TOKENS = 2048
FREE_ID = 50256
SHARD_SEQUENCES = 4096


def vocabulary_file(folder: str | None = None) -> str:
    """The multilingual byte-level vocabulary in ``folder`` (by default the one named by TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of each document, and digests of its ids and of the bytes that they decode to."""
    docs = read_corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    decoded = bpe.decode(bpe.encode(docs, vocabulary_file()).drop("text"), vocabulary_file())
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def piece_model_file(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder`` (by default the one named by TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece ids of each document: their number, a digest of them and one of the text that they decode to."""
    docs = read_corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    decoded = pieces.decode(pieces.encode(docs, piece_model_file()).drop("text"), piece_model_file())
    return decoded.select("doc_id", F.col("n_pieces").alias("n_tokens"), F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of each document: counts and a digest of those found by pattern alone, and all spans with the linked parts."""
    docs = read_corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    count = lambda kind: F.size(F.filter("strong_spans", lambda s: s["place"] == secrets.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return secrets.scan_secrets(docs).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(secrets.describe_spans(F.col("strong_spans")), 256).alias("base_sha256"),
        secrets.describe_spans(F.col("secret_spans")).alias("spans"),
        (F.size("secret_spans") - F.size("strong_spans")).cast("long").alias("n_linked"))


def language_identification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of each document, by profiles learned from two thirds of the labelled documents."""
    docs = read_corpus_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    profiles = language.fit_profiles(docs.filter(~held_out))
    return language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), profiles) \
        .select("doc_id", "held_out", "lang_pred", "score")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that a mix of the sources to target weights takes."""
    docs = read_corpus_table(spark, base_dir, "documents").select("doc_id", "text", "source")
    plan = mixing.plan_mix(docs, SOURCE_WEIGHTS, MIX_SHARE)
    return mixing.mixed_amounts(*plan).select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    docs = read_corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    return simhash.near_duplicates(docs, shingle_words=3, max_distance=2) \
        .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repetition_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts, repetition and verdict for each document."""
    docs = read_corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    return repetition.judge_repetition(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_covered_words", "longest_repeat")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every fiftieth embedding the five others with the highest inner product, in steps of 1/256.

    Embeddings with null, NaN or infinite components take no part.
    """
    rows = read_corpus_table(spark, base_dir, "embeddings")
    # F.floor gives a long, which would turn NaN and infinity into finite numbers.
    scaled = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(256 * x.cast("double")).cast("double")))
    return topk.top_inner_products(rows.select("vec_id", scaled.alias("vector")), F.col("vec_id") % 50 == 0, k=5)


def repaired_chats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation with legal roles and an answer at its end, rendered for training."""
    return chats.format_chats(read_corpus_table(spark, base_dir, "conversations"))


def shuffled_sequences(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Store all documents as shard files of token sequences in training order, and return the records of these files.

    The files go to the new folder ``folder``, by default one below the checkpoint folder.
    """
    docs = read_corpus_table(spark, base_dir, "documents")
    path = folder or f"{work_dir(spark)}/shards-{uuid4().hex}"
    order.write_shards(order.training_order(docs, vocabulary_file(), SEQUENCE_TOKENS, FREE_ID, SHARD_SEQUENCES, key=1), path)
    return order.read_shards(spark, path, SEQUENCE_TOKENS, SHARD_SEQUENCES)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of each document without the passages of 200 bytes that occur more than once."""
    docs = read_corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    total = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    digests = {"n_bytes": F.col("n_bytes"), "n_removed": total, "n_spans": F.size("removed").cast("long"), "kept_sha256": F.sha2("kept", 256)}
    return passages.remove_repeats(docs, results=digests).select("doc_id", *digests)


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the word use of each source differs from the other sources of its language, and the terms that stand out most."""
    return divergence.audit_sources(read_corpus_table(spark, base_dir, "documents"), min_docs=10, top_terms=10)
