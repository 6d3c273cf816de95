import base64

import numpy as np
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from codshield.llm import bpe, queries
from tests.llm.samples import ODD_TEXTS, documents, prose

ACCESS = "AKIA" + "Q7" * 8  # made up


def stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def test_language_stage_rejects_only_texts_without_one(spark):
    texts = [*ODD_TEXTS, prose(1, 50)]
    docs = documents(spark, texts, lang=[None] * len(ODD_TEXTS) + ["en"])
    kept = stage("language identification")(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id: r.lang for r in kept.collect()} == {i: "en" for i, t in enumerate(texts) if any(map(str.isalpha, t or ""))}


def test_language_stage_keeps_unlabelled_tables(spark):
    texts = [*ODD_TEXTS, prose(1, 50)]
    docs = documents(spark, texts, lang=[None] * len(texts))
    kept = stage("language identification")(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id: r.lang for r in kept.collect()} == {i: None for i, t in enumerate(texts) if any(map(str.isalpha, t or ""))}


def test_one_of_each_group_stays(spark):
    texts = [prose(1, 80), prose(2, 80), prose(1, 80), prose(1, 80), prose(2, 80), prose(3, 80), prose(3, 80), None, ""]
    docs = documents(spark, texts, doc_id=[5, 4, 5, 6, None, None, None, 9, 8], source=["web", "x", "web", "y", None, None, "z", "q", "q"])
    kept = stage("near-duplicates")(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text or "", r.doc_id or 0) for r in kept.collect()) == sorted([(prose(1, 80), 5), (prose(2, 80), 4), (prose(3, 80), 0), ("", 8)])


def test_an_id_with_several_texts_keeps_no_copy_of_others(spark):
    a, b, c = (prose(i, 80) for i in (1, 2, 3))
    docs = documents(spark, [a, a, b, b, c, c], doc_id=[1, 2, 2, 5, None, 2])
    kept = stage("near-duplicates")(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([(1, a), (2, b), (2, c)])


def test_secrets_go_and_documents_stay(spark):
    docs = documents(spark, [f"x {ACCESS}.", "clean", None, ""])
    rows = stage("secrets")(spark, docs, "").orderBy("doc_id").collect()
    assert [(r.text, r.n_chars) for r in rows] == [("x [SECRET].", 11), ("clean", 5), (None, None), ("", 0)]


def test_columns_named_like_results_stay(spark):
    names = ["score", "lang_pred", "secret_spans", "strong_spans"]
    docs = documents(spark, [prose(1, 60), prose(2, 60) + f" {ACCESS}."], lang=["en", "xx"]).select("*", *[F.lit(7.5).alias(n) for n in names])
    for name in ("language identification", "secrets"):
        rows = stage(name)(spark, docs, "")
        assert rows.columns == docs.columns
        assert {(r.lang, *[r[n] for n in names]) for r in rows.collect()} == {("en", 7.5, 7.5, 7.5, 7.5), ("xx", 7.5, 7.5, 7.5, 7.5)}


def test_every_stage_takes_an_empty_table(spark):
    for _, function in corpus_pipeline.STAGES:
        assert function(spark, documents(spark, []), "").count() == 0


def test_run(spark, odd):
    rows = corpus_pipeline.run(spark, odd).collect()
    with open(queries.vocabulary_file(), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [plain.decode(np.frombuffer(r.token_ids, "<u4").tolist()) for r in rows]
    assert len(rows) > 500 and all(r.n_tokens for r in rows)
    assert not any("AKIA" in t for t in texts) and any("[SECRET]" in t for t in texts)
