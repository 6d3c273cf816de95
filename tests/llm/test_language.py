import zlib

import numpy as np

from codshield.llm import language, queries
from tests.llm.samples import ODD_TEXTS, documents

SENTENCES = {
    "en": "the quick brown fox jumps over the lazy dog and then runs through the woods with its friends",
    "de": "der schnelle braune Fuchs springt über den faulen Hund und läuft dann mit seinen Freunden durch den Wald",
    "ru": "быстрая коричневая лиса прыгает через ленивую собаку и потом бежит по лесу со своими друзьями",
}


def slow_counts(text):
    """N-grams of lower-case words with a space at either end, none of them a lone space."""
    counts = {}
    for word in language._NOT_LETTERS.sub(" ", text.lower()).split():
        for n in (1, 2, 3):
            for i in range(len(word) + 3 - n):
                gram = f" {word} "[i:i + n]
                if gram != " ":
                    counts[gram] = counts.get(gram, 0) + 1
    return counts


def code(gram):
    value = 0
    for c in gram:
        value = value << 21 | ord(c)
    return value


def test_ngram_counts_equal_plain_counts(monkeypatch):
    text = "It's the fox, the Fox! 42 über-fox x"
    expected = {code(g): n for g, n in slow_counts(text).items()}
    assert dict(zip(*map(np.ndarray.tolist, language.ngram_counts(text)), strict=True)) == expected
    for size in range(1, 12):  # long texts are cut between words, so no n-gram is lost or made up
        monkeypatch.setattr(language, "_SLICE", size)
        assert dict(zip(*map(np.ndarray.tolist, language.ngram_counts(text)), strict=True)) == expected
    monkeypatch.setattr(language, "_SLICE", 7)
    codes, counts = language.ngram_counts("abcdefg" * 3)
    assert sorted(codes) == codes.tolist() and counts[codes == code("abc")] == 3


def test_profiles_rank_the_most_frequent_ngrams(spark):
    docs = documents(spark, [*SENTENCES.values(), None, "kein Etikett"], lang=[*SENTENCES, "en", None])
    profiles = language.fit_profiles(docs, size=20)
    assert profiles.languages == ("de", "en", "ru")
    for j, lang in enumerate(profiles.languages):
        best = sorted(((-n, code(g)) for g, n in slow_counts(SENTENCES[lang]).items()))[:20]
        assert [int(profiles.ranks[np.searchsorted(profiles.grams, c), j]) for _, c in best] == list(range(20))


def test_odd_texts_and_distances(spark):
    profiles = language.fit_profiles(documents(spark, list(SENTENCES.values()), lang=list(SENTENCES)))
    texts = [*ODD_TEXTS, "der Hund läuft", "the dog runs " * 200_000, "собака бежит"]
    docs = documents(spark, texts, source=["x"] * len(texts)).withColumnsRenamed({"lang": "LANG_PRED", "source": "score"})
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(docs, profiles).collect()}
    for i, text in enumerate(texts):
        assert 0 <= found[i][1] <= 1
        assert (found[i] == ("und", 0.0)) == (not any(c.isalpha() for c in text or ""))
    assert [found[len(texts) - i][0] for i in (3, 2, 1)] == ["de", "en", "ru"]


def test_nothing_learned(spark):
    profiles = language.fit_profiles(documents(spark, []))
    assert [tuple(r) for r in language.identify(documents(spark, ["text"]), profiles).select("lang_pred", "score").collect()] == [("und", 0.0)]


def test_held_out_accuracy(spark, sf01):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    rows = queries.language_identification(spark, sf01).collect()
    assert len(rows) == len(truth) and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    held_out = [r for r in rows if r.held_out]
    right = sum(r.lang_pred == truth[r.doc_id] for r in held_out) / len(held_out)
    assert right > 0.97, right
