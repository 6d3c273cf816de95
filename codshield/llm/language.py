"""Language identification by rank-order profiles of character n-grams.

A profile is the list of a language's most frequent n-grams.  A document gets the
language whose profile its own most frequent n-grams are least out of place in.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codshield.llm.frames import with_fields

UNDETERMINED = "und"
PROFILE_SIZE = 400
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_SPACE = 32
_SLICE = 1_000_000


@dataclass(frozen=True)
class Profiles:
    """``ranks[i, j]``: place of n-gram ``grams[i]`` in the profile of ``languages[j]``; ``size`` if absent."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


def ngram_codes(text: str) -> np.ndarray:
    """Codes (21 bits a character) of all 1- to 3-grams inside words, lower case, word ends marked by a space."""
    letters = np.frombuffer(f" {_NOT_LETTERS.sub(' ', text.lower())} ".encode("utf-32-le", "surrogatepass"), "<u4")
    c = letters.astype(np.int64)
    solid = c != _SPACE
    pairs = (c[:-1] << 21) | c[1:]
    triples = (pairs[:-1] << 21) | c[2:]
    return np.concatenate([c[solid], pairs[solid[:-1] | solid[1:]], triples[solid[1:-1]]])


def slices(text: str) -> Iterator[str]:
    """The text in parts of about ``_SLICE`` characters, cut behind what is no letter, so that every word stays whole."""
    start = 0
    while start < len(text):
        gap = _NOT_LETTERS.search(text, start + _SLICE)
        end = gap.end() if gap else len(text)
        yield text[start:end]
        start = end


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram codes of a text and their counts, a slice at a time so that memory stays bounded."""
    codes, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for part in slices(text):
        more, times = np.unique(ngram_codes(part), return_counts=True)
        if not len(codes):
            codes, counts = more, times
            continue
        both, where = np.unique(np.concatenate([codes, more]), return_inverse=True)
        codes, counts = both, np.bincount(where, np.concatenate([counts, times])).astype(np.int64)
    return codes, counts


def fit_profiles(df: DataFrame, text_col: str = "text", lang_col: str = "lang", size: int = PROFILE_SIZE) -> Profiles:
    """Learn a profile per language from every row that has a text and a language.

    N-grams are counted on the executors and summed after a partial sum; only the
    ``size`` best of each language reach the driver.  Ties go to the smaller code.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[str]] = {}
            held: dict[str, int] = {}

            def flush(lang: str) -> pa.RecordBatch:
                codes, counts = np.unique(np.concatenate([ngram_codes(t) for t in texts[lang]]), return_counts=True)
                texts[lang], held[lang] = [], 0
                return pa.RecordBatch.from_pydict({"lang": [lang] * len(codes), "gram": codes, "n": counts})

            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for part in slices(text.as_py()):
                    texts.setdefault(lang, []).append(part)
                    held[lang] = held.get(lang, 0) + len(part)
                    if held[lang] >= _SLICE:
                        yield flush(lang)
            yield from (flush(lang) for lang in list(texts) if texts[lang])

    labelled = df.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).na.drop()
    counts = labelled.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    best = counts.withColumn("place", place).filter(F.col("place") <= size).select("lang", "gram", "place").toPandas()
    languages = tuple(sorted(best["lang"].unique()))
    grams = np.unique(best["gram"].to_numpy(np.int64))
    ranks = np.full((len(grams) + 1, len(languages)), size, np.int32)
    ranks[np.searchsorted(grams, best["gram"]), [languages.index(x) for x in best["lang"]]] = best["place"] - 1
    return Profiles(languages, grams, ranks, size)


def nearest_language(profiles: Profiles, text: str | None) -> tuple[str, float]:
    """The language with the smallest out-of-place distance, and one minus that distance as a share of the largest."""
    if not text or not profiles.languages or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    codes, counts = ngram_counts(text)
    own = codes[np.argsort(-counts, kind="stable")[:profiles.size]]
    at = np.searchsorted(profiles.grams, own)
    known = at < len(profiles.grams)
    known[known] = profiles.grams[at[known]] == own[known]
    ranks = profiles.ranks[np.where(known, at, len(profiles.grams))]
    # An n-gram that the profile lacks is as far out of place as can be.
    apart = np.where(ranks == profiles.size, profiles.size, np.abs(ranks - np.arange(len(own))[:, None])).sum(axis=0)
    best = int(apart.argmin())
    return profiles.languages[best], 1.0 - float(apart[best]) / (profiles.size * len(own))


def identify(df: DataFrame, profiles: Profiles, text_col: str = "text") -> DataFrame:
    """Append ``lang_pred`` and ``score`` (0 to 1) for the whole text of each row.

    A text that is null or has no letter gets ``und`` and 0, as does every text if
    no language was learned.  Equal distances go to the first language by name.
    Input columns named like the results are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(profiles)  # at most PROFILE_SIZE entries a language

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def nearest(texts: pa.Array) -> pa.Array:
        found = [nearest_language(shared.value, t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()),
                                           pa.array([x[1] for x in found], pa.float64())], ["lang_pred", "score"])

    return with_fields(df, nearest(F.col(text_col)), ["lang_pred", "score"])
