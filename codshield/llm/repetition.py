"""Quality rules on repetition inside a text, by a suffix array over its words.

Neighbours in the suffix array that share a long prefix bound the intervals of
maximal repeated passages.  The rule limits how much of a text such passages cover
and how long the longest is.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codshield.llm.frames import with_fields

#: Words of a repeated passage: for the base rule, and for the limit on what repeats cover, which sees shorter ones too.
MIN_PASSAGE = 8
SHORT_PASSAGE = 5
MAX_COVERED = 0.3
MAX_LONGEST = 50
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
_BATCH_WORDS = 100_000
_SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\r\v\f"
FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat")


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """For each position of an integer sequence, the length of the longest passage from there that also starts elsewhere.

    Prefix doubling sorts the suffixes; each pass takes up only those that still
    tie.  Going back through the passes gives the common prefixes of neighbours.
    """
    n = len(symbols)
    _, rank, counts = np.unique(symbols, return_inverse=True, return_counts=True)
    tied = np.flatnonzero(counts[rank] > 1)
    rank = (np.cumsum(counts) - counts)[rank]
    passes: list[tuple[np.ndarray, np.ndarray]] = []
    width = 1
    while len(tied):
        after = np.where(tied + width < n, rank[np.minimum(tied + width, n - 1)], -1)
        own = rank[tied]
        order = np.lexsort((after, own))
        tied, own, after = tied[order], own[order], after[order]
        place = np.arange(len(tied))
        new_group = np.r_[True, own[1:] != own[:-1]]
        new_part = new_group | np.r_[True, after[1:] != after[:-1]]
        first_of_group = np.maximum.accumulate(np.where(new_group, place, 0))
        first_of_part = np.maximum.accumulate(np.where(new_part, place, 0))
        passes.append((tied, own))
        rank[tied] = own + first_of_part - first_of_group
        tied = tied[~(new_part & np.r_[new_part[1:], True])]
        width *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    left, right = suffixes[:-1], suffixes[1:]
    shared = np.zeros(max(n - 1, 0), np.int64)
    for tied, own in reversed(passes):
        rank[tied] = own
        width //= 2
        a, b = left + shared, right + shared
        same = np.maximum(a, b) < n
        same[same] = rank[a[same]] == rank[b[same]]
        shared[same] += width
    longest = np.zeros(n, np.int64)
    longest[left] = shared
    longest[right] = np.maximum(longest[right], shared)
    return longest


def repeated_words(texts: Sequence[list[bytes]], sizes: Sequence[int] = (MIN_PASSAGE, SHORT_PASSAGE)) -> list[tuple[int, ...]]:
    """For each list of words: for each size, words covered by repeated passages of so many words or more; then the longest repeat."""
    numbers: dict[tuple[int, bytes], int] = {}
    # The same word in another text is another symbol, so nothing repeats across texts.
    symbols = np.fromiter((numbers.setdefault((i, w), len(numbers)) for i, words in enumerate(texts) for w in words), np.int64)
    if not len(symbols):
        return [(0,) * (len(sizes) + 1)] * len(texts)
    longest = longest_repeats(symbols)

    def covered(size: int) -> np.ndarray:
        starts = np.flatnonzero(longest >= size)
        steps = np.zeros(len(symbols) + 1, np.int64)
        np.add.at(steps, starts, 1)
        np.add.at(steps, starts + longest[starts], -1)
        return np.cumsum(steps[:-1]) > 0

    spans = [covered(size) for size in sizes]
    ends = np.cumsum([len(words) for words in texts])
    return [(*(int(s[e - len(w):e].sum()) for s in spans), int(longest[e - len(w):e].max(initial=0))) for w, e in zip(texts, ends, strict=True)]


def _without(data: bytes, characters: bytes) -> int:
    return len(data) - len(data.translate(None, characters))


def measure(texts: Sequence[str | None]) -> list[tuple[int, ...]]:
    """The values of ``FIELDS`` for each text."""
    out: list[tuple[int, ...]] = []
    plain: list[tuple[int, ...]] = []
    held: list[list[bytes]] = []
    n_held = 0

    def flush() -> None:
        out.extend(a + b for a, b in zip(plain, repeated_words(held), strict=True))
        plain.clear()
        held.clear()

    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        lines = [line for line in data.split(b"\n") if line.strip()]  # on bytes, white space is ASCII only
        words = data.split()
        plain.append((len(words), len(text or "") - _without(data, _SPACE), _without(data, _SYMBOLS), len(lines) - len(set(lines))))
        held.append(words)
        n_held += len(words)
        if n_held >= _BATCH_WORDS:
            flush()
            n_held = 0
    flush()
    return out


def judge_repetition(df: DataFrame, text_col: str = "text", max_covered: float = MAX_COVERED, max_longest: int = MAX_LONGEST) -> DataFrame:
    """Append the values of ``FIELDS``, ``base_failed`` and ``kept`` for the whole text of each row.

    ``base_failed``: the text has under 20 words, or over 30 percent of its words lie
    in repeated passages.  ``kept``: it did not fail, at most ``max_covered`` of
    its words lie in repeated passages of five words or more, so that a text of short
    phrases said again and again goes too, and none is longer than ``max_longest`` words.  Null and empty texts have no words and
    fail.  Repeated rows are judged alike; input columns named like the results are
    replaced.
    """
    @F.arrow_udf(f"struct<{', '.join(f'{f}: long' for f in FIELDS)}>")
    def measured(texts: pa.Array) -> pa.Array:
        columns = np.array(measure([t.as_py() for t in texts]), np.int64).reshape(-1, len(FIELDS)).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], list(FIELDS))

    out = with_fields(df, measured(F.col(text_col)), FIELDS)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    kept = ~failed & (F.col("n_covered_words") <= max_covered * F.col("n_words")) & (F.col("longest_repeat") <= max_longest)
    return with_fields(out, F.struct(failed.alias("base_failed"), kept.alias("kept")), ["base_failed", "kept"])
