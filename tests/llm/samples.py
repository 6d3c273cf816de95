"""Small document tables for the corpus tests; all texts and credentials are made up here."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

WORDS = "the river carries old boats past quiet towns where people mend nets and tell long stories about winter".split()


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


def documents(spark, texts, **columns):
    """A document table; ``columns`` gives further values by column name, a list each."""
    given = {"doc_id": list(range(len(texts))), "lang": ["en"] * len(texts), "source": ["web"] * len(texts)} | columns
    rows = [(i, t, lang, source, None if t is None else len(t))
            for i, t, lang, source in zip(given["doc_id"], texts, given["lang"], given["source"], strict=True)]
    return spark.createDataFrame(rows, DOCUMENTS)


#: Texts that operators tend to trip over.
ODD_TEXTS = [None, "", " ", "\n\n", "one", "zwei Wörter", "🙂🙂 mixed é́ text", "no-break\xa0space and\x1cseparators",
             "a" * 5000, " " * 5000 + "x", "tab\tand\vfeed\f", "12345 67890", "'s 've don't I'LL", "日本語のテキスト", "x\r\ny\r\n"]
