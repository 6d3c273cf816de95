import random
import re
from collections import Counter

import numpy as np

from codshield.llm import queries, repetition
from tests.llm.samples import ODD_TEXTS, documents, prose


def slow_repeats(words):
    n = len(words)
    shared = lambda i, j: next((k for k in range(n - max(i, j)) if words[i + k] != words[j + k]), n - max(i, j))
    return [max((shared(i, j) for j in range(n) if j != i), default=0) for i in range(n)]


def slow_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")

    def repeated(size):
        windows = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        return len({i + k for i, w in enumerate(windows) if w in often for k in range(size)})

    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated(8), repeated(5),
            max(slow_repeats(words), default=0) if len(words) < 500 else None)


def test_longest_repeats_equal_comparison_of_all_suffixes():
    r = random.Random(2)
    for size, letters in [(1, 1), (2, 1), (40, 1), (60, 2), (90, 3), (120, 20), (30, 30)]:
        for _ in range(8):
            symbols = [r.randrange(letters) for _ in range(size)]
            assert repetition.longest_repeats(np.array(symbols)).tolist() == slow_repeats(symbols)


def test_measures_equal_plain_counts(spark, monkeypatch):
    part = prose(9, 60)
    texts = [*ODD_TEXTS, part, f"{part}\n{part}\n# {part}", "word " * 300, "a | b\n\n \na | b\n", f"{part} x {part[:50]}", part, prose(4, 450)]
    docs = documents(spark, texts).withColumnsRenamed({"lang": "kept", "source": "N_Words"})
    rows = {r.doc_id: r for r in repetition.judge_repetition(docs).collect()}
    for i, text in enumerate(texts):
        assert tuple(rows[i][f] for f in repetition.FIELDS) == slow_measures(text), text
    monkeypatch.setattr(repetition, "_BATCH_WORDS", 70)
    assert repetition.measure(texts) == [slow_measures(t) for t in texts]
    verdicts = [(rows[len(ODD_TEXTS) + i].base_failed, rows[len(ODD_TEXTS) + i].kept) for i in range(3)]
    assert verdicts == [(False, True), (True, False), (True, False)]
    assert repetition.judge_repetition(documents(spark, [])).count() == 0


def test_short_phrases_said_again_and_again_go(spark):
    # Six-word phrases between new words: no passage of eight words repeats, and none is long.
    text = " ".join(f"buy our fine blue shoes today {i}" for i in range(30))
    row = repetition.judge_repetition(documents(spark, [text])).first()
    assert (row.n_repeat_words, row.n_covered_words, row.longest_repeat) == (0, 180, 6)
    assert (row.base_failed, row.kept) == (False, False)


def test_job(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    rows = queries.repetition_rules(spark, odd).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, chars, symbols, lines, repeated, *_ = slow_measures(texts[r.doc_id]) if len(texts[r.doc_id] or "") < 6000 else r[1:6]
        assert tuple(r[1:6]) == (n, chars, symbols, lines, repeated)
        assert r.base_failed == (n < 20 or 100 * repeated > 30 * n) and not (r.base_failed and r.kept)


def test_clean_documents_stay(spark, sf01):
    rows = queries.repetition_rules(spark, sf01).join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").filter("n_words >= 20").collect()
    clean = [r for r in rows if r.quality == 1]
    assert sum(r.kept for r in clean) >= 0.99 * len(clean)
