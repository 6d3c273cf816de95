"""Compares the word use of the sources of each language.

Only terms of enough documents count.  They are found by growing prefixes: the bytes
that terms start with are counted in documents, those in too few are discarded, and the
rest is extended to twice the length, until only complete terms remain.  So rare terms,
the bulk of any vocabulary, never have to be counted as a whole.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of the first prefixes; every level doubles them.
FIRST_BYTES = 6
#: Ends a complete term, so that it differs from longer ones that start with it.
END = b"\0"
#: Letters stay, A to Z in lower case, and so does all beyond ASCII; the rest separates terms.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())
#: Bits of the table that tells tasks which prefixes are left, 8 MB whatever the vocabulary; clashes only keep too much.
_FILTER_BITS = 1 << 26
#: Bytes of text that a task splits into terms at once, unless one text is longer.
_PART_BYTES = 1 << 23
_SCALE = 1_000_000_000


def _may_be_left(bits: bytes, langs: pa.DictionaryArray, lang: np.ndarray, prefixes: Iterable[bytes]) -> np.ndarray:
    """Whether each prefix may be left in its language (a place in ``langs``), by the shared table of bits."""
    seeds = np.array([zlib.crc32(name.encode() + END) for name in langs.dictionary.to_pylist()], np.int64)
    place = np.fromiter(map(zlib.crc32, prefixes, seeds[lang].tolist()), np.int64, len(lang)) % _FILTER_BITS
    return (np.frombuffer(bits, np.uint8)[place >> 3] >> (place & 7) & 1).astype(bool)


def _read_terms(batches: Iterator[pa.RecordBatch], least: int = 1) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, list[bytes]]]:
    """Some rows at a time, the row and the place of each term of ``least`` bytes or more in them, and the different terms."""
    for batch in batches:
        text = batch["text"].cast(pa.binary())
        ends = np.cumsum(pc.binary_length(text).to_numpy().astype(np.int64))
        starts = np.flatnonzero(np.diff(ends // _PART_BYTES, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(text)]):
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, end - start], pa.int32()), text[start:end]), b"")[0].as_py()
            offsets = np.append(0, ends[start:end] - (ends[start - 1] if start else 0)).astype(np.int32)
            letters = pa.StringArray.from_buffers(end - start, pa.py_buffer(offsets), pa.py_buffer(joined.translate(_LETTERS)))
            words = pc.ascii_split_whitespace(letters)
            row, terms = np.repeat(np.arange(end - start), words.value_lengths().to_numpy()), words.flatten()
            long_enough = pc.greater_equal(pc.binary_length(terms), least)
            coded = terms.filter(long_enough).dictionary_encode()
            yield (batch[start:end], row[long_enough.to_numpy(zero_copy_only=False)], coded.indices.to_numpy().astype(np.int64),
                   coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist())


def _share_bits(prefixes: DataFrame):
    """The bit table of the prefixes (columns lang and prefix) as a broadcast value."""
    place = F.crc32(F.concat(F.col("lang").cast("binary"), F.lit(END), "prefix")) % _FILTER_BITS + 1
    parts = prefixes.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    width = len(parts[0]["bits"]) if parts else 1
    table = bytearray(_FILTER_BITS // 8)
    for r in parts:
        table[(r["part"] - 1) * width:r["part"] * width] = r["bits"]
    return prefixes.sparkSession.sparkContext.broadcast(bytes(table))


def _count_starts(docs: DataFrame, length: int, known, known_length: int) -> DataFrame:
    """Rows ``lang, prefix, docs``: documents that have a term with each prefix of ``length`` bytes whose shorter one is left."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, row, place, terms in _read_terms(batches, 1 if known is None else known_length):
            langs = rows["lang"].dictionary_encode()
            starts = pa.array([(t + END)[:length] for t in terms], pa.binary()).dictionary_encode()
            size = max(len(starts.dictionary), 1)
            # A document counts once for each prefix.
            row *= size
            row += starts.indices.to_numpy()[place]
            pairs = np.sort(row)
            row, start = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], size)
            found, docs = np.unique(langs.indices.to_numpy()[row] * np.int64(size) + start, return_counts=True)
            lang, start = np.divmod(found, size)
            prefixes = starts.dictionary.take(pa.array(start))
            if known is not None:
                left = _may_be_left(known.value, langs, lang, (p[:known_length] for p in prefixes.to_numpy(zero_copy_only=False)))
                lang, prefixes, docs = lang[left], prefixes.filter(pa.array(left)), docs[left]
            yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(lang)), prefixes, pa.array(docs)], ["lang", "prefix", "docs"])

    return docs.select("lang", "text").mapInArrow(count, "lang string, prefix binary, docs long") \
        .groupBy("lang", "prefix").agg(F.sum("docs").alias("docs"))


def frequent_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """Rows ``lang, term, docs`` for the terms (binary) in at least ``min_docs`` documents of a language.

    ``docs`` has lang and text (binary) without nulls.  There is one pass for each doubling of the longest such term.
    """
    kept, known, length = None, None, FIRST_BYTES
    while True:
        level = _count_starts(docs, length, known, length // 2).filter(F.col("docs") >= min_docs).checkpoint()
        complete = F.substring("prefix", -1, 1) == F.lit(END)
        whole = level.filter(complete).select("lang", F.expr("substring(prefix, 1, length(prefix) - 1)").alias("term"), "docs")
        kept = whole if kept is None else kept.union(whole)
        growing = level.filter(~complete).select("lang", "prefix")
        if growing.isEmpty():
            return kept
        known, length = _share_bits(growing), 2 * length


def count_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Rows ``lang, source, term, n``: occurrences of the terms in each source that has them."""
    known = _share_bits(terms.select("lang", F.col("term").alias("prefix")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, row, place, terms in _read_terms(batches):
            langs, sources = rows["lang"].dictionary_encode(), rows["source"].dictionary_encode()
            size, n_sources = max(len(terms), 1), len(sources.dictionary)
            group = langs.indices.to_numpy().astype(np.int64) * n_sources + sources.indices.to_numpy()
            place += group[row] * size
            found, n = np.unique(place, return_counts=True)
            group, place = np.divmod(found, size)
            lang, source = np.divmod(group, n_sources)
            left = _may_be_left(known.value, langs, lang, map(terms.__getitem__, place.tolist()))
            columns = (langs.dictionary, lang), (sources.dictionary, source), (pa.array(terms, pa.binary()), place)
            yield pa.RecordBatch.from_arrays([*[values.take(pa.array(at[left])) for values, at in columns], pa.array(n[left])], ["lang", "source", "term", "n"])

    counts = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term binary, n long") \
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))
    return counts.join(terms.select("lang", "term"), ["lang", "term"], "left_semi").select("lang", "source", "term", "n")


def _share_of(count: Column, total: Column, n_terms: Column) -> Column:
    """Smoothed share of a term in billionths, at least 1, exact for any count."""
    whole = lambda c: c.cast("decimal(25,0)")
    return 1 + F.call_function("div", whole(count + 2) * F.lit(_SCALE).cast("decimal(10,0)"), whole(total + 2 * n_terms))


def _compare_sources(uses: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows ``lang, source, item, value``: the distance of each two sources, summed over all kept terms.

    ``uses`` has a row for each term with the shares of the sources that have it; ``groups``
    a row for each source.  Each task adds up a table of sources by sources, as large as the result.
    """
    known: dict[str, tuple[dict[str, int], np.ndarray]] = {}
    for r in groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "unseen"))).alias("sources")).collect():
        known[r["lang"]] = {s["source"]: i for i, s in enumerate(r["sources"])}, np.array([s["unseen"] for s in r["sources"]], np.int64)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            by_lang: defaultdict[str, list] = defaultdict(list)
            for lang, shares in zip(batch["lang"].to_pylist(), batch["shares"].to_pylist()):
                by_lang[lang].append(shares)
            for lang, rows in by_lang.items():
                places, unseen = known[lang]
                table = np.tile(unseen, (len(rows), 1))
                at = [(i, places[s["source"]], s["share"]) for i, shares in enumerate(rows) for s in shares]
                row, column, share = np.array(at, np.int64).T
                table[row, column] = share
                total = totals.setdefault(lang, np.zeros((len(places),) * 2, np.int64))
                for i in range(len(places)):
                    p = table[:, i:i + 1]
                    total[i] += ((p - table) ** 2 // (p + table)).sum(axis=0)
        for lang, total in totals.items():
            names = list(known[lang][0])
            yield pa.RecordBatch.from_pydict({"lang": [lang] * total.size, "source": np.repeat(np.array(names, object), len(names)),
                                              "item": names * len(names), "value": total.ravel()})

    return uses.select("lang", "shares").mapInArrow(add_up, "lang string, source string, item string, value long") \
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(df: DataFrame, min_docs: int, top_terms: int) -> DataFrame:
    """Distances between the sources of a language, and the terms that each source uses more than its language.

    Terms are runs of ASCII letters, in lower case, and characters beyond ASCII, in at
    least ``min_docs`` rows of a language.  A share p is a term's smoothed share of the
    kept terms in billionths, and two shares lie (p - q)^2 / (p + q) apart.  Part ``pair``
    lists every other source of the language with the distance over all kept terms;
    part ``term`` the ``top_terms`` terms with the largest distance to the language among
    those that the source uses more.

    Null texts, languages and sources count as empty ones, repeated rows as documents of
    their own; ties are ordered by the bytes of ``item``; other columns are not read; an
    empty table gives no rows.
    """
    docs = df.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"),
                     F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    terms = frequent_terms(docs, min_docs)
    counts = count_terms(docs, terms).checkpoint()
    n_terms = terms.groupBy("lang").agg(F.count("*").alias("n_terms"))
    zero = lambda c: F.coalesce(c, F.lit(0))
    groups = docs.select("lang", "source").distinct() \
        .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(n_terms, "lang", "left") \
        .select("lang", "source", zero("total").alias("total"), zero("n_terms").alias("n_terms")) \
        .withColumn("lang_total", F.sum("total").over(Window.partitionBy("lang"))).checkpoint()
    shares = counts.join(groups, ["lang", "source"]).withColumn("share", _share_of(F.col("n"), F.col("total"), F.col("n_terms")))
    # A row for each term, with one entry for each source that has it.
    uses = shares.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.first("n_terms").alias("n_terms"), F.first("lang_total").alias("lang_total"),
                                              F.collect_list(F.struct("source", "share")).alias("shares")).checkpoint()

    seen = groups.filter("n_terms > 0").withColumn("unseen", _share_of(F.lit(0), F.col("total"), F.col("n_terms")))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").filter("source <> item") \
        .join(_compare_sources(uses, seen), ["lang", "source", "item"], "left") \
        .select("lang", "source", F.lit("pair").alias("part"), "item", zero("value").alias("value"))
    expected = _share_of(F.col("lang_n"), F.col("lang_total"), F.col("n_terms"))
    above = uses.select("lang", "term", expected.alias("q"), F.inline("shares")).withColumnRenamed("share", "p").filter("p > q") \
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order)
    return pairs.withColumn("rank", rank).union(above.withColumn("rank", rank).filter(F.col("rank") <= top_terms))
