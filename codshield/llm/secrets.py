"""Secret scan with multipart credential linking, in DataFrame functions only.

Assignments, access identifiers and long hexadecimal strings are secrets in
themselves.  A 40-character key or an endpoint is only a weak sign: it is reported
when a part that complements it stands in the same scope, a stretch of text around
that part.  Weak candidates and scopes meet in an interval join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codshield.llm.frames import let, with_fields

ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KEY = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/_=-])"
ENDPOINT = r"""[a-z][a-z0-9+.-]{1,15}://[^\x00-\x20"'<>`]+"""
MIN_VALUE = 6
#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "key", "endpoint")
#: Weak kinds, each with the kinds that complete it to a usable credential.
COMPLEMENTS = {"key": ("access",), "endpoint": ("assign", "access")}
DEFAULT_REACH = 300
MARK = "[SECRET]"
#: Code points that redaction handles together.
_PART = 4096


def _running(values: Column, step: int = 256) -> Column:
    """Sum of all earlier values for each element of an array.

    Sums run inside blocks and then over blocks, since growing one long array
    element by element would copy it each time.
    """
    def scan(xs: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("total"), F.array().cast("array<long>").alias("before"))
        return F.aggregate(xs, start, lambda s, x: F.struct((s["total"] + x).alias("total"),
                                                            F.concat(s["before"], F.array(s["total"])).alias("before")))["before"]

    def over(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0).cast("long"), lambda s, x: s + x))
        return F.flatten(F.zip_with(blocks, scan(totals), lambda b, first: F.transform(scan(b), lambda x: x + first)))

    starts = lambda xs: F.sequence(F.lit(1), F.greatest(F.size(xs), F.lit(1)), F.lit(step))
    return let(values, lambda xs: let(F.transform(starts(xs), lambda s: F.slice(xs, s, step)), over))


def _spans(text: Column, kind: str, pattern: str, value_group: int = 0) -> Column:
    """Spans of the leftmost non-overlapping matches, from the lengths of the matches and of what lies between them."""
    lengths = lambda xs: F.transform(xs, lambda x: F.length(x).cast("long"))
    matches = lengths(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    values = lengths(F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)))
    gaps = lengths(F.split(text, pattern, -1))

    def build(found: Column) -> Column:
        steps = F.zip_with(found["matches"], found["gaps"], lambda m, g: F.coalesce(m, F.lit(0)) + g)
        starts = F.slice(F.zip_with(_running(steps), found["gaps"], lambda before, gap: before + gap), F.lit(1), F.size(found["matches"]))
        spans = F.transform(F.arrays_zip(starts.alias("start"), found["matches"].alias("size"), found["values"].alias("value")),
                            lambda x: F.struct(x["start"], F.lit(KINDS.index(kind)).alias("place"),
                                               (x["start"] + x["size"]).alias("end"), x["value"]))
        return F.filter(spans, lambda x: x["value"] >= (MIN_VALUE if value_group else 1))

    found = let(F.struct(matches.alias("matches"), gaps.alias("gaps"), values.alias("values")), build)
    kept = F.transform(found, lambda x: F.struct(x["start"], x["place"], x["end"]))
    return F.when(text.rlike(pattern), kept).otherwise(F.array().cast(SPANS))


SPANS = "array<struct<start: bigint, place: int, end: bigint>>"


def strong_spans(text: Column) -> Column:
    """Spans that are secrets in themselves, in text order."""
    return F.array_sort(F.concat(_spans(text, "assign", ASSIGNMENT, 2), _spans(text, "access", ACCESS), _spans(text, "hex", HEX)))


def weak_spans(text: Column) -> Column:
    """Candidates that need a complementary part."""
    return F.concat(_spans(text, "key", KEY), _spans(text, "endpoint", ENDPOINT))


def link_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Weak spans of ``parts`` (``text_key, strong, weak``) in the scope of a complementary part: ``text_key, linked``.

    A scope runs from ``reach`` code points before a strong part to ``reach`` after
    it; a weak span is in it if they overlap.  Both sides are dealt out by text and
    to every cell of that length that they touch, so a cell holds a bounded number
    of parts, and the semi join yields no pairs.
    """
    parts = parts.dropDuplicates(["text_key"])
    weak = parts.select("text_key", F.explode("weak").alias("w")) \
        .select("text_key", "w", F.explode(F.sequence(F.floor(F.col("w.start") / reach), F.floor((F.col("w.end") - 1) / reach))).alias("cell"))
    scopes = parts.select("text_key", F.explode("strong").alias("s")) \
        .select("text_key", F.col("s.place").alias("place"), F.greatest(F.col("s.start") - reach, F.lit(0)).alias("opens"),
                (F.col("s.end") + reach).alias("closes")) \
        .select("*", F.explode(F.sequence(F.floor(F.col("opens") / reach), F.floor(F.col("closes") / reach))).alias("cell"))
    w, s = weak.alias("weak"), scopes.alias("scope")
    fits = reduce(lambda a, b: a | b, [
        (F.col("w.place") == KINDS.index(kind)) & F.col("scope.place").isin([KINDS.index(k) for k in complements])
        for kind, complements in COMPLEMENTS.items()])
    near = (F.col("w.end") > F.col("opens")) & (F.col("w.start") <= F.col("closes"))
    met = w.join(s, (F.col("weak.text_key") == F.col("scope.text_key")) & (F.col("weak.cell") == F.col("scope.cell")) & fits & near,
                 "left_semi")
    return met.groupBy("text_key").agg(F.collect_set("w").alias("linked"))  # a span may meet scopes in several cells


def scan_secrets(df: DataFrame, text_col: str = "text", reach: int = DEFAULT_REACH) -> DataFrame:
    """Append ``strong_spans`` and ``secret_spans`` for the whole text of each row.

    Both are arrays of ``start, place, end`` in text order: code points, end
    exclusive, ``place`` the index of the kind in ``KINDS``.  ``secret_spans`` adds
    the linked weak candidates to the strong spans.  A null or empty text has no
    spans; equal texts are linked once and share the result; input columns named
    like the results are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.sha2(text, 256)
    parts = df.select(key.alias("text_key"), text.alias("text")).select("text_key", "text", strong_spans(F.col("text")).alias("strong")) \
        .filter(F.size("strong") > 0).select("text_key", "strong", weak_spans(F.col("text")).alias("weak")).filter(F.size("weak") > 0)
    found = with_fields(df, F.struct(strong_spans(text).alias("strong_spans"), key.alias("secret_spans")), ["strong_spans", "secret_spans"])
    linked = link_parts(parts, reach).select(F.col("text_key").alias("secret_spans"), "linked")
    merged = F.array_sort(F.concat("strong_spans", F.coalesce("linked", F.array().cast(SPANS))))
    out = found.alias("found").join(linked.alias("linked"), "secret_spans", "left")
    return out.select(*[F.col(f"found.`{c}`") for c in found.columns if c != "secret_spans"], merged.alias("secret_spans"))


def describe_spans(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["place"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = MARK) -> Column:
    """The text with each stretch covered by ``spans`` (in text order) replaced by one mark; null stays null.

    The text is cut into parts of fixed length first, so the time does not grow with
    the number of spans times the length of the text.
    """
    def clean(part: Column, number: Column) -> Column:
        opens = number.cast("long") * _PART
        start = F.struct(F.lit("").alias("done"), opens.alias("at"))
        cut = lambda s, *length: F.substring(part, (s["at"] - opens + 1).cast("int"), *(length or [F.lit(_PART)]))

        def add(s: Column, x: Column) -> Column:
            gap = cut(s, F.greatest(x["start"] - s["at"], F.lit(0)).cast("int"))
            return F.struct(F.concat(s["done"], gap, F.when(x["start"] >= s["at"], F.lit(mark)).otherwise(F.lit(""))).alias("done"),
                            F.greatest(s["at"], x["end"]).alias("at"))

        touching = F.filter(spans, lambda x: (x["start"] < opens + _PART) & (x["end"] > opens))
        return F.aggregate(touching, start, add, lambda s: F.concat(s["done"], cut(s)))

    parts = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PART}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, F.array_join(F.transform(parts, clean), "")).otherwise(text)
