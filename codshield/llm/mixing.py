"""Mix the sources of a corpus to target weights, in DataFrame functions only.

The words of each source are packed into blocks of fixed length.  Every output shard
draws multinomial source counts; the few draws that a source has beyond its share of
the whole mix go to sources below theirs.  A source's slots go through a pseudorandom
permutation of its block numbers, and the blocks are joined by number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codshield.llm.frames import let

WORD = r"[^\x20\x09-\x0D]+"
_ORDER_BUCKETS = 4096
_SPREAD = 10_000
_ROUNDS = 24
#: Ranges are joined by steps of this length, so few lie in one step.
_RANGE_STEP = 64


def count_words(text: Column) -> Column:
    """Words of a text (null: 0): each starts after white space or at the beginning."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def permuted(index: Column, size: Column, *seed: Column) -> Column:
    """Place of ``index`` in a seeded pseudorandom permutation of the numbers below ``size``.

    Swap-or-not rounds: each pairs every number with another one, and one hash of
    the pair decides whether the two swap, so the result is a permutation for any
    size, with no table and no retries.
    """
    def swap(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(turn, *seed), size) - x, size)
        return let(partner, lambda p: F.when(F.xxhash64(turn, F.greatest(x, p), *seed) % 2 == 0, p).otherwise(x))

    return F.aggregate(F.array(*map(F.lit, range(_ROUNDS))), index, swap)


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """Target words of each source, ``source, source_size, target``.

    ``sizes`` has one row for each source.  Sources in order of their names (null
    last) take the weights in turn and share ``share`` times all words.  No target
    exceeds ``most`` times its source's words; what is above goes to the others by
    weight.  That fills sources in order of words per weight, so one ordered sum
    over the source table tells which are full.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights)).cast("double")
    limited = sizes.withColumn("weight", weight).withColumn("room", most * F.col("source_size"))
    filling = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = limited.select(
        "source", "source_size", "room", "weight", F.row_number().over(filling).alias("place"),
        (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0.0))).alias("left"),
        F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)).alias("weights"))
    # A source is full if the level of those from it on would exceed its room; the level is that of the first that is not.
    fits = F.when(F.col("left") / F.col("weights") <= F.col("room") / F.col("weight"), F.col("left") / F.col("weights"))
    return level.withColumn("level", F.min_by(fits, F.when(fits.isNotNull(), F.col("place"))).over(everything)) \
        .select("source", "source_size", F.coalesce(F.least("room", F.col("level") * F.col("weight")), F.col("room")).alias("target"))


def _in_ranges(rows: DataFrame, value: str, ranges: DataFrame, start: str, length: str) -> DataFrame:
    """Join each row to the one range that holds ``value``; ranges do not overlap and empty ones hold nothing."""
    first, last = F.floor(F.col(start) / _RANGE_STEP), F.floor((F.col(start) + F.col(length) - 1) / _RANGE_STEP)
    steps = ranges.filter(F.col(length) > 0).withColumn("_step", F.explode(F.sequence(first, last)))
    return rows.withColumn("_step", F.floor(F.col(value) / _RANGE_STEP)).join(steps, "_step") \
        .filter((F.col(value) >= F.col(start)) & (F.col(value) < F.col(start) + F.col(length))).drop("_step")


def draw_slots(sources: DataFrame, shard_slots: int, seed: int) -> DataFrame:
    """Rows ``shard, slot, source, block`` of the mixed corpus.

    ``sources`` has a row for each source with ``taken_blocks``, its slots in the whole
    mix, ``blocks``, and the running sum ``first_slot`` and total ``slots`` of the former.
    Every slot draws its source by these weights, so a shard's source counts are
    multinomial.  A shard's counts then give its slots their places in their sources.
    What a source has drawn beyond its slots in the whole mix, a few of each shard, goes
    to the sources that have drawn too little.
    """
    # Slots start as ranges, which are dealt out before they unfold, so that a large source fills many tasks.
    ranges = sources.select("first_slot", "taken_blocks", "slots", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("taken_blocks") - 1, F.lit(_SPREAD).cast("long"))).alias("start"))
    each = ranges.repartition("first_slot", "start").select("slots", F.explode(F.sequence(
        F.col("first_slot") + F.col("start"), F.col("first_slot") + F.least(F.col("start") + _SPREAD, F.col("taken_blocks")) - 1)).alias("slot"))
    numbers = sources.select("first_slot", "taken_blocks")
    drawn = _in_ranges(each.select("slot", F.pmod(F.xxhash64(F.lit(seed), F.lit("source"), "slot"), "slots").alias("draw")), "draw", numbers, "first_slot", "taken_blocks") \
        .select(F.floor(F.col("slot") / shard_slots).alias("shard"), "slot", F.col("first_slot").alias("key")).checkpoint()

    counts = drawn.groupBy("shard", "key").agg(F.count("*").alias("n"))
    before = Window.partitionBy("key").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "key", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "key").orderBy("slot")
    placed = drawn.withColumn("nth", F.row_number().over(within)).join(offsets, ["shard", "key"]) \
        .select("shard", "slot", "key", (F.col("offset") + F.col("nth") - 1).alias("place"))

    # Per source, what it has drawn too much and too little, each as ranges of one common numbering.
    totals = sources.join(counts.groupBy(F.col("key").alias("first_slot")).agg(F.sum("n").alias("total")), "first_slot", "left") \
        .withColumn("total", F.coalesce("total", F.lit(0))) \
        .withColumn("above", F.greatest(F.col("total") - F.col("taken_blocks"), F.lit(0))).withColumn("below", F.greatest(F.col("taken_blocks") - F.col("total"), F.lit(0)))
    running = lambda c: F.sum(c).over(Window.orderBy("first_slot")) - F.col(c)
    totals = totals.withColumn("above_start", running("above")).withColumn("below_start", running("below")).checkpoint()
    # A permutation spreads what is too much over all shards.
    owned = placed.join(totals.select(F.col("first_slot").alias("key"), "taken_blocks", "above_start", "total"), "key") \
        .withColumn("place", permuted(F.col("place"), F.col("total"), F.lit(seed), F.col("key")))
    settled = owned.filter("place < taken_blocks").select("shard", "slot", "key", "place")
    spare = owned.filter("place >= taken_blocks").select("shard", "slot", (F.col("above_start") + F.col("place") - F.col("taken_blocks")).alias("number"))
    moved = _in_ranges(spare, "number", totals.select("first_slot", "total", "below", "below_start"), "below_start", "below") \
        .select("shard", "slot", F.col("first_slot").alias("key"), (F.col("total") + F.col("number") - F.col("below_start")).alias("place"))
    number = permuted(F.col("place") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.coalesce("source", F.lit("")))
    return settled.union(moved).join(sources.select(F.col("first_slot").alias("key"), "source", "blocks"), "key") \
        .select("shard", "slot", "source", number.alias("block"))


def plan_mix(df: DataFrame, weights: Sequence[int], share: float, most: float = 2.0, block_words: int = 1024,
             shard_slots: int = 4096, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Decide the mix: tables of documents, of slots and of block pieces.

    * documents: ``doc_id, text_hash, size, source, source_size, target, first_word``,
      a row for each input row, ``first_word`` being its place in its source.
    * slots: ``shard, slot, source, block`` of the mixed corpus.
    * pieces: ``source, block, doc_id, text_hash, first_word, piece, from_word, words``:
      what each block takes from which document.

    Blocks have ``block_words`` words; a small source has shorter ones, so that it
    fills at least a hundred and rounding to whole blocks stays near a percent.
    ``most`` must be a whole number: no block, hence no document, is taken more
    often.  The same input and seed give the same mix, however the rows are
    partitioned.  Null is a source of its own; rows without words take no part.
    """
    rows = df.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.col(text_col)).alias("text_hash"),
                     count_words(F.col(text_col)).alias("size"), F.col(source_col).alias("source")).checkpoint()
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    block = F.greatest(F.lit(1), F.least(F.lit(block_words), F.floor(F.col("source_size") / 100)))
    blocks = F.ceil(F.col("source_size") / F.col("block_size"))
    sources = source_targets(sizes, weights, share, most) \
        .withColumn("block_size", block).withColumn("blocks", blocks) \
        .withColumn("taken_blocks", F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * F.col("blocks")))
                    .otherwise(0).cast("long")) \
        .withColumn("first_slot", F.sum("taken_blocks").over(Window.orderBy(F.col("source").asc_nulls_last())) - F.col("taken_blocks")) \
        .withColumn("slots", F.sum("taken_blocks").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))) \
        .checkpoint()

    # A document's place in its source: offsets of hash buckets, then a running sum inside each bucket.
    dealt = rows.withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), F.lit(_ORDER_BUCKETS)))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("source", "bucket").agg(F.sum("size").alias("words")) \
        .select("source", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source", "bucket").orderBy("doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn("inside", F.sum("size").over(within) - F.col("size")).alias("d").join(
        offsets.alias("o"), F.col("d.source").eqNullSafe(F.col("o.source")) & (F.col("d.bucket") == F.col("o.bucket"))) \
        .select("d.*", (F.col("offset") + F.col("inside")).alias("first_word"))
    documents = placed.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))) \
        .select("doc_id", "text_hash", "size", "d.source", "source_size", "target", "first_word", "block_size").checkpoint()

    slots = draw_slots(sources.filter("taken_blocks > 0"), shard_slots, seed)

    first, last = F.col("first_word"), F.col("first_word") + F.col("size")
    piece = documents.filter("size > 0").select("*", F.explode(
        F.sequence(F.floor(first / F.col("block_size")), F.floor((last - 1) / F.col("block_size")))).alias("block"))
    start = F.greatest(first, F.col("block") * F.col("block_size"))
    end = F.least(last, (F.col("block") + 1) * F.col("block_size"))
    pieces = piece.select("source", "block", "doc_id", "text_hash", "first_word", (start - first).alias("from_word"),
                          (end - start).alias("words"))
    return documents, slots, pieces


def join_blocks(slots: DataFrame, pieces: DataFrame) -> DataFrame:
    """Pieces of the blocks that the mix takes, each with the number of ``times`` it is taken."""
    times = slots.groupBy("source", "block").agg(F.count("*").alias("times"))
    p, t = pieces.alias("p"), times.alias("t")
    return p.join(t, F.col("p.source").eqNullSafe(F.col("t.source")) & (F.col("p.block") == F.col("t.block"))).select("p.*", "times")


def mixed_amounts(documents: DataFrame, slots: DataFrame, pieces: DataFrame) -> DataFrame:
    """The document table with ``taken``: how many words of the row the mix takes, repeats counted."""
    taken = join_blocks(slots, pieces).groupBy("source", "first_word").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    d, t = documents.alias("d"), taken.alias("t")
    # Rows with words have a place of their own in their source; the others take nothing.
    same = F.col("d.source").eqNullSafe(F.col("t.source")) & (F.col("d.first_word") == F.col("t.first_word")) & (F.col("size") > 0)
    return d.join(t, same, "left").select("d.*", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"))


def mixed_texts(df: DataFrame, documents: DataFrame, slots: DataFrame, pieces: DataFrame, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus as documents: the rows of ``df`` with the text that the mix takes.

    A row appears once for each time that any of its words are taken, with the
    words taken that often; a text taken as a whole is left as it is.  The columns
    are those of ``df``.
    """
    # Repeated rows have an entry each; they are told apart by their number among equals.
    equals = Window.partitionBy("doc_id", "text_hash").orderBy("source", "first_word")
    entries = documents.filter("size > 0").select("doc_id", "text_hash", "source", "first_word", "size", F.row_number().over(equals).alias("nth"))
    copies = join_blocks(slots, pieces).select("source", "first_word", "from_word", "words", F.explode(F.sequence(F.lit(1).cast("long"), "times")).alias("copy")) \
        .groupBy("source", "first_word", "copy").agg(F.array_sort(F.collect_list(F.struct("from_word", "words"))).alias("parts"))
    e, c = entries.alias("e"), copies.alias("c")
    taken = e.join(c, F.col("e.source").eqNullSafe(F.col("c.source")) & (F.col("e.first_word") == F.col("c.first_word"))) \
        .select("doc_id", "text_hash", "nth", "size", "parts")

    row = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")
    keyed = df.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.col(text_col)).alias("text_hash"), row)
    keyed = keyed.withColumn("nth", F.row_number().over(Window.partitionBy("doc_id", "text_hash").orderBy(F.col("row")[_own(df, source_col)])))
    k, t = keyed.alias("k"), taken.alias("t")
    # The difference keeps the row number out of the join's keys, so the window's partitioning serves the join too.
    same = F.col("k.doc_id").eqNullSafe(F.col("t.doc_id")) & (F.col("k.text_hash") == F.col("t.text_hash")) & (F.col("k.nth") - F.col("t.nth") == 0)
    text = F.col("row")[_own(df, text_col)]
    words = F.regexp_extract_all(text, F.lit(rf"{WORD}[\x20\x09-\x0D]*"), F.lit(0))
    cut = let(words, lambda w: F.array_join(F.flatten(F.transform(F.col("parts"), lambda x: F.slice(
        w, (x["from_word"] + 1).cast("int"), x["words"].cast("int")))), ""))
    whole = F.aggregate("parts", F.lit(0).cast("long"), lambda s, x: s + x["words"]) == F.col("size")
    mixed = k.join(t, same).select("row", F.when(whole, text).otherwise(cut).alias("text"))
    return mixed.select(*[F.col("text").alias(c) if c == _own(df, text_col) else F.col("row")[c].alias(c) for c in df.columns])


def _own(df: DataFrame, name: str) -> str:
    """The column's name as the table spells it."""
    return next(c for c in df.columns if c.lower() == name.lower())
