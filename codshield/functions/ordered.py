"""Ordered sums that stay distributed.

A window with no partition key, or one partitioned by a key that holds a third of
the rows, runs in a single task.  These helpers cut the order into buckets,
total each bucket with a partial aggregate, turn the bucket totals (a table whose
size is fixed by the bucket count) into offsets, and finish with a window inside
each bucket.  The result equals the plain window, row for row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 512


def _value_buckets(df: DataFrame, order_col: str, n_buckets: int) -> DataFrame:
    """Adds ``_bucket``: buckets of ``order_col`` ascending, cut at approximate quantiles.

    Only the cut points (at most ``n_buckets`` numbers) reach the driver.
    """
    fracs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = df.agg(F.percentile_approx(F.col(order_col).cast("double"), fracs, 10000)).first()[0] or []
    splits = sorted({float(b) for b in bounds if b is not None})
    splits = [float("-inf")] + [s for s in splits if s not in (float("-inf"), float("inf"))] + [float("inf")]
    staged = df.withColumn("_order_d", F.col(order_col).cast("double"))
    out = Bucketizer(splits=splits, inputCol="_order_d", outputCol="_bucket_d").transform(staged)
    return out.withColumn("_bucket", F.col("_bucket_d").cast("int")).drop("_order_d", "_bucket_d")


def cumulative_by_value(df: DataFrame, order_col: str, sum_cols: Sequence[str],
                        n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Running totals of ``sum_cols`` in ascending ``order_col`` order.

    ``df`` should hold one row per distinct non-null ``order_col`` value (group
    first).  Adds ``<c>_cum`` (inclusive running total) and ``<c>_total`` for
    each column; the descending running total is ``total - cum + value``.
    The grouped input is checkpointed, since the cut points and the sums both read it.
    """
    df = df.checkpoint(eager=True)
    b = _value_buckets(df, order_col, n_buckets)
    per_bucket = b.groupBy("_bucket").agg(*[F.sum(c).alias(f"_b_{c}") for c in sum_cols])
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = per_bucket.select(
        "_bucket",
        *[F.coalesce(F.sum(f"_b_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
        *[F.sum(f"_b_{c}").over(everything).alias(f"{c}_total") for c in sum_cols],
    )
    # The offsets table has at most n_buckets rows, so broadcasting it is bounded.
    joined = b.join(F.broadcast(offsets), "_bucket")
    within = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    out = joined
    for c in sum_cols:
        out = out.withColumn(f"{c}_cum", F.col(f"_off_{c}") + F.sum(c).over(within))
    return out.drop("_bucket", *[f"_off_{c}" for c in sum_cols])


def hash_cuts(df: DataFrame, group_col: str, hashed: Column, key_col: str, places: Callable[[Column], Sequence[Column]],
              bits: int = 16) -> list[Row]:
    """Where each group is to be cut when its rows are ordered by a hash of their key: rows ``group, cut, hash, key``.

    ``places`` turns the group's row count into the places to cut at (1-based, the row
    there is the last before the cut).  A histogram over the leading bits of the hash
    finds the few buckets that hold these places, and only their rows are ranked.
    """
    rows = df.select(F.col(group_col).alias("group"), F.col(key_col).alias("key"), hashed.alias("hash")) \
        .withColumn("bucket", F.shiftright("hash", 64 - bits))
    counts = rows.groupBy("group", "bucket").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("group").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    ends = counts.withColumn("end", F.sum("n").over(order)).withColumn("total", F.sum("n").over(Window.partitionBy("group")))
    held = ends.select("*", F.posexplode(F.array(*places(F.col("total")))).alias("cut", "place")) \
        .filter("place > end - n AND place <= end").select("group", "bucket", "cut", (F.col("place") - F.col("end") + F.col("n")).alias("nth"))
    within = Window.partitionBy("group", "bucket", "cut").orderBy("hash", "key")
    ranked = rows.join(held, ["group", "bucket"]).withColumn("rank", F.row_number().over(within))
    return ranked.filter("rank = nth").select("group", "cut", "hash", "key").collect()


def keyed_running_totals(df: DataFrame, key: str, order_cols: Sequence[str], sum_cols: Sequence[str],
                         block: Column) -> DataFrame:
    """Per ``key``, position and inclusive running totals in ``order_cols`` order.

    Rows of one key are split into blocks (``block`` must not decrease along the
    order, e.g. the order date), so a key with a third of all rows is spread
    over many tasks.  Adds ``_pos`` (1-based), ``<c>_cum`` and ``_first_block``.
    """
    d = df.withColumn("_blk", block)
    blocks = d.groupBy(key, "_blk").agg(
        F.count(F.lit(1)).alias("_bn"), *[F.sum(c).alias(f"_b_{c}") for c in sum_cols])
    before = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        key, "_blk",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_b_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
        F.min("_blk").over(Window.partitionBy(key)).alias("_first_block"),
    )
    joined = d.join(offsets, [key, "_blk"])
    within = Window.partitionBy(key, "_blk").orderBy(*order_cols)
    running = within.rowsBetween(Window.unboundedPreceding, 0)
    out = joined.withColumn("_pos", F.col("_off_n") + F.row_number().over(within))
    for c in sum_cols:
        out = out.withColumn(f"{c}_cum", F.col(f"_off_{c}") + F.sum(c).over(running))
    return out.drop("_blk", "_off_n", *[f"_off_{c}" for c in sum_cols])


def exact_percentile(df: DataFrame, value_col: str, q: float, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """One row, ``value``: exact percentile with linear interpolation at position q (n - 1).

    Values are counted per distinct value (a partial aggregate), ranked with
    :func:`cumulative_by_value`, and only the one or two rows that hold the
    order statistics at floor(h) and ceil(h) are kept.  Null when no values.
    """
    counts = df.filter(F.col(value_col).isNotNull()).groupBy(value_col).agg(F.count(F.lit(1)).alias("_c"))
    cum = cumulative_by_value(counts, value_col, ["_c"], n_buckets)
    h = F.lit(q) * (F.col("_c_total") - 1)
    lo, hi = F.floor(h), F.ceil(h)
    start = F.col("_c_cum") - F.col("_c")
    picked = cum.select(
        F.col(value_col).cast("double").alias("_v"), h.alias("_h"),
        ((start <= lo) & (lo < F.col("_c_cum"))).alias("_is_lo"),
        ((start <= hi) & (hi < F.col("_c_cum"))).alias("_is_hi"),
    ).filter(F.col("_is_lo") | F.col("_is_hi"))
    agg = picked.agg(
        F.max(F.when(F.col("_is_lo"), F.col("_v"))).alias("_vlo"),
        F.max(F.when(F.col("_is_hi"), F.col("_v"))).alias("_vhi"),
        F.max("_h").alias("_h"),
    )
    frac = F.col("_h") - F.floor(F.col("_h"))
    return agg.select((F.col("_vlo") + frac * (F.col("_vhi") - F.col("_vlo"))).alias("value"))


def keyed_percentiles(df: DataFrame, key: str, value_col: str, shares: dict[str, float], width: float) -> DataFrame:
    """Exact percentiles of ``value_col`` per non-null ``key``, interpolated linearly at position q (n - 1).

    ``shares`` maps each result column to its q.  Distinct values are counted and
    ranked inside buckets of ``width``, so no task holds all values of a key.
    """
    counts = df.filter(F.col(value_col).isNotNull()).groupBy(key, F.col(value_col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_bucket", F.floor(F.col("_v") / width))
    buckets = counts.groupBy(key, "_bucket").agg(F.sum("_n").alias("_bn"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select(key, "_bucket", F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off"),
                             F.sum("_bn").over(Window.partitionBy(key)).alias("_total"))
    within = Window.partitionBy(key, "_bucket").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.join(offsets, [key, "_bucket"]).withColumn("_end", F.col("_off") + F.sum("_n").over(within))
    results = []
    for name, q in shares.items():
        at = F.lit(q) * (F.col("_total") - 1)
        held = lambda place: F.max(F.when((F.col("_end") - F.col("_n") <= place) & (place < F.col("_end")), F.col("_v")))
        low, high = held(F.floor(at)), held(F.ceil(at))
        results.append((low + F.max(at - F.floor(at)) * (high - low)).alias(name))
    return ranked.groupBy(key).agg(*results)
