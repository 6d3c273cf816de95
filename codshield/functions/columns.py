"""Null-safe arithmetic, rounding and text canonicalisation as Spark columns.

Everything here is a built-in expression, so it runs inside whole-stage code
generation.  Spark's ``least`` and ``greatest`` skip nulls, and ANSI division by
zero raises, so the helpers guard both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical category texts of the order feed.
TIERS = ["Tier 1", "Tier 2", "Tier 3"]
CATEGORIES = [
    "Electronics", "Fashion", "Home & Kitchen", "Beauty", "Grocery",
    "Mobiles", "Footwear", "Books", "Toys", "Appliances",
]
PAYMENT_METHODS = ["CoD", "Prepaid"]
TIMES_OF_DAY = ["Morning", "Afternoon", "Evening", "Late_Night"]
DEVICE_OS = ["Android", "iOS"]
SELLER_TYPES = ["Marketplace_3P", "Flagship_1P", "Local_SmallSeller"]
WAREHOUSE_ZONES = ["North", "South", "East", "West", "Central"]
USER_TYPES = ["New", "Returning"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip(x: str | Column, lo: float, hi: float) -> Column:
    """``x`` limited to [lo, hi]; null stays null."""
    x = col(x)
    return F.when(x.isNull(), F.lit(None)).otherwise(F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def int_div(num: Column, den: Column) -> Column:
    """Floor division of longs without a detour through doubles."""
    return ((num - F.pmod(num, den)) / den).cast("long")


def div_half_even(num: Column, den: Column) -> Column:
    """num / den of non-negative longs as a whole number, halves to even, with no detour through doubles."""
    floor, left = int_div(num, den), 2 * F.pmod(num, den)
    return floor + F.when((left > den) | ((left == den) & (floor % 2 == 1)), 1).otherwise(0)


def pct_half_up(k: str | Column, n: str | Column, decimals: int = 2) -> Column:
    """round(100 k / n, decimals), half away from zero, on the exact ratio.

    Computed in integers, floor((2 * 10^(2+d) * k + n) / (2 n)) / 10^d, so no
    binary fraction decides a half; null when n is 0.  k and n are non-negative.
    """
    k, n = col(k).cast("long"), col(n).cast("long")
    scale = 10 ** (2 + decimals)
    return F.when(n > 0, int_div(F.lit(2 * scale) * k + n, F.lit(2) * n) / F.lit(10.0 ** decimals))


def pct_change_half_up(k: str | Column, n: str | Column, before_pct: str | Column) -> Column:
    """round(100 k / n - before_pct, 2), half away from zero, for a ``before_pct`` of two decimals.

    Computed in whole hundredths, so no binary fraction decides a half.
    """
    k, n = col(k).cast("long"), col(n).cast("long")
    over = F.lit(10_000) * k - F.round(col(before_pct) * 100).cast("long") * n
    return F.when(n > 0, F.signum(over) * int_div(F.lit(2) * F.abs(over) + n, F.lit(2) * n) / F.lit(100.0))


def mean_half_up(total: str | Column, n: str | Column) -> Column:
    """Mean of non-negative integers rounded to a whole number, half away from zero."""
    total, n = col(total).cast("long"), col(n).cast("long")
    return F.when(n > 0, int_div(F.lit(2) * total + n, F.lit(2) * n).cast("double"))


def round_half_away(x: str | Column, decimals: int = 0) -> Column:
    """SQL-style rounding of a double (half away from zero)."""
    return F.round(col(x), decimals)


def round_half_even(x: str | Column, decimals: int = 0) -> Column:
    """NumPy-style rounding of a double: scale, round half to even, unscale."""
    scale = 10.0 ** decimals
    return F.rint(col(x) * F.lit(scale)) / F.lit(scale)


def round_tens_half_even(x: str | Column) -> Column:
    """10 x round(x / 10) with halves to even, as a long."""
    return (F.rint(col(x).cast("double") / F.lit(10.0)) * F.lit(10)).cast("long")


def _lookup(mapping: dict[str, str]) -> Column:
    items = []
    for key, value in mapping.items():
        items += [F.lit(key), F.lit(value)]
    return F.create_map(*items)


def canonical_tier(x: str | Column) -> Column:
    """'tier-3', ' TIER 3 ' -> 'Tier 3': case, spaces and hyphens ignored; else null."""
    key = F.regexp_replace(F.lower(F.trim(col(x))), r"[\s\-]", "")
    return F.try_element_at(_lookup({t.lower().replace(" ", ""): t for t in TIERS}), key)


def canonical_choice(x: str | Column, values: list[str]) -> Column:
    """Trimmed, case-folded match to one of ``values``; null when none matches."""
    key = F.lower(F.trim(col(x)))
    return F.try_element_at(_lookup({v.lower(): v for v in values}), key)


def canonical_category(x: str | Column) -> Column:
    return canonical_choice(x, CATEGORIES)


def canonical_payment(x: str | Column) -> Column:
    return canonical_choice(x, PAYMENT_METHODS)


def order_hour(ts: str | Column) -> Column:
    return F.hour(col(ts))


def order_dow(ts: str | Column) -> Column:
    """Weekday with Monday = 0 (``dayofweek`` would give Monday = 2)."""
    return F.weekday(col(ts))


def time_of_day(hour: str | Column) -> Column:
    """Morning [5,12), Afternoon [12,17), Evening [17,22), else Late_Night."""
    h = col(hour)
    return (
        F.when(h.isNull(), F.lit(None))
        .when((h >= 5) & (h < 12), "Morning")
        .when((h >= 12) & (h < 17), "Afternoon")
        .when((h >= 17) & (h < 22), "Evening")
        .otherwise("Late_Night")
    )


def is_rto(c: str | Column = "rto_status") -> Column:
    """1 for a returned order, 0 otherwise (a null label is an order, not an RTO)."""
    return F.when(col(c), 1).otherwise(0)


def ntz_to_instant(c: str | Column) -> Column:
    """A zone-less timestamp as an instant, for watermarks and windows (UTC session)."""
    return col(c).cast("timestamp")


def instant_to_ntz(c: str | Column) -> Column:
    return col(c).cast("timestamp_ntz")
