"""Clean the raw order feed and check it against its data contract.

The feed re-sends orders: exact copies, and corrections with a later
``ingested_at``.  The latest version of each order is the truth.  Keeping it is
a ``max_by`` aggregate by ``order_id``, which Spark combines map-side before the
shuffle, so re-sends never cross the network twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codshield.functions.columns import (
    CATEGORIES, PAYMENT_METHODS, TIERS, canonical_category, canonical_payment, canonical_tier,
    order_dow, order_hour, round_tens_half_even, time_of_day,
)

CLEAN_ORDER_COLUMNS = [
    "order_id", "user_id", "order_session_id", "order_date", "city_tier", "pincode", "order_value_inr",
    "cart_value", "discount_amount", "shipping_fee", "item_category", "payment_method", "time_of_day",
    "device_os", "app_version", "seller_type", "warehouse_zone", "delivery_distance_km", "delivery_attempts",
    "user_tenure_days", "historical_orders", "historical_rto_count", "historical_rto_rate",
    "customer_lifetime_value", "previous_cod_orders", "previous_cod_rtos", "is_first_order",
    "new_vs_returning_user", "rto_status", "ingested_at", "order_hour", "order_dow",
]


def latest_versions(df: DataFrame, key: str = "order_id", version: str = "ingested_at",
                    per_column: bool = True) -> DataFrame:
    """One row per ``key``: the row with the largest ``version``.

    Rows equal in key and version must be identical copies, so the pick is
    unique, and copies are combined map-side before the shuffle.  With
    ``per_column`` each column is its own ``max_by``: Catalyst drops the ones a
    query does not use, so the scan reads only the needed columns.  Consumers
    of every column are faster with one ``max_by`` of the whole row.
    """
    cols = df.columns
    if not per_column:
        picked = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(version)).alias("_r"))
        return picked.select(*[F.col(f"_r.{c}").alias(c) for c in cols])
    aggs = [F.max(version).alias(version) if c == version else F.max_by(c, version).alias(c)
            for c in cols if c != key]
    return df.groupBy(key).agg(*aggs).select(*cols)


def canonicalize_orders(df: DataFrame) -> DataFrame:
    """Maps tier, category and payment texts to canonical values and adds a quarantine reason.

    ``_reason`` is null for a valid order.  Calendar columns come from order_date.
    """
    out = (
        df.withColumn("city_tier", canonical_tier("city_tier"))
        .withColumn("item_category", canonical_category("item_category"))
        .withColumn("payment_method", canonical_payment("payment_method"))
        .withColumn("order_hour", order_hour("order_date"))
        .withColumn("order_dow", order_dow("order_date"))
    )
    reason = (
        F.when(F.col("city_tier").isNull(), "unknown_city_tier")
        .when(F.col("item_category").isNull(), "unknown_item_category")
        .when(F.col("payment_method").isNull(), "unknown_payment_method")
        .when(F.col("order_value_inr") <= 0, "nonpositive_value")
    )
    return out.withColumn("_reason", reason)


def validated_latest_orders(raw: DataFrame, per_column: bool = True) -> DataFrame:
    """Latest version of every order, canonicalised, with ``_reason`` (null when valid)."""
    return canonicalize_orders(latest_versions(raw, per_column=per_column))


def clean_orders(raw: DataFrame, per_column: bool = True) -> DataFrame:
    """The clean order table: one current, valid row per order.

    Deduplicate first, then validate: a correction can repair or break an order.
    ``per_column=False`` suits jobs that keep every column (see :func:`latest_versions`).
    """
    checked = validated_latest_orders(raw, per_column)
    return checked.filter(F.col("_reason").isNull()).select(*CLEAN_ORDER_COLUMNS)


def quarantined_orders(raw: DataFrame) -> DataFrame:
    """Latest versions that fail validation, raw texts kept, with their reason."""
    return rejected_orders(latest_versions(raw))


def rejected_orders(latest: DataFrame) -> DataFrame:
    """Those of the latest versions that fail validation, raw texts kept, with their reason; orders without an id are left out."""
    checked = canonicalize_orders(latest.withColumn("_raw", F.struct(*latest.columns)))
    return checked.filter("_reason IS NOT NULL AND order_id IS NOT NULL").select("_raw.*", F.col("_reason").alias("reason"))


def order_contract_violations(raw: DataFrame) -> DataFrame:
    """Counts per data-contract rule over the raw feed; always all eight rules.

    Exact repeats are grouped away first (one shuffle, combined map-side), the
    row rules are then counted on the distinct rows weighted by their copies,
    and repeated keys are counted on that reduced table.
    """
    cols = raw.columns
    per_row = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    mapped = [
        (c, fn(c)) for c, fn in
        (("city_tier", canonical_tier), ("item_category", canonical_category), ("payment_method", canonical_payment))
    ]
    canonical = {"city_tier": TIERS, "item_category": CATEGORIES, "payment_method": PAYMENT_METHODS}
    noncanonical = F.lit(False)
    unmappable = F.lit(False)
    for c, m in mapped:
        noncanonical = noncanonical | (m.isNotNull() & ~F.col(c).isin(*canonical[c]))
        unmappable = unmappable | m.isNull()
    null_feature = (F.col("pincode").isNull() | F.col("device_os").isNull() | F.col("app_version").isNull()
                    | F.col("delivery_distance_km").isNull())
    late = F.col("ingested_at") > F.col("order_date") + F.expr("INTERVAL 1 DAY")

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("long")

    row_rules = per_row.agg(
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("exact_repeat_rows"),
        weighted(noncanonical).alias("noncanonical_text"),
        weighted(unmappable).alias("unmappable_text"),
        weighted(F.col("order_value_inr") <= 0).alias("nonpositive_value"),
        weighted(F.col("rto_status").isNull()).alias("null_label"),
        weighted(null_feature).alias("null_feature"),
        weighted(late).alias("late_ingest"),
    )
    names = ["exact_repeat_rows", "noncanonical_text", "unmappable_text", "nonpositive_value",
             "null_label", "null_feature", "late_ingest"]
    long_rules = row_rules.unpivot([], names, "rule", "violations")
    repeated = (
        per_row.groupBy("order_id").agg(F.sum("_n").alias("_rows"))
        .agg(F.count(F.when(F.col("_rows") > 1, F.lit(1))).cast("long").alias("violations"))
        .select(F.lit("repeated_order_id").alias("rule"), "violations")
    )
    return repeated.unionByName(long_rules)


def normalize_order_amounts(orders: DataFrame) -> DataFrame:
    """Amounts brought to the platform rules: tens, value bounds, discount, shipping below 500."""
    value_tens = round_tens_half_even("order_value_inr")
    value_norm = F.when(value_tens.isNull(), F.lit(None)).otherwise(
        F.least(F.greatest(value_tens, F.lit(150)), F.lit(150000))).cast("long")
    out = orders.select("order_id", "order_value_inr", "cart_value", "discount_amount", "shipping_fee",
                        value_norm.alias("value_norm"))
    cart_tens = round_tens_half_even("cart_value")
    out = out.withColumn("cart_norm", F.when(cart_tens.isNull() | F.col("value_norm").isNull(), F.lit(None))
                         .otherwise(F.greatest(cart_tens, F.col("value_norm"))).cast("long"))
    out = out.withColumn("discount_norm", (F.col("cart_norm") - F.col("value_norm")).cast("long"))
    out = out.withColumn("shipping_norm", F.when(F.col("shipping_fee").isNull() | F.col("value_norm").isNull(),
                                                 F.lit(None))
                         .when(F.col("value_norm") < 500, F.col("shipping_fee")).otherwise(F.lit(0)).cast("long"))
    pairs = [("value_norm", "order_value_inr"), ("cart_norm", "cart_value"),
             ("discount_norm", "discount_amount"), ("shipping_norm", "shipping_fee")]
    any_null = F.lit(False)
    differs = F.lit(False)
    for a, b in pairs:
        any_null = any_null | F.col(a).isNull() | F.col(b).isNull()
        differs = differs | (F.col(a) != F.col(b))
    out = out.withColumn("changed", F.when(any_null, F.lit(None).cast("boolean")).otherwise(differs))
    return out.select("order_id", "value_norm", "cart_norm", "discount_norm", "shipping_norm", "changed")


def time_of_day_check(orders: DataFrame) -> DataFrame:
    """Time-of-day bucket recomputed from the hour, and whether the stored bucket disagrees."""
    derived = time_of_day("order_hour")
    return orders.select(
        "order_id", "order_hour", "time_of_day", derived.alias("derived_time_of_day"),
        (derived != F.trim(F.col("time_of_day"))).alias("mismatch"),
    )



# Reference SQL (DuckDB) for the clean order table: latest version per order,
# canonical texts, calendar columns, invalid orders left out.
CLEAN_ORDERS_SQL = """
WITH _ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS _rn FROM shop_orders
), _mapped AS (
    SELECT * EXCLUDE (_rn) REPLACE (
        CASE regexp_replace(lower(trim(city_tier)), '[\\s\\-]', '', 'g')
            WHEN 'tier1' THEN 'Tier 1' WHEN 'tier2' THEN 'Tier 2' WHEN 'tier3' THEN 'Tier 3' END AS city_tier,
        CASE lower(trim(item_category))
            WHEN 'electronics' THEN 'Electronics' WHEN 'fashion' THEN 'Fashion'
            WHEN 'home & kitchen' THEN 'Home & Kitchen' WHEN 'beauty' THEN 'Beauty' WHEN 'grocery' THEN 'Grocery'
            WHEN 'mobiles' THEN 'Mobiles' WHEN 'footwear' THEN 'Footwear' WHEN 'books' THEN 'Books'
            WHEN 'toys' THEN 'Toys' WHEN 'appliances' THEN 'Appliances' END AS item_category,
        CASE lower(trim(payment_method)) WHEN 'cod' THEN 'CoD' WHEN 'prepaid' THEN 'Prepaid' END AS payment_method
    ) FROM _ranked WHERE _rn = 1
)
SELECT *, CAST(hour(order_date) AS INTEGER) AS order_hour, CAST(isodow(order_date) - 1 AS INTEGER) AS order_dow
FROM _mapped
WHERE city_tier IS NOT NULL AND item_category IS NOT NULL AND payment_method IS NOT NULL
  AND (order_value_inr > 0 OR order_value_inr IS NULL)
"""

INGEST_ORDERS_SQL = f"SELECT * FROM ({CLEAN_ORDERS_SQL}) AS clean"

# Reference SQL (DuckDB) for the eight data-contract rules over the raw feed.
ORDER_CONTRACT_VIOLATIONS_SQL = """
WITH m AS (
    SELECT *,
        CASE regexp_replace(lower(trim(city_tier)), '[\\s\\-]', '', 'g')
            WHEN 'tier1' THEN 'Tier 1' WHEN 'tier2' THEN 'Tier 2' WHEN 'tier3' THEN 'Tier 3' END AS _t,
        CASE lower(trim(item_category))
            WHEN 'electronics' THEN 'Electronics' WHEN 'fashion' THEN 'Fashion'
            WHEN 'home & kitchen' THEN 'Home & Kitchen' WHEN 'beauty' THEN 'Beauty' WHEN 'grocery' THEN 'Grocery'
            WHEN 'mobiles' THEN 'Mobiles' WHEN 'footwear' THEN 'Footwear' WHEN 'books' THEN 'Books'
            WHEN 'toys' THEN 'Toys' WHEN 'appliances' THEN 'Appliances' END AS _c,
        CASE lower(trim(payment_method)) WHEN 'cod' THEN 'CoD' WHEN 'prepaid' THEN 'Prepaid' END AS _p
    FROM shop_orders
)
SELECT 'repeated_order_id' AS rule,
       CAST((SELECT count(*) FROM (SELECT order_id FROM shop_orders GROUP BY order_id HAVING count(*) > 1)) AS BIGINT)
           AS violations
UNION ALL SELECT 'exact_repeat_rows',
       CAST((SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS BIGINT)
UNION ALL SELECT 'noncanonical_text', CAST(count(*) FILTER (WHERE
       (_t IS NOT NULL AND city_tier <> _t) OR (_c IS NOT NULL AND item_category <> _c)
       OR (_p IS NOT NULL AND payment_method <> _p)) AS BIGINT) FROM m
UNION ALL SELECT 'unmappable_text', CAST(count(*) FILTER (WHERE _t IS NULL OR _c IS NULL OR _p IS NULL) AS BIGINT) FROM m
UNION ALL SELECT 'nonpositive_value', CAST(count(*) FILTER (WHERE order_value_inr <= 0) AS BIGINT) FROM m
UNION ALL SELECT 'null_label', CAST(count(*) FILTER (WHERE rto_status IS NULL) AS BIGINT) FROM m
UNION ALL SELECT 'null_feature', CAST(count(*) FILTER (WHERE pincode IS NULL OR device_os IS NULL
       OR app_version IS NULL OR delivery_distance_km IS NULL) AS BIGINT) FROM m
UNION ALL SELECT 'late_ingest', CAST(count(*) FILTER (WHERE ingested_at > order_date + INTERVAL 1 DAY) AS BIGINT) FROM m
"""

# Reference SQL (DuckDB) for the time-of-day check.
TIME_OF_DAY_BUCKET_SQL = f"""
WITH clean AS ({CLEAN_ORDERS_SQL}), d AS (
    SELECT order_id, order_hour, time_of_day,
        CASE WHEN order_hour BETWEEN 5 AND 11 THEN 'Morning' WHEN order_hour BETWEEN 12 AND 16 THEN 'Afternoon'
             WHEN order_hour BETWEEN 17 AND 21 THEN 'Evening' ELSE 'Late_Night' END AS derived_time_of_day
    FROM clean)
SELECT *, derived_time_of_day <> trim(time_of_day) AS mismatch FROM d
"""
