"""Shopper profiles: current version, validity intervals, and the version valid at each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codshield.functions.columns import TIERS, canonical_choice, ratio
from codshield.operators.cleaning import latest_versions

PROFILE_COLUMNS = ["user_id", "user_hash", "signup_at", "home_city_tier", "home_pincode", "device_os",
                   "marketing_opt_in", "account_status", "updated_at"]


def normalize_home_tier(df: DataFrame) -> DataFrame:
    return df.withColumn("home_city_tier", canonical_choice("home_city_tier", TIERS))


def current_shopper_profiles(shoppers: DataFrame) -> DataFrame:
    """Latest version of every shopper, with the number of distinct versions."""
    latest = latest_versions(shoppers.select(*PROFILE_COLUMNS), key="user_id", version="updated_at")
    versions = shoppers.groupBy("user_id").agg(F.count_distinct("updated_at").alias("versions"))
    return normalize_home_tier(latest).join(versions, "user_id").select(*PROFILE_COLUMNS, "versions")


def shopper_profile_history(shoppers: DataFrame) -> DataFrame:
    """One row per profile version with [valid_from, valid_to); the last version is current.

    A shopper has few versions, so the window by user is small.
    """
    versions = shoppers.dropDuplicates(["user_id", "updated_at"])
    w = Window.partitionBy("user_id").orderBy("updated_at")
    out = normalize_home_tier(versions).select(
        "user_id", F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w).alias("valid_to"),
        "home_city_tier", "account_status",
        (F.row_number().over(w) == 1).alias("_earliest"),
    )
    return out.withColumn("is_current", F.col("valid_to").isNull())


def orders_with_profile(orders: DataFrame, history: DataFrame) -> DataFrame:
    """The profile version valid when each order was placed (the earliest for older orders).

    The join is on user_id with the validity interval as a join condition, so
    each order meets only its own user's few versions and keeps exactly one.
    """
    h = history.select(
        "user_id", F.col("valid_from").alias("profile_valid_from"), F.col("valid_to").alias("_valid_to"),
        "_earliest", "home_city_tier", "account_status")
    o = orders.select("order_id", "user_id", "order_date", "city_tier")
    in_interval = (h["profile_valid_from"] <= o["order_date"]) & (
        h["_valid_to"].isNull() | (o["order_date"] < h["_valid_to"]))
    before_first = h["_earliest"] & (o["order_date"] < h["profile_valid_from"])
    joined = o.join(h, (o["user_id"] == h["user_id"]) & (in_interval | before_first), "left")
    return joined.select(
        o["order_id"], o["user_id"], o["order_date"], o["city_tier"], "profile_valid_from", "home_city_tier",
        "account_status", (o["city_tier"] != F.col("home_city_tier")).alias("tier_differs"),
    )


def orders_with_category_params(orders: DataFrame, params: DataFrame) -> DataFrame:
    """Typical category value and CoD propensity of each order's tier and category."""
    keys = ["city_tier", "item_category"]
    p = params.dropDuplicates(keys)
    joined = orders.select("order_id", *keys, "order_value_inr").join(p, keys, "left")
    return joined.select("order_id", *keys, "base_value_inr", "cod_propensity",
                         ratio("order_value_inr", "base_value_inr").alias("value_ratio"))


# Reference SQL (DuckDB) for the current profile of every shopper.
CURRENT_SHOPPER_PROFILES_SQL = """
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) AS _rn,
           count(DISTINCT updated_at) OVER (PARTITION BY user_id) AS versions
    FROM shoppers)
SELECT user_id, user_hash, signup_at,
       CASE lower(trim(home_city_tier)) WHEN 'tier 1' THEN 'Tier 1' WHEN 'tier 2' THEN 'Tier 2'
            WHEN 'tier 3' THEN 'Tier 3' END AS home_city_tier,
       home_pincode, device_os, marketing_opt_in, account_status, updated_at, CAST(versions AS BIGINT) AS versions
FROM r WHERE _rn = 1
"""

# Reference SQL (DuckDB) for profile validity intervals.
SHOPPER_PROFILE_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT ON (user_id, updated_at) * FROM shoppers)
SELECT user_id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) IS NULL AS is_current,
       CASE lower(trim(home_city_tier)) WHEN 'tier 1' THEN 'Tier 1' WHEN 'tier 2' THEN 'Tier 2'
            WHEN 'tier 3' THEN 'Tier 3' END AS home_city_tier, account_status
FROM d
"""


def _clean_cte() -> str:
    from codshield.operators.cleaning import CLEAN_ORDERS_SQL

    return CLEAN_ORDERS_SQL


# Reference SQL (DuckDB) for the typical value and CoD propensity of each order's tier and category.
ORDERS_WITH_CATEGORY_PARAMS_SQL = f"""
WITH clean AS ({_clean_cte()}), p AS (SELECT DISTINCT ON (city_tier, item_category) * FROM tier_category_params)
SELECT o.order_id, o.city_tier, o.item_category, p.base_value_inr, p.cod_propensity,
       CASE WHEN p.base_value_inr <> 0 THEN o.order_value_inr / p.base_value_inr END AS value_ratio
FROM clean o LEFT JOIN p ON o.city_tier = p.city_tier AND o.item_category = p.item_category
"""
