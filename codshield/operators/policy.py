"""Checkout decisions: expected profit of each action, guarded choice, and policy reports.

The orders are never shuffled to decide: the action catalogue, the two risk
and LTV cut-offs and the two target cohorts are small results computed first
and applied as literals, so all three policies are one projection of the orders.
Profit totals are summed as decimals, which makes them independent of the order
in which partitions arrive.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codshield.functions.columns import ratio, round_half_even
from codshield.functions.economics import (
    Action, best_candidate, candidate_array, profit_of,
)

POLICY_KEYS = ["payment_method", "city_tier", "item_category"]
SEGMENTS = ["High RTO / High LTV", "High RTO / Low LTV", "Low RTO / High LTV", "New Users",
            "Returning / Core", "Other"]
POLICY_NAMES = ["No Intervention", "Static ₹50 Fee (Top-2 Cohorts)", "Dynamic Intervention Engine"]
MONEY = "decimal(38,12)"


@dataclass(frozen=True)
class Thresholds:
    risk_p75: float | None
    ltv_p75: float | None


def risk_ltv_thresholds(scored: DataFrame, q: float = 0.75) -> DataFrame:
    """One row: exact ``q`` percentiles of ``rto_prob`` and of customer lifetime value.

    Spark's exact ``percentile`` counts each distinct value per partition before
    a single merge, so its memory is the number of distinct values: at most 1,001
    for risk at one-decimal scores, and LTV is kept in tens.  For a column
    without such a bound use :func:`codshield.functions.ordered.exact_percentile`.
    """
    return scored.agg(
        F.percentile("rto_prob", q).alias("risk_p75"),
        F.percentile(F.col("customer_lifetime_value").cast("double"), q).alias("ltv_p75"),
    )


def thresholds_of(scored: DataFrame, q: float = 0.75) -> Thresholds:
    row = risk_ltv_thresholds(scored, q).first()
    return Thresholds(row.risk_p75, row.ltv_p75)


def _ge(c: str, threshold: float | None) -> Column:
    if threshold is None:
        return F.lit(False)
    return F.coalesce(F.col(c) >= F.lit(float(threshold)), F.lit(False))


def high_ltv(thresholds: Thresholds) -> Column:
    return _ge("customer_lifetime_value", thresholds.ltv_p75)


def segment_column(thresholds: Thresholds) -> Column:
    hr, hl = _ge("rto_prob", thresholds.risk_p75), high_ltv(thresholds)
    hist = F.col("historical_orders")
    return (
        F.when(hr & hl, SEGMENTS[0]).when(hr, SEGMENTS[1]).when(hl, SEGMENTS[2])
        .when(hist <= 1, SEGMENTS[3]).when(hist > 1, SEGMENTS[4]).otherwise(SEGMENTS[5])
    )


def risk_value_segments(scored: DataFrame, thresholds: Thresholds) -> DataFrame:
    return scored.select(
        "order_id", _ge("rto_prob", thresholds.risk_p75).alias("high_risk"),
        high_ltv(thresholds).alias("high_ltv"), segment_column(thresholds).alias("segment"))


def cohort_mean_risk(scored: DataFrame, keys: Sequence[str] = POLICY_KEYS) -> DataFrame:
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("rto_prob").alias("scored_orders"),
        F.avg("rto_prob").alias("mean_rto_prob"),
    )


def top_predicted_cohorts(scored: DataFrame, top_n: int = 2) -> DataFrame:
    """The ``top_n`` cohorts by mean risk (rounded to 6 dp), ties by key; no volume floor."""
    means = cohort_mean_risk(scored).filter(F.col("mean_rto_prob").isNotNull())
    top = means.orderBy(F.desc(round_half_even("mean_rto_prob", 6)), *POLICY_KEYS).limit(top_n)
    w = Window.orderBy(F.desc(round_half_even("mean_rto_prob", 6)), *POLICY_KEYS)
    return top.select(F.row_number().over(w).alias("rank"), *POLICY_KEYS, "mean_rto_prob")


def top_cohort_predicate(top: DataFrame) -> Column:
    """Literal predicate for membership in the (at most a few) top cohorts."""
    rows = top.select(*POLICY_KEYS).collect()
    cond = F.lit(False)
    for r in rows:
        one = F.lit(True)
        for k in POLICY_KEYS:
            one = one & (F.col(k) == F.lit(r[k]))
        cond = cond | one
    return F.coalesce(cond, F.lit(False))


def candidate_profits(scored: DataFrame, actions: list[Action], thresholds: Thresholds) -> DataFrame:
    """One row per (order, allowed action) with conversion, adjusted risk and expected profit."""
    arr = candidate_array(actions, "order_value_inr", "rto_prob", high_ltv(thresholds))
    return scored.select("order_id", F.inline(arr)).select(
        "order_id", "action", "action_ordinal", "conversion", "adjusted_rto", "expected_profit")


def with_dynamic_choice(scored: DataFrame, actions: list[Action], thresholds: Thresholds) -> DataFrame:
    """Adds ``dynamic_intervention``, ``profit_dynamic`` and ``guardrail_applied``."""
    guarded = best_candidate(candidate_array(actions, "order_value_inr", "rto_prob", high_ltv(thresholds)))
    unguarded = best_candidate(candidate_array(actions, "order_value_inr", "rto_prob", None))
    return (
        scored.withColumn("_best", guarded).withColumn("_any", unguarded)
        .withColumn("dynamic_intervention", F.coalesce(F.col("_best.action"), F.lit("No_Friction")))
        .withColumn("profit_dynamic", F.col("_best.expected_profit"))
        .withColumn("guardrail_applied", F.coalesce(
            F.col("_any.harsh") & (F.col("_any.action") != F.col("_best.action")), F.lit(False)))
        .withColumn("_best_any_profit", F.col("_any.expected_profit"))
        .withColumn("_best_any_action", F.col("_any.action"))
        .drop("_best", "_any")
    )


def dynamic_policy_choice(scored: DataFrame, actions: list[Action], thresholds: Thresholds) -> DataFrame:
    return with_dynamic_choice(scored, actions, thresholds).select(
        "order_id", "dynamic_intervention", "profit_dynamic", "guardrail_applied")


def policy_frame(scored: DataFrame, actions: list[Action], thresholds: Thresholds, in_top2: Column) -> DataFrame:
    """Scored orders with the three policies' profits, the segment and the dynamic choice."""
    base = with_dynamic_choice(scored, actions, thresholds)
    none = profit_of(actions, "No_Friction", "order_value_inr", "rto_prob")
    fee50 = profit_of(actions, "Fee_50_COD", "order_value_inr", "rto_prob")
    return (
        base.withColumn("segment", segment_column(thresholds))
        .withColumn("in_top2_cohort", in_top2)
        .withColumn("high_ltv", high_ltv(thresholds))
        .withColumn("profit_no_intervention", none)
        .withColumn("profit_static_fee50", F.when(
            (F.col("payment_method") == "CoD") & F.col("in_top2_cohort"), fee50).otherwise(none))
        .withColumn("static_intervention", F.when(
            (F.col("payment_method") == "CoD") & F.col("in_top2_cohort"), "Fee_50_COD").otherwise("No_Friction"))
    )


POLICY_RESULT_COLUMNS = ["order_id", "user_id", "rto_prob", "segment", "in_top2_cohort", "profit_no_intervention",
                         "profit_static_fee50", "dynamic_intervention", "profit_dynamic"]


def policy_results(frame: DataFrame) -> DataFrame:
    return frame.select(*POLICY_RESULT_COLUMNS)


def _money_sum(c: str) -> Column:
    return F.sum(F.col(c).cast(MONEY))


def policy_comparison(frame: DataFrame) -> DataFrame:
    """Total and mean profit of the three policies, and lift over no intervention."""
    cols = ["profit_no_intervention", "profit_static_fee50", "profit_dynamic"]
    agg = frame.agg(*[_money_sum(c).alias(f"t{i}") for i, c in enumerate(cols)],
                    *[F.count(c).alias(f"n{i}") for i, c in enumerate(cols)])
    rows = F.array(*[
        F.struct(F.lit(name).alias("policy"), F.col(f"t{i}").alias("total"), F.col(f"n{i}").alias("n"))
        for i, name in enumerate(POLICY_NAMES)
    ])
    long = agg.select(F.col("t0").alias("_base"), F.inline(rows))
    total = F.coalesce(F.col("total"), F.lit(0).cast(MONEY))
    base = F.coalesce(F.col("_base"), F.lit(0).cast(MONEY))
    inc = total - base
    return long.select(
        "policy",
        total.cast("double").alias("total_expected_profit_inr"),
        F.try_divide(F.col("total"), F.col("n")).cast("double").alias("profit_per_order_inr"),
        inc.cast("double").alias("incremental_profit_vs_baseline_inr"),
        F.when(base != 0, F.lit(100.0) * inc.cast("double") / base.cast("double")).alias("incremental_pct"),
    )


def intervention_mix(frame: DataFrame) -> DataFrame:
    """Orders per chosen action and their share (1 dp, halves to even)."""
    counts = frame.groupBy("dynamic_intervention").agg(F.count(F.lit(1)).alias("orders"))
    # At most one row per catalogue action, so the unpartitioned total is bounded.
    total = F.sum("orders").over(Window.partitionBy())
    return counts.select("dynamic_intervention", "orders",
                         round_half_even(F.lit(100.0) * F.col("orders") / total, 1).alias("pct"))


def segment_summary(frame: DataFrame) -> DataFrame:
    agg = frame.groupBy("segment").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("rto_prob").alias("avg_rto_prob"),
        F.avg("customer_lifetime_value").alias("avg_ltv"),
        (_money_sum("profit_no_intervention") / F.count("profit_no_intervention")).cast("double")
        .alias("profit_no_intervention"),
        (_money_sum("profit_dynamic") / F.count("profit_dynamic")).cast("double").alias("profit_dynamic"),
        F.mode("dynamic_intervention", True).alias("most_common_intervention"),
    )
    return agg.withColumn("profit_lift_per_order", F.col("profit_dynamic") - F.col("profit_no_intervention"))


def guardrail_audit(frame: DataFrame, actions: list[Action]) -> DataFrame:
    harsh = [a.name for a in actions if a.harsh]
    hl = F.col("high_ltv")
    return frame.agg(
        F.count(F.when(hl, F.lit(1))).alias("high_ltv_orders"),
        F.count(F.when(hl & F.col("static_intervention").isin(*harsh), F.lit(1)))
        .alias("static_harsh_high_ltv_orders"),
        F.count(F.when(hl & F.col("dynamic_intervention").isin(*harsh), F.lit(1)))
        .alias("dynamic_harsh_high_ltv_orders"),
    )


def guardrail_trigger_rate(frame: DataFrame) -> DataFrame:
    """How often the guardrail changes the best action, and the expected profit given up."""
    # Conditional aggregates rather than a filter: a filter on a derived column
    # would be pushed below the projection and inline the whole profit expression.
    has = F.col("profit_dynamic").isNotNull()
    triggered = has & (F.col("_best_any_action") != F.col("dynamic_intervention"))
    agg = frame.agg(
        F.count(F.when(has, F.lit(1))).alias("orders"),
        F.count(F.when(triggered, F.lit(1))).alias("triggered_orders"),
        F.sum(F.when(triggered, (F.col("_best_any_profit") - F.col("profit_dynamic")).cast(MONEY))).alias("_given"),
    )
    return agg.select(
        "orders", "triggered_orders", ratio("triggered_orders", "orders").alias("trigger_rate"),
        F.coalesce(F.col("_given"), F.lit(0).cast(MONEY)).cast("double").alias("profit_given_up"),
    )


def cutoff_profit_sweep(frame: DataFrame, cutoffs: Sequence[int] = tuple(range(0, 100, 5))) -> DataFrame:
    """Total profit when the dynamic policy acts only above each risk-score cut-off.

    All cut-offs are evaluated in one aggregate over one scan, then unpivoted.
    """
    aggs = [_money_sum("profit_no_intervention").alias("_none")]
    for s in cutoffs:
        acted = F.col("risk_score") > F.lit(s)
        pick = F.when(acted, F.col("profit_dynamic")).otherwise(F.col("profit_no_intervention"))
        aggs += [F.count(F.when(acted, F.lit(1))).alias(f"a{s}"), F.sum(pick.cast(MONEY)).alias(f"t{s}")]
    agg = frame.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(int(s)).alias("cutoff"), F.col(f"a{s}").alias("acted_orders"),
                              F.col(f"t{s}").alias("total")) for s in cutoffs])
    zero = F.lit(0).cast(MONEY)
    long = agg.select(F.col("_none"), F.inline(rows))
    total = F.coalesce(F.col("total"), zero)
    return long.select(
        "cutoff", "acted_orders", total.cast("double").alias("total_expected_profit_inr"),
        (total - F.coalesce(F.col("_none"), zero)).cast("double").alias("lift_vs_none_inr"),
    )


def supported_app_versions(app_releases: DataFrame) -> list[str]:
    rows = app_releases.filter(F.col("supports_fee_ui")).select("app_version").collect()  # a fixed table, a row per release
    return sorted({r.app_version for r in rows})


def _rule(action: str, reason: str) -> Column:
    return F.struct(F.lit(action).alias("a"), F.lit(reason).alias("r"))


def with_checkout_policy(scored: DataFrame, actions: list[Action], thresholds: Thresholds,
                         supported_versions: Sequence[str]) -> DataFrame:
    """Adds ``action`` and ``reason`` by the first matching product rule.

    Missing score, an app without fee UI, a low band, or prepaid pay give no
    friction; a first order gets the prepaid incentive; otherwise the guarded
    most profitable action, never a CoD restriction.
    """
    best = best_candidate(candidate_array(actions, "order_value_inr", "rto_prob", high_ltv(thresholds),
                                          exclude=("COD_Restriction",)))
    unsupported = F.col("app_version").isNull() | ~F.col("app_version").isin(*supported_versions) \
        if supported_versions else F.lit(True)
    rule = (
        F.when(F.col("risk_score").isNull(), _rule("No_Friction", "no_score"))
        .when(unsupported, _rule("No_Friction", "unsupported_app"))
        .when(F.col("risk_band").isin("Low", "Medium"), _rule("No_Friction", "low_risk"))
        .when(F.coalesce(F.col("payment_method") != "CoD", F.lit(True)), _rule("No_Friction", "not_cod"))
        .when(F.coalesce(F.col("historical_orders") <= 1, F.lit(False)), _rule("Prepaid_Incentive", "cold_start"))
        .otherwise(F.struct(F.coalesce(best["action"], F.lit("No_Friction")).alias("a"),
                            F.lit("best_profit").alias("r")))
    )
    return scored.withColumn("_rule", rule).withColumn("action", F.col("_rule.a")).withColumn(
        "reason", F.col("_rule.r")).drop("_rule")


def cold_start_prior(orders: DataFrame, keys: Sequence[str] = ("city_tier", "item_category", "time_of_day"),
                     z: float = 1.96) -> DataFrame:
    """First-time buyers get their tier-category-time cohort's rate, with a Wald interval."""
    keys = list(keys)
    rates = orders.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("cohort_orders"), F.sum(F.when(F.col("rto_status"), 1).otherwise(0)).alias("_k"))
    first = orders.filter(F.coalesce(F.col("historical_orders") <= 1, F.lit(False))).select("order_id", *keys)
    r = ratio("_k", "cohort_orders")
    half = F.lit(z) * F.sqrt(r * (F.lit(1.0) - r) / F.col("cohort_orders"))
    return first.join(rates, keys).select(
        "order_id", "cohort_orders", r.alias("prior_rto_rate"),
        F.greatest(F.lit(0.0), r - half).alias("prior_low"), F.least(F.lit(1.0), r + half).alias("prior_high"),
        F.lit("Prepaid_Incentive").alias("action"),
    )

