"""Risk expressions: the fixed logistic scorecard, the fallback heuristic, score and band.

The scorecard is a sum of named log-odds terms.  Keeping the terms as a list lets
the same definition give the probability, the per-order top risk factors, and a
checkout-time variant without the delivery-attempts term.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from codshield.functions.columns import clip, col

# Scorecard constants: intercept and the output probability bounds.
SCORECARD_INTERCEPT = -2.6
SCORECARD_PROB_BOUNDS = (0.01, 0.92)

# Risk bands: right-closed score bins (lower bound exclusive).
RISK_BANDS = [("Low", -0.1, 20.0), ("Medium", 20.0, 45.0), ("High", 45.0, 70.0), ("Very High", 70.0, 100.0)]
BAND_ORDER = {name: i + 1 for i, (name, _, _) in enumerate(RISK_BANDS)}


def scorecard_terms(include_attempts: bool = True) -> list[tuple[str, Column, list[str]]]:
    """(term name, log-odds column, input columns) for every scorecard term."""
    pay, tier, cat = col("payment_method"), col("city_tier"), col("item_category")
    tod, first = col("time_of_day"), col("is_first_order")
    value = col("order_value_inr").cast("double")
    cod = pay == "CoD"
    terms = [
        ("payment", F.when(cod, 0.55).otherwise(-0.35), ["payment_method"]),
        ("tier", F.when(tier == "Tier 1", -0.25).when(tier == "Tier 2", 0.05)
         .when(tier == "Tier 3", 0.45).otherwise(0.0), ["city_tier"]),
        ("category", F.when(cat == "Electronics", 0.30).when(cat == "Mobiles", 0.20)
         .when(cat == "Fashion", 0.10).otherwise(0.0), ["item_category"]),
        ("late_night", F.when(tod == "Late_Night", 0.35).otherwise(0.0), ["time_of_day"]),
        ("first_order", F.when(first, 0.30).otherwise(-0.10), ["is_first_order"]),
    ]
    if include_attempts:
        terms.append(("attempts", F.lit(0.15) * (col("delivery_attempts") - 1), ["delivery_attempts"]))
    terms += [
        ("seller", F.when(col("seller_type") == "Local_SmallSeller", 0.20).otherwise(0.0), ["seller_type"]),
        ("distance", clip((col("delivery_distance_km") - 10) / 40, -0.2, 0.4), ["delivery_distance_km"]),
        ("value", clip((value - 3000) / 15000, -0.15, 0.5), ["order_value_inr"]),
        ("loyalty", -clip(col("historical_orders") / 25, 0.0, 0.5), ["historical_orders"]),
        ("combo_cod_tier3_electronics_night",
         F.when(cod & (tier == "Tier 3") & (cat == "Electronics") & (tod == "Late_Night"), 1.55).otherwise(0.0),
         ["payment_method", "city_tier", "item_category", "time_of_day"]),
        ("combo_cod_first_high_value",
         F.when(cod & first & (value > 5000), 0.65).otherwise(0.0),
         ["payment_method", "is_first_order", "order_value_inr"]),
    ]
    return terms


def scorecard_inputs(include_attempts: bool = True) -> list[str]:
    seen: list[str] = []
    for _, _, inputs in scorecard_terms(include_attempts):
        seen += [c for c in inputs if c not in seen]
    return seen


def any_null(columns: list[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | col(c).isNull()
    return cond


def scorecard_sum(include_attempts: bool = True) -> Column:
    """Intercept plus all terms, without the null guard."""
    total = F.lit(SCORECARD_INTERCEPT)
    for _, term, _ in scorecard_terms(include_attempts):
        total = total + term
    return total


def scorecard_logit(include_attempts: bool = True) -> Column:
    """Log-odds of the scorecard; null when any input it uses is null."""
    guard = any_null(scorecard_inputs(include_attempts))
    return F.when(guard, F.lit(None).cast("double")).otherwise(scorecard_sum(include_attempts))


def sigmoid(x: str | Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col(x)))


def scorecard_probability(logit: str | Column, include_attempts: bool = True) -> Column:
    """clip(sigmoid(logit), 0.01, 0.92); null with the logit.

    The null guard tests the raw inputs, so the logit is referenced once and the
    expression stays small when Spark inlines it into a pushed-down filter.
    """
    lo, hi = SCORECARD_PROB_BOUNDS
    guard = any_null(scorecard_inputs(include_attempts))
    bounded = F.least(F.greatest(sigmoid(logit), F.lit(lo)), F.lit(hi))
    return F.when(guard, F.lit(None).cast("double")).otherwise(bounded)


def risk_score(prob: str | Column) -> Column:
    """Probability x 100 at one decimal, halves to even (20.05 gives 20.0)."""
    return F.rint(col(prob) * F.lit(100.0) * F.lit(10.0)) / F.lit(10.0)


def risk_band(score: str | Column) -> Column:
    """Right-closed bins; null outside (-0.1, 100] and for a null score.

    The bin index is the number of bin edges below the score, so the score is
    referenced once.
    """
    edges = F.array(*[F.lit(lo) for _, lo, _ in RISK_BANDS], F.lit(RISK_BANDS[-1][2]))
    index = F.size(F.filter(edges, lambda e: e < col(score)))
    names = F.array(*[F.lit(name) for name, _, _ in RISK_BANDS])
    return F.try_element_at(names, F.when((index >= 1) & (index <= len(RISK_BANDS)), index))


def band_order(band: str | Column) -> Column:
    b = col(band)
    out = F.when(b.isNull(), F.lit(None).cast("int"))
    for name, order in BAND_ORDER.items():
        out = out.when(b == name, F.lit(order))
    return out


def _flag(cond: Column) -> Column:
    return F.when(cond, 1.0).otherwise(0.0)


def heuristic_raw() -> Column:
    """Six-term weighted risk; null flags count false and a null history rate 0."""
    flag = _flag
    return (
        0.30 * flag(col("payment_method") == "CoD")
        + 0.20 * flag(col("city_tier") == "Tier 3")
        + 0.15 * flag(col("item_category").isin("Electronics", "Mobiles"))
        + 0.15 * flag(col("order_hour") >= 22)
        + 0.10 * flag(col("is_first_order"))
        + 0.10 * F.coalesce(col("historical_rto_rate"), F.lit(0.0))
    )


def top_terms(include_attempts: bool = True, k: int = 3) -> Column:
    """Names of up to k terms with the largest strictly positive log-odds, ties by name."""
    pairs = F.array(*[
        F.struct((-term).alias("neg"), F.lit(name).alias("name"))
        for name, term, _ in scorecard_terms(include_attempts)
    ])
    positive = F.filter(pairs, lambda p: p["neg"] < 0)
    return F.transform(F.slice(F.array_sort(positive), 1, k), lambda p: p["name"])
