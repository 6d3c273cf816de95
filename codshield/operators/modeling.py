"""Risk models: feature frame, seeded stratified split, encoding, MLlib fits and evaluation.

Only model parameters and one-row statistics (means, deviations, class sizes)
reach the driver.  The encoder is plain column arithmetic, so scoring stays a
projection; the split orders rows by a seeded hash of the order key, so folds
never depend on partitioning.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codshield.functions import columns as C
from codshield.functions.ordered import hash_cuts
from codshield.operators import boosting, logistic

NUMERIC_FEATURES = [
    "order_value_inr", "cart_value", "discount_amount", "shipping_fee", "delivery_distance_km", "delivery_attempts",
    "user_tenure_days", "historical_orders", "historical_rto_count", "historical_rto_rate", "customer_lifetime_value",
    "previous_cod_orders", "previous_cod_rtos", "order_hour", "order_dow",
]
CATEGORICAL_LEVELS = {
    "city_tier": C.TIERS, "item_category": C.CATEGORIES, "payment_method": C.PAYMENT_METHODS,
    "time_of_day": C.TIMES_OF_DAY, "device_os": C.DEVICE_OS, "seller_type": C.SELLER_TYPES,
    "warehouse_zone": C.WAREHOUSE_ZONES, "new_vs_returning_user": C.USER_TYPES,
}
CATEGORICAL_FEATURES = list(CATEGORICAL_LEVELS)
SPLIT_SEED = 42
HOLDOUT_PERCENT = 15


def feature_columns(orders: DataFrame) -> DataFrame:
    """Every order with the 15 numeric features as doubles and the 8 categoricals."""
    return orders.select("order_id", *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES],
                         *CATEGORICAL_FEATURES, *[c for c in ("user_id", "order_date", "rto_status") if c in orders.columns])


def model_feature_frame(orders: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Labelled clean orders: 15 numeric features as doubles, 8 categoricals, integer label."""
    return orders.filter(F.col("rto_status").isNotNull()).select(
        "order_id", *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES], *CATEGORICAL_FEATURES,
        F.when(F.col("rto_status"), 1).otherwise(0).alias("label"), *keep)


def stratified_split(frame: DataFrame, seed: int = SPLIT_SEED, holdout_percent: int = HOLDOUT_PERCENT) -> DataFrame:
    """Adds ``split``: per label class of m rows, round(0.15 m) test, as many validation, rest train.

    A class is ordered by a seeded hash of order_id, and two cuts in that order (a few
    values on the driver) tell each row its fold, with no shuffle of the features.
    """
    hashed = F.xxhash64(F.lit(seed), F.col("order_id"))
    holdout = lambda m: F.floor((holdout_percent * m + 50) / 100)
    cuts = hash_cuts(frame, "label", hashed, "order_id", lambda m: [holdout(m), 2 * holdout(m)])
    split = F.lit("train")
    for cut in sorted(cuts, key=lambda c: -c["cut"]):
        before = (hashed < cut["hash"]) | ((hashed == cut["hash"]) & (F.col("order_id") <= cut["key"]))
        split = F.when((F.col("label") == cut["group"]) & before, ("test", "validation")[cut["cut"]]).otherwise(split)
    return frame.withColumn("split", split)


def split_balance(split: DataFrame) -> DataFrame:
    return split.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.sum("label").cast("long").alias("rtos")) \
        .withColumn("rto_rate", F.col("rtos") / F.col("rows"))


def level_column_name(column: str, level: str) -> str:
    """column_level with the level lower-cased and non-alphanumeric runs made one underscore."""
    return f"{column}_{re.sub(r'[^a-z0-9]+', '_', level.lower())}"


def indicator_columns() -> list[tuple[str, str, str]]:
    """(output name, column, level) for every level but the first in byte order."""
    out = []
    for column, levels in CATEGORICAL_LEVELS.items():
        for level in sorted(levels, key=lambda s: s.encode())[1:]:
            out.append((level_column_name(column, level), column, level))
    return out


@dataclass(frozen=True)
class Standardizer:
    """Means and population deviations of the numeric features over the fitting rows."""

    means: dict[str, float | None]
    scales: dict[str, float]

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str] = NUMERIC_FEATURES) -> "Standardizer":
        aggs = []
        for c in features:
            aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
        r = rows.agg(*aggs).first()
        means = {c: r[f"m_{c}"] for c in features}
        scales = {c: (r[f"s_{c}"] if r[f"s_{c}"] else 1.0) for c in features}
        return cls(means, scales)

    def z(self, c: str) -> Column:
        mean = self.means[c]
        if mean is None:
            return F.lit(None).cast("double")
        return (F.col(c).cast("double") - F.lit(mean)) / F.lit(self.scales[c])


def standardize_features(frame: DataFrame, fit_rows: DataFrame | None = None) -> DataFrame:
    std = Standardizer.fit(frame if fit_rows is None else fit_rows)
    return frame.select("order_id", *[std.z(c).alias(f"{c}_z") for c in NUMERIC_FEATURES])


def one_hot_features(frame: DataFrame) -> DataFrame:
    return frame.select("order_id", *[indicator(col, level).alias(name) for name, col, level in indicator_columns()])


def indicator(column: str, level: str) -> Column:
    return F.when(F.col(column) == level, 1.0).otherwise(0.0)


def class_weights(frame: DataFrame) -> DataFrame:
    counts = frame.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    n = frame.count()
    return counts.withColumn("weight", F.lit(float(n)) / (2 * F.col("rows")))


FEATURE_NAMES = [f"{c}_z" for c in NUMERIC_FEATURES] + [name for name, _, _ in indicator_columns()]
DISPLAY_NAMES = list(NUMERIC_FEATURES) + [name for name, _, _ in indicator_columns()]


def encode(frame: DataFrame, std: Standardizer, impute: bool = False) -> DataFrame:
    """Adds the 38 encoded features and a ``features`` vector.

    With ``impute`` a null numeric becomes the fitting mean (z = 0), so every
    order can be scored; without it the vector holds nulls for such rows.
    """
    z = [std.z(c) for c in NUMERIC_FEATURES]
    if impute:
        z = [F.coalesce(e, F.lit(0.0)) for e in z]
    cols = [e.alias(n) for e, n in zip(z, FEATURE_NAMES[:len(NUMERIC_FEATURES)])]
    cols += [indicator(col, level).alias(name) for name, col, level in indicator_columns()]
    staged = frame.select("*", *cols)
    return VectorAssembler(inputCols=FEATURE_NAMES, outputCol="features", handleInvalid="keep").transform(staged)


def complete_rows(frame: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in NUMERIC_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return frame.filter(cond)


@dataclass
class LogisticFit:
    """Weights of the encoded features, in the order of ``FEATURE_NAMES``, and the intercept."""

    standardizer: Standardizer
    weights: list[float]
    intercept: float

    def coefficients(self) -> list[tuple[str, float]]:
        return list(zip(DISPLAY_NAMES, self.weights)) + [("intercept", self.intercept)]

    def log_odds(self) -> Column:
        """Over the columns that :func:`encode` adds."""
        return reduce(add, [F.lit(w) * F.col(f"`{name}`") for name, w in zip(FEATURE_NAMES, self.weights)], F.lit(self.intercept))

    def probability(self, frame: DataFrame) -> DataFrame:
        return encode(frame, self.standardizer, impute=True).withColumn("prob", _logistic(self.log_odds()))


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def fit_logreg(frame: DataFrame, c: float = 0.5, max_steps: int = 50, tol: float = 1e-13) -> LogisticFit:
    """L2 logistic regression minimising C sum w logloss + 0.5 ||b||^2, balanced class weights.

    Newton's method takes about eight passes, where a first-order solver needs over a hundred.
    """
    return fit_logregs(frame, F.lit(0), [1], c, max_steps, tol)[0]


def fit_logregs(frame: DataFrame, period: Column, ends: Sequence[int], c: float = 0.5, max_steps: int = 50, tol: float = 1e-13) -> list[LogisticFit]:
    """One :func:`fit_logreg` for each of ``ends``, on the rows with an earlier ``period`` (a whole number).

    They share the passes over the rows, but each has its own means, scales and class weights.
    """
    rows = complete_rows(frame).withColumn("_period", period.cast("int")).filter("_period IS NOT NULL")
    overall = Standardizer.fit(rows)
    if overall.means[NUMERIC_FEATURES[0]] is None:
        return [LogisticFit(overall, [0.0] * len(FEATURE_NAMES), 0.0) for _ in ends]
    data = encode(rows, overall).select(*[f"`{name}`" for name in FEATURE_NAMES], "label", "_period")
    before = F.inline(F.array(*[F.struct(F.lit(i).alias("model"), F.lit(end).alias("end")) for i, end in enumerate(ends)]))
    sums = [f(c).alias(f"{n}_{c}") for c in FEATURE_NAMES[:len(NUMERIC_FEATURES)] for n, f in (("m", F.avg), ("s", F.stddev_pop))]
    statistics = data.select("*", before).filter("_period < end").groupBy("model").agg(
        F.count_if(F.col("label") == 0).alias("n0"), F.count_if(F.col("label") == 1).alias("n1"), *sums)
    found = {r.model: r for r in statistics.collect()}
    models, standardizers = [], []
    for i, end in enumerate(ends):
        own, turn = found.get(i), np.eye(len(FEATURE_NAMES) + 1)
        means, scales = dict(overall.means), dict(overall.scales)
        for at, name in enumerate(NUMERIC_FEATURES if own else []):
            mean, scale = own[f"m_{name}_z"], own[f"s_{name}_z"] or 1.0 / overall.scales[name]
            means[name], scales[name] = overall.means[name] + mean * overall.scales[name], scale * overall.scales[name]
            turn[at, at], turn[-1, at] = 1 / scale, -mean / scale
        n = (own.n0, own.n1) if own else (0, 0)
        models.append((end, [sum(n) / (2.0 * m) if m else 0.0 for m in n], turn))
        standardizers.append(Standardizer(means, scales))
    best = logistic.fit(data, len(NUMERIC_FEATURES), models, c, max_steps, tol)
    return [LogisticFit(std, b[:-1].tolist(), float(b[-1])) for std, b in zip(standardizers, best)]


def coefficient_table(spark, fit: LogisticFit) -> DataFrame:
    """Coefficients with the mean and scale that each number is standardised by: all that scoring needs."""
    std = fit.standardizer
    rows = [(name, value, std.means.get(name), std.scales.get(name)) for name, value in fit.coefficients()]
    return spark.createDataFrame(rows, "feature string, coefficient double, mean double, scale double")


def logreg_drivers(coefficients: DataFrame, top_n: int = 15) -> DataFrame:
    rows = coefficients.filter(F.col("feature") != "intercept")
    return rows.orderBy(F.desc(F.abs("coefficient")), "feature").limit(top_n).withColumn(
        "rank", F.row_number().over(_rank_window(F.desc(F.abs("coefficient")), "feature")))


def _rank_window(*order):
    # Applied after ``limit``, so the unpartitioned window sees at most top_n rows.
    return Window.orderBy(*order)


@dataclass
class TreeFit:
    standardizer: Standardizer
    model: boosting.BoostedTrees

    def importances(self) -> list[tuple[str, float]]:
        return list(zip(DISPLAY_NAMES, self.model.importances))

    def margin(self, frame: DataFrame) -> DataFrame:
        encoded = encode(frame, self.standardizer, impute=True)
        return encoded.withColumn("margin", self.model.margin([F.col(f"`{c}`") for c in FEATURE_NAMES])) \
            .withColumn("prob", _logistic(2 * F.col("margin")))


def fit_gbt(frame: DataFrame, max_iter: int = 250, max_depth: int = 3, step_size: float = 0.05,
            subsampling_rate: float = 0.8, seed: int = SPLIT_SEED) -> TreeFit:
    """Boosted trees on the encoded features, unweighted; null numerics take the fitting mean."""
    std = Standardizer.fit(frame)
    return TreeFit(std, boosting.fit(encode(frame, std, impute=True), FEATURE_NAMES, "label", max_iter, max_depth, step_size, subsampling_rate, seed))


def importance_table(spark, fit: TreeFit) -> DataFrame:
    return spark.createDataFrame(fit.importances(), "feature string, importance double")


def gbt_drivers(importances: DataFrame, top_n: int = 15) -> DataFrame:
    return importances.orderBy(F.desc("importance"), "feature").limit(top_n).withColumn(
        "rank", F.row_number().over(_rank_window(F.desc("importance"), "feature")))

