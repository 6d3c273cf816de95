"""Quality of a risk score against the RTO label, computed exactly and distributed.

Ranking metrics need running sums in score order.  Pairs are first counted per
distinct score (positives and negatives), then ranked with
:func:`codshield.functions.ordered.cumulative_by_value`, which never puts the
whole score range into one task.  Ties count one half, as in the rank-sum form
of the ROC area.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codshield.functions.columns import ratio, round_half_even
from codshield.functions.ordered import cumulative_by_value
from codshield.functions.scorecard import BAND_ORDER, band_order

PSI_FLOOR = 0.000001


def score_label_pairs(df: DataFrame, score_col: str, label_col: str = "rto_status") -> DataFrame:
    """(score, label) for rows with a non-null label and score; label 1 for an RTO."""
    lab = F.col(label_col)
    label = F.when(lab, 1).otherwise(0) if dict(df.dtypes)[label_col] == "boolean" else lab.cast("int")
    return df.filter(lab.isNotNull() & F.col(score_col).isNotNull()).select(
        F.col(score_col).cast("double").alias("score"), label.alias("label"))


def per_score_counts(pairs: DataFrame) -> DataFrame:
    """Positives and negatives per distinct score, with running sums in ascending score order."""
    counts = pairs.groupBy("score").agg(
        F.sum("label").cast("long").alias("pos"), F.sum(1 - F.col("label")).cast("long").alias("neg"))
    return cumulative_by_value(counts, "score", ["pos", "neg"])


def roc_auc(pairs: DataFrame) -> DataFrame:
    """Exact ROC area: share of (positive, negative) pairs ranked right, ties one half."""
    c = per_score_counts(pairs)
    below = F.col("neg_cum") - F.col("neg")
    contrib = F.col("pos").cast("double") * (below.cast("double") + F.lit(0.5) * F.col("neg"))
    agg = c.agg(F.sum(contrib).alias("_num"), F.max("pos_total").alias("_p"), F.max("neg_total").alias("_n"))
    p, n = F.coalesce(F.col("_p"), F.lit(0)).cast("long"), F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return agg.select(p.alias("positives"), n.alias("negatives"),
                      F.when((p > 0) & (n > 0), F.col("_num") / (p * n).cast("double")).alias("roc_auc"))


def precision_recall_curve(pairs: DataFrame) -> DataFrame:
    """Precision and recall when predicting positive at score >= t, for every distinct t."""
    c = per_score_counts(pairs)
    tp = F.col("pos_total") - F.col("pos_cum") + F.col("pos")
    fp = F.col("neg_total") - F.col("neg_cum") + F.col("neg")
    return c.select(
        F.col("score").alias("threshold"), tp.cast("long").alias("tp"), fp.cast("long").alias("fp"),
        ratio(tp, tp + fp).alias("precision"),
        F.when(F.col("pos_total") > 0, tp / F.col("pos_total")).alias("recall"),
        F.col("pos").alias("_pos"), F.col("pos_total").alias("_ptotal"),
    )


def average_precision(pairs: DataFrame) -> DataFrame:
    """Step-wise area under precision-recall: sum of (R_k - R_k-1) P_k over descending thresholds."""
    curve = precision_recall_curve(pairs)
    agg = curve.agg(F.sum(F.col("_pos") * F.col("precision")).alias("_s"), F.max("_ptotal").alias("_p"))
    p = F.coalesce(F.col("_p"), F.lit(0)).cast("long")
    return agg.select(p.alias("positives"), F.when(p > 0, F.col("_s") / p).alias("pr_auc"))


def _safe(num: Column, den: Column) -> Column:
    return F.coalesce(ratio(num, den), F.lit(0.0))


def threshold_metrics(pairs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Confusion counts, precision, recall and F1 at ``threshold`` (0 when undefined)."""
    pos = F.col("score") >= threshold
    y = F.col("label") == 1
    agg = pairs.agg(
        F.count(F.when(pos & y, F.lit(1))).alias("tp"), F.count(F.when(pos & ~y, F.lit(1))).alias("fp"),
        F.count(F.when(~pos & y, F.lit(1))).alias("fn"), F.count(F.when(~pos & ~y, F.lit(1))).alias("tn"))
    prec, rec = _safe(F.col("tp"), F.col("tp") + F.col("fp")), _safe(F.col("tp"), F.col("tp") + F.col("fn"))
    out = agg.select(F.lit(float(threshold)).alias("threshold"), "tp", "fp", "fn", "tn",
                     prec.alias("precision"), rec.alias("recall"))
    return out.withColumn("f1", _safe(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))


def brier_score(pairs: DataFrame) -> DataFrame:
    return pairs.agg(F.count(F.lit(1)).alias("pairs"),
                     F.avg(F.pow(F.col("score") - F.col("label"), 2)).alias("brier"))


def operating_threshold(curve: DataFrame, min_precision: float = 0.35, default: float = 0.5) -> DataFrame:
    """Lowest threshold whose precision reaches the floor (the highest recall); else the default."""
    ok = F.col("precision") >= min_precision
    agg = curve.agg(F.min(F.when(ok, F.struct("threshold", "precision", "recall"))).alias("_b"),
                    F.count(F.when(ok, F.lit(1))).alias("_n"))
    found = F.col("_n") > 0
    return agg.select(
        F.when(found, F.col("_b.threshold")).otherwise(F.lit(default)).alias("threshold"),
        F.when(found, F.col("_b.precision")).alias("precision"),
        F.when(found, F.col("_b.recall")).alias("recall"),
        found.alias("found"),
    )


def quality_by_group(pairs: DataFrame, keys: Sequence[str], threshold: float = 0.5, min_precision: float = 0.35) -> DataFrame:
    """All quality metrics and the operating threshold for each group of (score, label) pairs, in one pass.

    ``keys`` are non-null columns, scores lie between 0 and 1.  Distinct scores are
    counted and ranked in a thousand buckets per group, so no task holds all of them.
    """
    counts = pairs.groupBy(*keys, "score").agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")) \
        .withColumn("_bucket", F.floor(F.col("score") * 1000))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    buckets = counts.groupBy(*keys, "_bucket").agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n")).select(
        *keys, "_bucket", F.sum("_p").over(whole).alias("positives"), F.sum("_n").over(whole).alias("negatives"),
        F.coalesce(F.sum("_p").over(before), F.lit(0)).alias("_pos_off"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_neg_off"))
    below = Window.partitionBy(*keys, "_bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    lower = lambda c: F.col(f"_{c}_off") + F.coalesce(F.sum(c).over(below), F.lit(0))
    ranked = counts.join(buckets, [*keys, "_bucket"]).withColumn("_pos_low", lower("pos")).withColumn("_neg_low", lower("neg")) \
        .withColumn("_tp", F.col("positives") - F.col("_pos_low")).withColumn("_fp", F.col("negatives") - F.col("_neg_low"))
    s, pos, neg, tp, fp = (F.col(c) for c in ("score", "pos", "neg", "_tp", "_fp"))
    p, n, exact = F.max("positives"), F.max("negatives"), ratio(tp, tp + fp)
    hit, wrong = F.sum(F.when(s >= threshold, pos).otherwise(0)), F.sum(F.when(s >= threshold, neg).otherwise(0))
    best = F.min(F.when(exact >= min_precision, F.struct(s.alias("threshold"), exact.alias("precision"), (tp / F.col("positives")).alias("recall"))))
    return ranked.groupBy(*keys).agg(
        ratio(F.sum(pos.cast("double") * (F.col("_neg_low") + neg / 2)), p.cast("double") * n).alias("roc_auc"),
        ratio(F.sum(pos * exact), p).alias("pr_auc"), _safe(hit, hit + wrong).alias("precision"), _safe(hit, p).alias("recall"),
        _safe(2 * hit, hit + wrong + p).alias("f1"), ratio(F.sum(pos * (s - 1) * (s - 1) + neg * s * s), p + n).alias("brier"),
        best.alias("operating"))


def band_calibration(scored: DataFrame) -> DataFrame:
    """Orders and observed RTO rate (3 dp, halves to even) per risk band."""
    rows = scored.filter(F.col("rto_status").isNotNull() & F.col("risk_band").isNotNull())
    agg = rows.groupBy("risk_band").agg(F.count(F.lit(1)).alias("orders"),
                                        F.avg(F.when(F.col("rto_status"), 1.0).otherwise(0.0)).alias("_r"))
    return agg.select("risk_band", band_order("risk_band").alias("band_order"), "orders",
                      round_half_even("_r", 3).alias("observed_rto_rate"))


def score_drift(scored: DataFrame) -> DataFrame:
    """Monthly band shares and their population stability index against the first month.

    The monthly table has one row per month, so the window that finds the base
    month runs on a table bounded by the calendar.
    """
    rows = scored.filter(F.col("risk_band").isNotNull()).withColumn("month", F.trunc(F.to_date("order_date"), "month"))
    names = list(BAND_ORDER)
    cols = {"Low": "low_share", "Medium": "medium_share", "High": "high_share", "Very High": "very_high_share"}
    agg = rows.groupBy("month").agg(F.count(F.lit(1)).alias("orders"),
                                    *[F.count(F.when(F.col("risk_band") == b, F.lit(1))).alias(f"_{i}")
                                      for i, b in enumerate(names)])
    out = agg.select("month", "orders", *[(F.col(f"_{i}") / F.col("orders")).alias(cols[b])
                                          for i, b in enumerate(names)])
    base = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    psi = F.lit(0.0)
    for b in names:
        s = F.greatest(F.col(cols[b]), F.lit(PSI_FLOOR))
        s0 = F.greatest(F.first(cols[b]).over(base), F.lit(PSI_FLOOR))
        psi = psi + (s - s0) * F.log(s / s0)
    return out.withColumn("psi", psi)


def isotonic_calibration(pairs: DataFrame) -> DataFrame:
    """Non-decreasing map from score to RTO probability (least squares), one row per distinct score.

    Pairs are reduced to distinct scores with their counts first; MLlib then fits
    the weighted isotonic regression on that table.
    """
    grouped = pairs.groupBy("score").agg(F.count(F.lit(1)).alias("orders"),
                                         F.sum("label").cast("long").alias("rtos"))
    model = fit_isotonic(grouped, "score", "rtos", "orders")
    return model.transform(grouped.withColumn("_f", F.col("score"))).select(
        "score", "orders", "rtos", F.col("_iso").alias("calibrated"))


def fit_isotonic(grouped: DataFrame, feature_col: str, positives_col: str, weight_col: str):
    """Weighted isotonic regression of positives / weight on the feature (MLlib)."""
    data = grouped.select(F.col(feature_col).cast("double").alias("_f"),
                          (F.col(positives_col) / F.col(weight_col)).alias("_y"),
                          F.col(weight_col).cast("double").alias("_w"))
    return IsotonicRegression(featuresCol="_f", labelCol="_y", weightCol="_w", predictionCol="_iso",
                              isotonic=True).fit(data)

