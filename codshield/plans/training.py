"""Train, calibrate, evaluate, keep and apply the RTO risk models.

The job fits a balanced L2 logistic regression and boosted trees on the train
fold, calibrates the trees isotonically on the validation fold, reports six
metrics per model and fold, tunes the threshold for flagging orders on the
validation fold, and scores the test fold with the calibrated trees.
Models are saved under the session's checkpoint folder, keyed by the input
files, so scoring jobs load them instead of refitting.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict, dataclass

from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codshield.functions.scorecard import risk_band, risk_score
from codshield.operators import metrics as M
from codshield.operators import modeling as ML
from codshield.operators.boosting import BoostedTrees, Tree
from codshield.session import work_dir
from codshield.streaming.upsert import table_exists

GBT_TREES = 250
#: Form in which models are saved; models saved in another one are trained anew.
SAVED_FORM = 3


@dataclass
class TrainedModels:
    logistic: ML.LogisticFit
    trees: ML.TreeFit
    calibrator: IsotonicRegressionModel

    def calibrated_probability(self, frame: DataFrame) -> DataFrame:
        """Adds ``rto_prob``: the isotonic map of the trees' margin, clamped at the ends."""
        return self.calibrate(self.trees.margin(frame))

    def calibrate(self, scored: DataFrame) -> DataFrame:
        return self.calibrator.transform(scored.withColumn("_f", F.col("margin"))).withColumn(
            "rto_prob", F.col("_iso")).drop("_iso", "_f")


def model_key(spark: SparkSession, orders_path: str, trees: int) -> str:
    """Names the models by the input files with their sizes and times, so rewritten input trains anew."""
    about = spark.read.parquet(orders_path).select("_metadata.file_path", "_metadata.file_size",
                                                   F.col("_metadata.file_modification_time").cast("string")).distinct()
    files = sorted(map(list, about.collect()))
    return hashlib.sha1(json.dumps([orders_path, files, trees, SAVED_FORM]).encode()).hexdigest()[:16]


METRICS = ["roc_auc", "pr_auc", "precision", "recall", "f1", "brier"]


def train(clean_orders: DataFrame, gbt_trees: int = GBT_TREES, min_precision: float = 0.35) -> tuple[TrainedModels, DataFrame, DataFrame]:
    """Fit and calibrate the models; returns them, their quality per fold and the scored test fold.

    The folds are stored once, and so are the scores of the held-out ones: the metrics
    of all models and folds, and the operating threshold with at least
    ``min_precision``, come from one pass over them.
    """
    split = ML.stratified_split(ML.model_feature_frame(clean_orders, keep=("user_id",)).checkpoint())
    train_rows = split.filter(F.col("split") == "train")
    logistic = ML.fit_logreg(train_rows)
    trees = ML.fit_gbt(train_rows, max_iter=gbt_trees)
    held_out = logistic.probability(split.filter(F.col("split") != "train")).select(*split.columns, F.col("prob").alias("logistic"))
    held_out = trees.margin(held_out).select("order_id", "user_id", "label", "split", "logistic", "margin", F.col("prob").alias("boosted")).checkpoint()
    grouped = held_out.filter(F.col("split") == "validation").groupBy("margin").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("k"))
    models = TrainedModels(logistic, trees, M.fit_isotonic(grouped, "margin", "k", "n"))
    scored = models.calibrate(held_out).checkpoint()
    by_model = {"logistic_regression": "logistic", "gradient_boosting": "boosted", "gradient_boosting_calibrated": "rto_prob"}
    pairs = scored.select(F.col("split").alias("fold"), "label", F.inline(F.array(*[
        F.struct(F.lit(model).alias("model"), F.col(c).alias("score")) for model, c in by_model.items()])))
    return models, M.quality_by_group(pairs, ["model", "fold"], min_precision=min_precision), scored.filter(F.col("split") == "test")


def scored_output(scored: DataFrame) -> DataFrame:
    score = risk_score("rto_prob")
    return scored.select("order_id", "user_id", F.col("label").alias("actual_rto"), score.alias("rto_risk_score")) \
        .withColumn("risk_band", risk_band("rto_risk_score"))


def save(spark: SparkSession, models: TrainedModels, quality: DataFrame, scored_test: DataFrame,
         folder: str) -> None:
    spark.createDataFrame([(json.dumps(asdict(models.trees.model)),)], "model string").write.mode("overwrite").json(f"{folder}/trees")
    models.calibrator.write().overwrite().save(f"{folder}/calibrator")
    std = {"logistic": [models.logistic.standardizer.means, models.logistic.standardizer.scales],
           "trees": [models.trees.standardizer.means, models.trees.standardizer.scales],
           "logistic_weights": [models.logistic.weights, models.logistic.intercept]}
    spark.createDataFrame([(json.dumps(std),)], "standardizers string").write.mode("overwrite").json(
        f"{folder}/standardizers")
    quality = quality.checkpoint()
    # The calibration was fitted on the validation fold, so its quality there says nothing.
    reported = quality.filter("model <> 'gradient_boosting_calibrated' OR fold = 'test'")
    reported.select("model", "fold", *[F.round(c, 4).alias(c) for c in METRICS]).write.mode("overwrite").parquet(f"{folder}/metrics")
    quality.filter("fold = 'validation'").select(
        "model", F.coalesce("operating.threshold", F.lit(0.5)).alias("threshold"), "operating.precision", "operating.recall").write.mode("overwrite").parquet(f"{folder}/thresholds")
    scored_output(scored_test).write.mode("overwrite").parquet(f"{folder}/scored_test")
    spark.createDataFrame([("done",)], "state string").write.mode("overwrite").json(f"{folder}/_complete")


def load(spark: SparkSession, folder: str) -> TrainedModels:
    std = json.loads(spark.read.json(f"{folder}/standardizers").first().standardizers)
    logistic = ML.LogisticFit(ML.Standardizer(*std["logistic"]), *std["logistic_weights"])
    saved = json.loads(spark.read.json(f"{folder}/trees").first().model)
    model = BoostedTrees(saved["thresholds"], [Tree(**t) for t in saved["trees"]], saved["importances"])
    trees = ML.TreeFit(ML.Standardizer(*std["trees"]), model)
    return TrainedModels(logistic, trees, IsotonicRegressionModel.load(f"{folder}/calibrator"))


def is_complete(spark: SparkSession, folder: str) -> bool:
    return table_exists(spark, f"{folder}/_complete")


def ensure_trained(spark: SparkSession, clean_orders: DataFrame, orders_path: str,
                   gbt_trees: int = GBT_TREES) -> str:
    """Folder of the trained models for these input files; trains and saves them when absent.

    A rerun after a stop retrains only if the last run did not finish.
    """
    folder = f"{work_dir(spark)}/models/{model_key(spark, orders_path, gbt_trees)}"
    if not is_complete(spark, folder):
        save(spark, *train(clean_orders, gbt_trees), folder)
    return folder


def batch_score(models: TrainedModels, clean_orders: DataFrame) -> DataFrame:
    """Every clean order, labelled or not, scored with the calibrated trees."""
    frame = ML.feature_columns(clean_orders)
    scored = models.calibrated_probability(frame)
    return scored.select("order_id", "user_id", "rto_prob", risk_score("rto_prob").alias("rto_risk_score")) \
        .withColumn("risk_band", risk_band("rto_risk_score"))


def rolling_backtest_auc(frame: DataFrame, min_history_months: int = 3) -> DataFrame:
    """For each month after the first ``min_history_months``, refit on all earlier months and score it.

    Rows with a null number count in the sizes but get no score.
    """
    staged = frame.withColumn("month", F.trunc(F.to_date("order_date"), "month")).checkpoint()
    sizes = {r.month: r["count"] for r in staged.groupBy("month").count().orderBy("month").collect()}
    months = list(sizes)
    spark = frame.sparkSession
    tested = spark.createDataFrame([(m, sum(sizes[e] for e in months[:i]), sizes[m]) for i, m in enumerate(months) if i >= min_history_months],
                                   "month date, train_rows bigint, test_rows bigint")
    scores = spark.createDataFrame([], "month date, score double, label int")
    later = months[min_history_months:]
    number = lambda month: month.year * 12 + month.month
    fits = ML.fit_logregs(staged, F.year("month") * 12 + F.month("month"), [number(m) for m in later]) if later else []
    for month, fit in zip(later, fits):
        target = ML.complete_rows(staged.filter(F.col("month") == F.lit(month)))
        scores = scores.unionByName(fit.probability(target).select("month", F.col("prob").alias("score"), "label"))
    return tested.join(M.quality_by_group(scores, ["month"]).select("month", "roc_auc"), "month", "left")
