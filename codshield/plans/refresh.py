"""The scheduled refresh: ingest, merge outcomes, score, decide, report and publish.

Each run writes its tables into a folder of its own and ends by publishing a
manifest that points to them, so readers switch to a complete set at once and
nothing of an earlier run shows through.  Every step leaves a completion marker:
a call after a stop skips the finished steps, a call after a full run starts anew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codshield.functions.economics import load_catalogue
from codshield.operators import cleaning, experiment, policy, profiles, reports, scoring, telemetry
from codshield.plans import training
from codshield.sources.sinks import write_table
from codshield.sources.tables import read_table, table_path
from codshield.streaming.upsert import read_current, table_exists, upsert


def publish_clean_orders(raw: DataFrame, out_dir: str) -> None:
    """Clean orders partitioned by order day, and quarantined orders with their reason."""
    latest = cleaning.latest_versions(raw, per_column=False).checkpoint()
    checked = cleaning.canonicalize_orders(latest).withColumn("order_day", F.to_date("order_date"))
    write_table(checked.filter(F.col("_reason").isNull()).select(*cleaning.CLEAN_ORDER_COLUMNS, "order_day"),
                f"{out_dir}/clean_orders", ["order_day"])
    write_table(cleaning.rejected_orders(latest), f"{out_dir}/quarantined_orders")


def merge_profiles(shoppers: DataFrame, table: str) -> DataFrame:
    """Merge the latest profile per user into the current-profile table, and return that."""
    upsert(profiles.current_shopper_profiles(shoppers), table, ["user_id"], "updated_at")
    return read_current(shoppers.sparkSession, table)


def _step(spark: SparkSession, run_dir: str, name: str, action: Callable[[], None], log: list) -> None:
    marker = f"{run_dir}/_steps/{name}"
    if table_exists(spark, marker):
        log.append((name, "skipped"))
        return
    action()
    spark.createDataFrame([(name,)], "step string").write.mode("overwrite").json(marker)
    log.append((name, "done"))


def end_to_end_refresh(spark: SparkSession, base_dir: str, run_dir: str,
                       gbt_trees: int = training.GBT_TREES) -> DataFrame:
    """Run the whole refresh below ``run_dir``, or resume the last run if it stopped; returns each step and its state."""
    log: list = []
    root, number = run_dir.rstrip("/"), 0
    while table_exists(spark, f"{root}/run-{number}/_steps/publish"):
        number += 1
    out = f"{root}/run-{number}"

    def ingest():
        publish_clean_orders(read_table(spark, base_dir, "shop_orders"), out)

    def clean() -> DataFrame:
        return spark.read.parquet(f"{out}/clean_orders")

    def outcomes():
        events = read_table(spark, base_dir, "checkout_events")
        write_table(telemetry.merge_outcomes(clean(), telemetry.latest_outcomes(events)), f"{out}/order_outcomes")
        write_table(telemetry.checkout_sessions(events), f"{out}/checkout_sessions")

    def profiles_step():
        write_table(merge_profiles(read_table(spark, base_dir, "shoppers"), f"{root}/merged_profiles"), f"{out}/current_profiles")

    def score():
        folder = training.ensure_trained(spark, clean(), table_path(base_dir, "shop_orders"), gbt_trees)
        scored = training.batch_score(training.load(spark, folder), clean())
        write_table(scored, f"{out}/model_scores")

    def decide():
        s = scoring.with_scorecard(clean())
        actions = load_catalogue(read_table(spark, base_dir, "intervention_catalogue"))
        thresholds = policy.thresholds_of(s)
        frame = policy.policy_frame(s, actions, thresholds, policy.top_cohort_predicate(policy.top_predicted_cohorts(s)))
        frame = frame.checkpoint(eager=True)
        write_table(policy.policy_results(frame), f"{out}/policy_results")
        versions = policy.supported_app_versions(read_table(spark, base_dir, "app_releases"))
        decided = policy.with_checkout_policy(s, actions, thresholds, versions)
        write_table(decided.select("order_id", "action", "reason"), f"{out}/checkout_decisions")
        write_table(policy.policy_comparison(frame), f"{out}/reports/policy_comparison")
        write_table(policy.intervention_mix(frame), f"{out}/reports/intervention_mix")
        write_table(policy.segment_summary(frame), f"{out}/reports/segment_summary")
        write_table(policy.guardrail_audit(frame, actions), f"{out}/reports/guardrail_audit")

    def report():
        c = reports.cohort_totals(clean()).checkpoint()
        write_table(reports.top_risk_cohorts(c), f"{out}/reports/top_risk_cohorts")
        write_table(reports.rolling_rto_trend(c), f"{out}/reports/rolling_rto_trend")
        write_table(reports.loss_by_grain(c), f"{out}/reports/loss_by_grain")
        sessions = spark.read.parquet(f"{out}/checkout_sessions")
        write_table(experiment.experiment_guardrails(sessions, read_table(spark, base_dir, "customer_signals")), f"{out}/reports/experiment_guardrails")

    def publish():
        tables = ["clean_orders", "quarantined_orders", "order_outcomes", "checkout_sessions", "model_scores", "policy_results",
                  "checkout_decisions", "current_profiles"]
        rows = [(t, f"{out}/{t}") for t in tables]
        spark.createDataFrame(rows, "table string, path string").write.mode("overwrite").json(f"{root}/manifest")

    for name, action in [("ingest", ingest), ("outcomes", outcomes), ("profiles", profiles_step), ("score", score),
                         ("decide", decide), ("report", report), ("publish", publish)]:
        _step(spark, out, name, action, log)
    return spark.createDataFrame(log, "step string, state string")
