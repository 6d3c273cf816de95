"""Named jobs over one data folder.

Each job takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns a DataFrame.  Jobs that publish a table store it and return
it as stored; they and jobs that keep state take their output folder from the
session's checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codshield.functions.economics import Action, load_catalogue
from codshield.operators import (
    approx, cleaning, decisions, experiment, history, metrics, modeling, monitoring, policy, profiles, reports, scoring, telemetry,
)
from codshield.plans import refresh, training
from codshield.session import work_dir
from codshield.streaming import jobs as sj
from codshield.streaming import cohorts, shoppers
from codshield.streaming.upsert import table_exists
from codshield.sources.sinks import export_csv, publish
from codshield.sources.tables import read_table, source_version, stream_source, table_path


def raw_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "shop_orders")


def clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean orders as stored, once the files that have come since the last job are merged in."""
    paths = feed_paths(spark, "orders", base_dir)
    sj.upsert_orders(spark, stream_source(spark, base_dir, "shop_orders"), paths)
    if not table_exists(spark, paths.table):  # no file has come yet
        return cleaning.clean_orders(raw_orders(spark, base_dir))
    return sj.read_clean_orders(spark, paths).select(*cleaning.CLEAN_ORDER_COLUMNS)


def cohort_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily totals per cohort as stored, once the files that have come since the last job are added."""
    paths = feed_paths(spark, "cohort_totals", base_dir)
    cohorts.keep_cohort_totals(spark, stream_source(spark, base_dir, "shop_orders"), paths)
    if not table_exists(spark, f"{paths.table}/totals"):
        return reports.cohort_totals(cleaning.clean_orders(raw_orders(spark, base_dir)))
    return cohorts.read_cohort_totals(spark, paths)


def feed_paths(spark: SparkSession, name: str, base_dir: str) -> sj.StreamPaths:
    """Folders of a table that follows the order feed; a feed of one file that is replaced starts a new table."""
    return stream_paths(spark, name, f"{base_dir.rstrip('/')}{source_version(spark, base_dir, 'shop_orders')}")


def published(spark: SparkSession, base_dir: str, name: str, table: DataFrame) -> DataFrame:
    """Store a table for the other teams' jobs below the shared work folder, and return it as stored."""
    return publish(table, f"{work_dir(spark)}/tables/{_folder_key(base_dir)}/{name}")


def _folder_key(base_dir: str) -> str:
    return hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]


# ---- ingest and contract -------------------------------------------------------------------

def ingest_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean order table: latest version per order, canonical texts, calendar columns.

    Stored in folders by order day, with the quarantined orders and their reason beside the clean ones.
    """
    return clean(spark, base_dir)


def export_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean orders as CSV files in time order, read back with their line."""
    orders = clean(spark, base_dir).select(*[c for c in cleaning.CLEAN_ORDER_COLUMNS
                                             if c not in ("order_session_id", "ingested_at", "order_hour", "order_dow")])
    return export_csv(orders, f"{work_dir(spark)}/exports/{_folder_key(base_dir)}/orders", ["order_date", "order_id"])


def order_contract_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.order_contract_violations(raw_orders(spark, base_dir))


def normalize_order_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.normalize_order_amounts(clean(spark, base_dir))


def time_of_day_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.time_of_day_check(clean(spark, base_dir))


# ---- descriptive reports -------------------------------------------------------------------

def report_top_risk_cohorts(spark: SparkSession, base_dir: str, min_orders: int = 1000) -> DataFrame:
    return reports.top_risk_cohorts(cohort_totals(spark, base_dir), min_orders=min_orders)


def report_rolling_rto_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.rolling_rto_trend(cohort_totals(spark, base_dir))


def report_loss_by_grain(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.loss_by_grain(cohort_totals(spark, base_dir))


def rolling_calendar_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.rolling_calendar_rate(cohort_totals(spark, base_dir))


def cohort_rto_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.cohort_rto_stats(cohort_totals(spark, base_dir))


def significant_cohorts(spark: SparkSession, base_dir: str, min_orders: int = 1000) -> DataFrame:
    return reports.significant_cohorts(cohort_totals(spark, base_dir), min_orders=min_orders)


def rto_rate_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.rto_rate_profile(cohort_totals(spark, base_dir))


def cohort_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.cohort_slice(clean(spark, base_dir))


# ---- scores --------------------------------------------------------------------------------

def scored(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean orders with scorecard probability, 0-100 score, band and ``rto_prob``."""
    return scoring.with_scorecard(clean(spark, base_dir))


def scorecard_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.scorecard_risk(clean(spark, base_dir))


def heuristic_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.heuristic_risk(clean(spark, base_dir).select("order_id", *scoring.HEURISTIC_INPUT).checkpoint())


def risk_score_band(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.risk_score_band(clean(spark, base_dir))


def top_risk_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.top_risk_factors(clean(spark, base_dir))


# ---- history and profiles ------------------------------------------------------------------

def customer_history_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.customer_history_asof(clean(spark, base_dir))


def repeat_refusers(spark: SparkSession, base_dir: str, min_refusals: int = 3) -> DataFrame:
    orders = clean(spark, base_dir)
    return history.repeat_refusers(scoring.with_scorecard(orders), history.customer_history_asof(orders),
                                   min_refusals=min_refusals)


def current_shopper_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return published(spark, base_dir, "current_profiles", profiles.current_shopper_profiles(read_table(spark, base_dir, "shoppers")))


def shopper_profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.shopper_profile_history(read_table(spark, base_dir, "shoppers")).drop("_earliest")


def orders_with_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    hist = profiles.shopper_profile_history(read_table(spark, base_dir, "shoppers"))
    return profiles.orders_with_profile(clean(spark, base_dir), hist)


def orders_with_category_params(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.orders_with_category_params(clean(spark, base_dir),
                                                read_table(spark, base_dir, "tier_category_params"))


# ---- decisions -----------------------------------------------------------------------------

def catalogue(spark: SparkSession, base_dir: str) -> list[Action]:
    return load_catalogue(read_table(spark, base_dir, "intervention_catalogue"))


POLICY_INPUT = ["order_id", "user_id", "order_session_id", "app_version", "order_value_inr", "customer_lifetime_value", "historical_orders",
                "risk_score", "risk_band", "rto_prob", *scoring.HEURISTIC_INPUT]


def stored_scores(spark: SparkSession, base_dir: str, score_source: str = "auto") -> DataFrame:
    """What the policies read of each clean order, with ``rto_prob`` from a score source.

    The scored orders are stored once, so cut-offs, target cohorts and policies do not
    clean the raw feed again.  ``auto`` takes the 0-100 scorecard score / 100 or, when
    that scores no order, the ``heuristic`` weighted score; ``model`` takes the saved
    calibrated trees.
    """
    if score_source not in ("auto", "scorecard", "heuristic", "model"):
        raise ValueError(f"unknown score source {score_source}")
    orders = scored(spark, base_dir)
    if score_source == "model":
        models = training.load(spark, trained_models(spark, base_dir))
        probs = models.calibrated_probability(modeling.feature_columns(clean(spark, base_dir))).select("order_id", "rto_prob")
        orders = orders.drop("rto_prob").join(probs, "order_id")
    stored = orders.select(*POLICY_INPUT).checkpoint()
    if score_source == "heuristic" or (score_source == "auto" and stored.filter("rto_prob IS NOT NULL").isEmpty()):
        return scoring.with_heuristic(stored.drop("rto_prob"))
    return stored


def risk_ltv_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    return policy.risk_ltv_thresholds(scored(spark, base_dir))


def risk_value_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    s = stored_scores(spark, base_dir, "scorecard")
    return policy.risk_value_segments(s, policy.thresholds_of(s))


def cohort_mean_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return policy.cohort_mean_risk(scored(spark, base_dir))


def top_predicted_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return policy.top_predicted_cohorts(scored(spark, base_dir))


def candidate_profits(spark: SparkSession, base_dir: str) -> DataFrame:
    s = stored_scores(spark, base_dir, "scorecard")
    return policy.candidate_profits(s, catalogue(spark, base_dir), policy.thresholds_of(s))


def dynamic_policy_choice(spark: SparkSession, base_dir: str) -> DataFrame:
    s = stored_scores(spark, base_dir, "scorecard")
    return policy.dynamic_policy_choice(s, catalogue(spark, base_dir), policy.thresholds_of(s))


def policy_frame(spark: SparkSession, base_dir: str, score_source: str = "auto") -> DataFrame:
    """Every clean order with the three policies, its segment and the guarded dynamic choice."""
    s = stored_scores(spark, base_dir, score_source)
    thresholds = policy.thresholds_of(s)
    in_top2 = policy.top_cohort_predicate(policy.top_predicted_cohorts(s))
    return policy.policy_frame(s, catalogue(spark, base_dir), thresholds, in_top2)


def compare_intervention_policies(spark: SparkSession, base_dir: str, score_source: str = "auto") -> DataFrame:
    return published(spark, base_dir, "policy_results", policy.policy_results(policy_frame(spark, base_dir, score_source)))


def policy_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return policy.policy_comparison(policy_frame(spark, base_dir))


def intervention_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return policy.intervention_mix(policy_frame(spark, base_dir))


def segment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return policy.segment_summary(policy_frame(spark, base_dir))


def guardrail_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return policy.guardrail_audit(policy_frame(spark, base_dir), catalogue(spark, base_dir))


def guardrail_trigger_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return policy.guardrail_trigger_rate(policy_frame(spark, base_dir))


def cutoff_profit_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    return policy.cutoff_profit_sweep(policy_frame(spark, base_dir))


def checkout_policy(spark: SparkSession, base_dir: str) -> DataFrame:
    s = stored_scores(spark, base_dir, "scorecard")
    versions = policy.supported_app_versions(read_table(spark, base_dir, "app_releases"))
    out = policy.with_checkout_policy(s, catalogue(spark, base_dir), policy.thresholds_of(s), versions)
    return out.select("order_id", "action", "reason")


def cold_start_prior(spark: SparkSession, base_dir: str) -> DataFrame:
    return policy.cold_start_prior(clean(spark, base_dir))


# ---- telemetry -----------------------------------------------------------------------------

def events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "checkout_events")


def sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return telemetry.checkout_sessions(events(spark, base_dir))


def experiment_input(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checkout sessions checkpointed once, for jobs that take several statistics of them."""
    return sessions(spark, base_dir).checkpoint(eager=True)


def dedupe_checkout_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return telemetry.dedupe_checkout_events(events(spark, base_dir))


def build_checkout_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return published(spark, base_dir, "checkout_sessions", sessions(spark, base_dir))


def upsert_order_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    merged = telemetry.merge_outcomes(clean(spark, base_dir), telemetry.latest_outcomes(events(spark, base_dir)))
    return published(spark, base_dir, "order_outcomes", merged)


def realized_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    return telemetry.realized_profit(sessions(spark, base_dir), catalogue(spark, base_dir))


def fee_refunds(spark: SparkSession, base_dir: str) -> DataFrame:
    return telemetry.fee_refunds(sessions(spark, base_dir))


def order_event_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return telemetry.order_event_reconciliation(clean(spark, base_dir), events(spark, base_dir))


def rto_reason_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return telemetry.rto_reason_mix(events(spark, base_dir))


def scoring_latency_slo(spark: SparkSession, base_dir: str) -> DataFrame:
    return telemetry.scoring_latency_slo(events(spark, base_dir))


def event_lateness_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return telemetry.event_lateness_profile(events(spark, base_dir))


# ---- monitoring ----------------------------------------------------------------------------

def labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean orders with their final label and the courier's reason."""
    return telemetry.with_outcomes(clean(spark, base_dir), telemetry.latest_outcomes(events(spark, base_dir)))


def cohort_rate_trend_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.cohort_rate_trend_flags(clean(spark, base_dir))


def order_outcome_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.order_outcome_lag(clean(spark, base_dir), events(spark, base_dir))


def contribution_margin_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.contribution_margin(labelled(spark, base_dir), sessions(spark, base_dir))


def area_courier_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.area_courier_quality(labelled(spark, base_dir))


def live_model_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.live_model_performance(sessions(spark, base_dir), events(spark, base_dir))


def checkout_funnel_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.checkout_funnel(sessions(spark, base_dir), events(spark, base_dir))


def measure_intervention_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.intervention_effects(experiment_input(spark, base_dir), read_table(spark, base_dir, "intervention_catalogue"))


def audit_live_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions covered by and breaking each product rule; the breaking ones are stored with their rule."""
    orders = stored_scores(spark, base_dir, "scorecard")
    facts = decisions.decision_facts(
        telemetry.checkout_sessions(events(spark, base_dir), extra=["app_version"]), orders, policy.high_ltv(policy.thresholds_of(orders)),
        read_table(spark, base_dir, "app_releases"), read_table(spark, base_dir, "intervention_catalogue")).checkpoint()
    published(spark, base_dir, "rule_violations", decisions.rule_violations(facts))
    return decisions.rule_summary(facts)


def build_model_feedback(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = events(spark, base_dir)
    feedback = decisions.model_feedback(clean(spark, base_dir), ev, telemetry.checkout_sessions(ev, extra=["model_version"]))
    return published(spark, base_dir, "model_feedback", feedback)


# ---- experiment ----------------------------------------------------------------------------

def experiment_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiment.experiment_assignment(sessions(spark, base_dir))


def experiment_readout(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiment.experiment_readout(experiment_input(spark, base_dir))


def power_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiment.power_analysis(experiment_input(spark, base_dir))


def secondary_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiment.secondary_metrics(experiment_input(spark, base_dir))


def repeat_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiment.repeat_purchase(experiment_input(spark, base_dir), clean(spark, base_dir),
                                      read_table(spark, base_dir, "shoppers"))


def experiment_guardrails(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiment.experiment_guardrails(experiment_input(spark, base_dir), read_table(spark, base_dir, "customer_signals"))


def segment_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiment.segment_effects(experiment_input(spark, base_dir), clean(spark, base_dir),
                                      read_table(spark, base_dir, "shoppers"))


def effects_by_action(spark: SparkSession, base_dir: str) -> DataFrame:
    orders = scored(spark, base_dir).select("order_id", "customer_lifetime_value", "rto_prob").checkpoint()
    with_version = telemetry.checkout_sessions(events(spark, base_dir), extra=["app_version"]).checkpoint()
    return experiment.effects_by_action(with_version, orders, catalogue(spark, base_dir), policy.high_ltv(policy.thresholds_of(orders)),
                                        policy.supported_app_versions(read_table(spark, base_dir, "app_releases")))


def effects_by_city_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiment.effects_by_city_tier(experiment_input(spark, base_dir), read_table(spark, base_dir, "shoppers"))


def arm_consistency_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiment.arm_consistency_audit(sessions(spark, base_dir))


def novelty_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = events(spark, base_dir)
    interacted = telemetry.first_received(ev.filter("event_type = 'friction_ui_interacted'")
                                          .select("event_id", "received_at", "order_session_id")).select("order_session_id").distinct()
    return experiment.novelty_trend(telemetry.checkout_sessions(ev), interacted)


# ---- score quality -------------------------------------------------------------------------

def scorecard_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """(score, label) of the scorecard probability over labelled clean orders."""
    return metrics.score_label_pairs(scored(spark, base_dir), "scorecard_prob")


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.roc_auc(scorecard_pairs(spark, base_dir))


def average_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.average_precision(scorecard_pairs(spark, base_dir))


def precision_recall_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.precision_recall_curve(scorecard_pairs(spark, base_dir)).drop("_pos", "_ptotal")


def threshold_metrics(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    return metrics.threshold_metrics(scorecard_pairs(spark, base_dir), threshold)


def brier_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.brier_score(scorecard_pairs(spark, base_dir))


def operating_threshold(spark: SparkSession, base_dir: str, min_precision: float = 0.35) -> DataFrame:
    return metrics.operating_threshold(metrics.precision_recall_curve(scorecard_pairs(spark, base_dir)), min_precision)


def isotonic_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.isotonic_calibration(scorecard_pairs(spark, base_dir))


def band_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.band_calibration(scored(spark, base_dir))


def score_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.score_drift(scored(spark, base_dir))


# ---- models --------------------------------------------------------------------------------

def model_feature_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    return modeling.model_feature_frame(clean(spark, base_dir))


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return modeling.stratified_split(model_feature_frame(spark, base_dir)).select("order_id", "label", "split")


def split_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return modeling.split_balance(modeling.stratified_split(model_feature_frame(spark, base_dir)))


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return modeling.standardize_features(model_feature_frame(spark, base_dir))


def one_hot_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return modeling.one_hot_features(model_feature_frame(spark, base_dir))


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return modeling.class_weights(model_feature_frame(spark, base_dir))


def fit_logreg(spark: SparkSession, base_dir: str) -> DataFrame:
    fit = modeling.fit_logreg(model_feature_frame(spark, base_dir).checkpoint())
    return published(spark, base_dir, "logistic_model", modeling.coefficient_table(spark, fit)).select("feature", "coefficient")


def logreg_drivers(spark: SparkSession, base_dir: str, top_n: int = 15) -> DataFrame:
    return modeling.logreg_drivers(fit_logreg(spark, base_dir), top_n)


def trained_models(spark: SparkSession, base_dir: str, gbt_trees: int = training.GBT_TREES) -> str:
    """Folder holding the models trained on this folder's orders (trained on first use)."""
    return training.ensure_trained(spark, clean(spark, base_dir), table_path(base_dir, "shop_orders"), gbt_trees)


def train_score_risk_model(spark: SparkSession, base_dir: str, gbt_trees: int = training.GBT_TREES) -> DataFrame:
    folder = trained_models(spark, base_dir, gbt_trees)
    return spark.read.parquet(f"{folder}/scored_test")


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{trained_models(spark, base_dir)}/metrics")


def fit_gbt(spark: SparkSession, base_dir: str) -> DataFrame:
    models = training.load(spark, trained_models(spark, base_dir))
    return modeling.importance_table(spark, models.trees)


def gbt_drivers(spark: SparkSession, base_dir: str, top_n: int = 15) -> DataFrame:
    return modeling.gbt_drivers(fit_gbt(spark, base_dir), top_n)


def batch_score_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    models = training.load(spark, trained_models(spark, base_dir))
    return published(spark, base_dir, "model_scores", training.batch_score(models, clean(spark, base_dir)))


def rolling_backtest_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    frame = modeling.model_feature_frame(clean(spark, base_dir), keep=("order_date",))
    return training.rolling_backtest_auc(frame)


# ---- streams -------------------------------------------------------------------------------

def stream_paths(spark: SparkSession, name: str, base_dir: str) -> sj.StreamPaths:
    """Checkpoint and table folders of one stream over one data folder, in the shared work folder."""
    root = f"{work_dir(spark)}/streams/{name}/{_folder_key(base_dir)}"
    return sj.StreamPaths(f"{root}/checkpoint", f"{root}/table")


def _read_or_empty(spark: SparkSession, path: str, schema: str, reader) -> DataFrame:
    return reader() if table_exists(spark, path) else spark.createDataFrame([], schema)


def stream_ingest_events(spark: SparkSession, base_dir: str) -> DataFrame:
    paths = stream_paths(spark, "ingest_events", base_dir)
    sj.ingest_events(spark, stream_source(spark, base_dir, "checkout_events"), paths)
    schema = ("event_id bigint, event_type string, event_time timestamp_ntz, received_at timestamp_ntz, "
              "order_session_id string, user_hash string, risk_score double, risk_band string, "
              "experiment_variant string, app_version string")
    return _read_or_empty(spark, paths.table, schema, lambda: sj.read_events(spark, paths))


def stream_upsert_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean(spark, base_dir).select(*sj.ORDER_TABLE_COLUMNS)


def stream_checkout_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    paths = stream_paths(spark, "checkout_decisions", base_dir)
    s = scored(spark, base_dir)
    thresholds = policy.thresholds_of(s)
    versions = policy.supported_app_versions(read_table(spark, base_dir, "app_releases"))
    sj.checkout_decisions(spark, stream_source(spark, base_dir, "shop_orders"), paths, catalogue(spark, base_dir),
                          thresholds, versions)
    schema = "order_id string, risk_score double, risk_band string, action string, reason string"
    return _read_or_empty(spark, paths.table, schema, lambda: sj.read_decisions(spark, paths))


def stream_outcome_join(spark: SparkSession, base_dir: str) -> DataFrame:
    paths = stream_paths(spark, "outcome_join", base_dir)
    sj.outcome_join(spark, stream_source(spark, base_dir, "shop_orders"),
                    stream_source(spark, base_dir, "checkout_events"), paths)
    schema = ("order_id string, event_id bigint, order_date timestamp_ntz, event_time timestamp_ntz, "
              "payment_method string, outcome string, rto_reason_code string, days_to_outcome int")
    return _read_or_empty(spark, f"{paths.table}/pairs", schema, lambda: sj.read_outcome_join(spark, paths))


def stream_guardrail_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    paths = stream_paths(spark, "guardrail_monitor", base_dir)
    sj.guardrail_monitor(spark, stream_source(spark, base_dir, "checkout_events"), paths, ended=True)
    schema = ("day date, experiment_variant string, ended_sessions bigint, abandoned_sessions bigint, "
              "abandonment_rate_pct double, emergency_flag boolean")
    return _read_or_empty(spark, f"{paths.table}/days", schema, lambda: sj.read_guardrail_days(spark, paths).drop("is_final"))


def stream_shopper_risk_profile(spark: SparkSession, base_dir: str, review_refusals: int = 3) -> DataFrame:
    paths = stream_paths(spark, "shopper_risk_profile", base_dir)
    shoppers.keep_shopper_profiles(spark, stream_source(spark, base_dir, "shop_orders"), stream_source(spark, base_dir, "checkout_events"), paths,
                                   review_refusals)
    schema = ("user_id string, orders long, cod_orders long, rtos long, cod_rtos long, cod_refusals long, total_value_inr long, rto_rate double, "
              "lifetime_value_inr long, last_order_date timestamp_ntz, manual_review boolean")
    return _read_or_empty(spark, f"{paths.table}/shoppers", schema, lambda: shoppers.read_shopper_profiles(spark, paths))


def refresh_cohort_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort_totals(spark, base_dir)


# ---- approximate aggregates and the scheduled refresh --------------------------------------

def daily_active_buyers_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.daily_active_buyers_approx(clean(spark, base_dir))


def order_value_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.order_value_quantiles_approx(clean(spark, base_dir))


def end_to_end_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh.end_to_end_refresh(spark, base_dir, f"{work_dir(spark)}/refresh/{_folder_key(base_dir)}")
