"""Checkout telemetry: de-duplicated events, checkout sessions, and what they tell.

Events are re-delivered and arrive out of order.  Every fold here is an
aggregate keyed by event or session whose pick is a ``max``/``min`` of a struct
ordered by (event_time, event_id), so the result never depends on arrival order
and Spark combines rows map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codshield.functions.columns import ratio
from codshield.functions.economics import Action, RTO_FIXED_LOSS, RTO_VALUE_LOSS_RATE, profit_by_action_name
from codshield.functions.ordered import keyed_percentiles
from codshield.sources.schemas import EVENT_PROPS

TOP_LEVEL = ["event_id", "event_type", "event_time", "received_at", "order_session_id", "user_hash", "risk_score",
             "risk_band", "experiment_variant", "app_version"]
MARGIN_AFTER_COST = 0.12


def first_received(events: DataFrame) -> DataFrame:
    """One row per event_id: the copy received first (copies differ only in received_at).

    One ``min_by`` per column, so unused columns are pruned from the scan.
    """
    cols = events.columns
    aggs = [F.min("received_at").alias("received_at") if c == "received_at" else F.min_by(c, "received_at").alias(c)
            for c in cols if c != "event_id"]
    return events.groupBy("event_id").agg(*aggs).select(*cols)


def flatten_props(events: DataFrame) -> DataFrame:
    """Top-level columns plus one ``props_FIELD`` column per property."""
    return events.select(*TOP_LEVEL, *[F.col(f"props.{f.name}").alias(f"props_{f.name}") for f in EVENT_PROPS.fields])


def dedupe_checkout_events(events: DataFrame) -> DataFrame:
    return flatten_props(first_received(events))


def _prop(name: str) -> Column:
    return F.col(f"props.{name}").alias(name)


def _latest(event_type: str, payload: list[Column]) -> Column:
    """Latest event of a type by (event_time, event_id), with its payload fields."""
    return F.max(F.when(F.col("event_type") == event_type,
                        F.struct(F.col("event_time").alias("_t"), F.col("event_id").alias("_id"), *payload)))


def _earliest_non_null(c: str) -> Column:
    return F.min(F.when(F.col(c).isNotNull(), F.struct(F.col("event_time").alias("_t"),
                                                       F.col("event_id").alias("_id"), F.col(c).alias("v"))))["v"]


SESSION_COLUMNS = ["order_session_id", "user_hash", "started_at", "risk_score", "risk_band", "experiment_variant",
                   "intervention_type", "ui_shown", "payment_method", "status", "abandonment_step", "order_id",
                   "order_value_inr", "fee_charged_inr", "final_payment_method", "outcome", "rto_reason_code",
                   "refund_amount_inr"]


def checkout_sessions(events: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per checkout session: score, action, payment, end state, outcome and refunds.

    ``extra`` may add ``app_version`` (the earliest known) and ``model_version`` (of
    the latest score).

    Copies of an event can differ in content, so each event counts once as its
    first received copy (one aggregate by event_id, combined map-side); the
    session fold is then a second aggregate of max/min structs.
    """
    needed = ["event_id", "event_type", "event_time", "received_at", "order_session_id", "user_hash", "risk_score",
              "risk_band", "experiment_variant", "app_version"]
    # Only these properties are read: others hold long free texts.
    used = ["intervention_type", "payment_method", "abandonment_step", "order_id", "order_value_inr", "fee_charged_inr",
            "final_payment_method", "outcome", "rto_reason_code", "refund_amount_inr",
            *(["model_version"] if "model_version" in extra else [])]
    added = {"app_version": _earliest_non_null("app_version")}
    if "model_version" in extra:
        added["model_version"] = _latest("rto_risk_scored", [_prop("model_version")])["model_version"]
    ev = first_received(events.select(*needed, F.struct(*[_prop(f) for f in used]).alias("props")))
    p = _prop
    agg = ev.groupBy("order_session_id").agg(
        F.min("event_time").alias("started_at"),
        _earliest_non_null("risk_score").alias("risk_score"),
        _earliest_non_null("risk_band").alias("risk_band"),
        _earliest_non_null("experiment_variant").alias("experiment_variant"),
        _earliest_non_null("user_hash").alias("user_hash"),
        _latest("intervention_assigned", [p("intervention_type")]).alias("_ia"),
        F.max(F.col("event_type") == "friction_ui_shown").alias("ui_shown"),
        _latest("payment_method_selected", [p("payment_method")]).alias("_pm"),
        F.max(F.col("event_type") == "checkout_completed").alias("_completed"),
        _latest("checkout_abandoned", [p("abandonment_step")]).alias("_ab"),
        _latest("checkout_completed", [p("order_id"), p("order_value_inr"), p("fee_charged_inr"),
                                       p("final_payment_method")]).alias("_cc"),
        _latest("order_delivery_outcome", [p("outcome"), p("rto_reason_code")]).alias("_oc"),
        F.sum(F.when(F.col("event_type") == "fee_refund_issued", F.col("props.refund_amount_inr"))).alias("_refund"),
        *[added[c].alias(c) for c in extra],
    )
    status = F.when(F.col("_completed"), "completed").when(F.col("_ab").isNotNull(), "abandoned").otherwise("open")
    return agg.select(
        "order_session_id", "user_hash", "started_at", "risk_score", "risk_band", "experiment_variant",
        F.col("_ia.intervention_type").alias("intervention_type"),
        F.coalesce("ui_shown", F.lit(False)).alias("ui_shown"),
        F.col("_pm.payment_method").alias("payment_method"),
        status.alias("status"),
        F.col("_ab.abandonment_step").alias("abandonment_step"),
        F.col("_cc.order_id").alias("order_id"), F.col("_cc.order_value_inr").alias("order_value_inr"),
        F.col("_cc.fee_charged_inr").alias("fee_charged_inr"),
        F.col("_cc.final_payment_method").alias("final_payment_method"),
        F.col("_oc.outcome").alias("outcome"), F.col("_oc.rto_reason_code").alias("rto_reason_code"),
        F.coalesce(F.col("_refund"), F.lit(0)).cast("long").alias("refund_amount_inr"), *extra,
    )


def outcome_events(events: DataFrame) -> DataFrame:
    """Delivery outcome events of known orders, each as its first received copy."""
    ev = events.filter((F.col("event_type") == "order_delivery_outcome") & F.col("props.order_id").isNotNull())
    return first_received(ev.select("event_id", "event_time", "received_at", F.col("props.order_id").alias("order_id"),
                                    F.col("props.outcome").alias("outcome"),
                                    F.col("props.rto_reason_code").alias("rto_reason_code")))


def latest_outcomes(events: DataFrame) -> DataFrame:
    """Per order_id, its latest delivery outcome event (by event_time, then event_id)."""
    fields = ["event_time", "event_id", "outcome", "rto_reason_code", "received_at"]
    latest = outcome_events(events).groupBy("order_id").agg(F.max(F.struct(*fields)).alias("_o"))
    return latest.select("order_id", *[F.col(f"_o.{f}").alias(f) for f in fields])


def with_outcomes(orders: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Orders whose ``rto_status`` is the final label, from the latest outcome event when there is one.

    Appends that event's ``outcome_time`` and ``rto_reason_code``.
    """
    o = outcomes.select("order_id", "outcome", "rto_reason_code", F.col("event_time").alias("outcome_time"))
    label = F.when(F.col("outcome") == "RTO", True).when(F.col("outcome") == "Delivered", False)
    final = F.when(F.col("outcome_time").isNotNull(), label).otherwise(F.col("rto_status"))
    return orders.join(o, "order_id", "left").withColumn("rto_status", final).drop("outcome")


def merge_outcomes(orders: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each clean order with its final RTO label and where that comes from."""
    source = F.when(F.col("outcome_time").isNotNull(), "event").otherwise("feed").alias("outcome_source")
    return with_outcomes(orders, outcomes).select("order_id", "user_id", "rto_status", source, "outcome_time")


def realized_value() -> Column:
    """Profit realised by a completed checkout from its delivery outcome; null amounts count 0."""
    v = F.coalesce(F.col("order_value_inr"), F.lit(0)).cast("double")
    loss = F.when(F.col("outcome") == "RTO", F.lit(RTO_FIXED_LOSS) + F.lit(RTO_VALUE_LOSS_RATE) * v).otherwise(0.0)
    value = (F.lit(MARGIN_AFTER_COST) * v - loss + F.coalesce(F.col("fee_charged_inr"), F.lit(0))
             - F.coalesce(F.col("refund_amount_inr"), F.lit(0)))
    return F.when(F.col("outcome") == "Cancelled", F.lit(0.0)).otherwise(value.cast("double"))


def realized_profit(sessions: DataFrame, actions: list[Action]) -> DataFrame:
    """Realised profit of each completed checkout with an outcome, beside its expected profit."""
    done = sessions.filter((F.col("status") == "completed") & F.col("outcome").isNotNull())
    realized = realized_value()
    action = F.coalesce(F.col("intervention_type"), F.lit("No_Friction"))
    staged = done.withColumn("action", action).withColumn("_p", F.col("risk_score") / F.lit(100.0))
    expected = profit_by_action_name(actions, "action", "order_value_inr", "_p")
    return staged.select("order_session_id", "action", "outcome", realized.alias("realized_profit"),
                         expected.alias("expected_profit"))


def fee_refunds(sessions: DataFrame) -> DataFrame:
    """Charged CoD fees against the refund rule (courier-fault returns, delivered 20-rupee fees)."""
    charged = sessions.filter((F.col("status") == "completed") & (F.col("fee_charged_inr") > 0)
                              & F.col("outcome").isNotNull())
    due_rule = (((F.col("outcome") == "RTO") & (F.coalesce(F.col("rto_reason_code"), F.lit("")) == "courier_fault"))
                | ((F.coalesce(F.col("intervention_type"), F.lit("")) == "Fee_20_COD")
                   & (F.col("outcome") == "Delivered")))
    due = F.when(due_rule, F.col("fee_charged_inr")).otherwise(F.lit(0)).cast("long")
    return charged.select(
        "order_session_id", "intervention_type", "outcome", "fee_charged_inr", due.alias("refund_due_inr"),
        F.col("refund_amount_inr").alias("refund_paid_inr"),
    ).withColumn("mismatch", F.col("refund_due_inr") != F.col("refund_paid_inr"))


def order_event_reconciliation(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Orders without a completed checkout event, and completed events without a clean order."""
    completed = first_received(events.filter("event_type = 'checkout_completed'").select("event_id", "received_at", "order_session_id", F.struct("props.order_id").alias("props"))).select(
        "order_session_id", F.col("props.order_id").alias("order_id"))
    no_event = orders.select("order_id", "order_session_id").join(
        completed.select("order_session_id"), "order_session_id", "left_anti")
    clean_ids = orders.select("order_id")
    no_order = completed.join(clean_ids, "order_id", "left_anti")
    rows = no_event.select(F.lit("order_without_event").alias("issue"), "order_session_id", "order_id").unionByName(
        no_order.select(F.lit("event_without_order").alias("issue"), "order_session_id", "order_id"))
    return rows.dropDuplicates(["issue", "order_session_id"])


def rto_reason_mix(events: DataFrame) -> DataFrame:
    """Monthly mix of RTO reason codes over each order's latest outcome."""
    rto = latest_outcomes(events).filter(F.col("outcome") == "RTO").withColumn(
        "month", F.trunc(F.to_date("event_time"), "month"))
    counts = rto.groupBy("month", "rto_reason_code").agg(F.count(F.lit(1)).alias("rtos"))
    totals = rto.groupBy("month").agg(F.count(F.lit(1)).alias("_all"))
    return counts.join(totals, "month").select("month", "rto_reason_code", "rtos", ratio("rtos", "_all").alias("share"))


def scoring_latency_slo(events: DataFrame, budget_ms: int = 150) -> DataFrame:
    """Daily latency percentiles per model version and the share over the budget.

    Exact percentiles per (model, day): each group keeps its distinct latencies,
    a few thousand whole milliseconds at most.
    """
    ev = first_received(events.filter("event_type = 'rto_risk_scored'").select(
        "event_id", "received_at", "event_time", F.struct("props.model_version", "props.latency_ms").alias("props"))).select(
        F.col("props.model_version").alias("model_version"), F.to_date("event_time").alias("day"),
        F.col("props.latency_ms").alias("latency_ms")).filter(F.col("latency_ms").isNotNull())
    lat = F.col("latency_ms").cast("double")
    return ev.groupBy("model_version", "day").agg(
        F.count(F.lit(1)).alias("scored"),
        F.percentile(lat, 0.5).alias("p50_ms"), F.percentile(lat, 0.95).alias("p95_ms"),
        F.percentile(lat, 0.99).alias("p99_ms"),
        F.avg(F.when(F.col("latency_ms") > budget_ms, 1.0).otherwise(0.0)).alias("over_budget_share"),
    )


def event_lateness_profile(events: DataFrame) -> DataFrame:
    """How late each event type lands: percentiles of received_at - event_time in seconds."""
    ev = first_received(events.select("event_id", "event_type", "event_time", "received_at"))
    lag = (F.unix_micros(F.col("received_at").cast("timestamp"))
           - F.unix_micros(F.col("event_time").cast("timestamp"))) / F.lit(1e6)
    staged = ev.select("event_type", F.to_json(F.struct("event_type")).alias("_group"), lag.alias("lag")).checkpoint()
    sums = staged.groupBy("_group", "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.max("lag").alias("max_lag_s"),
        F.avg(F.when(F.col("lag") > 3600, 1.0).otherwise(0.0)).alias("late_1h_share"))
    percentiles = keyed_percentiles(staged, "_group", "lag", {"p50_lag_s": 0.5, "p95_lag_s": 0.95}, width=60.0)
    return sums.join(percentiles, "_group", "left").select(
        "event_type", "events", "p50_lag_s", "p95_lag_s", "max_lag_s", "late_1h_share")


# Reference SQL (DuckDB) for events with re-deliveries removed and properties flattened.
DEDUPE_CHECKOUT_EVENTS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS _rn FROM checkout_events)
SELECT event_id, event_type, event_time, received_at, order_session_id, user_hash, risk_score, risk_band,
       experiment_variant, app_version, """ + ", ".join(
    f"props.{f.name} AS props_{f.name}" for f in EVENT_PROPS.fields) + """
FROM r WHERE _rn = 1
"""


def _latest_sql(event_type: str, fields: list[str]) -> str:
    inner = ", ".join(f"'{f}': props.{f}" for f in fields)
    return f"max({{'t': event_time, 'id': event_id, {inner}}}) FILTER (WHERE event_type = '{event_type}')"


def _earliest_sql(c: str) -> str:
    return f"min({{'t': event_time, 'id': event_id, 'v': {c}}}) FILTER (WHERE {c} IS NOT NULL)"


# Reference SQL (DuckDB) for one row per checkout session.
BUILD_CHECKOUT_SESSIONS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS _rn FROM checkout_events),
e AS (SELECT * FROM r WHERE _rn = 1), s AS (
    SELECT order_session_id, min(event_time) AS started_at,
        {_earliest_sql('risk_score')} AS rs, {_earliest_sql('risk_band')} AS rb,
        {_earliest_sql('experiment_variant')} AS ev, {_earliest_sql('user_hash')} AS uh,
        {_latest_sql('intervention_assigned', ['intervention_type'])} AS ia,
        bool_or(event_type = 'friction_ui_shown') AS ui_shown,
        {_latest_sql('payment_method_selected', ['payment_method'])} AS pm,
        bool_or(event_type = 'checkout_completed') AS completed,
        {_latest_sql('checkout_abandoned', ['abandonment_step'])} AS ab,
        {_latest_sql('checkout_completed', ['order_id', 'order_value_inr', 'fee_charged_inr', 'final_payment_method'])}
            AS cc,
        {_latest_sql('order_delivery_outcome', ['outcome', 'rto_reason_code'])} AS oc,
        sum(props.refund_amount_inr) FILTER (WHERE event_type = 'fee_refund_issued') AS refund
    FROM e GROUP BY order_session_id)
SELECT order_session_id, uh.v AS user_hash, started_at, rs.v AS risk_score, rb.v AS risk_band,
    ev.v AS experiment_variant, ia.intervention_type AS intervention_type, ui_shown, pm.payment_method AS payment_method,
    CASE WHEN completed THEN 'completed' WHEN ab IS NOT NULL THEN 'abandoned' ELSE 'open' END AS status,
    ab.abandonment_step AS abandonment_step, cc.order_id AS order_id, cc.order_value_inr AS order_value_inr,
    cc.fee_charged_inr AS fee_charged_inr, cc.final_payment_method AS final_payment_method, oc.outcome AS outcome,
    oc.rto_reason_code AS rto_reason_code, CAST(coalesce(refund, 0) AS BIGINT) AS refund_amount_inr
FROM s
"""
