"""Reports that watch the programme once it runs: rising cohorts, label delay, couriers, margins and the live model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codshield.functions.columns import is_rto, ratio
from codshield.functions.ordered import keyed_percentiles
from codshield.functions.scorecard import scorecard_logit, scorecard_probability
from codshield.operators.experiment import experiment_sessions
from codshield.operators.telemetry import first_received, latest_outcomes

Z_95 = 1.959964
COHORT = ["payment_method", "city_tier", "item_category", "time_of_day"]
GROSS_MARGIN, FORWARD_COST = 0.18, 0.06
RETURN_FIXED_LOSS, RETURN_VALUE_LOSS = 100.0, 0.04
_DAY_MICROS = 86_400_000_000


def cohort_rate_trend_flags(orders: DataFrame, trailing_weeks: int = 8, min_orders: int = 30) -> DataFrame:
    """Weekly return rate of each cohort against its own trailing weeks, with a two-proportion z test.

    Orders are first summed per cohort and week, so the window holds one row a week.
    """
    week = F.trunc(F.to_date("order_date"), "week").alias("week")
    weekly = orders.filter(F.col("rto_status").isNotNull()).groupBy(*COHORT, week).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(is_rto()).cast("long").alias("rtos"))
    before = Window.partitionBy(*COHORT).orderBy(F.unix_date("week")).rangeBetween(-7 * trailing_weeks, -1)
    n, k, m, j = (F.col(c) for c in ("orders", "rtos", "trailing_orders", "trailing_rtos"))
    pooled = ratio(k + j, n + m)
    spread = F.sqrt(pooled * (1 - pooled) * (1 / n + F.try_divide(F.lit(1.0), m)))
    return weekly.select(
        "*", ratio("rtos", "orders").alias("rto_rate"),
        F.coalesce(F.sum("orders").over(before), F.lit(0)).alias("trailing_orders"),
        F.coalesce(F.sum("rtos").over(before), F.lit(0)).alias("trailing_rtos"),
    ).withColumn("trailing_rate", ratio(j, m)).withColumn(
        "z", F.when((m > 0) & (k + j > 0) & (k + j < n + m), F.try_divide(F.col("rto_rate") - F.col("trailing_rate"), spread)),
    ).withColumn("rising", F.coalesce((F.col("z") > Z_95) & (n >= min_orders) & (m >= min_orders), F.lit(False)))


def order_outcome_lag(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Days from checkout to delivery outcome, and until that outcome was known, by outcome, reason and city tier."""
    completed = first_received(events.filter("event_type = 'checkout_completed' AND props.order_id IS NOT NULL").select(
        "event_id", "event_time", "received_at", F.col("props.order_id").alias("order_id")))
    done = completed.groupBy("order_id").agg(F.max(F.struct("event_time", "event_id"))["event_time"].alias("completed_at"))
    days = lambda end: (F.unix_micros(F.col(end).cast("timestamp")) - F.unix_micros(F.col("completed_at").cast("timestamp"))) / _DAY_MICROS
    keys = ["outcome", "rto_reason_code", "city_tier"]
    lags = latest_outcomes(events).join(done, "order_id").join(orders.select("order_id", "city_tier"), "order_id", "left").select(
        *keys, F.to_json(F.struct(*keys)).alias("_group"), days("event_time").alias("lag"), days("received_at").alias("known_lag"))
    lags = lags.checkpoint()
    sums = lags.groupBy("_group", *keys).agg(
        F.count(F.lit(1)).alias("orders"), F.max("lag").alias("max_days"), F.max("known_lag").alias("max_known_days"))
    lag = keyed_percentiles(lags, "_group", "lag", {"p50_days": 0.5, "p95_days": 0.95, "p99_days": 0.99}, width=1 / 24)
    known = keyed_percentiles(lags, "_group", "known_lag", {"p99_known_days": 0.99}, width=1 / 24)
    return sums.join(lag, "_group", "left").join(known, "_group", "left").select(
        *keys, "orders", "p50_days", "p95_days", "p99_days", "max_days", "p99_known_days", "max_known_days")


def contribution_margin(labelled: DataFrame, sessions: DataFrame) -> DataFrame:
    """Monthly contribution margin per payment method after logistics, returns, fees and refunds.

    ``labelled``: orders with their final label.  Fees are summed per order first, so
    an order with several sessions counts once.
    """
    fee = F.coalesce("fee_charged_inr", F.lit(0)) - F.coalesce("refund_amount_inr", F.lit(0))
    fees = sessions.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.sum(fee).alias("_fees"))
    value = F.col("order_value_inr")
    sums = labelled.filter(F.col("rto_status").isNotNull()).join(fees, "order_id", "left").groupBy(
        F.trunc(F.to_date("order_date"), "month").alias("month"), "payment_method").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(is_rto()).cast("long").alias("rtos"), F.sum(value).alias("order_value_inr"),
        F.coalesce(F.sum(F.when(F.col("rto_status"), value)), F.lit(0)).alias("_returned"),
        F.coalesce(F.sum("_fees"), F.lit(0)).cast("long").alias("net_fees_inr"))
    return sums.select(
        "month", "payment_method", "orders", "rtos", "order_value_inr",
        (GROSS_MARGIN * value).alias("gross_margin_inr"), (FORWARD_COST * value).alias("forward_logistics_inr"),
        (RETURN_FIXED_LOSS * F.col("rtos") + RETURN_VALUE_LOSS * F.col("_returned")).alias("rto_loss_inr"), "net_fees_inr",
    ).withColumn("contribution_inr", F.expr("gross_margin_inr - forward_logistics_inr - rto_loss_inr + net_fees_inr")) \
        .withColumn("contribution_pct", 100 * ratio("contribution_inr", "order_value_inr"))


def area_courier_quality(labelled: DataFrame, min_expected: float = 5.0) -> DataFrame:
    """Returns of each delivery area against those its orders' risk explains, with the courier's own share.

    The risk leaves out delivery attempts, which are the courier's doing.
    """
    risk = scorecard_probability(scorecard_logit(include_attempts=False), include_attempts=False)
    scored = labelled.withColumn("_p", risk).filter(F.col("rto_status").isNotNull() & F.col("_p").isNotNull())
    at_fault = F.col("rto_status") & (F.col("rto_reason_code") == "courier_fault")
    areas = scored.groupBy(F.floor(F.col("pincode") / 1000).cast("int").alias("area")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(is_rto()).cast("long").alias("rtos"), F.sum("_p").alias("_risk"),
        F.count_if(at_fault).alias("courier_fault_rtos")).checkpoint()
    # One row holds the totals of the few hundred areas.
    total = areas.agg(F.sum("rtos").alias("r"), F.sum("_risk").alias("p")).first()
    scale = total["r"] / total["p"] if total["p"] else 0.0
    expected = F.col("expected_rtos")
    return areas.withColumn("expected_rtos", F.col("_risk") * scale).select(
        "area", "orders", "rtos", "expected_rtos", ratio("rtos", "expected_rtos").alias("rto_index"),
        F.try_divide(F.col("rtos") - expected, F.sqrt(expected)).alias("z"), "courier_fault_rtos",
    ).withColumn("flagged", F.coalesce((F.col("z") > Z_95) & (expected >= min_expected), F.lit(False)))


def live_model_performance(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """How well logged scores predicted deliveries, per model version and month, where no friction changed the outcome.

    Sessions are first counted per distinct score (one decimal, so about a thousand),
    which keeps the ranking behind ROC-AUC small.
    """
    scoring = first_received(events.filter("event_type = 'rto_risk_scored'").select(
        "event_id", "event_time", "received_at", "order_session_id", F.col("props.model_version").alias("model_version")))
    versions = scoring.groupBy("order_session_id").agg(
        F.max(F.struct("event_time", "event_id", "model_version"))["model_version"].alias("model_version"))
    untouched = F.coalesce("intervention_type", F.lit("No_Friction")) == "No_Friction"
    keys = ["model_version", "month"]
    scores = sessions.filter(F.col("risk_score").isNotNull() & F.col("outcome").isin("Delivered", "RTO") & untouched).join(
        versions, "order_session_id", "left").groupBy(
        "model_version", F.trunc(F.to_date("started_at"), "month").alias("month"), (F.col("risk_score") / 100).alias("p")).agg(
        F.count_if(F.col("outcome") == "RTO").alias("_rto"), F.count_if(F.col("outcome") == "Delivered").alias("_ok"))
    below = Window.partitionBy(*keys).orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    p, rto, ok = F.col("p"), F.col("_rto"), F.col("_ok")
    won = rto * (F.coalesce(F.sum("_ok").over(below), F.lit(0)) + ok / 2)
    return scores.withColumn("_won", won).groupBy(*keys).agg(
        F.sum(rto + ok).alias("orders"), F.sum(rto).alias("rtos"), F.sum(p * (rto + ok)).alias("_p"),
        F.sum(rto * (p - 1) * (p - 1) + ok * p * p).alias("_squares"), F.sum("_won").alias("_won")).select(
        *keys, "orders", "rtos", ratio("rtos", "orders").alias("observed_rto_rate"), ratio("_p", "orders").alias("mean_predicted"),
        ratio("_squares", "orders").alias("brier"),
        ratio(F.col("_won"), F.col("rtos") * (F.col("orders") - F.col("rtos"))).alias("roc_auc"))


FUNNEL = {"rto_risk_scored": "scored", "intervention_assigned": "assigned", "friction_ui_shown": "shown", "friction_ui_interacted": "interacted",
          "payment_method_selected": "payment_selected", "checkout_completed": "completed"}


def checkout_funnel(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Sessions of each experiment arm that reach each stage, and where and after how long the others gave up."""
    ev = first_received(events.select("event_id", "event_type", "event_time", "received_at", "order_session_id",
                                      F.col("props.time_on_step_ms").alias("waited")))
    left = F.when(F.col("event_type") == "checkout_abandoned", F.struct("event_time", "event_id", "waited"))
    steps = ev.groupBy("order_session_id").agg(
        *[F.max(F.col("event_type") == kind).alias(stage) for kind, stage in FUNNEL.items()], F.max(left)["waited"].alias("waited"))
    known = sessions.select("order_session_id", F.col("experiment_variant").alias("arm"), "status", "abandonment_step")
    reached = known.join(steps, "order_session_id").withColumn("_group", F.to_json(F.struct("arm", "abandonment_step"))).checkpoint()
    arms = reached.groupBy("arm").agg(F.count(F.lit(1)).alias("started"), *[F.count_if(F.col(s)).alias(s) for s in FUNNEL.values()])
    none = F.lit(None)
    rows = F.array(*[F.struct(F.lit(s).alias("stage"), none.cast("string").alias("abandonment_step"), F.col(s).alias("sessions"))
                     for s in ["started", *FUNNEL.values()]])
    stages = arms.select("arm", "started", F.inline(rows)).withColumn("median_time_on_step_ms", none.cast("double"))
    gone = reached.filter("status = 'abandoned'")
    medians = keyed_percentiles(gone, "_group", "waited", {"median_time_on_step_ms": 0.5}, width=1000)
    given_up = gone.groupBy("_group", "arm", "abandonment_step").agg(F.count(F.lit(1)).alias("sessions")).join(medians, "_group", "left")
    started = arms.select(F.col("arm").alias("_arm"), "started")
    given_up = given_up.withColumn("stage", F.lit("abandoned")).join(started, F.col("arm").eqNullSafe(F.col("_arm")))
    return stages.unionByName(given_up.select(*stages.columns)).select(
        "arm", "stage", "abandonment_step", "sessions", ratio("sessions", "started").alias("share"), "median_time_on_step_ms")


def intervention_effects(sessions: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Conversion drop and return reduction of each action as measured, beside the catalogue's assumed values.

    Variant sessions with an action are compared with Control sessions weighted to
    the same mix of risk bands.  A value is null where a band has no Control sessions.
    """
    exp = experiment_sessions(sessions).filter(F.col("risk_band").isNotNull())
    counts = {"ended": F.col("status").isin("completed", "abandoned"), "completed": F.col("status") == "completed",
              "outcomes": F.col("outcome").isin("RTO", "Delivered"), "returned": F.col("outcome") == "RTO"}
    tally = lambda mark: [F.count_if(c).alias(f"{mark}_{name}") for name, c in counts.items()]
    treated = exp.filter("arm = 'Variant'").groupBy(F.coalesce("intervention_type", F.lit("No_Friction")).alias("action"), "risk_band").agg(*tally("t"))
    control = exp.filter("arm = 'Control'").groupBy("risk_band").agg(*tally("c"))
    bands = treated.join(control, "risk_band", "left")
    sums = []
    for total, hit in (("ended", "completed"), ("outcomes", "returned")):
        n, base = F.col(f"t_{total}"), F.coalesce(f"c_{total}", F.lit(0))
        rate = ratio(f"c_{hit}", f"c_{total}")
        sums += [F.sum(n).alias(total), F.sum(f"t_{hit}").alias(hit), F.max((n > 0) & (base == 0)).alias(f"{total}_unmatched"),
                 F.sum(n * rate).alias(f"{total}_expected"), F.sum(n * n * rate * (1 - rate) / F.nullif(base, F.lit(0))).alias(f"{total}_spread")]
    found = bands.groupBy("action").agg(*sums)

    def measured(total: str, hit: str) -> tuple:
        n, t = F.col(total), ratio(hit, total)
        expected = F.when(~F.col(f"{total}_unmatched"), ratio(f"{total}_expected", total))
        spread = F.sqrt(F.try_divide(t * (1 - t), n) + F.try_divide(F.col(f"{total}_spread"), n * n))
        return 1 - F.try_divide(t, expected), F.try_divide(Z_95 * spread, expected)

    conversion, returns = measured("ended", "completed"), measured("outcomes", "returned")
    return catalogue.join(found, "action", "left").select(
        "action", F.coalesce("ended", F.lit(0)).alias("ended_sessions"), F.col("conversion_drop").alias("assumed_conversion_drop"),
        conversion[0].alias("measured_conversion_drop"), conversion[1].alias("conversion_margin"),
        F.coalesce("outcomes", F.lit(0)).alias("outcomes"), F.col("rto_reduction").alias("assumed_rto_reduction"),
        returns[0].alias("measured_rto_reduction"), returns[1].alias("rto_margin"))
