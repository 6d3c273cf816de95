"""Checks on live checkout decisions, and the feedback that the next model learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codshield.functions.columns import is_rto
from codshield.functions.ordered import keyed_running_totals
from codshield.operators.telemetry import latest_outcomes, outcome_events, with_outcomes

NEW_SHOPPER_ORDERS = 1


def decision_facts(sessions: DataFrame, orders: DataFrame, high_ltv: Column, releases: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Checkout sessions (with ``app_version``) and what the product rules ask about their shopper, app and action."""
    kinds = orders.groupBy("order_session_id").agg(
        F.max(high_ltv).alias("high_ltv"), F.max(F.col("historical_orders") <= NEW_SHOPPER_ORDERS).alias("new_shopper"))
    apps = releases.select("app_version", F.col("supports_fee_ui").alias("fee_ui"))
    actions = catalogue.select(F.col("action").alias("intervention_type"), "harsh", F.col("fee_inr").alias("action_fee"))
    return sessions.join(kinds, "order_session_id", "left").join(apps, "app_version", "left").join(actions, "intervention_type", "left")


def decision_rules() -> dict[str, tuple[Column, Column]]:
    """Each product rule by name: the sessions that it covers, and what breaks it there."""
    action, paid = F.col("intervention_type"), F.coalesce("fee_charged_inr", F.lit(0))
    friction = action != "No_Friction"
    due = F.when(F.col("final_payment_method") == "CoD", F.coalesce("action_fee", F.lit(0))).otherwise(0)
    everywhere = F.lit(True)
    return {
        "no_score": (F.col("risk_score").isNull(), friction),
        "low_risk": (F.col("risk_band").isin("Low", "Medium"), friction),
        "not_variant": (F.coalesce("experiment_variant", F.lit("Control")) == "Control", friction),
        "unsupported_app": (~F.coalesce("fee_ui", F.lit(False)), friction),
        "high_ltv": (F.col("high_ltv"), F.col("harsh")),
        "new_shopper": (F.col("new_shopper"), action.isin("Fee_20_COD", "Fee_50_COD")),
        "restriction": (everywhere, action == "COD_Restriction"),
        "undecided": (everywhere, action.isNull()),
        "silent_fee": (paid > 0, ~F.col("ui_shown")),
        "wrong_fee": (F.col("status") == "completed", paid != due),
    }


def rule_violations(facts: DataFrame) -> DataFrame:
    """Rows ``order_session_id, rule``: every session with each rule that it breaks."""
    broken = [F.when(covered & breach, F.lit(rule)) for rule, (covered, breach) in decision_rules().items()]
    return facts.select("order_session_id", F.explode(F.array_compact(F.array(*broken))).alias("rule"))


def rule_summary(facts: DataFrame) -> DataFrame:
    """Per rule the sessions that it covers and those that break it; every rule has a row."""
    rules = decision_rules()
    counts = facts.agg(*[F.struct(F.lit(rule).alias("rule"), F.count_if(covered).alias("checked"),
                                  F.count_if(covered & breach).alias("violations")).alias(rule)
                         for rule, (covered, breach) in rules.items()])
    return counts.select(F.inline(F.array(*rules)))


FEEDBACK_FEATURES = ["order_value_inr", "cart_value", "discount_amount", "shipping_fee", "delivery_distance_km", "user_tenure_days", "order_hour",
                     "order_dow", "city_tier", "item_category", "payment_method", "time_of_day", "device_os", "seller_type", "warehouse_zone"]
KNOWN = ["known_delivered", "known_rtos", "known_cod_rtos"]


def known_history(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Per order, the shopper's earlier orders and their outcomes as far as known when it was placed.

    Each outcome event changes what is known of its order from the moment it is
    received.  These changes and the orders are laid on one time line per shopper,
    where running sums give every order's history, also when outcomes were corrected
    later.  The sums run in day blocks, so one very active shopper fills many tasks.
    """
    placed = orders.select("order_id", "user_id", "order_date", "payment_method")
    heard = outcome_events(events).join(placed, "order_id")
    # What an order's outcome was known to be before and after each event.
    latest = "max(struct(event_time, event_id, outcome)) OVER (PARTITION BY order_id ORDER BY received_at, event_time, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND "
    now, before = F.expr(f"{latest} CURRENT ROW).outcome"), F.expr(f"{latest} 1 PRECEDING).outcome")
    step = lambda value: F.coalesce((F.col("now") == value).cast("long"), F.lit(0)) - F.coalesce((F.col("before") == value).cast("long"), F.lit(0))
    # An outcome heard before its order was placed counts right after that order.
    early = F.col("received_at") < F.col("order_date")
    changes = heard.select("*", now.alias("now"), before.alias("before")).select(
        "user_id", F.greatest("received_at", "order_date").alias("at"), (~early).alias("after_all"), F.when(early, F.col("order_id")).alias("id"),
        F.lit(True).alias("is_change"), F.lit(0).cast("long").alias("placed"), step("Delivered").alias(KNOWN[0]), step("RTO").alias(KNOWN[1]),
        F.when(F.col("payment_method") == "CoD", step("RTO")).otherwise(0).alias(KNOWN[2]))
    none = F.lit(0).cast("long")
    line = placed.select("user_id", F.col("order_date").alias("at"), F.lit(False).alias("after_all"), F.col("order_id").alias("id"),
                         F.lit(False).alias("is_change"), F.lit(1).cast("long").alias("placed"), *[none.alias(c) for c in KNOWN]).unionByName(changes)
    totals = keyed_running_totals(line, "user_id", ["at", "after_all", "id", "is_change"], ["placed", *KNOWN], F.to_date("at"))
    return totals.filter(~F.col("is_change")).select(
        F.col("id").alias("order_id"), (F.col("placed_cum") - 1).alias("earlier_orders"), *[F.col(f"{c}_cum").alias(c) for c in KNOWN])


def model_feedback(orders: DataFrame, events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each resolved order as checkout saw it, with the logged decision and the delivery label.

    ``sessions`` carry ``model_version``.  Delivery attempts are left out: checkout
    cannot know them.
    """
    decided = sessions.select("order_session_id", "risk_score", "model_version", "intervention_type", "experiment_variant")
    labelled = with_outcomes(orders, latest_outcomes(events)).filter(F.col("rto_status").isNotNull())
    return labelled.join(known_history(orders, events), "order_id").join(decided, "order_session_id", "left").select(
        "order_id", "user_id", "order_date", *FEEDBACK_FEATURES, "earlier_orders", *KNOWN,
        "risk_score", "model_version", "intervention_type", "experiment_variant", is_rto().cast("int").alias("label"))
