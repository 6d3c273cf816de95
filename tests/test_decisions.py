"""Audit of live decisions, model feedback and shopper profiles, on rows made up for the tests and against plain loops."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from fractions import Fraction

from pyspark.sql import functions as F

from codshield.operators import cleaning, decisions, telemetry
from codshield.plans import jobs
from codshield.streaming import shoppers
from codshield.streaming.jobs import StreamPaths
from tests.test_streaming import _stage, _two_rounds

SESSION = ("order_session_id string, risk_score double, risk_band string, experiment_variant string, app_version string, intervention_type string, "
           "ui_shown boolean, status string, fee_charged_inr long, final_payment_method string")


def test_each_rule_counts_what_breaks_it(spark):
    rows = [("fine", 80.0, "High", "Variant", "2.0", "Fee_20_COD", True, "completed", 20, "CoD"),
            ("odd", None, None, None, None, "Fee_50_COD", False, "completed", 20, "Prepaid"),
            ("low", 10.0, "Low", "Control", "1.0", "COD_Restriction", True, "abandoned", None, None),
            ("none", 90.0, "High", "Variant", "2.0", None, False, "completed", 0, "CoD"),
            ("free", 10.0, "Medium", "Variant", "2.0", "No_Friction", False, "open", None, None)]
    orders = spark.createDataFrame([("fine", 900, 5), ("odd", 100, 1), ("low", 900, 9), ("low", 100, 0)],
                                   "order_session_id string, customer_lifetime_value long, historical_orders int")
    releases = spark.createDataFrame([("1.0", False), ("2.0", True)], "app_version string, supports_fee_ui boolean")
    actions = spark.createDataFrame([("No_Friction", False, 0), ("Fee_20_COD", False, 20), ("Fee_50_COD", True, 50), ("COD_Restriction", True, 0)],
                                    "action string, harsh boolean, fee_inr long")
    facts = decisions.decision_facts(spark.createDataFrame(rows, SESSION), orders, F.col("customer_lifetime_value") >= 500, releases, actions)
    found = {r.rule: (r.checked, r.violations) for r in decisions.rule_summary(facts).collect()}
    assert found == {"no_score": (1, 1), "low_risk": (2, 1), "not_variant": (2, 2), "unsupported_app": (2, 2), "high_ltv": (2, 1),
                     "new_shopper": (2, 1), "restriction": (5, 1), "undecided": (5, 1), "silent_fee": (2, 1), "wrong_fee": (3, 1)}
    broken = decisions.rule_violations(facts).groupBy("rule").count().collect()
    assert {r.rule: r["count"] for r in broken} == {rule: n for rule, (_, n) in found.items() if n}
    assert decisions.rule_summary(facts.limit(0)).count() == 10


def test_history_knows_only_what_was_received(spark, sf001):
    """Against a loop over all pairs of orders, with some outcomes corrected, and some received before their order."""
    orders = cleaning.clean_orders(spark.read.parquet(f"{sf001}/shop_orders.parquet")).withColumn("user_id", F.col("order_value_inr") % 7)
    events = spark.read.parquet(f"{sf001}/checkout_events.parquet")
    outcomes = events.filter("event_type = 'order_delivery_outcome'")
    other = F.when(F.col("props.outcome") == "RTO", "Delivered").otherwise("RTO")
    corrected = outcomes.filter("event_id % 3 = 0").withColumn("event_id", F.col("event_id") + 10_000_000).withColumn("props", F.col("props").withField("outcome", other)) \
        .withColumn("event_time", F.expr("event_time + make_dt_interval(CAST(event_id % 5 AS INT) - 2)")) \
        .withColumn("received_at", F.expr("received_at + make_dt_interval(CAST(event_id % 90 AS INT) - 45)"))
    events = events.unionByName(corrected)
    found = {r.order_id: tuple(r)[1:] for r in decisions.known_history(orders, events).collect()}
    heard = defaultdict(list)
    for e in telemetry.outcome_events(events).collect():
        heard[e.order_id].append(e)
    rows = orders.select("order_id", "user_id", "order_date", "payment_method").collect()
    assert len(found) == len(rows) and any(e.received_at < o.order_date for o in rows for e in heard[o.order_id])
    for o in rows:
        earlier = [p for p in rows if p.user_id == o.user_id and (p.order_date, p.order_id) < (o.order_date, o.order_id)]
        known = []
        for p in earlier:
            seen = [(e.event_time, e.event_id, e.outcome) for e in heard[p.order_id] if e.received_at < o.order_date]
            if seen:
                known.append((max(seen)[2], p.payment_method))
        want = (len(earlier), sum(k == "Delivered" for k, _ in known), sum(k == "RTO" for k, _ in known), known.count(("RTO", "CoD")))
        assert found[o.order_id] == want


def test_feedback_has_each_resolved_order_once(spark, sf001):
    feedback = jobs.build_model_feedback(spark, sf001)
    labelled = jobs.upsert_order_outcomes(spark, sf001).filter("rto_status IS NOT NULL")
    assert feedback.count() == labelled.count() == feedback.select("order_id").distinct().count()
    assert feedback.filter("label = 1").count() == labelled.filter("rto_status").count()


def test_shopper_profiles_follow_corrections_and_restarts(spark, sf001, scratch):
    orders_from, add_orders = _stage(spark, sf001, "shop_orders", "ingested_at", scratch)
    events_from, add_events = _stage(spark, sf001, "checkout_events", "received_at", scratch)
    paths = StreamPaths(f"{scratch}/checkpoint", f"{scratch}/tables")

    def add(part):
        add_events(part)
        add_orders(part)

    run = lambda: shoppers.keep_shopper_profiles(spark, orders_from, events_from, paths, review_refusals=1, max_files=2)
    _two_rounds(run, add)
    raw = spark.read.parquet(orders_from.split("/b=")[0]).drop("b")
    # A correction hands one order to another shopper, another one makes an order invalid.
    moved, ended = [r.order_id for r in cleaning.clean_orders(raw).orderBy("order_id").limit(2).collect()]
    later = raw.filter(F.col("order_id").isin(moved, ended)).withColumn("ingested_at", F.lit(dt.datetime(2030, 1, 1)).cast("timestamp_ntz")).dropDuplicates(["order_id"]) \
        .withColumn("user_id", F.when(F.col("order_id") == moved, "somebody else").otherwise(F.col("user_id"))) \
        .withColumn("city_tier", F.when(F.col("order_id") == ended, "nowhere").otherwise(F.col("city_tier")))
    later.coalesce(1).write.parquet(f"{orders_from.split('/b=')[0]}/b=9")
    run()
    orders = cleaning.clean_orders(spark.read.parquet(orders_from.split("/b=")[0]).drop("b"))
    final = telemetry.with_outcomes(orders, telemetry.latest_outcomes(spark.read.parquet(f"{sf001}/checkout_events.parquet"))).collect()
    want = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for o in final:
        cod, rto = o.payment_method == "CoD", bool(o.rto_status)
        add_up = (1, cod, rto, cod and rto, cod and rto and o.rto_reason_code == "customer_refused", o.order_value_inr)
        want[o.user_id] = [a + b for a, b in zip(want[o.user_id], add_up, strict=True)]
    found = {r.user_id: r for r in shoppers.read_shopper_profiles(spark, paths).collect()}
    assert found.keys() == want.keys() and found["somebody else"].orders == 1
    for user, sums in want.items():
        row = found[user]
        assert list(row)[1:7] == sums
        rate = Fraction(round(Fraction(1000 * sums[2], sums[0])), 1000)
        assert row.rto_rate == float(rate) and row.lifetime_value_inr == 10 * round(sums[5] * (1 - Fraction(2, 5) * rate) / 10)
        assert row.manual_review == (sums[4] >= 1) and row.last_order_date == max(o.order_date for o in final if o.user_id == user)
