"""Experiment effects by checkout action and by home tier, worked by hand on made-up sessions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from codshield.functions.economics import Action
from codshield.operators import experiment

SESSIONS = ("order_session_id string, user_hash string, started_at timestamp_ntz, risk_score double, risk_band string, experiment_variant string, "
            "intervention_type string, status string, order_id string, order_value_inr long, fee_charged_inr long, outcome string, "
            "refund_amount_inr long, app_version string")
ACTIONS = [Action(0, "No_Friction", 0.0, 0.0, 0.0, False), Action(1, "Fee_50_COD", 50.0, 0.05, 0.5, True), Action(4, "COD_Restriction", 0.0, 0.0, 1.0, True)]


def _session(n, user, arm, status="completed", given=None, order=None, outcome="Delivered", version="7.0", risk=80.0, day=1):
    value = 1000 if status == "completed" else None
    return (f"s{n}", user, dt.datetime(2024, 7, day), risk, "High", arm, given, status, order, value, 0, outcome if status == "completed" else None, 0, version)


@pytest.fixture()
def sessions(spark):
    return spark.createDataFrame([
        _session(1, "a", "Control", order="O1"),                  # a fee would pay off most
        _session(2, "b", "Control", order="O2"),                  # but not for a valuable customer
        _session(3, "c", "Control", order="O3", version="6.0"),   # nor where the app can't show it
        _session(4, "d", "Control", status="abandoned"),
        _session(5, "e", "Variant", given="Fee_50_COD", order="O5"),
        _session(6, "f", "Variant", given="retired action", order="O6", outcome="RTO", day=20),
        _session(7, "g", "Variant", given="Fee_50_COD", status="abandoned"),
    ], SESSIONS)


def test_effects_by_action(spark, sessions):
    orders = spark.createDataFrame([("O1", 10), ("O2", 900), ("O3", 10)], "order_id string, ltv long")
    found = {r.action: r for r in experiment.effects_by_action(sessions, orders, ACTIONS, F.col("ltv") > 500, ["7.0"]).collect()}
    assert {a: (r.control_orders, r.variant_orders) for a, r in found.items()} == {"No_Friction": (2, 1), "Fee_50_COD": (1, 1), "COD_Restriction": (0, 0)}
    # A delivered order earns 120 of its 1000 rupees; a returned one loses 140 of that.
    assert found["No_Friction"].control_mean == pytest.approx(240 / 4) and found["Fee_50_COD"].control_mean == pytest.approx(120 / 4)
    assert found["No_Friction"].variant_mean == pytest.approx((120 - 140) / 3) and found["Fee_50_COD"].variant_mean == pytest.approx(120 / 3)
    whole = experiment.experiment_readout(sessions).filter("readout_window = 'full'").first()
    assert sum(r.effect for r in found.values()) == pytest.approx(whole.effect)
    empty = experiment.effects_by_action(sessions.limit(0), orders, ACTIONS, F.col("ltv") > 500, ["7.0"]).collect()
    assert len(empty) == 3 and all(r.control_orders == 0 and r.effect is None for r in empty)


def test_effects_by_home_tier(spark, sessions):
    at = lambda day: dt.datetime(2024, 7, day)
    shoppers = spark.createDataFrame([
        ("Ua", "a", " tier 1", at(1)), ("Ub", "b", "Tier 2", at(5)), ("Ub", "b", "Tier 3", at(9)),  # b's first version came later than the session
        ("Uc", "c", "Tier 2", at(1)), ("Ud", "c", "Tier 1", at(1)),                                  # two accounts: the larger id counts
        ("Ue", "e", "Tier 1", at(1)), ("Uf", "f", "Tier 1", at(1)), ("Uf", "f", "Tier 2", at(15)), ("Ug", "g", None, at(1)),
    ], "user_id string, user_hash string, home_city_tier string, updated_at timestamp_ntz")
    found = {r.city_tier: r for r in experiment.effects_by_city_tier(sessions, shoppers).collect()}
    assert {t: (r.control_sessions, r.variant_sessions) for t, r in found.items()} == {"Tier 1": (2, 1), "Tier 2": (1, 1), None: (1, 1)}
    assert found["Tier 1"].effect == pytest.approx(0) and found["Tier 2"].effect == pytest.approx(-20 - 120)
    assert (found["Tier 2"].control_rto_rate, found["Tier 2"].variant_rto_rate) == (0, 1)
    assert (found[None].control_conversion, found[None].variant_conversion, found[None].variant_rto_rate) == (0, 0, None)
