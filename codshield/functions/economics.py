"""Expected profit of a checkout action, and the action catalogue as literals.

The catalogue is a small fixed table (one row per action).  It is read once on
the driver, checked against a size bound, and expanded into literal expressions:
every order then evaluates all actions in one projection, with no join and no
shuffle of the orders.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codshield.functions.columns import clip, col

# Unit economics of one order of value V: gross margin 18%, variable cost 6%,
# reverse-logistics loss 100 + 4% of V on a return, conversion floor 1%, RTO cap 98%.
MARGIN_RATE = 0.18
COST_RATE = 0.06
RTO_FIXED_LOSS = 100.0
RTO_VALUE_LOSS_RATE = 0.04
CONVERSION_FLOOR = 0.01
RTO_CAP = 0.98


@dataclass(frozen=True)
class Action:
    ordinal: int
    name: str
    fee: float
    conversion_drop: float
    rto_reduction: float
    harsh: bool


def load_catalogue(catalogue: DataFrame) -> list[Action]:
    """The fixed action catalogue, in its own order."""
    rows = catalogue.orderBy("action_ordinal").collect()
    return [
        Action(int(r.action_ordinal), r.action, float(r.fee_inr or 0), float(r.conversion_drop),
               float(r.rto_reduction), bool(r.harsh))
        for r in rows
    ]


def conversion(action: Action) -> Column:
    return clip(F.lit(1.0 - action.conversion_drop), CONVERSION_FLOOR, 1.0)


def adjusted_rto(prob: str | Column, action: Action) -> Column:
    return clip(col(prob) * F.lit(1.0 - action.rto_reduction), 0.0, RTO_CAP)


def expected_profit(value: str | Column, prob: str | Column, action: Action) -> Column:
    """c (0.12 V - q L + fee c) - (1 - c) 0.18 V, with c, q and L as above."""
    v = col(value).cast("double")
    c = conversion(action)
    q = adjusted_rto(prob, action)
    loss = F.lit(RTO_FIXED_LOSS) + F.lit(RTO_VALUE_LOSS_RATE) * v
    kept = F.lit(MARGIN_RATE - COST_RATE) * v - q * loss + F.lit(action.fee) * c
    return c * kept - (F.lit(1.0) - c) * F.lit(MARGIN_RATE) * v


def candidate_array(actions: list[Action], value: str | Column, prob: str | Column,
                    high_ltv: str | Column | None, exclude: tuple[str, ...] = ()) -> Column:
    """Allowed actions of each order as array<struct>; empty when V or p is null.

    A harsh action is not allowed for a high-LTV order; ``high_ltv`` null means
    no guardrail.  Actions named in ``exclude`` are never offered.
    """
    v, p = col(value), col(prob)
    items = []
    for a in actions:
        if a.name in exclude:
            continue
        allowed = F.lit(True)
        if a.harsh and high_ltv is not None:
            allowed = ~F.coalesce(col(high_ltv), F.lit(False))
        items.append(F.when(allowed, F.struct(
            F.lit(a.ordinal).alias("action_ordinal"),
            F.lit(a.name).alias("action"),
            F.lit(a.harsh).alias("harsh"),
            conversion(a).alias("conversion"),
            adjusted_rto(p, a).alias("adjusted_rto"),
            expected_profit(v, p, a).alias("expected_profit"),
        )))
    arr = F.filter(F.array(*items), lambda s: s.isNotNull() & ~F.isnan(s["expected_profit"]))
    return F.when(v.isNull() | p.isNull(), F.array().cast(arr_type())).otherwise(arr)


def arr_type() -> str:
    return ("array<struct<action_ordinal:int,action:string,harsh:boolean,conversion:double,"
            "adjusted_rto:double,expected_profit:double>>")


def best_candidate(candidates: str | Column) -> Column:
    """Most profitable candidate; the earliest catalogue action wins ties."""
    keyed = F.transform(col(candidates), lambda s: F.struct(
        s["expected_profit"].alias("p"), (-s["action_ordinal"]).alias("o"), s.alias("c")))
    return F.array_max(keyed)["c"]


def profit_of(actions: list[Action], name: str, value: str | Column, prob: str | Column) -> Column:
    """Expected profit of one named action, null when V or p is null."""
    for a in actions:
        if a.name == name:
            return F.when(col(value).isNull() | col(prob).isNull(), F.lit(None).cast("double")).otherwise(
                expected_profit(value, prob, a))
    raise KeyError(f"unknown action {name}")


def profit_by_action_name(actions: list[Action], action_col: str | Column, value: str | Column,
                          prob: str | Column) -> Column:
    """Expected profit of the action named in a column; an unknown name gives null."""
    out = F.when(F.lit(False), F.lit(None).cast("double"))
    for a in actions:
        out = out.when(col(action_col) == a.name, expected_profit(value, prob, a))
    return F.when(col(value).isNull() | col(prob).isNull(), F.lit(None).cast("double")).otherwise(out)
