"""Chat formatting with minimum-cost repair of the order of roles.

A small automaton says which turn may follow which.  Dynamic programming over it
finds the cheapest way to make a conversation legal: merge a turn into the one
before, give it another role, or put an empty turn before it.  The repaired
conversation is then rendered with role markers.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: States are the role of the last turn; a conversation starts in the first.
STATES = ("start", "system", "user", "assistant")
FOLLOWERS = {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
#: Empty turns that finish a conversation whose last turn has this role: training needs an answer at the end.
ENDINGS = {"start": ("user", "assistant"), "system": ("user", "assistant"), "user": ("assistant",), "assistant": ()}
MERGE, INSERT, RELABEL = 2, 3, 4
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
_MARKER = re.compile(r"<(\\*)\|im_")
BLOCK_TURNS = 512
_NEVER = 10**15


class Step(NamedTuple):
    """What happens to one turn: an empty turn of role ``insert`` before it, then its own ``role``, or a merge."""

    insert: str | None
    role: str
    merge: bool
    relabel: bool


@lru_cache(maxsize=1_000)
def _choices(state: str, role: str | None) -> tuple[tuple[int, Step, str], ...]:
    """Legal steps for a turn after ``state``: cost, step and next state."""
    found = []
    for new in FOLLOWERS[state]:
        found.append((RELABEL * (new != role), Step(None, new, False, new != role), new))
        for later in FOLLOWERS[new]:
            found.append((INSERT + RELABEL * (later != role), Step(new, later, False, later != role), later))
    if state != "start":
        found.append((MERGE + RELABEL * (state != role), Step(None, state, True, state != role), state))
    return tuple(found)


@lru_cache(maxsize=5_000)
def repair(roles: tuple[str | None, ...], entry: str) -> dict[str, tuple[int, tuple[Step, ...]]]:
    """Cheapest steps for a run of turns from state ``entry`` to each state it can end in; ties go to the first found."""
    reached: dict[str, tuple[int, tuple | None]] = {entry: (0, None)}
    for role in roles:
        ahead: dict[str, tuple[int, tuple | None]] = {}
        for state, (cost, path) in reached.items():
            for extra, step, new in _choices(state, role):
                if new not in ahead or cost + extra < ahead[new][0]:
                    ahead[new] = (cost + extra, (path, step))
        reached = ahead
    out = {}
    for state, (cost, path) in reached.items():
        steps = []
        while path is not None:
            path, step = path
            steps.append(step)
        out[state] = (cost, tuple(reversed(steps)))
    return out


def choose_states(blocks: list[list[int]]) -> list[tuple[str, str]]:
    """States in which each block of a conversation begins and ends, from the blocks' cost tables (16 numbers each)."""
    size = len(STATES)
    cost, back = [0] + [_NEVER] * (size - 1), []
    for table in blocks:
        best = [min((cost[i] + table[i * size + j], i) for i in range(size)) for j in range(size)]
        cost = [c for c, _ in best]
        back.append([i for _, i in best])
    at = min(range(size), key=lambda j: cost[j] + INSERT * len(ENDINGS[STATES[j]]))
    path = []
    for previous in reversed(back):
        path.append((STATES[previous[at]], STATES[at]))
        at = previous[at]
    return path[::-1]


def escape(text: str) -> str:
    """The text with a backslash in every role marker, so that no turn can pass for another one.

    Marks with backslashes get one more, so the text can be recovered.
    """
    return _MARKER.sub(r"<\\\1|im_", text)


def render(texts: list[str | None], steps: tuple[Step, ...], entry: str, ending: tuple[str, ...] | None) -> str:
    """Turns with role markers; the last turn stays open unless ``ending`` says that the conversation ends here."""
    out, is_open = [], entry != "start"

    def begin(role: str) -> None:
        nonlocal is_open
        out.append(f"{CLOSE if is_open else ''}{OPEN}{role}\n")
        is_open = True

    for text, step in zip(texts, steps, strict=True):
        if step.merge:
            out.append("\n")
        else:
            for role in filter(None, (step.insert, step.role)):
                begin(role)
        out.append(escape(text or ""))
    for role in ending or ():
        begin(role)
    return "".join(out) + (CLOSE if ending is not None else "")


def format_chats(df: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """Repair and render conversations given as one row per turn.

    Returns one row per conversation: ``conv_id, n_turns, n_merged, n_relabelled,
    n_inserted, cost, rendered``.  Long conversations are repaired in blocks of
    ``BLOCK_TURNS`` turns, whose cost tables connect them, so the repair is the
    cheapest for the whole conversation.  The rendered text of one has to fit in a row.

    Turns go by number (null last), ties by role and text; repeated rows are
    repeated turns.  Role markers inside a text are escaped.  A null or unknown role
    must be relabelled and a null text is empty.  Nothing connects turns without a
    conversation id, so each of them is a conversation of its own.  Other columns are
    not read.
    """
    turn = F.col(turn_col)
    turns = df.select(F.col(conv_col).alias("conv_id"), F.struct(turn.isNull().alias("last"), turn.alias("turn"), F.col(role_col).alias("role"),
                                                                F.xxhash64(F.col(text_col)).alias("hash")).alias("t"), F.col(text_col).alias("text"))

    @F.arrow_udf("array<long>")
    def cost_table(roles: pa.Array) -> pa.Array:
        def table(run):
            found = [repair(tuple(run), entry) for entry in STATES]
            return [f[s][0] if s in f else _NEVER for f in found for s in STATES]
        return pa.array([table(r) for r in roles.to_pylist()], pa.list_(pa.int64()))

    @F.arrow_udf("array<struct<entry: string, leaves: string, ends: boolean>>")
    def route(tables: pa.Array) -> pa.Array:
        out = []
        for blocks in tables.to_pylist():
            states = choose_states(blocks)
            out.append([{"entry": a, "leaves": z, "ends": i == len(states)} for i, (a, z) in enumerate(states, 1)])
        return pa.array(out, pa.list_(pa.struct([("entry", pa.string()), ("leaves", pa.string()), ("ends", pa.bool_())])))

    counts = ("n_turns", "n_merged", "n_relabelled", "n_inserted", "cost")

    @F.arrow_udf(f"struct<{', '.join(f'{c}: long' for c in counts)}, rendered: string>")
    def rendered(turns: pa.Array, routes: pa.Array) -> pa.Array:
        rows = []
        for block, way in zip(turns.to_pylist(), routes.to_pylist(), strict=True):
            cost, steps = repair(tuple(t["role"] for t in block), way["entry"])[way["leaves"]]
            ending = ENDINGS[way["leaves"]] if way["ends"] else None
            inserted = sum(s.insert is not None for s in steps) + len(ending or ())
            rows.append({"n_turns": len(block), "n_merged": sum(s.merge for s in steps), "n_relabelled": sum(s.relabel for s in steps),
                         "n_inserted": inserted, "cost": cost + INSERT * len(ending or ()),
                         "rendered": render([t["text"] for t in block], steps, way["entry"], ending)})
        return pa.array(rows, pa.struct([*((c, pa.int64()) for c in counts), ("rendered", pa.string())]))

    # All steps below are partitioned by conversation, so texts are shuffled once, and a second time only their roles.
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("t")) - 1
    blocks = turns.filter("conv_id is not null").withColumn("place", place).groupBy("conv_id", F.floor(F.col("place") / BLOCK_TURNS).cast("int").alias("part"))
    tables = blocks.agg(F.array_sort(F.collect_list(F.struct("place", "t.role"))).alias("turns")).select("conv_id", "part", cost_table("turns.role").alias("costs"))
    routes = tables.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", "costs"))).alias("tables")).select("conv_id", route("tables.costs").alias("routes"))
    parts = blocks.agg(F.array_sort(F.collect_list(F.struct("place", "t.role", "text"))).alias("turns")).join(routes, "conv_id") \
        .select("conv_id", "part", rendered("turns", F.get("routes", "part")).alias("r"))
    in_order = F.array_sort(F.collect_list(F.struct("part", "r.rendered")))
    whole = parts.groupBy("conv_id").agg(*[F.sum(f"r.{c}").alias(c) for c in counts], F.array_join(in_order["rendered"], "").alias("rendered"))

    single = turns.filter("conv_id is null").select("conv_id", rendered(
        F.array(F.struct("t.role", "text")), route(F.array(cost_table(F.array("t.role"))))[0]).alias("r"))
    return whole.union(single.select("conv_id", "r.*"))
