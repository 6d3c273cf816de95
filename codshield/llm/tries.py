"""Tree of the turns that conversations share from their start, with what storing them once would save.

Conversations become strings of fixed-width turn marks and are sorted, so those with a
common start lie side by side.  Each run of neighbours is a shard: its turns are numbered
among those that follow the same ones, and a double-array trie over them finds the nodes and their totals.  Only nodes
on the way to the first and the last conversation of a shard can occur in others as well;
these few are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from codshield.functions.ordered import keyed_running_totals

#: A turn's mark: 32 hexadecimal digits of a digest and 8 of its length.
_MARK = 40
#: Turns of a conversation that go through one trie; longer ones go on in a further level.
LEVEL_TURNS = 256
#: Marks in a shard's trie.
_SHARD_MARKS = 200_000
#: Conversation ids whose text is joined at once for the digest of a node's ends.
_ID_RANGE = 65_536
#: A node as a shard gives it; only nodes on its borders have a digest and ancestors.
_NODE = pa.schema({"digest": pa.string(), "parent": pa.string(), "level_top": pa.bool_(), "depth": pa.int64(), "length": pa.int64(), "end": pa.string(),
                   "ancestors": pa.list_(pa.string()), "n_convs": pa.int64(), "conv_id": pa.int64(), "n_children": pa.int64(),
                   "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "parent_conv_id": pa.int64()})


class DoubleArray:
    """Trie over sequences of numbers: the child of state ``s`` for number ``x`` is ``base[s] + x`` if ``check`` there is ``s``."""

    def __init__(self, numbers: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_numbers: int):
        """Pack sorted sequences; sequence i is ``numbers[starts[i]:ends[i]]``."""
        self.base = np.zeros(n_numbers + 1, np.int64)
        self.check = np.full(n_numbers + 1, -1)
        self.check[0] = -2  # the root's own place
        self._end = free = 1
        waiting = [(0, 0, len(starts), 0)]
        while waiting:
            state, first, last, depth = waiting.pop()
            while first < last and ends[first] - starts[first] == depth:
                first += 1
            if first == last:
                continue
            column = numbers[starts[first:last] + depth]
            cuts = np.flatnonzero(np.diff(column, prepend=-1))
            children = column[cuts]
            while free < len(self.check) and self.check[free] != -1:
                free += 1
            base = self._place(children, free)
            self.base[state] = base
            self.check[base + children] = state
            self._end = max(self._end, int(base + children.max()) + 1)
            waiting += zip((base + children).tolist(), (first + cuts).tolist(), (first + np.append(cuts[1:], last - first)).tolist(),
                           [depth + 1] * len(cuts))

    def _place(self, children: np.ndarray, free: int) -> int:
        """A base that puts all children into free places, behind all taken ones if none of the next fits.

        So a state takes no more new places than its children's numbers span.
        """
        low, high = int(children.min()), int(children.max())
        tries = range(max(free - low, 1 - low), len(self.check) - high)[:64]
        base = next((b for b in tries if (self.check[b + children] == -1).all()), self._end - low)
        if base + high >= len(self.check):
            size = max(base + high + 1, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(size, np.int64))
            self.check = np.append(self.check, np.full(size, -1))
        return base

    def step(self, states: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Children of the states for the numbers, which have to be in the trie."""
        found = self.base[states] + numbers
        assert (self.check[found] == states).all()
        return found


def sibling_numbers(numbers: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number each item of sorted sequences among those that follow the same items: 0, 1 and so on.

    The children of a state then lie side by side, and a trie takes about one place for each node.
    """
    found = np.zeros_like(numbers)
    reached, rows = np.zeros(len(starts), np.int64), np.arange(len(starts))
    for depth in range(int((ends - starts).max())):
        rows = rows[starts[rows] + depth < ends[rows]]
        at = starts[rows] + depth
        new_parent = np.diff(reached[rows], prepend=-1) != 0
        nodes = np.cumsum(new_parent | (np.diff(numbers[at], prepend=-1) != 0))
        found[at] = nodes - np.maximum.accumulate(np.where(new_parent, nodes, 0))
        reached[rows] = nodes
    return found


def _shard_nodes(rows: pa.Table) -> pa.RecordBatch:
    """Nodes of one shard: complete ones, and those on its two borders with what lies below them inside the shard."""
    paths = [p.encode() for p in rows["path"].to_pylist()]
    marks = np.frombuffer(b"".join(paths), f"S{_MARK}")
    names, numbers = np.unique(marks, return_inverse=True)
    ends = np.cumsum([len(p) // _MARK for p in paths])
    starts = np.append(0, ends[:-1])
    places = sibling_numbers(numbers, starts, ends)
    trie = DoubleArray(places, starts, ends, int(places.max()) + 1)
    column = lambda name: rows[name].to_numpy()
    size = len(trie.check)
    members, smallest = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max)
    depths, last, below = np.zeros(size, np.int64), np.zeros(size, np.int64), np.full(size, -1)
    states, walking, levels = np.zeros(len(paths), np.int64), np.arange(len(paths)), []
    for depth in range(int((ends - starts).max())):
        walking = walking[starts[walking] + depth < ends[walking]]
        at = starts[walking] + depth
        states[walking] = found = trie.step(states[walking], places[at])
        np.add.at(members, found, column("members")[walking])
        np.minimum.at(smallest, found, column("first_conv")[walking])
        depths[found], last[found] = depth, numbers[at]
        levels.append(np.unique(found))
    below[states] = np.arange(len(paths))  # a conversation's last node so far, where the next level goes on
    lengths = np.array([int(n[32:], 16) for n in names.tolist()])[last]
    border = np.zeros(size, bool)
    digests: dict[int, str] = {}
    for edge in (0, len(paths) - 1):
        state, digest = np.zeros(1, np.int64), hashlib.md5()
        for at in range(starts[edge], ends[edge]):
            state = trie.step(state, places[at:at + 1])
            digest.update(marks[at])
            digests[int(state[0])] = digest.hexdigest()
    border[list(digests)] = True
    # What the next levels add below the nodes where conversations go on.
    add = lambda name: np.where(below >= 0, column(name)[below], 0)
    children, leaves, saved = add("more_children"), add("more_leaves"), add("more_saved")
    for found in reversed(levels):
        inner = found[~border[found]]
        leaves[inner] += children[inner] == 0
        saved[inner] += (members[inner] - 1) * lengths[inner]
        for total, value in ((children, 1), (leaves, leaves[inner]), (saved, saved[inner])):
            np.add.at(total, trie.check[inner], value)
    nodes = np.concatenate(levels)
    parents = trie.check[nodes]

    def above(node: int) -> list[str] | None:
        if not border[node]:
            return None
        found = []
        while node > 0:
            found.append(digests[node])
            node = int(trie.check[node])
        return found

    ids, top = nodes.tolist(), parents == 0
    end = rows["end"].to_pylist()
    return pa.RecordBatch.from_pydict({
        "digest": [digests.get(n) for n in ids], "parent": [digests.get(p) for p in parents.tolist()], "level_top": top, "depth": depths[nodes],
        "length": lengths[nodes], "end": [end[b] if b >= 0 else None for b in below[nodes].tolist()],
        "ancestors": [above(n) for n in ids], "n_convs": members[nodes], "conv_id": smallest[nodes],
        "n_children": children[nodes], "n_leaves": leaves[nodes], "saved_tokens": saved[nodes],
        "parent_conv_id": pa.array(smallest[np.maximum(parents, 0)], mask=top | border[parents])}, _NODE)


def _find_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the sorted conversations of a partition into shards."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch["path"].nbytes // _MARK
        if size >= _SHARD_MARKS:
            yield _shard_nodes(pa.Table.from_batches(held))
            held, size = [], 0
    if sum(map(len, held)):
        yield _shard_nodes(pa.Table.from_batches(held))


def _merge_borders(nodes: DataFrame) -> DataFrame:
    """Complete the nodes that several shards share: each becomes one row with all its members and what lies below it."""
    total = lambda name: F.sum(name).alias(name)
    border = nodes.filter("digest IS NOT NULL")
    merged = border.groupBy("digest").agg(
        *[F.first(c).alias(c) for c in ("parent", "level_top", "depth", "length", "ancestors")], F.max("end").alias("end"),
        total("n_convs"), F.min("conv_id").alias("conv_id"), total("n_children"), total("n_leaves"), total("saved_tokens"))
    children = merged.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("digest")).agg(F.count("*").alias("shared_children"))
    merged = merged.join(children, "digest", "left").withColumn("n_children", F.col("n_children") + F.coalesce("shared_children", F.lit(0))).checkpoint()
    # What a shared node and the inner nodes right below it add counts for all nodes above it as well.
    added = merged.select(F.explode("ancestors").alias("digest"), (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("leaves"),
                          (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("length")).alias("saved"))
    whole = merged.drop("n_leaves", "saved_tokens", "shared_children") \
        .join(added.groupBy("digest").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")), "digest")
    convs = merged.select(F.col("digest").alias("parent"), F.col("conv_id").alias("shared_parent"))
    inner = nodes.filter("digest IS NULL")
    return inner.unionByName(whole, allowMissingColumns=True).join(convs, "parent", "left") \
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "shared_parent")).drop("shared_parent", "ancestors", "parent", "digest")


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids, ascending, of the conversations with each end; ids stream through in order."""
    parts = ends.groupBy("end", F.floor(F.col("conv_id") / _ID_RANGE).alias("part")) \
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, hashlib.sha256()
        for batch in batches:
            done: list[tuple[str, str]] = []
            for end, ids in zip(batch["end"].to_pylist(), batch["ids"].to_pylist()):
                if end != current:
                    if current is not None:
                        done.append((current, state.hexdigest()))
                    current, state = end, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pa.RecordBatch.from_pydict({"end": [e for e, _ in done], "ends_sha256": [d for _, d in done]},
                                             pa.schema({"end": pa.string(), "ends_sha256": pa.string()}))
        if current is not None:
            yield pa.RecordBatch.from_pydict({"end": [current], "ends_sha256": [state.hexdigest()]})

    return parts.repartition("end").sortWithinPartitions("end", "part").select("end", "ids").mapInArrow(digest, "end string, ends_sha256 string")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, level_turns: int = LEVEL_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one (depth 0) on.

    ``turns`` has columns conv_id, turn, role and text.  A conversation's turns are
    ordered by number, null first, then role and a digest of the text; null roles and texts count as
    empty, turns without a conv_id are left out, repeated rows are repeated turns, other
    columns are not read.  ``conversations`` may list (as conv_id) ones without any turn.
    Without conversations there are no rows.

    Result: conv_id, the smallest of the conversations that start with the sequence
    (with depth the row's key); depth; parent_conv_id; n_convs; n_children; n_leaves;
    saved_tokens, the characters saved below and at the node if its texts are stored
    once; and ends_sha256, a digest of the ids that end there.

    Conversations longer than ``level_turns`` take one pass for each so many turns.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    mark = F.concat(F.md5(F.concat(F.length(role), F.lit(":"), role, text)), F.lpad(F.hex(F.length(text)), 8, "0"))
    marks = turns.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), mark.alias("mark"))
    block = F.coalesce(F.floor(F.col("turn") / level_turns), F.lit(-2**63))
    placed = keyed_running_totals(marks, "conv_id", [F.col("turn").asc_nulls_first(), "role", "mark"], [], block)
    parts = placed.groupBy("conv_id", F.floor((F.col("_pos") - 1) / level_turns).alias("level")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("_pos", "mark"))), lambda x: x["mark"]), "").alias("marks"))
    if conversations is not None:
        silent = conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct() \
            .join(parts.select("conv_id"), "conv_id", "left_anti")
        parts = parts.union(silent.select("conv_id", F.lit(0).cast("long"), F.lit("")))
    # What comes before a part is named by sums of digests, which grow from part to part without reading it again.
    seen = Window.partitionBy("conv_id").orderBy("level")
    sums = lambda window: F.concat_ws("/", *[F.coalesce(F.sum(F.xxhash64(F.lit(s), "level", "marks").cast("decimal(38,0)")).over(window), F.lit(0).cast("decimal(38,0)"))
                                             for s in (1, 2)])
    name = lambda window: F.md5(sums(window))
    parts = parts.select("conv_id", "level", "marks", name(seen.rowsBetween(Window.unboundedPreceding, -1)).alias("start"),
                         name(seen.rowsBetween(Window.unboundedPreceding, 0)).alias("end"),
                         F.lead("level").over(seen).isNull().alias("is_last")).checkpoint()
    top = parts.agg(F.max("level")).first()[0]
    results, above = [], None
    for level in range(-1 if top is None else top, -1, -1):
        rows = parts.filter(F.col("level") == level).groupBy(F.concat("start", F.lit("0" * 8), "marks").alias("path"), "end") \
            .agg(F.count("*").alias("members"), F.min("conv_id").alias("first_conv"))
        more = ["more_children", "more_leaves", "more_saved"]
        rows = rows.join(above, "end", "left").fillna(0, more) if above is not None else rows.select("*", *[F.lit(0).cast("long").alias(c) for c in more])
        nodes = _merge_borders(rows.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(_find_nodes, from_arrow_schema(_NODE)).checkpoint()).checkpoint()
        nodes = nodes.withColumn("after", F.lit(None).cast("string"))
        if level:
            # The top of a further level is where the level before ends; it is no node of its own.
            starts = parts.filter(F.col("level") == level).select("conv_id", "start")
            above = nodes.filter("level_top").join(starts, "conv_id") \
                .select(F.col("start").alias("end"), *[F.col(c).alias(m) for c, m in zip(("n_children", "n_leaves", "saved_tokens"), more)])
            nodes = nodes.filter("NOT level_top").join(starts, "conv_id").withColumn("after", F.when(F.col("depth") == 1, F.col("start"))).drop("start")
        results.append(nodes.withColumn("depth", F.col("depth") + level * level_turns))
    if not results:
        return turns.sparkSession.createDataFrame([], "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
                                                  "saved_tokens long, ends_sha256 string")
    found = reduce(DataFrame.unionByName, results)
    if top:
        before = found.filter("end IS NOT NULL").select(F.col("end").alias("after"), F.col("conv_id").alias("before"))
        found = found.join(before, "after", "left").withColumn("parent_conv_id", F.when(F.col("after").isNull(), F.col("parent_conv_id")).otherwise(F.col("before")))
    digests = _end_digests(parts.filter("is_last").select("conv_id", "end"))
    nothing = hashlib.sha256().hexdigest()
    return found.join(digests, "end", "left").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                                                     F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"))
