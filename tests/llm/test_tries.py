import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from codshield.llm import tries

TURNS = "conv_id long, turn long, role string, text string"


def plain_nodes(turns, silent=()):
    """The same tree by a dictionary of all prefixes."""
    convs = defaultdict(list, {c: [] for c in silent})
    for conv, turn, role, text in turns:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv, rows in convs.items():
        path = tuple(r[2:] for r in sorted(rows))
        ends[path].append(conv)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    out = {}
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in sorted(members, key=len, reverse=True):
        leaves[path] += children[path] == 0
        saved[path] += (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        if path:
            for total, value in ((children, 1), (leaves, leaves[path]), (saved, saved[path])):
                total[path[:-1]] += value
        digest = hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()
        out[min(members[path]), len(path)] = (min(members[path[:-1]]) if path else None, len(members[path]), children[path], leaves[path], saved[path], digest)
    return out


def found_nodes(result):
    rows = result.collect()
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in rows}
    assert len(found) == len(rows)
    return found


def random_turns(seed, conversations, longest):
    """Made-up conversations over few turns, so that many share their start."""
    r = random.Random(seed)
    return [(c, n, r.choice(["user", "assistant"]), r.choice("ab") * r.randrange(1, 3)) for c in range(conversations) for n in range(r.randrange(longest))]


def test_double_array_finds_every_sequence():
    r = random.Random(1)
    sequences = sorted({tuple(r.randrange(50) for _ in range(r.randrange(1, 6))) for _ in range(500)})
    ends = np.cumsum([len(s) for s in sequences])
    starts = np.append(0, ends[:-1])
    trie = tries.DoubleArray(np.array([x for s in sequences for x in s]), starts, ends, 50)
    reached = {}
    for s in sequences:
        state = np.zeros(1, np.int64)
        for at, x in enumerate(s):
            state = trie.step(state, np.array([x]))
            assert reached.setdefault(int(state[0]), s[:at + 1]) == s[:at + 1]
    assert len(reached) == len({s[:n + 1] for s in sequences for n in range(len(s))})


def test_arrays_grow_with_the_nodes_however_many_children_they_have():
    r = random.Random(3)
    sequences = sorted({(first, x) for first in range(150) for x in r.sample(range(3000), 20)})
    ends = np.arange(2, 2 * len(sequences) + 1, 2)
    numbers = np.array(sequences).ravel()
    places = tries.sibling_numbers(numbers, ends - 2, ends)
    assert places.reshape(-1, 2).tolist() == [[i // 20, i % 20] for i in range(len(sequences))]
    nodes = 150 + len(sequences)
    assert len(tries.DoubleArray(places, ends - 2, ends, 150).check) <= 3 * nodes
    # Numbers far apart take more room, but no more than they span for each state.
    assert len(tries.DoubleArray(numbers, ends - 2, ends, 3000).check) <= 2 * 3000 * 151


@pytest.mark.parametrize("shard_marks, level_turns", [(200_000, 256), (20, 256), (20, 2), (1, 3)])
def test_tree_equals_a_plain_one(spark, monkeypatch, shard_marks, level_turns):
    turns = random_turns(2, 150, 8)
    turns += [(copy, n, "user", "a" * (n % 3)) for copy in (900, 901, 902) for n in range(9)]  # the same conversation three times
    turns += [(None, 1, "user", "lost"), (910, None, None, None), (910, 1, None, ""), (911, None, "", ""), (911, None, "", "")]
    table = spark.createDataFrame(turns, TURNS).selectExpr("*", "'x' AS level", "1 AS members").repartition(3)
    monkeypatch.setattr(tries, "_SHARD_MARKS", shard_marks)
    find = tries._find_nodes

    def in_small_shards(batches):  # workers don't see the patched module
        tries._SHARD_MARKS = shard_marks
        return find(b.slice(i, 3) for b in batches for i in range(0, len(b), 3))

    monkeypatch.setattr(tries, "_find_nodes", in_small_shards)
    silent = spark.createDataFrame([(920,), (3,), (None,)], "conv_id long")
    ordered = found_nodes(tries.prefix_nodes(table, silent, level_turns))
    want = plain_nodes(turns, [920])
    assert ordered.keys() == want.keys()
    assert {k: (ordered[k], want[k]) for k in want if ordered[k] != want[k]} == {}


def test_tables_without_turns(spark):
    nothing = spark.createDataFrame([], TURNS)
    assert tries.prefix_nodes(nothing).count() == 0
    (key, node), = found_nodes(tries.prefix_nodes(nothing, spark.createDataFrame([(7,), (5,)], "conv_id long"))).items()
    assert key == (5, 0) and node == (None, 2, 0, 1, 0, hashlib.sha256(b"5,7").hexdigest())
