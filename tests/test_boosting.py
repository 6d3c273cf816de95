"""Boosted trees against plain ones that search every split over all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from codshield.operators import boosting

NAMES = ["many", "few", "flag"]


def plain_margin(x, y, trees, depth, step):
    """Margins of boosted trees on all rows; each split is searched over all values."""
    sign, margin = 2.0 * y - 1, np.zeros(len(y))

    def grow(rows, residual, out, left):
        out[rows] = residual[rows].mean()
        if not left:
            return
        best, below = 1e-9, None
        for column in x.T:
            for cut in np.unique(column[rows])[:-1]:
                side = rows[column[rows] <= cut], rows[column[rows] > cut]
                gain = sum(residual[s].sum() ** 2 / len(s) for s in side) - residual[rows].sum() ** 2 / len(rows)
                if gain > best:
                    best, below = gain, side
        for side in below or ():
            grow(side, residual, out, left - 1)

    for number in range(trees):
        out = np.zeros(len(y))
        grow(np.arange(len(y)), 4 * sign / (1 + np.exp(2 * sign * margin)) if number else sign, out, depth)
        margin += out * (step if number else 1)
    return margin


@pytest.fixture(scope="module")
def rows():
    r = np.random.default_rng(5)
    x = np.stack([r.integers(0, 30, 900) / 7, r.integers(-2, 3, 900), r.integers(0, 2, 900)], 1).astype(float)
    return x, (r.random(900) < 1 / (1 + np.exp(2 - x[:, 0] * x[:, 2] + x[:, 1]))).astype(int)


def test_margins_equal_plain_trees(spark, rows):
    x, y = rows
    data = spark.createDataFrame([(i, *map(float, v), int(label)) for i, (v, label) in enumerate(zip(x, y))], "id long, many double, few double, flag double, label int")
    fits = [boosting.fit(data.repartition(n), NAMES, "label", 7, 3, 0.3, 1.0, 1) for n in (1, 5)]
    assert fits[0] == fits[1]  # sums are exact, whatever rows a task has
    found = data.select("id", fits[0].margin([F.col(c) for c in NAMES]).alias("margin")).orderBy("id").collect()
    assert [r.margin for r in found] == pytest.approx(list(plain_margin(x, y, 7, 3, 0.3)), abs=1e-3)
    assert sum(fits[0].importances) == pytest.approx(1)


def test_each_tree_draws_its_share_of_rows(rows):
    x, y = rows
    bins = boosting.Bins([sorted(set(c))[:-1] for c in x.T.tolist()])
    block = ((0, 0), bins.pack(x.T), y.astype(np.int8), np.zeros(len(y)))
    drawn = [next(boosting._totals(bins, [], [], (1, tree), 0.8, [block]))[0, 0, 0].sum() for tree in range(20)]
    assert len(set(drawn)) > 5 and np.mean(drawn) == pytest.approx(720, abs=15)


def test_right_nodes_follow_from_their_parents():
    bins = boosting.Bins([[0.0, 1.0], [0.0]])
    columns = [np.arange(12) % 3.0, np.arange(12) // 6.0]
    labels = (np.arange(12) % 4 == 0).astype(np.int8)
    block = (0, 0), bins.pack(columns), labels, np.zeros(12)
    count = lambda splits: next(boosting._totals(bins, [], splits, (1, 0), 1.0, [block]))
    left = count([(0, 0)])
    assert left.shape[1] == 1
    rows, sums = boosting._with_right_nodes(left, count([]))
    for node, inside in enumerate((columns[0] <= 0, columns[0] > 0)):
        for value in (0, 1):
            there = inside & (columns[1] == value)
            assert (rows[node, 1, value], sums[node, 1, value]) == (there.sum(), (2.0 * labels[there] - 1).sum())
