"""Boosted trees for a yes/no label, grown level by level from histograms.

Each feature is cut into a few bins, and the bins of several features are packed into
one 16-bit code.  Tasks total the residuals of their rows by node, feature and bin, in
one pass for each level of a tree; only these totals, whose size does not depend on the
rows, reach the driver, which picks the splits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 32
#: Bits of a code that features share; their joint histogram still fits the processor's cache.
_CODE_BITS = 10
#: Rows in a block.  Residuals are at most 4, so a block's sum of them stays below half of ``_COUNT``.
_BLOCK_ROWS = 65_536
#: Added to each residual, so that one sum gives rows and residuals.
_COUNT = 2.0**20
#: Residuals are multiples of this: sums are exact, and equal in whatever order tasks end.
_UNIT = 2.0**-16
#: Trees after which the margins kept with the rows are brought up to date.
_HELD_TREES = 5


@dataclass
class Tree:
    """A full tree: ``splits`` (feature, last bin on the left) from the top, level by level, and the leaves' values."""

    splits: list[tuple[int, int]]
    leaves: list[float]


class Bins:
    """Cuts features at their thresholds and packs the bins of several features into one code."""

    def __init__(self, thresholds: Sequence[Sequence[float]]):
        self.thresholds = thresholds
        #: Of each feature: its code, its lowest bit there and its number of bits.
        self.places: list[tuple[int, int, int]] = []
        self.widths = [0]
        for cuts in thresholds:
            bits = len(cuts).bit_length()
            if self.widths[-1] + bits > _CODE_BITS:
                self.widths.append(0)
            self.places.append((len(self.widths) - 1, self.widths[-1], bits))
            self.widths[-1] += bits

    def pack(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        codes = np.zeros((len(self.widths), len(columns[0])), np.uint16)
        for values, cuts, (code, shift, _) in zip(columns, self.thresholds, self.places):
            codes[code] |= np.searchsorted(cuts, values).astype(np.uint16) << shift
        return codes

    def nodes(self, codes: np.ndarray, splits: Sequence[tuple[int, int]]) -> np.ndarray:
        """Where each row arrives below the splits, counted from the left."""
        found = np.zeros(codes.shape[1], np.uint8)
        for level in range((len(splits) + 1).bit_length() - 1):
            right = np.zeros(len(found), bool)
            for node in range(2**level):
                feature, last = splits[2**level - 1 + node]
                code, shift, bits = self.places[feature]
                right |= ((codes[code] >> shift) & (2**bits - 1) > last) & (found == node)
            found = 2 * found + right
        return found

    def margin(self, codes: np.ndarray, trees: Iterable[Tree]) -> np.ndarray:
        total = np.zeros(codes.shape[1])
        for tree in trees:
            total += np.array(tree.leaves)[self.nodes(codes, tree.splits)]
        return total


@dataclass
class BoostedTrees:
    thresholds: list[list[float]]
    trees: list[Tree]
    #: Share of each feature in what all splits take off the squared error.
    importances: list[float]

    def margin(self, features: Sequence[Column]) -> Column:
        """Half the log-odds of the label."""
        @F.pandas_udf("double")
        def score(*columns: pd.Series) -> pd.Series:
            bins = Bins(self.thresholds)
            return pd.Series(bins.margin(bins.pack([c.to_numpy() for c in columns]), self.trees))

        return score(*features)


def _thresholds(data: DataFrame, features: Sequence[str]) -> list[list[float]]:
    """Up to 31 values of each feature to cut at: all but the largest, or quantiles if there are more."""
    shares = F.array(*[F.lit(i / (8 * BINS)) for i in range(8 * BINS + 1)])
    found = data.agg(*[F.percentile_approx(f"`{c}`", shares, 2000) for c in features]).first()
    values = [sorted(set(v or [])) for v in found]
    return [v[:-1] if len(v) <= BINS else sorted(set(q[8:-1:8]) - {v[-1]}) for v, q in zip(values, found)]


def _blocks(bins: Bins, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows into blocks; the last column is the label."""
    def block(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        codes, labels = np.concatenate([c for c, _ in held], axis=1), np.concatenate([y for _, y in held])
        return pa.RecordBatch.from_pydict({"codes": [codes.tobytes()], "labels": [labels.tobytes()]})

    held, size = [], 0
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            *columns, labels = [c.to_numpy(zero_copy_only=False) for c in batch.slice(start, _BLOCK_ROWS).columns]
            if size + len(labels) > _BLOCK_ROWS:
                yield block(held)
                held, size = [], 0
            held.append((bins.pack(columns), labels.astype(np.int8)))
            size += len(labels)
    if size:
        yield block(held)


def _start(bins: Bins, part: int, rows: Iterable) -> Iterator[tuple]:
    for number, row in enumerate(rows):
        labels = np.frombuffer(row.labels, np.int8)
        yield (part, number), np.frombuffer(row.codes, np.uint16).reshape(len(bins.widths), -1), labels, np.zeros(len(labels))


def _with_trees(bins: Bins, trees: list[Tree], block: tuple) -> tuple:
    key, codes, labels, margin = block
    return key, codes, labels, margin + bins.margin(codes, trees)


def _totals(bins: Bins, trees: list[Tree], splits: list[tuple[int, int]], draw: tuple[int, int], share: float, blocks: Iterable) -> Iterator[np.ndarray]:
    """Rows and residuals by node, feature and bin, over the rows drawn for the tree number ``draw[1]``.

    Below the top only left nodes are counted: a right one has what its parent has left.
    """
    n_nodes = (len(splits) + 2) // 2
    joint = [np.zeros((2, n_nodes << bits)) for bits in bins.widths]
    for key, codes, labels, margin in blocks:
        nodes = bins.nodes(codes, splits)
        counted = np.random.default_rng([*draw, *key]).random(len(labels), np.float32) < share
        if splits:
            counted &= nodes & 1 == 0
            nodes >>= 1
        at = np.flatnonzero(counted)
        nodes = nodes[at].astype(np.int64)
        key, codes, labels, margin = _with_trees(bins, trees, (key, codes.take(at, 1), labels[at], margin[at]))
        sign = 2.0 * labels - 1
        # The first tree takes the labels themselves, the others the slope of the loss 2 log(1 + exp(-2 sign margin)).
        residual = 4 * sign / (1 + np.exp(2 * sign * margin)) if draw[1] else sign
        weight = np.round(residual / _UNIT) * _UNIT + _COUNT
        for code, bits, total in zip(codes, bins.widths, joint):
            sums = np.bincount((nodes << bits) | code, weight, n_nodes << bits)
            rows = np.round(sums / _COUNT)
            total += rows, sums - rows * _COUNT
    found = np.zeros((2, n_nodes, len(bins.places), BINS))
    for feature, (code, shift, bits) in enumerate(bins.places):
        found[:, :, feature, :2**bits] = joint[code].reshape(2, n_nodes, -1, 2**bits, 2**shift).sum((2, 4))
    yield found


def _with_right_nodes(left: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Totals of all nodes of a level from those of its left ones; sums are exact, so differences are too."""
    return np.stack([left, parents - left], 2).reshape(2, -1, *left.shape[2:])


def _best_splits(totals: np.ndarray) -> tuple[list[tuple[int, int]], np.ndarray, list[float]]:
    """Of each node the split that takes most off the squared error, what it takes off, and the means left and right of it."""
    rows, sums = totals
    left_rows, left = rows.cumsum(-1), sums.cumsum(-1)
    right_rows, right = left_rows[..., -1:] - left_rows, left[..., -1:] - left
    part = lambda s, n: s * s / np.maximum(n, 1)
    gain = part(left, left_rows) + part(right, right_rows) - part(left[..., -1:], left_rows[..., -1:])
    gain = np.where((left_rows > 0) & (right_rows > 0), gain, 0.0).reshape(len(rows), -1)
    # Without a gain all rows go left.
    best = np.where(gain.max(1) > 0, gain.argmax(1), BINS - 1)
    at = np.arange(len(rows)), best // BINS, best % BINS
    means = np.stack([left[at] / np.maximum(left_rows[at], 1), right[at] / np.maximum(right_rows[at], 1)], 1)
    return list(zip(at[1].tolist(), at[2].tolist())), gain[at[0], best], means.ravel().tolist()


def fit(data: DataFrame, features: Sequence[str], label: str, trees: int, depth: int, step_size: float, share: float, seed: int) -> BoostedTrees:
    """Boost regression trees on the log loss; each sees a drawn ``share`` of the rows.

    Features are doubles without nulls, the label is 0 or 1.
    """
    thresholds = _thresholds(data, features)
    bins = Bins(thresholds)
    context = data.sparkSession.sparkContext
    packed = data.select(*[f"`{c}`" for c in features], label).mapInArrow(partial(_blocks, bins), "codes binary, labels binary") \
        .repartition(context.defaultParallelism).checkpoint()
    blocks = packed.rdd.mapPartitionsWithIndex(partial(_start, bins)).persist(StorageLevel.MEMORY_AND_DISK)
    done: list[Tree] = []
    held: list[Tree] = []
    importances = np.zeros(len(features))
    for number in range(trees):
        splits: list[tuple[int, int]] = []
        for _ in range(depth):
            counted = blocks.mapPartitions(partial(_totals, bins, held, splits, (seed, number), share)).reduce(np.add)
            totals = _with_right_nodes(counted, totals) if splits else counted
            found, gains, means = _best_splits(totals)
            np.add.at(importances, [f for f, _ in found], gains)
            splits = splits + found
        held.append(Tree(splits, [m * (step_size if number else 1.0) for m in means]))
        done.append(held[-1])
        if len(held) == _HELD_TREES:
            before, blocks = blocks, blocks.map(partial(_with_trees, bins, held)).persist(StorageLevel.MEMORY_AND_DISK)
            blocks.count()
            before.unpersist()
            held = []
    blocks.unpersist()
    return BoostedTrees(thresholds, done, (importances / (importances.sum() or 1.0)).tolist())
