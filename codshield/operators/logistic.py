"""Newton steps of several logistic regressions at once, each on the rows up to some period.

Rows are packed into blocks once.  Each pass gives, for every regression that still runs,
the loss, its slope and its curvature, whose size does not depend on the rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

_BLOCK_ROWS = 16_384


def _blocks(n_numbers: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows (numbers, indicators, label, period) in the order of their periods."""
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.slice(start, _BLOCK_ROWS).columns]
            order = np.argsort(columns[-1], kind="stable")
            numbers, flags = np.stack(columns[:n_numbers])[:, order], np.stack(columns[n_numbers:-1]).astype(np.int8)[:, order]
            yield pa.RecordBatch.from_pydict({"numbers": [numbers.tobytes()], "flags": [flags.tobytes()],
                                              "periods": [columns[-1][order].astype(np.int32).tobytes()]})


def _totals(n_numbers: int, models: Sequence[tuple], rows: Iterable) -> Iterator[np.ndarray]:
    """For each model (end, class weights, coefficients): curvature, slope and loss, side by side in one matrix."""
    found = None
    for row in rows:
        periods = np.frombuffer(row.periods, np.int32)
        numbers = np.frombuffer(row.numbers).reshape(n_numbers, -1)
        flags = np.frombuffer(row.flags, np.int8).reshape(-1, len(periods))
        x = np.concatenate([numbers, flags[:-1], np.ones((1, len(periods)))])
        if found is None:
            found = np.zeros((len(models), len(x), len(x) + 2))
        for total, (end, weights, coefficients) in zip(found, models):
            n = np.searchsorted(periods, end)
            part, y = x[:, :n], flags[-1, :n]
            w, z = np.array(weights)[y], coefficients @ part
            p = 1 / (1 + np.exp(-z))
            total[:, :-2] += (part * np.maximum(w * p * (1 - p), 1e-12)) @ part.T
            total[:, -2] += part @ (w * (p - y))
            total[0, -1] += w @ (np.maximum(z, 0) - y * z + np.log1p(np.exp(-np.abs(z))))
    if found is not None:
        yield found


def fit(rows: DataFrame, n_numbers: int, models: Sequence[tuple[int, Sequence[float], np.ndarray]], c: float, max_steps: int, tol: float) -> list[np.ndarray]:
    """Coefficients, the intercept last, that minimise ``c`` times the weighted log loss plus half their squares.

    ``rows`` has ``n_numbers`` doubles, indicators, the label (0 or 1) and a whole number, the
    period.  A model is the period it ends before, the weights of labels 0 and 1, and a
    matrix that turns its coefficients into those of the columns as given.  A step that
    would raise the loss is halved; a model is done when a step lowers it by a share of no
    more than ``tol``.
    """
    blocks = rows.mapInArrow(partial(_blocks, n_numbers), "numbers binary, flags binary, periods binary").persist(StorageLevel.MEMORY_AND_DISK)
    size = len(rows.columns) - 1
    penalty = np.append(np.full(size - 1, 1 / c), 0.0)
    best, step, loss, share = ([start] * len(models) for start in (np.zeros(size), np.zeros(size), np.inf, 1.0))
    running, steps = list(range(len(models))), [0] * len(models)
    while running:
        tried = {k: best[k] + share[k] * step[k] for k in running}
        asked = [(models[k][0], models[k][1], models[k][2] @ tried[k]) for k in running]
        parts = blocks.rdd.mapPartitions(partial(_totals, n_numbers, asked))
        totals = parts.fold(np.zeros((len(running), size, size + 2)), np.add)
        for k, total in zip(list(running), totals):
            now = total[0, -1] + penalty @ tried[k]**2 / 2
            if not now <= loss[k]:
                share[k] /= 2
                if share[k] < 1e-3:  # no better point this way: only rounding is left
                    running.remove(k)
                continue
            done = loss[k] - now <= tol * loss[k] if np.isfinite(loss[k]) else now == 0
            best[k], loss[k], share[k], steps[k] = tried[k], now, 1.0, steps[k] + 1
            if done or steps[k] > max_steps:
                running.remove(k)
                continue
            turn = models[k][2]
            curvature = turn.T @ total[:, :-2] @ turn + np.diag(penalty)
            step[k] = -np.linalg.lstsq(curvature, turn.T @ total[:, -2] + penalty * best[k], rcond=None)[0]
    blocks.unpersist()
    return best
