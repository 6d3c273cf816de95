"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["shop_orders", "checkout_events", "shoppers", "customer_signals", "intervention_catalogue",
          "tier_category_params", "app_releases"]


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(base_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "tolist") and not hasattr(v, "item") or (hasattr(v, "ndim") and getattr(v, "ndim", 0) > 0):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = dt.datetime(v.year, v.month, v.day)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]


def assert_same(spark_df, duck_df: pd.DataFrame, keys: list[str], tol: float = 1e-9) -> None:
    """Same rows (matched on keys), same columns, floats equal within ``tol``."""
    left = spark_df.toPandas()
    assert list(left.columns) == list(duck_df.columns) or set(left.columns) == set(duck_df.columns), \
        (list(left.columns), list(duck_df.columns))
    cols = list(left.columns)
    a = {tuple(r[:len(keys)]): r for r in rows_of(left, keys + [c for c in cols if c not in keys])}
    b = {tuple(r[:len(keys)]): r for r in rows_of(duck_df, keys + [c for c in cols if c not in keys])}
    assert len(a) == len(left), "keys are not unique in the Spark result"
    assert set(a) == set(b), (sorted(set(a) - set(b), key=str)[:5], sorted(set(b) - set(a), key=str)[:5])
    names = keys + [c for c in cols if c not in keys]
    for k in a:
        for name, x, y in zip(names, a[k], b[k]):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (k, name, x, y)
                else:
                    assert abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y))), (k, name, x, y)
            else:
                if hasattr(x, "tolist"):
                    x = x.tolist()
                if hasattr(y, "tolist"):
                    y = y.tolist()
                assert x == y, (k, name, x, y)
