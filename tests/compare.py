"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

from roomcast.sources.tables import INPUT_TABLES, table_path


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = table_path(folder, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating, float)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{round(v, 6):+.6e}"))
        else:
            key.append((1, str(v)))
    return key


def _same(a, b, tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return abs(fa - fb) <= tol * max(1.0, abs(fa), abs(fb))
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()


def compare(spark_df, con, sql: str, key: list[str] | None = None, tol: float = 1e-6) -> list[str]:
    """Return a list of differences (empty when the two results agree)."""
    left = spark_rows(spark_df)
    right = con.execute(sql).df()
    problems = []
    if list(left.columns) != list(right.columns):
        problems.append(f"columns differ: {list(left.columns)} vs {list(right.columns)}")
        common = [c for c in left.columns if c in right.columns]
        left, right = left[common], right[common]
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} vs duckdb {len(right)}")
    cols = list(left.columns)
    if key:
        lk = left.sort_values(key, kind="mergesort").reset_index(drop=True)
        rk = right.sort_values(key, kind="mergesort").reset_index(drop=True)
        lrows, rrows = _rows(lk), _rows(rk)
    else:
        lrows = sorted(_rows(left), key=_sort_key)
        rrows = sorted(_rows(right), key=_sort_key)
    shown = 0
    for lr, rr in zip(lrows, rrows):
        for c, a, b in zip(cols, lr, rr):
            if not _same(a, b, tol):
                if shown < 10:
                    problems.append(f"{c}: spark={a!r} duckdb={b!r} row={lr}")
                shown += 1
                break
    if shown > 10:
        problems.append(f"... {shown} differing rows")
    return problems
