"""Comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("machine_events", "machine_attributes", "job_events", "task_events", "task_usage", "schema_catalog", "events")


def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def trace_dir(name: str) -> str:
    return os.path.join(data_dir(), name)


def duck(trace: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(trace, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _sortable(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, float):
        return (1, f"{v:.6g}" if abs(v) >= 1e-300 else "0")
    if isinstance(v, (list, tuple, np.ndarray)):
        return (1, repr([_sortable(x) for x in v]))
    return (1, repr(v) if not isinstance(v, (int, np.integer)) else f"{int(v):+025d}")


def _rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        rows.append(tuple(None if (x is None or (isinstance(x, float) and math.isnan(x))) or x is pd.NA else x for x in rec))
    rows.sort(key=lambda r: tuple(_sortable(x) for x in r))
    return rows


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple, np.ndarray)) or isinstance(b, (list, tuple, np.ndarray)):
        return list(a) == list(b)
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, (bool, np.bool_)) or isinstance(b, (bool, np.bool_)):
        return bool(a) == bool(b)
    if isinstance(a, (int, np.integer)) and isinstance(b, (int, np.integer)):
        return int(a) == int(b)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, *, rel: float = 1e-9) -> None:
    """Equal as multisets of rows, floats within a relative tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a, e = _rows(actual, cols), _rows(expected, cols)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert all(_same(x, y, rel) for x, y in zip(ra, re_)), f"row {i}: {ra} != {re_}"


def to_pandas(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict(recursive=True) for r in rows], columns=df.columns, dtype=object)


def duck_pandas(con, sql: str, columns: list[str]) -> pd.DataFrame:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    data = cur.fetchall()
    pdf = pd.DataFrame(data, columns=names, dtype=object)
    return pdf[columns]
