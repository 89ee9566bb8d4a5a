"""Comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math

from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = ("order_lines", "order_updates", "access_log")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


class Rows:
    """Column names and rows as plain Python values."""

    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = [tuple(r) for r in rows]

    def itertuples(self, index=False, name=None):
        return iter(self.rows)


def sql_frame(con, sql: str) -> Rows:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Rows(cols, cur.fetchall())


def spark_frame(df) -> Rows:
    return Rows(df.columns, [tuple(r) for r in df.collect()])


def _normalise(frame: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in frame.itertuples(index=False, name=None):
        out = []
        for v in rec:
            if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
                out.append(None)
            elif isinstance(v, Decimal):
                out.append(float(v))
            elif isinstance(v, (pd.Timestamp, np.datetime64)):
                out.append(pd.Timestamp(v).to_pydatetime())
            elif v is pd.NaT:
                out.append(None)
            elif isinstance(v, (np.integer,)):
                out.append(int(v))
            elif isinstance(v, (np.floating, float)):
                out.append(float(v))
            elif isinstance(v, (np.bool_,)):
                out.append(bool(v))
            elif isinstance(v, (list, np.ndarray)):
                out.append(tuple(v))
            else:
                out.append(v)
        rows.append(tuple(out))
    return rows


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(actual, expected, ordered: bool = False,
                     rel: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (
        f"columns differ:\n{list(actual.columns)}\n{list(expected.columns)}")
    a, e = _normalise(actual), _normalise(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    if not ordered:
        a = sorted(a, key=_sort_key)
        e = sorted(e, key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        if not all(_close(x, y, rel=rel) for x, y in zip(ra, re_)):
            raise AssertionError(f"row {i} differs:\n spark {ra}\n sql   {re_}")
