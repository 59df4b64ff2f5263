"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _canon(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        return ("2num", v)
    if isinstance(v, bool):
        return ("3bool", v)
    if isinstance(v, int):
        return ("2num", float(v)) if abs(v) < 2**53 else ("2int", v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("4ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("5date", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("6bin", bytes(v))
    return ("7str", str(v))


def _value(v):
    try:
        if v is pd.NaT or (v is not None and not isinstance(v, (str, bytes, bytearray)) and pd.isna(v)
                           and not isinstance(v, float)):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(row):
    return tuple(
        (c[0], c[1] if float(c[1]).is_integer() else float(f"{c[1]:.4g}")) if c[0] == "2num" else c for c in row
    )


def canonical_rows(rows) -> list:
    return sorted((tuple(_canon(_value(v)) for v in r) for r in rows), key=_sort_key)


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x[0] == "2num" and y[0] == "2num":
            if not math.isclose(x[1], y[1], rel_tol=1e-6, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str, columns: list[str]):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = res.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rows]


def assert_same(spark_df, con, sql: str):
    cols = spark_df.columns
    got = canonical_rows(spark_rows(spark_df))
    want = canonical_rows(duck_rows(con, sql, cols))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert _close(a, b), f"first difference at sorted row {i}:\n spark {a}\n duck  {b}"
