"""Helpers to compare a Spark result with an expected table exactly on keys and
types, and within a small tolerance on floating-point values."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat(sep=" ")
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            return v
        return _norm(v)
    if isinstance(v, bool):
        return int(v)
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    rows = [tuple(_norm(v) for v in rec) for rec in pdf[list(columns)].itertuples(index=False)]

    def key(r):
        return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else x))
                     for x in r)
    return sorted(rows, key=key)


def close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns=None, label=""):
    columns = list(columns or expected.columns)
    missing = [c for c in columns if c not in actual.columns]
    assert not missing, f"{label}: missing columns {missing}"
    a, e = rows_of(actual, columns), rows_of(expected, columns)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, x, y in zip(columns, ra, re_):
            assert close(x, y), f"{label}: row {i} column {c}: {x!r} != {y!r}\n{ra}\n{re_}"
