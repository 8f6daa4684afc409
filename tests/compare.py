"""Helpers that compare Spark results with DuckDB results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

VIEWS = ["posting_raw", "posting_refresh", "csv_drop"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in VIEWS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{source_dir}/{t}.parquet'")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return f
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _exact(v):
    if isinstance(v, (float, decimal.Decimal)) and not isinstance(v, bool):
        return "<float>"
    if isinstance(v, dict):
        return tuple(sorted((k, _exact(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_exact(x) for x in v)
    return norm(v)


def _decimals(f: float) -> int | None:
    """Decimal places of a value that looks rounded (short repr), else None."""
    text = repr(f)
    if "e" in text or "inf" in text:
        return None
    places = len(text.split(".")[1]) if "." in text else 0
    return places if places <= 6 else None


def _close(a, b) -> bool:
    """Equal, or floats within 1e-9; values rounded to k places may differ by one
    unit in the k-th place, since a mean that lands on a half can round either way
    depending on the summation order of the engine."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        if math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9):
            return True
        da, db = _decimals(a), _decimals(b)
        if da is None or db is None:
            return False
        return abs(a - b) <= 10.0 ** -max(da, db) * (1 + 1e-6)
    return a == b


def as_rows(rows) -> list:
    return [tuple(norm(x) for x in r) for r in rows]


def unmatched(a: list, b: list) -> tuple[list, list]:
    """Rows of ``a`` and ``b`` left over after pairing equal rows (floats within 1e-9)."""
    buckets: dict = {}
    for row in b:
        buckets.setdefault(_exact(row), []).append(row)
    left = []
    for row in a:
        cands = buckets.get(_exact(row), [])
        for i, c in enumerate(cands):
            if _close(row, c):
                cands.pop(i)
                break
        else:
            left.append(row)
    right = [r for rs in buckets.values() for r in rs]
    return left, right


def same_rows(a: list, b: list) -> bool:
    left, right = unmatched(a, b)
    return not left and not right


def diff(a: list, b: list, limit: int = 5) -> str:
    left, right = unmatched(a, b)
    return f"only in spark: {left[:limit]}\nonly in sql: {right[:limit]}"
