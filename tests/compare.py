"""Comparing a Spark DataFrame with DuckDB rows as multisets, with float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ("risk_topic", "change_topic", "customer_zset")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def canon(v, digits: int):
    """A hashable, rounded form of one value."""
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (float, np.floating, decimal.Decimal)):
        f = float(v)
        if f == 0:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.tz_localize(None).to_pydatetime().isoformat() if v.tzinfo else \
            v.to_pydatetime().isoformat()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(canon(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(canon(x, digits) for x in v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(canon(x, digits) for x in v)
    if v is pd.NaT:
        return None
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _split(row: tuple) -> tuple[tuple, tuple]:
    """Non-float fields (the match key) and float fields of a canonical row."""
    key, floats = [], []
    for v in row:
        (floats if isinstance(v, float) else key).append(v)
    return tuple(key), tuple(floats)


def _close(a: tuple, b: tuple, rel: float) -> bool:
    return all(math.isclose(x, y, rel_tol=rel, abs_tol=rel) for x, y in zip(a, b))


def multiset_diff(left: list[tuple], right: list[tuple], digits: int = 6,
                  rel: float = 1e-5) -> tuple[Counter, Counter]:
    """Rows only in ``left`` and rows only in ``right``. Rows are first matched on
    values rounded to ``digits`` significant digits; leftovers are then paired when
    their other fields are equal and their floats agree within ``rel``."""
    a = Counter(tuple(canon(v, 17) for v in r) for r in left)
    b = Counter(tuple(canon(v, 17) for v in r) for r in right)
    extra, missing = a - b, b - a
    if not extra or not missing:
        return extra, missing
    pool: dict[tuple, list] = {}
    for row, n in missing.items():
        k, f = _split(row)
        pool.setdefault(k, []).extend([(row, f)] * n)
    still_extra = Counter()
    for row, n in extra.items():
        k, f = _split(row)
        for _ in range(n):
            cands = pool.get(k, [])
            hit = next((i for i, (_, g) in enumerate(cands) if _close(f, g, rel)), None)
            if hit is None:
                still_extra[row] += 1
            else:
                cands.pop(hit)
    still_missing = Counter(row for rows in pool.values() for row, _ in rows)
    return still_extra, still_missing
