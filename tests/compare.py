"""Comparing a Spark result with a DuckDB result of the reference SQL."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

RAW_TABLES = ("notice_lines", "vendor_quotes", "markets", "landed_files", "instruments", "fx_rates")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item"):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None) if v.hour or v.minute or v.second or v.microsecond else v.date()
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return a == b or abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) <= 10 or len(str(b)) <= 10 else str(a) == str(b)
    return a == b


def mismatches(spark_rows: list[tuple], duck_rows: list[tuple], rel: float = 1e-6, limit: int = 5) -> list[str]:
    """Differences between two multisets of rows, compared in sorted order."""
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    s = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=key)
    d = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=key)
    out = []
    if len(s) != len(d):
        out.append(f"row counts differ: spark {len(s)} vs reference {len(d)}")
    for a, b in zip(s, d):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            out.append(f"spark {a} != reference {b}")
            if len(out) >= limit:
                break
    return out
