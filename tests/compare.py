"""Comparing query results as multisets, with floats compared to a tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("posts", "trackers", "lexicon", "messages", "series_batches")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        # PySpark returns naive local times, DuckDB zone-aware ones: compare in UTC.
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _coarse(v):
    if isinstance(v, float):
        return float(f"{v:.6g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b, tol=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return [c.lower() for c in rel.columns], [tuple(norm(x) for x in r) for r in rel.fetchall()]


def diff(left: list[tuple], right: list[tuple], tol: float = 1e-9) -> str | None:
    """None when both hold the same rows; else a short description."""
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    key = lambda r: repr(_coarse(r))
    a, b = sorted(left, key=key), sorted(right, key=key)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, tol)]
    if bad:
        return f"{len(bad)} rows differ, e.g. {bad[0][0]!r} vs {bad[0][1]!r}"
    return None
