"""Helpers to compare a DataFrame with rows computed elsewhere (DuckDB or plain Python)."""

from __future__ import annotations

import datetime as _dt
import math

import duckdb

TABLES = ["lamp_messages", "management_changes", "sensor_lines", "sensor_names", "movie_docs", "base_road",
          "base_province", "base_region", "base_device_type", "base_management", "documents"]


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row: tuple) -> str:
    return repr(tuple(None if isinstance(x, float) else x for x in row))


def rows_of(df_rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df_rows), key=lambda r: (_key(r), repr(r)))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff(spark_df, expected: list[tuple], limit: int = 5) -> str:
    """Empty string when equal as multisets (floats within 1e-9), else a short description."""
    got = rows_of(spark_df.collect())
    exp = rows_of(expected)
    if len(got) == len(exp) and all(_close(g, e) for g, e in zip(got, exp)):
        return ""
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e)][:limit]
    return f"rows {len(got)} vs {len(exp)}; first differences (plan, expected): {bad}"
