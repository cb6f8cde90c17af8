"""Compare a Spark DataFrame with a DuckDB query over the same landed tables."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb

INPUT_TABLES = (
    "race_calendar",
    "qualifying_feed",
    "race_result_feed",
    "sprint_result_feed",
    "standings_feed",
    "pit_stop_feed",
    "lap_timings",
    "status_lookup",
    "recap_cache",
    "timing_sessions",
    "load_requests",
)


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in INPUT_TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(r: tuple):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in r)


def rows(values) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in values), key=_key)


def spark_rows(sdf) -> list[tuple]:
    return rows(tuple(r) for r in sdf.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return rows(con.execute(sql).fetchall())


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"spark={len(a)} rows, duckdb={len(b)} rows\nonly spark: {only_a}\nonly duckdb: {only_b}"
