"""Comparison helpers: Spark results against DuckDB, with a tolerance for floating-point sums."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = [
    "trip_records",
    "taxi_zones",
    "review_updates",
    "scoring_cases",
    "threshold_profiles",
    "incident_windows",
    "labeled_incidents",
    "events",
    "nation",
    "region",
]


def duckdb_rows(folder: str, sql: str, evaluated: str | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET threads TO 1")
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    if evaluated:
        con.execute(f"CREATE VIEW evaluated AS SELECT * FROM read_parquet('{evaluated}/*.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) if abs(v) < 1e12 else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def close(a, b, tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        if fa == fb:
            return True
        return abs(fa - fb) <= tol * max(1.0, abs(fa), abs(fb))
    return a == b


def assert_same_rows(spark_rows: list[dict], oracle_cols: list[str], oracle_rows: list[tuple], keys: list[str]):
    """Rows must match one to one by key, every column within tolerance."""
    expected = {tuple(_norm(r[oracle_cols.index(k)]) for k in keys): dict(zip(oracle_cols, r)) for r in oracle_rows}
    actual = {tuple(_norm(r[k]) for k in keys): r for r in spark_rows}
    assert len(actual) == len(spark_rows), "duplicate keys in the Spark result"
    assert set(actual) == set(expected), (
        f"key sets differ: only spark {list(set(actual) - set(expected))[:5]}, "
        f"only oracle {list(set(expected) - set(actual))[:5]}"
    )
    for key, row in actual.items():
        other = expected[key]
        for col, value in row.items():
            if col in other:
                assert close(value, other[col]), f"{key} {col}: spark {value!r} oracle {other[col]!r}"
