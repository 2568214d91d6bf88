"""Comparison of a Spark result with a DuckDB result, row multiset-wise."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "camp_enrolments", "attribution_paths", "dim_labels", "transfer_orders",
    "camp_schedule", "teacher_roster",
)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def compare(spark_df, con, sql: str, tol: float = 1e-6, round_digits: int = 6):
    """Return a list of mismatch descriptions (empty when equal)."""
    cols = spark_df.columns
    left = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    rel = con.sql(sql)
    dcols = rel.columns
    missing = [c for c in cols if c not in dcols]
    if missing:
        return [f"reference lacks columns {missing}"]
    right = [tuple(_norm(v) for v in row) for row in rel.select(*[f'"{c}"' for c in cols]).fetchall()]
    if len(left) != len(right):
        return [f"row count {len(left)} != {len(right)}"]

    def key(row):
        return tuple(
            (x is None, str(round(x, round_digits)) if isinstance(x, float) else str(x)) for x in row
        )

    left.sort(key=key)
    right.sort(key=key)
    bad = []
    for a, b in zip(left, right):
        if not all(_close(x, y, tol) for x, y in zip(a, b)):
            bad.append(f"{a} != {b}")
            if len(bad) >= 5:
                break
    return bad
