"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import glob
import math
import os
from datetime import timezone
from collections import Counter

import duckdb


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(x):
    if hasattr(x, "asDict"):
        return tuple(_norm(v) for v in x)
    if isinstance(x, dict):
        return tuple(_norm(v) for v in x.values())
    if isinstance(x, (list, tuple)):
        return tuple(_norm(v) for v in x)
    if isinstance(x, float):
        if math.isnan(x):
            return "NaN"
        return float(f"{x:.10g}")
    if hasattr(x, "tzinfo") and getattr(x, "tzinfo", None) is not None:
        return x.astimezone(timezone.utc).replace(tzinfo=None)
    return x


def rows_of_spark(df) -> Counter:
    return Counter(_norm(tuple(r)) for r in df.collect())


def rows_of_sql(con, sql) -> Counter:
    return Counter(_norm(tuple(r)) for r in con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {len(list((a - b).elements()))}: {only_a}\nsql-only {len(list((b - a).elements()))}: {only_b}"
