"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ("impression_log", "click_log", "feed_files")


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        # Spark returns naive datetimes in the local time zone, DuckDB aware
        # ones; both are compared as UTC instants.
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def mismatch(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when both sides hold the same rows, else a short description."""
    expected_cols = [d[0] for d in con.execute(sql).description]
    got_cols = spark_df.columns
    if expected_cols != got_cols:
        return f"columns differ: spark {got_cols} vs sql {expected_cols}"
    got = normalise(spark_rows(spark_df))
    want = normalise(con.execute(sql).fetchall())
    if len(got) != len(want):
        return f"row count {len(got)} vs {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    if bad:
        return f"{len(bad)} rows differ, e.g. {bad[:limit]}"
    return None


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    return a == b
