"""Compare a Spark job's rows with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "listings",
    "landed_lines",
    "page_responses",
    "detail_responses",
    "product_history",
    "categories",
    "crawl_runs",
    "snapshot_runs",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return str(tuple(_norm(x) for x in v))
    if isinstance(v, (list, tuple)):
        return str([_norm(x) for x in v])
    if isinstance(v, dict):
        return str({k: _norm(x) for k, x in v.items()})
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def assert_same_rows(spark_df, con, sql: str) -> int:
    """Same columns and the same multiset of rows; returns the row count."""
    cols, expected = rows_of_duck(con, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = rows_of_spark(spark_df)
    got.sort(key=_key)
    expected.sort(key=_key)
    if got != expected:
        gs, es = set(got), set(expected)
        only_got = [r for r in got if r not in es][:5]
        only_exp = [r for r in expected if r not in gs][:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs duckdb {len(expected)}\n"
            f"only spark: {only_got}\nonly duckdb: {only_exp}"
        )
    return len(got)
