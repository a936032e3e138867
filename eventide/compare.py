"""Row-level comparison of a Spark result with DuckDB SQL over the same feeds.

Used to check a job against an independent statement of what it returns:
both sides are normalised (timestamps to epoch microseconds, dates to ISO
text, doubles rounded) and compared as multisets.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import DataFrame

FEED_NAMES = ("user_behavior", "access_lines", "app_events", "ad_clicks", "logins",
              "order_events", "receipts", "access_responses", "gateway_logins")


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", round((value - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000))
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, bool):
        return value
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(base: str, sql: str, feeds=FEED_NAMES):
    """Run ``sql`` in a fresh DuckDB with each feed under ``base`` as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in feeds:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con.execute(sql).fetchall()


def spark_rows(df: DataFrame):
    """Collect a result whose sessions renders timestamps in UTC."""
    return [tuple(r) for r in df.collect()]


def diff(spark_result, oracle_result, limit: int = 5) -> str:
    """Empty string when equal, else a short description of the difference."""
    left, right = normalise(spark_result), normalise(oracle_result)
    if left == right:
        return ""
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return (f"spark {sum(left.values())} rows, oracle {sum(right.values())} rows; "
            f"only spark: {only_left}; only oracle: {only_right}")
