"""Builders for small typed event tables used by the edge-case tests."""

import datetime as dt

from pyspark.sql import functions as F

from eventide.sources import feeds, schemas

BASE = 1_748_822_400  # 2025-06-02 00:00:00 UTC, a multiple of one day


def raw(spark, name, rows):
    return spark.createDataFrame(rows, schemas.FEEDS[name])


def behavior(spark, rows):
    """rows: (user_id, item_id, category_id, behavior, epoch_s, seq)."""
    return feeds.behavior_events(raw(spark, "user_behavior", rows))


def clicks(spark, rows):
    return feeds.ad_click_events(raw(spark, "ad_clicks", rows))


def logins(spark, rows):
    return feeds.login_events(raw(spark, "logins", rows))


def orders(spark, rows):
    return feeds.order_events(raw(spark, "order_events", rows))


def receipts(spark, rows):
    return feeds.receipt_events(raw(spark, "receipts", rows))


def lines(spark, rows):
    return raw(spark, "access_lines", rows)


def log_line(ip, epoch_s, method, url, user="-"):
    t = dt.datetime.fromtimestamp(epoch_s, dt.timezone.utc).strftime("%d/%m/%Y:%H:%M:%S")
    return f"{ip} {user} - {t} +0000 {method} {url}"


def epoch(ts):
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp()) if ts.tzinfo is None else int(ts.timestamp())


def collect(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect()) if cols else sorted(tuple(r) for r in df.collect())


def shuffles(df):
    """How often the plan of `df` moves rows between tasks."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


__all__ = ["F"]
