"""Hourly traffic of the behaviour feed: page views, exact, bitmap and
approximate unique visitors, and per-behaviour counts.

Counts per hour are hash aggregates with map-side partial results, so one hot
hour is counted by every task holding part of it and only partial counts
meet in the final task. Distinct counts shuffle (hour, user) pairs first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.hashing import bitmap_offset
from eventide.functions.timecols import tumbling_end, tumbling_start
from eventide.sources.feeds import deliveries, load_events
from eventide.sources.sinks import delivered, new_output

HOUR = "1 hour"


def _views(events: DataFrame, *cols: str) -> DataFrame:
    return deliveries(events.where(F.col("behavior") == "pv").select(*cols, "ts", "seq"))


def page_views_of(events: DataFrame, size=HOUR) -> DataFrame:
    """window_end, pv: delivered views per tumbling window."""
    return (_views(events).groupBy(tumbling_end("ts", size).alias("window_end"))
            .agg(F.count(F.lit(1)).alias("pv")))


def unique_visitors_of(events: DataFrame, size=HOUR) -> DataFrame:
    """window_end, uv: exact distinct viewing users per window."""
    return (_views(events, "user_id").groupBy(tumbling_end("ts", size).alias("window_end"))
            .agg(F.count_distinct("user_id").alias("uv")))


def unique_visitors_approx_of(events: DataFrame, size=HOUR, rsd: float = 0.01) -> DataFrame:
    """window_end, uv: HyperLogLog++ estimate with a fixed register array per window."""
    return (_views(events, "user_id").groupBy(tumbling_end("ts", size).alias("window_end"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("uv")))


def unique_visitors_bitmap_of(events: DataFrame, size=HOUR, bits: int = 29) -> DataFrame:
    """window_end, uv: distinct one-hash offsets per window, a count that can
    only undercount distinct users.

    The 2^bits-bit map of a window is kept in words of 64 bits, and only words
    with a bit set exist, so few visitors take little memory and many never
    more than all words. Different tasks build them. A copy of a delivery sets
    the same bit again.
    """
    views = events.where("behavior = 'pv'").select(
        tumbling_end("ts", size).alias("window_end"), bitmap_offset("user_id", bits=bits).alias("offset"))
    words = views.groupBy("window_end", F.shiftright("offset", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(offset & 63 AS INT))")).alias("bits"))
    return words.groupBy("window_end").agg(F.sum(F.bit_count("bits")).cast("long").alias("uv"))


def visitor_sketches_of(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """hour (its start) and sketch: a summary of each hour's viewing users.

    It takes at most about 2^lg_k bytes, however many users there are, and can
    be merged with those of other hours. Copies of a delivery change nothing.
    """
    return (events.where(F.col("behavior") == "pv").groupBy(tumbling_start("ts", HOUR).alias("hour"))
            .agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch")))


def visitors_per_period_of(sketches: DataFrame) -> DataFrame:
    """period (hour, day or week), period_start and uv from hourly sketches; weeks begin on Mondays, all in UTC."""
    day = F.floor(F.unix_seconds("hour") / 86400)
    monday = day - F.pmod(day + 3, F.lit(7))  # 1970-01-01 was a Thursday
    starts = {"hour": F.col("hour"), "day": F.timestamp_seconds(day * 86400), "week": F.timestamp_seconds(monday * 86400)}
    periods = F.inline(F.array(*(F.struct(F.lit(name).alias("period"), start.alias("period_start")) for name, start in starts.items())))
    return sketches.select("sketch", periods).groupBy("period", "period_start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("uv"))


def hourly_traffic_summary_of(events: DataFrame, size=HOUR) -> DataFrame:
    """window_end, pv, uv, items, carts, favs, buys per tumbling window."""
    rows = deliveries(events.select("user_id", "item_id", "behavior", "ts", "seq"))
    is_pv = F.col("behavior") == "pv"
    return (rows.groupBy(tumbling_end("ts", size).alias("window_end")).agg(
        F.count_if(is_pv).alias("pv"),
        F.count_distinct(F.when(is_pv, F.col("user_id"))).alias("uv"),
        F.count_distinct(F.when(is_pv, F.col("item_id"))).alias("items"),
        F.count_if(F.col("behavior") == "cart").alias("carts"),
        F.count_if(F.col("behavior") == "fav").alias("favs"),
        F.count_if(F.col("behavior") == "buy").alias("buys")))


def behavior_counts_hourly_of(events: DataFrame, size=HOUR) -> DataFrame:
    """window_end, behavior, cnt: rows per behaviour value per window."""
    rows = deliveries(events.select("behavior", "ts", "seq"))
    return (rows.groupBy(tumbling_end("ts", size).alias("window_end"), "behavior")
            .agg(F.count(F.lit(1)).alias("cnt")))


# Jobs over a folder of raw feeds ------------------------------------------------

def _behavior(spark: SparkSession, base: str) -> DataFrame:
    return load_events(spark, base, "user_behavior")


def page_views(spark: SparkSession, base: str, output: str | None = None, **params) -> DataFrame:
    """Views per hour, written to the new table ``output``."""
    return delivered(page_views_of(_behavior(spark, base), **params), output, "page-views")


def unique_visitors(spark: SparkSession, base: str, output: str | None = None, **params) -> DataFrame:
    """Distinct viewing users per hour, written to the new table ``output``."""
    return delivered(unique_visitors_of(_behavior(spark, base), **params), output, "unique-visitors")


def unique_visitors_approx(spark: SparkSession, base: str) -> DataFrame:
    return unique_visitors_approx_of(_behavior(spark, base))


def unique_visitors_bitmap(spark: SparkSession, base: str, output: str | None = None, **params) -> DataFrame:
    """Distinct bitmap positions of viewing users per hour, written to the new table ``output``."""
    return delivered(unique_visitors_bitmap_of(_behavior(spark, base), **params), output, "unique-visitors-bitmap")


def unique_visitors_rollup(spark: SparkSession, base: str, output: str | None = None, **params) -> DataFrame:
    """Approximate distinct viewing users per hour, day and week, written to ``<output>/visitors``.

    Days and weeks are made from the hourly sketches in ``<output>/hours``, not from the views.
    """
    folder = new_output(spark, output, "unique-visitors-rollup")
    hours = delivered(visitor_sketches_of(_behavior(spark, base), **params), f"{folder}/hours", "hours")
    return delivered(visitors_per_period_of(hours), f"{folder}/visitors", "visitors")


def hourly_traffic_summary(spark: SparkSession, base: str) -> DataFrame:
    return hourly_traffic_summary_of(_behavior(spark, base))


def behavior_counts_hourly(spark: SparkSession, base: str) -> DataFrame:
    return behavior_counts_hourly_of(_behavior(spark, base))


# DuckDB statements of the same results, used to test the jobs ------------------

VIEWS_PER_HOUR_SQL = """
SELECT make_timestamp((epoch_s - epoch_s % 3600 + 3600) * 1000000) AS window_end, count(*) AS pv
FROM (SELECT DISTINCT epoch_s, seq FROM user_behavior WHERE behavior = 'pv') GROUP BY ALL
"""

VISITORS_PER_HOUR_SQL = """
SELECT make_timestamp((epoch_s - epoch_s % 3600 + 3600) * 1000000) AS window_end,
       count(DISTINCT user_id) AS uv
FROM (SELECT DISTINCT user_id, epoch_s, seq FROM user_behavior WHERE behavior = 'pv') GROUP BY ALL
"""

# The offset by its character recurrence: h = h * 61 + code(c) in 32 bits, masked.
BITMAP_VISITORS_PER_HOUR_SQL = """
WITH v AS (SELECT DISTINCT user_id, epoch_s, seq FROM user_behavior WHERE behavior = 'pv'),
o AS (SELECT epoch_s, list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''),
                lambda x: CAST(ascii(x) AS BIGINT)), lambda h, c: (h * 61 + c) % 4294967296, 0)
             & 536870911 AS off FROM v)
SELECT make_timestamp((epoch_s - epoch_s % 3600 + 3600) * 1000000) AS window_end,
       count(DISTINCT off) AS uv FROM o GROUP BY ALL
"""

TRAFFIC_PER_HOUR_SQL = """
WITH r AS (SELECT DISTINCT user_id, item_id, behavior, epoch_s, seq FROM user_behavior)
SELECT make_timestamp((epoch_s - epoch_s % 3600 + 3600) * 1000000) AS window_end,
       count(*) FILTER (WHERE behavior = 'pv') AS pv,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS uv,
       count(DISTINCT item_id) FILTER (WHERE behavior = 'pv') AS items,
       count(*) FILTER (WHERE behavior = 'cart') AS carts,
       count(*) FILTER (WHERE behavior = 'fav') AS favs,
       count(*) FILTER (WHERE behavior = 'buy') AS buys
FROM r GROUP BY ALL
"""

BEHAVIOR_ROWS_PER_HOUR_SQL = """
SELECT make_timestamp((epoch_s - epoch_s % 3600 + 3600) * 1000000) AS window_end, behavior,
       count(*) AS cnt
FROM (SELECT DISTINCT behavior, epoch_s, seq FROM user_behavior) GROUP BY ALL
"""
