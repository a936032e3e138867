"""How late the records of each feed arrive, to choose the delays of the streaming jobs.

A record is late by as much as its time lies below the largest time among the
records delivered before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.lateness import prior_max
from eventide.session import stored
from eventide.sources.access_log import classify_lines
from eventide.sources.feeds import read_feed

FEEDS = ("user_behavior", "access_lines", "app_events", "ad_clicks", "logins", "order_events", "receipts", "gateway_logins")
BIN_MS = 4096
PERCENT = 99


def delivery_times(spark: SparkSession, base: str, feed: str) -> DataFrame:
    """seq and ms (event time in epoch milliseconds) of every delivered row of a feed; bad log lines have no time and are left out."""
    rows = read_feed(spark, base, feed)
    if feed == "access_lines":
        return classify_lines(rows).where("reason IS NULL").select("seq", F.unix_millis("ts").alias("ms"))
    return rows.select("seq", (F.col("epoch_ms") if "epoch_ms" in rows.columns else F.col("epoch_s") * 1000).alias("ms"))


def lateness_counts(times: DataFrame) -> DataFrame:
    """late_ms, records and rows (copies of a record included): how many records are late by how much."""
    records = prior_max(times.groupBy("seq", "ms").agg(F.count("*").alias("rows")), "ms")
    late = F.greatest(F.coalesce(F.col("prior_max") - F.col("ms"), F.lit(0)), F.lit(0))
    return records.groupBy(late.alias("late_ms")).agg(F.count("*").alias("records"), F.sum("rows").alias("rows"))


def lateness_report_of(counts: DataFrame) -> DataFrame:
    """feed, records, copies, late, p99_late_ms and max_late_ms from the lateness counts of each feed.

    The percentile is exact: coarse bins tell in which of them it lies, and only that one is looked at value by value.
    """
    feeds = counts.groupBy("feed").agg(
        F.sum("records").alias("records"), (F.sum("rows") - F.sum("records")).alias("copies"),
        F.coalesce(F.sum(F.when(F.col("late_ms") > 0, F.col("records"))), F.lit(0)).alias("late"), F.max("late_ms").alias("max_late_ms"))

    def reached(part: DataFrame, by: str, before) -> DataFrame:
        """The first row per feed, in the order of `by`, up to which the wanted share of the records lies."""
        upto = before + F.sum("n").over(Window.partitionBy("feed").orderBy(by))
        enough = part.withColumn("upto", upto).join(feeds.select("feed", F.col("records").alias("all")), "feed").where(
            100 * F.col("upto") >= PERCENT * F.col("all"))
        return enough.groupBy("feed").agg(F.min(F.struct(by, (F.col("upto") - F.col("n")).alias("below"))).alias("at"))

    binned = counts.withColumn("bin", F.floor(F.col("late_ms") / BIN_MS))
    bins = reached(binned.groupBy("feed", "bin").agg(F.sum("records").alias("n")), "bin", F.lit(0)).select("feed", "at.*")
    inside = binned.join(bins, ["feed", "bin"]).withColumn("n", F.col("records"))
    values = reached(inside, "late_ms", F.col("below")).select("feed", F.col("at.late_ms").alias("p99_late_ms"))
    return feeds.join(values, "feed").select("feed", "records", "copies", "late", "p99_late_ms", "max_late_ms")


def feed_lateness_report(spark: SparkSession, base: str, feeds=FEEDS) -> DataFrame:
    """One row per feed with records: how many arrive late, and by how much."""
    counts = [lateness_counts(delivery_times(spark, base, feed)).withColumn("feed", F.lit(feed)) for feed in feeds]
    return lateness_report_of(stored(reduce(DataFrame.unionByName, counts)))


_TIMES = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, seq, {'epoch_ms' if feed == 'app_events' else 'epoch_s * 1000'} AS ms FROM {feed}"
    for feed in FEEDS if feed != "access_lines")

FEED_LATENESS_SQL = f"""
WITH l AS (SELECT seq, string_split(line, ' ') AS f FROM access_lines),
t AS ({_TIMES} UNION ALL
      SELECT 'access_lines', seq, epoch_ms(try_strptime(f[4], '%d/%m/%Y:%H:%M:%S')) FROM l
      WHERE len(f) >= 7 AND try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL),
r AS (SELECT feed, seq, ms, count(*) AS n FROM t GROUP BY ALL),
d AS (SELECT feed, n, greatest(coalesce(max(ms) OVER (PARTITION BY feed ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                                        - ms, 0), 0) AS late_ms FROM r)
SELECT feed, count(*) AS records, (sum(n) - count(*))::BIGINT AS copies, count(*) FILTER (late_ms > 0) AS late,
       quantile_disc(late_ms, 0.99) AS p99_late_ms, max(late_ms) AS max_late_ms FROM d GROUP BY feed
"""
