"""Ad-click jobs: the daily click cap against click fraud, blacklist warnings,
clicks per province over one-hour windows sliding by five seconds (720 windows
per click), top ads per province and daily blacklist summaries.

The cap keeps each user's first ``max_clicks`` clicks on an ad per calendar
day at ``tz``; click ``max_clicks + 1`` raises the only warning. Ranking a
user-ad-day group is a ``row_number`` filter, which Spark plans as a
``WindowGroupLimit``: a bot's group with millions of clicks ships at most
``max_clicks + 1`` rows per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timecols import local_day
from eventide.operators.caps import first_per_group, kth_per_group
from eventide.operators.ranking import top_n
from eventide.operators.windows import sliding_counts
from eventide.sources.feeds import deliveries, load_events
from eventide.sources.sinks import delivered, new_output

MAX_CLICKS, TZ = 100, "+08:00"
WARNING = "Click ad over 100 times today."
CLICK_COLUMNS = ["user_id", "ad_id", "province", "city", "ts", "seq"]
GROUP = ["user_id", "ad_id", "day"]


def _order(by: str):
    if by == "time":
        return [F.col("ts"), F.col("seq")]
    if by == "arrival":
        return [F.col("seq")]
    raise ValueError("order must be 'time' or 'arrival'")


def clicks_with_day(clicks: DataFrame, tz: str = TZ) -> DataFrame:
    return deliveries(clicks.select(*CLICK_COLUMNS)).withColumn("day", local_day("ts", tz))


def filter_ad_clicks_of(clicks: DataFrame, max_clicks: int = MAX_CLICKS, tz: str = TZ,
                        order: str = "time") -> DataFrame:
    """Passing clicks: the first ``max_clicks`` per user, ad and day."""
    rows = clicks_with_day(clicks, tz)
    return first_per_group(rows, GROUP, _order(order), max_clicks).select(*CLICK_COLUMNS)


def ad_blacklist_of(clicks: DataFrame, max_clicks: int = MAX_CLICKS, tz: str = TZ,
                    order: str = "time", message: str = WARNING) -> DataFrame:
    """user_id, ad_id, msg, day, ts, seq: one warning per group, at the first
    blocked click."""
    rows = clicks_with_day(clicks, tz)
    first_blocked = kth_per_group(rows, GROUP, _order(order), max_clicks + 1)
    return first_blocked.select("user_id", "ad_id", F.lit(message).alias("msg"), "day", "ts", "seq")


def ad_clicks_by_province_of(clicks: DataFrame, size="1 hour", slide="5 seconds",
                             max_clicks: int = MAX_CLICKS, tz: str = TZ) -> DataFrame:
    """window_end, province, cnt over passing clicks."""
    passing = filter_ad_clicks_of(clicks, max_clicks, tz)
    out = sliding_counts(passing.select("province", "ts"), ["province"], size, slide)
    return out.select("window_end", "province", "cnt")


def hot_ads_by_province_of(clicks: DataFrame, n: int = 3, max_clicks: int = MAX_CLICKS,
                           tz: str = TZ) -> DataFrame:
    """day, province, rank, ad_id, cnt: most clicked ads per province and day."""
    passing = filter_ad_clicks_of(clicks, max_clicks, tz).withColumn("day", local_day("ts", tz))
    counts = passing.groupBy("day", "province", "ad_id").agg(F.count(F.lit(1)).alias("cnt"))
    ranked = top_n(counts, ["day", "province"], [F.col("cnt").desc(), F.col("ad_id")], n)
    return ranked.select("day", "province", "rank", "ad_id", "cnt")


def blacklist_daily_summary_of(clicks: DataFrame, max_clicks: int = MAX_CLICKS,
                               tz: str = TZ) -> DataFrame:
    """day, passed, blocked, pairs. Which clicks pass does not change how many
    do, so this needs only the click count per user, ad and day."""
    per_group = clicks_with_day(clicks, tz).groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"))
    return per_group.groupBy("day").agg(
        F.sum(F.least("n", F.lit(max_clicks))).cast("long").alias("passed"),
        F.sum(F.greatest(F.col("n") - max_clicks, F.lit(0))).cast("long").alias("blocked"),
        F.count_if(F.col("n") > max_clicks).alias("pairs"))


def _clicks(spark: SparkSession, base: str) -> DataFrame:
    return load_events(spark, base, "ad_clicks")


def filter_ad_clicks(spark: SparkSession, base: str) -> DataFrame:
    return filter_ad_clicks_of(_clicks(spark, base))


def filter_ad_clicks_arrival(spark: SparkSession, base: str) -> DataFrame:
    return filter_ad_clicks_of(_clicks(spark, base), order="arrival")


def ad_blacklist(spark: SparkSession, base: str) -> DataFrame:
    return ad_blacklist_of(_clicks(spark, base))


def ad_clicks_by_province(spark: SparkSession, base: str, output: str | None = None, **params) -> DataFrame:
    """Passing clicks per province and window, written to ``<output>/counts``; warnings go to ``<output>/warnings``."""
    folder = new_output(spark, output, "ad-clicks-by-province")
    cap = {name: value for name, value in params.items() if name in ("max_clicks", "tz")}
    delivered(ad_blacklist_of(_clicks(spark, base), **cap), f"{folder}/warnings", "warnings")
    return delivered(ad_clicks_by_province_of(_clicks(spark, base), **params), f"{folder}/counts", "counts")


def hot_ads_by_province(spark: SparkSession, base: str) -> DataFrame:
    return hot_ads_by_province_of(_clicks(spark, base))


def blacklist_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    return blacklist_daily_summary_of(_clicks(spark, base))


# DuckDB statements of the same results, used to test the jobs ------------------

_NUMBERED = """
WITH c AS (SELECT DISTINCT user_id, ad_id, province, city, epoch_s, seq FROM ad_clicks),
n AS (SELECT *, CAST(floor((epoch_s + 28800) / 86400) AS INTEGER) AS dn,
             row_number() OVER (PARTITION BY user_id, ad_id, floor((epoch_s + 28800) / 86400)
                                ORDER BY {order}) AS n FROM c)
"""

PASSING_CLICKS_SQL = _NUMBERED.format(order="epoch_s, seq") + """
SELECT user_id, ad_id, province, city, make_timestamp(epoch_s * 1000000) AS ts, seq FROM n WHERE n <= 100
"""

PASSING_CLICKS_BY_ARRIVAL_SQL = _NUMBERED.format(order="seq") + """
SELECT user_id, ad_id, province, city, make_timestamp(epoch_s * 1000000) AS ts, seq FROM n WHERE n <= 100
"""

CLICK_CAP_WARNINGS_SQL = _NUMBERED.format(order="epoch_s, seq") + """
SELECT user_id, ad_id, 'Click ad over 100 times today.' AS msg, DATE '1970-01-01' + dn AS day,
       make_timestamp(epoch_s * 1000000) AS ts, seq FROM n WHERE n = 101
"""

PASSING_CLICKS_PER_PROVINCE_WINDOW_SQL = _NUMBERED.format(order="epoch_s, seq") + """
SELECT make_timestamp((epoch_s - epoch_s % 5 + 5 * k) * 1000000) AS window_end, province, count(*) AS cnt
FROM n, range(1, 721) t(k) WHERE n <= 100 GROUP BY ALL
"""

TOP_ADS_PER_PROVINCE_DAY_SQL = _NUMBERED.format(order="epoch_s, seq") + """
SELECT day, province, rank, ad_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY day, province ORDER BY cnt DESC, ad_id) AS rank FROM (
    SELECT DATE '1970-01-01' + dn AS day, province, ad_id, count(*) AS cnt FROM n WHERE n <= 100
    GROUP BY ALL)) WHERE rank <= 3
"""

CLICK_CAP_PER_DAY_SQL = _NUMBERED.format(order="epoch_s, seq") + """
SELECT DATE '1970-01-01' + dn AS day, count(*) FILTER (WHERE n <= 100) AS passed,
       count(*) FILTER (WHERE n > 100) AS blocked,
       count(DISTINCT (user_id, ad_id)) FILTER (WHERE n > 100) AS pairs
FROM n GROUP BY ALL
"""
