"""App-market jobs: events per channel and behaviour over one-day windows
sliding by five seconds (17,280 windows per event), daily totals and distinct
users per channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.timecols import local_day
from eventide.operators.windows import sliding_counts
from eventide.sources.feeds import deliveries, load_events
from eventide.sources.sinks import delivered

SIZE, SLIDE = "1 day", "5 seconds"


def market_channel_counts_of(events: DataFrame, size=SIZE, slide=SLIDE) -> DataFrame:
    """window_start, window_end, channel, behavior, cnt for events other than
    uninstalls (a null behaviour is kept; nulls form their own groups)."""
    kept = deliveries(events.where(~F.col("behavior").eqNullSafe("uninstall"))
                      .select("channel", "behavior", "ts", "seq"))
    out = sliding_counts(kept, ["channel", "behavior"], size, slide, with_start=True)
    return out.select("window_start", "window_end", "channel", "behavior", "cnt")


def market_channel_daily_totals_of(events: DataFrame) -> DataFrame:
    rows = deliveries(events.select("channel", "behavior", "ts", "seq"))
    return (rows.groupBy(local_day("ts").alias("day"), "channel", "behavior")
            .agg(F.count(F.lit(1)).alias("cnt")))


def unique_users_by_channel_of(events: DataFrame) -> DataFrame:
    rows = deliveries(events.select("user_id", "channel", "ts", "seq"))
    return (rows.groupBy(local_day("ts").alias("day"), "channel")
            .agg(F.count_distinct("user_id").alias("users")))


def unique_users_by_channel_approx_of(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate per day and channel, fixed memory per group."""
    rows = deliveries(events.select("user_id", "channel", "ts", "seq"))
    return (rows.groupBy(local_day("ts").alias("day"), "channel")
            .agg(F.approx_count_distinct("user_id", rsd).alias("users")))


def _app(spark: SparkSession, base: str) -> DataFrame:
    return load_events(spark, base, "app_events")


def market_channel_counts(spark: SparkSession, base: str, output: str | None = None, **params) -> DataFrame:
    """App-market events per channel and behaviour in each sliding day, written to the new table ``output``."""
    return delivered(market_channel_counts_of(_app(spark, base), **params), output, "market-channel-counts")


def market_channel_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    return market_channel_daily_totals_of(_app(spark, base))


def unique_users_by_channel(spark: SparkSession, base: str) -> DataFrame:
    return unique_users_by_channel_of(_app(spark, base))


def unique_users_by_channel_approx(spark: SparkSession, base: str) -> DataFrame:
    return unique_users_by_channel_approx_of(_app(spark, base))


# DuckDB statements of the same results, used to test the jobs ------------------

# Window ends are multiples of 5 s after the event: pane + 5 s * k, k = 1..17280.
CHANNEL_BEHAVIOR_PER_DAY_WINDOW_SQL = """
WITH k AS (SELECT DISTINCT channel, behavior, epoch_ms, seq FROM app_events
           WHERE behavior IS DISTINCT FROM 'uninstall'),
c AS (SELECT channel, behavior, epoch_ms - epoch_ms % 5000 + 5000 * j AS end_ms, count(*) AS cnt
      FROM k, range(1, 17281) t(j) GROUP BY ALL)
SELECT make_timestamp((end_ms - 86400000) * 1000) AS window_start,
       make_timestamp(end_ms * 1000) AS window_end, channel, behavior, cnt FROM c
"""

CHANNEL_BEHAVIOR_PER_DAY_SQL = """
SELECT CAST(make_timestamp(epoch_ms * 1000) AS DATE) AS day, channel, behavior, count(*) AS cnt
FROM (SELECT DISTINCT channel, behavior, epoch_ms, seq FROM app_events) GROUP BY ALL
"""

USERS_PER_DAY_AND_CHANNEL_SQL = """
SELECT CAST(make_timestamp(epoch_ms * 1000) AS DATE) AS day, channel, count(DISTINCT user_id) AS users
FROM (SELECT DISTINCT user_id, channel, epoch_ms, seq FROM app_events) GROUP BY ALL
"""


FUNNEL = (("view", "viewed"), ("download", "downloaded"), ("install", "installed"), ("uninstall", "uninstalled"))


def channel_funnel_daily_of(events: DataFrame) -> DataFrame:
    """Per day and channel, the users that reach each stage of :data:`FUNNEL` in order.

    One running maximum per stage over a user's events of the day tells
    whether the stage before was reached earlier; all use the same sort.
    """
    rows = deliveries(events.select("user_id", "behavior", "channel", "ts", "seq")).withColumn("day", local_day("ts"))
    earlier = Window.partitionBy("day", "channel", "user_id").orderBy("ts", "seq").rowsBetween(
        Window.unboundedPreceding, -1)
    before = None
    for behavior, reached in FUNNEL:
        here = F.coalesce(F.col("behavior") == behavior, F.lit(False))
        rows = rows.withColumn(reached, here if before is None else here & F.coalesce(
            F.max(before).over(earlier), F.lit(False)))
        before = reached
    stages = [reached for _, reached in FUNNEL]
    users = rows.groupBy("day", "channel", "user_id").agg(*(F.max(s).alias(s) for s in stages))
    return users.groupBy("day", "channel").agg(*(F.count_if(s).alias(s) for s in stages))


def channel_funnel_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many users go from view to download, install and uninstall, per day and channel."""
    return channel_funnel_daily_of(load_events(spark, sf_dir, "app_events"))


CHANNEL_FUNNEL_PER_DAY_SQL = """
WITH e AS (SELECT DISTINCT user_id, behavior, channel, epoch_ms, seq,
  (make_timestamp(epoch_ms * 1000))::DATE AS day FROM app_events),
v AS (SELECT day, channel, user_id, min((epoch_ms, seq)) AS at FROM e WHERE behavior = 'view' GROUP BY ALL),
d AS (SELECT e.day, e.channel, e.user_id, min((epoch_ms, seq)) AS at FROM e JOIN v ON e.day = v.day AND
  e.user_id = v.user_id AND e.channel IS NOT DISTINCT FROM v.channel
  WHERE behavior = 'download' AND (epoch_ms, seq) > v.at GROUP BY ALL),
i AS (SELECT e.day, e.channel, e.user_id, min((epoch_ms, seq)) AS at FROM e JOIN d ON e.day = d.day AND
  e.user_id = d.user_id AND e.channel IS NOT DISTINCT FROM d.channel
  WHERE behavior = 'install' AND (epoch_ms, seq) > d.at GROUP BY ALL),
u AS (SELECT e.day, e.channel, e.user_id, min((epoch_ms, seq)) AS at FROM e JOIN i ON e.day = i.day AND
  e.user_id = i.user_id AND e.channel IS NOT DISTINCT FROM i.channel
  WHERE behavior = 'uninstall' AND (epoch_ms, seq) > i.at GROUP BY ALL),
reached AS (SELECT day, channel, 0 AS stage FROM e UNION ALL SELECT day, channel, 1 FROM v
  UNION ALL SELECT day, channel, 2 FROM d UNION ALL SELECT day, channel, 3 FROM i UNION ALL SELECT day, channel, 4 FROM u)
SELECT day, channel, count(*) FILTER (stage = 1) AS viewed, count(*) FILTER (stage = 2) AS downloaded,
  count(*) FILTER (stage = 3) AS installed, count(*) FILTER (stage = 4) AS uninstalled
FROM reached GROUP BY day, channel
"""


def install_attribution_of(events: DataFrame) -> DataFrame:
    """day, channel, first_touch, last_touch and shared: what each channel contributed to the new installs of a day.

    An install's touches are the user's earlier views, or the install itself
    without any; only a user's first install counts. `shared` adds up the
    fraction of each install's touches that lie in the channel.
    """
    rows = deliveries(events.where(F.col("behavior").isin("view", "install")).select("user_id", "behavior", "channel", "ts", "seq"))
    at = F.struct("ts", "seq", "channel")
    installs = rows.where("behavior = 'install'").groupBy("user_id").agg(F.min(at).alias("install"))
    views = rows.where("behavior = 'view'").join(installs, "user_id").where(
        F.struct("ts", "seq") < F.struct("install.ts", "install.seq")).select("user_id", at.alias("touch"))
    # The install stands in for its views where there are none.
    touches = installs.select("user_id", "install").join(views, "user_id", "left").select(
        "user_id", local_day("install.ts").alias("day"), F.coalesce("touch", "install").alias("touch"))
    users = touches.groupBy("user_id").agg(F.count("*").alias("all"), F.min("touch").alias("first"), F.max("touch").alias("last"))
    parts = touches.groupBy("user_id", "day", F.col("touch.channel").alias("channel")).agg(F.count("*").alias("n")).join(users, "user_id")
    return parts.groupBy("day", "channel").agg(
        F.count_if(F.col("first.channel").eqNullSafe(F.col("channel"))).alias("first_touch"),
        F.count_if(F.col("last.channel").eqNullSafe(F.col("channel"))).alias("last_touch"),
        F.sum(F.col("n") / F.col("all")).alias("shared"))


def install_attribution(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Which channels earned each day's new installs, written to the new table `output`."""
    return delivered(install_attribution_of(load_events(spark, sf_dir, "app_events")), output, "install-attribution")


INSTALL_ATTRIBUTION_SQL = """
WITH e AS (SELECT DISTINCT * FROM app_events WHERE behavior IN ('view', 'install')),
i AS (SELECT user_id, min((epoch_ms, seq)) AS installed, arg_min(coalesce(channel, '-'), (epoch_ms, seq)) AS channel
      FROM e WHERE behavior = 'install' GROUP BY ALL),
t AS (SELECT user_id, i.installed, coalesce(e.channel, '-') AS channel, (epoch_ms, seq) AS touched FROM i JOIN e USING (user_id)
      WHERE behavior = 'view' AND (epoch_ms, seq) < i.installed
      UNION ALL SELECT user_id, installed, channel, installed FROM i WHERE NOT EXISTS (
        SELECT 1 FROM e WHERE e.user_id = i.user_id AND behavior = 'view' AND (epoch_ms, seq) < i.installed)),
u AS (SELECT make_timestamp(installed[1] * 1000)::DATE AS day, channel,
             (row_number() OVER (PARTITION BY user_id ORDER BY touched) = 1)::INT AS f,
             (row_number() OVER (PARTITION BY user_id ORDER BY touched DESC) = 1)::INT AS l,
             1 / count(*) OVER (PARTITION BY user_id) AS share FROM t)
SELECT day, nullif(channel, '-') AS channel, sum(f)::BIGINT AS first_touch, sum(l)::BIGINT AS last_touch, sum(share) AS shared
FROM u GROUP BY ALL
"""
