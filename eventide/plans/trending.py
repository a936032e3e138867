"""Trending items: views per item over one-hour windows sliding by five
minutes, the top items per window, and reports built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timecols import floor_to, from_micros, local_day, micros
from eventide.operators.caps import first_per_group
from eventide.operators.ranking import SHARES, contenders, leaderboard_report, ranking_changes, reached, top_n
from eventide.operators.windows import dealt, pane_totals, sliding_counts, sliding_totals, tumbling_counts, tumbling_series
from eventide.session import stored
from eventide.sources.feeds import deliveries, load_events
from eventide.sources.sinks import delivered

SIZE, SLIDE, TOP = "1 hour", "5 minutes", 5

# Rows of the feed for each task: the tasks grow in number with the feed, not in size.
TASK_ROWS = 500_000

# SQL form of the trending-items ranking over a view named ``user_behavior``
# with item_id, behavior and ts. A pane (one slide) raises its item's count at
# the first window end that holds it and lowers it after the last one; the
# running sum is the count of each window. Only items that reach a count which
# n items are known to have are ranked. Sizes are in microseconds.
HOT_ITEMS_SQL = """
WITH views AS (
  SELECT /*+ REPARTITION({tasks}, item_id, t) */ item_id, unix_micros(ts) - pmod(unix_micros(ts), {slide}) + {slide} AS t, ts, seq
  FROM {view} WHERE behavior = 'pv' AND ts IS NOT NULL),
totals AS (SELECT item_id, t, COUNT(*) AS cnt FROM (SELECT DISTINCT * FROM views) GROUP BY item_id, t),
panes AS (SELECT /*+ REPARTITION({tasks}, item_id) */ * FROM totals),
changes AS (SELECT item_id, INLINE(ARRAY(STRUCT(t, cnt AS d), STRUCT(t + {size} AS t, -cnt AS d))) FROM panes),
runs AS (
  SELECT item_id, t, SUM(d) OVER (PARTITION BY item_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS cnt,
         LEAD(t) OVER (PARTITION BY item_id ORDER BY t) AS next_t
  FROM changes),
counts AS (SELECT item_id, cnt, EXPLODE(SEQUENCE(t, next_t - {slide}, {slide})) AS end_us FROM runs WHERE cnt > 0 AND next_t > t),
best AS (SELECT t, pmod(xxhash64(item_id), {shares}) AS share, MAX(cnt) AS cnt FROM panes GROUP BY ALL),
ends AS (SELECT EXPLODE(SEQUENCE(t, t + {size} - {slide}, {slide})) AS end_us, share, cnt FROM best),
shares AS (SELECT end_us, MAX(cnt) AS best FROM ends GROUP BY end_us, share),
reached AS (SELECT end_us, GET(SORT_ARRAY(COLLECT_LIST(best), FALSE), {n} - 1) AS least FROM shares GROUP BY end_us)
SELECT timestamp_micros(end_us) AS window_end, rank, item_id, cnt FROM (
  SELECT /*+ BROADCAST(reached) */ counts.end_us, item_id, cnt,
         ROW_NUMBER() OVER (PARTITION BY counts.end_us ORDER BY cnt DESC, item_id) AS rank
  FROM counts JOIN reached ON counts.end_us = reached.end_us WHERE least IS NULL OR cnt >= least
) WHERE rank <= {n}
"""


def page_views_of(events: DataFrame, *cols: str) -> DataFrame:
    """One row per delivered view (behaviour exactly ``pv``) with ``cols``."""
    return deliveries(events.where(F.col("behavior") == "pv").select(*cols, "ts", "seq"))


def tasks_for(events: DataFrame, held: int = 1) -> int:
    """The number of tasks that take about TASK_ROWS rows each, at least one per core. Counting a feed reads no column.

    `held` is how many rows a task holds for each row of the feed.
    """
    return max(events.sparkSession.sparkContext.defaultParallelism, -(-events.count() * held // TASK_ROWS))


def item_panes_of(events: DataFrame, slide, tasks: int, **sums: Column) -> DataFrame:
    """item_id, pane_end, cnt and the totals of ``sums``: delivered views per item and slide, all of an item in one task."""
    pane_end = floor_to("ts", slide) + F.lit(micros(slide))
    views = events.where(F.col("behavior") == "pv").select("item_id", pane_end.alias("pane_end"), "ts", "seq")
    return dealt(pane_totals(views, ["item_id"], sums, tasks), tasks, "item_id")


def item_view_counts_of(events: DataFrame, size=SIZE, slide=SLIDE) -> DataFrame:
    """item_id, window_end, cnt: views per item per sliding window."""
    panes = item_panes_of(events, slide, tasks_for(events))
    return sliding_totals(panes, ["item_id"], ["cnt"], size, slide).select("item_id", "window_end", "cnt")


def contending_items(panes: DataFrame, values: list[str], n: int, size, slide) -> DataFrame:
    """window_end, item_id and ``values`` of each window's items that can be among the ``n`` with the most of one of them."""
    counts = sliding_totals(panes, ["item_id"], values, size, slide)
    return contenders(counts, reached(panes, "pane_end", "item_id", values, n, micros(size), micros(slide)), values)


def top_items(counts: DataFrame, n: int, value: str = "cnt") -> DataFrame:
    ranked = top_n(counts, ["window_end"], [F.col(value).desc(), F.col("item_id")], n)
    return ranked.select("window_end", "rank", "item_id", F.col(value).alias("cnt"))


def hot_items_of(events: DataFrame, n: int = TOP, size=SIZE, slide=SLIDE, tasks: int | None = None) -> DataFrame:
    """window_end, rank, item_id, cnt: the n most viewed items per window,
    ties to the smaller item_id."""
    panes = item_panes_of(events, slide, tasks or tasks_for(events))
    return top_items(contending_items(panes, ["cnt"], n, size, slide), n)


def hot_items_sql_of(events: DataFrame, n: int = TOP, size=SIZE, slide=SLIDE,
                     view: str = "user_behavior") -> DataFrame:
    """The ranking declared in Spark SQL over a temp view of the feed."""
    events.select("item_id", "behavior", "ts", "seq").createOrReplaceTempView(view)
    spark = events.sparkSession
    return spark.sql(HOT_ITEMS_SQL.format(size=micros(size), slide=micros(slide), n=int(n), view=view, shares=SHARES,
                                          tasks=tasks_for(events)))


def report_header(prefix: str = "window end: ") -> F.Column:
    return F.concat(F.lit(prefix), F.date_format("window_end", "yyyy-MM-dd HH:mm:ss"))


def hot_items_report_of(events: DataFrame, n: int = TOP) -> DataFrame:
    """window_end, report: one printable leaderboard per window."""
    ranked = hot_items_of(events, n)
    line = F.format_string("NO%d: item_id = %d, count = %d", "rank", "item_id", "cnt")
    return leaderboard_report(ranked, "window_end", line, report_header())


def hot_items_by_category_of(events: DataFrame, n: int = TOP) -> DataFrame:
    """window_end, category_id, rank, item_id, cnt: top items per category."""
    views = page_views_of(events.where(F.col("category_id").isNotNull()), "category_id", "item_id")
    keys = ["category_id", "item_id"]
    # Most items of small categories are ranked, so the counts of all windows are sorted: in the tasks that add them up.
    tasks = tasks_for(events, micros(SIZE) // micros(SLIDE))
    counts = tumbling_series(tumbling_counts(views, keys, SLIDE), keys, ["category_id"], SIZE, SLIDE, tasks)
    top = top_n(counts, ["category_id", "span", "series"], [F.col("cnt").desc(), F.col("item_id")], n)
    return top.select(from_micros(F.col("span") + F.col("series")).alias("window_end"), "category_id", "rank", "item_id", "cnt")


def hot_categories_of(events: DataFrame, n: int = TOP) -> DataFrame:
    """window_end, rank, category_id, cnt: the most viewed categories."""
    views = page_views_of(events.where(F.col("category_id").isNotNull()), "category_id")
    counts = sliding_counts(views, ["category_id"], SIZE, SLIDE)
    ranked = top_n(counts, ["window_end"], [F.col("cnt").desc(), F.col("category_id")], n)
    return ranked.select("window_end", "rank", "category_id", "cnt")


def item_mean_event_time_of(events: DataFrame, size=SIZE, slide=SLIDE) -> DataFrame:
    """item_id, window_end, mean_epoch_s: integer mean view time per window."""
    panes = item_panes_of(events, slide, tasks_for(events), seconds=F.unix_seconds("ts"))
    out = sliding_totals(panes, ["item_id"], ["cnt", "seconds"], size, slide)
    return out.select("item_id", "window_end", F.expr("seconds div cnt").alias("mean_epoch_s"))


def bot_filtered_hot_items_of(events: DataFrame, max_views: int = 100, tz: str = "+08:00",
                              n: int = TOP) -> DataFrame:
    """Trending items after keeping only each user's first ``max_views`` views
    per calendar day at ``tz``, in (ts, seq) order."""
    tasks, user_hour, user_day = tasks_for(events), ["user_id", "hour"], ["user_id", "day"]
    views = events.where(F.col("behavior") == "pv").select("user_id", "item_id", "ts", "seq", local_day("ts", tz).alias("day"),
                                                          floor_to("ts", "1 hour").alias("hour"))
    # A day's first views are among the first of each of its hours; so a user with very many views does not fill one task.
    order = [F.col("ts"), F.col("seq")]
    early = first_per_group(deliveries(dealt(views, tasks, *user_hour)), [*user_hour, "day"], order, max_views)
    kept = first_per_group(dealt(early, tasks, *user_day), user_day, order, max_views)
    return hot_items_of(kept.withColumn("behavior", F.lit("pv")), n, tasks=tasks)


def ranking_changes_of(events: DataFrame, cut: int, n: int = TOP) -> DataFrame:
    """is_add, window_end, rank, item_id, cnt: changes that turn the ranking of
    views with seq < cut into the ranking of all views."""
    early = F.when(F.col("seq") < F.lit(cut), 1).otherwise(0)
    panes = item_panes_of(events, SLIDE, tasks_for(events), before=early)
    # Both rankings are of the same few items, which are found once.
    counts = stored(contending_items(panes, ["cnt", "before"], n, SIZE, SLIDE))
    return ranking_changes(top_items(counts.where("before > 0"), n, "before"), top_items(counts, n))


# Jobs over a folder of raw feeds ------------------------------------------------

def _behavior(spark: SparkSession, base: str) -> DataFrame:
    return load_events(spark, base, "user_behavior")


def item_view_counts(spark: SparkSession, base: str) -> DataFrame:
    return item_view_counts_of(_behavior(spark, base))


def hot_items(spark: SparkSession, base: str, output: str | None = None, **params) -> DataFrame:
    """The most viewed items of each sliding window, written to the new table ``output``."""
    return delivered(hot_items_of(_behavior(spark, base), **params), output, "hot-items")


def hot_items_sql(spark: SparkSession, base: str, output: str | None = None, **params) -> DataFrame:
    """The same ranking, declared in SQL, written to the new table ``output``."""
    return delivered(hot_items_sql_of(_behavior(spark, base), **params), output, "hot-items-sql")


def hot_items_report(spark: SparkSession, base: str) -> DataFrame:
    return hot_items_report_of(_behavior(spark, base))


def hot_items_by_category(spark: SparkSession, base: str) -> DataFrame:
    return hot_items_by_category_of(_behavior(spark, base))


def hot_categories(spark: SparkSession, base: str) -> DataFrame:
    return hot_categories_of(_behavior(spark, base))


def item_mean_event_time(spark: SparkSession, base: str) -> DataFrame:
    return item_mean_event_time_of(_behavior(spark, base))


def bot_filtered_hot_items(spark: SparkSession, base: str) -> DataFrame:
    return bot_filtered_hot_items_of(_behavior(spark, base))


def middle_seq(events: DataFrame) -> int:
    """The seq halfway between the feed's first and last one."""
    return events.agg(F.expr("coalesce((min(seq) + max(seq)) div 2, 0)")).first()[0]


def ranking_changes_job(spark: SparkSession, base: str, cut: int | None = None) -> DataFrame:
    """Ranking changes for an arrival cut; by default the middle of the feed."""
    events = _behavior(spark, base)
    if cut is None:
        cut = middle_seq(events)
    return ranking_changes_of(events, cut)


# DuckDB statements of the same results, used to test the jobs ------------------

# Views are delivered pv rows; a view at epoch second e lies in the windows
# ending at floor(e / 300) * 300 + 300 * k for k = 1..12.
TOP_ITEMS_PER_WINDOW_SQL = """
WITH v AS (SELECT DISTINCT item_id, epoch_s, seq FROM user_behavior WHERE behavior = 'pv'),
c AS (SELECT item_id, epoch_s - epoch_s % 300 + 300 * k AS end_s, count(*) AS cnt
      FROM v, range(1, 13) t(k) GROUP BY ALL)
SELECT make_timestamp(end_s * 1000000) AS window_end, rank, item_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, item_id) AS rank FROM c)
WHERE rank <= 5
"""

RANKING_CHANGES_SQL = """
WITH cut AS (SELECT (min(seq) + max(seq)) // 2 AS cut FROM user_behavior),
v AS (SELECT DISTINCT item_id, epoch_s, seq, seq < cut AS early FROM user_behavior, cut WHERE behavior = 'pv'),
c AS (SELECT item_id, epoch_s - epoch_s % 300 + 300 * k AS end_s, count(*) AS cnt, count(*) FILTER (early) AS before
      FROM v, range(1, 13) t(k) GROUP BY ALL),
new AS (SELECT end_s, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, item_id) AS rank, item_id, cnt FROM c QUALIFY rank <= 5),
old AS (SELECT end_s, row_number() OVER (PARTITION BY end_s ORDER BY before DESC, item_id) AS rank, item_id, before AS cnt
        FROM c WHERE before > 0 QUALIFY rank <= 5)
SELECT is_add, make_timestamp(end_s * 1000000) AS window_end, rank, item_id, cnt
FROM (SELECT true AS is_add, * FROM (FROM new EXCEPT FROM old) UNION ALL SELECT false, * FROM (FROM old EXCEPT FROM new))
"""

ITEM_VIEWS_PER_WINDOW_SQL = """
WITH v AS (SELECT DISTINCT item_id, epoch_s, seq FROM user_behavior WHERE behavior = 'pv')
SELECT item_id, make_timestamp((epoch_s - epoch_s % 300 + 300 * k) * 1000000) AS window_end,
       count(*) AS cnt
FROM v, range(1, 13) t(k) GROUP BY ALL
"""

ITEM_MEAN_VIEW_TIME_SQL = """
WITH v AS (SELECT DISTINCT item_id, epoch_s, seq FROM user_behavior WHERE behavior = 'pv')
SELECT item_id, make_timestamp((epoch_s - epoch_s % 300 + 300 * k) * 1000000) AS window_end,
       CAST(trunc(sum(epoch_s) / count(*)) AS BIGINT) AS mean_epoch_s
FROM v, range(1, 13) t(k) GROUP BY ALL
"""

TOP_ITEMS_PER_CATEGORY_SQL = """
WITH v AS (SELECT DISTINCT category_id, item_id, epoch_s, seq FROM user_behavior
           WHERE behavior = 'pv' AND category_id IS NOT NULL),
c AS (SELECT category_id, item_id, epoch_s - epoch_s % 300 + 300 * k AS end_s, count(*) AS cnt
      FROM v, range(1, 13) t(k) GROUP BY ALL)
SELECT make_timestamp(end_s * 1000000) AS window_end, category_id, rank, item_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY end_s, category_id ORDER BY cnt DESC, item_id) AS rank
  FROM c) WHERE rank <= 5
"""

TOP_CATEGORIES_PER_WINDOW_SQL = """
WITH v AS (SELECT DISTINCT category_id, epoch_s, seq FROM user_behavior
           WHERE behavior = 'pv' AND category_id IS NOT NULL),
c AS (SELECT category_id, epoch_s - epoch_s % 300 + 300 * k AS end_s, count(*) AS cnt
      FROM v, range(1, 13) t(k) GROUP BY ALL)
SELECT make_timestamp(end_s * 1000000) AS window_end, rank, category_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, category_id) AS rank FROM c)
WHERE rank <= 5
"""

TOP_ITEMS_REPORT_SQL = """
WITH v AS (SELECT DISTINCT item_id, epoch_s, seq FROM user_behavior WHERE behavior = 'pv'),
c AS (SELECT item_id, epoch_s - epoch_s % 300 + 300 * k AS end_s, count(*) AS cnt
      FROM v, range(1, 13) t(k) GROUP BY ALL),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, item_id)
                     AS rank FROM c) WHERE rank <= 5)
SELECT make_timestamp(end_s * 1000000) AS window_end,
       'window end: ' || strftime(make_timestamp(end_s * 1000000), '%Y-%m-%d %H:%M:%S') || chr(10) ||
       string_agg('NO' || rank || ': item_id = ' || item_id || ', count = ' || cnt, chr(10) ORDER BY rank)
       AS report
FROM r GROUP BY end_s
"""

# Views capped at the first 100 per user and UTC+08:00 day in (ts, seq) order.
TOP_ITEMS_CAPPED_PER_USER_SQL = """
WITH v AS (SELECT DISTINCT user_id, item_id, epoch_s, seq FROM user_behavior WHERE behavior = 'pv'),
k AS (SELECT * FROM (SELECT *, row_number() OVER (
        PARTITION BY user_id, floor((epoch_s + 28800) / 86400) ORDER BY epoch_s, seq) AS n FROM v)
      WHERE n <= 100),
c AS (SELECT item_id, epoch_s - epoch_s % 300 + 300 * k AS end_s, count(*) AS cnt
      FROM k, range(1, 13) t(k) GROUP BY ALL)
SELECT make_timestamp(end_s * 1000000) AS window_end, rank, item_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, item_id) AS rank FROM c)
WHERE rank <= 5
"""
