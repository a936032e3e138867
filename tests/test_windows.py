"""The sliding-window plans agree, and counts sum to rows times windows."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators.windows import sliding_counts
from eventide.operators.lateness import prior_max
from eventide.plans import trending

from rows import BASE, behavior


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 4000)), min_size=1, max_size=40),
       st.sampled_from([(600, 5), (3600, 300), (60, 10)]))
def test_expand_and_runs_agree(spark, events, window):
    size, slide = window
    df = spark.createDataFrame([(k, BASE + t) for k, t in events], "k int, e long") \
        .withColumn("ts", F.timestamp_seconds("e"))
    a = sorted(map(tuple, sliding_counts(df, ["k"], size, slide, method="expand").collect()))
    b = sorted(map(tuple, sliding_counts(df, ["k"], size, slide, method="runs").collect()))
    assert a == b
    assert sum(r[-1] for r in b) == len(events) * (size // slide)


def test_prior_max_small_buckets(spark):
    rows = [(i, BASE + t) for i, t in enumerate([5, 3, 9, 1, 9, 12, 0, 4])]
    df = spark.createDataFrame(rows, "seq long, e long").withColumn("ts", F.timestamp_seconds("e"))
    got = dict(prior_max(df, bucket_width=3).select("seq", F.unix_seconds("prior_max") - BASE).collect())
    best, expected = None, {}
    for s, e in rows:
        expected[s] = None if best is None else best - BASE
        best = e if best is None else max(best, e)
    assert got == expected


@pytest.mark.parametrize("job", [
    trending.hot_items_of, trending.hot_items_sql_of, trending.hot_items_report_of, trending.item_view_counts_of,
    trending.item_mean_event_time_of, trending.hot_items_by_category_of, trending.bot_filtered_hot_items_of,
    lambda views: trending.ranking_changes_of(views, 3)])
def test_views_are_not_copied_into_their_windows(spark, job):
    found = job(behavior(spark, [(1, item, 1, "pv", BASE + 400 * item, item) for item in range(6)]))
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.count() > 0


@pytest.mark.parametrize("job", [
    trending.item_mean_event_time_of,
    trending.item_view_counts_of,
    trending.hot_items_of,
    trending.hot_items_report_of,
    trending.hot_items_sql_of,
    lambda views: trending.ranking_changes_of(views, 20),
    trending.bot_filtered_hot_items_of,
])
def test_a_longer_feed_takes_more_tasks(spark, monkeypatch, job):
    kept = []
    monkeypatch.setattr(trending, "TASK_ROWS", 1)
    monkeypatch.setattr(trending, "stored", lambda rows: kept.append(rows) or rows)
    found = job(behavior(spark, [(1, n % 7, 1, "pv", BASE + 400 * n, n) for n in range(37)]))
    plan = "".join(df._jdf.queryExecution().optimizedPlan().toString() for df in [found, *kept])
    assert re.search(r"RepartitionByExpression \[item_id#\d+L, \w+#\d+L\], 37", plan)
    assert re.search(r"RepartitionByExpression \[item_id#\d+L\], 37", plan)


def test_a_view_that_leaves_as_another_comes(spark):
    # Item 1 is seen again exactly one hour later, item 2 twice in one pane and once after a gap.
    views = [(1, 1, 1, "pv", BASE, 0), (1, 1, 1, "pv", BASE + 3600, 1), (2, 2, 1, "pv", BASE, 2), (2, 2, 1, "pv", BASE + 299, 3),
             (2, 2, 1, "pv", BASE + 299, 3), (2, 2, 1, "pv", BASE + 9000, 4)]
    expected = Counter((item, time - time % 300 + 300 * k) for _, item, _, _, time, _ in set(views) for k in range(1, 13))
    got = trending.item_view_counts_of(behavior(spark, views)).select("item_id", F.unix_seconds("window_end"), "cnt").collect()
    assert sorted(map(tuple, got)) == sorted((*key, n) for key, n in expected.items())
