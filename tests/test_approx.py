"""Approximate distinct counts stay within 5 % of the exact count everywhere."""

import os

from eventide.compare import duckdb_rows
from eventide.plans import marketing, traffic, weblog

from rows import BASE, behavior


def _within(approx_rows, exact_rows, tolerance=0.05):
    exact = {tuple(r[:-1]): r[-1] for r in exact_rows}
    approx = {tuple(r[:-1]): r[-1] for r in approx_rows}
    assert set(exact) == set(approx)
    for key, value in exact.items():
        assert abs(approx[key] - value) <= tolerance * value, (key, approx[key], value)


def test_unique_visitors_approx(spark, sf001):
    rows = [tuple(r) for r in traffic.unique_visitors_approx(spark, sf001).collect()]
    exact = [tuple(r) for r in traffic.unique_visitors(spark, sf001).collect()]
    _within(rows, exact)


def test_unique_users_by_channel_approx(spark, sf001):
    rows = [tuple(r) for r in marketing.unique_users_by_channel_approx(spark, sf001).collect()]
    exact = [tuple(r) for r in marketing.unique_users_by_channel(spark, sf001).collect()]
    _within(rows, exact)


def test_unique_ips_hourly_approx(spark, sf001):
    rows = [tuple(r) for r in weblog.unique_ips_hourly_approx(spark, sf001).collect()]
    exact_sql = weblog.DISTINCT_IPS_PER_HOUR_SQL
    exact = [(r[0], r[1]) for r in duckdb_rows(sf001, exact_sql)]
    import datetime as dt
    rows = [(r[0].replace(tzinfo=None) if isinstance(r[0], dt.datetime) else r[0], r[1]) for r in rows]
    _within(rows, exact)


def test_bitmap_never_exceeds_exact(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    bitmap = dict(traffic.unique_visitors_bitmap(spark, base).collect())
    exact = dict(traffic.unique_visitors(spark, base).collect())
    assert set(bitmap) == set(exact)
    assert all(bitmap[k] <= exact[k] for k in exact)


def test_days_and_weeks_come_from_the_stored_sketches(spark, sf001, scratch):
    found = traffic.unique_visitors_rollup(spark, sf001, f"{scratch}/out")
    rows = [(r["period"], r["period_start"].replace(tzinfo=None), r["uv"]) for r in found.collect()]
    _within(rows, duckdb_rows(sf001, """
        WITH v AS (SELECT user_id, make_timestamp(epoch_s * 1000000) AS ts FROM user_behavior WHERE behavior = 'pv')
        SELECT p, date_trunc(p, ts)::TIMESTAMP AS period_start, count(DISTINCT user_id)
        FROM v, (SELECT unnest(['hour', 'day', 'week']) AS p) GROUP BY ALL"""))
    hours = spark.read.parquet(f"{scratch}/out/hours")
    assert hours.selectExpr("max(octet_length(sketch)) AS n").first()["n"] < 40_000
    again = traffic.visitors_per_period_of(hours.union(hours))
    assert sorted(map(str, again.collect())) == sorted(map(str, found.collect()))


def test_a_visitor_takes_one_word_of_the_bitmap(spark):
    views = behavior(spark, [(user, 1, 1, "pv", BASE, user) for user in range(1000, 1100)])
    counted = traffic.unique_visitors_bitmap_of(views)
    assert "bitmap_construct_agg" not in counted._jdf.queryExecution().optimizedPlan().toString()  # 4 KB for each
    assert counted.first()["uv"] == 100
