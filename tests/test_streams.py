"""Stream jobs against DuckDB statements of their results, over one micro-batch
and over many, and across a stop and restart in the middle of a feed."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from eventide.compare import diff, duckdb_rows, spark_rows
from eventide.functions.hashing import bitmap_offset
from eventide.plans import ads, logins, payments, streams, weblog
from eventide.sources.feeds import ad_click_events
from eventide.streaming.arrivals import note_arrivals
from eventide.streaming.buckets import DailyCounts
from rows import BASE, raw

ONE_BATCH = [
    (streams.page_views_stream, streams.ON_TIME_VIEWS_PER_HOUR_SQL),
    (streams.unique_visitors_stream, streams.ON_TIME_VISITORS_PER_HOUR_SQL),
    (streams.hot_items_stream, streams.ON_TIME_TOP_ITEMS_PER_WINDOW_SQL),
    (streams.unique_visitors_bitmap_stream, streams.ON_TIME_BITMAP_VISITORS_PER_HOUR_SQL),
    (streams.match_payments_stream, payments.PAYMENT_RECEIPT_PAIRS_SQL),
    (streams.ad_click_filter_stream, ads.PASSING_CLICKS_BY_ARRIVAL_SQL),
    (streams.ad_clicks_by_province_stream, streams.ON_TIME_PASSING_CLICKS_PER_PROVINCE_WINDOW_SQL),
    (streams.login_fail_pairs_stream, logins.ADJACENT_FAILURES_BY_ARRIVAL_SQL),
    (streams.hot_pages_stream, weblog.TOP_URLS_PER_WINDOW_SQL),
    (streams.order_timeouts_stream, streams.ON_TIME_ORDER_TIMEOUTS_SQL),
    (streams.login_fail_pattern_stream, streams.ON_TIME_THREE_FAILURES_SQL),
    (streams.upsert_latest_visitor_counts, streams.LATEST_BITMAP_VISITORS_PER_HOUR_SQL),
    (streams.reconcile_payments_stream, payments.RECONCILED_PAYMENTS_SQL),
    (streams.login_fail_bursts_stream, streams.ON_TIME_FAILURE_BURSTS_SQL),
]


def _base(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", ONE_BATCH, ids=[c[0].__name__ for c in ONE_BATCH])
def test_stream_matches_oracle(spark, job, sql, scale):
    base = _base(scale)
    assert diff(spark_rows(job(spark, base)), duckdb_rows(base, sql)) == ""


def test_fine_sliding_stream_goes_on_after_a_stop(spark, scratch):
    base, growing, out = _base("sf0.001"), f"{scratch}/feed", f"{scratch}/out"
    full = split_feed(base, f"{scratch}/all", "app_events", 6)
    files = sorted(os.listdir(f"{full}/app_events.parquet"))
    land(full, growing, "app_events", files[:3])
    first = streams.market_channel_counts_stream(spark, growing, out, ended=False, max_files_per_trigger=1).count()
    land(full, growing, "app_events", files[3:])
    result = spark_rows(streams.market_channel_counts_stream(spark, growing, out, max_files_per_trigger=2))
    assert 0 < first < len(result)
    expected = duckdb_rows(base, streams.ON_TIME_CHANNEL_BEHAVIOR_PER_DAY_WINDOW_SQL)
    assert diff(result, expected) == ""


def split_feed(source: str, folder: str, name: str, parts: int) -> str:
    """Copies feed ``name`` into ``folder/name.parquet/`` as ``parts`` files cut
    at seq boundaries, with increasing modification times so the file source
    takes them in seq order. Returns ``folder``."""
    table = pq.read_table(f"{source}/{name}.parquet").sort_by("seq")
    target = os.path.join(folder, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        path = os.path.join(target, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_000_000 + i * 10, 1_000_000 + i * 10))
    return folder


WINDOW_JOBS = [
    (streams.page_views_stream, streams.ON_TIME_VIEWS_PER_HOUR_SQL),
    (streams.unique_visitors_stream, streams.ON_TIME_VISITORS_PER_HOUR_SQL),
]


def _behavior_stream(spark, folder, cols, files_per_batch):
    stream = streams.feed_stream(spark, folder, "user_behavior", "user_id", "item_id", "behavior",
                                 max_files_per_trigger=files_per_batch)
    stream = stream.withColumn("offset", bitmap_offset("user_id"))
    return stream.select(*cols, "ts", "seq")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", WINDOW_JOBS, ids=[c[0].__name__ for c in WINDOW_JOBS])
def test_window_jobs_go_on_after_a_stop(spark, scratch, job, sql, scale):
    """Half the files, a stop, then the rest: the same rows as one full run, each once."""
    source, growing, out = _base(scale), f"{scratch}/feed", f"{scratch}/out"
    full = split_feed(source, f"{scratch}/all", "user_behavior", 6)
    files = sorted(os.listdir(f"{full}/user_behavior.parquet"))
    land(full, growing, "user_behavior", files[:3])
    first = job(spark, growing, out, ended=False, max_files_per_trigger=1).count()
    open_windows = spark.read.format("statestore").load(f"{out}/checkpoints/windows").select("key.window_end").distinct().count()
    assert 0 < open_windows <= 13  # the state does not grow with the feed
    land(full, growing, "user_behavior", files[3:])
    result = job(spark, growing, out, max_files_per_trigger=2)
    assert 0 < first < result.count()
    assert diff(spark_rows(result), duckdb_rows(source, sql)) == ""


def test_window_jobs_repeat_an_unfinished_batch(spark, scratch):
    """A stop after a batch was written, but before Spark recorded it."""
    source, out = _base("sf0.001"), f"{scratch}/out"
    folder = split_feed(source, f"{scratch}/feed", "user_behavior", 3)
    note_arrivals(streams.feed_stream(spark, folder, "user_behavior", "behavior", max_files_per_trigger=1), out)
    shutil.copytree(out, f"{scratch}/stopped", ignore=lambda path, names: [
        n for n in names if path.endswith("arrivals/commits") and n.strip(".").startswith("2")])
    result = streams.page_views_stream(spark, folder, f"{scratch}/stopped")
    assert diff(spark_rows(result), duckdb_rows(source, streams.ON_TIME_VIEWS_PER_HOUR_SQL)) == ""


def _click_stream(spark, folder):
    return streams.feed_stream(spark, folder, "ad_clicks", "user_id", "ad_id", "province", "city",
                               max_files_per_trigger=1)


def test_payments_two_days_late_still_find_their_receipts(spark):
    """Made-up payments: those of the second file lie two days before the first file's."""
    folder = tempfile.mkdtemp(prefix="eventide-feed-")
    new, old = BASE + 3 * 86400, BASE + 86400
    for pays, recs in [([(1, "pay", "a", new, 1)], [("a", "wechat", new + 1, 1)]),
                       ([(2, "pay", "b", old, 2), (3, "pay", "c", old, 3)], [("b", "alipay", old + 2, 2)])]:
        raw(spark, "order_events", pays).coalesce(1).write.mode("append").parquet(f"{folder}/order_events.parquet")
        raw(spark, "receipts", recs).coalesce(1).write.mode("append").parquet(f"{folder}/receipts.parquet")
    pairs = streams.match_payments_stream(spark, folder, max_files_per_trigger=1)
    assert sorted(r["tx_id"] for r in pairs.collect()) == ["a", "b"]
    found = streams.reconcile_payments_stream(spark, folder, max_files_per_trigger=1)
    assert sorted((r["tx_id"], r["status"]) for r in found.collect()) == [
        ("a", "matched"), ("b", "matched"), ("c", "unmatched_payment")]


def land(full: str, growing: str, feed: str, names) -> None:
    """Copies files of a split feed into another folder, as if they arrived now."""
    os.makedirs(os.path.join(growing, f"{feed}.parquet"), exist_ok=True)
    for name in names:
        shutil.copy2(os.path.join(full, f"{feed}.parquet", name), os.path.join(growing, f"{feed}.parquet", name))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_click_filter_goes_on_after_a_stop(spark, scale, scratch):
    source, growing, out = _base(scale), f"{scratch}/feed", f"{scratch}/out"
    full = split_feed(source, f"{scratch}/all", "ad_clicks", 8)
    files = sorted(os.listdir(f"{full}/ad_clicks.parquet"))
    land(full, growing, "ad_clicks", files[:5])
    first = streams.ad_click_filter_stream(spark, growing, out, max_files_per_trigger=2).count()
    land(full, growing, "ad_clicks", files[5:])
    result = streams.ad_click_filter_stream(spark, growing, out, max_files_per_trigger=1)
    assert 0 < first < result.count()
    assert diff(spark_rows(result), duckdb_rows(source, ads.PASSING_CLICKS_BY_ARRIVAL_SQL)) == ""
    clicks = ad_click_events(spark.read.parquet(f"{source}/ad_clicks.parquet"))
    expected = ads.ad_blacklist_of(clicks, order="arrival")
    assert diff(spark_rows(streams.ad_click_warnings(spark, out)), spark_rows(expected)) == ""
    # Counters of days that are long over are gone: the state does not grow with the feed.
    state = spark.read.format("statestore").option("stateVarName", "bucket").load(f"{out}/checkpoint")
    tables = [DailyCounts(100, 0).unpack((r["rows"],)) for r in state.select("value.rows").collect()]
    days = {day for table in tables for day in table["day"]}
    assert days and max(days) - min(days) <= 2


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_order_status_goes_on_after_a_stop(spark, scale, scratch):
    source, growing, out = _base(scale), f"{scratch}/feed", f"{scratch}/out"
    full = split_feed(source, f"{scratch}/all", "order_events", 7)
    files = sorted(os.listdir(f"{full}/order_events.parquet"))
    land(full, growing, "order_events", files[:4])
    streams.order_payment_status_stream(spark, growing, out, max_files_per_trigger=1)
    land(full, growing, "order_events", files[4:])
    result = streams.order_payment_status_stream(spark, growing, out, max_files_per_trigger=2)
    assert diff(spark_rows(result), duckdb_rows(source, payments.ORDER_STATUS_SQL)) == ""
    open_orders = result.count() - spark.read.parquet(f"{out}/rows").count()
    assert 0 < open_orders < result.count() / 2


def test_a_payment_long_after_the_deadline_counts_by_itself(spark, scratch):
    """Made-up orders: order 1 is reported before its payment arrives."""
    hour = 3600
    events = [[(1, "create", None, BASE, 1), (2, "create", None, BASE + hour, 2)], [(2, "pay", "b", BASE + hour + 60, 3)],
              [(4, "create", None, BASE + 9 * hour, 4)], [(1, "pay", "a", BASE + 9 * hour, 5)]]
    for i, rows in enumerate(events):
        raw(spark, "order_events", rows).coalesce(1).write.mode("append").parquet(f"{scratch}/order_events.parquet")
        found = streams.order_payment_status_stream(spark, scratch, f"{scratch}/out", grace="1 hour", delay="1 hour")
    assert sorted((r["order_id"], r["status"]) for r in found.collect()) == [
        (1, "pay_without_create"), (1, "timeout"), (2, "paid"), (4, "timeout")]


RESUMED = [(streams.hot_items_stream, "user_behavior", streams.ON_TIME_TOP_ITEMS_PER_WINDOW_SQL),
           (streams.login_fail_pairs_stream, "logins", logins.ADJACENT_FAILURES_BY_ARRIVAL_SQL),
           (streams.order_timeouts_stream, "order_events", streams.ON_TIME_ORDER_TIMEOUTS_SQL)]


@pytest.mark.parametrize("job,feed,sql", RESUMED, ids=[c[0].__name__ for c in RESUMED])
def test_jobs_go_on_in_their_output_folder(spark, scratch, job, feed, sql):
    source, growing = _base("sf0.001"), f"{scratch}/feed"
    full = split_feed(source, f"{scratch}/all", feed, 4)
    files = sorted(os.listdir(f"{full}/{feed}.parquet"))
    land(full, growing, feed, files[:2])
    first = job(spark, growing, f"{scratch}/out", ended=False).count()
    land(full, growing, feed, files[2:])
    result = job(spark, growing, f"{scratch}/out")
    assert 0 < first < result.count()
    assert diff(spark_rows(result), duckdb_rows(source, sql)) == ""


def test_reconciliation_goes_on_after_a_stop(spark, scratch):
    source, growing = _base("sf0.001"), f"{scratch}/feed"
    for half in (slice(0, 2), slice(2, 4)):
        for feed in ("order_events", "receipts"):
            full = split_feed(source, f"{scratch}/all", feed, 4)
            land(full, growing, feed, sorted(os.listdir(f"{full}/{feed}.parquet"))[half])
        result = streams.reconcile_payments_stream(spark, growing, f"{scratch}/out", delay="1 day")
    assert diff(spark_rows(result), duckdb_rows(source, payments.RECONCILED_PAYMENTS_SQL)) == ""
