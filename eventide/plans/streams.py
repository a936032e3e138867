"""Stream forms of the window and join jobs.

Each job reads its feed as a Structured Streaming source by the feed's fixed
schema. The window jobs judge lateness row by row in arrival order: a row
counts in a window only while the window's end lies above the largest event
time of every row delivered before it. They run through
:mod:`eventide.streaming.microbatch`, which keeps their state as tables under
``spark.checkpoint.dir`` and restarts from Spark's offsets log without losing
or repeating output. The payment-receipt join is Spark's own stream-stream
interval join with watermarks on both sides.

The public functions take ``(spark, base)``, run the stream over what the
feed folder holds now (``availableNow``), and return the job's output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from eventide.functions.hashing import bitmap_offset
from eventide.functions.timecols import micros, tz_offset_seconds
from eventide.operators.ranking import top_n
from eventide.plans.logins import FAILURE_BURSTS_SQL, seconds_text
from eventide.sources.access_log import classify_lines
from eventide.sources.feeds import read_feed_stream, typed_events
from eventide.sources.sinks import delivered, new_output
from eventide.plans.payments import order_outcomes
from eventide.streaming.arrivals import run_fine_windows, run_windows
from eventide.streaming.buckets import DailyCounts, OpenOrders, remembered_rows, run_by_bucket
from eventide.streaming.keyed import (Chain, CreateTimeouts, DailyCap, FailureEpisodes, FailureRuns,
                                     LastFailurePairs)
from eventide.streaming.microbatch import (Run, Where, read_latest, read_output,
                                           read_table, run_stream)
from eventide.streaming.windowed import LateWindowCounts, RunningWindowDistinct, UpsertedWindowDistinct


def _is_view():
    return F.col("behavior") == "pv"


def feed_stream(spark: SparkSession, base: str, feed: str, *cols,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed stream of ``feed`` with ``cols`` plus ts and seq."""
    stream = typed_events(feed, read_feed_stream(spark, base, feed, max_files_per_trigger))
    return stream.select(*cols, "ts", "seq")


def run_job(spark: SparkSession, stream: DataFrame, job, name: str, folder: str | None = None, ended: bool = True):
    """Run ``job`` over ``stream`` in ``folder``, by default a new one; returns the run.

    With ``ended=False`` more input may follow: called again with the same
    folder, the job goes on where it stopped. Otherwise what is still open is
    released at the end.
    """
    run = Run(new_output(spark, folder, name))
    run_stream(stream, job, run, close_input=ended)
    return run


# Job definitions ---------------------------------------------------------------

def hot_items_job(n: int = 5, size="1 hour", slide="5 minutes"):
    """window_end, rank, item_id, cnt: the n items with most on-time views in
    each closed window, ties to the smaller item_id."""
    out = StructType([StructField("window_end", TimestampType()), StructField("rank", IntegerType()),
                      StructField("item_id", LongType()), StructField("cnt", LongType())])

    def rank(counts: DataFrame) -> DataFrame:
        ranked = top_n(counts, ["window_end"], [F.col("cnt").desc(), F.col("item_id")], n)
        return ranked.select("window_end", "rank", "item_id", "cnt")

    counts = LateWindowCounts([StructField("item_id", LongType())], size, slide, "cnt",
                              on_emit=rank, output_schema=out)
    return Where(counts, _is_view())


def unique_visitors_bitmap_job(size="1 hour"):
    """A stored table window_end, uv of distinct bitmap offsets among on-time
    views, updated by every batch that brings views of a window."""
    return Where(RunningWindowDistinct(StructField("offset", LongType()), size, "uv"), _is_view())


def latest_visitor_counts_job(size="1 hour"):
    """A table window_end, uv, last_seq of distinct bitmap offsets among views
    per window, merged batch by batch keeping each window's newest update."""
    return Where(UpsertedWindowDistinct(StructField("offset", LongType()), size, "uv"), _is_view())


CLICK_TYPES = StructType([
    StructField("user_id", LongType()), StructField("ad_id", LongType()),
    StructField("province", StringType()), StructField("city", StringType()),
    StructField("ts", TimestampType()), StructField("seq", LongType())])


def click_cap_job(max_clicks: int = 100, tz: str = "+08:00"):
    """Passing clicks (the first ``max_clicks`` per user, ad and day at ``tz``,
    in arrival order) as they arrive; one warning per group at the next click."""
    group = [StructField("user_id", LongType()), StructField("ad_id", LongType())]
    return DailyCap(group, max_clicks, tz, CLICK_TYPES.fieldNames(), CLICK_TYPES,
                    f"Click ad over {max_clicks} times today.")


def clicks_by_province_job(max_clicks: int = 100, tz: str = "+08:00", size="1 hour",
                           slide="5 seconds"):
    """window_end, province, cnt of passing clicks per sliding window, each
    window once after it closes; lateness is judged against every click."""
    out = StructType([StructField("window_end", TimestampType()), StructField("province", StringType()),
                      StructField("cnt", LongType())])
    counts = LateWindowCounts([StructField("province", StringType())], size, slide, "cnt",
                              on_emit=lambda c: c.select("window_end", "province", "cnt"),
                              output_schema=out)
    return Chain(click_cap_job(max_clicks, tz), counts)


def adjacent_failures_job(within="2 seconds"):
    """A warning as each failure arrives whose user's previous event is a
    failure less than ``within`` earlier."""
    is_failure = F.col("event_type") == "fail"
    return LastFailurePairs(is_failure, within, "login fail 2 times in 2s")


def order_timeouts_job(within="15 minutes"):
    """Each create as paid when its payment arrives, or timed out once event
    time passes create + ``within``; rows below the watermark are dropped."""
    return CreateTimeouts(StructField("order_id", LongType()), within,
                          F.col("event_type") == "create", F.col("event_type") == "pay")


def failure_runs_job(times: int = 3, within="5 seconds", delay="3 seconds"):
    """Runs of ``times`` consecutive failures per user spanning less than
    ``within``, in event-time order with a ``delay`` watermark."""
    return FailureRuns(F.col("event_type") == "fail", times, within, delay, "login fail")


def failure_bursts_job(min_fails: int = 2, within="2 seconds", delay="3 seconds"):
    """Failure bursts per user (episodes of ``within`` opened by a failure,
    cancelled by a success) in event-time order with a ``delay`` watermark,
    each reported once it can change no more."""
    def message(count):
        return F.format_string(f"login fail in {seconds_text(within)}s for %d times.", count)
    return FailureEpisodes(F.col("event_type") == "fail", within, delay, min_fails, message)


REQUEST_TYPES = StructType([
    StructField("ip", StringType()), StructField("user_id", StringType()),
    StructField("ts", TimestampType()), StructField("method", StringType()),
    StructField("url", StringType()), StructField("seq", LongType())])
REJECT_TYPES = StructType([StructField("seq", LongType()), StructField("line", StringType()),
                           StructField("reason", StringType())])


class _SetAsideRejects:
    """Passes valid GET requests to ``job`` and writes bad lines to the side
    output ``rejects``; the watermark moves with every valid line."""

    def __init__(self, job):
        self.job = job
        self.state_schemas = job.state_schemas
        self.output_schema = job.output_schema
        self.side_schemas = {**job.side_schemas, "rejects": REJECT_TYPES}

    def step(self, rows, state, wm_before, wm_after):
        emitted, tables = self.job.step(
            rows.where(F.col("reason").isNull() & (F.col("method") == "GET")), state, wm_before, wm_after)
        rejects = rows.where(F.col("reason").isNotNull()).select(*REJECT_TYPES.fieldNames())
        return {**emitted, "rejects": rejects}, tables

    def finish(self, state, wm):
        return self.job.finish(state, wm)


def hot_pages_job(n: int = 3, size="10 minutes", slide="5 seconds", lateness="1 minute"):
    """window_end, rank, url, cnt: the n URLs with most GET requests per
    window, ties to the smaller url. A request counts in a window whose end is
    at least the watermark before it minus ``lateness``; a window's ranking is
    emitted when the watermark reaches its end and again whenever late
    requests change it. Requests too late for every window go to ``late``."""
    out = StructType([StructField("window_end", TimestampType()), StructField("rank", IntegerType()),
                      StructField("url", StringType()), StructField("cnt", LongType())])

    def rank(counts: DataFrame) -> DataFrame:
        return top_n(counts, ["window_end"], [F.col("cnt").desc(), F.col("url")], n).select(
            "window_end", "rank", "url", "cnt")

    # "At least M - lateness" on whole microseconds is "above M - lateness - 1 us".
    counts = LateWindowCounts([StructField("url", StringType())], size, slide, "cnt", on_emit=rank,
                              output_schema=out, allowed_us=micros(lateness) + 1,
                              late_schema=REQUEST_TYPES)
    return _SetAsideRejects(counts)


# Runnable queries ------------------------------------------------------------

def page_views_stream(spark: SparkSession, base: str, output: str | None = None, ended: bool = True, size="1 hour",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """window_end, pv: on-time views per tumbling window, each window once."""
    stream = feed_stream(spark, base, "user_behavior", "behavior", max_files_per_trigger=max_files_per_trigger)
    return run_windows(stream, new_output(spark, output, "page-views"), _is_view(), size,
                       lambda views: views.groupBy("window_end").agg(F.count("*").alias("pv")),
                       "window_end timestamp, pv long", ended=ended)


def unique_visitors_stream(spark: SparkSession, base: str, output: str | None = None, ended: bool = True, size="1 hour",
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """window_end, uv: distinct users among on-time views per window, each window once."""
    def visitors(views: DataFrame) -> DataFrame:
        return views.dropDuplicates(["window_end", "user_id"]).groupBy("window_end").agg(F.count("*").alias("uv"))

    stream = feed_stream(spark, base, "user_behavior", "user_id", "behavior", max_files_per_trigger=max_files_per_trigger)
    return run_windows(stream, new_output(spark, output, "unique-visitors"), _is_view(), size, visitors,
                       "window_end timestamp, uv long", ended=ended)


def hot_items_stream(spark: SparkSession, base: str, output: str | None = None, ended: bool = True) -> DataFrame:
    job = hot_items_job()
    stream = feed_stream(spark, base, "user_behavior", "item_id", "behavior")
    return read_output(spark, run_job(spark, stream, job, "hot-items", output, ended), job)


def market_channel_counts_stream(spark: SparkSession, base: str, output: str | None = None, ended: bool = True, size="1 day",
                                 slide="5 seconds", max_files_per_trigger: int | None = None) -> DataFrame:
    """window_start, window_end, channel, behavior, cnt of on-time events other
    than uninstalls; a null channel or behaviour is its own group."""
    kept = F.col("seq").isNotNull() & (F.col("behavior").isNull() | (F.col("behavior") != "uninstall"))
    stream = feed_stream(spark, base, "app_events", "channel", "behavior", max_files_per_trigger=max_files_per_trigger)
    return run_fine_windows(stream, new_output(spark, output, "market-channels"), kept, ["channel", "behavior"], size, slide, ended)


def unique_visitors_bitmap_stream(spark: SparkSession, base: str, output: str | None = None, ended: bool = True) -> DataFrame:
    job = unique_visitors_bitmap_job()
    stream = feed_stream(spark, base, "user_behavior", "user_id", "behavior")
    stream = stream.select(bitmap_offset("user_id").alias("offset"), "behavior", "ts", "seq")
    run = run_job(spark, stream, job, "bitmap-visitors", output, ended)
    return read_table(spark, run, job, "stored")


def upsert_latest_visitor_counts(spark: SparkSession, base: str, output: str | None = None, folder: str | None = None,
                                 ended: bool = True) -> DataFrame:
    """The target table after every view has been merged in, written to the new table ``output``.

    Called again with the same ``folder``, the job goes on with the views that came since.
    """
    job = latest_visitor_counts_job()
    stream = feed_stream(spark, base, "user_behavior", "user_id", "behavior")
    stream = stream.select(bitmap_offset("user_id").alias("offset"), "behavior", "ts", "seq")
    target = read_table(spark, run_job(spark, stream, job, "latest-visitors", folder, ended), job, "target")
    return delivered(target, output, "latest-visitor-counts")


CAPPED_CLICKS = "user_id long, ad_id long, province string, city string, ts timestamp, seq long, day date, output string"


def ad_click_filter_stream(spark: SparkSession, base: str, output: str | None = None, max_clicks: int = 100,
                           tz: str = "+08:00", delay="1 day", max_files_per_trigger: int | None = None) -> DataFrame:
    """The first ``max_clicks`` clicks per user, ad and day at ``tz``, passed as they arrive.

    Passing clicks and warnings go to the folder ``output``; called again with
    the same folder, the job goes on with the clicks that came since. A day's
    counters go once event time is ``delay`` past its end; clicks later than
    that are dropped.
    """
    folder = new_output(spark, output, "click-filter")
    clicks = feed_stream(spark, base, "ad_clicks", "user_id", "ad_id", "province", "city", max_files_per_trigger=max_files_per_trigger)
    run_by_bucket(clicks, ["user_id", "ad_id"], DailyCounts(max_clicks, tz_offset_seconds(tz) * 1_000_000), folder,
                  lambda found: found.select("user_id", "ad_id", "province", "city", F.timestamp_micros("us").alias("ts"), "seq",
                                             F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "output"),
                  "output", delay)
    return _capped_clicks(spark, folder, "passed").drop("day")


def _capped_clicks(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(CAPPED_CLICKS).parquet(f"{folder}/rows").where(F.col("output") == name).drop("output")


def ad_click_warnings(spark: SparkSession, folder: str, max_clicks: int = 100) -> DataFrame:
    """user_id, ad_id, msg, day, ts and seq: the warnings that :func:`ad_click_filter_stream` left in ``folder``."""
    return _capped_clicks(spark, folder, "warnings").select(
        "user_id", "ad_id", F.lit(f"Click ad over {max_clicks} times today.").alias("msg"), "day", "ts", "seq")


def ad_clicks_by_province_stream(spark: SparkSession, base: str, output: str | None = None, ended: bool = True) -> DataFrame:
    job = clicks_by_province_job()
    stream = feed_stream(spark, base, "ad_clicks", "user_id", "ad_id", "province", "city")
    return read_output(spark, run_job(spark, stream, job, "clicks-by-province", output, ended), job)


def login_fail_pairs_stream(spark: SparkSession, base: str, output: str | None = None, ended: bool = True) -> DataFrame:
    job = adjacent_failures_job()
    stream = feed_stream(spark, base, "logins", "user_id", "event_type")
    return read_output(spark, run_job(spark, stream, job, "adjacent-failures", output, ended), job)


def order_timeouts_stream(spark: SparkSession, base: str, output: str | None = None, ended: bool = True) -> DataFrame:
    job = order_timeouts_job()
    stream = feed_stream(spark, base, "order_events", "order_id", "event_type")
    return read_output(spark, run_job(spark, stream, job, "order-timeouts", output, ended), job)


ORDER_OUTCOMES = ("order_id long, status string, create_ts timestamp, pay_ts timestamp, tx_id string, deadline timestamp")


def order_payment_status_stream(spark: SparkSession, base: str, output: str | None = None, within="15 minutes", grace="1 day",
                                delay="1 day", max_files_per_trigger: int | None = None) -> DataFrame:
    """One outcome per order, written once event time is ``grace`` and ``delay`` past its deadline.

    Outcomes go to the folder ``output``, one subfolder per status; called
    again with the same folder, the job goes on with the events that came since.
    The returned table also holds the orders that are still open, as they stand.
    A payment more than ``grace`` after the deadline counts as one without a create.
    """
    def outcomes(orders: DataFrame) -> DataFrame:
        return order_outcomes(orders.select("order_id", F.timestamp_micros("create_us").alias("c"),
                                            F.struct(F.timestamp_micros("pay_us").alias("ts"), "tx_id").alias("p")), within)

    folder = new_output(spark, output, "order-status")
    events = feed_stream(spark, base, "order_events", "order_id", "event_type", "tx_id", max_files_per_trigger=max_files_per_trigger)
    events = events.where(F.col("event_type").isin("create", "pay")).withColumn("paid", F.col("event_type") == "pay").drop("event_type")
    job = OpenOrders(micros(within) + micros(grace))
    run_by_bucket(events, ["order_id"], job, folder, outcomes, "status", delay)
    written = spark.read.schema(ORDER_OUTCOMES).parquet(f"{folder}/rows")
    return written.unionByName(outcomes(remembered_rows(spark, folder, job)))


def login_fail_bursts_stream(spark: SparkSession, base: str, output: str | None = None, ended: bool = True) -> DataFrame:
    job = failure_bursts_job()
    stream = feed_stream(spark, base, "logins", "user_id", "event_type")
    return read_output(spark, run_job(spark, stream, job, "failure-bursts", output, ended), job)


def login_fail_pattern_stream(spark: SparkSession, base: str, output: str | None = None, ended: bool = True) -> DataFrame:
    job = failure_runs_job()
    stream = feed_stream(spark, base, "logins", "user_id", "event_type")
    return read_output(spark, run_job(spark, stream, job, "failure-runs", output, ended), job)


def access_line_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None = None):
    """Parsed log lines as a stream: request fields, seq, line and ``reason``
    (null for a valid line)."""
    return classify_lines(read_feed_stream(spark, base, "access_lines", max_files_per_trigger))


def hot_pages_stream(spark: SparkSession, base: str, output: str | None = None, ended: bool = True) -> DataFrame:
    """The newest ranking of every window."""
    job = hot_pages_job()
    run = run_job(spark, access_line_stream(spark, base), job, "hot-pages", output, ended)
    return read_latest(spark, run, job, "window_end")


# Payment-receipt join on two streams -----------------------------------------

PAIR_SCHEMA = StructType([
    StructField("order_id", LongType()), StructField("tx_id", StringType()),
    StructField("pay_ts", TimestampType()), StructField("pay_seq", LongType()),
    StructField("pay_channel", StringType()), StructField("receipt_ts", TimestampType()),
    StructField("receipt_seq", LongType())])


# Rows may come this late. The join keeps the rows of that time, and unmatched ones are reported after it.
PAYMENT_DELAY = "7 days"


def payment_pairs_stream(payments: DataFrame, receipts: DataFrame, before="3 seconds",
                         after="5 seconds", delay=PAYMENT_DELAY) -> DataFrame:
    """Pairs of a payment and a receipt with equal tx_id and receipt time in
    [pay - before, pay + after], on two streams.

    Both sides carry a watermark ``delay`` behind their largest time; copies
    of a delivery (equal seq, hence equal ts) are dropped within it, and join
    state older than the watermark plus the time bound is evicted. ``delay``
    must exceed the feeds' worst lateness, since Spark drops rows later than
    their side's watermark.
    """
    pays = (payments.withWatermark("ts", delay).dropDuplicates(["seq", "ts"])
            .select("order_id", F.col("tx_id").alias("p_tx"), F.col("ts").alias("pay_ts"),
                    F.col("seq").alias("pay_seq")))
    recs = (receipts.withWatermark("ts", delay).dropDuplicates(["seq", "ts"])
            .select(F.col("tx_id").alias("r_tx"), "pay_channel", F.col("ts").alias("receipt_ts"),
                    F.col("seq").alias("receipt_seq")))
    lo = F.col("pay_ts") - F.expr(f"INTERVAL {micros(before)} MICROSECONDS")
    hi = F.col("pay_ts") + F.expr(f"INTERVAL {micros(after)} MICROSECONDS")
    cond = (F.col("p_tx") == F.col("r_tx")) & (F.col("receipt_ts") >= lo) & (F.col("receipt_ts") <= hi)
    pairs = pays.join(recs, cond, "inner")
    return pairs.select("order_id", F.col("p_tx").alias("tx_id"), "pay_ts", "pay_seq",
                        "pay_channel", "receipt_ts", "receipt_seq")


def match_payments_stream(spark: SparkSession, base: str, output: str | None = None, delay=PAYMENT_DELAY,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Payments with their receipts, written as they meet; with the same ``output`` again, the job goes on."""
    orders = feed_stream(spark, base, "order_events", "order_id", "event_type", "tx_id",
                         max_files_per_trigger=max_files_per_trigger)
    payments = orders.where(F.col("event_type") == "pay")
    receipts = feed_stream(spark, base, "receipts", "tx_id", "pay_channel",
                           max_files_per_trigger=max_files_per_trigger)
    run = Run(new_output(spark, output, "payment-pairs"))
    query = (payment_pairs_stream(payments, receipts, delay=delay).writeStream
             .format("parquet").option("path", run.output)
             .option("checkpointLocation", run.checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(PAIR_SCHEMA).parquet(run.output)


RECONCILED_SCHEMA = StructType(PAIR_SCHEMA.fields + [StructField("status", StringType())])
RECONCILED_PARTS = {"matched": "matched", "unmatched_payment": "unmatched-payments",
                    "unmatched_receipt": "unmatched-receipts"}


def reconciled_stream(payments: DataFrame, receipts: DataFrame, before="3 seconds", after="5 seconds",
                      delay=PAYMENT_DELAY) -> DataFrame:
    """Every pair of a payment and a receipt (equal tx_id, receipt time in
    [pay - before, pay + after]) as ``matched``, and every row in no pair as
    ``unmatched_payment`` or ``unmatched_receipt``, on two streams.

    Spark's full outer stream-stream join: a side's row is reported unmatched
    once the other side's watermark (``delay`` behind its largest time) has
    passed the row's time range, and then leaves the join state. ``delay``
    must exceed the feeds' worst lateness, since Spark drops rows later than
    their side's watermark.
    """
    pays = (payments.withWatermark("ts", delay).dropDuplicates(["seq", "ts"])
            .select("order_id", F.col("tx_id").alias("p_tx"), F.col("ts").alias("pay_ts"),
                    F.col("seq").alias("pay_seq")))
    recs = (receipts.withWatermark("ts", delay).dropDuplicates(["seq", "ts"])
            .select(F.col("tx_id").alias("r_tx"), "pay_channel", F.col("ts").alias("receipt_ts"),
                    F.col("seq").alias("receipt_seq")))
    lo = F.col("pay_ts") - F.expr(f"INTERVAL {micros(before)} MICROSECONDS")
    hi = F.col("pay_ts") + F.expr(f"INTERVAL {micros(after)} MICROSECONDS")
    cond = (F.col("p_tx") == F.col("r_tx")) & (F.col("receipt_ts") >= lo) & (F.col("receipt_ts") <= hi)
    joined = pays.join(recs, cond, "full_outer")
    status = (F.when(F.col("pay_seq").isNull(), F.lit("unmatched_receipt"))
              .when(F.col("receipt_seq").isNull(), F.lit("unmatched_payment"))
              .otherwise(F.lit("matched")))
    return joined.select(
        "order_id", F.coalesce("p_tx", "r_tx").alias("tx_id"), "pay_ts", "pay_seq", "pay_channel",
        "receipt_ts", "receipt_seq", status.alias("status"))


def _write_reconciled(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for status, part in RECONCILED_PARTS.items():
                (batch.where(F.col("status") == status).write.mode("overwrite")
                 .parquet(f"{folder}/{part}/batch={batch_id}"))
        finally:
            batch.unpersist()
    return write


def _join_state(spark: SparkSession, checkpoint: str, side: str) -> DataFrame:
    """Rows one side of a stream-stream join still holds, from Spark's state
    data source."""
    meta = spark.read.format("state-metadata").load(checkpoint)
    op = (meta.where(F.lower("operatorName").contains("join")).select("operatorId")
          .distinct().first()["operatorId"])
    held = (spark.read.format("statestore").option("operatorId", op).option("joinSide", side)
            .load(checkpoint))
    return held.select("value.*")


def waiting_rows(spark: SparkSession, checkpoint: str, folder: str) -> DataFrame:
    """Rows that the join still holds and that are in no matched pair, as unmatched.

    They are written only once later rows have moved the watermarks past their range.
    """
    matched = spark.read.schema(RECONCILED_SCHEMA).parquet(f"{folder}/{RECONCILED_PARTS['matched']}")
    pays = (_join_state(spark, checkpoint, "left")
            .join(matched.select("pay_seq"), "pay_seq", "left_anti")
            .select("order_id", F.col("p_tx").alias("tx_id"), "pay_ts", "pay_seq",
                    F.lit(None).cast("string").alias("pay_channel"),
                    F.lit(None).cast("timestamp").alias("receipt_ts"),
                    F.lit(None).cast("long").alias("receipt_seq"),
                    F.lit("unmatched_payment").alias("status")))
    recs = (_join_state(spark, checkpoint, "right")
            .join(matched.select("receipt_seq"), "receipt_seq", "left_anti")
            .select(F.lit(None).cast("long").alias("order_id"), F.col("r_tx").alias("tx_id"),
                    F.lit(None).cast("timestamp").alias("pay_ts"), F.lit(None).cast("long").alias("pay_seq"),
                    "pay_channel", "receipt_ts", "receipt_seq", F.lit("unmatched_receipt").alias("status")))
    return pays.unionByName(recs)


def run_reconciliation(spark: SparkSession, payments: DataFrame, receipts: DataFrame, run,
                       delay=PAYMENT_DELAY) -> DataFrame:
    """Runs the reconciliation over what both streams hold now, and returns
    matched and unmatched rows together, those still waiting included."""
    query = (reconciled_stream(payments, receipts, delay=delay).writeStream
             .foreachBatch(_write_reconciled(run.output))
             .option("checkpointLocation", run.checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    parts = [spark.read.schema(RECONCILED_SCHEMA).parquet(f"{run.output}/{part}")
             .select(*RECONCILED_SCHEMA.fieldNames()) for part in RECONCILED_PARTS.values()]
    waiting = waiting_rows(spark, run.checkpoint, run.output)
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(waiting)


def reconcile_payments_stream(spark: SparkSession, base: str, output: str | None = None, delay=PAYMENT_DELAY,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Matched pairs and unmatched payments and receipts, written to separate
    folders as the stream goes; with the same ``output`` again, the job goes on."""
    orders = feed_stream(spark, base, "order_events", "order_id", "event_type", "tx_id",
                         max_files_per_trigger=max_files_per_trigger)
    payments = orders.where(F.col("event_type") == "pay")
    receipts = feed_stream(spark, base, "receipts", "tx_id", "pay_channel",
                           max_files_per_trigger=max_files_per_trigger)
    return run_reconciliation(spark, payments, receipts, Run(new_output(spark, output, "reconciliation")), delay)


# DuckDB statements of the same results, used to test the jobs ------------------

# One row per delivery, each with ``prior``: the largest epoch second among all
# rows delivered before it (any behaviour).
_BEHAVIOR_IN_ARRIVAL_ORDER = """
WITH d AS (SELECT DISTINCT * FROM user_behavior),
p AS (SELECT *, max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                AS prior FROM d)
"""

ON_TIME_VIEWS_PER_HOUR_SQL = _BEHAVIOR_IN_ARRIVAL_ORDER + """,
v AS (SELECT epoch_s - epoch_s % 3600 + 3600 AS end_s FROM p
      WHERE behavior = 'pv' AND (prior IS NULL OR epoch_s - epoch_s % 3600 + 3600 > prior))
SELECT make_timestamp(end_s * 1000000) AS window_end, count(*) AS pv FROM v GROUP BY end_s
"""

ON_TIME_VISITORS_PER_HOUR_SQL = _BEHAVIOR_IN_ARRIVAL_ORDER + """,
v AS (SELECT user_id, epoch_s - epoch_s % 3600 + 3600 AS end_s FROM p
      WHERE behavior = 'pv' AND (prior IS NULL OR epoch_s - epoch_s % 3600 + 3600 > prior))
SELECT make_timestamp(end_s * 1000000) AS window_end, count(DISTINCT user_id) AS uv FROM v GROUP BY end_s
"""

ON_TIME_BITMAP_VISITORS_PER_HOUR_SQL = _BEHAVIOR_IN_ARRIVAL_ORDER + """,
v AS (SELECT user_id, epoch_s - epoch_s % 3600 + 3600 AS end_s FROM p
      WHERE behavior = 'pv' AND (prior IS NULL OR epoch_s - epoch_s % 3600 + 3600 > prior)),
o AS (SELECT end_s, list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''),
                lambda x: CAST(ascii(x) AS BIGINT)), lambda h, c: (h * 61 + c) % 4294967296, 0)
             & 536870911 AS off FROM v)
SELECT make_timestamp(end_s * 1000000) AS window_end, count(DISTINCT off) AS uv FROM o GROUP BY end_s
"""

# A view at epoch second e lies in the windows ending at floor(e / 300) * 300 + 300 * k,
# k = 1..12; it counts in those ending above its prior.
ON_TIME_TOP_ITEMS_PER_WINDOW_SQL = _BEHAVIOR_IN_ARRIVAL_ORDER + """,
c AS (SELECT item_id, epoch_s - epoch_s % 300 + 300 * k AS end_s, count(*) AS cnt
      FROM p, range(1, 13) t(k)
      WHERE behavior = 'pv' AND (prior IS NULL OR epoch_s - epoch_s % 300 + 300 * k > prior)
      GROUP BY ALL)
SELECT make_timestamp(end_s * 1000000) AS window_end, rank, item_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, item_id) AS rank FROM c)
WHERE rank <= 5
"""

# Day-long windows sliding by 5 s: an event at epoch millisecond e lies in the
# 17,280 windows ending at floor(e / 5000) * 5000 + 5000 * k.
ON_TIME_CHANNEL_BEHAVIOR_PER_DAY_WINDOW_SQL = """
WITH d AS (SELECT DISTINCT * FROM app_events),
p AS (SELECT *, max(epoch_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                AS prior FROM d),
c AS (SELECT channel, behavior, epoch_ms - epoch_ms % 5000 + 5000 * k AS end_ms, count(*) AS cnt
      FROM p, range(1, 17281) t(k)
      WHERE (behavior IS NULL OR behavior <> 'uninstall')
        AND (prior IS NULL OR epoch_ms - epoch_ms % 5000 + 5000 * k > prior)
      GROUP BY ALL)
SELECT make_timestamp((end_ms - 86400000) * 1000) AS window_start,
       make_timestamp(end_ms * 1000) AS window_end, channel, behavior, cnt FROM c
"""

# Click cap in arrival order, then on-time passing clicks per province over the
# 720 one-hour windows (5 s slide) of each click; lateness is judged against
# every click of smaller seq, passing or not.
ON_TIME_PASSING_CLICKS_PER_PROVINCE_WINDOW_SQL = """
WITH d AS (SELECT DISTINCT * FROM ad_clicks),
p AS (SELECT *, max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior,
             row_number() OVER (PARTITION BY user_id, ad_id, (epoch_s + 28800) // 86400 ORDER BY seq) AS n
      FROM d),
c AS (SELECT province, epoch_s - epoch_s % 5 + 5 * k AS end_s, count(*) AS cnt
      FROM p, range(1, 721) t(k)
      WHERE n <= 100 AND (prior IS NULL OR epoch_s - epoch_s % 5 + 5 * k > prior)
      GROUP BY ALL)
SELECT make_timestamp(end_s * 1000000) AS window_end, province, cnt FROM c
"""

# Order events in arrival order without the late ones (below the largest
# earlier time); per create the earliest payment at or after it.
ON_TIME_ORDER_TIMEOUTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_events),
k AS (SELECT * FROM (SELECT *, max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                            AS prior FROM d)
      WHERE prior IS NULL OR epoch_s >= prior),
c AS (SELECT order_id, epoch_s, seq FROM k WHERE event_type = 'create'),
p AS (SELECT order_id, epoch_s, seq FROM k WHERE event_type = 'pay'),
m AS (SELECT c.order_id, c.epoch_s AS ce, c.seq AS cs,
             (SELECT min((p.epoch_s, p.seq)) FROM p WHERE p.order_id = c.order_id AND p.epoch_s >= c.epoch_s) AS nx
      FROM c)
SELECT order_id, CASE WHEN nx IS NOT NULL AND nx[1] - ce < 900 THEN 'paid' ELSE 'timeout' END AS status,
       make_timestamp(ce * 1000000) AS create_ts,
       CASE WHEN nx IS NOT NULL AND nx[1] - ce < 900 THEN make_timestamp(nx[1] * 1000000) END AS pay_ts,
       make_timestamp((ce + 900) * 1000000) AS deadline, cs AS create_seq FROM m
"""

# Logins in arrival order without rows more than 3 s below the largest earlier
# time; then three consecutive failures per user in (ts, seq) order within 5 s.
ON_TIME_THREE_FAILURES_SQL = """
WITH d AS (SELECT DISTINCT user_id, event_type, epoch_s, seq FROM logins),
k AS (SELECT * FROM (SELECT *, max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                            AS prior FROM d)
      WHERE prior IS NULL OR epoch_s >= prior - 3),
o AS (SELECT *, coalesce(event_type = 'fail', false) AS f,
             lag(coalesce(event_type = 'fail', false)) OVER w AS f1,
             lag(coalesce(event_type = 'fail', false), 2) OVER w AS f2,
             lag(epoch_s, 2) OVER w AS t2
      FROM k WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq))
SELECT user_id, make_timestamp(t2 * 1000000) AS first_fail_ts, make_timestamp(epoch_s * 1000000) AS last_fail_ts,
       'login fail' AS msg, seq AS last_seq FROM o WHERE f AND f1 AND f2 AND epoch_s - t2 < 5
"""

# Distinct bitmap offsets per hour over every view, with the largest view seq.
LATEST_BITMAP_VISITORS_PER_HOUR_SQL = """
WITH v AS (SELECT DISTINCT user_id, epoch_s, seq FROM user_behavior WHERE behavior = 'pv'),
o AS (SELECT epoch_s - epoch_s % 3600 + 3600 AS end_s, seq,
             list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''),
                lambda x: CAST(ascii(x) AS BIGINT)), lambda h, c: (h * 61 + c) % 4294967296, 0)
             & 536870911 AS off FROM v)
SELECT make_timestamp(end_s * 1000000) AS window_end, count(DISTINCT off) AS uv, max(seq) AS last_seq
FROM o GROUP BY end_s
"""

# Logins without rows more than 3 s below the largest earlier time, then the
# burst episodes of the batch statement over what is left.
_ON_TIME_LOGINS = """a AS (SELECT user_id, event_type, epoch_s, seq FROM (
        SELECT *, max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
        FROM (SELECT DISTINCT user_id, event_type, epoch_s, seq FROM logins))
      WHERE prior IS NULL OR epoch_s >= prior - 3)"""
ON_TIME_FAILURE_BURSTS_SQL = FAILURE_BURSTS_SQL.replace(
    "a AS (SELECT DISTINCT user_id, event_type, epoch_s, seq FROM logins)", _ON_TIME_LOGINS, 1)
