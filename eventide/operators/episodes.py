"""Failure-burst episodes, where each episode depends on the one before.

Per key, an episode opens at a matching event (a failure) with no open
episode and has a deadline ``within`` later. Matching events join it; a
non-matching event (a success) cancels it. It closes when a later event finds
the deadline passed (time order) or when the feed's watermark passes it
(arrival order). Closed episodes with at least ``min_count`` failures are
reported.

In time order (:func:`episodes_in_time`) a failure surely opens an episode if
the event before it is a success or lies more than ``within`` back. Every
failure also points to the next possible opening after its own deadline, and
the real ones are those that the sure ones lead to. Pointers are followed by
doubling: each turn they reach twice as far. A key's events are cut into
stretches of time, so one key with most of the rows is spread over many tasks.

In arrival order the watermark decides, and segments between successes are
scanned one by one.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventide.functions.timecols import micros
from eventide.session import stored

STRETCH = "10 minutes"

EPISODE_SCHEMA = StructType([
    StructField("key", LongType()), StructField("first_us", LongType()),
    StructField("last_us", LongType()), StructField("fail_count", LongType()),
    StructField("first_seq", LongType()),
])


def _in_stretches(rows: DataFrame, before: int, after: int) -> DataFrame:
    """``rows`` with their ``stretch`` of time, and copies (``own`` is false) in each stretch that begins at most
    ``before`` microseconds after them or ends at most ``after`` before them."""
    length = F.lit(max(micros(STRETCH), before + after))
    at = lambda us: F.floor(us / length)
    copies = F.explode(F.sequence(at(F.col("us") - after), at(F.col("us") + before)))
    return rows.withColumn("stretch", copies).withColumn("own", F.col("stretch") == at(F.col("us")))


def _possible_openings(rows: DataFrame, within: int) -> DataFrame:
    """The failures of ``rows``, with ``opens`` (it surely opens an episode), ``next`` (seq of the opening after
    it, if it opens one itself and that one is not sure) and ``cancelled`` (a success follows within its deadline)."""
    by = Window.partitionBy("key", "stretch")
    order = by.orderBy("us", "seq")
    goes_on = F.lag("fail").over(order) & (F.lag("us").over(order) >= F.col("us") - within)
    later = by.orderBy(F.desc("us"), F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    success = F.last(F.when(~F.col("fail"), F.struct("us", "seq")), ignorenulls=True).over(later)
    near = _in_stretches(rows, within, 2 * within).withColumns(
        {"opens": ~F.coalesce(goes_on, F.lit(False)), "success": success})
    # Failures that go on from one another lie at most `within` apart, so the next opening lies in this range.
    beyond = by.orderBy("us").rangeBetween(within + 1, 2 * within)
    after = F.min(F.when(F.col("fail"), F.struct("us", "seq", "opens"))).over(beyond)
    unbroken = F.col("success").isNull() | (F.struct("after.us", "after.seq") < F.col("success"))
    return near.withColumn("after", after).where("own AND fail").select(
        *rows.columns, "opens", F.when(unbroken & ~F.col("after.opens"), F.col("after.seq")).alias("next"),
        F.coalesce(F.col("success.us") <= F.col("us") + within, F.lit(False)).alias("cancelled"))


def _follow(opened: DataFrame, jumps: DataFrame) -> DataFrame:
    """``seq`` of the rows in ``opened``, and of all that ``jumps`` (seq, next) lead to from there."""
    jumps = stored(jumps)
    while not jumps.isEmpty():
        opened = stored(opened.union(opened.join(jumps, "seq").select("next")))
        further = jumps.select(F.col("seq").alias("next"), F.col("next").alias("further"))
        jumps = stored(jumps.join(further, "next").select("seq", F.col("further").alias("next")))
    return opened


def episodes_in_time(events: DataFrame, key: str, is_failure: Column, within, min_count: int = 2,
                     count: str | None = None) -> DataFrame:
    """key, first_us, last_us, fail_count, first_seq, and how many values of the column ``count`` its failures have.

    ``events`` holds one row per delivery with ``key``, ``ts`` and ``seq``.
    """
    within_us = micros(within)
    rows = events.select(F.col(key).alias("key"), F.unix_micros("ts").alias("us"), "seq",
                         F.coalesce(is_failure, F.lit(False)).alias("fail"), *([F.col(count).alias("counted")] if count else []))
    failures = stored(_possible_openings(rows, within_us))
    opened = _follow(failures.where("opens").select("seq"), failures.where("next IS NOT NULL").select("seq", "next"))
    marked = failures.drop("opens", "next").join(opened.withColumn("opens", F.lit(True)), "seq", "left")
    order = Window.partitionBy("key", "stretch").orderBy("us", "seq").rowsBetween(Window.unboundedPreceding, 0)
    latest = F.last(F.when(F.col("opens"), F.struct(F.col("us").alias("first_us"), F.col("seq").alias("first_seq"), "cancelled")),
                    ignorenulls=True).over(order)
    joined = _in_stretches(marked, within_us, 0).withColumn("episode", latest).where("own AND NOT episode.cancelled")
    counts = [F.count_distinct("counted").alias(f"{count}s")] if count else []
    return joined.groupBy("key", "episode.first_us", "episode.first_seq").agg(
        F.max("us").alias("last_us"), F.count("*").alias("fail_count"), *counts).where(
        F.col("fail_count") >= min_count).select(
        "key", "first_us", "last_us", "fail_count", "first_seq", *([f"{count}s"] if count else []))


def _scan_arrival(within_us: int, delay_us: int):
    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("seq")
        out, state = [], None
        for key, t, seq, fail, wm in zip(pdf["key"], pdf["t"], pdf["seq"], pdf["fail"], pdf["wm"]):
            if state is not None and not pd.isna(wm) and wm - delay_us >= state[1]:
                out.append(state)
                state = None
            if fail:
                if state is None:
                    state = [key, t + within_us, t, t, 1, seq]
                else:
                    state[3], state[4] = t, state[4] + 1
            elif state is not None:
                state = None
        if state is not None:
            out.append(state)
        return _emit(out)
    return scan


def _emit(states) -> pd.DataFrame:
    rows = [(s[0], s[2], s[3], s[4], s[5]) for s in states]
    return pd.DataFrame(rows, columns=["key", "first_us", "last_us", "fail_count", "first_seq"])


def episodes_by_arrival(events: DataFrame, key: str, is_failure: Column, within, min_count: int,
                        watermark: str, delay) -> DataFrame:
    """The same columns, with events taken in seq order.

    ``watermark`` names a timestamp column holding the largest ts among all
    rows of smaller seq; an episode closes once it minus ``delay`` reaches the
    deadline.
    """
    rows = events.select(F.col(key).cast("long").alias("key"), F.unix_micros("ts").alias("t"), "seq",
                         F.coalesce(is_failure, F.lit(False)).alias("fail"), F.unix_micros(watermark).alias("wm"))
    spec = Window.partitionBy("key").orderBy("seq")
    after_failure = F.coalesce(F.lag("fail").over(spec), F.lit(False))
    marked = rows.select("*", (F.col("fail") & ~after_failure).alias("_start"), (F.col("fail") | after_failure).alias("_keep"))
    running = spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    segmented = (marked.withColumn("segment", F.sum(F.col("_start").cast("long")).over(running))
                 .where(F.col("_keep") & (F.col("segment") > 0)))
    sizes = Window.partitionBy("key", "segment")
    busy = (segmented.withColumn("_fails", F.count_if("fail").over(sizes))
            .where(F.col("_fails") >= min_count).drop("_fails", "_start", "_keep"))
    scan = _scan_arrival(micros(within), micros(delay))
    return busy.groupBy("key", "segment").applyInPandas(scan, EPISODE_SCHEMA).where(F.col("fail_count") >= min_count)
