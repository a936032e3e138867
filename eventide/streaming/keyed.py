"""Keyed-state jobs for :mod:`eventide.streaming.microbatch`.

:class:`DailyCap` passes the first ``k`` rows per group and calendar day as
they arrive and warns once at row ``k + 1``. Counters of open days live in the
state table; when the watermark passes a day's end its counters move to an
append-only archive (a side output, one folder per batch), so the state the
job rewrites each batch stays one day or two wide. A row that comes after its
day was archived is numbered against the archived counters and its count is
archived as one more delta, so no row is numbered twice however late it is.

:class:`LastFailurePairs` warns on a failure whose user's previous event is
a failure less than ``within`` earlier. State holds one row per user whose
latest event is a failure; a success clears the user.

:class:`CreateTimeouts` reports each order create as paid when its payment
arrives, or as timed out once event time passes its deadline.

:class:`FailureRuns` finds runs of consecutive failures in event-time order,
judging rows once no earlier row can still arrive.

:class:`Chain` feeds the main output of one job into another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, LongType, StringType, StructField, StructType,
                               TimestampType)

from eventide.functions.timecols import local_day, micros, tz_offset_seconds

DAY_US = 86_400_000_000


class DailyCap:
    """First ``k`` rows per ``group`` and day, in arrival order.

    ``group`` is a list of ``StructField``. Main output: the passing rows with
    ``columns`` (and, for a following job, everything else they carry);
    side output ``warnings``: user columns, ``msg``, day, ts, seq of row
    ``k + 1`` of each group and day; side output ``archive``: counters of
    finished days.
    """

    def __init__(self, group: Sequence[StructField], k: int, tz: str, columns: Sequence[str],
                 output_types: StructType, message: str):
        self.group = [f.name for f in group]
        self.k, self.tz, self.message = k, tz, message
        self.offset_us = tz_offset_seconds(tz) * 1_000_000
        counters = StructType(list(group) + [StructField("day", DateType()), StructField("n", LongType())])
        self.state_schemas = {"counters": counters}
        self.output_schema = StructType([output_types[c] for c in columns])
        self.side_schemas = {
            "warnings": StructType(list(group) + [
                StructField("msg", StringType()), StructField("day", DateType()),
                StructField("ts", TimestampType()), StructField("seq", LongType())]),
            "archive": counters,
        }
        self._archive_schema = StructType(counters.fields + [StructField("batch", LongType())])

    def begin(self, spark: SparkSession, run, batch_id: int) -> None:
        self.spark, self.run, self.batch_id = spark, run, batch_id

    def _day_end_us(self) -> F.Column:
        """End of ``day`` at the job's zone, in UTC epoch microseconds."""
        return (F.unix_date("day").cast("long") + 1) * F.lit(DAY_US) - F.lit(self.offset_us)

    def _closed(self, wm: int | None) -> F.Column:
        return F.lit(False) if wm is None else self._day_end_us() <= F.lit(wm)

    def _archived(self) -> DataFrame:
        from eventide.streaming.microbatch import _read

        rows = _read(self.spark, self.run.side("archive"), self._archive_schema)
        return rows.where(F.col("batch") < F.lit(self.batch_id)).drop("batch")

    def step(self, rows, state, wm_before, wm_after):
        keys = self.group + ["day"]
        rows = rows.withColumn("day", local_day("ts", self.tz)).withColumn("_late", self._closed(wm_before))
        # Only the first k + 1 rows of a group in this batch can pass or warn;
        # the filter lets Spark cut each group before the shuffle.
        order = Window.partitionBy(*keys).orderBy("seq")
        numbered = rows.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= self.k + 1)
        late_keys = rows.where("_late").select(*keys).distinct()
        before = (state["counters"].unionByName(self._archived().join(late_keys, keys, "left_semi"))
                  .groupBy(*keys).agg(F.sum("n").alias("_base")))
        total = F.col("_rn") + F.coalesce(F.col("_base"), F.lit(0))
        judged = numbered.join(before, keys, "left").withColumn("_total", total)
        passing = judged.where(F.col("_total") <= self.k).drop("_rn", "_base", "_total", "_late", "day")
        warnings = judged.where(F.col("_total") == self.k + 1).select(
            *self.group, F.lit(self.message).alias("msg"), "day", "ts", "seq")

        counts = rows.groupBy(*keys, "_late").agg(F.count(F.lit(1)).alias("n"))
        counters = (state["counters"].unionByName(counts.where(~F.col("_late")).drop("_late"))
                    .groupBy(*keys).agg(F.sum("n").cast("long").alias("n")))
        finished = self._closed(wm_after)
        archive = (counters.where(finished)
                   .unionByName(counts.where("_late").drop("_late")))
        emitted = {"main": passing, "warnings": warnings, "archive": archive}
        return emitted, {"counters": counters.where(~finished)}

    def finish(self, state, wm):
        return None


class LastFailurePairs:
    """Failures whose user's previous event (by seq) is a failure less than
    ``within`` earlier: user_id, first_fail_ts, last_fail_ts, msg, seq."""

    def __init__(self, is_failure: F.Column, within, message: str):
        self.is_failure = is_failure
        self.within_us = micros(within)
        self.message = message
        self.state_schemas = {"last": StructType([
            StructField("user_id", LongType()), StructField("ts", TimestampType()),
            StructField("seq", LongType())])}
        self.output_schema = StructType([
            StructField("user_id", LongType()), StructField("first_fail_ts", TimestampType()),
            StructField("last_fail_ts", TimestampType()), StructField("msg", StringType()),
            StructField("seq", LongType())])

    def step(self, rows, state, wm_before, wm_after):
        new = rows.select("user_id", "ts", "seq", F.coalesce(self.is_failure, F.lit(False)).alias("fail"))
        both = state["last"].withColumn("fail", F.lit(True)).unionByName(new)
        order = Window.partitionBy("user_id").orderBy("seq")
        paired = (both.withColumn("prev_fail", F.lag("fail").over(order))
                  .withColumn("prev_ts", F.lag("ts").over(order)))
        close = F.unix_micros("ts") < F.unix_micros("prev_ts") + F.lit(self.within_us)
        warnings = paired.where(F.col("fail") & F.col("prev_fail") & close).select(
            "user_id", F.col("prev_ts").alias("first_fail_ts"), F.col("ts").alias("last_fail_ts"),
            F.lit(self.message).alias("msg"), "seq")
        latest = both.groupBy("user_id").agg(F.max_by(F.struct("ts", "seq", "fail"), "seq").alias("l"))
        last = latest.where("l.fail").select("user_id", "l.ts", "l.seq")
        return warnings, {"last": last}

    def finish(self, state, wm):
        return None


class Chain:
    """Runs ``second`` over the main output of ``first``; side outputs of both
    are kept, and the chain's main output is ``second``'s."""

    def __init__(self, first, second):
        self.first, self.second = first, second
        self.state_schemas = {**{f"first-{k}": v for k, v in first.state_schemas.items()},
                              **{f"second-{k}": v for k, v in second.state_schemas.items()}}
        self.output_schema = second.output_schema
        self.side_schemas = {**getattr(first, "side_schemas", {}), **getattr(second, "side_schemas", {})}

    def begin(self, spark, run, batch_id):
        for job in (self.first, self.second):
            if hasattr(job, "begin"):
                job.begin(spark, run, batch_id)

    @staticmethod
    def _part(state, prefix):
        return {k[len(prefix):]: v for k, v in state.items() if k.startswith(prefix)}

    @staticmethod
    def _as_dict(emitted):
        return emitted if isinstance(emitted, dict) else {"main": emitted}

    def step(self, rows, state, wm_before, wm_after):
        e1, s1 = self.first.step(rows, self._part(state, "first-"), wm_before, wm_after)
        e1 = self._as_dict(e1)
        e2, s2 = self.second.step(e1.pop("main"), self._part(state, "second-"), wm_before, wm_after)
        tables = {**{f"first-{k}": v for k, v in s1.items()}, **{f"second-{k}": v for k, v in s2.items()}}
        return {**e1, **self._as_dict(e2)}, tables

    def finish(self, state, wm):
        return self.second.finish(self._part(state, "second-"), wm)


def _on_time(delay_us: int) -> F.Column:
    """Rows not late: ts at least the watermark before them minus the delay."""
    bound = F.unix_micros("prior_max") - F.lit(delay_us)
    return F.col("prior_max").isNull() | (F.unix_micros("ts") >= bound)


class CreateTimeouts:
    """Per create, its earliest payment of the same key at or after it in
    (ts, seq) order: ``paid`` if less than ``within`` later, else ``timeout``.

    Rows below the watermark before them are dropped. Then a payment can only
    be followed by rows at or above its time, so the earliest payment known
    for a create is final: it is reported in the batch that brings it. A
    create with none is reported as timed out once the watermark reaches its
    deadline. State: creates still waiting, and payments at the watermark
    (a later create at the same time may still pair with them).
    """

    def __init__(self, key: StructField, within, is_create: F.Column, is_payment: F.Column):
        self.key = key.name
        self.within_us = micros(within)
        self.is_create, self.is_payment = is_create, is_payment
        events = StructType([key, StructField("ts", TimestampType()), StructField("seq", LongType())])
        self.state_schemas = {"creates": events, "payments": events}
        self.output_schema = StructType([
            key, StructField("status", StringType()), StructField("create_ts", TimestampType()),
            StructField("pay_ts", TimestampType()), StructField("deadline", TimestampType()),
            StructField("create_seq", LongType())])
        self.side_schemas = {"paid": self.output_schema, "timeouts": self.output_schema}

    def _report(self, creates: DataFrame, pay_ts: F.Column) -> DataFrame:
        deadline = F.unix_micros("ts") + F.lit(self.within_us)
        paid = pay_ts.isNotNull() & (F.unix_micros(pay_ts) < deadline)
        return creates.select(
            self.key, F.when(paid, F.lit("paid")).otherwise(F.lit("timeout")).alias("status"),
            F.col("ts").alias("create_ts"), F.when(paid, pay_ts).alias("pay_ts"),
            F.timestamp_micros(deadline).alias("deadline"), F.col("seq").alias("create_seq"))

    def _outputs(self, report: DataFrame) -> dict:
        return {"main": report, "paid": report.where(F.col("status") == "paid"),
                "timeouts": report.where(F.col("status") == "timeout")}

    def step(self, rows, state, wm_before, wm_after):
        kept = rows.where(_on_time(0))
        cols = [self.key, "ts", "seq"]
        creates = state["creates"].unionByName(kept.where(self.is_create).select(*cols))
        pays = state["payments"].unionByName(kept.where(self.is_payment).select(*cols))
        if wm_after is None:
            return None, {"creates": creates, "payments": pays}
        p = pays.select(F.col(self.key).alias("_k"), F.struct(F.col("ts"), F.col("seq")).alias("_p"))
        first = (creates.join(p, (F.col(self.key) == F.col("_k")) & (F.col("_p.ts") >= F.col("ts")))
                 .groupBy(*cols).agg(F.min("_p").alias("_p")))
        found = creates.join(first, cols, "left")
        due = F.unix_micros("ts") + F.lit(self.within_us) <= F.lit(wm_after)
        settled = found.where(F.col("_p").isNotNull() | due)
        waiting = found.where(F.col("_p").isNull() & ~due).select(*cols)
        recent = pays.where(F.unix_micros("ts") >= F.lit(wm_after))
        return self._outputs(self._report(settled, F.col("_p.ts"))), {"creates": waiting, "payments": recent}

    def finish(self, state, wm):
        return self._outputs(self._report(state["creates"], F.lit(None).cast("timestamp")))


class FailureRuns:
    """``times`` consecutive failures per user in (ts, seq) order with last ts
    - first ts < ``within``: user_id, first_fail_ts, last_fail_ts, msg,
    last_seq; runs overlap.

    Rows more than ``delay`` below the watermark before them are dropped, so
    a row at or below the watermark minus ``delay`` can no longer be preceded
    by a new one: such rows are settled and judged, with each user's last
    ``times - 1`` settled events as context. Rows above wait in ``pending``.
    A user's context is dropped once its newest event is ``within`` older
    than the settled time, since no run can reach back to it.
    """

    def __init__(self, is_failure: F.Column, times: int, within, delay, message: str):
        self.is_failure, self.times, self.message = is_failure, times, message
        self.within_us, self.delay_us = micros(within), micros(delay)
        events = StructType([StructField("user_id", LongType()), StructField("fail", BooleanType()),
                             StructField("ts", TimestampType()), StructField("seq", LongType())])
        self.state_schemas = {"pending": events, "context": events}
        self.output_schema = StructType([
            StructField("user_id", LongType()), StructField("first_fail_ts", TimestampType()),
            StructField("last_fail_ts", TimestampType()), StructField("msg", StringType()),
            StructField("last_seq", LongType())])

    def _judge(self, context: DataFrame, settled: DataFrame):
        both = context.withColumn("_ctx", F.lit(True)).unionByName(settled.withColumn("_ctx", F.lit(False)))
        order = Window.partitionBy("user_id").orderBy("ts", "seq")
        k = self.times - 1
        run = F.col("fail")
        for i in range(1, k + 1):
            run = run & F.coalesce(F.lag("fail", i).over(order), F.lit(False))
        first_ts = F.lag("ts", k).over(order)
        hits = (both.withColumn("_run", run).withColumn("_first", first_ts)
                .where(~F.col("_ctx") & F.col("_run")
                       & (F.unix_micros("ts") - F.unix_micros("_first") < F.lit(self.within_us))))
        found = hits.select("user_id", F.col("_first").alias("first_fail_ts"),
                            F.col("ts").alias("last_fail_ts"), F.lit(self.message).alias("msg"),
                            F.col("seq").alias("last_seq"))
        newest = Window.partitionBy("user_id").orderBy(F.col("ts").desc(), F.col("seq").desc())
        tail = (both.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") <= k)
                .drop("_n", "_ctx"))
        return found, tail

    def step(self, rows, state, wm_before, wm_after):
        kept = rows.where(_on_time(self.delay_us)).select(
            "user_id", F.coalesce(self.is_failure, F.lit(False)).alias("fail"), "ts", "seq")
        pending = state["pending"].unionByName(kept)
        if wm_after is None:
            return None, {"pending": pending, "context": state["context"]}
        settle_to = wm_after - self.delay_us
        settled = pending.where(F.unix_micros("ts") <= F.lit(settle_to))
        found, tail = self._judge(state["context"], settled)
        newest = Window.partitionBy("user_id")
        alive = F.max(F.unix_micros("ts")).over(newest) + F.lit(self.within_us) > F.lit(settle_to)
        context = tail.withColumn("_alive", alive).where("_alive").drop("_alive")
        return found, {"pending": pending.where(F.unix_micros("ts") > F.lit(settle_to)), "context": context}

    def finish(self, state, wm):
        found, _ = self._judge(state["context"], state["pending"])
        return found


class FailureEpisodes:
    """Failure-burst episodes per user in event-time order with a ``delay``
    watermark: user_id, first_fail_ts, last_fail_ts, fail_count, msg,
    first_seq for each episode with at least ``min_count`` failures.

    Rows more than ``delay`` below the watermark before them are dropped; the
    rest settle once the watermark minus ``delay`` reaches them, and no row
    can come before a settled one any more. Each batch scans the settled rows
    with the rows of each user's still open episode (from its first failure
    on); an episode whose deadline lies below the settled time can gain no
    row and is reported. State: unsettled rows, and the open episodes' rows,
    which span at most ``within``.
    """

    def __init__(self, is_failure: F.Column, within, delay, min_count: int, message):
        self.is_failure, self.min_count, self.message = is_failure, min_count, message
        self.within, self.within_us, self.delay_us = within, micros(within), micros(delay)
        events = StructType([StructField("user_id", LongType()), StructField("fail", BooleanType()),
                             StructField("ts", TimestampType()), StructField("seq", LongType())])
        self.state_schemas = {"pending": events, "context": events}
        self.output_schema = StructType([
            StructField("user_id", LongType()), StructField("first_fail_ts", TimestampType()),
            StructField("last_fail_ts", TimestampType()), StructField("fail_count", LongType()),
            StructField("msg", StringType()), StructField("first_seq", LongType())])

    def _episodes(self, rows: DataFrame) -> DataFrame:
        from eventide.operators.episodes import episodes_in_time

        return episodes_in_time(rows, "user_id", F.col("fail"), self.within, 1)

    def _report(self, episodes: DataFrame) -> DataFrame:
        return episodes.where(F.col("fail_count") >= self.min_count).select(
            F.col("key").alias("user_id"), F.timestamp_micros("first_us").alias("first_fail_ts"),
            F.timestamp_micros("last_us").alias("last_fail_ts"), "fail_count",
            self.message(F.col("fail_count")).alias("msg"), "first_seq")

    def step(self, rows, state, wm_before, wm_after):
        kept = rows.where(_on_time(self.delay_us)).select(
            "user_id", F.coalesce(self.is_failure, F.lit(False)).alias("fail"), "ts", "seq")
        pending = state["pending"].unionByName(kept)
        if wm_after is None:
            return None, {"pending": pending, "context": state["context"]}
        settle_to = wm_after - self.delay_us
        scanned = state["context"].unionByName(pending.where(F.unix_micros("ts") <= F.lit(settle_to)))
        episodes = self._episodes(scanned)
        closed = F.col("first_us") + F.lit(self.within_us) < F.lit(settle_to)
        still_open = episodes.where(~closed).select(F.col("key").alias("user_id"), "first_us", "first_seq")
        t = F.unix_micros("ts")
        from_first = (t > F.col("first_us")) | ((t == F.col("first_us")) & (F.col("seq") >= F.col("first_seq")))
        context = scanned.join(still_open, "user_id").where(from_first).drop("first_us", "first_seq")
        return self._report(episodes.where(closed)), {
            "pending": pending.where(F.unix_micros("ts") > F.lit(settle_to)), "context": context}

    def finish(self, state, wm):
        return self._report(self._episodes(state["context"].unionByName(state["pending"])))
