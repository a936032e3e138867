"""Event patterns over each key's events in (ts, seq) or arrival order.

Strict sequences (``a`` then directly ``b`` then ``c``, all within a time
bound) only look a few events back, and never further back in time than the
bound. :func:`bounded_history` exploits that to split a hot key: events are
partitioned by key and time bucket, and the last ``lookback`` of each bucket
is copied into the next bucket as context rows. ``lag`` inside a (key,
bucket) partition then sees every predecessor that can still match, while no
task has to hold a key's whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timecols import micros

BUCKET = "1 hour"


def bounded_history(df: DataFrame, key: str, lookback, ts: str = "ts",
                    bucket=BUCKET) -> tuple[DataFrame, Window]:
    """Rows plus context copies, and the window to take lags over.

    Adds ``_bucket`` and ``_context`` (true for copies, which callers drop after
    computing lags). Valid for lags whose match requires the predecessor to be
    at most ``lookback`` before the row.
    """
    bucket_us, look_us = micros(bucket), micros(lookback)
    if look_us > bucket_us:
        raise ValueError("lookback must not exceed the bucket")
    us = F.unix_micros(F.col(ts))
    rows = df.withColumn("_bucket", F.floor(us / F.lit(bucket_us))).withColumn("_context", F.lit(False))
    tail = rows.where(F.pmod(us, F.lit(bucket_us)) >= F.lit(bucket_us - look_us))
    copies = tail.withColumn("_bucket", F.col("_bucket") + 1).withColumn("_context", F.lit(True))
    spec = Window.partitionBy(key, "_bucket").orderBy(F.col(ts), F.col("seq"))
    return rows.unionByName(copies), spec


def strict_sequence(df: DataFrame, key: str, stages: Sequence[Column], within,
                    ts: str = "ts", strict_bound: bool = True,
                    order: str = "time") -> DataFrame:
    """Rows completing ``len(stages)`` consecutive events of a key, the i-th
    meeting ``stages[i]``, with last ts - first ts < ``within``
    (``<=`` if ``strict_bound`` is false).

    Adds ``first_ts`` and ``first_seq`` of the first event of the match.
    ``order="time"`` uses (ts, seq) order with :func:`bounded_history`;
    ``order="arrival"`` uses seq order over the key's whole history.
    """
    k = len(stages)
    flags = [F.coalesce(c, F.lit(False)).alias(f"_s{i}") for i, c in enumerate(stages)]
    rows = df.select("*", *flags)
    if order == "time":
        rows, spec = bounded_history(rows, key, within, ts)
    elif order == "arrival":
        rows = rows.withColumn("_context", F.lit(False))
        spec = Window.partitionBy(key).orderBy(F.col("seq"))
    else:
        raise ValueError("order must be 'time' or 'arrival'")
    back = k - 1
    cond = F.lit(True)
    for i in range(k):
        lag = back - i
        flag = F.col(f"_s{i}") if lag == 0 else F.lag(f"_s{i}", lag).over(spec)
        cond = cond & F.coalesce(flag, F.lit(False))
    first_ts = F.col(ts) if back == 0 else F.lag(ts, back).over(spec)
    first_seq = F.col("seq") if back == 0 else F.lag("seq", back).over(spec)
    span = F.unix_micros(F.col(ts)) - F.unix_micros(first_ts)
    bound = span < F.lit(micros(within)) if strict_bound else span <= F.lit(micros(within))
    out = rows.select("*", first_ts.alias("first_ts"), first_seq.alias("first_seq"),
                      (cond & F.coalesce(bound, F.lit(False))).alias("_hit"))
    drop = [c for c in out.columns if c.startswith("_")]
    return out.where(F.col("_hit") & ~F.col("_context")).drop(*drop)


def followed_by(first: DataFrame, then: DataFrame, key: str, ts: str = "ts") -> DataFrame:
    """Pairs each ``first`` row with the earliest ``then`` row of its key at or
    after its time, in (ts, seq) order (a forward as-of match).

    Adds ``next_ts``, ``next_seq`` and ``next_row`` (struct of the ``then``
    row's columns, null if none). Both sides are tagged and unioned; a running
    ``last`` over the key's events in descending order carries the nearest
    later ``then`` row back to each ``first`` row. A ``then`` row at the same
    time as a ``first`` row counts as after it.
    """
    then_cols = [c for c in then.columns]
    left = first.select(F.col(key), F.col(ts).alias("_t"), F.col("seq").alias("_q"),
                        F.lit(0).alias("_kind"), F.struct(*[F.col(c) for c in first.columns]).alias("_first"),
                        F.lit(None).cast(then.select(F.struct(*then_cols)).schema[0].dataType).alias("_then"))
    right = then.select(F.col(key), F.col(ts).alias("_t"), F.col("seq").alias("_q"),
                        F.lit(1).alias("_kind"),
                        F.lit(None).cast(first.select(F.struct(*first.columns)).schema[0].dataType).alias("_first"),
                        F.struct(*[F.col(c) for c in then_cols]).alias("_then"))
    both = left.unionByName(right)
    spec = (Window.partitionBy(key)
            .orderBy(F.col("_t").desc(), F.col("_kind").desc(), F.col("_q").desc())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    nearest = F.last("_then", ignorenulls=True).over(spec)
    out = both.select("_kind", "_first", nearest.alias("next_row")).where(F.col("_kind") == 0)
    return out.select("_first.*", F.col(f"next_row.{ts}").alias("next_ts"),
                      F.col("next_row.seq").alias("next_seq"), "next_row")
