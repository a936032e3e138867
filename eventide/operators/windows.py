"""Event-time window aggregation over epoch-aligned, half-open windows.

A sliding window of ``size`` starting every ``slide`` holds an event at ``ts``
iff ``end - size <= ts < end`` with ``end`` a multiple of ``slide``: each event
lies in ``size / slide`` windows. Spark's ``window()`` copies every event into
every window (an ``Expand``), which is right for a handful of windows per event
and hopeless for thousands, so :func:`sliding_counts` picks a plan by ratio:

* ratio <= ``EXPAND_LIMIT``: ``window()`` with map-side partial counts;
* larger ratios: counts per key and *pane* (one slide), turned into +cnt at the
  first window end holding the pane and -cnt just past the last one; a running
  sum per key gives every window's count, and runs of equal counts are filled
  in with ``sequence``. Work follows input plus output, not input x ratio.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timecols import floor_to, from_micros, micros, ts_micros

EXPAND_LIMIT = 4


def _ratio(size, slide) -> int:
    size_us, slide_us = micros(size), micros(slide)
    if size_us <= 0 or slide_us <= 0 or size_us % slide_us:
        raise ValueError("window size must be a positive multiple of the slide")
    return size_us // slide_us


def window_ends(df: DataFrame, size, slide=None, ts: str = "ts") -> DataFrame:
    """Adds ``window_end`` per window holding the row (``size / slide`` copies).

    Meant for small ratios; used by aggregates other than counts.
    """
    slide = slide or size
    col = F.window(F.col(ts), f"{micros(size)} microseconds", f"{micros(slide)} microseconds")
    return df.withColumn("window_end", col.end)


def windowed_agg(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column], size,
                 slide=None, ts: str = "ts", with_start: bool = False) -> DataFrame:
    """``aggs`` per key and sliding (or tumbling) window, via ``window()``."""
    slide = slide or size
    _ratio(size, slide)
    win = F.window(F.col(ts), f"{micros(size)} microseconds", f"{micros(slide)} microseconds")
    out = df.groupBy(win.alias("w"), *keys).agg(*aggs)
    cols = [F.col("w.start").alias("window_start")] if with_start else []
    cols += [F.col("w.end").alias("window_end")]
    rest = [c for c in out.columns if c != "w"]
    return out.select(*cols, *rest)


def tumbling_counts(df: DataFrame, keys: Sequence[str], size, ts: str = "ts",
                    name: str = "cnt") -> DataFrame:
    """Rows per key and epoch-aligned tumbling window: window_end, *keys, cnt."""
    end = from_micros(floor_to(ts, size) + F.lit(micros(size)))
    return df.groupBy(end.alias("window_end"), *keys).agg(F.count(F.lit(1)).alias(name))


def sliding_counts(df: DataFrame, keys: Sequence[str], size, slide, ts: str = "ts",
                   with_start: bool = False, name: str = "cnt",
                   method: str = "auto") -> DataFrame:
    """Rows per key and sliding window; only windows holding rows appear.

    Output: [window_start], window_end, *keys, cnt. ``method`` is ``"expand"``,
    ``"runs"`` or ``"auto"`` (expand for at most ``EXPAND_LIMIT`` windows per
    row). Null keys form their own groups.
    """
    ratio = _ratio(size, slide)
    if method == "auto":
        method = "expand" if ratio <= EXPAND_LIMIT else "runs"
    if method == "expand":
        return windowed_agg(df, keys, [F.count(F.lit(1)).alias(name)], size, slide, ts,
                            with_start)
    if method != "runs":
        raise ValueError(f"unknown method {method!r}")
    return _sliding_counts_by_runs(df, list(keys), micros(size), micros(slide), ts,
                                   with_start, name)


def _sliding_counts_by_runs(df, keys, size_us, slide_us, ts, with_start, name):
    pane = floor_to(ts, slide_us / 1_000_000)
    rows = df.select(*keys, (pane + F.lit(slide_us)).alias("_lo"), (pane + F.lit(size_us)).alias("_hi"))
    out = counts_over_ends(rows, keys, "_lo", "_hi", slide_us, name)
    cols = [from_micros(F.col("end_us") - F.lit(size_us)).alias("window_start")] if with_start else []
    cols += [from_micros(F.col("end_us")).alias("window_end")]
    return out.select(*cols, *keys, name)


def dealt(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """`df` with the rows of equal `keys` in one of `tasks` tasks; unchanged if `tasks` is None."""
    return df.repartition(tasks, *keys) if tasks else df


def pane_totals(df: DataFrame, keys: Sequence[str], sums: Mapping[str, Column], tasks: int | None = None,
                pane: str = "pane_end", name: str = "cnt") -> DataFrame:
    """*keys, pane, cnt and the totals of `sums` (long columns by name) of the distinct rows of `df` per key and pane.

    Rows are dealt out by key and pane, so that a key with many rows does not
    fill one task, and copies, counts and totals take a single shuffle.
    """
    rows = dealt(df.where(F.col(pane).isNotNull()), tasks, *keys, pane).distinct()
    return rows.groupBy(*keys, pane).agg(F.count(F.lit(1)).alias(name), *(F.sum(c).alias(total) for total, c in sums.items()))


def sliding_totals(panes: DataFrame, keys: Sequence[str], totals: Sequence[str], size, slide,
                   pane: str = "pane_end") -> DataFrame:
    """window_end, *keys and the sums of `totals` per key and sliding window.

    `panes` has one row per key and pane (one slide) with the pane's end in
    microseconds; the first of `totals` is its number of rows. A key's rows are
    read in order of time, so memory does not follow the number of windows.
    """
    _ratio(size, slide)
    changes = F.explode(F.array(F.struct(F.col(pane).alias("t"), *totals),
                                F.struct((F.col(pane) + F.lit(micros(size))).alias("t"), *((-F.col(c)).alias(c) for c in totals))))
    runs = _levels(panes.select(*keys, changes.alias("c")).select(*keys, "c.*"), keys, {c: c for c in totals}, totals[0])
    out = runs.select(*keys, _ends(micros(slide)).alias("end_us"), *totals)
    return out.select(from_micros(F.col("end_us")).alias("window_end"), *keys, *totals)


def tumbling_series(panes: DataFrame, keys: Sequence[str], by: Sequence[str], size, slide, tasks: int | None = None,
                    pane_end: str = "window_end", name: str = "cnt") -> DataFrame:
    """*keys, span, series, `name`: the sums of `name` of `panes` (rows per slide, with its end) per key and sliding window.

    Sliding windows are `size / slide` series of tumbling windows. A window ends
    at `span + series`: a multiple of the size and the time from there, both in
    microseconds. The windows of a pane lie in two spans at most, so rows are
    dealt into `tasks` tasks by span and by some of the keys, `by`. Whatever
    takes the rows of `by` and a window together then finds them in one task.
    Rows without a pane end have no span and count in every series.
    """
    _ratio(size, slide)
    slide_us, rest_us = F.lit(micros(slide)), F.lit(micros(size) - micros(slide))
    spans = F.sequence(floor_to(pane_end, size), ts_micros(pane_end) + rest_us, F.lit(micros(size)))
    rows = dealt(panes.withColumn("span", F.explode_outer(spans)), tasks, *by, "span")
    first = F.coalesce(ts_micros(pane_end) - F.col("span"), F.lit(0))
    changes = F.explode(F.array(F.struct(F.greatest(F.lit(0), first).alias("t"), name),
                                F.struct((F.least(rest_us, first + rest_us) + slide_us).alias("t"), (-F.col(name)).alias(name))))
    keys = [*keys, "span"]
    sums = _levels(rows.select(*keys, changes.alias("c")).select(*keys, "c.*"), keys, {name: name}, name)
    return sums.select(*keys, _ends(micros(slide)).alias("series"), name)


def _levels(changes: DataFrame, keys: Sequence[str], totals: Mapping[str, str], count: str) -> DataFrame:
    """Running sums per key over the changes at `t`, each with `next_t`, where the next one begins; none where `count` is 0.

    Of several changes at one time, only the last has the whole sum.
    """
    order = Window.partitionBy(*[F.col(k) for k in keys]).orderBy("t")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return (changes
            .select(*keys, "t", F.lead("t").over(order).alias("next_t"), *(F.sum(c).over(so_far).alias(out) for out, c in totals.items()))
            .where((F.col(count) != 0) & (F.col("next_t") > F.col("t"))))


def _ends(slide_us: int) -> Column:
    """The window ends from `t` to just before `next_t`, one row each."""
    return F.explode(F.sequence(F.col("t"), F.col("next_t") - F.lit(slide_us), F.lit(slide_us)))


def counts_over_ends(df: DataFrame, keys, lo: str, hi: str, slide_us: int, name: str = "cnt", n: int | None = None,
                     span_us: int | None = None) -> DataFrame:
    """Rows active per key and window end: output *keys, end_us, ``name``.

    Each row is active for the window ends ``lo, lo + slide, ..., hi`` (epoch
    microseconds, multiples of the slide; none if ``hi < lo``). Every row
    becomes +1 at ``lo`` and -1 at ``hi + slide``; deltas are summed per key
    and change point (map-side first), a running sum per key gives the level,
    and each run of one level is expanded to its window ends. Cost follows the
    input rows plus the output rows, however many windows a row spans.

    Given ``n``, only counts that can be among the ``n`` highest of their window
    end (ties to the smaller key) are sure to be there. Most others are found in
    spans of ``span_us``, the window size, and are not expanded.
    """
    keys = list(keys)
    active = df.where(F.col(hi) >= F.col(lo)).select(*keys, F.col(lo).alias("_lo"), F.col(hi).alias("_hi"))
    if n:
        runs = _leading_runs(active, keys, slide_us, name, n, span_us)
    else:
        deltas = _changes(active, keys, slide_us).groupBy(*keys, "t").agg(F.sum("d").alias("d"))
        runs = _levels(deltas, keys, {name: "d"}, name)
    return runs.select(*keys, _ends(slide_us).alias("end_us"), name)


def _changes(active: DataFrame, keys: Sequence[str], slide_us: int) -> DataFrame:
    """*keys, t, d: +1 at the first window end of each row and -1 after its last one."""
    change = F.explode(F.array(
        F.struct(F.col("_lo").alias("t"), F.lit(1).cast("long").alias("d")),
        F.struct((F.col("_hi") + F.lit(slide_us)).alias("t"), F.lit(-1).cast("long").alias("d")),
    ))
    return active.select(*keys, change.alias("c")).select(*keys, "c.*")


def _leading_runs(active: DataFrame, keys: Sequence[str], slide_us: int, name: str, n: int, span_us: int) -> DataFrame:
    """Runs of equal counts within spans of time, without those that `n` keys outrank at every window end of their span.

    All rows of a span are in one task. A key that is there from the start of a
    span to its end ranks nowhere in it below the place of its lowest count.
    """
    start, rest = F.col("_lo") - F.pmod("_lo", F.lit(span_us)), F.lit(span_us - slide_us)
    rows = active.withColumn("span", F.explode(F.sequence(start, F.col("_hi"), F.lit(span_us)))).repartition("span")
    rows = rows.withColumns({"_lo": F.greatest("_lo", "span"), "_hi": F.least("_hi", F.col("span") + rest)})
    runs = _levels(_changes(rows, [*keys, "span"], slide_us), [*keys, "span"], {name: "d"}, name)

    place = lambda count: F.struct((-count).alias(name), *keys)
    of_key = Window.partitionBy(*keys, "span")
    throughout = F.sum(F.col("next_t") - F.col("t")).over(of_key) == F.lit(span_us)
    lowest = F.when(throughout & (F.col("t") == F.col("span")), place(F.min(name).over(of_key)))
    in_span = Window.partitionBy("span").orderBy(F.col("lowest").asc_nulls_last())
    nth = F.nth_value("lowest", n).over(in_span.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return runs.withColumn("lowest", lowest).withColumn("nth", nth).where(F.col("nth").isNull() | (place(F.col(name)) <= F.col("nth")))


__all__ = ["sliding_counts", "dealt", "pane_totals", "sliding_totals", "tumbling_series", "counts_over_ends", "tumbling_counts", "windowed_agg", "window_ends",
           "ts_micros", "EXPAND_LIMIT"]
