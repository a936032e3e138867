"""Window jobs on Spark's own state, with lateness judged row by row.

A row counts in a window only if no row delivered before it has reached the
window's end. Spark's watermark moves between micro-batches only, so a first
stream notes beside each row the newest time before it. A second one reads
these notes, leaves out what is late and hands the rest to Spark's streaming
aggregation, which keeps the open windows and nothing else.

The watermark is set on window ends, one window length behind the newest. That
is the start of the newest slide: a window closes when a row reaches its end,
and a row that is on time is never dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.timecols import micros
from eventide.operators.lateness import prior_max

PROGRESS = "newest_us long, max_seq long"
NEVER = (1 << 63) - 1
# Later than any event; closes every window.
END_OF_INPUT = "9000-01-01 00:00:00"


def start_table(spark: SparkSession, schema, path: str, rows=()) -> None:
    """Write the first rows of a table unless it is there, so that it can be read before any batch has run."""
    spark.createDataFrame(list(rows), schema).write.mode("ignore").parquet(path)


def note_arrivals(stream: DataFrame, folder: str) -> DataFrame:
    """Write the rows of ``stream`` (with ts and seq) to ``<folder>/arrivals``, each seq once, and return them as a stream.

    ``prior_max`` is the largest ts among all rows delivered before. A batch
    that is run again overwrites its own files. The returned stream has to be
    read after this function, as it takes whole batches.
    """
    spark = stream.sparkSession
    empty = stream.sparkSession.createDataFrame([], stream.schema).withColumns(
        {"prior_max": F.lit(None).cast("timestamp"), "batch": F.lit(0).cast("long")})
    start_table(spark, empty.schema, f"{folder}/arrivals/start")
    start_table(spark, PROGRESS, f"{folder}/progress/-1", [(None, None)])

    def note(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = session.read.schema(PROGRESS).parquet(f"{folder}/progress/{batch_id - 1}").first()
        rows = batch.distinct()
        low = None if before["max_seq"] is None else batch.agg(F.min("seq")).first()[0]
        if low is not None and low <= before["max_seq"]:  # it may repeat rows of earlier batches
            earlier = session.read.schema(empty.schema).parquet(f"{folder}/arrivals/*")
            rows = rows.join(earlier.where((F.col("seq") >= low) & (F.col("batch") < batch_id)).select("seq"), "seq", "left_anti")
        newest = F.timestamp_micros(F.lit(before["newest_us"]).cast("long"))
        noted = prior_max(rows, "ts", "seq", "prior_max").withColumns(
            {"prior_max": F.greatest("prior_max", newest), "batch": F.lit(batch_id).cast("long")}).select(empty.columns)
        noted.write.mode("overwrite").parquet(f"{folder}/arrivals/{batch_id}")
        written = session.read.schema(empty.schema).parquet(f"{folder}/arrivals/{batch_id}")
        written.agg(F.greatest(F.unix_micros(F.max("ts")), F.lit(before["newest_us"]).cast("long")).alias("newest_us"),
                    F.greatest(F.max("seq"), F.lit(before["max_seq"]).cast("long")).alias("max_seq")).coalesce(1).write.mode(
            "overwrite").parquet(f"{folder}/progress/{batch_id}")

    stream.writeStream.foreachBatch(note).option("checkpointLocation", f"{folder}/checkpoints/arrivals").trigger(
        availableNow=True).start().awaitTermination()
    return spark.readStream.schema(empty.schema).parquet(f"{folder}/arrivals/*")


def note_end(arrivals: DataFrame, folder: str) -> None:
    """Note that no more rows will come."""
    last = {"ts": F.lit(END_OF_INPUT)}
    arrivals.sparkSession.range(1).select(
        [last.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in arrivals.schema]).write.mode(
        "overwrite").parquet(f"{folder}/arrivals/end")


def window_bounds(counted: Column, size, slide=None) -> tuple[Column, Column, Column]:
    """First and last window end of a row in microseconds, and the time that was reached before it.

    For rows that are not counted that time is never, so that no window is open to them.
    """
    length, step = micros(size), micros(slide or size)
    pane = F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), F.lit(step))
    reached = F.when(counted, F.coalesce(F.unix_micros("prior_max"), F.lit(-NEVER))).otherwise(F.lit(NEVER))
    return pane + step, pane + length, reached


def in_open_windows(arrivals: DataFrame, counted: Column, size, slide=None) -> DataFrame:
    """The rows that meet ``counted``, once for each window they are on time for, with its ``window_end``.

    All rows move the watermark, also those that are not counted.
    """
    first, last, reached = window_bounds(counted, size, slide)
    ends = F.when(counted, F.sequence(first, last, F.lit(micros(slide or size)))).otherwise(F.array(last))
    rows = arrivals.withColumn("reached", reached).withColumn("window_end", F.explode(ends)).withColumn(
        "window_end", F.timestamp_micros("window_end"))
    # A filter that does not use window_end would be moved below the watermark.
    return rows.withWatermark("window_end", f"{micros(size)} microseconds").where(
        F.unix_micros("window_end") > F.col("reached"))


def count_changes(arrivals: DataFrame, counted: Column, keys: list[str], size, slide) -> DataFrame:
    """``change`` in the count of ``keys`` between the window that ends a slide before ``at`` and the one that ends then.

    A row adds one at the first window it is on time for, and takes it away after the last.
    """
    step = micros(slide)
    first, last, reached = window_bounds(counted, size, slide)
    # The first window end after the time reached.
    still_open = F.when(F.col("reached") > F.lit(-NEVER), F.col("reached") - F.pmod("reached", F.lit(step)) + step)
    after = F.struct((F.col("last") + step).alias("at"), F.lit(-1).alias("change"))
    on_time = F.array(F.struct(F.col("first").alias("at"), F.lit(1).alias("change")), after)
    rows = arrivals.withColumns({"reached": reached, "last": last, "first": first}).withColumn(
        "first", F.when(F.col("reached") < NEVER, F.greatest("first", still_open)))
    changes = rows.withColumn("c", F.explode(F.when(F.col("first") <= F.col("last"), on_time).otherwise(F.array(after)))).select(
        *keys, F.timestamp_micros("c.at").alias("at"), "c.change",
        F.when(F.col("first") <= F.col("last"), F.lit(-NEVER)).otherwise(F.lit(NEVER)).alias("from"))
    return (changes.withWatermark("at", f"{micros(size) + step} microseconds").where(F.unix_micros("at") > F.col("from"))
            .groupBy("at", *keys).agg(F.sum("change").alias("change")))


def noted_input(stream: DataFrame, folder: str, ended: bool) -> DataFrame:
    arrivals = note_arrivals(stream, folder)
    if ended:
        note_end(arrivals, folder)
    return arrivals


def run_aggregate(found: DataFrame, folder: str, write: Callable[[DataFrame, int], None]) -> None:
    found.writeStream.foreachBatch(write).option(
        "checkpointLocation", f"{folder}/checkpoints/windows").trigger(availableNow=True).start().awaitTermination()


def run_windows(stream: DataFrame, folder: str, counted: Column, size, aggregate: Callable[[DataFrame], DataFrame], schema: str,
                slide=None, ended: bool = True) -> DataFrame:
    """Run ``aggregate`` over the on-time rows of each window, and return all that it gave so far.

    Each window comes once, when it closes. With ``ended=False`` more rows may
    follow: called again with the same folder, the job goes on where it stopped.
    Otherwise all windows close, and later rows count no more.
    """
    start_table(stream.sparkSession, schema, f"{folder}/output/batch=-1")
    columns = [column.split()[0] for column in schema.split(", ")]

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(columns).write.mode("overwrite").parquet(f"{folder}/output/batch={batch_id}")

    run_aggregate(aggregate(in_open_windows(noted_input(stream, folder, ended), counted, size, slide)), folder, write)
    return stream.sparkSession.read.schema(schema).parquet(f"{folder}/output").select(columns)


def run_fine_windows(stream: DataFrame, folder: str, counted: Column, keys: list[str], size, slide, ended: bool = True) -> DataFrame:
    """window_start, window_end, ``keys`` and cnt: on-time rows per window, for windows that slide by a small part of their size.

    Spark's state holds the changes from one window to the next, so a row costs
    two entries, however many windows it lies in. A window's count is the sum of
    the changes up to it; it is written once, when the next change of its keys
    is final. ``ended`` is as in :func:`run_windows`.
    """
    spark, step = stream.sparkSession, micros(slide)
    types = ", ".join(f"{key} {stream.schema[key].dataType.simpleString()}" for key in keys)
    start_table(spark, f"at timestamp, {types}, change long", f"{folder}/levels/-1")
    schema = f"window_start timestamp, window_end timestamp, {types}, cnt long"
    start_table(spark, schema, f"{folder}/output/batch=-1")

    def write(batch: DataFrame, batch_id: int) -> None:
        levels = batch.sparkSession.read.schema(batch.schema).parquet(f"{folder}/levels/{batch_id - 1}")
        order = Window.partitionBy(*keys).orderBy("at")
        runs = batch.unionByName(levels).withColumns({
            "cnt": F.sum("change").over(order), "next": F.lead("at").over(order)}).where("cnt != 0").persist()
        runs.where("next IS NULL").select("at", *keys, F.col("cnt").alias("change")).write.mode("overwrite").parquet(
            f"{folder}/levels/{batch_id}")
        ends = F.sequence(F.unix_micros("at"), F.unix_micros("next") - step, F.lit(step))
        runs.where("next IS NOT NULL").withColumn("end", F.explode(ends)).select(
            F.timestamp_micros(F.col("end") - micros(size)).alias("window_start"), F.timestamp_micros("end").alias("window_end"),
            *keys, "cnt").write.mode("overwrite").parquet(f"{folder}/output/batch={batch_id}")
        runs.unpersist()

    run_aggregate(count_changes(noted_input(stream, folder, ended), counted, keys, size, slide), folder, write)
    return spark.read.schema(schema).parquet(f"{folder}/output").drop("batch")
