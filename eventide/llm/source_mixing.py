"""Mixes sources in set proportions by weighted fair queueing.

The documents of a source queue up in random order, as often as they may be
repeated. Each has a virtual finish time: the words of its source up to its
end, divided by the words the source is to give. Sorted by that time, all
sources advance evenly towards their targets, and the mix ends where its
budget is used up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.tables import checkpointed, read_table, written

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"
SEED = 13
# A source's queue is added up in so many pieces, each by itself.
PIECE_BITS = 12


def with_targets(sources: DataFrame, weights: Sequence[float], repeats: int) -> DataFrame:
    """`sources` (source, source_size) with `target`, the words each source is to give.

    The sources, ordered by name with null last, have the `weights` in turn.
    They share the sum of all sizes by weight, but none gives more than
    `repeats` times its size; the others share what it leaves. The table has
    one row per source, and one task orders it.
    """
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.pmod(F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1, F.lit(len(weights)))
    weighted = sources.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn + 1)).withColumns({
        "most": (F.col("source_size") * repeats).cast("double"), "budget": F.sum("source_size").over(everything)})
    # Were all targets to rise together, in proportion to the weights, the sources would reach their limits in this order.
    filling = Window.orderBy(F.col("most") / F.col("weight"), "weight", "source")
    used = (F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, 0))
            + F.col("most") / F.col("weight") * F.coalesce(F.sum("weight").over(filling.rowsBetween(1, Window.unboundedFollowing)), F.lit(0.0)))
    limited = weighted.withColumn("full", used <= F.col("budget"))
    left = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(everything), F.lit(0.0))
    rest = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return limited.withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(left * F.col("weight") / rest)).select(
        *sources.columns, "target")


def queue_up(docs: DataFrame) -> DataFrame:
    """`docs` (with source, size and `__draw`, a random number) with `end`: the words of its source up to its own end.

    A source may hold most of the rows, so its queue is cut into pieces, whose
    sums tell where each one begins.
    """
    rows = docs.withColumn("__piece", F.shiftright("__draw", 64 - PIECE_BITS))
    sums = rows.groupBy("source", "__piece").agg(F.sum("size").alias("__sum"))
    before = Window.partitionBy("source").orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    begins = sums.select(F.col("source").alias("__source"), F.col("__piece").alias("__at"),
                         F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__begin"))
    within = Window.partitionBy("source", "__piece").orderBy("__draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = rows.withColumn("__own", F.sum("size").over(within))
    same = F.col("source").eqNullSafe(F.col("__source")) & (F.col("__piece") == F.col("__at"))
    return queued.join(begins, same).withColumn("end", F.col("__begin") + F.col("__own")).select(*docs.columns, "end")


def truncate(queue: DataFrame, sources: DataFrame, repeats: int) -> DataFrame:
    """source and `cut`: how many words of its repeated queue the mix takes.

    All queued documents are sorted by finish time and taken as long as they
    fit the budget, the sum of the targets. Whole ranges of the sorted rows are
    added up; only the one in which the budget ends is gone through by row.
    """
    again = F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("__round")
    joined = queue.where("size > 0").join(sources.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source")))
    turns = joined.select("source", "size", "target", "end", "source_size", again).select(
        "source", "size", "target", (F.col("end") + F.col("__round") * F.col("source_size")).alias("reach")).withColumn(
        "finish", F.col("reach") / F.col("target"))
    order = ["finish", "source", "reach"]
    ranged = checkpointed(turns.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    sums = ranged.groupBy("range").agg(F.sum("size").alias("own"))
    upto = sums.select("range", "own", F.sum("own").over(Window.orderBy("range")).alias("upto"))
    budget = sources.agg(F.round(F.sum("target")).cast("long").alias("budget"))
    # Two numbers: the range in which the budget ends, and what is left of the budget there.
    last = upto.crossJoin(F.broadcast(budget)).where("upto > budget").agg(
        F.min(F.struct("range", (F.col("budget") - F.col("upto") + F.col("own")).alias("left"))).alias("at")).first()["at"]
    taken = ranged
    if last:
        running = F.sum("size").over(Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
        partly = ranged.where(F.col("range") == last["range"]).withColumn("running", running).where(F.col("running") <= last["left"])
        taken = ranged.where(F.col("range") < last["range"]).unionByName(partly.drop("running"))
    return taken.groupBy("source").agg(F.max("reach").alias("cut"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: int = MOST_REPEATS, seed: int = SEED) -> DataFrame:
    """doc_id, source, size, source_size, target and taken: how many words of each document the mix takes.

    Sizes are numbers of words, `target` is what the document's source is to
    give, and `taken` counts repeats: it is the size times 0 to `repeats`. A
    source falls short of its target by less than one document, and goes beyond
    it only by what such gaps of others leave. The order is random but fixed by
    `seed`, so that reruns agree. Null texts have no words, null is a
    source like any other, repeated rows are documents of their own, an empty
    table gives no rows, and other columns do not matter.
    """
    sized = written(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text", F.lit(seed)).alias("__draw")))
    sources = written(with_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, repeats))
    queue = written(queue_up(sized))
    # Written, so that Spark knows how small it is and need not deal the documents by source to join it.
    limits = written(sources.alias("s").join(
        truncate(queue, sources, repeats).alias("c"), F.col("s.source").eqNullSafe(F.col("c.source")), "left").select(
        F.col("s.source").alias("__source"), "source_size", "target", F.coalesce("cut", F.lit(0)).alias("cut")))
    rounds = F.when(F.col("cut") >= F.col("end"), F.expr("(cut - end) div source_size") + 1).otherwise(0)
    return queue.join(limits, F.col("source").eqNullSafe(F.col("__source"))).select(
        "doc_id", "source", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.col("size") * rounds).otherwise(0).cast("long").alias("taken"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all documents takes from each, the sources weighted 5, 2, 1 in turn."""
    return mix_sources(read_table(spark, folder, "documents")).drop("source")
