"""Sharding by longest-processing-time scheduling.

Rows with equal keys must stay in one shard. Groups are taken from the largest
to the smallest, and each goes to the shard with the least load so far, which a
heap gives. A group below a set share of the whole joins a bundle of small
groups first, so the heap sees a number of items that depends on the number of
shards and never on the number of rows.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.tables import checkpointed, read_table

BUNDLES_PER_SHARD = 2048


def schedule(sizes: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Shard of each item; `sizes` holds (item, size). Ties go by item and shard number."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for item, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(heap)
        placed[item] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def assign_shards(df: DataFrame, key: Column, size: Column, shards: int) -> DataFrame:
    """`df` with the column `shard` (0 to shards - 1); any such column of `df` is replaced.

    Rows with equal `key` share a shard, null keys too. The loads, sums of
    `size`, differ by about one bundle (1 / BUNDLES_PER_SHARD of a shard)
    unless one group alone exceeds a shard's fair part. An empty table stays
    empty. Keys are compared by a 64-bit hash: a collision only keeps two
    groups together.
    """
    spark = df.sparkSession
    bundles = shards * BUNDLES_PER_SHARD
    rows = df.withColumns({"__group": F.xxhash64(key), "__size": F.coalesce(size.cast("long"), F.lit(0))})
    groups = rows.groupBy("__group").agg(F.sum("__size").alias("size"))
    total = rows.agg(F.sum("__size")).first()[0] or 0
    # At most `bundles` groups exceed this size, so at most that many stand alone.
    large = F.col("size") * bundles > F.lit(total)
    alone = {r[0]: r[1] for r in groups.where(large).collect()}
    bundle = F.pmod(F.col("__group"), F.lit(bundles))
    small = groups.where(~large).groupBy(bundle.alias("bundle")).agg(F.sum("size").alias("size")).collect()

    names = [("g", group) for group in alone] + [("b", r["bundle"]) for r in small]
    loads = [*alone.values(), *(r["size"] for r in small)]
    placed = schedule(list(enumerate(loads)), shards)
    table = [(group, placed[i]) for i, (kind, group) in enumerate(names) if kind == "g"]
    rest = [(number, placed[i]) for i, (kind, number) in enumerate(names) if kind == "b"]
    # Both tables hold at most `bundles` rows, whatever the input.
    by_group = F.broadcast(spark.createDataFrame(table, "__group long, __own int"))
    by_bundle = F.broadcast(spark.createDataFrame(rest, "__bundle long, __shared int"))
    out = rows.withColumn("__bundle", bundle).join(by_group, "__group", "left").join(by_bundle, "__bundle", "left")
    return out.withColumn("shard", F.coalesce("__own", "__shared")).drop(
        "__group", "__size", "__bundle", "__own", "__shared")


def number_within_shards(df: DataFrame) -> DataFrame:
    """`df` with `slot`, which counts the rows of each shard from 0 without gaps.

    Each written partition numbers its own rows, and the counts of the
    partitions before it give where it begins, so no task holds a whole shard.
    """
    kept = checkpointed(df).withColumns({"__part": F.spark_partition_id(), "__at": F.monotonically_increasing_id()})
    counts = kept.groupBy("shard", "__part").agg(F.count("*").alias("__n"))
    before = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("shard", "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__begin"))
    own = F.row_number().over(Window.partitionBy("shard", "__part").orderBy("__at")) - 1
    return (kept.withColumn("__own", own).join(begins, ["shard", "__part"])
            .withColumn("slot", F.col("__begin") + F.col("__own")).drop("__part", "__at", "__own", "__begin"))


def shard_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Every document with its shard and its place there; shards have nearly equal
    bytes and equal texts share one. A null text counts as an empty one."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("__text"))
    placed = assign_shards(docs, F.col("__text"), F.col("size"), shards).drop("__text")
    return number_within_shards(placed).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
