"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import passing_tables, written


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node of its component, for each node in `links` (a, b).

    Links are moved, in turns, from each node's larger and smaller neighbours
    to the smallest neighbour, until every node hangs on its root alone. A turn
    needs one minimum and one join per node; no task gathers the neighbours of
    a node. The number of turns grows with the logarithm of the longest path.
    """

    def moved(edges: DataFrame, larger: bool) -> DataFrame:
        """Links of `edges` (a > b) with neighbours hung on the smallest neighbour."""
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        hung = both.join(least, "a").where((F.col("b") > F.col("a")) if larger else F.lit(True)).select(
            F.col("b").alias("a"), F.col("least").alias("b"))
        if not larger:
            hung = hung.union(least)
        return hung.where("a != b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    with passing_tables(links.sparkSession) as passing:
        edges = passing(links.where("a != b").select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
        before = state(edges)
        while before[0]:
            edges = passing(moved(moved(edges, True), False))
            now = state(edges)
            if now == before:
                break
            before = now
        roots = edges.select(F.col("b").alias("node")).distinct()
        return written(edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
            roots.select("node", F.col("node").alias("root"))))
