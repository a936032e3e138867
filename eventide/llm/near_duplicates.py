"""Near-duplicate documents: MinHash banding, then the Jaccard similarity of whole
shingle sets.

Texts with the same shingles are one node from the start. Documents that share
a band hash come into one candidate group; the number of bands and of rows in a
band follow from the recall asked for. Inside a candidate group all sets are
compared block by block, so a large group is spread over many tasks, and what a
block returns is one row per node, not one per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.contamination import normalised
from eventide.llm.tables import read_table, written

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9999
MAX_HASHES = 200
NODES_PER_BLOCK = 256
COLUMNS_PER_PRODUCT = 2048
HASHES_AT_ONCE = 250_000


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL) -> tuple[int, int]:
    """Bands, and rows per band, that find a pair of this similarity with this probability.

    More rows make chance meetings rarer, so it is the most rows for which
    MAX_HASHES suffice.
    """
    options = [(math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows)), rows) for rows in range(1, 20)]
    return [(bands, rows) for bands, rows in options if bands * rows <= MAX_HASHES][-1]


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words; one run if there are fewer words, none without any."""
    words = normalised(text).split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(crc32, words), np.uint64, len(words))
    out = np.zeros(max(1, len(h) - SHINGLE_WORDS + 1), np.uint64)
    for k in range(min(SHINGLE_WORDS, len(h))):
        out = (out ^ h[k:k + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def sketches(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """doc_id, text_hash, node (hash of the whole shingle set) and the band hashes of every document.

    Node and bands are null without a word or a doc_id.
    """
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 1 << 32, (bands * rows, 1), np.uint32) | np.uint32(1)
    offsets = rng.integers(0, 1 << 32, (bands * rows, 1), np.uint32)

    @F.pandas_udf("node long, bands array<long>")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights = np.random.default_rng(8).integers(1, 1 << 62, rows, np.uint64) | np.uint64(1)
        for texts in batches:
            out = []
            for own in map(shingles, texts):
                if not len(own):
                    out.append((None, None))
                    continue
                low = (own >> np.uint64(32)).astype(np.uint32)
                least = np.full(bands * rows, 0xFFFFFFFF, np.uint32)
                for i in range(0, len(low), 2048):
                    np.minimum(least, (factors * low[i:i + 2048] + offsets).min(axis=1), out=least)
                banded = ((least.reshape(bands, rows) * weights).sum(axis=1, dtype=np.uint64)
                          ^ np.arange(bands, dtype=np.uint64)) * np.uint64(0xC2B2AE3D27D4EB4F)
                mixed = own ^ (own >> np.uint64(31))
                node = (mixed * (mixed | np.uint64(1))).sum(dtype=np.uint64) + np.uint64(len(own))
                out.append((int(node.astype(np.int64)), banded.view(np.int64)))
            yield pd.DataFrame(out, columns=["node", "bands"], dtype=object)

    text = F.when(F.col("doc_id").isNotNull(), F.col("text"))
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), sketch(text).alias("sketch")).select(
        "doc_id", "text_hash", "sketch.*")


def candidate_groups(found: DataFrame) -> DataFrame:
    """node and root of the nodes that meet another in a band, directly or through others."""
    banded = found.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    return connected_components(banded.join(shared.select("band", "first"), "band").where("node != first").select(
        F.col("node").alias("a"), F.col("first").alias("b")))


def linked(sets: list[np.ndarray], others: list[np.ndarray], similarity: float) -> np.ndarray:
    """Matrix of which sets are similar to which others."""
    common = np.zeros((len(sets), len(others)), np.float32)
    # The sets are sorted hashes, so a range of values is a slice of each. Ranges keep the memory small, however long the texts.
    parts = 1 + sum(map(len, [*sets, *others])) // HASHES_AT_ONCE
    bounds = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)
    for pieces in zip(*(np.split(s, np.searchsorted(s, bounds)) for s in [*sets, *others])):
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        _, column, count = np.unique(np.concatenate(pieces), return_inverse=True, return_counts=True)
        shared = count[column] > 1
        column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
        for first in range(0, int(column.max(initial=-1)) + 1, COLUMNS_PER_PRODUCT):
            here = (column >= first) & (column < first + COLUMNS_PER_PRODUCT)
            table = np.zeros((len(pieces), COLUMNS_PER_PRODUCT), np.float32)
            table[owner[here], column[here] - first] = 1
            common += table[:len(sets)] @ table[len(sets):].T
    total = np.add.outer([len(s) for s in sets], [len(s) for s in others])
    return common >= similarity * (total - common) - 1e-6


def compare_blocks(similarity: float):
    """Function for one pair of blocks: the links of each node, and the smallest node it hangs on."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node").sort_values("node", ignore_index=True)
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        left = np.flatnonzero(rows["block"] == rows["low"])
        right = np.flatnonzero(rows["block"] == rows["high"])
        found = linked([sets[i] for i in left], [sets[i] for i in right], similarity)
        near = np.zeros((len(rows), len(rows)), bool)
        near[np.ix_(left, right)] = found
        near |= near.T
        np.fill_diagonal(near, False)
        hung = np.arange(len(rows))
        while True:
            least = np.minimum(hung, np.where(near, hung, len(rows)).min(axis=1))
            least = least[least]
            if (least == hung).all():
                break
            hung = least
        node = rows["node"].to_numpy()
        out = pd.DataFrame({"node": node, "first": node[hung], "links": near @ rows["copies"].to_numpy()})
        return out[near.any(axis=1)]

    return compare


def group_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """doc_id, class_id and n_links of every row of `docs` (doc_id, text).

    Documents are linked if the Jaccard similarity of their five-word shingles
    reaches `similarity`; n_links counts a document's partners, copies
    included. A class holds all documents connected by links and is named by
    its smallest doc_id. Every row is a document, also one that repeats the id
    of another. A document without words is alone in its class, with no links;
    a null doc_id has a null class.
    """
    bands, rows = choose_bands(similarity, recall)
    found = written(sketches(docs, bands, rows))
    nodes = found.where("node IS NOT NULL").groupBy("node").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_hash")).alias("least"))
    groups = candidate_groups(found)

    # Each group is cut into blocks, and each pair of blocks is one unit of work.
    blocks = groups.groupBy("root").agg(F.ceil(F.count("*") / NODES_PER_BLOCK).cast("int").alias("blocks"))
    placed = (groups.join(blocks, "root").join(nodes, "node")
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .select("node", "root", "copies", "blocks", "block", "least.*"))

    @F.pandas_udf("binary")
    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: shingles(t).tobytes())

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    units = (texts.join(placed, ["doc_id", "text_hash"]).withColumn("shingles", packed("text")).drop("text")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
             .select("root", "low", "high", "block", "node", "copies", "shingles"))
    compared = written(units.groupBy("root", "low", "high").applyInPandas(
        compare_blocks(similarity), "node long, first long, links long"))

    classes = connected_components(compared.select(F.col("node").alias("a"), F.col("first").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    members = nodes.join(classes, "node", "left").join(links, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    names = members.groupBy("root").agg(F.min("least.doc_id").alias("class_id"))
    by_node = members.join(names, "root").select(
        "node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    linked_docs = found.join(by_node, "node").select("doc_id", "class_id", "n_links")
    wordless = found.where("node IS NULL").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return linked_docs.union(wordless)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return group_near_duplicates(read_table(spark, folder, "documents"))
