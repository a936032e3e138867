"""Selection of training documents by importance resampling.

Two generative models of hashed words and word pairs are counted: one of the
documents that labels call good (the target), one of all documents. The
log-ratio of a document's likelihood under them is its importance weight.
Gumbel noise added to the weights turns "take the k largest" into drawing k
documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import checkpointed, read_table

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
# Observations in favour of an equal share in both models, which rare n-grams do not outweigh.
PRIOR = 4.0
# The target model learns from at most this many labelled documents, so that their ids can be broadcast.
TARGET_DOCUMENTS = 100_000
SEED = 20
# Groups of values that one pass of the threshold search tells apart.
THRESHOLD_BINS = 2000

WORDS = re.compile(rb"[a-z0-9\x80-\xff]+|[^\sa-z0-9\x80-\xff]+")


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's words and word pairs, and how often each occurs. Runs of symbols are words."""
    words = WORDS.findall((text or "").lower().encode("utf-8", "replace"))
    single = np.fromiter(map(crc32, words), np.uint64, len(words))
    pairs = single[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    hashed = np.concatenate([single * np.uint64(0xD6E8FEB86659FD93), pairs])
    return np.unique((hashed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), return_counts=True)


def good_documents(labels: DataFrame) -> DataFrame:
    """Per labelled doc_id whether it is `good`: of high quality and not toxic, in every row that labels it."""
    judged = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(
        F.min(judged).alias("good"))


def mark_target(docs: DataFrame, good: DataFrame) -> DataFrame:
    """`docs` with `__target`: whether the target model learns from the document."""
    ids = good.where("good").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_DOCUMENTS)
    marked = docs.join(F.broadcast(ids.withColumn("__target", F.lit(True))), "doc_id", "left")
    return marked.withColumn("__target", F.coalesce("__target", F.lit(False)))


def count_ngrams(marked: DataFrame) -> np.ndarray:
    """Occurrences of each bucket in all documents (row 0) and in the target (row 1).

    Partitions add up their own documents first, and the Spark driver gets one
    row per bucket, whatever the number of documents.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, target in zip(batch["text"], batch["__target"]):
                buckets, n = ngram_counts(text)
                totals[0, buckets] += n
                if target:
                    totals[1, buckets] += n
        at = np.flatnonzero(totals[0])
        yield pd.DataFrame({"bucket": at, "n_all": totals[0, at], "n_target": totals[1, at]})

    counted = marked.select("text", "__target").mapInPandas(count, "bucket int, n_all long, n_target long")
    rows = counted.groupBy("bucket").agg(F.sum("n_all").alias("n_all"), F.sum("n_target").alias("n_target")).toPandas()
    table = np.zeros((2, BUCKETS))
    table[:, rows["bucket"]] = rows[["n_all", "n_target"]].to_numpy().T
    return table


def log_weight(text: str | None, target: bool, table: np.ndarray, share: float) -> float | None:
    """Log-ratio of the text's likelihood in the target to that in all documents.

    The text's own n-grams are taken out of both models first: every n-gram of
    a document is in the model of all documents, but few are in the target.
    """
    buckets, n = ngram_counts(text)
    if not len(n):
        return None
    in_all, in_target = table[0, buckets] - n, table[1, buckets] - n * target
    return float(n @ np.log((in_target + PRIOR) / (in_all * share + PRIOR)))


def weigh(docs: DataFrame, good: DataFrame) -> DataFrame:
    """`docs` with `log_weight`, learned from them and from `good` (doc_id, good).

    Texts without a word, null ones included, have a null weight. Without any
    good document all other weights are 0. A column `log_weight` in `docs` is replaced.
    """
    marked = mark_target(docs, good)
    table = count_ngrams(marked)
    share = table[1].sum() / max(table[0].sum(), 1)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("double")
    def weights(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, targets in batches:
            yield pd.Series([log_weight(x, t, shared.value, share) for x, t in zip(texts, targets)], dtype="float64")

    return marked.withColumn("log_weight", weights("text", "__target")).drop("__target")


def gumbel_noise(key: Column, seed: int) -> Column:
    """Standard Gumbel noise fixed by `key`, so that a task that runs again draws the same."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, column: str, k: int) -> float | None:
    """The k-th largest value of a column of finite numbers; null if it has fewer.

    Each pass counts the values in equal bins and goes on inside the bin that
    holds the k-th, so no task or driver gets more than a table of bins.
    """
    value = F.col(column)
    low, high, total = values.agg(F.min(value), F.max(value), F.count(value)).first()
    if not 1 <= k <= total:
        return None
    while low < high:
        place = F.floor((value - low) / (high - low) * THRESHOLD_BINS)
        bins = values.where(value.between(low, high)).groupBy(place.alias("place")).agg(
            F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high")).collect()
        for found in sorted(bins, key=lambda b: -b["place"]):
            if k <= found["n"]:
                low, high = found["low"], found["high"]
                break
            k -= found["n"]
    return low


def draw_documents(weighted: DataFrame, share: float, seed: int = SEED) -> DataFrame:
    """`weighted` with `draw` (weight plus noise) and `kept`, true for the largest `share` of them.

    Rows without a weight are never kept. Rows that tie with the last one kept
    are kept too. All of `weighted` is written to the checkpoint folder, so
    give it no more columns than needed.
    """
    drawn = checkpointed(weighted.withColumn("draw", F.col("log_weight") + gumbel_noise(F.col("doc_id"), seed)))
    least = kth_largest(drawn, "draw", math.ceil(share * drawn.agg(F.count("draw")).first()[0]))
    return drawn.withColumn("kept", F.coalesce(F.col("draw") >= F.lit(least).cast("double"), F.lit(False)))


def document_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Weight and verdict of every document; as large a share is kept as the labels call good.

    Without any good label nothing tells documents apart, and all that have a word are kept.
    """
    good = good_documents(read_table(spark, folder, "labels"))
    weighted = weigh(read_table(spark, folder, "documents").select("doc_id", "text"), good)
    share = good.agg(F.avg(F.col("good").cast("double"))).first()[0] or 1.0
    return draw_documents(weighted.select("doc_id", "log_weight"), share)
