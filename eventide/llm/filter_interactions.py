"""How filters interact: what each one removes, after which others.

Every filter has, per part of the corpus, a sorted list of the documents that
fail it. The lists are cut at the same ids, so each task holds one range of
ids. It takes lists from one another by looking the shorter one up in the
longer, and the sizes of what is left add up over the ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from hashlib import blake2b
from itertools import batched, permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

from eventide.llm.tables import read_table, written

UPPER_CASE = bytes(range(ord("A"), ord("Z") + 1))
MARKUP = b"#$%&*|"


def too_short(text: str, raw: bytes, words: list[bytes]) -> bool:
    return len(words) < 50


def repetitive(text: str, raw: bytes, words: list[bytes]) -> bool:
    return 100 * len(set(words)) < 65 * len(words)


def shouting(text: str, raw: bytes, words: list[bytes]) -> bool:
    return 100 * (len(raw) - len(raw.translate(None, UPPER_CASE))) > 5 * len(text)


def has_markup(text: str, raw: bytes, words: list[bytes]) -> bool:
    return len(raw.translate(None, MARKUP)) < len(raw)


# Filters that look at one text. The last letter stands for the filter that finds copies.
TEXT_FILTERS: dict[str, Callable[[str, bytes, list[bytes]], bool]] = {
    "A": too_short, "B": repetitive, "C": shouting, "D": has_markup}
COPIES = "E"
LETTERS = "".join(TEXT_FILTERS) + COPIES
# Arrow batches whose lists are compared at once; short lists would cost more in calls than in work.
BATCHES_PER_RANGE = 100


@F.pandas_udf(StructType([StructField("fails", IntegerType()), StructField("digest", BinaryType())]))
def judge_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Which text filters each text fails, one bit for each, and a digest of the text."""
    for texts in batches:
        fails, digests = [], []
        for text in texts:
            raw = text.encode("utf-8", "replace")
            words = raw.split()
            fails.append(sum(test(text, raw, words) << i for i, test in enumerate(TEXT_FILTERS.values())))
            digests.append(blake2b(raw, digest_size=16).digest())
        yield pd.DataFrame({"fails": fails, "digest": digests})


def failing_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, part, fails (bits of all filters), good and toxic of every document."""
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"),
                        judge_texts(F.coalesce("text", F.lit(""))).alias("judged"))
    judged = written(texts.select("doc_id", "part", "judged.*"))
    # The first of each group of copies, joined by its own id: no task meets a whole group.
    firsts = judged.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        *(F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    joined = judged.join(firsts.withColumn("first", F.lit(True)), ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
    return joined.select(
        "doc_id", "part", (F.col("fails") + F.when(copy, 1 << len(TEXT_FILTERS)).otherwise(0)).alias("fails"),
        *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")))


def shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The numbers that two sorted lists share. Each of the shorter list is searched for in the longer one."""
    short, long = (a, b) if len(a) <= len(b) else (b, a)
    if not len(short):
        return short
    return short[long[np.minimum(np.searchsorted(long, short), len(long) - 1)] == short]


def without(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sorted list `a` without the numbers of the sorted list `b`."""
    return np.delete(a, np.searchsorted(a, shared(a, b)))


def count_left(lists: Sequence[np.ndarray], good: np.ndarray, toxic: np.ndarray) -> Iterator[tuple[int, ...]]:
    """filter, earlier (a set of others, one bit each), and how many of its list, also good and toxic ones, no
    earlier filter has removed."""
    for this, fails in enumerate(lists):
        left = {0: fails}
        for earlier in range(1 << len(lists)):
            if earlier >> this & 1:
                continue
            if earlier:
                # All but the last filter of the set were taken off before.
                last = earlier.bit_length() - 1
                left[earlier] = without(left[earlier ^ 1 << last], lists[last])
            ids = left[earlier]
            yield this, earlier, len(ids), len(shared(ids, good)), len(shared(ids, toxic))


def count_removals(failing: DataFrame) -> DataFrame:
    """part, filter, earlier, removed, good_lost, toxic_lost, documents: one row for each filter and set of earlier ones."""
    columns = ["part", "filter", "earlier", "removed", "good_lost", "toxic_lost", "documents"]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in batched(batches, BATCHES_PER_RANGE):
            out = []
            for part, rows in pd.concat(some).groupby("part", sort=False):
                # Lists hold places in the range, which follow the ids but also tell repeated ids apart.
                fails = rows["fails"].to_numpy()
                lists = [np.flatnonzero(fails >> i & 1) for i in range(len(LETTERS))]
                counts = count_left(lists, np.flatnonzero(rows["good"]), np.flatnonzero(rows["toxic"]))
                out += [(part, *row, len(rows)) for row in counts]
            yield pd.DataFrame(out, columns=columns)

    ranges = failing.repartitionByRange("doc_id").sortWithinPartitions("doc_id").drop("doc_id")
    counted = ranges.mapInPandas(count, ", ".join(["part string", *(f"{c} long" for c in columns[1:])]))
    return counted.groupBy(columns[:3]).agg(*(F.sum(c).alias(c) for c in columns[3:]))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part, order of the filters and step: what this filter does after those before it.

    A part is a value of `source`. `kept` documents are left after the step,
    `removed` go in it, `redundant` fail the filter but were gone already, and
    `unique_fails` fail no other filter. `good_lost` and `toxic_lost` are the
    removed ones with such a label, and `shapley` is what the filter removes
    summed over all orders. A null text or source counts as empty. Rows that
    share a doc_id are documents of their own, and neither is the copy of the
    other; a row without a doc_id is a copy of none and has no label. An empty
    table gives no rows; columns of other names do not matter.
    """
    spark = docs.sparkSession
    counts = written(count_removals(written(failing_documents(docs, labels))))
    n = len(LETTERS)
    weight = F.element_at(F.array(*(F.lit(factorial(k) * factorial(n - 1 - k)) for k in range(n))), F.bit_count("earlier") + 1)
    by_filter = counts.groupBy("part", "filter").agg(
        F.max(F.when(F.col("earlier") == 0, F.col("removed"))).alias("fails"),
        F.max(F.when(F.bit_count("earlier") == n - 1, F.col("removed"))).alias("unique_fails"),
        F.sum(F.col("removed") * weight).alias("shapley"))
    steps = [("".join(LETTERS[f] for f in order), k + 1, f, sum(1 << g for g in order[:k]))
             for order in permutations(range(n)) for k, f in enumerate(order)]
    orders = F.broadcast(spark.createDataFrame(steps, "filter_order string, step int, filter long, earlier long"))
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    return counts.join(by_filter, ["part", "filter"]).join(orders, ["filter", "earlier"]).select(
        "part", "filter_order", "step", (F.col("documents") - F.sum("removed").over(so_far)).alias("kept"), "removed",
        (F.col("fails") - F.col("removed")).alias("redundant"), "unique_fails", "good_lost", "toxic_lost", "shapley")


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How the five document filters interact in each source."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


FILTER_INTERACTIONS_SQL = r"""
WITH w AS (SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
                  regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
d AS (SELECT doc_id, part,
    (len(words) < 50)::INT + 2 * (100 * len(list_distinct(words)) < 65 * len(words))::INT
    + 4 * (100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text))::INT
    + 8 * regexp_matches(text, '[#$%&*|]')::INT
    + 16 * coalesce(min(doc_id) OVER (PARTITION BY text) < doc_id, false)::INT AS fails FROM w),
m AS (SELECT doc_id, bool_or(quality = 1) AS good, bool_or(toxic = 1) AS toxic FROM labels GROUP BY ALL),
c AS (SELECT part, fails, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic
      FROM d LEFT JOIN m USING (doc_id) GROUP BY ALL),
l AS (SELECT unnest([0, 1, 2, 3, 4]) AS i),
o AS (SELECT [a.i, b.i, c.i, d.i, e.i] AS o FROM l AS a, l AS b, l AS c, l AS d, l AS e
      WHERE len(list_distinct([a.i, b.i, c.i, d.i, e.i])) = 5),
s AS (SELECT array_to_string([chr(65 + i) for i in o], '') AS filter_order, step, 1 << o[step] AS bit,
             coalesce(list_sum([1 << i for i in o[:step - 1]]), 0)::INT AS earlier
      FROM o, (SELECT unnest([1, 2, 3, 4, 5]) AS step)),
r AS (SELECT part, filter_order, step, bit,
             coalesce(sum(n) FILTER (fails & (earlier | bit) = 0), 0)::BIGINT AS kept,
             coalesce(sum(n) FILTER (fails & bit > 0 AND fails & earlier = 0), 0)::BIGINT AS removed,
             coalesce(sum(n) FILTER (fails & bit > 0 AND fails & earlier > 0), 0)::BIGINT AS redundant,
             coalesce(sum(n) FILTER (fails = bit), 0)::BIGINT AS unique_fails,
             coalesce(sum(good) FILTER (fails & bit > 0 AND fails & earlier = 0), 0)::BIGINT AS good_lost,
             coalesce(sum(toxic) FILTER (fails & bit > 0 AND fails & earlier = 0), 0)::BIGINT AS toxic_lost
      FROM c, s GROUP BY ALL)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, bit))::BIGINT AS shapley FROM r
"""
