"""How the vocabularies of a language's sources differ.

Each task folds whole documents into stripes: per language and term, how often
the term occurs in each source and in how many of its documents. Stripes that
outgrow a task's memory are passed on early. Merged by term they hold all that
the divergences need, so a term gives its share of every one in a single step.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from heapq import nsmallest
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.tables import read_table, written

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
SMOOTHING = 2

# Estimated memory at which a task passes its stripes on, and what a stripe (besides its term) and a further source take.
STRIPES_BYTES, STRIPE_BYTES, SOURCE_BYTES = 192 << 20, 350, 60
TERMS_PER_FRAME = 20_000

# A term is a run of letters A to Z and of characters beyond ASCII; A to Z are lower-cased. The table works on UTF-8.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(TERM_BYTES).split()


def fold_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of lang, term, source, n (occurrences) and docs, each combination about once per task.

    The docs of a term, documents of any source, stand in one of its rows; they are 0 in the others.
    """
    # A stripe maps sources to occurrences, and None to the number of documents.
    stripes: dict[str, dict[bytes, dict[str | None, int]]] = {}
    size = 0
    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
            table = stripes.setdefault(lang, {})
            for term, n in Counter(terms_of(text)).items():
                stripe = table.get(term)
                if stripe is None:
                    table[term] = {None: 1, source: n}
                    size += STRIPE_BYTES + len(term)
                elif source in stripe:
                    stripe[None] += 1
                    stripe[source] += n
                else:
                    stripe[None] += 1
                    stripe[source] = n
                    size += SOURCE_BYTES
            if size > STRIPES_BYTES:
                yield from as_frames(stripes)
                stripes, size = {}, 0
    yield from as_frames(stripes)


def as_frames(stripes: dict) -> Iterator[pd.DataFrame]:
    for lang, table in stripes.items():
        for some in batched(table.items(), TERMS_PER_FRAME):
            terms, sources, n, docs = [], [], [], []
            for term, stripe in some:
                documents = stripe.pop(None)
                terms += [term.decode("utf-8", "replace")] * len(stripe)
                sources += stripe
                n += stripe.values()
                docs += [documents] + [0] * (len(stripe) - 1)
            yield pd.DataFrame({"lang": lang, "term": terms, "source": sources, "n": n, "docs": docs})


def merge_stripes(docs: DataFrame) -> DataFrame:
    """lang, term, stripe (array of source and n): the terms that enough documents of their language hold."""
    folded = docs.select("lang", "source", "text").mapInPandas(
        fold_documents, "lang string, term string, source string, n long, docs long")
    # Dealt by term, both sums below need no further shuffle.
    cells = folded.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return cells.groupBy("lang", "term").agg(
        F.collect_list(F.struct("source", "n")).alias("stripe"), F.sum("docs").alias("docs")
    ).where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs")


def scaled_share(counts: np.ndarray, totals, vocabulary: int) -> np.ndarray:
    """1 + floor(SCALE * smoothed share of each count in its total), exact for totals up to 10^14."""
    whole = totals + SMOOTHING * vocabulary
    # In two steps, as SCALE times a count may not fit 64 bits.
    first = 31_250
    high, rest = np.divmod((counts + SMOOTHING) * first, whole)
    return 1 + high * (SCALE // first) + rest * (SCALE // first) // whole


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def emit_divergences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of lang, source, part, item and value: sums over this task's terms, and its leading terms."""
    pairs, leading, names = {}, {}, {}
    for batch in batches:
        for lang, rows in batch.groupby("lang", sort=False):
            sources, totals, vocabulary = (rows[c].iloc[0] for c in ("sources", "totals", "vocabulary"))
            names[lang], place = sources, {s: i for i, s in enumerate(sources)}
            counts = np.zeros((len(rows), len(sources)), np.int64)
            for i, (held, n) in enumerate(zip(rows["held"], rows["n"])):
                counts[i, [place[s] for s in held]] = n
            own = scaled_share(counts, np.asarray(totals, np.int64), vocabulary)
            whole = scaled_share(counts.sum(axis=1), int(sum(totals)), vocabulary)
            sums = pairs.setdefault(lang, np.zeros((len(sources), len(sources)), np.int64))
            terms = rows["term"].to_numpy()
            for i, source in enumerate(sources):
                sums[i] += divergence(own[:, i:i + 1], own).sum(axis=0)
                at = np.flatnonzero((counts[:, i] > 0) & (own[:, i] > whole))
                best = leading.get((lang, source), [])
                best += zip((-divergence(own[at, i], whole[at])).tolist(), terms[at])
                leading[lang, source] = nsmallest(TOP_TERMS, best)
    out = [(lang, s, "pair", t, int(sums[i, j])) for lang, sums in pairs.items()
           for i, s in enumerate(names[lang]) for j, t in enumerate(names[lang]) if i != j]
    out += [(lang, s, "term", term, -value) for (lang, s), best in leading.items() for value, term in best]
    yield pd.DataFrame(out, columns=["lang", "source", "part", "item", "value"])


def source_divergences(docs: DataFrame) -> DataFrame:
    """lang, source, part, item, value, rank: what sets each source apart within its language.

    Part `pair` compares a source with every other one of its language, part
    `term` lists the terms it uses more than the language as a whole does.
    Larger values differ more; ranks run from 1, ties by item. Nulls in `text`,
    `lang` and `source` count as empty strings, a repeated row as a further
    document, and other columns do not matter. An empty table gives no rows.
    The result holds a row for each two sources of a language, and a task
    holds a number for each; languages with many thousands of sources are too wide for it.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    stripes = written(merge_stripes(docs))
    # Sources without any kept term count too.
    groups = docs.select("lang", "source").distinct().withColumn("n", F.lit(0).cast("long"))
    totals = groups.unionByName(stripes.select("lang", F.inline("stripe"))).groupBy("lang", "source").agg(
        F.sum("n").alias("n"))
    langs = totals.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("all"))
    langs = langs.select("lang", F.col("all.source").alias("sources"), F.col("all.n").alias("totals"))
    # Written, so that Spark knows its size and need not deal the stripes of a language to one task to join it.
    langs = written(langs.join(stripes.groupBy("lang").agg(F.count("*").alias("vocabulary")), "lang", "left"))

    wide = stripes.select("lang", "term", F.col("stripe.source").alias("held"), F.col("stripe.n").alias("n"))
    found = wide.join(langs, "lang").mapInPandas(
        emit_divergences, "lang string, source string, part string, item string, value long")
    # Languages without kept terms still list their pairs.
    zero = langs.select("lang", F.explode("sources").alias("source"), F.lit("pair").alias("part"), "sources").select(
        "lang", "source", "part", F.explode("sources").alias("item"), F.lit(0).cast("long").alias("value"))
    values = found.unionByName(zero.where("source != item")).groupBy("lang", "source", "part", "item").agg(
        F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return values.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def document_source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """What sets each source of the documents apart within its language."""
    return source_divergences(read_table(spark, folder, "documents"))


SOURCE_DIVERGENCES_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                       '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms FROM documents),
t AS (SELECT id, lang, source, unnest(terms) AS term FROM d),
k AS (SELECT lang, term FROM t GROUP BY ALL HAVING count(DISTINCT id) >= 10),
v AS (SELECT lang, count(*) AS v FROM k GROUP BY ALL),
g AS (SELECT DISTINCT lang, source FROM d),
own AS (SELECT lang, source, term, count(*) AS n FROM t GROUP BY ALL),
c AS (SELECT g.lang, g.source, k.term, coalesce(own.n, 0) AS n
      FROM g JOIN k USING (lang) LEFT JOIN own ON own.lang = g.lang AND own.source = g.source AND own.term = k.term),
p AS (SELECT lang, source, term, n, 1 + (1000000000::HUGEINT * (n + 2))
        // (sum(n) OVER (PARTITION BY lang, source) + 2 * v)::HUGEINT AS p FROM c JOIN v USING (lang)),
a AS (SELECT lang, term, sum(n) AS n FROM c GROUP BY ALL),
q AS (SELECT lang, term, 1 + (1000000000::HUGEINT * (n + 2))
        // (sum(n) OVER (PARTITION BY lang) + 2 * v)::HUGEINT AS q FROM a JOIN v USING (lang)),
f AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
             coalesce(sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)), 0) AS value
      FROM g AS a JOIN g AS b ON a.lang = b.lang AND a.source != b.source
      LEFT JOIN p AS x ON x.lang = a.lang AND x.source = a.source
      LEFT JOIN p AS y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term GROUP BY ALL
      UNION ALL
      SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM p JOIN q USING (lang, term) WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM f QUALIFY part = 'pair' OR rank <= 10
"""
