"""Source divergences and filter interactions against DuckDB statements of them, on rows made up for the tests."""

import random

import pandas as pd
import pytest

from eventide.compare import diff, duckdb_rows, spark_rows
from eventide.llm import filter_interactions, source_divergence

TABLES = ("documents", "labels")
ODD_TEXTS = [None, "", " \x0b\n ", "one", "one", "ÄRGER über 漢字 \x00 don't stop", "WORD " * 4000, "a & b", "é" * 5000]


def stored(spark, folder, docs, labels=()):
    """The tables in Parquet files, for DuckDB to read, and as DataFrames."""
    docs = [(*d, 1, 2) for d in docs]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n long, part long").coalesce(1).write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").coalesce(1).write.parquet(f"{folder}/labels.parquet")
    return [spark.read.parquet(f"{folder}/{name}.parquet") for name in TABLES]


def expected(folder, sql):
    views = ", ".join(f"{name} AS (SELECT * FROM read_parquet('{folder}/{name}.parquet/*.parquet'))" for name in TABLES)
    return duckdb_rows(folder, sql.replace("WITH ", f"WITH {views}, ", 1), ())


def made_up_documents(rng):
    texts = [" ".join(rng.choices(["Foo", "bar", "BAZ", "naïve", "字", "of", "to", "the", "x1y", "#", "q|r"], weights=range(1, 12),
                                  k=rng.randint(0, 120))) for _ in range(150)]
    texts += rng.choices(texts, k=40) + ODD_TEXTS
    return [(i, t, rng.choice(["en", "de", None, ""]), rng.choice(["a", "a", "b", "c", None])) for i, t in enumerate(texts)]


@pytest.mark.parametrize("rows", ["made up", "few", "none"])
def test_source_divergences_equal_their_statement(spark, scratch, rows):
    docs = {"made up": made_up_documents(random.Random(1)), "none": [],
            "few": [(1, "too rare", "en", "a"), (1, "too rare", "en", "b"), (None, None, None, None)]}[rows]
    docs, _ = stored(spark, scratch, docs)
    found = spark_rows(source_divergence.source_divergences(docs))
    assert diff(found, expected(scratch, source_divergence.SOURCE_DIVERGENCES_SQL)) == ""
    assert bool(found) == (rows != "none")


def test_stripes_passed_on_early_add_up(monkeypatch):
    rng = random.Random(2)
    batches = [pd.DataFrame({"lang": "en", "source": rng.choices("ab", k=20), "text": [" ".join(rng.choices("stuvw", k=9)) for _ in range(20)]})
               for _ in range(5)]
    whole = pd.concat(source_divergence.fold_documents(iter(batches)))
    monkeypatch.setattr(source_divergence, "STRIPES_BYTES", 1)
    pieces = pd.concat(source_divergence.fold_documents(iter(batches)))
    assert len(pieces) > len(whole)
    for keys, value in ((["lang", "term", "source"], "n"), (["lang", "term"], "docs")):
        assert pieces.groupby(keys)[value].sum().equals(whole.groupby(keys)[value].sum())


def test_shares_are_exact_for_large_counts():
    counts = source_divergence.np.array([0, 7, 3 * 10 ** 12])
    shares = source_divergence.scaled_share(counts, 9 * 10 ** 13, 1000)
    assert shares.tolist() == [1 + 10 ** 9 * (c + 2) // (9 * 10 ** 13 + 2000) for c in counts.tolist()]


@pytest.mark.parametrize("rows", ["made up", "repeated ids", "none"])
def test_filter_interactions_equal_their_statement(spark, scratch, rows):
    rng = random.Random(3)
    docs = [] if rows == "none" else made_up_documents(rng)
    if rows == "repeated ids":
        docs += docs[:30] + [(None, *d[1:]) for d in docs[:5]] + [(7, *d[1:]) for d in docs[40:60]]
    labels = [(rng.randrange(220), rng.choice([0, 1, None]), rng.choice([0, 1, None])) for _ in range(150)] + [(None, 1, 1)]
    found = spark_rows(filter_interactions.audit_filters(*stored(spark, scratch, docs, labels)))
    assert diff(found, expected(scratch, filter_interactions.FILTER_INTERACTIONS_SQL)) == ""
    assert len(found) % 600 == 0 and bool(found) == (rows != "none")
