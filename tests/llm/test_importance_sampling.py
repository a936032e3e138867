"""Importance resampling, on small rows made up for the tests and on held-out labels."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import importance_sampling as sampling

DOCS = "doc_id long, text string, log_weight string, good string"
LABELS = "doc_id long, quality int, toxic int"


def test_documents_like_the_target_weigh_more_and_odd_rows_are_kept_out(spark):
    fine, poor = "the river runs past the old mill ", "buy $$$ now *** click "
    texts = [fine * 5, fine * 9, poor * 5, poor * 9, None, "", " \n ", fine * 5, fine * 4000]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, fine, "x", "y")], DOCS)
    labels = spark.createDataFrame([(0, 1, 0), (0, 1, 0), (2, 0, 0), (3, 1, 1), (None, 1, 0), (7, None, 0)], LABELS)
    found = sampling.draw_documents(sampling.weigh(docs, sampling.good_documents(labels)), 0.5).collect()
    weight = {r["doc_id"]: r["log_weight"] for r in found}
    assert len(found) == len(texts) + 1 and {r["good"] for r in found} == {"y"}
    assert all(weight[i] is None for i in (4, 5, 6)) and min(weight[1], weight[7]) > max(weight[2], weight[3])
    assert not any(r["kept"] for r in found if r["log_weight"] is None)


def test_weights_equal_plain_counts(spark):
    texts = ["a b a", "a c", "b b c", "c a b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    good = spark.createDataFrame([(0, True), (1, True), (2, False)], "doc_id long, good boolean")

    def grams(text):
        words = text.split()
        return words + list(zip(words, words[1:]))

    every = [g for t in texts for g in grams(t)]
    target = [g for t in texts[:2] for g in grams(t)]
    for row in sampling.weigh(docs, good).collect():
        own = grams(row["text"])
        expected = sum(np.log(
            (target.count(g) - (own.count(g) if row["doc_id"] < 2 else 0) + sampling.PRIOR)
            / ((every.count(g) - own.count(g)) * len(target) / len(every) + sampling.PRIOR)) for g in own)
        assert row["log_weight"] == pytest.approx(expected)


@pytest.mark.parametrize("values", [[3.0], [1.0] * 50, [float(i % 37) ** 9 for i in range(500)], [-1e300, 0.0, 5e-324]])
def test_kth_largest_equals_sorting(spark, values):
    made = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double")
    for k in {1, (len(values) + 1) // 2, len(values)}:
        assert sampling.kth_largest(made, "v", k) == sorted(values, reverse=True)[k - 1]
    assert sampling.kth_largest(made, "v", len(values) + 1) is None


def test_without_documents_or_labels(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], LABELS)
    good = sampling.good_documents(none)
    assert sampling.weigh(docs, good).first()["log_weight"] == 0
    assert sampling.draw_documents(sampling.weigh(docs.limit(0), good), 1.0).count() == 0


def test_noise_draws_in_proportion_to_the_weights(spark):
    pairs = spark.range(20000).select((F.log(F.lit(3.0)) + sampling.gumbel_noise(F.col("id"), 1)
                                       > sampling.gumbel_noise(F.col("id"), 2)).cast("int").alias("first"))
    assert pairs.agg(F.avg("first")).first()[0] == pytest.approx(0.75, abs=0.015)


def test_held_out_labels_agree(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    good = sampling.good_documents(spark.read.parquet(f"{folder}/labels.parquet"))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    weighted = sampling.weigh(docs, good.where("doc_id % 2 = 0")).select("doc_id", "log_weight")
    judged = sampling.draw_documents(weighted, 0.76).join(good.where("doc_id % 2 = 1"), "doc_id").toPandas()
    assert judged.loc[judged["good"], "kept"].mean() > 0.88
    assert judged.loc[~judged["good"], "kept"].mean() < 0.35


def test_whole_table_with_odd_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    found = sampling.document_selection(spark, folder)
    assert found.columns == ["doc_id", "log_weight", "draw", "kept"]
    assert found.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
