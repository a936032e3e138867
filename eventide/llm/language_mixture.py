"""Language identification of texts that may mix languages.

Each language has a model of character trigrams. Expectation-maximisation
estimates in what proportions the languages produced a text, and languages stay
in the mixture only while they raise its likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import read_table

TRIGRAM_BUCKETS = 1 << 15
SMOOTHING = 0.5
EM_STEPS = 12
# Neighbouring trigrams share letters, so they count as fewer observations.
OBSERVATIONS_PER_TRIGRAM = 1 / 3
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(text: str | None) -> np.ndarray:
    """Buckets of the text's letter trigrams; words are set apart by one space. Empty without letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")
    codes = np.where(letter_table()[codes], codes, np.uint32(32))
    codes = np.concatenate(([np.uint32(32)], codes, [np.uint32(32)]))
    codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]
    if len(codes) < 3:
        return np.empty(0, np.int64)
    mixed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA77)) ^ (
        codes[2:] * np.uint32(0xC2B2AE3D))
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return (mixed >> np.uint32(17)).astype(np.int64)


def learn_models(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the probability of each trigram bucket in each.

    Counts cover every row of `labelled` (text, lang); null languages are left
    out. What comes to the Spark driver is one table of TRIGRAM_BUCKETS counts
    per language, whatever the number of documents.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                own = totals.setdefault(lang, np.zeros(TRIGRAM_BUCKETS, np.int64))
                own += np.bincount(trigrams(text), minlength=TRIGRAM_BUCKETS)
        for lang, own in totals.items():
            at = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "bucket": at, "n": own[at]})

    counts = labelled.select("text", "lang").dropna().mapInPandas(count, "lang string, bucket int, n long")
    rows = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(rows["lang"].unique())
    table = np.full((TRIGRAM_BUCKETS, len(langs)), SMOOTHING)
    table[rows["bucket"], rows["lang"].map({x: i for i, x in enumerate(langs)})] += rows["n"]
    return langs, (table / table.sum(axis=0)).astype(np.float32)


def fit_mixture(seen: np.ndarray, steps: int = EM_STEPS) -> tuple[np.ndarray, float]:
    """Proportions of the columns of `seen` (trigram by language) and the log-likelihood."""
    share = np.full(seen.shape[1], 1 / seen.shape[1], np.float32)
    if len(share) == 1:
        return share, float(np.log(seen[:, 0]).sum(dtype=np.float64))
    for _ in range(steps):
        before = share
        share = share * ((1 / (seen @ share)) @ seen) / len(seen)
        if np.abs(share - before).max() < 1e-3:
            break
    return share, float(np.log(seen @ share).sum(dtype=np.float64))


def infer_mixture(grams: np.ndarray, table: np.ndarray) -> dict[int, float]:
    """Proportion of each language in the best mixture, by penalised likelihood."""
    seen = table[grams]
    order = np.argsort(-fit_mixture(seen)[0], kind="stable")
    penalty = 0.5 * np.log(len(grams) + 1)
    best, chosen = -np.inf, {}
    for size in range(1, len(order) + 1):
        own = order[:size]
        share, likelihood = fit_mixture(seen[:, own])
        value = OBSERVATIONS_PER_TRIGRAM * likelihood - penalty * size
        if value <= best:
            break
        best, chosen = value, {int(i): float(s) for i, s in zip(own, share)}
    return chosen


def identify(docs: DataFrame, langs: list[str], table: np.ndarray) -> DataFrame:
    """`docs` with `mixture` (language to proportion), `lang_pred` (the largest) and `score` (its proportion).

    A text that is null or has no letter is `und` with score 0, as is any text
    if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast((langs, table))

    @F.pandas_udf("mixture map<string, double>, lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names, model = shared.value
        for texts in batches:
            out = []
            for text in texts:
                grams = trigrams(text)
                mix = infer_mixture(grams, model) if len(grams) and names else {}
                top = max(mix, key=mix.get, default=None)
                out.append(({names[i]: s for i, s in mix.items()}, UNKNOWN if top is None else names[top],
                            min(1.0, mix.get(top, 0.0))))
            yield pd.DataFrame(out, columns=["mixture", "lang_pred", "score"])

    found = docs.withColumn("__found", predict("text"))
    return found.withColumns({c: F.col("__found")[c] for c in ("mixture", "lang_pred", "score")}).drop("__found")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a third of them, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the two thirds that are not held out."""
    docs = read_table(spark, folder, "documents")
    langs, table = learn_models(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", "text"), langs, table).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
