"""Turns raw documents into token ids for training a language model.

Five stages follow one another: quality rules, near-duplicate removal, removal
of long repeated passages, benchmark decontamination and tokenising. Each one
works on all that the stage before it kept.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.bpe import encode_and_decode, word_tokenizer_path
from eventide.llm.contamination import contamination_report
from eventide.llm.line_quality import judge_quality
from eventide.llm.near_duplicates import group_near_duplicates
from eventide.llm.repeated_spans import remaining_text, remove_repeated_spans
from eventide.llm.tables import read_table
from eventide.session import checkpoint_root


def with_text(docs: DataFrame, text, columns: list[str]) -> DataFrame:
    """`docs` with another text and its length, reduced to `columns`."""
    changed = docs.withColumn("text", text)
    if "n_chars" in columns:
        changed = changed.withColumn("n_chars", F.length("text").cast("long"))
    return changed.select(columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines their host repeats everywhere."""
    return with_text(judge_quality(docs).where("kept"), F.col("clean_text"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class, the one with the smallest id.

    Rows that share an id count as one document and stay together; rows without an id stay.
    """
    others = group_near_duplicates(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of over 50 words that occur more than once; those with nothing left go."""
    cut = remove_repeated_spans(docs, passages=True).where((F.size("spans") == 0) | (F.octet_length("kept") > 0))
    text = F.when(F.size("spans") == 0, F.col("text")).otherwise(remaining_text("kept"))
    return with_text(cut, text, docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not made up of benchmark text."""
    report = contamination_report(docs, read_table(spark, sf_dir, "benchmark"))
    return report.where(~F.col("contaminated")).select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document (packed little-endian 32-bit integers), their number, and the text they decode to."""
    out = encode_and_decode(docs, word_tokenizer_path())
    return out.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", "decoded")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("decontamination", drop_contaminated),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in `sf_dir`.

    Each stage's result is written as Parquet to a new folder below
    spark.checkpoint.dir and read again, so a lost executor costs no more than
    the stage at hand. The last stage's table is returned.
    """
    folder = f"{checkpoint_root(spark)}/corpus-{uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
