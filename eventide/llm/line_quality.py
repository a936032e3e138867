"""Quality rules for documents: rules on the text itself, and lines that a host
repeats across many of its documents.

A line found in many documents of its host is boilerplate and is removed. A
document that loses most of its words that way is rejected. An article with
many copies repeats its lines too, and must not be lost with them. So one
document of each group of copies, its original, is judged by a second count in
which only originals take part; the copies are judged by the count of all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from xxhash import xxh64_intdigest

from eventide.llm.tables import passing_tables, read_table, written

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A line is boilerplate from this many documents of its host on, and this share of them.
LINE_DOCUMENTS = 20
LINE_SHARE = 0.02
# Share of its words that a document must keep.
KEPT_SHARE = 0.3
# MinHash bands over a document's lines, and hashes in a band. Two copies with 11 of 12 lines in common
# nearly always meet in a band; two documents that share half their lines hardly ever do.
BANDS, BAND_HASHES = 24, 20

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
# White space other than line ends, ASCII punctuation and digits.
NOT_LETTERS = re.compile(rb"[\t\v\f\r -@\[-`{-~]+")
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
FIELDS = [field.split()[0] for field in MEASURES.split(", ")]


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(windows, twice)
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:shift + len(starts)] |= starts
    return int(covered.sum())


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """The values of :data:`MEASURES` for one text; zeros for null."""
    if not text:
        return 0, 0, 0, 0, 0
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    spaces = len(raw) - len(raw.translate(None, SPACES))
    return (len(words), len(text) - spaces, len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def text_measures(text: str) -> Column:
    """The column `text` measured, as a struct of :data:`MEASURES`."""

    @F.pandas_udf(MEASURES)
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([measure(t) for t in texts], columns=FIELDS)

    return measured(text)


def line_hashes(text: str) -> np.ndarray:
    """A hash of each line without regard to case, digits and punctuation."""
    plain = NOT_LETTERS.sub(b" ", text.lower().encode("utf-8", "replace"))
    lines = plain.split(b"\n")
    return np.fromiter(map(xxh64_intdigest, lines), np.uint64, len(lines)).view(np.int64)


def worded_lines(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash and word count of each line that has a word."""
    raw = (text or "").encode("utf-8", "replace").split(b"\n")
    words = np.fromiter((len(line.split()) for line in raw), np.int64, len(raw))
    return line_hashes(text or "")[words > 0], words[words > 0]


def line_bands(lines: np.ndarray) -> np.ndarray:
    """Band hashes of a set of line hashes."""
    rng = np.random.default_rng(9)
    factors, offsets = rng.integers(0, 1 << 32, (2, BANDS * BAND_HASHES, 1), np.uint32)
    weights = rng.integers(1, 1 << 62, BAND_HASHES, np.uint64) | np.uint64(1)
    low = (lines.view(np.uint64) >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * BAND_HASHES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 2048):
        np.minimum(least, ((factors | np.uint32(1)) * low[i:i + 2048] + offsets).min(axis=1), out=least)
    banded = (least.reshape(BANDS, BAND_HASHES) * weights).sum(axis=1, dtype=np.uint64)
    return ((banded ^ np.arange(BANDS, dtype=np.uint64)) * np.uint64(0xC2B2AE3D27D4EB4F)).view(np.int64)


def document_lines(docs: DataFrame) -> DataFrame:
    """Every line that has a word: its document (doc_id and text hash), host, place, hash and word count.

    `fresh` is false where the line stood in the document before. `content` is
    a hash of the set of the document's lines. The first line also has the
    document's `bands`.
    """

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [worded_lines(text) for text in batch["text"]]
            sizes = [len(lines) for lines, _ in found]
            sets = [np.unique(lines, return_index=True) for lines, _ in found]
            starts = np.cumsum(sizes) - sizes
            out = batch[["doc_id", "text_hash", "host"]].loc[batch.index.repeat(sizes)].reset_index(drop=True)
            out["place"] = np.concatenate([np.arange(n) for n in sizes])
            for i, name in enumerate(["line", "words"]):
                out[name] = np.concatenate([f[i] for f in found])
            fresh, bands = np.zeros(len(out), bool), np.full(len(out), None, object)
            for start, (lines, places) in zip(starts, sets):
                fresh[start + places] = True
                if len(lines):
                    bands[start] = line_bands(lines)
            hashes = np.array([xxh64_intdigest(lines.tobytes()) for lines, _ in sets], np.uint64)
            out["fresh"], out["content"], out["bands"] = fresh, np.repeat(hashes.view(np.int64), sizes), bands
            yield out

    hosted = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), host_name().alias("host"), "text")
    key = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, host string"
    return hosted.mapInPandas(
        split, f"{key}, place long, line long, words long, fresh boolean, content long, bands array<long>")


def host_name() -> Column:
    return F.coalesce("source", F.lit(""))


def near_copies(sketched: DataFrame) -> DataFrame:
    """host and content of those in `sketched` that share nearly all lines with one of smaller hash."""
    banded = sketched.select("host", "content", F.explode("bands").alias("band"))
    shared = banded.groupBy("host", "band").agg(
        F.min("content").alias("first"), F.max("content").alias("last")).where("first < last")
    return banded.join(shared, ["host", "band"]).where("content != first").select("host", "content").distinct()


def too_frequent(found: str, documents: str) -> Column:
    """Whether a line in `found` of a host's `documents` is above the limits."""
    return (F.col(found) >= LINE_DOCUMENTS) & (F.col(found) > LINE_SHARE * F.col(documents))


def boilerplate_by_document(docs: DataFrame) -> DataFrame:
    """Documents with boilerplate lines: doc_id, text_hash, host, `frequent` (their hashes) and `frequent_words`."""
    with passing_tables(docs.sparkSession) as passing:
        lines = passing(document_lines(docs))  # read several times, different columns each
        contents = lines.where("bands IS NOT NULL").groupBy("host", "content").agg(F.count("*").alias("documents"))
        hosts = contents.groupBy("host").agg(F.sum("documents").alias("documents"), F.count("*").alias("contents"))

        # Only lines that reach the lower limit among all documents can reach it among the originals.
        counts = lines.where("fresh").groupBy("host", "line").agg(F.count("*").alias("found")).where(
            F.col("found") >= LINE_DOCUMENTS)
        often = counts.join(hosts, "host").select("host", "line", too_frequent("found", "documents").alias("often"))
        # A row that occurs twice has its lines twice.
        held = passing(lines.join(often, ["host", "line"]).drop("bands").dropDuplicates(
            ["doc_id", "text_hash", "host", "place"]))

        # The original of equal line sets is the smallest document; that of nearly equal ones has the smallest set hash.
        firsts = held.groupBy("host", "content").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
        sketched = lines.where("bands IS NOT NULL").select("host", "content", "bands").join(
            firsts.select("host", "content"), ["host", "content"], "left_semi").dropDuplicates(["host", "content"])
        copies = passing(near_copies(sketched))
        originals = firsts.join(copies, ["host", "content"], "left_anti").select(
            "host", "first.*", F.lit(True).alias("original"))
        marked = passing(held.join(originals, ["doc_id", "text_hash", "host"], "left"))

        apart = hosts.join(copies.groupBy("host").agg(F.count("*").alias("copies")), "host", "left").select(
            "host", (F.col("contents") - F.coalesce("copies", F.lit(0))).alias("originals"))
        among_originals = marked.where("original AND fresh").groupBy("host", "line").agg(F.count("*").alias("found")).join(
            apart, "host").where(too_frequent("found", "originals")).select("host", "line", F.lit(True).alias("everywhere"))
        removed = marked.join(among_originals, ["host", "line"], "left").where("everywhere OR (often AND original IS NULL)")
        return written(removed.groupBy("doc_id", "text_hash", "host").agg(
            F.collect_set("line").alias("frequent"), F.sum("words").alias("frequent_words")))


@F.pandas_udf(StringType())
def without_lines(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Texts without the lines whose hashes are given; null hashes leave the text as it is."""

    def cut(text: str, hashes: np.ndarray | None) -> str:
        if hashes is None:
            return text
        left = ~np.isin(line_hashes(text), hashes)
        return "\n".join(line for line, stays in zip(text.split("\n"), left) if stays)

    for texts, frequent in batches:
        yield pd.Series([cut(t, f) for t, f in zip(texts, frequent)], dtype=object)


def judge_quality(docs: DataFrame) -> DataFrame:
    """`docs` with the measures, base_failed, kept, and `clean_text` without boilerplate lines.

    Null and empty texts have no words and fail the base rules. A null source
    is a host of its own. Rows without an id keep all their lines. Of a text
    copied above the limits, one document stays. Columns of those names in
    `docs` are replaced.
    """
    found = boilerplate_by_document(docs.select("doc_id", "text", "source")).select(
        F.col("doc_id").alias("__id"), F.col("text_hash").alias("__text_hash"), F.col("host").alias("__found_host"),
        F.col("frequent").alias("__frequent"), F.col("frequent_words").alias("__frequent_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("__frequent_words", F.lit(0))
    measured = docs.withColumn("__m", text_measures("text")).withColumns({f: F.col("__m")[f] for f in FIELDS})
    keyed = measured.withColumn("__hash", F.xxhash64("text")).withColumn("__host", host_name())
    same = ((F.col("doc_id") == F.col("__id")) & (F.col("__hash") == F.col("__text_hash"))
            & (F.col("__host") == F.col("__found_host")))
    return (keyed.join(found, same, "left").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (left >= KEPT_SHARE * F.col("n_words")))
            .withColumn("clean_text", without_lines("text", "__frequent"))
            .drop("__m", "__hash", "__host", "__id", "__text_hash", "__found_host", "__frequent", "__frequent_words"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    out = judge_quality(read_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return out.select("doc_id", *FIELDS, "base_failed", "kept")
