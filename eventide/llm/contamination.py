"""Finding passages of test questions in documents.

An Aho-Corasick automaton holds every window of consecutive words of the test
items. Each document is normalised and scanned once; matches are mapped back to
positions in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import read_table

WINDOW_WORDS = 13
# Text of test items in one automaton. A longer benchmark gets several, built one at a time.
ITEM_BYTES_PER_AUTOMATON = 4_000_000

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                   for b in range(256))
FOUND = "n_words long, spans array<struct<first: int, last: int, start: int, end: int>>, items array<string>"


def normalised(text: str | None) -> bytes:
    """Lower-cased words, each with a space before it, and one at the end."""
    words = (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()
    return b" " + b" ".join(words) + b" " if words else b""


@lru_cache(maxsize=2)
def automaton(items: tuple[tuple[str, str], ...], window: int) -> ahocorasick.Automaton | None:
    """Automaton over the windows of (id, text) items; a match gives its length, words and item ids."""
    owners: dict[bytes, set[str]] = {}
    for name, text in items:
        words = normalised(text).split()
        for i in range(max(1, len(words) - window + 1) if words else 0):
            owners.setdefault(b" " + b" ".join(words[i:i + window]) + b" ", set()).add(name)
    built = ahocorasick.Automaton()
    for pattern, names in owners.items():
        built.add_word(pattern.decode("latin-1"), (len(pattern), pattern.count(b" ") - 1, names))
    built.make_automaton()
    return built if owners else None


def find_items(text: str | None, search: ahocorasick.Automaton | None) -> tuple[int, list[dict], list[str]]:
    """Number of words, merged runs of hit words, and the ids of the items found."""
    flat = normalised(text)
    n_words = max(0, flat.count(b" ") - 1)
    runs: list[list[int]] = []
    names: set[str] = set()
    if not n_words or search is None:
        return n_words, [], []
    at = words_before = 0
    firsts = []
    for end, (length, words, owners) in search.iter(flat.decode("latin-1")):
        words_before += flat.count(b" ", at, end)  # spaces before the closing one
        at = end
        firsts.append((words_before - words, words_before - 1))
        names |= owners
    for first, last in sorted(firsts):
        if runs and first <= runs[-1][1] + 1:
            runs[-1][1] = max(runs[-1][1], last)
        else:
            runs.append([first, last])
    spans = []
    if runs:
        places = [m.span() for m in WORD.finditer(text)]
        spans = [{"first": a, "last": b, "start": places[a][0], "end": places[b][1]} for a, b in runs]
    return n_words, spans, sorted(names)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """`docs` with `found`: one struct of :data:`FOUND` for each automaton.

    `spans` are runs of hit words: first and last word, start and end character
    in the original text. Items of fewer words than a window match as a whole.
    Null and empty texts have no words; null items or ids match nothing.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // ITEM_BYTES_PER_AUTOMATON) or 1
    block_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))

    def search(block: int):
        rows = items.where(block_of == block).distinct().collect()  # a block of bounded size
        shared = docs.sparkSession.sparkContext.broadcast(tuple(sorted((r[0], r[1]) for r in rows)))

        @F.pandas_udf(FOUND)
        def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            built = automaton(shared.value, window)
            for texts in batches:
                yield pd.DataFrame([find_items(t, built) for t in texts], columns=["n_words", "spans", "items"])

        return scan("text")

    return docs.withColumn("found", F.array(*(search(b) for b in range(blocks))))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` with n_words, n_hit, items and contaminated.

    A document is contaminated if at least a twentieth of its words lie in
    windows of test items.
    """
    found = find_benchmark_items(docs, benchmark)
    words = F.flatten(F.transform("found", lambda x: F.flatten(F.transform(
        x["spans"], lambda s: F.sequence(s["first"], s["last"])))))
    out = found.withColumns({
        "n_words": F.col("found")[0]["n_words"],
        "n_hit": F.size(F.array_distinct(words)).cast("long"),
        "items": F.array_sort(F.array_distinct(F.flatten(F.transform("found", lambda x: x["items"]))))})
    return out.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).drop("found")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is text of benchmark items, and of which."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    out = contamination_report(docs, read_table(spark, folder, "benchmark"))
    return out.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                      F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
