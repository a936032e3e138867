"""Byte-pair encoding and decoding with the vocabulary of a tokenizer file.

A word is held as an array of parts beside an array of the ranks of adjacent
pairs. The smallest rank is looked up again and again, its boundary deleted
and the neighbouring ranks refreshed. Long words keep the same two arrays and
find the minimum through a heap.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import read_table

NO_RANK = 1 << 60
PART_BITS = 32
LONG_WORD = 64
# Words whose ids a Python worker remembers; they take up to 25 MB, which it keeps for later jobs.
CACHED_WORDS = 1 << 16
# Unicode's white space. str.split() also splits at U+001C to U+001F.
SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
NOT_SPACE = re.compile(r"[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for a vocabulary whose last part of a word bears a suffix."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.vocab, self.suffix = model["vocab"], model["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        # Rank in the upper bits, the merged part in the lower ones: the smallest value has the smallest rank.
        self.merges = {(self.vocab[a], self.vocab[b]): rank << PART_BITS | self.vocab[a + b]
                       for rank, (a, b) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.inner = [self.vocab[c] for c in byte_letters()]
        self.final = [self.vocab[c + self.suffix] for c in byte_letters()]
        names = {i: t for t, i in [*self.vocab.items(), *self.special.items()]}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.known: dict[str, bytes] = {}
        self.known_pieces: dict[str, bytes] = {}

    def merged(self, parts: list[int]) -> list[int]:
        """`parts` after all merges, the smallest rank first and the leftmost of equal ones."""
        if len(parts) > LONG_WORD:
            return self.merged_long(parts)
        rank_of = self.merges.get
        ranks = [rank_of(pair, NO_RANK) for pair in zip(parts, parts[1:])]
        while ranks:
            best = min(ranks)
            if best == NO_RANK:
                break
            i = ranks.index(best)
            parts[i] = best & ((1 << PART_BITS) - 1)
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of((parts[i - 1], parts[i]), NO_RANK)
            if i < len(ranks):
                ranks[i] = rank_of((parts[i], parts[i + 1]), NO_RANK)
        return parts

    def merged_long(self, parts: list[int]) -> list[int]:
        """The same for a long word, in n log n steps."""
        left, right = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        heap = []

        def offer(i: int) -> None:
            if i >= 0 and right[i] < len(parts) and (found := self.merges.get((parts[i], parts[right[i]]))):
                heapq.heappush(heap, (found >> PART_BITS, i, parts[i], parts[right[i]], found & ((1 << PART_BITS) - 1)))

        for i in range(len(parts) - 1):
            offer(i)
        while heap:
            _, i, a, b, new = heapq.heappop(heap)
            j = right[i]
            if parts[i] != a or j >= len(parts) or parts[j] != b:
                continue
            parts[i], parts[j] = new, -1
            right[i] = right[j]
            if right[j] < len(parts):
                left[right[j]] = i
            offer(left[i])
            offer(i)
        return [p for p in parts if p >= 0]

    def encode_word(self, word: str) -> bytes:
        """Ids of a stretch without white space, as little-endian 32-bit integers."""
        encoded = []
        for piece in self.pieces.findall(word):
            ids = self.known_pieces.get(piece)
            if ids is None:
                raw = piece.encode("utf-8")
                parts = [self.inner[b] for b in raw]
                parts[-1] = self.final[raw[-1]]
                ids = struct.pack(f"<{len(merged := self.merged(parts))}I", *merged)
                self.remember(self.known_pieces, piece, ids)
            encoded.append(ids)
        out = b"".join(encoded)
        self.remember(self.known, word, out)
        return out

    @staticmethod
    def remember(known: dict[str, bytes], word: str, ids: bytes) -> None:
        if len(known) >= CACHED_WORDS:
            known.clear()
        if len(word) <= LONG_WORD:
            known[word] = ids

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.specials and "<" in text:
            parts = self.specials.split(text)
            if len(parts) > 1:
                return b"".join(np.array([self.special[p]], "<u4").tobytes() if i % 2 else self.encode_plain(p)
                                for i, p in enumerate(parts))
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> bytes:
        text = unicodedata.normalize("NFC", text)
        # One letter at a time: a sigma that ends a word gets no form of its own.
        text = text.replace("Σ", "σ").lower()
        words = SPACE.split(text) if NOT_SPACE.search(text) else text.split()
        known, encode_word = self.known, self.encode_word
        return b"".join([known.get(w) or encode_word(w) for w in words])

    def decode(self, ids: bytes | None) -> str:
        """The parts' names joined by spaces, as the file names no other decoder."""
        names = self.names
        return " ".join([names[i] for i in np.frombuffer(ids or b"", "<u4").tolist()])


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> WordBpe:
    return WordBpe(definition)


class Bpe:
    """Column functions for one tokenizer file, which the Spark driver reads and sends to the executors."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as f:
            self.definition = spark.sparkContext.broadcast(f.read())

    def encode(self, text: Column | str) -> Column:
        """Ids of each whole text as little-endian unsigned 32-bit integers; none for null."""
        definition = self.definition

        @F.pandas_udf("binary")
        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            bpe = tokenizer(definition.value)
            for texts in batches:
                yield texts.map(bpe.encode, na_action=None).astype(object)

        return encode(text)

    def decode(self, ids: Column | str) -> Column:
        """The text that ids in the form of :meth:`encode` stand for."""
        definition = self.definition

        @F.pandas_udf("string")
        def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            bpe = tokenizer(definition.value)
            for ids in batches:
                yield ids.map(bpe.decode, na_action=None).astype(object)

        return decode(ids)


def encode_and_decode(docs: DataFrame, path: str) -> DataFrame:
    """`docs` with the columns `token_ids` (packed as in :meth:`Bpe.encode`) and `decoded`.

    Null and empty texts have no ids and decode to an empty text.
    """
    bpe = Bpe(docs.sparkSession, path)
    return docs.withColumn("token_ids", bpe.encode("text")).withColumn("decoded", bpe.decode("token_ids"))


def word_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenised_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    out = encode_and_decode(docs, word_tokenizer_path())
    return out.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                      F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
