"""Removal of long byte strings that occur more than once in the whole corpus.

Every string of REPEAT_BYTES is named by a sampled position inside it, and the
strings around equal samples are compared. The sample plays the part of a
difference cover in suffix sorting: any two equal strings contain a sampled
position at the same place. It is chosen by content (the smallest hash of a
short gram within the string), so about one position in 180 is kept and only
that many names are sorted, where a periodic cover would need every suffix.

Neighbouring strings with the same sample form a stretch. A stretch that
occurs twice as a whole is settled by one name. One whose inner part occurs
twice but not the whole, at the edge of a repeated passage, is cut into short
pieces to which the same rule applies, and what is still open after that is
settled string by string.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from eventide.llm.tables import passing_tables, read_table, written

REPEAT_BYTES = 400
GRAM_BYTES = 32
NAMED_BYTES = 256
# REPEAT_BYTES hold this many pairs of neighbouring words, which are made of one word more.
PAIR_BYTES = 8
PASSAGE_WORDS = REPEAT_BYTES // PAIR_BYTES
# Starts in a piece of a stretch, by the bytes of a symbol: about the root of the starts in a stretch.
PIECE_STARTS = {1: 16, PAIR_BYTES: 5}
# Texts are hashed together up to this size, which keeps the arrays in the processor's cache.
PACKED_BYTES = 1 << 14
# Rows are handed to Spark in data frames of about this many, as each frame takes time of its own.
FRAME_ROWS = 1 << 16
# Makes of a text the parts in which repeats are searched, each with the bytes of a symbol. No string crosses their borders.
Code = Callable[[str | None], Iterable[tuple[bytes, int]]]
SPANS_AND_KEPT = {"spans": "array<struct<start: int, end: int>>", "kept": "binary"}

BYTE_CODES = np.random.default_rng(5).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
JOIN_FACTOR = np.uint64(0x9E3779B97F4A7C15)
MIX_SHIFT = np.uint64(29)
IN_WORDS = ~np.isin(np.arange(256), np.frombuffer(b" \t\n\v\f\r", np.uint8))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of strings from the hashes of their two parts."""
    out = left * JOIN_FACTOR
    out += right
    out ^= out >> MIX_SHIFT
    out *= JOIN_FACTOR
    return out


class Hashes:
    """Hashes of all strings of 1, 2, 4, ... symbols, up to NAMED_BYTES, and from them of any length.

    A symbol is a byte, or with a `unit` of PAIR_BYTES a pair of words.
    """

    def __init__(self, raw: bytes, unit: int = 1):
        self.of = {1: BYTE_CODES[np.frombuffer(raw, np.uint8)] if unit == 1 else np.frombuffer(raw, np.uint64)}
        size = 1
        while size < NAMED_BYTES // unit and 2 * size <= len(raw) // unit:
            one = self.of[size]
            self.of[2 * size] = joined(one[:-size], one[size:])
            size *= 2

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the strings of `length` symbols at `starts`."""
        out, starts = np.full(len(starts), length, np.uint64), starts.copy()
        for size in sorted(self.of, reverse=True):
            while length >= size:
                out = joined(out, self.of[size][starts])
                starts += size
                length -= size
        return out


def whole_names(hashes: Hashes, first: np.ndarray, last: np.ndarray, sample: np.ndarray, unit: int = 1) -> np.ndarray:
    """Names of all that lies under the strings that start from `first` to `last`.

    Three strings of NAMED_BYTES cover it; its length and the sample's place go into the name too.
    """
    parts, end = hashes.of[NAMED_BYTES // unit], last + (REPEAT_BYTES - NAMED_BYTES) // unit
    name = joined(joined(parts[first], parts[(first + end) // 2]), parts[end])
    return joined(joined(name, (last - first).astype(np.uint64)), (sample - first).astype(np.uint64))


def changes(starts: np.ndarray, *names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of consecutive starts with equal names."""
    new = starts[1:] != starts[:-1] + 1
    for name in names:
        new |= name[1:] != name[:-1]
    first = np.flatnonzero(np.concatenate(([True], new)))
    return first, np.append(first[1:], len(starts)) - 1


def stretches(raw: bytes, starts: np.ndarray, unit: int) -> tuple[np.ndarray, ...]:
    """The stretches of the strings at `starts`: first and last start, sample, name of the inner part and of the whole.

    All places are counted in symbols of `unit` bytes.
    """
    reach = (REPEAT_BYTES - GRAM_BYTES) // unit + 1
    half = (reach - 1) // 2
    hashes = Hashes(raw, unit)
    grams = hashes.of[GRAM_BYTES // unit]
    # Upper half: the hash. Lower half: the place, counted down, so that the last of equal grams is taken.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | (np.uint64(0xFFFFFFFF) - np.arange(len(grams), dtype=np.uint64))
    size = 1
    while 2 * size <= reach:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = reach - size
    if rest:
        least = np.minimum(least[:-rest], least[rest:])
    sample = (np.uint64(0xFFFFFFFF) - (least & np.uint64(0xFFFFFFFF))).astype(np.int64)
    sample = sample[starts]
    early = sample - starts >= half
    begin, end = changes(starts, sample, early)
    first, last, at, before = starts[begin], starts[end], sample[begin], early[begin]
    inner = joined(hashes.at(at - half * before, REPEAT_BYTES // unit - half), before.astype(np.uint64))
    return first, last, at, inner.view(np.int64), whole_names(hashes, first, last, at, unit).view(np.int64)


def as_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def word_edges(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word."""
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = IN_WORDS[np.frombuffer(raw, np.uint8)]
    step = np.diff(inside)
    return np.flatnonzero(step == 1), np.flatnonzero(step == -1)


def long_worded(size: int, begin: np.ndarray, end: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of a text of `size` bytes whose strings of REPEAT_BYTES hold at most PASSAGE_WORDS whole words."""
    if size < REPEAT_BYTES:
        return []
    begun, ended = (np.cumsum(np.bincount(at, minlength=size + 1)) for at in (begin, end))
    count = size - REPEAT_BYTES + 1
    starts = np.flatnonzero(ended[REPEAT_BYTES - 1:][:count] - begun[:count] <= PASSAGE_WORDS)
    if not len(starts):
        return []
    first, last = changes(starts)
    return [(int(a), int(b) + REPEAT_BYTES) for a, b in zip(starts[first], starts[last])]


def word_pairs(raw: bytes) -> bytes:
    """The pairs of neighbouring words, coded in PAIR_BYTES each."""
    words = np.frombuffer(b"".join(map(xxh64_digest, raw.split())), np.uint64)
    return joined(words[:-1], words[1:]).tobytes()


def only_bytes(text: str | None) -> list[tuple[bytes, int]]:
    return [(as_bytes(text), 1)]


def as_passages(text: str | None) -> list[tuple[bytes, int]]:
    """A code in which repeated passages are repeated strings of REPEAT_BYTES.

    First come the pairs of neighbouring words, then the stretches in which
    REPEAT_BYTES may hold too few words. A hash of the text stands between
    them, so no string across a border repeats unless the whole text does.
    """
    raw = as_bytes(text)
    parts = [raw[a:b] for a, b in long_worded(len(raw), *word_edges(raw))]
    return [(xxh64_digest(raw).join([word_pairs(raw), *parts]), 1)]


def bytes_and_pairs(text: str | None) -> Iterator[tuple[bytes, int]]:
    """The text and its pairs of words, in which repeated strings and passages are found at once."""
    raw = as_bytes(text)
    yield raw, 1
    yield word_pairs(raw), PAIR_BYTES


def merged(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ranges in order, those that touch or overlap as one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], b))
        else:
            out.append((a, b))
    return out


def passages_in_text(raw: bytes, found: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Byte ranges of the text `raw` for ranges of its code."""
    if not found:
        return []
    begin, end = word_edges(raw)
    pairs, out = max(0, len(begin) - 1), []
    for a, b in found:
        first, last = -(-a // 8), min(b // 8, pairs)
        if first < last:
            out.append((int(begin[first]), int(end[last])))
    at = 8 * pairs
    for a, b in long_worded(len(raw), begin, end):
        at += 8
        out += [(a + max(low - at, 0), a + min(high - at, b - a)) for low, high in found if low < at + b - a and high > at]
        at += b - a
    return merged(out)


def packs(parts: dict[int, list[tuple[int, bytes, Any]]]) -> Iterator[tuple[int, list[tuple[int, bytes, Any]]]]:
    """(row, bytes, places) by the bytes of a symbol, in lists of about PACKED_BYTES symbols.

    Those too short to hold a string are left out.
    """
    for unit, rows in parts.items():
        pack, size = [], 0
        for row in rows:
            if len(row[1]) >= REPEAT_BYTES:
                pack.append(row)
                size += len(row[1])
            if size >= unit * PACKED_BYTES:
                yield unit, pack
                pack, size = [], 0
        if pack:
            yield unit, pack


def framed(named: Iterator[dict[str, np.ndarray]]) -> Iterator[pd.DataFrame]:
    held, size = [], 0
    for columns in named:
        held.append(columns)
        size += len(columns["row"])
        if size >= FRAME_ROWS:
            yield pd.DataFrame({c: np.concatenate([one[c] for one in held]) for c in columns})
            held, size = [], 0
    if held:
        yield pd.DataFrame({c: np.concatenate([one[c] for one in held]) for c in held[0]})


def name_stretches(batches: Iterator[pd.DataFrame], code: Code) -> Iterator[dict[str, np.ndarray]]:
    for batch in batches:
        parts: dict[int, list[tuple[int, bytes, int]]] = {}
        for row, text in zip(batch["row"], batch["text"]):
            at = 0
            for raw, unit in code(text):
                parts.setdefault(unit, []).append((row, raw, at))
                at += len(raw)
        for unit, pack in packs(parts):
            sizes = np.array([len(raw) // unit for _, raw, _ in pack])
            begin = np.cumsum(sizes) - sizes
            starts = np.concatenate([np.arange(a, a + n - REPEAT_BYTES // unit + 1) for a, n in zip(begin, sizes)])
            first, last, sample, inner, whole = stretches(b"".join(raw for _, raw, _ in pack), starts, unit)
            text = np.searchsorted(begin, first, "right") - 1
            shift = (np.array([at for _, _, at in pack]) - unit * begin)[text]
            yield {"row": np.array([row for row, _, _ in pack])[text], "first": unit * first + shift,
                   "last": unit * last + shift, "sample": unit * sample + shift, "inner": inner, "whole": whole}


def all_starts(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every start from `first` to `last`, and the place it is of."""
    count = last - first + 1
    return np.repeat(np.arange(len(first)), count), np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - first, count)


def pieces(raw: bytes, first: np.ndarray, last: np.ndarray, sample: np.ndarray, unit: int) -> dict[str, np.ndarray]:
    """The given stretches in pieces of PIECE_STARTS starts, counted from the sample; `of` tells the stretch."""
    hashes, most = Hashes(raw, unit), PIECE_STARTS[unit]
    of, start = all_starts(first, last)
    piece = (sample[of] - start) // most
    begin, end = changes(start, piece, of)
    low, high, at, number = start[begin], start[end], sample[of[begin]], piece[begin]
    # Every string of a piece contains the symbols from its latest possible start to its earliest possible end.
    inner = joined(hashes.at(at - number * most, REPEAT_BYTES // unit - most + 1), number.astype(np.uint64))
    return {"of": of[begin], "first": low, "last": high, "sample": at, "inner": inner.view(np.int64),
            "whole": whole_names(hashes, low, high, at, unit).view(np.int64)}


def strings(raw: bytes, first: np.ndarray, last: np.ndarray, sample: np.ndarray, unit: int) -> dict[str, np.ndarray]:
    """The strings of REPEAT_BYTES that start in the given places."""
    of, start = all_starts(first, last)
    return {"of": of, "first": start, "last": start, "sample": sample[of],
            "string": Hashes(raw, unit).at(start, REPEAT_BYTES // unit).view(np.int64)}


def name_parts(batches: Iterator[pd.DataFrame], code: Code,
               parts: Callable[..., dict[str, np.ndarray]]) -> Iterator[dict[str, np.ndarray]]:
    """Parts of the given places. Only what lies under them is hashed, put together from many texts."""
    for batch in batches:
        under: dict[int, list[tuple[int, bytes, tuple]]] = {}
        for row, text, places in zip(batch["row"], batch["text"], batch["places"]):
            every, at = np.array([(p["first"], p["last"], p["sample"]) for p in places]), 0
            for raw, unit in code(text):
                own = every[(every[:, 0] >= at) & (every[:, 0] < at + len(raw))] - at
                if len(own):
                    spans = merged((a, b + REPEAT_BYTES) for a, b, _ in own.tolist())
                    under.setdefault(unit, []).append((row, b"".join(raw[a:b] for a, b in spans), (at, np.array(spans), own)))
                at += len(raw)
                if at > every[-1, 0]:
                    break
        for unit, pack in packs(under):
            rows, shifts, found, begin = [], [], [], 0
            for row, raw, (at, edges, own) in pack:
                sizes = edges[:, 1] - edges[:, 0]
                span = np.searchsorted(edges[:, 0], own[:, 0], "right") - 1
                shift = (begin + np.cumsum(sizes) - sizes - edges[:, 0])[span]
                found.append((own + shift[:, None]) // unit)
                shifts.append(shift - at)
                rows += [row] * len(own)
                begin += len(raw)
            named = parts(b"".join(raw for _, raw, _ in pack), *np.concatenate(found).T, unit)
            of = named.pop("of")
            shift = np.concatenate(shifts)[of]
            yield named | {"row": np.array(rows)[of]} | {c: unit * named[c] - shift for c in ("first", "last", "sample")}


def runs(places: np.ndarray | None, begin: int = 0, end: float = math.inf) -> list[tuple[int, int]]:
    """Merged byte ranges covered by the strings that start from `first` to `last`.

    Only of places that start from `begin` up to `end`, and counted from `begin`.
    """
    return [] if places is None else merged(
        (p["first"] - begin, p["last"] + REPEAT_BYTES - begin) for p in places if begin <= p["first"] < end)


def without(raw: bytes, spans: list[tuple[int, int]]) -> bytes:
    starts, ends = [0, *(b for _, b in spans)], [*(a for a, _ in spans), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(starts, ends))


def settle(named: DataFrame, passing: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Places of `named` that repeat as a whole, and one of each kind of those that may repeat in part.

    Nothing can repeat in a place whose inner part is unique. `passing` stores what both are read from.
    """
    with passing_tables(named.sparkSession) as briefly:
        named = briefly(named)
        again = named.groupBy("inner").agg(
            F.count("*").alias("n"), F.min("whole").alias("one"), F.max("whole").alias("other")).where("n > 1")
        known = passing(named.join(again.select("inner", (F.col("one") == F.col("other")).alias("alike")), "inner"))
    edges = known.where("NOT alike")
    kinds = edges.groupBy("inner", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("row", "first", "last", "sample")).alias("place"))
    repeated = edges.join(kinds.where("n > 1").select("inner", "whole"), ["inner", "whole"])
    place = ["row", "first", "last"]
    return known.where("alike").select(place).union(repeated.select(place)), kinds.select("place.*")


def repeated_places(rows: DataFrame, code: Code) -> DataFrame:
    """row and `places` (first to last start) of repeated strings in the code of the text, for `rows` of row and text."""
    place, names = "row long, first int, last int, sample int", "inner long, whole long"

    def parts_of(open_places: DataFrame, parts: Callable[..., dict[str, np.ndarray]], names: str) -> DataFrame:
        places = open_places.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("first", "last", "sample"))).alias("places"))
        return rows.join(places, "row").mapInPandas(lambda batches: framed(name_parts(batches, code, parts)), f"{place}, {names}")

    with passing_tables(rows.sparkSession) as passing:
        stretched = rows.mapInPandas(lambda batches: framed(name_stretches(batches, code)), f"{place}, {names}")
        settled, edges = settle(stretched, passing)
        settled_pieces, ends = settle(parts_of(edges, pieces, names), passing)
        single = passing(parts_of(ends, strings, "string long"))
        twice = single.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
        found = settled.union(settled_pieces).union(single.join(twice, "string").select("row", "first", "last"))
        return written(found.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("places")))


def cut_repeats(docs: DataFrame, code: Code, cut: Callable[..., tuple], columns: dict[str, str]) -> DataFrame:
    """`docs` with `columns`, which `cut` makes of a text's bytes and the places that repeat in its code."""
    row = F.xxhash64(*(F.col(c) for c in ("doc_id", "text") if c in docs.columns))
    places = repeated_places(docs.select(row.alias("row"), "text"), code).toDF("__row", "__places")

    @F.pandas_udf(", ".join(f"{c} {kind}" for c, kind in columns.items()))
    def cuts(text: pd.Series, places: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut(raw, found) for raw, found in zip(map(as_bytes, text), places)], columns=list(columns))

    joined_rows = docs.withColumn("__row", row).join(places, "__row", "left")
    return joined_rows.withColumn("__cut", cuts("text", "__places")).withColumns(
        {c: F.col("__cut")[c] for c in columns}).drop("__row", "__places", "__cut")


def remove_repeated_spans(docs: DataFrame, passages: bool = False) -> DataFrame:
    """`docs` with `spans` (removed byte ranges of the text) and `kept` (the bytes that remain).

    A byte is removed if a string of REPEAT_BYTES over it also starts anywhere
    else, in another text or the same; all copies go. Strings are judged on the
    texts as given. Shorter, empty and null texts lose nothing.

    With `passages`, runs of more than PASSAGE_WORDS words that occur twice go
    as well, however few bytes they have and whatever space is between the
    words. Where a repeated string holds such a run, the cut is made between words.
    """

    def cut(raw: bytes, places: np.ndarray | None) -> tuple:
        spans = passages_in_text(raw, runs(places)) if passages else runs(places)
        return [{"start": a, "end": b} for a, b in spans], without(raw, spans)

    return cut_repeats(docs, as_passages if passages else only_bytes, cut, SPANS_AND_KEPT)


def remove_spans_and_passages(docs: DataFrame) -> DataFrame:
    """`docs` with `spans` and `kept` as from `remove_repeated_spans`, and `clean_text`.

    That is what remains when runs of more than PASSAGE_WORDS words that occur
    twice go as well, without the halves of characters that a cut went through.
    """

    def cut(raw: bytes, places: np.ndarray | None) -> tuple:
        spans = runs(places, end=len(raw))
        passages = passages_in_text(raw, runs(places, begin=len(raw)))
        clean = without(raw, merged(spans + passages)).decode("utf-8", "ignore")
        return [{"start": a, "end": b} for a, b in spans], without(raw, spans), clean

    return cut_repeats(docs, bytes_and_pairs, cut, SPANS_AND_KEPT | {"clean_text": "string"})


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in long repeated strings, and its text without these and repeated passages."""
    out = remove_spans_and_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    size: Column = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return out.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
                      F.col("clean_text").alias("text"))


def remaining_text(kept: Column | str) -> Column:
    """`kept` as text, without the halves of characters that a cut went through."""

    @F.pandas_udf("string")
    def decode(kept: pd.Series) -> pd.Series:
        return kept.map(lambda raw: bytes(raw).decode("utf-8", "ignore"))

    return decode(kept)
