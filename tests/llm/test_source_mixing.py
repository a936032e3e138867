"""Mixing of sources, on rows made up for the tests."""

import random
from collections import defaultdict

import pytest

from eventide.llm import source_mixing

ODD_TEXTS = [None, "", " \x0b ", "one", "one", "a b c", "word " * 9000]


def plain_targets(sizes, weights, repeats):
    """Shares the sum of all sizes by weight, again and again, until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, left, open_ = {}, sum(sizes.values()), set(names)
    while open_:
        total = sum(weight[s] for s in open_)
        above = {s for s in open_ if left * weight[s] / total >= repeats * sizes[s]}
        if not above:
            return targets | {s: left * weight[s] / total for s in open_}
        targets |= {s: repeats * sizes[s] for s in above}
        left -= sum(repeats * sizes[s] for s in above)
        open_ -= above
    return targets


def made_up(rng, sources):
    texts = [" ".join("w" * rng.randint(1, 60))[:rng.randint(0, 119)] for _ in range(600)] + ODD_TEXTS
    return [(i, t, rng.choice(sources), "x") for i, t in enumerate(texts)]


SCHEMA = "doc_id long, text string, source string, target string"


@pytest.mark.parametrize("sources", [["b", "a", None, "é", ""], ["hot"] * 30 + ["a", "b", "c", None], ["only"]])
def test_sources_come_near_their_targets(spark, sources):
    rows = made_up(random.Random(len(sources)), sources)
    rows += rows[:20] + [(None, *r[1:]) for r in rows[20:30]]
    mixed = source_mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(mixed) == len(rows)
    size_of = lambda text: len((text or "").encode().split())
    assert sorted(r["size"] for r in mixed) == sorted(size_of(r[1]) for r in rows)
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in mixed:
        assert r["taken"] in [k * r["size"] for k in range(4)]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    targets = plain_targets(sizes, source_mixing.WEIGHTS, source_mixing.MOST_REPEATS)
    for r in mixed:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(targets[r["source"]])
    for source, target in targets.items():
        # What a source's last document does not fit into is left to the others.
        assert target - largest[source] <= taken[source] <= target + sum(largest.values())
    assert sum(sizes.values()) - max(largest.values()) <= sum(taken.values()) <= sum(sizes.values())


def test_reruns_agree_however_the_rows_lie(spark):
    rows = made_up(random.Random(9), ["a", "b", None])
    first = source_mixing.mix_sources(spark.createDataFrame(rows, SCHEMA))
    again = source_mixing.mix_sources(spark.createDataFrame(rows[::-1], SCHEMA).repartition(5))
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))


def test_tables_without_a_word(spark):
    assert source_mixing.mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    row, = source_mixing.mix_sources(spark.createDataFrame([(1, None, "a", "x")], SCHEMA)).collect()
    assert (row["size"], row["target"], row["taken"]) == (0, 0, 0)
