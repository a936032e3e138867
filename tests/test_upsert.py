"""The keep-newest merge: replaying or reordering batches changes nothing."""

import itertools
from datetime import datetime

from eventide.operators.upsert import keep_latest

SCHEMA = "window_end timestamp, uv long, last_seq long"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_keeps_newest_per_key_in_any_order(spark):
    h1, h2, h3 = (datetime(2025, 6, 2, h) for h in (1, 2, 3))
    batches = [
        [(h1, 1, 10), (h2, 1, 11)],
        [(h1, 2, 12)],
        [(h2, 3, 15), (h3, 1, 14), (h1, 2, 13)],
        [],
    ]
    expected = [(h1, 2, 13), (h2, 3, 15), (h3, 1, 14)]
    for order in itertools.permutations(range(len(batches))):
        target = spark.createDataFrame([], SCHEMA)
        for i in order:
            target = keep_latest(target, spark.createDataFrame(batches[i], SCHEMA), "window_end", "last_seq")
        assert _rows(target) == expected


def test_replayed_batch_leaves_table_unchanged(spark):
    h1 = datetime(2025, 6, 2, 1)
    target = spark.createDataFrame([(h1, 4, 20)], SCHEMA)
    batch = spark.createDataFrame([(h1, 5, 21)], SCHEMA)
    once = keep_latest(target, batch, "window_end", "last_seq")
    twice = keep_latest(once, batch, "window_end", "last_seq")
    assert _rows(once) == _rows(twice) == [(h1, 5, 21)]
