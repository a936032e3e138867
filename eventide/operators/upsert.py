"""Merging updates into a keyed table, keeping the newest row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_latest(target: DataFrame, updates: DataFrame, key: str, version: str) -> DataFrame:
    """``target`` with ``updates`` merged in: per ``key`` the row with the
    largest ``version``.

    The merge is a maximum, so merging a batch twice, or batches in another
    order, gives the same table. One aggregate per key: partial maxima are
    taken before the shuffle.
    """
    cols = target.columns
    both = target.unionByName(updates.select(*cols))
    others = [c for c in cols if c != key]
    newest = both.groupBy(key).agg(F.max_by(F.struct(*others), version).alias("_r"))
    return newest.select(key, *[F.col(f"_r.{c}").alias(c) for c in others])
