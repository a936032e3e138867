"""Per-group caps: the first k rows of each group in a given order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_in_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    name: str = "n") -> DataFrame:
    """Adds the 1-based position of each row in its group, in ``order``."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))


def first_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    k: int) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (a daily cap).

    Planned as a ``WindowGroupLimit``: each map task keeps at most k rows per
    group before the shuffle, so one group with a third of all rows ships k.
    """
    return number_in_group(df, group, order, "_n").where(F.col("_n") <= k).drop("_n")


def kth_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                  k: int) -> DataFrame:
    """The ``k``-th row of each group in ``order`` (groups with fewer give none)."""
    return number_in_group(df, group, order, "_n").where(F.col("_n") == k).drop("_n")
