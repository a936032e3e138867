"""Time-bounded equi-joins and reconciliation of two event streams.

A left row and a right row pair when their keys are equal and
``left.ts + lower <= right.ts <= left.ts + upper``. A plain equi-join on the
key would compare every pair of a hot key; instead both sides also join on a
time band: the right side's band is ``floor(ts / width)``, and each left row
is copied to the (at most two) bands its range touches. Each pair is found
exactly once, in the band of the right row, and a key's candidates are only
the rows within one band of each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.timecols import micros

BAND = "1 minute"


def interval_join(left: DataFrame, right: DataFrame, key: str, lower, upper,
                  ts: str = "ts", band=BAND, how: str = "inner") -> DataFrame:
    """Rows of ``left`` and ``right`` (prefixed ``l_`` and ``r_``) that pair.

    ``how`` is ``inner`` only; unmatched rows come from :func:`unmatched`.
    """
    if how != "inner":
        raise ValueError("interval_join is an inner join; see reconcile()")
    lo_us, hi_us, band_us = micros(lower), micros(upper), micros(band)
    if hi_us < lo_us:
        raise ValueError("upper bound below lower bound")
    band_us = max(band_us, hi_us - lo_us)
    l = left.select(*[F.col(c).alias(f"l_{c}") for c in left.columns])
    r = right.select(*[F.col(c).alias(f"r_{c}") for c in right.columns])
    l_us = F.unix_micros(F.col(f"l_{ts}"))
    first = F.floor((l_us + F.lit(lo_us)) / F.lit(band_us))
    last = F.floor((l_us + F.lit(hi_us)) / F.lit(band_us))
    l = l.withColumn("_band", F.explode(F.sequence(first, last)))
    r = r.withColumn("_band", F.floor(F.unix_micros(F.col(f"r_{ts}")) / F.lit(band_us)))
    r_us = F.unix_micros(F.col(f"r_{ts}"))
    cond = ((F.col(f"l_{key}") == F.col(f"r_{key}")) & (l["_band"] == r["_band"])
            & (r_us >= l_us + F.lit(lo_us)) & (r_us <= l_us + F.lit(hi_us)))
    return l.join(r, cond, "inner").drop("_band")


def unmatched(side: DataFrame, pairs: DataFrame, id_col: str, pair_id_col: str) -> DataFrame:
    """Rows of ``side`` whose ``id_col`` appears in no pair (as ``pair_id_col``)."""
    used = pairs.select(F.col(pair_id_col).alias("_id")).distinct()
    return side.join(used, side[id_col] == used["_id"], "left_anti")
