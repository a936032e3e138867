"""Arrival-order lateness: the highest event time seen before each row.

A feed is read in ``seq`` order; an event-time job's watermark after some rows
is the largest ``ts`` among them. :func:`prior_max` gives every row the largest
value among rows of smaller ``seq`` without an unpartitioned window:

1. rows are cut into contiguous ``seq`` buckets; each bucket's maximum is one
   row of a small table (one row per bucket);
2. a running maximum over that small table gives, per bucket, the maximum of
   all earlier buckets. It is taken within groups of buckets and then over the
   groups, so no task sees all buckets of a long feed;
3. inside a bucket (partitioned by bucket, sorted by seq) a running maximum
   over the preceding rows finishes the job.

Step 3 shuffles by bucket, and the join in step 2 reuses that partitioning,
so the large side moves once. Bucket width is in ``seq`` units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_WIDTH = 1 << 16
BUCKETS_PER_GROUP = 1 << 12


def _max_of_earlier(per_bucket: DataFrame) -> DataFrame:
    """_bkt and _before: the largest _bmax among all buckets before each one."""
    rows = per_bucket.withColumn("_grp", F.floor(F.col("_bkt") / F.lit(BUCKETS_PER_GROUP)))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    groups = rows.groupBy("_grp").agg(F.max("_bmax").alias("_gmax")).select(
        "_grp", F.max("_gmax").over(before(Window.orderBy("_grp"))).alias("_outside"))
    inside = F.max("_bmax").over(before(Window.partitionBy("_grp").orderBy("_bkt")))
    return rows.withColumn("_inside", inside).join(groups, "_grp").select(
        "_bkt", F.greatest("_inside", "_outside").alias("_before"))


def prior_max(df: DataFrame, value: str = "ts", order: str = "seq", name: str = "prior_max",
              bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Adds ``name``: max of ``value`` over rows with a smaller ``order`` (null if none).

    ``order`` must be unique per row (collapse copies first).
    """
    bucket = F.floor(F.col(order) / F.lit(bucket_width))
    rows = df.withColumn("_bkt", bucket)
    per_bucket = rows.groupBy("_bkt").agg(F.max(value).alias("_bmax"))
    prefix = _max_of_earlier(per_bucket)
    inside = Window.partitionBy("_bkt").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_within", F.max(value).over(inside))
    out = rows.join(prefix, "_bkt", "left")
    return out.withColumn(name, F.greatest("_before", "_within")).drop("_bkt", "_before", "_within")


def late_by(df: DataFrame, ts: str = "ts", prior: str = "prior_max", delay=0) -> F.Column:
    """True where ``ts`` is below the prior maximum minus ``delay`` seconds."""
    from eventide.functions.timecols import micros

    bound = F.unix_micros(F.col(prior)) - F.lit(micros(delay))
    return F.coalesce(F.unix_micros(F.col(ts)) < bound, F.lit(False))
