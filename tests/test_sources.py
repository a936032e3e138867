"""Reading and publishing: bad values, wrong files, and batches out of order."""

import pytest
from pyspark.sql import functions as F

from eventide.plans import trending
from eventide.sources.access_log import classify_lines
from eventide.sources.csv_lines import parse_csv_lines
from eventide.sources.sinks import publish_lines


def test_csv_rejects_numbers_out_of_range_and_with_a_line_end(spark):
    lines = spark.createDataFrame(
        [("1,2,3,pv,99999999999999", 1), ("1,2,3,pv,5\n", 2), ("1,2,3,pv,5", 3)], "value string, seq long")
    good, bad = parse_csv_lines(lines, "behavior", rejects=True)
    assert [r["seq"] for r in good.collect()] == [3]
    assert {r["seq"]: r["reason"] for r in bad.collect()} == {1: "number", 2: "number"}


def test_bad_log_lines_have_no_time(spark):
    lines = spark.createDataFrame([("1.1.1.1 - - 02/06/2025:10:00:00", 1)], "line string, seq long")
    row = classify_lines(lines).first()
    assert row["reason"] == "fields" and row["ts"] is None


def test_a_feed_without_a_column_fails(spark, scratch):
    spark.createDataFrame([(1, 2)], "user_id long, item_id long").write.parquet(f"{scratch}/user_behavior.parquet")
    with pytest.raises(ValueError, match="behavior"):
        trending.hot_items(spark, scratch)


def test_no_seq_is_published_twice(spark, scratch):
    def publish(rows):
        publish_lines(spark.createDataFrame(rows, "value string, seq long"), scratch)
        return sorted(r["value"] for r in spark.read.text(f"{scratch}/records").collect())

    assert publish([("a", 1), ("b", 2), ("b", 2)]) == ["a", "b"]
    assert publish([("b", 2), ("a", 3)]) == ["a", "a", "b"]
    # A run that broke off before its records appeared: its seqs do not count.
    spark.range(4, 6).select(F.col("id").alias("seq")).write.parquet(f"{scratch}/seqs/run=abc")
    assert publish([("a", 3), ("c", 4)]) == ["a", "a", "b", "c"]
