"""Loading topics and text files. Records and log lines are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from eventide.sources import text_files, topics
from eventide.sources.outputs import read_output, write_run

RECORDS = "topic string, partition int, offset long, value string"


def records(spark, rows):
    return spark.createDataFrame([("t", p, o, v) for p, o, v in rows], RECORDS)


def offsets(df):
    return sorted((r["partition"], r["offset"]) for r in df.collect())


def test_a_later_load_takes_only_new_offsets(spark, scratch):
    first = [(0, 0, "1,2,3,pv,5"), (1, 0, "1,2,,pv,5"), (0, 1, "1,2,3,,5"), (0, 1, "1,2,3,,5")]
    topics.load_records(records(spark, first), scratch, rejects=True)
    assert offsets(topics.topic_rows(spark, scratch)) == [(0, 0), (0, 1)]
    topics.load_records(records(spark, first + [(0, 2, "7,2,3,buy,5"), (1, 1, "x"), (2, 0, "8,2,3,buy,5")]), scratch, rejects=True)
    assert offsets(topics.topic_rows(spark, scratch)) == [(0, 0), (0, 1), (0, 2), (2, 0)]
    assert {(r["partition"], r["offset"], r["value"], r["reason"]) for r in topics.rejected_records(spark, scratch).collect()} == {
        (1, 0, "1,2,,pv,5", "number"), (1, 1, "x", "fields")}
    topics.load_records(records(spark, first), scratch, rejects=True)
    assert topics.topic_rows(spark, scratch).count() == 4


def test_a_bad_record_fails_the_load_and_leaves_nothing(spark, scratch):
    topics.load_records(records(spark, [(0, 0, "1,2,3,pv,5")]), scratch)
    with pytest.raises(Exception, match="partition 0 offset 2: fields"):
        topics.load_records(records(spark, [(0, 1, "1,2,3,pv,5"), (0, 2, "bad")]), scratch)
    assert offsets(topics.topic_rows(spark, scratch)) == [(0, 0)]
    topics.load_records(records(spark, [(0, 1, "1,2,3,pv,5")]), scratch)
    assert offsets(topics.topic_rows(spark, scratch)) == [(0, 0), (0, 1)]


def test_a_followed_topic_goes_on_after_a_stop(spark, scratch):
    def arrive(rows):
        records(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")

    def follow():
        stream = spark.readStream.schema(RECORDS).parquet(f"{scratch}/topic")
        topics.follow_topic(stream, f"{scratch}/table", f"{scratch}/checkpoint").awaitTermination()
        return offsets(topics.topic_rows(spark, f"{scratch}/table"))

    arrive([(0, 0, "1,2,3,pv,5"), (1, 0, "1,2,3,pv,5")])
    assert follow() == [(0, 0), (1, 0)]
    arrive([(0, 1, "1,2,3,pv,5"), (1, 0, "1,2,3,pv,5")])
    assert follow() == [(0, 0), (0, 1), (1, 0)]
    assert follow() == [(0, 0), (0, 1), (1, 0)]


def test_lines_are_numbered_across_splits(spark, scratch):
    rng = random.Random(1)
    files = {f"log {k}.csv": ["".join(rng.choices("abc,é ", k=rng.randint(0, 30))) for _ in range(n)] for k, n in enumerate([500, 1, 0, 90])}
    for name, lines in files.items():
        with open(f"{scratch}/{name}", "w") as f:
            f.writelines(line + "\n" for line in lines)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for most in ("700", size):
            spark.conf.set("spark.sql.files.maxPartitionBytes", most)
            found = {(r["file"], r["line_no"]): r["value"] for r in text_files.numbered_lines(spark, scratch).collect()}
            assert found == {(name, i + 1): line for name, lines in files.items() for i, line in enumerate(lines)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_files_are_loaded_with_their_rejects(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as f:
        f.write("1,10.0.0.1,fail,5\n\n2,,success,6\nx,,fail,7\n")
    with pytest.raises(Exception, match="line_no 2: fields|line_no 4: number"):
        text_files.load_files(spark, f"{scratch}/a.csv", f"{scratch}/table", "login")
    text_files.load_files(spark, f"{scratch}/a.csv", f"{scratch}/table", "login", rejects=True)
    rows = text_files.file_rows(spark, f"{scratch}/table", "login").orderBy("line_no").collect()
    assert [(r["file"], r["line_no"], r["user_id"], r["ip"], r["event_type"]) for r in rows] == [
        ("a.csv", 1, 1, "10.0.0.1", "fail"), ("a.csv", 3, 2, None, "success")]
    assert {(r["line_no"], r["reason"]) for r in text_files.rejected_lines(spark, f"{scratch}/table").collect()} == {
        (2, "fields"), (4, "number")}


def test_a_row_may_belong_to_several_outputs_or_none(spark, scratch):
    write_run(spark.range(6), scratch, {"even": F.col("id") % 2 == 0, "large": F.col("id") > 3})
    read = lambda name: sorted(r["id"] for r in read_output(spark, scratch, name, "id long").collect())
    assert (read("even"), read("large"), read("other")) == ([0, 2, 4], [4, 5], [])
