"""Loading the records of a partitioned topic as typed rows, each record once.

A record is known by its topic, partition and offset; offsets repeat across
partitions. The table a topic is loaded into remembers the last offset of every
partition, so a later load takes only what came after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.sources.csv_lines import store_parsed, stored_rejects, stored_rows
from eventide.sources.outputs import read_runs

RECORD = ["topic", "partition", "offset"]
RECORD_COLUMNS = "topic string, partition int, offset long"


def read_topic(spark: SparkSession, servers: str, topic: str, group: str) -> DataFrame:
    """Stream of a Kafka topic's records for :func:`follow_topic`. Needs Spark's Kafka connector on the classpath."""
    records = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
               .option("subscribe", topic).option("kafka.group.id", group).option("startingOffsets", "earliest").load())
    return records.select("topic", "partition", "offset", F.col("value").cast("string").alias("value"))


def last_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """topic, partition and last: the largest offset loaded into `folder`."""
    runs = read_runs(spark, folder, "topic string, partition int, last long")
    return runs.groupBy("topic", "partition").agg(F.max("last").alias("last"))


def load_records(records: DataFrame, folder: str, layout="behavior", rejects: bool = False) -> None:
    """Parse new `records` (topic, partition, offset, value) by `layout` and add them to the table in `folder`.

    A record delivered twice counts once. Records up to the last offset loaded
    of their partition are passed over, which asks for deliveries in the order
    of offsets. A bad record fails the load unless `rejects` is set; then it goes
    to the quarantine table beside the rows. Both are written in one pass, and
    become visible together with the offsets.
    """
    # One row per partition of the topic, so it is small; dealing the records by partition would leave few tasks.
    last = F.broadcast(last_offsets(records.sparkSession, folder))
    new = records.select(*RECORD, "value").join(last, ["topic", "partition"], "left").where(
        F.col("last").isNull() | (F.col("offset") > F.col("last"))).drop("last").distinct()
    store_parsed(new, RECORD, folder, layout, rejects,
                 lambda written: written.groupBy("topic", "partition").agg(F.max("offset").alias("last")))


def follow_topic(records: DataFrame, folder: str, checkpoint: str, layout="behavior", rejects: bool = False,
                 **trigger) -> StreamingQuery:
    """Load a stream of records batch by batch; `trigger` is that of the stream, by default all there is now.

    Started again with the same `checkpoint`, the stream goes on where it
    stopped. A batch that it repeats is not loaded twice.
    """
    return (records.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger or {"availableNow": True})
            .foreachBatch(lambda batch, _: load_records(batch, folder, layout, rejects)).start())


def topic_rows(spark: SparkSession, folder: str, layout="behavior") -> DataFrame:
    """The typed rows loaded so far, with topic, partition and offset."""
    return stored_rows(spark, folder, layout, RECORD_COLUMNS)


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """topic, partition, offset, value and reason of the records set aside."""
    return stored_rejects(spark, folder, RECORD_COLUMNS)
