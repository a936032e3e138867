"""Writing results: tables, published line records, console output and a
latest-value table merged batch by batch."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import checkpoint_root, stored
from eventide.sources.feeds import deliveries


def write_table(df: DataFrame, path: str, mode: str = "error", partition_by=None) -> None:
    """Write a result as Parquet, by default only where no table is yet."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def new_output(spark: SparkSession, output: str | None, job: str) -> str:
    """``output``, or a new folder for this run of the job below the shared checkpoint folder if it is None."""
    return output or f"{checkpoint_root(spark)}/{job}-{uuid4().hex}"


def delivered(df: DataFrame, output: str | None, job: str, by: str | None = None) -> DataFrame:
    """The new table that ``df`` is written to; see :func:`new_output`.

    With ``by``, each value of that column has an output of its own, the
    subfolder ``<by>=<value>``; all are written in one pass.
    """
    path = new_output(df.sparkSession, output, job)
    write_table(df, path, partition_by=[by] if by else None)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_console(df: DataFrame, label: str | None = None, rows: int = 20) -> None:
    """Print a result (a batch table) under an optional label."""
    if label:
        print(label)
    df.show(rows, truncate=False)


def finished_runs(spark: SparkSession, folder: str) -> list[str]:
    """Ids of the runs with text files below ``folder``. Spark shows the files of a run only once all are complete."""
    try:
        files = spark.read.text(folder).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted({re.search("run=([0-9a-f]+)", file)[1] for file in files})


def publish_lines(lines: DataFrame, folder: str) -> None:
    """Publish the ``value`` of rows whose ``seq`` was not published before, keylessly as text files below ``<folder>/records``.

    The seqs of a run are noted before its records appear, and count once the
    records are there. So after a failure nothing is lost or published twice,
    however the rows are cut into runs.
    """
    spark, run = lines.sparkSession, uuid4().hex
    fresh = deliveries(lines.select("value", "seq"))
    if finished := finished_runs(spark, f"{folder}/records"):
        noted = spark.read.schema("seq long, run string").parquet(f"{folder}/seqs").where(F.col("run").isin(finished))
        fresh = fresh.join(noted, "seq", "left_anti")
    fresh = stored(fresh)
    fresh.select("seq").write.parquet(f"{folder}/seqs/run={run}")
    fresh.select("value").write.text(f"{folder}/records/run={run}")


def publish_to_kafka(lines: DataFrame, servers: str, topic: str) -> None:
    """Publish ``value`` records to a Kafka topic with no key.

    Needs the Spark Kafka connector on the classpath.
    """
    (lines.select(F.col("value").cast("string").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())
