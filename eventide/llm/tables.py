"""Reading the text tables, and the batch size of the Python steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from eventide.session import checkpoint_root

# Rows in one Arrow batch. Texts reach hundreds of kilobytes, so the default of
# 10,000 rows could fill a Python worker's memory.
TEXT_ROWS_PER_BATCH = 512


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table `name` below `folder`, with small Arrow batches for the steps after it."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXT_ROWS_PER_BATCH))
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """`df`, computed once and written to the shared checkpoint folder.

    Its rows survive lost executors, and its partitions stay as they are, so
    random or position-based values in it do not change when it is read again.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """`df`, computed once and written as Parquet below the shared checkpoint folder.

    Its columns are compressed and read one by one, so this suits large tables
    of which later steps need different columns.
    """
    return written_below(df, checkpoint_root(df.sparkSession))


def written_below(df: DataFrame, folder: str) -> DataFrame:
    """`df`, written to a new table in `folder`.

    From then on Spark removes the shuffle files of each write when it ends.
    They would otherwise stay until the driver collects its garbage, and add up
    to many times the input.
    """
    spark, path = df.sparkSession, f"{folder}/rows-{uuid4().hex}"
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function like `written` for tables that only the steps inside the block read; their files go with its end."""
    folder = f"{checkpoint_root(spark)}/steps-{uuid4().hex}"
    try:
        yield lambda df: written_below(df, folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
