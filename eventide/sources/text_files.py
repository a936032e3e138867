"""Loading text files whose only order is that of their lines.

Spark reads a large file in splits, by different tasks. Lines are counted
within each split first; the counts of the splits before it then tell the
number of its first line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.sources.csv_lines import store_parsed, stored_rejects, stored_rows

LINE = ["file", "line_no"]
LINE_COLUMNS = "file string, line_no long"


def numbered_lines(spark: SparkSession, path: str, line_end: str = "\n") -> DataFrame:
    """file (its name), line_no (from 1) and value of every line of the text files in `path`, empty lines included."""
    split = ["path", "start"]
    lines = spark.read.option("lineSep", line_end).text(path).select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"))
    counts = lines.groupBy(*split).agg(F.count("*").alias("lines"))
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select(*split, F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("before"))
    # Ids follow the order of the lines within a split, whichever task reads it.
    own = F.row_number().over(Window.partitionBy(*split).orderBy("at"))
    return lines.withColumn("own", own).join(begins, split).select(
        F.url_decode(F.element_at(F.split("path", "/"), -1)).alias("file"), (F.col("before") + F.col("own")).alias("line_no"), "value")


def load_files(spark: SparkSession, path: str, folder: str, layout, rejects: bool = False) -> None:
    """Parse the lines of the headerless text files in `path` by `layout` and add them to the table in `folder`.

    A bad line fails the load unless `rejects` is set; then it goes to the
    quarantine table beside the rows, with its file and number.
    """
    store_parsed(numbered_lines(spark, path), LINE, folder, layout, rejects)


def file_rows(spark: SparkSession, folder: str, layout) -> DataFrame:
    """The typed rows loaded so far, with file and line_no."""
    return stored_rows(spark, folder, layout, LINE_COLUMNS)


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """file, line_no, value and reason of the lines set aside."""
    return stored_rejects(spark, folder, LINE_COLUMNS)
