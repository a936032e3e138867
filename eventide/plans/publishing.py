"""Publishing the behaviour feed as comma-separated line records, the input
format of the CSV ingestion jobs and of consumers reading the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.sources.csv_lines import to_csv_lines
from eventide.sources.feeds import read_feed
from eventide.sources.sinks import new_output, publish_lines

BEHAVIOR_FIELDS = ["user_id", "item_id", "category_id", "behavior", "epoch_s"]


def behavior_lines_of(raw_behavior: DataFrame) -> DataFrame:
    """value, seq: one line per delivered behaviour row."""
    return to_csv_lines(raw_behavior, BEHAVIOR_FIELDS)


def publish_behavior_lines(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Publish the feed's rows as text records below ``<output>/records``; with the same output again, only new ones.

    Returns value and seq of all rows of the feed.
    """
    lines = behavior_lines_of(read_feed(spark, base, "user_behavior"))
    publish_lines(lines, new_output(spark, output, "behavior-lines"))
    return lines


BEHAVIOR_LINES_SQL = """
SELECT DISTINCT concat_ws(',', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(item_id AS VARCHAR), ''),
       coalesce(CAST(category_id AS VARCHAR), ''), coalesce(behavior, ''), coalesce(CAST(epoch_s AS VARCHAR), ''))
       AS value, seq
FROM user_behavior
"""
