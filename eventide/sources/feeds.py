"""Loading the raw feeds as typed, de-duplicated event tables.

Every feed is read by its fixed schema (a file whose columns do not fit fails
the read), copies of one delivery are collapsed on ``seq``, and the epoch
column becomes an event-time ``ts`` timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.schemas import FEEDS


def feed_path(base: str, name: str) -> str:
    """Location of feed ``name`` under a folder holding one Parquet file per feed."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read feed ``name`` from ``base`` by its fixed schema; a file without one of its columns is an error.

    Spark fills a missing column with nulls, which would turn a wrong file into an empty result.
    """
    path = feed_path(base, name)
    missing = set(FEEDS[name].fieldNames()) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(sorted(missing))}")
    return spark.read.schema(FEEDS[name]).parquet(path)


def deliveries(df: DataFrame) -> DataFrame:
    """One row per delivery: rows that share a ``seq`` are copies of one record.

    Copies are identical, so ``distinct`` over the projected columns (which must
    include ``seq``) is one row per delivery. It runs as a hash aggregate on
    plain keys, collapsing copies map-side before the shuffle. Jobs call it
    after their filters and projections, so only the needed columns travel.
    """
    if "seq" not in df.columns:
        raise ValueError("deliveries() needs the seq column")
    return df.distinct()


def _seconds(col: str) -> Column:
    return F.timestamp_seconds(F.col(col))


def behavior_events(df: DataFrame) -> DataFrame:
    """user_id, item_id, category_id, behavior, ts, seq from the behaviour feed."""
    return df.select("user_id", "item_id", "category_id", "behavior",
                     _seconds("epoch_s").alias("ts"), "seq")


def app_market_events(df: DataFrame) -> DataFrame:
    """user_id, behavior, channel, ts (from epoch milliseconds), seq."""
    return df.select("user_id", "behavior", "channel",
                     F.timestamp_millis(F.col("epoch_ms")).alias("ts"), "seq")


def ad_click_events(df: DataFrame) -> DataFrame:
    """user_id, ad_id, province, city, ts, seq."""
    return df.select("user_id", "ad_id", "province", "city",
                     _seconds("epoch_s").alias("ts"), "seq")


def login_events(df: DataFrame) -> DataFrame:
    """user_id, ip, event_type, ts, seq."""
    return df.select("user_id", "ip", "event_type", _seconds("epoch_s").alias("ts"), "seq")


def order_events(df: DataFrame) -> DataFrame:
    """order_id, event_type, tx_id, ts, seq."""
    return df.select("order_id", "event_type", "tx_id", _seconds("epoch_s").alias("ts"), "seq")


def receipt_events(df: DataFrame) -> DataFrame:
    """tx_id, pay_channel, ts, seq."""
    return df.select("tx_id", "pay_channel", _seconds("epoch_s").alias("ts"), "seq")


_TYPED = {
    "user_behavior": behavior_events,
    "app_events": app_market_events,
    "ad_clicks": ad_click_events,
    "logins": login_events,
    "gateway_logins": login_events,
    "order_events": order_events,
    "receipts": receipt_events,
}


def load_events(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Typed events of feed ``name`` (not the raw web log), copies included.

    Jobs collapse copies with :func:`deliveries` once they have filtered and
    projected, so the collapse reads only what the job needs.
    """
    return _TYPED[name](read_feed(spark, base, name))


def read_feed_stream(spark: SparkSession, base: str, name: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed ``name`` as a stream of the Parquet files that land under its path.

    The schema is fixed, so the source never infers one; files are taken in
    the order they arrive, ``max_files_per_trigger`` at a time if given.
    The path is given as a glob (``{,}`` matches the empty suffix), because
    the file source takes a plain path only when it is a folder, while a glob
    may name one Parquet file or a folder of them.
    """
    reader = spark.readStream.schema(FEEDS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(feed_path(base, name) + "{,}")


def typed_events(name: str, df: DataFrame) -> DataFrame:
    """The typed event columns of feed ``name`` from its raw rows (batch or stream)."""
    return _TYPED[name](df)
