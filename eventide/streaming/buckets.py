"""Keyed jobs on Spark's state store.

Keys are dealt into buckets, and all that a bucket remembers is one small
table. It is read and written once per micro-batch, and worked on as a whole,
which costs far less than a call per key. A timer wakes the bucket when event
time makes some of its rows obsolete, so the state holds open days and orders
only. Checkpoints, restarts and lost executors are Spark's business.

A row that lies more than the watermark's delay behind the newest one is
dropped by Spark, so choose the delay above the feed's worst lateness.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

DAY_US = 86_400_000_000
BUCKETS = 512
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"


class BucketTable(StatefulProcessor):
    """One table per bucket. Subclasses say what new rows do to it and what becomes of it as time goes on.

    Rows have ``us``, their event time in microseconds.
    """

    remembered: pa.Schema
    output: str

    def take(self, table: pd.DataFrame, rows: pd.DataFrame) -> tuple[pd.DataFrame | None, pd.DataFrame]:
        """What the new rows give at once, and the table with them."""
        raise NotImplementedError

    def end_of(self, table: pd.DataFrame) -> pd.Series:
        """Event time from which on each row of the table is obsolete."""
        raise NotImplementedError

    def release(self, ended: pd.DataFrame) -> pd.DataFrame | None:
        """What obsolete rows give when they leave."""
        return None

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("bucket", "rows binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        found, table = self.take(self.unpack(self.state.get()), pd.concat(list(rows), ignore_index=True))
        if found is not None:
            yield found
        yield from self.keep(table, timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self.keep(self.unpack(self.state.get()), timerValues)

    def keep(self, table: pd.DataFrame, timers) -> Iterator[pd.DataFrame]:
        """Store what is not obsolete, and wake up when the next row is."""
        end = self.end_of(table)
        over = end <= timers.getCurrentWatermarkInMs() * 1000
        if over.any() and (released := self.release(table[over])) is not None:
            yield released
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if over.all():
            self.state.clear()
            return
        self.state.update((self.pack(table[~over]),))
        self.handle.registerTimer(int(-(-end[~over].min() // 1000)))

    def pack(self, table: pd.DataFrame) -> bytes:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, self.remembered) as writer:
            writer.write_table(pa.Table.from_pandas(table, self.remembered, preserve_index=False))
        return sink.getvalue().to_pybytes()

    def unpack(self, state: tuple | None) -> pd.DataFrame:
        if state is None:
            return self.remembered.empty_table().to_pandas()
        return pa.ipc.open_stream(state[0]).read_all().to_pandas()


class DailyCounts(BucketTable):
    """Passes the first ``most`` rows per user, ad and day in order of arrival; the next one gives a warning."""

    remembered = pa.schema([("user_id", pa.int64()), ("ad_id", pa.int64()), ("day", pa.int64()), ("n", pa.int64())])
    output = "user_id long, ad_id long, province string, city string, us long, seq long, day long, output string"

    def __init__(self, most: int, offset_us: int):
        self.most, self.offset_us = most, offset_us

    def take(self, table, rows):
        group = ["user_id", "ad_id", "day"]
        rows = rows.assign(day=(rows["us"] + self.offset_us) // DAY_US).sort_values("seq")
        n = rows.groupby(group).cumcount() + 1 + rows[group].merge(table, "left", group)["n"].fillna(0).astype("int64").to_numpy()
        rows["output"] = n.map(lambda n: "passed" if n <= self.most else "warnings" if n == self.most + 1 else None)
        counts = pd.concat([table, rows[group].assign(n=1)]).groupby(group, as_index=False)["n"].sum()
        columns = [column.split()[0] for column in self.output.split(", ")]
        return rows.loc[rows["output"].notna(), columns], counts

    def end_of(self, table):
        return (table["day"] + 1) * DAY_US - self.offset_us


class OpenOrders(BucketTable):
    """Keeps each order's earliest create and payment, and gives both in a row once ``wait_us`` have passed since the first."""

    remembered = pa.schema([("order_id", pa.int64()), ("paid", pa.bool_()), ("us", pa.int64()), ("seq", pa.int64()), ("tx_id", pa.string())])
    output = "order_id long, create_us long, pay_us long, pay_seq long, tx_id string"

    def __init__(self, wait_us: int):
        self.wait_us = wait_us

    def take(self, table, rows):
        both = pd.concat([table, rows[self.remembered.names]]).sort_values(["us", "seq"])
        return None, both.drop_duplicates(["order_id", "paid"])

    def end_of(self, table):
        return table.groupby("order_id")["us"].transform("min") + self.wait_us

    def release(self, ended):
        # Nullable integers, as either side may be missing.
        ended = ended.astype({"us": "Int64", "seq": "Int64"}).set_index("order_id")
        creates = ended.loc[~ended["paid"], ["us"]].rename(columns={"us": "create_us"})
        pays = ended.loc[ended["paid"], ["us", "seq", "tx_id"]].rename(columns={"us": "pay_us", "seq": "pay_seq"})
        return creates.join(pays, how="outer").reset_index()


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Streams started inside keep their state in RocksDB, which timers need."""
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before)


def run_by_bucket(rows: DataFrame, keys: list[str], job: BucketTable, folder: str, shape: Callable[[DataFrame], DataFrame],
                  outputs: str, delay: str, buckets: int = BUCKETS, **trigger) -> None:
    """Run ``job`` on a stream of rows with ts and seq, and add what ``shape`` makes of its results to ``<folder>/rows``.

    The column ``outputs`` tells which of several outputs a result belongs to;
    each has its own subfolder. Copies of a delivery count once. Run again with
    the same folder, the job goes on where it stopped. By default it ends with
    the data there is now; ``trigger`` may say otherwise.
    """
    once = rows.withWatermark("ts", delay).dropDuplicatesWithinWatermark(["seq"])
    dealt = once.withColumns({"us": F.unix_micros("ts"), "bucket": F.pmod(F.xxhash64(*keys), F.lit(buckets))})
    found = shape(dealt.groupBy("bucket").transformWithStateInPandas(job, job.output, "Append", "EventTime"))
    with rocksdb_state(rows.sparkSession):
        query = (found.writeStream.partitionBy(outputs).format("parquet").option("path", f"{folder}/rows")
                 .option("checkpointLocation", f"{folder}/checkpoint").trigger(**trigger or {"availableNow": True}).start())
    query.awaitTermination()


def remembered_rows(spark: SparkSession, folder: str, job: BucketTable) -> DataFrame:
    """What the stopped run in ``folder`` still remembers, as if released now."""
    state = spark.read.format("statestore").option("stateVarName", "bucket").load(f"{folder}/checkpoint")

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in batch["rows"]:
                yield job.release(job.unpack((rows,)))

    return state.select("value.rows").mapInPandas(unpack, job.output)
