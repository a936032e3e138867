"""Order and payment jobs: timeouts of unpaid orders, one status per order,
an hourly order funnel, and reconciliation of payments with the payment
provider's receipts within -3 to +5 seconds.

Creates and payments are order events with type exactly ``create`` and
``pay``; receipts come from the provider's feed. Times are (ts, seq) ordered.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timecols import floor_to, from_micros, local_day, micros
from eventide.operators.joins import interval_join, unmatched
from eventide.operators.patterns import followed_by
from eventide.sources.feeds import deliveries, load_events
from eventide.sources.outputs import read_output, write_run
from eventide.sources.sinks import delivered, new_output

WITHIN = "15 minutes"
BEFORE, AFTER = "3 seconds", "5 seconds"
STATUSES = ("paid", "paid_late", "timeout", "pay_without_create")


def creates_of(orders: DataFrame) -> DataFrame:
    return deliveries(orders.where(F.col("event_type") == "create").select("order_id", "ts", "seq"))


def payments_of(orders: DataFrame) -> DataFrame:
    return deliveries(orders.where(F.col("event_type") == "pay")
                      .select("order_id", "tx_id", "ts", "seq"))


def order_timeouts_of(orders: DataFrame, within=WITHIN) -> DataFrame:
    """order_id, status, create_ts, pay_ts, deadline, create_seq: per create,
    the earliest payment at or after it, ``paid`` if less than ``within``
    later, else ``timeout``."""
    matched = followed_by(creates_of(orders), payments_of(orders), "order_id")
    within_us = micros(within)
    in_time = (F.col("next_ts").isNotNull()
               & (F.unix_micros("next_ts") - F.unix_micros("ts") < F.lit(within_us)))
    return matched.select(
        "order_id", F.when(in_time, F.lit("paid")).otherwise(F.lit("timeout")).alias("status"),
        F.col("ts").alias("create_ts"), F.when(in_time, F.col("next_ts")).alias("pay_ts"),
        from_micros(F.unix_micros("ts") + F.lit(within_us)).alias("deadline"),
        F.col("seq").alias("create_seq"))


def order_payment_status_of(orders: DataFrame, within=WITHIN) -> DataFrame:
    """order_id, status, create_ts, pay_ts, tx_id, deadline: one row per order
    from its earliest create and earliest payment (ties to the smaller seq)."""
    rows = deliveries(orders.where(F.col("event_type").isin("create", "pay"))
                      .select("order_id", "event_type", "tx_id", "ts", "seq"))
    return order_outcomes(first_create_and_payment(rows), within)


def first_create_and_payment(rows: DataFrame, *more: Column) -> DataFrame:
    """order_id, c (earliest create ts), p (earliest payment as ts, seq,
    tx_id) and the aggregates ``more`` per order, from rows of creates and payments."""
    is_create = F.col("event_type") == "create"
    return rows.groupBy("order_id").agg(
        F.min(F.when(is_create, F.col("ts"))).alias("c"),
        F.min(F.when(~is_create, F.struct("ts", "seq", "tx_id"))).alias("p"), *more)


def order_status(created: Column, paid: Column, within=WITHIN) -> Column:
    """One of :data:`STATUSES` from the times of an order's earliest create and payment."""
    return (F.when(created.isNull() | (paid.isNotNull() & (paid < created)), F.lit("pay_without_create"))
            .when(paid.isNull(), F.lit("timeout"))
            .when(paid < from_micros(F.unix_micros(created) + F.lit(micros(within))), F.lit("paid"))
            .otherwise(F.lit("paid_late")))


def order_outcomes(per_order: DataFrame, within=WITHIN) -> DataFrame:
    """order_id, status, create_ts, pay_ts, tx_id, deadline from c and p."""
    c, p = F.col("c"), F.col("p.ts")
    deadline = from_micros(F.unix_micros(c) + F.lit(micros(within)))
    return per_order.select("order_id", order_status(c, p, within).alias("status"), c.alias("create_ts"),
                            p.alias("pay_ts"), F.col("p.tx_id").alias("tx_id"),
                            deadline.alias("deadline"))


def order_funnel_hourly_of(orders: DataFrame, within=WITHIN) -> DataFrame:
    """window_start, created, paid, paid_late, timeout, early_pay per UTC hour
    of each order's earliest create."""
    status = order_payment_status_of(orders, within).where(F.col("create_ts").isNotNull())
    hour = from_micros(floor_to("create_ts", 3600)).alias("window_start")
    return status.groupBy(hour).agg(
        F.count(F.lit(1)).alias("created"),
        F.count_if(F.col("status") == "paid").alias("paid"),
        F.count_if(F.col("status") == "paid_late").alias("paid_late"),
        F.count_if(F.col("status") == "timeout").alias("timeout"),
        F.count_if(F.col("status") == "pay_without_create").alias("early_pay"))


PAIR_COLUMNS = ["order_id", "tx_id", "pay_ts", "pay_seq", "pay_channel", "receipt_ts", "receipt_seq"]


def receipts_of(receipts: DataFrame) -> DataFrame:
    return deliveries(receipts.select("tx_id", "pay_channel", "ts", "seq"))


def match_payments_of(orders: DataFrame, receipts: DataFrame, before=BEFORE,
                      after=AFTER) -> DataFrame:
    """Every payment-receipt pair with equal tx_id and receipt time in
    [pay - before, pay + after]."""
    pairs = interval_join(payments_of(orders), receipts_of(receipts), "tx_id",
                          -micros(before) / 1_000_000, micros(after) / 1_000_000)
    return pairs.select(F.col("l_order_id").alias("order_id"), F.col("l_tx_id").alias("tx_id"),
                        F.col("l_ts").alias("pay_ts"), F.col("l_seq").alias("pay_seq"),
                        F.col("r_pay_channel").alias("pay_channel"),
                        F.col("r_ts").alias("receipt_ts"), F.col("r_seq").alias("receipt_seq"))


def _as_pay_rows(payments: DataFrame, status: str) -> DataFrame:
    return payments.select("order_id", "tx_id", F.col("ts").alias("pay_ts"),
                           F.col("seq").alias("pay_seq"), F.lit(None).cast("string").alias("pay_channel"),
                           F.lit(None).cast("timestamp").alias("receipt_ts"),
                           F.lit(None).cast("long").alias("receipt_seq"), F.lit(status).alias("status"))


def _as_receipt_rows(receipts: DataFrame, status: str) -> DataFrame:
    return receipts.select(F.lit(None).cast("long").alias("order_id"), "tx_id",
                           F.lit(None).cast("timestamp").alias("pay_ts"),
                           F.lit(None).cast("long").alias("pay_seq"), "pay_channel",
                           F.col("ts").alias("receipt_ts"), F.col("seq").alias("receipt_seq"),
                           F.lit(status).alias("status"))


def unmatched_payments_of(orders, receipts, before=BEFORE, after=AFTER) -> DataFrame:
    pairs = match_payments_of(orders, receipts, before, after)
    pays = unmatched(payments_of(orders), pairs, "seq", "pay_seq")
    return pays.select("order_id", "tx_id", F.col("ts").alias("pay_ts"), F.col("seq").alias("pay_seq"))


def unmatched_receipts_of(orders, receipts, before=BEFORE, after=AFTER) -> DataFrame:
    pairs = match_payments_of(orders, receipts, before, after)
    recs = unmatched(receipts_of(receipts), pairs, "seq", "receipt_seq")
    return recs.select("tx_id", "pay_channel", F.col("ts").alias("receipt_ts"),
                       F.col("seq").alias("receipt_seq"))


def reconcile_payments_of(orders: DataFrame, receipts: DataFrame, before=BEFORE,
                          after=AFTER) -> DataFrame:
    """Pairs (``matched``), payments in no pair (``unmatched_payment``) and
    receipts in no pair (``unmatched_receipt``); no row is lost."""
    pays, recs = payments_of(orders), receipts_of(receipts)
    pairs = match_payments_of(orders, receipts, before, after)
    matched = pairs.select(*PAIR_COLUMNS, F.lit("matched").alias("status"))
    lonely_pays = _as_pay_rows(unmatched(pays, pairs, "seq", "pay_seq"), "unmatched_payment")
    lonely_recs = _as_receipt_rows(unmatched(recs, pairs, "seq", "receipt_seq"), "unmatched_receipt")
    return matched.unionByName(lonely_pays).unionByName(lonely_recs)


RECONCILED = ("order_id long, tx_id string, pay_us long, pay_seq long, pay_channel string, receipt_us long, "
              "receipt_seq long, status string")


def _pair_in_order(before_us: int, after_us: int):
    """Function over rows sorted by tx_id, time, side (payments first) and seq: each pairs with the row of the
    other side that has waited longest. Rows wait only as long as they can still pair."""
    waits = (after_us, before_us)
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
    names = [column.split()[0] for column in RECONCILED.split(", ")]

    def joined(payment, receipt):
        tx_id, pay_us, pay_seq, order_id, _ = payment or ((receipt[0],) + (None,) * 4)
        _, receipt_us, receipt_seq, _, channel = receipt or (None,) * 5
        status = "matched" if payment and receipt else "unmatched_payment" if payment else "unmatched_receipt"
        return order_id, tx_id, pay_us, pay_seq, channel, receipt_us, receipt_seq, status

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = (deque(), deque())

        def given_up(tx_id, us):
            """Waiting rows that no row of this transaction and time can pair with."""
            for side, rows in enumerate(waiting):
                while rows and (rows[0][0] != tx_id or rows[0][1] + waits[side] < us):
                    row = rows.popleft()
                    yield joined(row, None) if side == 0 else joined(None, row)

        def as_batch(out):
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * len(types), types)], names)

        for batch in batches:
            out = []
            for side, *row in zip(*(column.to_pylist() for column in batch.columns)):
                out += given_up(row[0], row[1])
                if waiting[1 - side]:
                    other = waiting[1 - side].popleft()
                    out.append(joined(row, other) if side == 0 else joined(other, row))
                else:
                    waiting[side].append(row)
            yield as_batch(out)
        yield as_batch(list(given_up(None, 0)))

    return pair


def reconcile_payments_one_to_one_of(orders: DataFrame, receipts: DataFrame, before=BEFORE,
                                     after=AFTER) -> DataFrame:
    """Reconciliation where each payment and receipt is used at most once.

    Per tx_id, rows are taken in time order (payments first on ties, then
    seq); each pairs with the earliest waiting row of the other side that is
    in range. It is a merge of the sorted rows of each partition.
    """
    def side(rows, number, order_id, channel):
        return rows.select(F.lit(number).alias("side"), "tx_id", F.unix_micros("ts").alias("us"), "seq",
                           order_id.cast("long").alias("order_id"), channel.cast("string").alias("pay_channel"))

    pays, recs = payments_of(orders), receipts_of(receipts)
    named = F.col("tx_id").isNotNull()
    rows = side(pays.where(named), 0, F.col("order_id"), F.lit(None)).unionByName(
        side(recs.where(named), 1, F.lit(None), F.col("pay_channel")))
    paired = rows.repartition("tx_id").sortWithinPartitions("tx_id", "us", "side", "seq").mapInArrow(
        _pair_in_order(micros(before), micros(after)), RECONCILED)
    # Rows without a transaction id pair with nothing.
    return (paired.select("order_id", "tx_id", from_micros(F.col("pay_us")).alias("pay_ts"), "pay_seq", "pay_channel",
                          from_micros(F.col("receipt_us")).alias("receipt_ts"), "receipt_seq", "status")
            .unionByName(_as_pay_rows(pays.where(~named), "unmatched_payment"))
            .unionByName(_as_receipt_rows(recs.where(~named), "unmatched_receipt")))


SETTLEMENT = "order_id long, status string, payments long, confirmed long"


def order_settlement_of(orders: DataFrame, receipts: DataFrame, within=WITHIN, before=BEFORE, after=AFTER) -> DataFrame:
    """order_id, status, payments and confirmed: each order's outcome, its payments, and how many a receipt confirms."""
    rows = deliveries(orders.where(F.col("event_type").isin("create", "pay"))
                      .select("order_id", "event_type", "tx_id", "ts", "seq"))
    matched = match_payments_of(orders, receipts, before, after).select(F.col("pay_seq").alias("seq")).distinct()
    marked = rows.join(matched.withColumn("matched", F.lit(True)), "seq", "left")
    per_order = first_create_and_payment(marked, F.count_if(F.col("event_type") == "pay").alias("payments"),
                                         F.count("matched").alias("confirmed"))
    return per_order.select("order_id", order_status(F.col("c"), F.col("p.ts"), within).alias("status"), "payments", "confirmed")


def payment_reconciliation_summary_of(orders: DataFrame, receipts: DataFrame, before=BEFORE,
                                      after=AFTER) -> DataFrame:
    """day, pay_channel, receipts, matched, unmatched per UTC day of receipt."""
    recs = receipts_of(receipts)
    pairs = match_payments_of(orders, receipts, before, after)
    used = pairs.select(F.col("receipt_seq").alias("_id")).distinct().withColumn("_m", F.lit(True))
    tagged = recs.join(used, recs["seq"] == used["_id"], "left")
    return tagged.groupBy(local_day("ts").alias("day"), "pay_channel").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count_if(F.coalesce(F.col("_m"), F.lit(False))).alias("matched"),
        F.count_if(F.col("_m").isNull()).alias("unmatched"))


def _orders(spark: SparkSession, base: str) -> DataFrame:
    return load_events(spark, base, "order_events")


def _receipts(spark: SparkSession, base: str) -> DataFrame:
    return load_events(spark, base, "receipts")


def order_timeouts(spark: SparkSession, base: str, output: str | None = None, **params) -> DataFrame:
    """Paid and timed-out orders, one output per status below ``output``."""
    return delivered(order_timeouts_of(_orders(spark, base), **params), output, "order-timeouts", by="status")


def order_payment_status(spark: SparkSession, base: str, output: str | None = None, **params) -> DataFrame:
    """One outcome per order, one output per status below ``output``."""
    return delivered(order_payment_status_of(_orders(spark, base), **params), output, "order-payment-status", by="status")


def order_funnel_hourly(spark: SparkSession, base: str) -> DataFrame:
    return order_funnel_hourly_of(_orders(spark, base))


def match_payments(spark: SparkSession, base: str, output: str | None = None, **params) -> DataFrame:
    """Payments with their receipts, written to the new table ``output``."""
    return delivered(match_payments_of(_orders(spark, base), _receipts(spark, base), **params), output, "match-payments")


def reconcile_payments(spark: SparkSession, base: str, output: str | None = None, **params) -> DataFrame:
    """Payments and receipts, matched and unmatched, one output per status below ``output``."""
    return delivered(reconcile_payments_of(_orders(spark, base), _receipts(spark, base), **params), output, "reconcile-payments", by="status")


def unmatched_payments(spark: SparkSession, base: str) -> DataFrame:
    return unmatched_payments_of(_orders(spark, base), _receipts(spark, base))


def unmatched_receipts(spark: SparkSession, base: str) -> DataFrame:
    return unmatched_receipts_of(_orders(spark, base), _receipts(spark, base))


def reconcile_payments_one_to_one(spark: SparkSession, base: str, output: str | None = None, **params) -> DataFrame:
    """The same with each payment and receipt used once, one output per status below ``output``."""
    return delivered(reconcile_payments_one_to_one_of(_orders(spark, base), _receipts(spark, base), **params), output, "reconcile-payments-one-to-one", by="status")


def order_settlement(spark: SparkSession, base: str, output: str | None = None, **params) -> DataFrame:
    """Every order with its outcome and confirmed payments.

    One pass writes three outputs to the folder ``output``, which become
    visible together: ``orders`` (all), ``unconfirmed`` (with a payment that no
    receipt confirms) and ``charged_twice`` (with several confirmed payments).
    :func:`settlement_output` reads them.
    """
    folder = new_output(spark, output, "order-settlement")
    rows = order_settlement_of(_orders(spark, base), _receipts(spark, base), **params)
    write_run(rows, folder, {"orders": F.lit(True), "unconfirmed": F.col("confirmed") < F.col("payments"),
                             "charged_twice": F.col("confirmed") > 1})
    return settlement_output(spark, folder, "orders")


def settlement_output(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_output(spark, folder, name, SETTLEMENT)


def payment_reconciliation_summary(spark: SparkSession, base: str) -> DataFrame:
    return payment_reconciliation_summary_of(_orders(spark, base), _receipts(spark, base))


# DuckDB statements of the same results, used to test the jobs ------------------

_PAY_REC = """
WITH p AS (SELECT DISTINCT order_id, tx_id, epoch_s, seq FROM order_events WHERE event_type = 'pay'),
r AS (SELECT DISTINCT tx_id, pay_channel, epoch_s, seq FROM receipts),
m AS (SELECT p.order_id, p.tx_id, p.epoch_s AS pe, p.seq AS pay_seq, r.pay_channel, r.epoch_s AS re,
             r.seq AS receipt_seq
      FROM p JOIN r ON p.tx_id = r.tx_id AND r.epoch_s BETWEEN p.epoch_s - 3 AND p.epoch_s + 5)
"""

PAYMENT_RECEIPT_PAIRS_SQL = _PAY_REC + """
SELECT order_id, tx_id, make_timestamp(pe * 1000000) AS pay_ts, pay_seq, pay_channel,
       make_timestamp(re * 1000000) AS receipt_ts, receipt_seq FROM m
"""

RECONCILED_PAYMENTS_SQL = _PAY_REC + """
SELECT order_id, tx_id, make_timestamp(pe * 1000000), pay_seq, pay_channel, make_timestamp(re * 1000000),
       receipt_seq, 'matched' FROM m
UNION ALL
SELECT order_id, tx_id, make_timestamp(epoch_s * 1000000), seq, NULL, NULL, NULL, 'unmatched_payment'
FROM p WHERE seq NOT IN (SELECT pay_seq FROM m)
UNION ALL
SELECT NULL, tx_id, NULL, NULL, pay_channel, make_timestamp(epoch_s * 1000000), seq, 'unmatched_receipt'
FROM r WHERE seq NOT IN (SELECT receipt_seq FROM m)
"""

PAYMENTS_WITHOUT_RECEIPT_SQL = _PAY_REC + """
SELECT order_id, tx_id, make_timestamp(epoch_s * 1000000) AS pay_ts, seq AS pay_seq
FROM p WHERE seq NOT IN (SELECT pay_seq FROM m)
"""

RECEIPTS_WITHOUT_PAYMENT_SQL = _PAY_REC + """
SELECT tx_id, pay_channel, make_timestamp(epoch_s * 1000000) AS receipt_ts, seq AS receipt_seq
FROM r WHERE seq NOT IN (SELECT receipt_seq FROM m)
"""

RECEIPTS_MATCHED_PER_DAY_SQL = _PAY_REC + """
SELECT CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day, pay_channel, count(*) AS receipts,
       count(*) FILTER (WHERE seq IN (SELECT receipt_seq FROM m)) AS matched,
       count(*) FILTER (WHERE seq NOT IN (SELECT receipt_seq FROM m)) AS unmatched
FROM r GROUP BY ALL
"""

_STATUS = """
WITH e AS (SELECT DISTINCT order_id, event_type, tx_id, epoch_s, seq FROM order_events
           WHERE event_type IN ('create', 'pay')),
o AS (SELECT order_id, min(epoch_s) FILTER (WHERE event_type = 'create') AS c,
             arg_min(epoch_s, (epoch_s, seq)) FILTER (WHERE event_type = 'pay') AS p,
             arg_min(tx_id, (epoch_s, seq)) FILTER (WHERE event_type = 'pay') AS tx
      FROM e GROUP BY order_id),
s AS (SELECT *, CASE WHEN c IS NULL OR p < c THEN 'pay_without_create' WHEN p IS NULL THEN 'timeout'
                     WHEN p < c + 900 THEN 'paid' ELSE 'paid_late' END AS status FROM o)
"""

ORDER_STATUS_SQL = _STATUS + """
SELECT order_id, status, make_timestamp(c * 1000000) AS create_ts, make_timestamp(p * 1000000) AS pay_ts,
       tx AS tx_id, make_timestamp((c + 900) * 1000000) AS deadline FROM s
"""

ORDER_SETTLEMENT_SQL = _STATUS.replace("WITH e AS", _PAY_REC.strip() + ", e AS") + """
SELECT order_id, status, count(p.seq) AS payments, count(p.seq) FILTER (p.seq IN (SELECT pay_seq FROM m)) AS confirmed
FROM s LEFT JOIN (SELECT order_id, seq FROM p) AS p USING (order_id) GROUP BY ALL
"""

ORDER_FUNNEL_PER_HOUR_SQL = _STATUS + """
SELECT make_timestamp((c - c % 3600) * 1000000) AS window_start, count(*) AS created,
       count(*) FILTER (WHERE status = 'paid') AS paid, count(*) FILTER (WHERE status = 'paid_late') AS paid_late,
       count(*) FILTER (WHERE status = 'timeout') AS timeout,
       count(*) FILTER (WHERE status = 'pay_without_create') AS early_pay
FROM s WHERE c IS NOT NULL GROUP BY ALL
"""

ORDER_TIMEOUTS_SQL = """
WITH c AS (SELECT DISTINCT order_id, epoch_s, seq FROM order_events WHERE event_type = 'create'),
p AS (SELECT DISTINCT order_id, epoch_s, seq FROM order_events WHERE event_type = 'pay'),
m AS (SELECT c.order_id, c.epoch_s AS ce, c.seq AS cs,
             (SELECT min((p.epoch_s, p.seq)) FROM p WHERE p.order_id = c.order_id AND p.epoch_s >= c.epoch_s) AS nx
      FROM c)
SELECT order_id, CASE WHEN nx IS NOT NULL AND nx[1] - ce < 900 THEN 'paid' ELSE 'timeout' END AS status,
       make_timestamp(ce * 1000000) AS create_ts,
       CASE WHEN nx IS NOT NULL AND nx[1] - ce < 900 THEN make_timestamp(nx[1] * 1000000) END AS pay_ts,
       make_timestamp((ce + 900) * 1000000) AS deadline, cs AS create_seq FROM m
"""


def order_pay_delay_hourly_of(orders: DataFrame) -> DataFrame:
    """window_start, paid, p50_s, p90_s and p99_s: delays from an order's creation to its payment, per hour of creation.

    Each percentile is a delay that occurs, the smallest that this share of orders does not exceed.
    """
    rows = deliveries(orders.where(F.col("event_type").isin("create", "pay")).select("order_id", "event_type", "ts", "seq"))
    seconds = F.unix_seconds("ts")
    firsts = rows.groupBy("order_id").agg(F.min(F.when(F.col("event_type") == "create", seconds)).alias("c"),
                                          F.min(F.when(F.col("event_type") == "pay", seconds)).alias("p"))
    delays = firsts.where("p >= c").select(
        F.timestamp_seconds(F.col("c") - F.pmod("c", F.lit(3600))).alias("window_start"), (F.col("p") - F.col("c")).alias("delay"))
    share = "CAST(percentile_disc({}) WITHIN GROUP (ORDER BY delay) AS BIGINT)"
    return delays.groupBy("window_start").agg(
        F.count("*").alias("paid"),
        *(F.expr(share.format(p)).alias(name) for p, name in ((0.5, "p50_s"), (0.9, "p90_s"), (0.99, "p99_s"))))


def order_pay_delay_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How long customers take to pay, per hour of order creation."""
    return order_pay_delay_hourly_of(load_events(spark, sf_dir, "order_events"))


PAY_DELAY_PER_HOUR_SQL = """
WITH e AS (SELECT DISTINCT order_id, event_type, epoch_s, seq FROM order_events),
o AS (SELECT order_id, min(epoch_s) FILTER (event_type = 'create') AS c, min(epoch_s) FILTER (event_type = 'pay') AS p
  FROM e GROUP BY order_id)
SELECT make_timestamp((c - c % 3600) * 1000000) AS window_start, count(*) AS paid, quantile_disc(p - c, 0.5) AS p50_s,
  quantile_disc(p - c, 0.9) AS p90_s, quantile_disc(p - c, 0.99) AS p99_s
FROM o WHERE p >= c GROUP BY ALL
"""
