"""Headerless comma-separated event logs: rendering rows as lines and parsing
lines back into typed rows by a fixed schema.

A line has exactly one field per schema column, no quoting, and an empty
field for a null. Numeric fields must be whole decimal numbers within the
range of their type. Bad lines fail the job, or are set aside with their seq
and a reason when rejects are requested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.feeds import deliveries
from eventide.sources.outputs import read_output, write_run

# Field layouts of the five CSV event logs, in line order; "epoch_s" becomes ts.
LAYOUTS = {
    "behavior": [("user_id", "bigint"), ("item_id", "bigint"), ("category_id", "int"),
                 ("behavior", "string"), ("epoch_s", "bigint")],
    "ad_click": [("user_id", "bigint"), ("ad_id", "bigint"), ("province", "string"),
                 ("city", "string"), ("epoch_s", "bigint")],
    "login": [("user_id", "bigint"), ("ip", "string"), ("event_type", "string"),
              ("epoch_s", "bigint")],
    "order": [("order_id", "bigint"), ("event_type", "string"), ("tx_id", "string"),
              ("epoch_s", "bigint")],
    "receipt": [("tx_id", "string"), ("pay_channel", "string"), ("epoch_s", "bigint")],
}

_WHOLE_NUMBER = r"\A-?[0-9]+\z"
# Timestamps count microseconds in 64 bits.
_MAX_EPOCH_S = (2**63 - 1) // 1_000_000


def to_csv_lines(df: DataFrame, columns, value: str = "value") -> DataFrame:
    """``value`` (the line) and ``seq``, one per delivered row: fields in
    ``columns`` order, numbers in decimal, nulls as empty fields."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    rows = deliveries(df.select(*columns, "seq"))
    return rows.select(F.concat_ws(",", *fields).alias(value), "seq")


def _epoch(text: Column) -> Column:
    """Epoch seconds, or null beyond what a timestamp can hold."""
    value = text.try_cast("bigint")
    return F.when(value.between(-_MAX_EPOCH_S, _MAX_EPOCH_S), value)


def _check(fields: Column, layout) -> Column:
    """Null for a good line, else the reason: ``fields`` or ``number``."""
    numbers_ok = F.lit(True)
    for i, (name, kind) in enumerate(layout):
        if kind != "string":
            text = F.get(fields, i)
            value = _epoch(text) if name == "epoch_s" else text.try_cast(kind)
            numbers_ok = numbers_ok & text.rlike(_WHOLE_NUMBER) & value.isNotNull()
    return (F.when(F.size(fields) != len(layout), F.lit("fields"))
            .when(~F.coalesce(numbers_ok, F.lit(False)), F.lit("number")))


def layout_of(layout) -> list[tuple[str, str]]:
    return LAYOUTS[layout] if isinstance(layout, str) else list(layout)


def typed_columns(layout) -> list[str]:
    """SQL definitions of the columns that :func:`parse_fields` adds for `layout`."""
    return ["ts timestamp" if name == "epoch_s" else f"{name} {kind}" for name, kind in layout_of(layout)]


def parse_fields(records: DataFrame, layout) -> DataFrame:
    """``records`` with the typed fields of their ``value`` and ``reason``, which is null for a good one."""
    layout = layout_of(layout)
    fields = F.split(F.col("value"), ",", -1)
    typed = []
    for i, (name, kind) in enumerate(layout):
        text = F.get(fields, i)
        if kind == "string":
            typed.append(F.nullif(text, F.lit("")).alias(name))
        elif name == "epoch_s":
            typed.append(F.timestamp_seconds(_epoch(text)).alias("ts"))
        else:
            typed.append(text.try_cast(kind).alias(name))
    return records.select("*", *typed, _check(fields, layout).alias("reason"))


def fail_on_bad(parsed: DataFrame, keys) -> DataFrame:
    """``parsed``, which fails the job at the first bad record and names it by ``keys``."""
    name = F.concat_ws(" ", *(F.concat(F.lit(f"{k} "), F.col(k).cast("string")) for k in keys))
    stop = F.raise_error(F.concat(F.lit("bad line at "), name, F.lit(": "), F.col("reason"))).cast("string")
    return parsed.withColumn("reason", F.when(F.col("reason").isNotNull(), stop))


def store_parsed(records: DataFrame, keys, folder: str, layout, rejects: bool = False, progress=None) -> None:
    """Parse the ``value`` of ``records`` and add them, with their ``keys``, to the table in ``folder``.

    A bad record fails the job unless ``rejects`` is set; then it goes to the
    quarantine table beside the rows. Both are written in one pass; for
    ``progress`` see :func:`~eventide.sources.outputs.write_run`.
    """
    parsed = parse_fields(records, layout)
    if not rejects:
        parsed = fail_on_bad(parsed, keys)
    bad = F.col("reason").isNotNull()
    write_run(parsed.withColumn("value", F.when(bad, F.col("value"))), folder, {"rows": ~bad, "rejects": bad}, progress)


def stored_rows(spark: SparkSession, folder: str, layout, keys: str = "seq long") -> DataFrame:
    """The typed rows in ``folder``, with their ``keys`` (SQL definitions) first."""
    return read_output(spark, folder, "rows", ", ".join([keys, *typed_columns(layout)]))


def stored_rejects(spark: SparkSession, folder: str, keys: str = "seq long") -> DataFrame:
    """``keys``, value and reason of the records set aside in ``folder``."""
    return read_output(spark, folder, "rejects", f"{keys}, value string, reason string")


def parse_csv_lines(lines: DataFrame, layout, rejects: bool = False, value: str = "value"):
    """Typed rows of ``lines`` (``value`` text and ``seq``) by ``layout``.

    ``layout`` is a key of :data:`LAYOUTS` or a list of (name, SQL type).
    Output columns follow the layout with ``epoch_s`` replaced by ``ts``, plus
    ``seq``. With ``rejects=True`` returns ``(rows, rejected)``.
    """
    parsed = parse_fields(deliveries(lines.select(F.col(value).alias("value"), "seq")), layout)
    out_cols = [c.split()[0] for c in typed_columns(layout)] + ["seq"]
    if not rejects:
        return fail_on_bad(parsed, ["seq"]).where(F.col("reason").isNull()).select(*out_cols)
    good = parsed.where(F.col("reason").isNull()).select(*out_cols)
    bad = parsed.where(F.col("reason").isNotNull()).select("seq", F.col("value").alias("line"), "reason")
    return good, bad
