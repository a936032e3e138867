"""Parsing the web-server log by field position.

A line's fields are separated by single spaces: 0 client ip, 1 user (``-``
when unknown), 2 unused, 3 time as ``dd/MM/yyyy:HH:mm:ss`` in UTC, 4 zone text
(unused), 5 HTTP method, 6 URL. A line is valid if it has at least seven
fields and field 3 is a real time; text is kept byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.sources.feeds import deliveries

TIME_PATTERN = "dd/MM/yyyy:HH:mm:ss"
MIN_FIELDS = 7


def _fields(line: str = "line") -> Column:
    return F.split(F.col(line), " ", -1)


def _time(fields: Column) -> Column:
    # The offset is appended so the text is read as UTC whatever the session zone.
    return F.try_to_timestamp(F.concat(F.get(fields, 3), F.lit("+0000")),
                              F.lit(TIME_PATTERN + "Z"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Adds parsed fields and ``reason`` (null for a valid line, else
    ``fields`` or ``time``) to one row per delivered line. Bad lines have no
    ``ts``, so they never count as the newest time seen."""
    f = _fields()
    ts = _time(f)
    reason = (F.when(F.size(f) < MIN_FIELDS, F.lit("fields"))
              .when(ts.isNull(), F.lit("time")))
    return lines.select(
        F.get(f, 0).alias("ip"), F.get(f, 1).alias("user_id"), F.when(reason.isNull(), ts).alias("ts"),
        F.get(f, 5).alias("method"), F.get(f, 6).alias("url"), "seq", "line",
        reason.alias("reason"))


REQUEST_COLUMNS = ["ip", "user_id", "ts", "method", "url", "seq"]


def parse_access_lines(lines: DataFrame, rejects: bool = False):
    """Typed request rows of the log, copies collapsed on ``seq``.

    With ``rejects=False`` a bad line fails the job when rows are computed;
    with ``rejects=True`` returns ``(rows, rejected)`` where ``rejected`` holds
    seq, line and reason of every bad line.
    """
    parsed = classify_lines(deliveries(lines.select("line", "seq")))
    if not rejects:
        checked = parsed.withColumn(
            "ts", F.when(F.col("reason").isNull(), F.col("ts")).otherwise(
                F.raise_error(F.concat(F.lit("bad access log line at seq "),
                                       F.col("seq").cast("string"), F.lit(": "),
                                       F.col("reason"))).cast("timestamp")))
        return checked.select(*REQUEST_COLUMNS)
    good = parsed.where(F.col("reason").isNull()).select(*REQUEST_COLUMNS)
    bad = parsed.where(F.col("reason").isNotNull()).select("seq", "line", "reason")
    return good, bad


def valid_requests(lines: DataFrame) -> DataFrame:
    """Valid lines only (bad lines set aside), as request rows."""
    good, _ = parse_access_lines(lines, rejects=True)
    return good
