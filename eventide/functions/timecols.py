"""Time arithmetic on event-time columns, independent of the session zone."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {
    "us": 1, "microsecond": 1, "ms": 1_000, "millisecond": 1_000,
    "s": 1_000_000, "sec": 1_000_000, "second": 1_000_000,
    "m": 60_000_000, "min": 60_000_000, "minute": 60_000_000,
    "h": 3_600_000_000, "hour": 3_600_000_000,
    "d": 86_400_000_000, "day": 86_400_000_000,
}


def micros(duration) -> int:
    """A duration as whole microseconds.

    Accepts seconds as a number, a :class:`datetime.timedelta`, or text such as
    ``"5 minutes"``, ``"1h"`` or ``"900 s"``.
    """
    if isinstance(duration, _dt.timedelta):
        return int(round(duration.total_seconds() * 1_000_000))
    if isinstance(duration, (int, float)):
        return int(round(duration * 1_000_000))
    match = re.fullmatch(r"\s*(-?\d+(?:\.\d+)?)\s*([a-zA-Z]+)\s*", str(duration))
    if not match:
        raise ValueError(f"not a duration: {duration!r}")
    unit = match.group(2).lower()
    if unit not in _UNITS and unit.endswith("s"):
        unit = unit[:-1]
    if unit not in _UNITS:
        raise ValueError(f"unknown time unit in {duration!r}")
    return int(round(float(match.group(1)) * _UNITS[unit]))


def ts_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def from_micros(us: Column) -> Column:
    """Timestamp from microseconds since the epoch."""
    return F.timestamp_micros(us)


def floor_to(ts: Column | str, step) -> Column:
    """Epoch microseconds of ``ts`` rounded down to a multiple of ``step``."""
    us = ts_micros(ts)
    return us - F.pmod(us, F.lit(micros(step)))


def tz_offset_seconds(tz: str) -> int:
    """Seconds east of UTC for a fixed offset such as ``+08:00`` or ``UTC``."""
    if tz.upper() in ("UTC", "Z", "GMT"):
        return 0
    match = re.fullmatch(r"(?:UTC|GMT)?([+-])(\d{1,2})(?::?(\d{2}))?", tz.strip())
    if not match:
        raise ValueError(f"only fixed offsets are supported, got {tz!r}")
    sign = 1 if match.group(1) == "+" else -1
    return sign * (int(match.group(2)) * 3600 + int(match.group(3) or 0) * 60)


def local_day(ts: Column | str, tz: str = "UTC") -> Column:
    """Calendar date of ``ts`` at the fixed offset ``tz``, as a DATE."""
    shifted = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts) + F.lit(tz_offset_seconds(tz))
    return F.date_from_unix_date(F.floor(shifted / F.lit(86400)).cast("int"))


def tumbling_start(ts: Column | str, size) -> Column:
    """Start timestamp of the epoch-aligned tumbling window holding ``ts``."""
    return from_micros(floor_to(ts, size))


def tumbling_end(ts: Column | str, size) -> Column:
    """End timestamp of the epoch-aligned tumbling window holding ``ts``."""
    return from_micros(floor_to(ts, size) + F.lit(micros(size)))
