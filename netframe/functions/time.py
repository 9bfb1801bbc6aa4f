"""Time arithmetic on wall-clock (``timestamp_ntz``) columns.

Spark evaluates casts to ``timestamp`` and ``date_trunc`` in the session time
zone; these helpers avoid both, so results do not depend on the session
zone (or its daylight-saving shifts).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value: str | dt.datetime | dt.date) -> Column:
    """A wall-clock timestamp literal."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat() + " 00:00:00"
    return F.lit(value).cast("timestamp_ntz")


def wall_micros(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock time."""
    return F.timestamp_diff("MICROSECOND", ntz(EPOCH), _col(c).cast("timestamp_ntz"))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds with microsecond fraction."""
    return (wall_micros(end) - wall_micros(start)) / 1e6


def truncate(unit: str, c: str | Column) -> Column:
    """Start of the ``unit`` (year, quarter, month, week, day, hour, minute) as wall-clock time."""
    t = _col(c).cast("timestamp_ntz")
    unit = unit.lower()
    if unit in ("year", "quarter", "month", "week"):
        return F.trunc(t, unit).cast("timestamp_ntz")
    if unit == "day":
        return F.to_date(t).cast("timestamp_ntz")
    if unit == "hour":
        return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
    if unit == "minute":
        return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t),
                                    F.lit(0))
    raise ValueError(f"unsupported unit {unit!r}")


def literal_like(value, data_type) -> Column:
    """A literal of ``value`` cast to ``data_type`` (wall-clock times stay wall-clock)."""
    if isinstance(value, (dt.datetime, dt.date)) and not isinstance(value, str):
        base = ntz(value) if isinstance(value, dt.datetime) else F.lit(value.isoformat())
        return base.cast(data_type)
    return F.lit(value).cast(data_type)


def utc_wall_clock(instant: Column) -> Column:
    """The UTC wall-clock time (``timestamp_ntz``) of an instant (``timestamp``)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), ntz(EPOCH))
