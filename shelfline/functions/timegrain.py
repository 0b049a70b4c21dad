"""Time buckets for the event rollups.

Message times are UTC wall-clock timestamps without zone (TIMESTAMP_NTZ).
Epoch milliseconds are computed from the calendar date and clock fields, and
bucket starts by integer arithmetic on them (second to day) or by calendar
dates (month and year), so no step passes through the session time zone.
Labels are epoch milliseconds as decimal text.

The stored rollup table labels a month by 00:00 of the day before the month's
first day and a year by 00:00 of 31 December of the year before; that is the
``"stored"`` label style and the default. ``"calendar"`` labels every bucket
by its own start.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

GRAINS = ("second", "minute", "hour", "day", "month", "year")

_FIXED_MS = {"second": 1_000, "minute": 60_000, "hour": 3_600_000, "day": 86_400_000}
DAY_MS = 86_400_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch_date() -> Column:
    return F.lit("1970-01-01").cast(T.DateType())


def as_wallclock(ts) -> Column:
    """A timestamp column as a wall-clock timestamp without zone (no-op for TIMESTAMP_NTZ)."""
    return _col(ts).cast(T.TimestampNTZType())


def epoch_millis(ts) -> Column:
    """Milliseconds since 1970-01-01 00:00 of a UTC wall-clock timestamp."""
    wall = as_wallclock(ts)
    days = F.datediff(F.to_date(wall), _epoch_date()).cast("long")
    seconds = F.date_part(F.lit("SECOND"), wall)  # seconds with the sub-second fraction
    return (
        days * F.lit(DAY_MS)
        + F.hour(wall).cast("long") * F.lit(3_600_000)
        + F.minute(wall).cast("long") * F.lit(60_000)
        + F.floor(seconds * F.lit(1000)).cast("long")
    )


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 of a UTC wall-clock timestamp."""
    wall = as_wallclock(ts)
    days = F.datediff(F.to_date(wall), _epoch_date()).cast("long")
    seconds = F.date_part(F.lit("SECOND"), wall)
    return (
        days * F.lit(DAY_MS * 1000)
        + F.hour(wall).cast("long") * F.lit(3_600_000_000)
        + F.minute(wall).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )


def utc_instant(ts) -> Column:
    """A UTC wall-clock timestamp as the instant (TIMESTAMP) it names, in any session zone.

    Event-time watermarks need this type.
    """
    return F.timestamp_micros(epoch_micros(ts))


def _floor_to(ms: Column, size: int) -> Column:
    return ms - F.pmod(ms, F.lit(size).cast("long"))


def bucket_start_from_millis(ms, grain: str, label_style: str = "stored") -> Column:
    """Epoch milliseconds of the label of the bucket holding epoch time ``ms``."""
    ms = _col(ms).cast("long")
    if grain in _FIXED_MS:
        return _floor_to(ms, _FIXED_MS[grain])
    date = F.date_add(_epoch_date(), (_floor_to(ms, DAY_MS) / F.lit(DAY_MS)).cast("int"))
    if grain == "month":
        first = F.make_date(F.year(date), F.month(date), F.lit(1))
    elif grain == "year":
        first = F.make_date(F.year(date), F.lit(1), F.lit(1))
    else:
        raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")
    if label_style == "stored":
        first = F.date_sub(first, 1)
    elif label_style != "calendar":
        raise ValueError(f"unknown label style {label_style!r}")
    return F.datediff(first, _epoch_date()).cast("long") * F.lit(DAY_MS)


def bucket_start_millis(ts, grain: str, label_style: str = "stored") -> Column:
    """Epoch milliseconds of the label of ``ts``'s bucket at ``grain``."""
    return bucket_start_from_millis(epoch_millis(ts), grain, label_style)


def bucket_label(ts, grain: str, label_style: str = "stored") -> Column:
    """Bucket label of ``ts`` at ``grain`` as decimal text."""
    return bucket_start_millis(ts, grain, label_style).cast("string")


def label_from_millis(ms, grain: str, label_style: str = "stored") -> Column:
    """Bucket label of epoch time ``ms`` at ``grain`` as decimal text."""
    return bucket_start_from_millis(ms, grain, label_style).cast("string")


_DAY_US = 86_400_000_000


def utc_wallclock(instant) -> Column:
    """An instant (TIMESTAMP) as its UTC wall-clock time (TIMESTAMP_NTZ), exactly, in any session zone."""
    us = F.unix_micros(_col(instant))
    rem = F.pmod(us, F.lit(_DAY_US))
    date = F.date_add(_epoch_date(), ((us - rem) / F.lit(_DAY_US)).cast("int"))
    hour = F.floor(rem / F.lit(3_600_000_000)).cast("int")
    minute = F.floor(F.pmod(rem, F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int")
    second = F.pmod(rem, F.lit(60_000_000)).cast("decimal(16,0)") / F.lit(1_000_000).cast("decimal(16,0)")
    return F.make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date), hour, minute,
                                second.cast("decimal(16,6)"))
