"""Column expressions for TIMESTAMP_NTZ values in UTC.

Several built-in functions, including `date_trunc` and `timestampdiff`, convert through the session time
zone and shift timestamps that fall in its DST gaps. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

TimestampLike = datetime | str


def as_datetime(value: TimestampLike) -> datetime:
    """Convert a datetime or ISO 8601 string to a naive UTC datetime."""
    parsed = datetime.fromisoformat(value) if isinstance(value, str) else value
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def timestamp_ntz_lit(value: TimestampLike) -> Column:
    """Create a TIMESTAMP_NTZ literal."""
    return F.lit(as_datetime(value).isoformat()).cast("timestamp_ntz")


def interval_lit(duration: timedelta) -> Column:
    """Create an interval literal."""
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def epoch_micros(ts: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return micros_between(timestamp_ntz_lit("1970-01-01"), ts)


def to_timestamp_ltz(ts: Column) -> Column:
    """Convert to a TIMESTAMP at the same instant. Watermarks accept only this type."""
    return F.timestamp_micros(epoch_micros(ts))


def floor_to_minutes(ts: Column, minutes: int) -> Column:
    """Round `ts` down to a multiple of `minutes`, which must divide an hour evenly."""
    minute = F.minute(ts)
    since_midnight = F.make_dt_interval(F.lit(0), F.hour(ts), minute - minute % minutes)
    return ts.cast("date").cast("timestamp_ntz") + since_midnight
