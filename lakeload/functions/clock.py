"""UTC date and time arithmetic that is independent of the session and system time zones."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta, tzinfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    convert_timezone,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_add,
    timestamp_diff,
    timestamp_micros,
    unix_date,
    unix_micros,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def midnight(day: date, tz: tzinfo = UTC) -> datetime:
    """Return the start of ``day`` in time zone ``tz``."""
    return datetime.combine(day, time(), tz)


def timestamp_literal(moment: datetime) -> Column:
    """Build a timestamp literal. Rejects naive datetimes, which would be interpreted in the system time zone."""
    if moment.tzinfo is None:
        raise ValueError(f"{moment} has no time zone.")
    return lit(moment)


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def periods_since_epoch(moment: Column, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and ``moment``."""
    return floor_divide(unix_micros(moment), to_micros(period))


def add_duration(moment: Column, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(moment) + to_micros(duration))


def utc_day(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(periods_since_epoch(moment, DAY).cast("int"))


def utc_hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(periods_since_epoch(moment, HOUR) * to_micros(HOUR))


def utc_hour_of_day(moment: Column) -> Column:
    """Return the UTC hour of a timestamp (0-23)."""
    return pmod(periods_since_epoch(moment, HOUR), lit(24)).cast("int")


def utc_midnight(day: Column) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_micros(unix_date(day).cast("long") * to_micros(DAY))


def to_utc_ntz(moment: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(moment), _epoch_ntz())


def from_utc_ntz(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to a timestamp, interpreting it as UTC."""
    return timestamp_micros(timestamp_diff("MICROSECOND", _epoch_ntz(), timestamp_ntz))


def to_local_ntz(moment: Column, tz: tzinfo) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in ``tz``, a fixed offset or a named time zone."""
    return convert_timezone(lit("UTC"), lit(str(tz)), to_utc_ntz(moment))


def local_day(moment: Column, tz: tzinfo) -> Column:
    """Return the date of a timestamp in time zone ``tz``."""
    return utc_day(moment) if tz == UTC else to_local_ntz(moment, tz).cast("date")


def _epoch_ntz() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")
