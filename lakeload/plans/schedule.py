"""Daily run schedules and their extraction windows."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta, tzinfo

from pyspark.sql import Column
from pyspark.sql.functions import array, date_add, format_string, hour, substring_index

from lakeload.functions.clock import (
    DAY,
    local_day,
    midnight,
    add_duration,
    to_utc_ntz,
    utc_day,
    utc_midnight,
)

# Tables that have a change date are loaded at 03:05 UTC every day.
DAILY_CRON = "5 3 * * *"


@dataclass(frozen=True)
class TimeRange:
    """A time interval from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime


@dataclass(frozen=True)
class Schedule:
    """A daily schedule: run date D extracts source days D - ``lookback_days`` through D.

    Each run is scheduled ``run_delay`` after the start of D. Consecutive windows intentionally overlap to
    capture late-arriving rows.
    """

    lookback_days: int = 1
    run_delay: timedelta = timedelta(days=1, hours=3, minutes=5)
    source_zone: tzinfo = UTC
    label_offset: timedelta = timedelta(hours=7)

    def window(self, first_run: date, last_run: date | None = None) -> TimeRange:
        """Return the extraction window for a run date or a range of run dates."""
        first_day = first_run - self.lookback_days * DAY
        last_day = last_run or first_run
        return TimeRange(
            midnight(first_day, self.source_zone),
            midnight(last_day + DAY, self.source_zone),
        )

    def load_time(self, run_date: date) -> datetime:
        """Return the scheduled time for ``run_date``, which is also its batch's load timestamp."""
        return midnight(run_date) + self.run_delay

    def load_time_of(self, run_date: Column) -> Column:
        """Return ``load_time`` for a column of run dates."""
        return add_duration(utc_midnight(run_date), self.run_delay)

    def run_date_of(self, load_time: Column) -> Column:
        """Return the run date scheduled at ``load_time``."""
        return utc_day(add_duration(load_time, -self.run_delay))

    def source_day(self, changed_at: Column) -> Column:
        """Return the date of ``changed_at`` in the source time zone."""
        return local_day(changed_at, self.source_zone)

    def run_dates_taking(self, source_day: Column) -> Column:
        """Return an array of the run dates whose extraction window includes ``source_day``."""
        return array(
            *[date_add(source_day, days) for days in range(self.lookback_days + 1)]
        )

    def label(self, scheduled_at: Column) -> Column:
        """Name a run after its hour on the office clock, as in '2024-01-15/10:00'."""
        local_time = to_utc_ntz(add_duration(scheduled_at, self.label_offset))
        return format_string(
            "%s/%02d:00", local_time.cast("date").cast("string"), hour(local_time)
        )


DAILY_SCHEDULE = Schedule()


def parse_run_label(label: str) -> datetime:
    """Parse a run label as a 24-hour UTC timestamp. The date part is the run date."""
    return datetime.strptime(label, "%Y-%m-%d/%H:%M").replace(tzinfo=UTC)


def label_to_run_date(label: Column) -> Column:
    """Extract the run date from a column of run labels, ignoring the time."""
    return substring_index(label, "/", 1).cast("date")


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"The last date, {end_date}, is before the first, {start_date}."
        )
    return [start_date + days * DAY for days in range((end_date - start_date).days + 1)]


def merge_days_into_ranges(days: Collection[date]) -> list[TimeRange]:
    """Merge consecutive UTC days into the fewest time ranges that cover exactly those days."""
    unique_days = set(days)
    starts = sorted(day for day in unique_days if day - DAY not in unique_days)
    ends = sorted(day + DAY for day in unique_days if day + DAY not in unique_days)
    return [
        TimeRange(midnight(start), midnight(end))
        for start, end in zip(starts, ends, strict=True)
    ]
