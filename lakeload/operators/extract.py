"""Select the source rows for a run. Filters compare the raw column to allow Parquet and JDBC predicate pushdown."""

from __future__ import annotations

import operator
from collections.abc import Collection, Sequence
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, explode, lit
from pyspark.sql.types import DateType, StringType, TimestampNTZType

from lakeload.functions.casts import convert
from lakeload.functions.clock import timestamp_literal, utc_hour_start
from lakeload.functions.text import clean_text
from lakeload.names import LOADED_AT
from lakeload.operators.relational import sum_or_zero, union_all
from lakeload.plans.schedule import (
    DAILY_SCHEDULE,
    Schedule,
    TimeRange,
    date_range,
    label_to_run_date,
)
from lakeload.session import create_literal_df


def _is_timezone_naive(rows: DataFrame, date_column: str) -> bool:
    """Return whether the column is a date or ``timestamp_ntz``, and so already in the source's local time."""
    return isinstance(rows.schema[date_column].dataType, DateType | TimestampNTZType)


def _changed_at(rows: DataFrame, date_column: str) -> Column:
    data_type = rows.schema[date_column].dataType
    if isinstance(data_type, StringType):
        return convert(clean_text(col(date_column)), data_type, "TIMESTAMP")
    return col(date_column)


def _time_bound(rows: DataFrame, date_column: str, moment: datetime) -> Column:
    if _is_timezone_naive(rows, date_column):
        return lit(moment.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")
    return timestamp_literal(moment)


def source_day(
    rows: DataFrame, date_column: str, schedule: Schedule = DAILY_SCHEDULE
) -> Column:
    """Return each row's change date in the source time zone, regardless of the column's type."""
    if _is_timezone_naive(rows, date_column):
        return col(date_column).cast("date")
    return schedule.source_day(_changed_at(rows, date_column))


def filter_since(rows: DataFrame, date_column: str, since: datetime) -> DataFrame:
    """Return rows changed at or after ``since``. Null dates never match."""
    return rows.where(
        _changed_at(rows, date_column) >= _time_bound(rows, date_column, since)
    )


def filter_by_spans(rows: DataFrame, date_column: str, *spans: TimeRange) -> DataFrame:
    """Return rows changed within any of ``spans``. Null dates never match."""
    changed_at = _changed_at(rows, date_column)
    to_bound = partial(_time_bound, rows, date_column)
    predicates = [
        (changed_at >= to_bound(span.start)) & (changed_at < to_bound(span.end))
        for span in spans
    ]
    return rows.where(reduce(operator.or_, predicates))


def filter_by_run_window(
    rows: DataFrame,
    date_column: str,
    run_date: date,
    schedule: Schedule = DAILY_SCHEDULE,
) -> DataFrame:
    """Return rows changed in the extract window of ``run_date``: by default, that day and the day before."""
    return filter_by_spans(rows, date_column, schedule.window(run_date))


def exclude_ids(rows: DataFrame, id_column: str, excluded_ids: Collection) -> DataFrame:
    """Filter out ``excluded_ids``. If any are given, null ids are dropped too, as they cannot be verified as allowed."""
    return (
        rows.where(~col(id_column).isin(list(excluded_ids))) if excluded_ids else rows
    )


def add_load_timestamp(rows: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add the batch's load timestamp as the first column."""
    return rows.select(
        timestamp_literal(loaded_at).alias(LOADED_AT), *rows.drop(LOADED_AT).columns
    )


def backfill_windows(
    rows: DataFrame,
    date_column: str,
    run_dates: Sequence[date],
    schedule: Schedule = DAILY_SCHEDULE,
    output_column: str = "run_date",
) -> DataFrame:
    """Extract many run dates in one scan, emitting each row once per matching run, with its date in ``output_column``."""
    in_range_df = filter_by_spans(
        rows, date_column, schedule.window(min(run_dates), max(run_dates))
    )
    matching_runs = schedule.run_dates_taking(source_day(rows, date_column, schedule))
    return in_range_df.withColumn(output_column, explode(matching_runs)).where(
        col(output_column).isin(list(run_dates))
    )


def count_rows_per_window(
    rows: DataFrame,
    date_column: str,
    first_run: date,
    last_run: date,
    schedule: Schedule = DAILY_SCHEDULE,
) -> DataFrame:
    """Return the ``row_count`` for every ``run_date`` in a range, including empty windows.

    Rows are pre-aggregated by day, so only the daily counts are exploded across the overlapping windows.
    """
    in_range_df = filter_by_spans(
        rows, date_column, schedule.window(first_run, last_run)
    )
    daily_counts_df = in_range_df.groupBy(
        source_day(rows, date_column, schedule).alias("day")
    ).count()
    run_counts_df = daily_counts_df.select(
        explode(schedule.run_dates_taking(col("day"))).alias("run_date"), "count"
    )
    calendar_df = create_literal_df(
        rows.sparkSession, zip(date_range(first_run, last_run)), "run_date date"
    )
    return (
        union_all(
            [
                run_counts_df.where(col("run_date").between(first_run, last_run)),
                calendar_df,
            ]
        )
        .groupBy("run_date")
        .agg(sum_or_zero("count").alias("row_count"))
    )


def hourly_run_windows(
    rows: DataFrame, date_column: str, schedule: Schedule = DAILY_SCHEDULE
) -> DataFrame:
    """For each hour with changes, return the label, date range and row count of a run started at that hour."""
    changed_at = col(date_column)
    hourly_counts_df = (
        rows.where(changed_at.isNotNull())
        .groupBy(
            utc_hour_start(changed_at).alias("logical_ts"),
            schedule.source_day(changed_at).alias("day"),
        )
        .count()
    )
    window_counts_df = (
        hourly_counts_df.select(
            explode(schedule.run_dates_taking(col("day"))).alias("last_day"), "count"
        )
        .groupBy("last_day")
        .agg(F.sum("count").alias("rows_in_window"))
    )
    runs_df = (
        hourly_counts_df.select("logical_ts")
        .distinct()
        .withColumn("run_label", schedule.label(col("logical_ts")))
    )
    return (
        runs_df.withColumn("last_day", label_to_run_date(col("run_label")))
        .join(window_counts_df, "last_day", "left")
        .select(
            "logical_ts",
            "run_label",
            date_sub("last_day", schedule.lookback_days).alias("first_day"),
            "last_day",
            coalesce("rows_in_window", lit(0)).alias("rows_in_window"),
        )
    )
