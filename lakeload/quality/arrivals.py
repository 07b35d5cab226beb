"""Measure the data a daily schedule misses: late-arriving rows and versions overwritten before extraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    greatest,
    inline,
    lead,
    least,
    lit,
    percentile_approx,
    struct,
    unix_micros,
    when,
)

from lakeload.functions.clock import DAY, floor_divide, to_micros, utc_day
from lakeload.operators.relational import sum_or_zero
from lakeload.plans.schedule import DAILY_SCHEDULE, Schedule

# Accuracy for percentile_approx; the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def find_missed_rows(
    df: DataFrame,
    date_column: str,
    arrival_column: str,
    schedule: Schedule = DAILY_SCHEDULE,
) -> DataFrame:
    """Return the rows that no run extracts, with a ``reason`` of 'late' or 'no_date'.

    ``last_chance`` is the load time of the last run whose window covers the row.
    Rows with a null arrival time are treated as having always been present.
    """
    last_run_date = date_add(
        schedule.source_day(col(date_column)), schedule.lookback_days
    )
    is_date_null = col(date_column).isNull()
    return (
        df.withColumn("last_chance", schedule.load_time_of(last_run_date))
        .where(is_date_null | (col(arrival_column) > col("last_chance")))
        .withColumn("reason", when(is_date_null, "no_date").otherwise("late"))
    )


def compute_lookback_costs(
    df: DataFrame,
    date_column: str,
    arrival_column: str,
    max_lookback: int,
    schedule: Schedule = DAILY_SCHEDULE,
) -> DataFrame:
    """Count rows captured, missed and loaded across all runs for each lookback from 0 to ``max_lookback`` days.

    A row first available k runs after the run for its source day is loaded L - k + 1 times with lookback L,
    so a single histogram of k gives the counts for every lookback.
    """
    first_run_at = schedule.load_time_of(schedule.source_day(col(date_column)))
    runs_missed = -floor_divide(
        unix_micros(first_run_at) - unix_micros(arrival_column), to_micros(DAY)
    )
    delay = least(greatest(runs_missed, lit(0)), lit(max_lookback + 1))
    histogram_df = (
        df.where(col(date_column).isNotNull()).groupBy(delay.alias("delay")).count()
    )

    def aggregate_costs(lookback: int) -> Column:
        is_captured = col("delay") <= lookback
        row_count = col("count")
        return struct(
            lit(lookback).alias("lookback_days"),
            sum_or_zero(when(is_captured, row_count)).alias("rows_caught"),
            sum_or_zero(when(~is_captured, row_count)).alias("rows_missed"),
            sum_or_zero(
                when(is_captured, row_count * (lookback + 1 - col("delay")))
            ).alias("rows_loaded"),
        )

    return histogram_df.agg(
        array(*map(aggregate_costs, range(max_lookback + 1))).alias("costs")
    ).select(inline("costs"))


def estimate_arrival_lag_quantiles(
    df: DataFrame, date_column: str, arrival_column: str
) -> DataFrame:
    """Return the row count and approximate p50, p95 and p99 arrival lag in microseconds for each UTC ``day``."""
    percentiles = (50, 95, 99)
    lag = unix_micros(arrival_column) - unix_micros(date_column)
    quantiles = percentile_approx(
        lag, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        df.where(col(date_column).isNotNull() & col(arrival_column).isNotNull())
        .groupBy(utc_day(col(date_column)).alias("day"))
        .agg(
            count("*").alias("row_count"),
            *[quantiles[i].alias(f"p{p}_us") for i, p in enumerate(percentiles)],
        )
    )


def lost_versions(
    versions_df: DataFrame,
    key: str,
    date_column: str,
    schedule: Schedule = DAILY_SCHEDULE,
) -> DataFrame:
    """Count total versions, versions overwritten before extraction, and affected keys per ``change_day``.

    Only a key's last version of the day can be extracted, and it is also lost if the key changes again by the
    time of the run. One aggregated row per key and day is therefore enough, however many versions a key has.
    """
    daily_df = (
        versions_df.dropna(subset=[key, date_column])
        .groupBy(key, schedule.source_day(col(date_column)).alias("change_day"))
        .agg(count("*").alias("versions"), F.min(date_column).alias("first_change"))
    )
    next_change = lead("first_change").over(
        Window.partitionBy(key).orderBy("change_day")
    )
    captured_count = when(
        next_change <= schedule.load_time_of(col("change_day")), 0
    ).otherwise(1)
    return (
        daily_df.withColumn("lost", col("versions") - captured_count)
        .groupBy("change_day")
        .agg(
            F.sum("versions").alias("versions"),
            F.sum("lost").alias("lost_versions"),
            count_if(col("lost") > 0).alias("keys_affected"),
        )
    )
