"""Group each user's events into sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    lag,
    lead,
    row_number,
)

from lakeload.functions.clock import periods_since_epoch, add_duration
from lakeload.operators.skew import hot_keys

# A window buffers a second copy of its key's rows, so hot key detection divides the row count by this factor.
HOT_KEY_MARGIN = 4


def sessionize(
    events_df: DataFrame,
    key: str,
    time_column: str,
    gap: timedelta,
    distinct: bool = False,
) -> DataFrame:
    """Return one row per session: a sequence of a key's events with no inactivity longer than ``gap``.

    With ``distinct``, exact duplicate rows count as one event. A regular key's rows are then shuffled once, and
    a single sort finds both duplicates and gaps. A hot key is too large for that, so it is deduplicated across
    many tasks, and only its time buckets go to a single task. ``events_df`` is counted and sampled to detect hot
    keys and read again for their rows, so it should be deterministic and cheap to evaluate.
    """
    valid_df = events_df.dropna(subset=[key, time_column])
    if not distinct:
        return _split_sessions(
            _time_bucket_steps(valid_df, key, time_column, gap), key, gap
        )
    hot_key_values = hot_keys(events_df, key, events_df.count() // HOT_KEY_MARGIN)
    is_hot = col(key).isin([value for value in hot_key_values if value is not None])
    regular_steps_df = _distinct_event_steps(valid_df.where(~is_hot), key, time_column)
    hot_steps_df = _time_bucket_steps(
        valid_df.where(is_hot).distinct(), key, time_column, gap
    )
    # Split each side into sessions before the union, while it is still partitioned and sorted.
    return _split_sessions(regular_steps_df, key, gap).unionByName(
        _split_sessions(hot_steps_df, key, gap)
    )


def _distinct_event_steps(
    events_df: DataFrame, key: str, time_column: str
) -> DataFrame:
    """Return one step per row. Duplicates share a dense rank, so they do not increase the running count."""
    window = Window.partitionBy(key).orderBy(
        time_column, *events_df.drop(key, time_column).columns
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return events_df.select(
        key,
        F.min(time_column).over(running_window).alias("earliest"),
        time_column,
        lead(time_column).over(window).alias("next"),
        dense_rank().over(window).cast("long").alias("events_so_far"),
    ).withColumnRenamed(time_column, "last")


def _time_bucket_steps(
    events_df: DataFrame, key: str, time_column: str, gap: timedelta
) -> DataFrame:
    """Return one step per key and time bucket. Buckets are ``gap`` wide, so none can span two sessions.

    The window partition then grows with the time range, not with the key's event count.
    """
    buckets_df = events_df.groupBy(
        key, periods_since_epoch(col(time_column), gap).alias("slot")
    ).agg(
        F.min(time_column).alias("first"),
        F.max(time_column).alias("last"),
        count("*").alias("events"),
    )
    window = Window.partitionBy(key).orderBy("last")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return buckets_df.select(
        key,
        F.min("first").over(running_window).alias("earliest"),
        "last",
        lead("first").over(window).alias("next"),
        F.sum("events").over(running_window).alias("events_so_far"),
    )


def _split_sessions(steps_df: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Keep the steps that end a session, and derive each session from its own end and the previous one.

    Each step holds the timestamps of its key's ``earliest`` event, its own ``last`` event and the ``next`` event,
    plus the key's running event count in ``events_so_far``.
    """
    session_ends_df = steps_df.where(
        col("next").isNull() | (col("next") > add_duration(col("last"), gap))
    )
    window = Window.partitionBy(key).orderBy("last")
    return session_ends_df.select(
        key,
        row_number().over(window).alias("session_no"),
        coalesce(lag("next").over(window), "earliest").alias("started_at"),
        col("last").alias("ended_at"),
        (col("events_so_far") - lag("events_so_far", default=0).over(window)).alias(
            "events"
        ),
    )
