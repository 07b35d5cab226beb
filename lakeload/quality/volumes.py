"""Row volumes over time. Rows are aggregated first, so window functions only process one row per day or hour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    date_sub,
    explode,
    get,
    lead,
    sequence,
    sort_array,
    timestamp_micros,
    when,
)

from lakeload.functions.clock import (
    DAY,
    EPOCH,
    HOUR,
    to_micros,
    utc_day,
    utc_hour_of_day,
    utc_hour_start,
)
from lakeload.names import LOAD_DATE, LOADED_AT
from lakeload.operators.extract import filter_by_spans
from lakeload.operators.relational import sum_or_zero, union_all
from lakeload.plans.schedule import TimeRange

BASELINE_DAYS = 7


def count_rows_by_hour(df: DataFrame, date_column: str, span: TimeRange) -> DataFrame:
    """Return the ``row_count`` per ``hour_start`` over a span of whole UTC hours, including empty hours."""
    hour_start = utc_hour_start(col(date_column)).alias("hour_start")
    hourly_counts = filter_by_spans(df, date_column, span).groupBy(hour_start).count()
    hour_range = df.sparkSession.range(
        to_micros(span.start - EPOCH), to_micros(span.end - EPOCH), to_micros(HOUR), 1
    )
    hour_spine = hour_range.select(timestamp_micros("id").alias("hour_start"))
    return (
        union_all([hourly_counts, hour_spine])
        .groupBy("hour_start")
        .agg(sum_or_zero("count").alias("row_count"))
    )


def detect_volume_anomalies(
    df: DataFrame,
    date_column: str,
    span: TimeRange,
    factor: float = 2,
    min_baseline: int = 10,
) -> DataFrame:
    """Compare each hourly count in ``span`` with its baseline, ``usual``: that hour's median over the prior week.

    The ``verdict`` is 'low' or 'high' if the count deviates by more than a factor of ``factor``, and 'normal'
    otherwise. It is 'too_few' if the baseline is below ``min_baseline``.
    """
    counts = count_rows_by_hour(
        df, date_column, TimeRange(span.start - BASELINE_DAYS * DAY, span.end)
    )
    hour_window = Window.partitionBy(utc_hour_of_day(col("hour_start"))).orderBy(
        "hour_start"
    )
    prior_counts = sort_array(
        collect_list("row_count").over(hour_window.rowsBetween(-BASELINE_DAYS, -1))
    )
    count = col("row_count")
    baseline = col("usual")
    verdict = (
        when(baseline < min_baseline, "too_few")
        .when(count * factor < baseline, "low")
        .when(count > baseline * factor, "high")
        .otherwise("normal")
    )
    classified_df = counts.withColumn(
        "usual", get(prior_counts, BASELINE_DAYS // 2)
    ).withColumn("verdict", verdict)
    return filter_by_spans(classified_df, "hour_start", span)


def build_daily_load_summary(
    history: DataFrame, version_columns: Sequence[str]
) -> DataFrame:
    """Summarize a lake table's loads, with one row per day from the first load to the last.

    Each row has the day's load, row and new version counts, its outcome ('missing', 'ok' or 'repeated'), and
    the latest change date loaded so far. The last of ``version_columns`` must be the change date.
    """
    loads = history.groupBy(LOADED_AT).agg(
        F.count("*").alias("rows"), F.max(version_columns[-1]).alias("newest")
    )
    first_seen_df = (
        history.groupBy(*version_columns)
        .agg(F.min(LOADED_AT).alias(LOADED_AT))
        .select(LOADED_AT)
    )
    daily_df = (
        union_all([loads, first_seen_df])
        .groupBy(utc_day(col(LOADED_AT)).alias("day"))
        .agg(
            F.count("rows").alias("loads"),
            F.sum("rows").alias("row_count"),
            count_if(col("rows").isNull()).alias("new_versions"),
            F.max("newest").alias("newest"),
        )
    )
    day_window = Window.orderBy("day")
    intervals_df = daily_df.withColumns(
        {
            "newest_change": F.max("newest").over(day_window),
            "until": coalesce(date_sub(lead("day").over(day_window), 1), "day"),
        }
    )
    had_load = col(LOAD_DATE) == col("day")
    return intervals_df.withColumn(LOAD_DATE, explode(sequence("day", "until"))).select(
        LOAD_DATE,
        *[
            when(had_load, col(name)).otherwise(0).alias(name)
            for name in ("loads", "row_count", "new_versions")
        ],
        when(~had_load, "missing")
        .when(col("loads") == 1, "ok")
        .otherwise("repeated")
        .alias("outcome"),
        "newest_change",
    )
