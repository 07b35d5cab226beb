"""Forecast a table's hourly row counts from its daily and weekly seasonality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lit,
    median,
    pmod,
    try_divide,
    unix_date,
)

from lakeload.functions.clock import timestamp_literal, utc_day, utc_hour_of_day
from lakeload.session import pin


def forecast_hourly_volume(counts: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the hours at or after ``cutoff`` with a ``forecast_rows`` column, fitted on earlier hours only.

    ``counts`` must be a gapless series of ``hour_start`` and ``row_count`` with at least a week of history. Each
    daily total is modelled as a weekday baseline plus a linear trend, then split by each hour's typical share.
    All estimates are medians across days, which makes the forecast robust to past outages and spikes.
    """
    hour_start = col("hour_start")
    hourly_df = pin(counts).withColumns(
        {"day": unix_date(utc_day(hour_start)), "hour": utc_hour_of_day(hour_start)}
    )
    hourly_df = hourly_df.withColumn("weekday", pmod("day", lit(7)))
    is_training = hour_start < timestamp_literal(cutoff)

    share_of_day = try_divide(
        "row_count", F.sum("row_count").over(Window.partitionBy("day"))
    )
    training_shares_df = hourly_df.where(is_training).withColumn("share", share_of_day)
    median_shares_df = training_shares_df.groupBy("hour").agg(
        median("share").alias("share")
    )

    daily_df = (
        hourly_df.where(is_training)
        .groupBy("weekday", "day")
        .agg(F.sum("row_count").alias("total"))
    )
    daily_slope = (
        col("total") - lag("total").over(Window.partitionBy("weekday").orderBy("day"))
    ) / 7
    growth = (
        daily_df.select(daily_slope.alias("change"))
        .agg(coalesce(median("change"), lit(0.0)))
        .scalar()
    )
    baselines_df = (
        daily_df.withColumn("growth", growth)
        .groupBy("weekday", "growth")
        .agg(median(col("total") - col("growth") * col("day")).alias("level"))
    )

    forecast = (col("level") + col("growth") * col("day")) * col("share")
    return (
        hourly_df.where(~is_training)
        .join(baselines_df, "weekday", "left")
        .join(median_shares_df, "hour", "left")
        .select(*counts.columns, greatest(forecast, lit(0.0)).alias("forecast_rows"))
    )
