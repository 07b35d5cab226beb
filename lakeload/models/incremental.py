"""Incremental models that are partitioned by day and refresh only the partitions with new rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
    xxhash64,
)

from lakeload.functions.clock import utc_day
from lakeload.operators.extract import filter_by_spans
from lakeload.plans.schedule import merge_days_into_ranges
from lakeload.quality.profiles import SKETCH_PRECISION
from lakeload.storage.tables import Table


@dataclass(frozen=True)
class DailyModel:
    """A daily aggregate in which each partition depends only on that day's source rows.

    ``table`` is partitioned by a single date column. ``summarize`` receives the source rows with that column set to
    the UTC date of ``date_column`` and must preserve it. Rows with a null ``date_column`` are excluded.
    """

    table: Table
    date_column: str
    summarize: Callable[[DataFrame], DataFrame]

    def build(self, rows: DataFrame) -> None:
        """Aggregate and write every day in ``rows``."""
        self.table.overwrite(self.table.clustered(self.summarize(self._dated(rows))))

    def update(self, rows: DataFrame, new_rows: DataFrame) -> list[date]:
        """Recompute the partitions affected by ``new_rows``, a subset of ``rows``, and return their dates.

        Whole days are rebuilt from ``rows`` because distinct counts are not additive. This also makes it idempotent.
        """
        affected_days = sorted(
            date.fromisoformat(day)
            for (day,) in self.table.partitions_of(self._dated(new_rows))
        )
        if affected_days:
            self.build(
                filter_by_spans(
                    rows, self.date_column, *merge_days_into_ranges(affected_days)
                )
            )
        return affected_days

    def _dated(self, rows: DataFrame) -> DataFrame:
        (day_column,) = self.table.partition_by
        changed_at = col(self.date_column)
        return rows.where(changed_at.isNotNull()).withColumn(
            day_column, utc_day(changed_at)
        )


def build_daily_sketches(rows: DataFrame, day_column: str, key: str) -> DataFrame:
    """Return each day's count of rows with a non-null key and a mergeable HLL ``sketch`` of the keys (16 KB max)."""
    sketch = hll_sketch_agg(xxhash64(key), SKETCH_PRECISION)
    return (
        rows.dropna(subset=[key])
        .groupBy(day_column)
        .agg(count("*").alias("day_rows"), sketch.alias("sketch"))
    )


def estimate_rolling_distinct(
    sketches_df: DataFrame, day_column: str, lookbacks: Mapping[str, int]
) -> DataFrame:
    """Estimate distinct key counts over windows ending on each day, using only ``build_daily_sketches`` output.

    ``lookbacks`` maps each output column to the number of preceding calendar days in its window.
    """
    exploded_df = sketches_df.withColumn(
        "age", explode(sequence(lit(0), lit(max(lookbacks.values()))))
    )
    estimates = [
        hll_sketch_estimate(
            hll_union_agg(when(col("age") <= lookback_days, col("sketch")))
        ).alias(name)
        for name, lookback_days in lookbacks.items()
    ]
    return (
        exploded_df.groupBy(date_add(day_column, col("age")).alias(day_column))
        .agg(
            F.sum(when(col("age") == 0, col("day_rows"))).alias("day_rows"), *estimates
        )
        .where(col("day_rows").isNotNull())
    )
