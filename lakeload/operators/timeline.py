"""Skew-aware window functions and as-of joins that stay parallel when one key holds most rows.

A standard window sends all rows of a key to one task. Here each hot key is split into consecutive slices, the
window runs within each slice, and state is carried across slice boundaries using one summary row per slice.
Without hot keys, the query plan is the same as for a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    first,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from lakeload.operators.skew import HotKeySlicing

_SLICE = "_slice"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed so that it can be evaluated per slice."""

    within_slice: Callable[[WindowSpec], Column]
    summarize: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _last_preceding_value(summary: Column, window: WindowSpec) -> Column:
    return last(summary, ignorenulls=True).over(_preceding_frame(window))


def _first_following_value(summary: Column, window: WindowSpec) -> Column:
    return first(summary, ignorenulls=True).over(
        window.rowsBetween(1, Window.unboundedFollowing)
    )


def previous_row(*columns: str) -> SlicedWindowFunction:
    """Return a struct of ``columns`` from the key's previous row, or null on its first row."""
    row = struct(*columns)
    return SlicedWindowFunction(
        lag(row).over,
        lambda sort_key: max_by(row, sort_key),
        _last_preceding_value,
        coalesce,
    )


def lead_struct(*columns: str) -> SlicedWindowFunction:
    """Return a struct of ``columns`` from the key's next row, or null on its last row."""
    row = struct(*columns)
    return SlicedWindowFunction(
        lead(row).over,
        lambda sort_key: min_by(row, sort_key),
        _first_following_value,
        coalesce,
    )


def last_non_null(column: str) -> SlicedWindowFunction:
    """Return the last non-null value of ``column`` in the key's preceding rows."""
    value = col(column)
    return SlicedWindowFunction(
        lambda window: _last_preceding_value(value, window),
        lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        _last_preceding_value,
        coalesce,
    )


def position() -> SlicedWindowFunction:
    """Return the 1-based row number within the key."""
    return SlicedWindowFunction(
        F.row_number().over,
        lambda sort_key: count("*"),
        lambda slice_size, window: F.sum(slice_size).over(_preceding_frame(window)),
        lambda row_number, offset: row_number + coalesce(offset, lit(0)),
    )


@dataclass(frozen=True)
class KeyedWindow:
    """Rows partitioned by key and sorted ascending, nulls first. The ordering should be unique within a key."""

    sliced_rows: DataFrame
    key: str
    order: Sequence[str]
    slicing: HotKeySlicing

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order_by: Sequence[str],
        sample_from: DataFrame | None = None,
    ) -> KeyedWindow:
        """Build a window over ``df``. If it is costly to compute, pass a similar, cheaper DataFrame as ``sample_from``."""
        slicing = HotKeySlicing.fit(
            df if sample_from is None else sample_from, key, order_by
        )
        return cls(
            slicing.numbered(df, _SLICE) if slicing.cuts else df, key, order_by, slicing
        )

    @property
    def rows(self) -> DataFrame:
        """The rows, including all columns added by ``annotate`` so far."""
        return self.sliced_rows.drop(_SLICE)

    def where(self, condition: Column) -> KeyedWindow:
        """Filter the rows. A later ``annotate`` reuses the shuffle of an earlier one."""
        return replace(self, sliced_rows=self.sliced_rows.where(condition))

    def annotate(
        self,
        window_functions: dict[str, SlicedWindowFunction],
        carried_by: Column | None = None,
    ) -> KeyedWindow:
        """Add one column per window function. ``carried_by`` optionally selects the only rows that others depend on."""
        partition_columns = [self.key, _SLICE] if self.slicing.cuts else [self.key]
        window = Window.partitionBy(*partition_columns).orderBy(*self.order)
        df = self.sliced_rows.withColumns(
            {name: fn.within_slice(window) for name, fn in window_functions.items()}
        )
        if self.slicing.cuts:
            # Safe to broadcast: at most two rows per cut point, and the number of cut points is capped.
            carryover_df = broadcast(self._carried(window_functions, carried_by))
            join_condition = col(self.key).eqNullSafe(col("_key")) & (
                col(_SLICE) == col("_number")
            )
            combined_columns = {
                name: fn.combine(col(name), col("_carried")[name])
                for name, fn in window_functions.items()
            }
            df = (
                df.join(carryover_df, join_condition, "left")
                .withColumns(combined_columns)
                .drop(*carryover_df.columns)
            )
        return replace(self, sliced_rows=df)

    def _carried(
        self,
        window_functions: dict[str, SlicedWindowFunction],
        carried_by: Column | None,
    ) -> DataFrame:
        """Compute the state that each slice of a hot key needs from the key's other slices."""
        hot_df = self.sliced_rows.where(self.slicing.is_sliced())
        if carried_by is not None:
            hot_df = hot_df.where(carried_by)
        sort_key = struct(*self.order)
        summaries_df = hot_df.groupBy(self.key, _SLICE).agg(
            *[
                fn.summarize(sort_key).alias(name)
                for name, fn in window_functions.items()
            ]
        )
        if carried_by is not None:
            summaries_df = self._with_every_slice(summaries_df, list(window_functions))
        window = Window.partitionBy(self.key).orderBy(_SLICE)
        carryover_columns = [
            fn.across_slices(col(name), window).alias(name)
            for name, fn in window_functions.items()
        ]
        return summaries_df.select(
            col(self.key).alias("_key"),
            col(_SLICE).alias("_number"),
            struct(*carryover_columns).alias("_carried"),
        )

    def _with_every_slice(
        self, summaries_df: DataFrame, column_names: list[str]
    ) -> DataFrame:
        cuts_df = summaries_df.sparkSession.tvf.posexplode(self.slicing.cut_array())
        slices_df = cuts_df.select(
            col("col")[self.key].alias(self.key), (col("pos") + 1).alias(_SLICE)
        )
        padded_df = summaries_df.unionByName(slices_df, allowMissingColumns=True)
        return padded_df.groupBy(self.key, _SLICE).agg(
            *[first(name, True).alias(name) for name in column_names]
        )


def as_of_join(
    events_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    event_time: str,
    version_time: str,
    version_id: str,
) -> DataFrame:
    """Add a ``version`` struct to each event, holding its key's latest version at or before the event time.

    Ties on the version timestamp go to the highest integer ``version_id``. Null keys and timestamps never
    match. Both sides are unioned into one timeline, so an event never matches more than one version.
    """
    version_timeline_df = versions_df.dropna(subset=[key, version_time]).select(
        key,
        col(version_time).alias("_at"),
        lit(False).alias("_is_event"),
        col(version_id).cast("long").alias("_tie"),
        struct(*versions_df.drop(key).columns).alias("_version"),
    )
    # Events with the same timestamp can be in any order; a hash tiebreaker lets a cut point split a large group of them.
    event_timeline_df = events_df.select(
        "*",
        col(event_time).alias("_at"),
        lit(True).alias("_is_event"),
        xxhash64(*events_df.columns, spark_partition_id()).alias("_tie"),
    )
    merged_df = event_timeline_df.drop(event_time).unionByName(
        version_timeline_df, allowMissingColumns=True
    )
    timeline = KeyedWindow.of(merged_df, key, ["_at", "_is_event", "_tie"])
    matched_df = timeline.annotate(
        {"version": last_non_null("_version")}, carried_by=~col("_is_event")
    ).rows
    return (
        matched_df.where("_is_event")
        .withColumnRenamed("_at", event_time)
        .select(*events_df.columns, "version")
    )
