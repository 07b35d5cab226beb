"""Query an append-only table of row versions: latest state, point-in-time state, SCD2 history and column changes."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    inline,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from lakeload.functions.clock import DAY, timestamp_literal, midnight, utc_day
from lakeload.names import LOADED_AT
from lakeload.operators.relational import fields_differ
from lakeload.operators.timeline import KeyedWindow, lead_struct, position, previous_row


@dataclass(frozen=True)
class Versioning:
    """The entity key and the columns that order its versions: change timestamp first, then tie-breaker.

    A null change timestamp sorts as the oldest.
    """

    key: str
    changed_at: str
    tie_break: str = LOADED_AT

    @property
    def order(self) -> list[str]:
        """The columns that order an entity's versions."""
        return [self.changed_at, self.tie_break]

    def recency(self, row: Column | None = None) -> Column:
        """Return a sort key for the current row, or the struct ``row``, that is greater for newer versions."""
        return struct(
            *[
                col(name) if row is None else row[name].alias(name)
                for name in self.order
            ]
        )


def _non_key_struct(df: DataFrame, versioning: Versioning) -> Column:
    return struct(*df.drop(versioning.key).columns)


def latest_state(
    df: DataFrame, versioning: Versioning, *aggregates: Column
) -> DataFrame:
    """Return the latest row for each entity, with any per-entity ``aggregates`` appended as columns.

    Uses an aggregation instead of a ranking window, so each task shuffles at most one row per entity.
    """
    latest_row = max_by(_non_key_struct(df, versioning), versioning.recency()).alias(
        "_newest"
    )
    aggregated_df = df.groupBy(versioning.key).agg(latest_row, *aggregates)
    return aggregated_df.select(versioning.key, "_newest.*", *aggregated_df.columns[2:])


def get_state_as_of(
    df: DataFrame, versioning: Versioning, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return each entity's latest row loaded at or before each ``as_of`` timestamp, using a single shuffle."""
    values = _non_key_struct(df, versioning)
    states = [
        struct(
            timestamp_literal(as_of).alias("as_of"),
            max_by(
                values,
                when(col(LOADED_AT) <= timestamp_literal(as_of), versioning.recency()),
            ).alias("state"),
        )
        for as_of in timestamps
    ]
    return (
        df.where(col(LOADED_AT) <= timestamp_literal(max(timestamps)))
        .groupBy(versioning.key)
        .agg(array(*states).alias("states"))
        .select(versioning.key, inline("states"))
        .where(col("state").isNotNull())
        .select("as_of", versioning.key, "state.*")
    )


def build_scd2_history(
    df: DataFrame, versioning: Versioning, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return one row per change in ``tracked_columns``, with contiguous ``valid_from``/``valid_to`` intervals.

    Rows with the same key and change timestamp are deduplicated to the last loaded, so reloads add no versions.
    """
    key = versioning.key
    changed_at = versioning.changed_at
    deduped_df = df.groupBy(key, changed_at).agg(
        max_by(struct(*tracked_columns), versioning.tie_break).alias("now")
    )
    is_new_version = col("before").isNull() | fields_differ(
        col("now"), col("before.now"), tracked_columns
    )
    versions = (
        KeyedWindow.of(deduped_df, key, [changed_at], sample_from=df)
        .annotate({"before": previous_row("now")})
        .where(is_new_version)
        .annotate({"version_no": position(), "after": lead_struct(changed_at)})
    )
    return versions.rows.select(
        key,
        col("version_no").cast("int"),
        "now.*",
        col(changed_at).alias("valid_from"),
        col("after")[changed_at].alias("valid_to"),
        col("after").isNull().alias("is_current"),
    )


def get_column_changes(
    df: DataFrame,
    versioning: Versioning,
    tracked_columns: Sequence[str],
    hidden: Collection[str] = (),
) -> DataFrame:
    """Return one row per version and tracked column that differs from the entity's previous version.

    Old and new values are cast to strings. Changes to ``hidden`` columns are reported with both values null.
    """
    key = versioning.key
    changed_at = versioning.changed_at
    version_id = versioning.tie_break
    versions_df = df.where(col(key).isNotNull()).select(
        key, *versioning.order, *tracked_columns
    )
    lagged = KeyedWindow.of(versions_df, key, versioning.order).annotate(
        {"before": previous_row(version_id, *tracked_columns)}
    )

    def build_change_struct(name: str) -> Column:
        old = col("before")[name]
        new = col(name)
        is_visible = lit(name not in hidden)
        return struct(
            lit(name).alias("column_name"),
            (~old.eqNullSafe(new)).alias("differs"),
            when(is_visible, old.cast("string")).alias("old_value"),
            when(is_visible, new.cast("string")).alias("new_value"),
        )

    return (
        lagged.rows.where(col("before").isNotNull())
        .select("*", inline(array(*map(build_change_struct, tracked_columns))))
        .where("differs")
        .select(
            version_id,
            "column_name",
            key,
            col("before")[version_id].alias("previous_id"),
            col(changed_at).alias("changed_at"),
            "old_value",
            "new_value",
        )
    )


def build_daily_snapshots(
    df: DataFrame, versioning: Versioning, first_day: date, last_day: date
) -> DataFrame:
    """Return each entity's state at the end of every UTC ``day`` in a range, forward-filled between changes.

    Versions are first reduced to one per entity and day, which bounds the window partition size even for hot keys.
    """
    changed_at = col(versioning.changed_at)
    daily_df = (
        df.where(changed_at < timestamp_literal(midnight(last_day + DAY)))
        .groupBy(
            versioning.key, greatest(utc_day(changed_at), lit(first_day)).alias("since")
        )
        .agg(
            max_by(_non_key_struct(df, versioning), versioning.recency()).alias("state")
        )
    )
    next_change = lead("since").over(
        Window.partitionBy(versioning.key).orderBy("since")
    )
    return daily_df.withColumn(
        "until", coalesce(date_sub(next_change, 1), lit(last_day))
    ).select(
        explode(sequence("since", "until")).alias("day"), versioning.key, "state.*"
    )


def reconcile(
    source_df: DataFrame,
    history_df: DataFrame,
    versioning: Versioning,
    compare_columns: Sequence[str],
) -> DataFrame:
    """Return the entities that differ between a source snapshot and the lake's latest state, with a ``finding``."""
    key = versioning.key
    changed_at = versioning.changed_at
    values = struct(changed_at, *compare_columns)
    latest_df = latest_state(
        history_df.select(key, *versioning.order, *compare_columns), versioning
    )
    source_row = col("at_source")
    lake_row = col("in_lake")
    finding = (
        when(lake_row.isNull(), "missing_in_lake")
        .when(source_row.isNull(), "deleted_at_source")
        .when(fields_differ(source_row, lake_row, [changed_at]), "date_differs")
        .when(fields_differ(source_row, lake_row, compare_columns), "silent_change")
    )
    return (
        source_df.select(key, values.alias("at_source"))
        .join(latest_df.select(key, values.alias("in_lake")), key, "full")
        .select(
            key,
            finding.alias("finding"),
            source_row[changed_at].alias("source_date"),
            lake_row[changed_at].alias("lake_date"),
        )
        .where(col("finding").isNotNull())
    )
