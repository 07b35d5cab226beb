"""Merge source extracts and snapshots into a current-state table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, when

from lakeload.functions.clock import timestamp_literal
from lakeload.operators.relational import fields_differ
from lakeload.operators.versions import Versioning, latest_state
from lakeload.storage.current import CurrentTable


def upsert_versions(
    table: CurrentTable, versions_df: DataFrame, versioning: Versioning
) -> None:
    """Upsert the latest version of each key. Idempotent and independent of arrival order."""
    latest_df = latest_state(versions_df.dropna(subset=[versioning.key]), versioning)
    table.upsert(latest_df, versioning.order)


def _with_merge_action(df: DataFrame, action: str) -> DataFrame:
    return df.withColumns(
        {"deleted_at": lit(None).cast("timestamp"), "merge_action": lit(action)}
    )


def init_snapshot_table(table: CurrentTable, df: DataFrame) -> None:
    """Write ``df``, which has one row per key, as the baseline for ``merge_snapshot``."""
    table.publish(_with_merge_action(df, "keep"))


def merge_snapshot(
    table: CurrentTable, snapshot_df: DataFrame, snapshot_time: datetime
) -> None:
    """Sync the table with a full source snapshot in a single commit.

    Rows missing from the source are soft-deleted: they keep their values and get ``deleted_at``. ``merge_action``
    records a row's last change: 'insert', 'update', 'delete', or 'keep' if it never changed. Rows that already
    match are left as is, so the merge is idempotent.
    """
    compare_columns = snapshot_df.drop(table.key).columns

    def merge_row(old: Column, new: Column) -> Column:
        was_active = old.isNotNull() & old["deleted_at"].isNull()
        deleted = old.withField(
            "deleted_at", timestamp_literal(snapshot_time)
        ).withField("merge_action", lit("delete"))
        return (
            when(~was_active, coalesce(new, old))
            .when(new.isNull(), deleted)
            .when(
                fields_differ(old, new, compare_columns),
                new.withField("merge_action", lit("update")),
            )
            .otherwise(old)
        )

    table.merge(_with_merge_action(snapshot_df, "insert"), merge_row)
