"""Flatten table manifests into one load specification per table.

Manifests with a ``sheet_id`` use the live format: all tables are loaded incrementally each day by change date.
Those without use the legacy format: tables are loaded in full, can be disabled, and may override the
manifest's schema and schedule.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    posexplode,
    when,
)

from lakeload.plans.schedule import DAILY_CRON

LAKE_TABLE_PATTERN = "dl__%s__%s__%s__dev"
KEY_TABLE_SUFFIX = "_keys"


@dataclass(frozen=True)
class TableSpec:
    """Load settings for a source table. A table without a ``date_column`` gets a full load.

    ``encrypted`` is validated against the table's sheet; None defers to the sheet. ``barred_ids`` maps a
    column to a denylist of values that must never be loaded. With an ``arrival_column``, a load extracts only
    the rows visible at its load time, regardless of when it actually runs. Database reads are partitioned by
    ``split_column``, if set, instead of the change date.
    """

    database: str
    schema: str
    table: str
    date_column: str | None = None
    encrypted: bool | None = None
    barred_ids: Mapping[str, Collection] = field(default_factory=dict, hash=False)
    arrival_column: str | None = None
    split_column: str | None = None

    def __post_init__(self) -> None:
        missing = [
            name for name in ("database", "schema", "table") if not getattr(self, name)
        ]
        if missing:
            raise ValueError(f"A table to load needs a {' and a '.join(missing)}.")

    @property
    def lake_table(self) -> str:
        """Name of the history table in the lake."""
        return LAKE_TABLE_PATTERN % (self.database, self.schema, self.table)


def build_manifest_tasks(manifests_df: DataFrame) -> DataFrame:
    """Return one row per manifest entry, with defaults, overrides and target names resolved."""
    is_live = col("sheet_id").isNotNull()

    def resolve_override(name: str) -> Column:
        return coalesce(col("entry")[name], col(name))

    tasks_df = manifests_df.select(
        "*", posexplode("entries").alias("index", "entry")
    ).select(
        "manifest_name",
        (col("index") + 1).alias("entry_no"),
        is_live.alias("is_live"),
        "dataset",
        "db_name",
        when(is_live, col("db_schema"))
        .otherwise(resolve_override("db_schema"))
        .alias("table_schema"),
        col("entry.name").alias("table_name"),
        col("entry.date_col").alias("date_col"),
        when(is_live, DAILY_CRON)
        .otherwise(resolve_override("schedule"))
        .alias("schedule"),
        (is_live | col("entry.status").eqNullSafe("on")).alias("enabled"),
        col("entry.encryption").eqNullSafe(True).alias("encrypted"),
    )
    name_parts = ["db_name", "table_schema", "table_name"]
    lake_table = when(
        concat(*name_parts).isNotNull(), format_string(LAKE_TABLE_PATTERN, *name_parts)
    )
    key_table = when(col("encrypted"), concat(lake_table, lit(KEY_TABLE_SUFFIX)))
    return tasks_df.withColumns({"lake_table": lake_table, "key_table": key_table})
