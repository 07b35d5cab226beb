"""Detect schema drift between the dictionary sheets and existing lake tables. Columns are matched by name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, min_by, when
from pyspark.sql.types import BinaryType, StructType

from lakeload.functions.casts import ENCRYPTED_TYPE
from lakeload.operators.sealing import EncryptionSpec
from lakeload.plans.columns import TABLE_JOIN_KEYS
from lakeload.plans.table_plan import PlanError


@dataclass(frozen=True)
class SchemaDrift:
    """Non-breaking schema changes: columns only in the plan (``new``) or only in the table (``missing``)."""

    new: tuple[str, ...] = ()
    missing: tuple[str, ...] = ()


def check_schema_drift(planned: StructType, stored: StructType) -> SchemaDrift:
    """Compare one table with its plan. A changed type or personal-data flag raises ``PlanError``."""
    conflicts = []
    for name in (name for name in planned.names if name in stored.names):
        planned_type = planned[name].dataType
        stored_type = stored[name].dataType
        if planned_type != stored_type:
            change = (
                "personal-data flag"
                if BinaryType() in (planned_type, stored_type)
                else "type"
            )
            conflicts.append(
                f"{name} changed its {change} ({stored_type.simpleString()} to {planned_type.simpleString()})"
            )
    if conflicts:
        raise PlanError(
            f"The plan does not fit the existing table: {'; '.join(conflicts)}."
        )
    return SchemaDrift(
        new=tuple(name for name in planned.names if name not in stored.names),
        missing=tuple(name for name in stored.names if name not in planned.names),
    )


def merge_encryption_specs(
    planned: EncryptionSpec | None, stored: EncryptionSpec | None
) -> EncryptionSpec | None:
    """Merge the planned and stored encryption specs into one that covers both existing and new loads.

    Raises ``PlanError`` if a key or associated-data column changed, as existing data could no longer be decrypted.
    """
    if not planned or not stored:
        return planned or stored
    new_columns = tuple(
        column for column in planned.columns if column not in stored.columns
    )
    if planned.key_column != stored.key_column or any(
        column.name in stored.names for column in new_columns
    ):
        raise PlanError(
            f"The table is encrypted as {stored}, but the plan asks for {planned}."
        )
    return EncryptionSpec(stored.key_column, stored.columns + new_columns)


def build_drift_report(
    tasks_df: DataFrame, resolved_columns_df: DataFrame, lake_catalog_df: DataFrame
) -> DataFrame:
    """Report the ``drift`` status of each column, for tasks that have both a sheet and a lake table."""
    planned_df = (
        tasks_df.select(*TABLE_JOIN_KEYS, "lake_table")
        .distinct()
        .join(resolved_columns_df, TABLE_JOIN_KEYS)
        .groupBy("lake_table", "column_name")
        .agg(min_by("stored_type", "ordinal").alias("planned_type"))
    )
    stored_df = lake_catalog_df.select(
        "lake_table",
        "column_name",
        col("data_type").alias("lake_type"),
        col("ordinal_position").alias("lake_position"),
    )
    planned_type = col("planned_type")
    stored_type = col("lake_type")
    drift = (
        when(stored_type.isNull(), "new")
        .when(planned_type.isNull(), "missing")
        .when(planned_type == stored_type, "matched")
        .when(
            (planned_type == ENCRYPTED_TYPE) | (stored_type == ENCRYPTED_TYPE),
            "pii_changed",
        )
        .otherwise("retyped")
    )
    table_window = Window.partitionBy("lake_table")
    has_both_schemas = (count(planned_type).over(table_window) > 0) & (
        count(stored_type).over(table_window) > 0
    )
    joined_df = planned_df.join(stored_df, ["lake_table", "column_name"], "full")
    return joined_df.withColumn("drift", when(has_both_schemas, drift)).dropna(
        subset=["drift"]
    )
