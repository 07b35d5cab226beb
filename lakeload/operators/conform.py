"""Conform extracted rows to the schema of their table plan and flag invalid rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    lit,
    map_from_arrays,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import StringType

from lakeload.functions.casts import is_always_convertible, convert, to_text
from lakeload.functions.text import clean_strings, clean_text
from lakeload.names import BAD_COLUMNS, LOADED_AT, RAW_VALUES, REJECT_REASON
from lakeload.plans.table_plan import ColumnPlan, PlanError, TablePlan


def clean_and_cast(df: DataFrame, column: ColumnPlan) -> Column:
    """Clean and cast a single source column as a load would, without encrypting it."""
    value = col(column.name)
    source_type = df.schema[column.name].dataType
    return convert(
        clean_text(value) if isinstance(source_type, StringType) else value,
        source_type,
        column.plain_type,
    )


def fallible_columns(df: DataFrame, plan: TablePlan) -> list[str]:
    """Return the sorted names of the planned columns whose cast can fail."""
    schema = df.schema
    return sorted(
        c.name
        for c in plan.columns
        if not is_always_convertible(schema[c.name].dataType, c.plain_type)
    )


def conform(df: DataFrame, plan: TablePlan) -> DataFrame:
    """Select, clean and cast the planned columns, keeping the load timestamp if present. Requires no shuffle.

    If the plan can reject rows, three validation columns are appended, all null for valid rows: ``reject_reason``
    ('invalid_value' or 'null_key'), ``bad_columns`` (the columns that failed to cast and were set to null) and
    ``raw_values`` (the source values of all non-PII columns, as strings).
    """
    missing_columns = [name for name in plan.names if name not in df.columns]
    if missing_columns:
        raise PlanError(
            f"The source lacks columns that its sheet lists: {', '.join(missing_columns)}."
        )
    source_types = {field.name: field.dataType for field in df.schema}
    audit_columns = [LOADED_AT] if LOADED_AT in df.columns else []
    casts = {
        c.name: convert(col(c.name), source_types[c.name], c.plain_type)
        for c in plan.columns
    }
    columns_to_check = fallible_columns(df, plan)
    if not columns_to_check and not plan.key_column:
        return clean_strings(df.select(*audit_columns, *plan.names)).withColumns(casts)

    non_pii_columns = [column.name for column in plan.columns if not column.is_personal]
    cleaned_df = clean_strings(
        df.select(
            *audit_columns, *plan.names, struct(*non_pii_columns).alias("_source")
        )
    )
    typed_df = cleaned_df.withColumns(
        {
            **casts,
            **{f"_had_{name}": col(name).isNotNull() for name in columns_to_check},
        }
    )

    cast_failures = [
        when(col(f"_had_{name}") & col(name).isNull(), name)
        for name in columns_to_check
    ]
    reject_reason = when(col(BAD_COLUMNS).isNotNull(), "invalid_value")
    if plan.key_column:
        reject_reason = reject_reason.when(col(plan.key_column).isNull(), "null_key")
    raw_strings = array(
        *[to_text(col("_source")[name], source_types[name]) for name in non_pii_columns]
    )
    raw_values = when(
        reject_reason.isNotNull(), map_from_arrays(lit(non_pii_columns), raw_strings)
    )
    return typed_df.withColumn(
        BAD_COLUMNS, nullif(concat_ws(",", *cast_failures), lit(""))
    ).select(
        *audit_columns,
        *plan.names,
        reject_reason.alias(REJECT_REASON),
        BAD_COLUMNS,
        raw_values.alias(RAW_VALUES),
    )


def has_validation_columns(conformed_df: DataFrame) -> bool:
    """Return whether the output of ``conform`` has validation columns."""
    return REJECT_REASON in conformed_df.columns


def accepted_rows(conformed_df: DataFrame) -> DataFrame:
    """Return the valid rows from the output of ``conform``, without the validation columns."""
    if not has_validation_columns(conformed_df):
        return conformed_df
    return conformed_df.where(col(REJECT_REASON).isNull()).drop(
        REJECT_REASON, BAD_COLUMNS, RAW_VALUES
    )


def rejected_rows(conformed_df: DataFrame, plan: TablePlan) -> DataFrame:
    """Return the rejected rows without their PII columns. The input must satisfy ``has_validation_columns``."""
    pii_columns = [column.name for column in plan.columns if column.is_personal]
    return conformed_df.where(col(REJECT_REASON).isNotNull()).drop(*pii_columns)
