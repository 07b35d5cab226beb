"""Data quality checks. Each aggregates before shuffling, so heavily skewed values add no extra cost."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from lakeload.functions.text import clean_text, string_columns
from lakeload.operators.relational import aggregate_per_column, stack_tables
from lakeload.plans.columns import COLUMN_JOIN_KEYS


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.where(col(column).isNotNull()).groupBy(col(column).alias("value")).count()


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Check uniqueness: return each duplicated non-null value as a string, with its ``occurrences``."""
    return (
        _value_counts(df, column)
        .where(col("count") > 1)
        .select(
            lit(column).alias("column_name"),
            col("value").cast("string").alias("repeated_value"),
            col("count").alias("occurrences"),
        )
    )


def find_orphaned_values(
    df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Check referential integrity against ``parent_df``.

    Returns each non-null value missing from the parent as a string, with its ``row_count``.
    """
    parent_keys_df = parent_df.select(col(parent_column).alias("value")).distinct()
    orphans_df = _value_counts(df, column).join(parent_keys_df, "value", "left_anti")
    return orphans_df.select(
        lit(column).alias("column_name"),
        col("value").cast("string").alias("missing_value"),
        col("count").alias("row_count"),
    )


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Run a not-null check on several columns in one scan. Strings that a load would clean to null also fail."""
    text_columns = string_columns(df)
    counts = {
        name: {
            "total_rows": count("*"),
            "null_rows": count("*") - count(name),
            "blanked_rows": count(name)
            - count(clean_text(col(name)) if name in text_columns else name),
        }
        for name in columns
    }
    return aggregate_per_column(df, counts).withColumn(
        "passed", col("null_rows") + col("blanked_rows") == 0
    )


def count_required_column_nulls(
    tables: Mapping[tuple[str, str], DataFrame], dictionary_df: DataFrame
) -> DataFrame:
    """Run ``count_nulls`` on every column the sheets mark as required. ``tables`` is keyed by (schema, name)."""
    is_required = (col("required") == "REQUIRED") & col("table_name").isin(
        [name for _, name in tables]
    )
    required_columns = {
        tuple(row)
        for row in dictionary_df.where(is_required).select(*COLUMN_JOIN_KEYS).collect()
    }
    reports = {}
    for (schema, name), df in tables.items():
        columns = [
            column
            for column in df.columns
            if (schema, name, column) in required_columns
        ]
        reports[name] = (
            count_nulls(df, columns)
            if columns
            else count_nulls(df, df.columns).limit(0)
        )
    return stack_tables(reports)
