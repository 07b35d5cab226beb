"""Validation rules for dictionary sheets, shared by the full audit and the pre-load check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    array_except,
    bool_or,
    col,
    collect_set,
    count,
    explode,
    lit,
    when,
)

from lakeload.names import LOADED_AT
from lakeload.operators.relational import names_where, union_all
from lakeload.plans.columns import (
    DEFAULT_RULES,
    TABLE_JOIN_KEYS,
    COLUMN_JOIN_KEYS,
    ColumnRules,
    is_personal,
    table_key,
)

# Row-level issues that fail a load. All others are logged as warnings.
BLOCKING_ISSUES = frozenset(
    {"repeated_column", "excluded_column", "bad_key", "bad_associated_column"}
)


def with_validation_issues(
    dictionary_df: DataFrame, rules: ColumnRules = DEFAULT_RULES
) -> DataFrame:
    """Add a ``problems`` array listing the validation issues of each sheet row.

    Key and associated-data columns must be listed in the sheet and unencrypted, because decryption needs them.
    """
    table_window = Window.partitionBy(*TABLE_JOIN_KEYS)
    column_name = col("column_name")
    listed_columns = collect_set(column_name).over(table_window)
    pii_columns = collect_set(when(is_personal(), column_name)).over(table_window)
    annotated_df = dictionary_df.withColumns(
        {
            "_clear_columns": array_except(listed_columns, pii_columns),
            "_table_key": table_key(),
            "_listings": count("*").over(Window.partitionBy(*COLUMN_JOIN_KEYS)),
        }
    )

    def is_invalid_reference(reference_column: str) -> Column:
        return is_personal() & ~array_contains("_clear_columns", col(reference_column))

    issue_conditions = {
        "repeated_column": col("_listings") > 1,
        "excluded_column": column_name.isin(list(rules.hidden)),
        "odd_pii_flag": ~col("pii").isin("TRUE", "FALSE"),
        "bad_key": is_invalid_reference("encrypted_key"),
        "bad_associated_column": is_invalid_reference("supported_key"),
        "second_key": is_personal() & (col("encrypted_key") != col("_table_key")),
    }
    return annotated_df.select(
        *dictionary_df.columns, names_where(issue_conditions).alias("problems")
    )


def validate_sheets(
    tasks_df: DataFrame, dictionary_df: DataFrame, rules: ColumnRules = DEFAULT_RULES
) -> DataFrame:
    """Return every ``problem`` in the sheets the manifest tasks need. ``column_name`` is '' for table-level issues."""
    sheets_df = dictionary_df.groupBy(*TABLE_JOIN_KEYS).agg(
        bool_or(col("column_name") == LOADED_AT).alias("stamped"),
        bool_or(is_personal()).alias("personal"),
    )
    issue_conditions = {
        "no_sheet": col("stamped").isNull(),
        "no_load_stamp": ~col("stamped"),
        "flag_mismatch": col("encrypted") != col("personal"),
    }
    table_issues_df = tasks_df.join(sheets_df, TABLE_JOIN_KEYS, "left").select(
        *TABLE_JOIN_KEYS,
        explode(names_where(issue_conditions)).alias("problem"),
        lit("").alias("column_name"),
    )
    row_issues_df = with_validation_issues(
        dictionary_df.join(tasks_df, TABLE_JOIN_KEYS, "left_semi"), rules
    ).select(*TABLE_JOIN_KEYS, explode("problems").alias("problem"), "column_name")
    return union_all([table_issues_df, row_issues_df]).distinct()
