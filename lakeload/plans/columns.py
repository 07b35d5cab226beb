"""Resolve lake table columns from the manually maintained data dictionary sheets and the source catalog.

The sheet defines the columns, their order and their PII flags; the catalog supplies the type where available.
Windows and collected lists span a single table's columns, so the source database's column limit bounds their size.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    min_by,
    nullif,
    sort_array,
    upper,
    when,
)

from lakeload.functions.casts import ENCRYPTED_TYPE
from lakeload.names import LOADED_AT
from lakeload.operators.relational import union_all

TABLE_JOIN_KEYS = ["table_schema", "table_name"]
COLUMN_JOIN_KEYS = [*TABLE_JOIN_KEYS, "column_name"]

# PostgreSQL type names grouped by target lake type. Unlisted names are upper-cased.
SOURCE_TYPES = {
    "INT64": ("int2", "int4", "int8", "bigserial"),
    "STRING": (
        "bytea",
        "varchar",
        "text",
        "bpchar",
        "json",
        "jsonb",
        "uuid",
        "UUID",
        "_text",
    ),
    "FLOAT64": ("float4", "float8", "numeric"),
    "TIMESTAMP": ("timestamp", "timestamptz"),
}
# Type overrides by column name: an image stored as text, and a transfer number that exceeds double precision.
COLUMN_TYPE_OVERRIDES = {"logo_web": "STRING", "bni_trx_id_va": "NUMERIC"}
# Large columns that are never extracted.
EXCLUDED_COLUMNS = ("log_data", "call_to_action")


@dataclass(frozen=True)
class ColumnRules:
    """Global type overrides and exclusions, applied to the catalog by column name."""

    overrides: Mapping[str, str] = field(
        default_factory=COLUMN_TYPE_OVERRIDES.copy, hash=False
    )
    hidden: tuple[str, ...] = EXCLUDED_COLUMNS


DEFAULT_RULES = ColumnRules()


def is_personal() -> Column:
    """Return whether a sheet row is flagged as PII to encrypt. The flag must be exactly 'TRUE'."""
    return col("pii") == "TRUE"


def table_key() -> Column:
    """Return the table's encryption key column, taken from the first PII row of its sheet."""
    return min_by("encrypted_key", when(is_personal(), col("ordinal"))).over(
        Window.partitionBy(*TABLE_JOIN_KEYS)
    )


def lake_type(
    column_name: Column, source_type: Column, rules: ColumnRules = DEFAULT_RULES
) -> Column:
    """Map a source column to its lake type. Column name overrides take precedence over the source type."""
    by_name = [
        when(column_name == name, target) for name, target in rules.overrides.items()
    ]
    by_type = [
        when(source_type.isin(*names), target) for target, names in SOURCE_TYPES.items()
    ]
    return coalesce(*by_name, *by_type, upper(source_type))


def map_catalog_types(
    catalog_df: DataFrame, rules: ColumnRules = DEFAULT_RULES
) -> DataFrame:
    """Filter excluded columns out of the catalog and replace each source type with a lake ``data_type``."""
    data_type = lake_type(col("column_name"), col("udt_name"), rules)
    return catalog_df.where(~col("column_name").isin(list(rules.hidden))).select(
        *COLUMN_JOIN_KEYS,
        "ordinal_position",
        data_type.alias("data_type"),
        "description",
    )


def resolve_columns(
    dictionary_df: DataFrame,
    catalog_df: DataFrame | None,
    rules: ColumnRules = DEFAULT_RULES,
) -> DataFrame:
    """Add the plaintext type, stored type, type origin and encryption settings to each sheet row.

    A non-empty catalog comment overrides the sheet's ``description``.
    """
    catalog_aliases = {"catalog_type": "data_type", "catalog_comment": "description"}
    if catalog_df is None:
        enriched_df = dictionary_df.withColumns(
            dict.fromkeys(catalog_aliases, lit(None).cast("string"))
        )
    else:
        catalog_columns = [
            nullif(column, lit("")).alias(name)
            for name, column in catalog_aliases.items()
        ]
        enriched_df = dictionary_df.join(
            map_catalog_types(catalog_df, rules).select(
                *COLUMN_JOIN_KEYS, *catalog_columns
            ),
            COLUMN_JOIN_KEYS,
            "left",
        )
    plain_type = coalesce("catalog_type", "data_type")
    return enriched_df.withColumns(
        {
            "plain_type": plain_type,
            "type_origin": when(col("catalog_type").isNull(), "sheet").otherwise(
                "catalog"
            ),
            "stored_type": when(is_personal(), ENCRYPTED_TYPE).otherwise(plain_type),
            "key_column": when(is_personal(), table_key()),
            "associated_column": when(is_personal(), col("supported_key")),
            "description": coalesce("catalog_comment", "description"),
        }
    ).drop(*catalog_aliases)


def get_key_columns(dictionary_df: DataFrame) -> DataFrame:
    """Return each key column referenced by a sheet's PII rows, with its declared type and an ``is_table_key`` flag."""
    key_columns_df = (
        dictionary_df.where(is_personal())
        .groupBy(*TABLE_JOIN_KEYS, col("encrypted_key").alias("key_column"))
        .agg(
            count("*").alias("pii_columns"),
            F.min("ordinal").alias("first_ordinal"),
            min_by("column_name", "ordinal").alias("first_pii_column"),
        )
    )
    types_df = dictionary_df.groupBy(
        *TABLE_JOIN_KEYS, col("column_name").alias("key_column")
    ).agg(min_by("data_type", "ordinal").alias("key_type"))
    is_first = col("first_ordinal") == F.min("first_ordinal").over(
        Window.partitionBy(*TABLE_JOIN_KEYS)
    )
    return key_columns_df.withColumn("is_table_key", is_first).join(
        types_df, [*TABLE_JOIN_KEYS, "key_column"], "left"
    )


def check_sheet_coverage(
    dictionary_df: DataFrame, catalog_df: DataFrame, rules: ColumnRules = DEFAULT_RULES
) -> DataFrame:
    """Report, per table, source columns missing from the sheet and sheet columns missing from the source."""
    combined_df = union_all(
        [
            catalog_df.select(*COLUMN_JOIN_KEYS, lit(True).alias("from_source")),
            dictionary_df.select(*COLUMN_JOIN_KEYS, lit(False).alias("from_source")),
        ]
    )
    coverage_df = (
        combined_df.where(~col("column_name").isin(LOADED_AT, *rules.hidden))
        .groupBy(*COLUMN_JOIN_KEYS)
        .agg(
            bool_or("from_source").alias("in_source"),
            bool_or(~col("from_source")).alias("in_sheet"),
        )
    )

    def collect_missing_names(flag_column: str) -> Column:
        return array_join(
            sort_array(collect_list(when(~col(flag_column), col("column_name")))), ","
        )

    return coverage_df.groupBy(*TABLE_JOIN_KEYS).agg(
        count_if("in_source").alias("source_columns"),
        count_if("in_sheet").alias("listed_columns"),
        collect_missing_names("in_sheet").alias("unlisted"),
        collect_missing_names("in_source").alias("not_in_source"),
    )
