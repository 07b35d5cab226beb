"""Data quality checks and profiling for the bank's source tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakeload.bank import sql
from lakeload.bank.tables import DEVICES, REQUESTS, SOURCES, open_tables
from lakeload.operators.relational import stack_tables
from lakeload.quality import checks, profiles

# Table name -> column expected to uniquely identify a row.
ID_COLUMNS = {
    "activity_request": "id",
    "device_info": "id",
    "donation_payment": "id",
    "account_info": "account_ref",
    "lake_account_keys": "key_id",
}
# Child table -> (foreign key column, parent table). The column has the same name in both tables.
FOREIGN_KEYS = {
    "activity_request": ("user_id", "user_login_history"),
    "device_info": ("user_id", "user_login_history"),
    "account_info": ("user_id", "user_login_history"),
    "donation_payment": ("account_ref", "account_info"),
}


def _union_source_reports(
    spark: SparkSession, data_dir: str, build_report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    tables = open_tables(spark, data_dir)
    return stack_tables(
        {spec.table: build_report(tables[spec.table]) for spec in SOURCES}
    )


def _unpivot_sql(table: str) -> str:
    """Build SQL that unpivots a table to one row per cell, with the value as a string and the column's type."""
    return f"""
        SELECT '{table}' AS table_name, column_name, cell.text, cell.type
        FROM (UNPIVOT (SELECT {{'text': COLUMNS(*)::VARCHAR, 'type': typeof(COLUMNS(*))}} FROM {table})
              ON COLUMNS(*) INTO NAME column_name VALUE cell)"""


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate IDs in each table."""
    tables = open_tables(spark, data_dir)
    return stack_tables(
        {
            name: checks.find_duplicate_values(tables[name], column)
            for name, column in ID_COLUMNS.items()
        }
    )


DUPLICATE_IDS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS repeated_value,
           count(*) AS occurrences
    FROM {table} GROUP BY {column} HAVING count({column}) > 1"""
    for table, column in ID_COLUMNS.items()
)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each column marked as required in the data dictionary will be non-null after loading."""
    tables = open_tables(spark, data_dir)
    sources = {(spec.schema, spec.table): tables[spec.table] for spec in SOURCES}
    return checks.count_required_column_nulls(sources, tables["data_dictionary"])


_UNPIVOTED_SOURCES = "({})".format(
    " UNION ALL ".join(_unpivot_sql(spec.table) for spec in SOURCES)
)

REQUIRED_COLUMNS_SQL = f"""
SELECT table_name, column_name, count(*) AS total_rows, count(*) - count(text) AS null_rows,
       count(text) FILTER (type = 'VARCHAR' AND {sql.clean("text")} IS NULL) AS blanked_rows,
       null_rows + blanked_rows = 0 AS passed
FROM {_UNPIVOTED_SOURCES} SEMI JOIN (
    SELECT * FROM data_dictionary
    WHERE required = 'REQUIRED' AND (table_schema, table_name) IN {tuple((s.schema, s.table) for s in SOURCES)}
) USING (table_name, column_name) GROUP BY 1, 2"""


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user and account foreign keys that have no match in their parent table."""
    tables = open_tables(spark, data_dir)
    return stack_tables(
        {
            name: checks.find_orphaned_values(
                tables[name], column, tables[parent], column
            )
            for name, (column, parent) in FOREIGN_KEYS.items()
        }
    )


ORPHAN_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS missing_value, count(*) AS row_count
    FROM {table} ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL GROUP BY {column}"""
    for table, (column, parent) in FOREIGN_KEYS.items()
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for each column of the request log, as input for its data dictionary."""
    return profiles.profile_columns(open_tables(spark, data_dir)[REQUESTS.table])


REQUEST_PROFILE_SQL = f"""
WITH counted AS (
    SELECT column_name, text, CASE type WHEN 'VARCHAR' THEN length(text) END::INT AS width, count(*) AS size
    FROM ({_unpivot_sql("activity_request")}) GROUP BY ALL)
SELECT column_name, sum(size)::BIGINT AS total_rows, coalesce(sum(size) FILTER (text IS NULL), 0)::BIGINT AS null_rows,
       count(text) AS distinct_values, coalesce(max(size) FILTER (text IS NOT NULL), 0) AS top_count,
       min(width) AS min_length, max(width) AS max_length
FROM counted GROUP BY 1"""


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each source string column that load-time cleaning would change."""
    return _union_source_reports(spark, data_dir, profiles.profile_string_cleaning)


CLEANING_IMPACT_SQL = f"""
SELECT table_name, column_name, count(*) - count(text) AS already_null, count(text) - count(tidy) AS blanked,
       count(*) FILTER (tidy <> text) AS flattened, count(*) FILTER (tidy = text) AS unchanged
FROM (SELECT *, {sql.clean("text")} AS tidy FROM {_UNPIVOTED_SOURCES} WHERE type = 'VARCHAR') GROUP BY ALL"""


def staging_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer data types for the device export's string columns, using all values rather than a sample."""
    return profiles.infer_text_types(open_tables(spark, data_dir)[DEVICES.table])


INFERRED_TYPES_SQL = rf"""
SELECT column_name,
       CASE WHEN tidy SIMILAR TO '[+-]?\d{{1,18}}' THEN 'INT64'
            WHEN tidy SIMILAR TO '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?' THEN 'FLOAT64'
            WHEN lower(tidy) IN ('true', 'false') THEN 'BOOL'
            WHEN tidy SIMILAR TO '\d\d\d\d-\d\d-\d\d' THEN 'DATE'
            WHEN tidy SIMILAR TO '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{{1,6}})?' THEN 'TIMESTAMP'
            ELSE 'STRING' END AS kind,
       count(*) AS cells, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, kind) = 1 AS is_inferred
FROM (SELECT *, {sql.clean("text")} AS tidy FROM ({_unpivot_sql("device_info")}) WHERE type = 'VARCHAR')
WHERE tidy IS NOT NULL GROUP BY 1, 2"""


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each source column, to help choose key and split columns."""
    return _union_source_reports(spark, data_dir, profiles.estimate_distinct)


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_fraction: float = 0.01
) -> DataFrame:
    """Find users with at least ``min_fraction`` of all requests, who may need exclusion or special handling."""
    return profiles.find_frequent_values(
        open_tables(spark, data_dir)[REQUESTS.table], "user_id", min_fraction
    )
