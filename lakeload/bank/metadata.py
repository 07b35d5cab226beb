"""Reports on the manifests, data dictionary sheets and catalogs that configure loads for all of the bank's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeload.bank.tables import open_tables
from lakeload.plans import columns
from lakeload.plans.columns import TABLE_JOIN_KEYS
from lakeload.plans.drift import build_drift_report
from lakeload.plans.manifests import build_manifest_tasks
from lakeload.plans.validation import validate_sheets


def manifest_task_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every table in every manifest with its schedule, enabled flag and destination."""
    tasks_df = build_manifest_tasks(open_tables(spark, data_dir)["table_manifest"])
    return tasks_df.drop("is_live", "dataset", "db_name", "encrypted")


_TASKS = """(
    SELECT manifest_name, entry_no::INT AS entry_no,
           CASE WHEN live THEN m.db_schema ELSE coalesce(e.db_schema, m.db_schema) END AS table_schema,
           e.name AS table_name, e.date_col,
           CASE WHEN live THEN '5 3 * * *' ELSE coalesce(e.schedule, m.schedule) END AS schedule,
           live OR e.status IS NOT DISTINCT FROM 'on' AS enabled,
           'dl__' || db_name || '__' || table_schema || '__' || e.name || '__dev' AS lake_table,
           CASE WHEN e.encryption THEN lake_table || '_keys' END AS key_table,
           live, coalesce(e.encryption, false) AS encrypted
    FROM (SELECT *, sheet_id IS NOT NULL AS live, unnest(entries) AS e, generate_subscripts(entries, 1) AS entry_no
          FROM table_manifest) m)"""

LOAD_TASKS_SQL = f"SELECT * EXCLUDE (live, encrypted) FROM {_TASKS}"


def catalog_type_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each loadable source column to its lake type."""
    return columns.map_catalog_types(open_tables(spark, data_dir)["source_catalog"])


# The mappings by column name and source type are duplicated here to check the job's own mappings independently.
MAPPED_CATALOG_SQL = """
SELECT table_schema, table_name, column_name, ordinal_position,
       coalesce(by_name.target, by_type.target, upper(udt_name)) AS data_type, description
FROM source_catalog
LEFT JOIN (VALUES ('logo_web', 'STRING'), ('bni_trx_id_va', 'NUMERIC')) by_name(column_name, target) USING (column_name)
LEFT JOIN (VALUES ('INT64', ['int2', 'int4', 'int8', 'bigserial']),
                  ('STRING', ['bytea', 'varchar', 'text', 'bpchar', 'json', 'jsonb', 'uuid', 'UUID', '_text']),
                  ('FLOAT64', ['float4', 'float8', 'numeric']),
                  ('TIMESTAMP', ['timestamp', 'timestamptz'])) by_type(target, names) ON list_contains(names, udt_name)
WHERE column_name NOT IN ('log_data', 'call_to_action')"""


def new_table_column_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each data dictionary column's type, type origin and encryption settings for a new lake table."""
    tables = open_tables(spark, data_dir)
    resolved_df = columns.resolve_columns(
        tables["data_dictionary"], tables["source_catalog"]
    )
    return resolved_df.select(
        *TABLE_JOIN_KEYS,
        "ordinal",
        "column_name",
        "plain_type",
        "type_origin",
        "stored_type",
        "key_column",
        "associated_column",
    )


COLUMN_PLAN_SQL = f"""
SELECT table_schema, table_name, ordinal, column_name, coalesce(nullif(c.data_type, ''), d.data_type) AS plain_type,
       CASE WHEN c.data_type <> '' THEN 'catalog' ELSE 'sheet' END AS type_origin,
       CASE WHEN pii = 'TRUE' THEN 'BYTES' ELSE plain_type END AS stored_type,
       CASE WHEN pii = 'TRUE'
           THEN first(encrypted_key) OVER (PARTITION BY table_schema, table_name, pii ORDER BY ordinal)
           END AS key_column,
       CASE WHEN pii = 'TRUE' THEN supported_key END AS associated_column
FROM data_dictionary d LEFT JOIN ({MAPPED_CATALOG_SQL}) c USING (table_schema, table_name, column_name)"""


def existing_table_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column-level schema drift between the live manifests' lake tables and the current data dictionary."""
    tables = open_tables(spark, data_dir)
    resolved_df = columns.resolve_columns(
        tables["data_dictionary"], tables["source_catalog"]
    )
    return build_drift_report(
        build_manifest_tasks(tables["table_manifest"]).where("is_live"),
        resolved_df,
        tables["lake_catalog"],
    )


TABLE_DRIFT_SQL = f"""
WITH planned AS (
    SELECT lake_table, column_name, arg_min(stored_type, ordinal) AS planned_type
    FROM {_TASKS} JOIN ({COLUMN_PLAN_SQL}) USING (table_schema, table_name)
    WHERE live AND lake_table IN (SELECT lake_table FROM lake_catalog) GROUP BY ALL),
existing AS (SELECT * FROM lake_catalog WHERE lake_table IN (SELECT lake_table FROM planned))
SELECT lake_table, column_name, planned_type, data_type AS lake_type, ordinal_position AS lake_position,
       CASE WHEN data_type IS NULL THEN 'new' WHEN planned_type IS NULL THEN 'missing'
            WHEN planned_type = data_type THEN 'matched' WHEN 'BYTES' IN (planned_type, data_type) THEN 'pii_changed'
            ELSE 'retyped' END AS drift
FROM planned FULL JOIN existing USING (lake_table, column_name)"""


def encryption_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the encryption key columns declared for each table's PII columns and flag the one that loads use."""
    return columns.get_key_columns(open_tables(spark, data_dir)["data_dictionary"])


KEY_COLUMNS_SQL = """
WITH named AS (
    SELECT table_schema, table_name, encrypted_key AS key_column, count(*) AS pii_columns,
           min(ordinal) AS first_ordinal, arg_min(column_name, ordinal) AS first_pii_column
    FROM data_dictionary WHERE pii = 'TRUE' GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY table_schema, table_name ORDER BY first_ordinal) = 1 AS is_table_key,
       (SELECT arg_min(data_type, ordinal) FROM data_dictionary d
        WHERE d.table_schema = named.table_schema AND d.table_name = named.table_name
          AND d.column_name = named.key_column) AS key_type
FROM named"""


def dictionary_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the live manifests' data dictionary sheets for errors that could break a load or expose data."""
    tables = open_tables(spark, data_dir)
    return validate_sheets(
        build_manifest_tasks(tables["table_manifest"]).where("is_live"),
        tables["data_dictionary"],
    )


SHEET_VALIDATION_SQL = f"""
WITH sheets AS (
    SELECT table_schema, table_name, list(column_name) AS listed,
           coalesce(list(column_name) FILTER (pii = 'TRUE'), []) AS personal,
           arg_min(encrypted_key, ordinal) FILTER (pii = 'TRUE') AS table_key
    FROM data_dictionary GROUP BY ALL),
checked AS (SELECT * FROM {_TASKS} LEFT JOIN sheets USING (table_schema, table_name) WHERE live),
found AS (
    SELECT table_schema, table_name, '' AS column_name, unnest([
        CASE WHEN listed IS NULL THEN 'no_sheet' END,
        CASE WHEN NOT list_contains(listed, 'row_loaded_ts') THEN 'no_load_stamp' END,
        CASE WHEN encrypted <> (len(personal) > 0) THEN 'flag_mismatch' END]) AS problem
    FROM checked
    UNION
    SELECT table_schema, table_name, column_name, unnest([
        CASE WHEN len([name FOR name IN listed IF name = column_name]) > 1 THEN 'repeated_column' END,
        CASE WHEN column_name IN ('log_data', 'call_to_action') THEN 'excluded_column' END,
        CASE WHEN pii NOT IN ('TRUE', 'FALSE') THEN 'odd_pii_flag' END,
        CASE WHEN pii = 'TRUE' AND (NOT list_contains(listed, encrypted_key) OR list_contains(personal, encrypted_key))
             THEN 'bad_key' END,
        CASE WHEN pii = 'TRUE' AND (NOT list_contains(listed, supported_key) OR list_contains(personal, supported_key))
             THEN 'bad_associated_column' END,
        CASE WHEN pii = 'TRUE' AND encrypted_key <> table_key THEN 'second_key' END])
    FROM checked JOIN data_dictionary USING (table_schema, table_name))
SELECT table_schema, table_name, problem, column_name FROM found WHERE problem IS NOT NULL"""


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per table, columns missing from the data dictionary (and so never loaded) or from the source."""
    tables = open_tables(spark, data_dir)
    return columns.check_sheet_coverage(
        tables["data_dictionary"], tables["source_catalog"]
    )


SHEET_COVERAGE_SQL = """
SELECT table_schema, table_name, count(in_source) AS source_columns, count(in_sheet) AS listed_columns,
       coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (in_sheet IS NULL), '') AS unlisted,
       coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (in_source IS NULL), '') AS not_in_source
FROM (SELECT DISTINCT table_schema, table_name, column_name, true AS in_source FROM source_catalog)
FULL JOIN (SELECT DISTINCT table_schema, table_name, column_name, true AS in_sheet FROM data_dictionary)
    USING (table_schema, table_name, column_name)
WHERE column_name NOT IN ('row_loaded_ts', 'log_data', 'call_to_action') GROUP BY ALL"""
