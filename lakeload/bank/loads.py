"""Ingestion jobs for the bank's source tables. Each job reads its result back from storage."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, replace, translate, trim, when

from lakeload.bank import sql
from lakeload.bank.tables import (
    ACCOUNT_ENCRYPTION,
    ACCOUNTS,
    DEVICES,
    LAST_DAY,
    LOGINS,
    PAYMENTS,
    REQUESTS,
    RUN_DATE,
    SOURCES,
    import_accounts,
    open_tables,
    build_table_plan,
)
from lakeload.functions.clock import HOUR
from lakeload.jobs.adoption import import_table, get_catalog_schema
from lakeload.jobs.manifest_load import ManifestLoad
from lakeload.jobs.table_load import TableLoad
from lakeload.jobs.writer import LoadOptions
from lakeload.names import BAD_COLUMNS, BATCH_ID, KEY_ID, LOAD_DATE, LOADED_AT
from lakeload.operators.encryption import decrypt_columns
from lakeload.plans.manifests import TableSpec
from lakeload.plans.schedule import DAILY_SCHEDULE
from lakeload.plans.table_plan import plan_table
from lakeload.sources.folder import TableFolder
from lakeload.storage.lake import Lake

MONTH_END_LOAD = DAILY_SCHEDULE.load_time(LAST_DAY)
FIRST_MISSED_RUN = date(2024, 1, 8)
# Backfills and full loads are much larger than a nightly run, so use direct writes where possible to write rows only once.
BULK_LOAD_OPTIONS = LoadOptions(direct=True)


def _create_table_load(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    options: LoadOptions | None = None,
) -> TableLoad:
    tables = open_tables(spark, data_dir)
    return TableLoad(
        Lake.scratch(spark),
        tables,
        spec,
        build_table_plan(tables, spec),
        options=options,
    )


def daily_plain_load(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load the request log (no PII) for one run date and return the lake table."""
    load = _create_table_load(spark, data_dir, REQUESTS)
    load.run_date(run_date)
    return load.writer.history().drop(BATCH_ID)


LOADED_REQUESTS_SQL = f"""
SELECT TIMESTAMP '2024-01-16 03:05:00' AS row_loaded_ts, id, user_id, {sql.clean_columns("activity_type", "channel")},
       http_status::BIGINT AS http_status, duration_ms::BIGINT AS duration_ms, {sql.clean_columns("note")}, request_date,
       DATE '2024-01-16' AS load_date
FROM {sql.REQUESTS} WHERE {sql.in_window("request_date")}"""


def daily_encrypted_load(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load login records for one run date with per-user encryption keys, then decrypt them with the stored keys.

    ``email_bytes`` is the size of the encrypted email address, including the nonce and authentication tag.
    """
    load = _create_table_load(spark, data_dir, LOGINS)
    load.run_date(run_date)
    encrypted_df = load.writer.history().withColumn("email_bytes", length("email"))
    decrypted_df = decrypt_columns(
        encrypted_df, load.table.keys.read(), load.writer.plan.sealing
    )
    pii_columns = load.writer.plan.sealing.names
    return decrypted_df.select(
        "id",
        LOADED_AT,
        "user_id",
        KEY_ID,
        *pii_columns,
        "status",
        "update_date",
        "email_bytes",
    )


LOADED_LOGINS_SQL = f"""
SELECT id, TIMESTAMP '2024-01-16 03:05:00' AS row_loaded_ts, user_id, user_id || '#1705374300000000' AS key_id,
       {sql.clean_columns("email", "phone", "full_name")}, birth_date, {sql.clean_columns("status")}, update_date,
       (strlen({sql.clean("logins.email")}) + 28)::INT AS email_bytes
FROM {sql.LOGINS} logins WHERE {sql.in_window("update_date")} AND user_id IS NOT NULL"""


def daily_typed_load(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load payments for one run date, converting decimal, binary and array columns to their lake types."""
    load = _create_table_load(spark, data_dir, PAYMENTS)
    load.run_date(run_date)
    history_df = load.writer.history()
    return history_df.select("id", *history_df.drop("id", LOAD_DATE, BATCH_ID).columns)


LOADED_PAYMENTS_SQL = f"""
SELECT id, TIMESTAMP '2024-01-16 03:05:00' AS row_loaded_ts, {sql.clean_columns("account_ref", "agency_code", "pay_method")},
       amount::DOUBLE AS amount, bni_trx_id_va::DECIMAL(38, 9) AS bni_trx_id_va, hex(signature) AS signature,
       to_json(tags)::VARCHAR AS tags, {sql.clean_columns("detail_json")}, is_anonymous, {sql.clean_columns("status")}, due_on,
       updated_date
FROM {sql.PAYMENTS} WHERE {sql.in_window("updated_date")}"""


def text_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the all-string device export using its data dictionary types; return loaded and quarantined rows.

    ``bad_columns`` is null for loaded rows and lists the columns that failed to cast for quarantined rows.
    """
    load = _create_table_load(spark, data_dir, DEVICES, LoadOptions(check_counts=True))
    load.whole_table(MONTH_END_LOAD)
    return load.writer.stored_rows([MONTH_END_LOAD]).select(
        *load.writer.plan.names, BAD_COLUMNS
    )


def _typed_devices_sql(source_sql: str) -> str:
    string_columns = (
        "device_ref",
        "model_name",
        "os_level",
        "storage_gb",
        "is_rooted",
        "installed_on",
        "last_seen",
    )
    return rf"""
WITH typed AS (
    SELECT *,
        CASE WHEN os_level SIMILAR TO '[+-]?\d+(\.\d+)?'
             THEN try_cast(try_cast(os_level AS DECIMAL(38, 0)) AS BIGINT) END AS level,
        CASE WHEN storage_gb SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
             AND isfinite(try_cast(storage_gb AS DOUBLE)) THEN try_cast(storage_gb AS DOUBLE) END AS gigabytes,
        CASE lower(is_rooted) WHEN 'true' THEN true WHEN 'false' THEN false END AS rooted,
        CASE WHEN installed_on SIMILAR TO '\d\d\d\d-\d\d-\d\d' THEN try_cast(installed_on AS DATE) END AS since,
        CASE WHEN last_seen SIMILAR TO '\d\d\d\d-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{{1,6}})?'
             THEN try_cast(last_seen AS TIMESTAMP) END AS seen
    FROM (SELECT id, user_id, created_date, {sql.clean_columns(*string_columns)} FROM {source_sql}))
SELECT id, user_id, device_ref, model_name, level AS os_level, gigabytes AS storage_gb, rooted AS is_rooted,
       since AS installed_on, seen AS last_seen, created_date,
       nullif(concat_ws(',',
           CASE WHEN typed.installed_on IS NOT NULL AND since IS NULL THEN 'installed_on' END,
           CASE WHEN typed.is_rooted IS NOT NULL AND rooted IS NULL THEN 'is_rooted' END,
           CASE WHEN typed.last_seen IS NOT NULL AND seen IS NULL THEN 'last_seen' END,
           CASE WHEN typed.os_level IS NOT NULL AND level IS NULL THEN 'os_level' END,
           CASE WHEN typed.storage_gb IS NOT NULL AND gigabytes IS NULL THEN 'storage_gb' END), '') AS bad_columns
FROM typed"""


TYPED_DEVICES_SQL = _typed_devices_sql(sql.DEVICES)


def quarantine_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the device export, then normalize and retry quarantined rows to recover those with only formatting errors.

    Returns both loaded and quarantined rows after the retry.
    """
    normalizers = {
        "os_level": trim,
        "storage_gb": lambda col: translate(replace(col, lit(" GB")), ",", "."),
        "is_rooted": lambda col: when(col == "yes", "true")
        .when(col == "0", "false")
        .otherwise(col),
    }
    load = _create_table_load(spark, data_dir, DEVICES)
    retried_at = MONTH_END_LOAD + HOUR
    load.whole_table(MONTH_END_LOAD)
    load.retry_quarantine(normalizers, retried_at)
    return load.writer.stored_rows([MONTH_END_LOAD, retried_at]).select(
        *load.writer.plan.names, BAD_COLUMNS
    )


NORMALIZED_DEVICES_SQL = _typed_devices_sql(f"""(
    SELECT * REPLACE (trim(os_level, ' ') AS os_level, replace(replace(storage_gb, ' GB', ''), ',', '.') AS storage_gb,
                      CASE is_rooted WHEN 'yes' THEN 'true' WHEN '0' THEN 'false' ELSE is_rooted END AS is_rooted)
    FROM {sql.DEVICES})""")


def catch_up_load(
    spark: SparkSession,
    data_dir: str,
    first_run: date = FIRST_MISSED_RUN,
    last_run: date = RUN_DATE,
) -> DataFrame:
    """Backfill missed runs of the request log. Extract windows overlap, so most rows are loaded twice."""
    load = _create_table_load(spark, data_dir, REQUESTS, BULK_LOAD_OPTIONS)
    load.catch_up(first_run, last_run)
    run_date = DAILY_SCHEDULE.run_date_of(F.col(LOADED_AT)).alias("run_date")
    return load.writer.history().select(
        run_date, LOADED_AT, "id", "user_id", "activity_type", "note", "request_date"
    )


CATCH_UP_REQUESTS_SQL = f"""
SELECT run_date, run_date + INTERVAL '1 day 3 hours 5 minutes' AS row_loaded_ts, id, user_id,
       {sql.clean_columns("activity_type", "note")}, request_date
FROM {sql.REQUESTS} JOIN {sql.days("2024-01-08", "2024-01-15", "run_date")}
  ON {sql.in_window("request_date", "run_date")}"""


def encrypted_catch_up(
    spark: SparkSession,
    data_dir: str,
    first_run: date = FIRST_MISSED_RUN,
    last_run: date = RUN_DATE,
) -> DataFrame:
    """Backfill login records with separate encryption keys for each missed run, and return them decrypted."""
    load = _create_table_load(spark, data_dir, LOGINS)
    load.catch_up(first_run, last_run)
    decrypted_df = decrypt_columns(
        load.writer.history(), load.table.keys.read(), load.writer.plan.sealing
    )
    return decrypted_df.select(
        DAILY_SCHEDULE.run_date_of(F.col(LOADED_AT)).alias("run_date"),
        KEY_ID,
        *load.writer.plan.names,
    )


CATCH_UP_LOGINS_SQL = f"""
SELECT run_date, user_id || '#' || epoch_us(run_date + INTERVAL '1 day 3 hours 5 minutes') AS key_id, id, user_id,
       {sql.clean_columns("email", "phone", "full_name")}, birth_date, {sql.clean_columns("status")}, update_date
FROM {sql.LOGINS} JOIN {sql.days("2024-01-08", "2024-01-15", "run_date")} ON {sql.in_window("update_date", "run_date")}
WHERE user_id IS NOT NULL"""


def create_manifest_job(
    tables: TableFolder, options: LoadOptions | None = None
) -> ManifestLoad:
    """Create a manifest load job for a new lake, using the bank's data dictionary and source catalog."""
    lake = Lake.scratch(tables.spark)
    return ManifestLoad(
        lake,
        tables,
        tables["data_dictionary"],
        tables["source_catalog"],
        options=options,
    )


def read_core_manifests(tables: TableFolder, live: bool) -> DataFrame:
    """Return the core database's live-format manifests, or its legacy-format manifests if ``live`` is false."""
    return tables["table_manifest"].where(
        (F.col("db_name") == "core") & (F.col("sheet_id").isNotNull() == live)
    )


def manifest_load(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the nightly load for every table in the core database's live manifests and return a per-table report."""
    tables = open_tables(spark, data_dir)
    return (
        create_manifest_job(tables)
        .run(read_core_manifests(tables, live=True), run_date)
        .drop("table_schema", "error")
    )


def manifest_catch_up(
    spark: SparkSession,
    data_dir: str,
    first_run: date = FIRST_MISSED_RUN,
    last_run: date = RUN_DATE,
) -> DataFrame:
    """Backfill nightly runs missed during an outage and report the outcome per table and run date."""
    tables = open_tables(spark, data_dir)
    report_df = create_manifest_job(tables, BULK_LOAD_OPTIONS).catch_up(
        read_core_manifests(tables, live=True), first_run, last_run
    )
    return report_df.select(
        "run_date", "lake_table", "route", "outcome", "rows_stored", "keys_stored"
    )


def older_manifest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of each table enabled in the core database's legacy manifests and return a per-table report."""
    tables = open_tables(spark, data_dir)
    report_df = create_manifest_job(tables, BULK_LOAD_OPTIONS).run(
        read_core_manifests(tables, live=False), LAST_DAY
    )
    return report_df.select(
        "table_schema", "table_name", "route", "outcome", "rows_stored", "keys_stored"
    )


_CORE_ENTRIES = f"""(
    SELECT *, CASE WHEN e.encryption THEN 'encrypted' ELSE 'plain' END AS route,
           e.name IN {tuple(spec.table for spec in SOURCES)} AS found
    FROM (SELECT *, unnest(entries) AS e FROM table_manifest WHERE db_name = 'core'))"""

_KEY_VALUES = f"""(
    SELECT 'user_login_history' AS table_name, user_id::VARCHAR AS key, update_date AS changed_at FROM {sql.LOGINS}
    UNION ALL SELECT 'account_info', account_ref, updated_date FROM {sql.ACCOUNTS})"""

NIGHTLY_OUTCOMES_SQL = f"""
WITH sizes AS (
    SELECT table_name, count(*) AS size, min(changed_at) AS first_change, max(changed_at) AS last_change
    FROM {sql.CHANGES} WHERE {sql.in_window("changed_at")} GROUP BY 1),
keys AS (
    SELECT table_name, count(DISTINCT key) AS size FROM {_KEY_VALUES} WHERE {sql.in_window("changed_at")} GROUP BY 1)
SELECT 'dl__' || db_name || '__' || db_schema || '__' || e.name || '__dev' AS lake_table, e.name AS table_name, route,
       CASE WHEN NOT found THEN 'failed' WHEN sizes.size IS NULL THEN 'empty' ELSE 'loaded' END AS outcome,
       CASE WHEN found THEN coalesce(sizes.size, 0) END AS rows_stored,
       CASE WHEN found THEN coalesce(keys.size, 0) END AS keys_stored, first_change, last_change
FROM {_CORE_ENTRIES} LEFT JOIN sizes ON sizes.table_name = e.name LEFT JOIN keys ON keys.table_name = e.name
WHERE sheet_id IS NOT NULL"""

CATCH_UP_OUTCOMES_SQL = f"""
WITH runs AS {sql.days("2024-01-08", "2024-01-15", "run_date")},
sizes AS (
    SELECT run_date, table_name, count(*) AS size
    FROM {sql.CHANGES} JOIN runs ON {sql.in_window("changed_at", "run_date")} GROUP BY ALL),
keys AS (
    SELECT run_date, table_name, count(DISTINCT key) AS key_count
    FROM {_KEY_VALUES} JOIN runs ON {sql.in_window("changed_at", "run_date")} GROUP BY ALL)
SELECT run_date, 'dl__' || db_name || '__' || db_schema || '__' || table_name || '__dev' AS lake_table, route,
       CASE WHEN NOT found THEN 'failed' WHEN size IS NULL THEN 'empty' ELSE 'loaded' END AS outcome,
       CASE WHEN found THEN coalesce(size, 0) END AS rows_stored,
       CASE WHEN found THEN coalesce(key_count, 0) END AS keys_stored
FROM (SELECT *, e.name AS table_name FROM {_CORE_ENTRIES}, runs WHERE sheet_id IS NOT NULL)
LEFT JOIN sizes USING (run_date, table_name) LEFT JOIN keys USING (run_date, table_name)"""

FULL_LOAD_OUTCOMES_SQL = f"""
WITH sizes AS (SELECT table_name, count(*) AS size FROM {sql.CHANGES} GROUP BY 1),
keys AS (SELECT table_name, count(DISTINCT key) AS size FROM {_KEY_VALUES} GROUP BY 1)
SELECT coalesce(e.db_schema, db_schema) AS table_schema, e.name AS table_name, route,
       CASE WHEN e.status IS DISTINCT FROM 'on' THEN 'paused' WHEN found THEN 'loaded' ELSE 'failed' END AS outcome,
       CASE WHEN outcome = 'loaded' THEN sizes.size END AS rows_stored,
       CASE WHEN outcome = 'loaded' THEN coalesce(keys.size, 0) END AS keys_stored
FROM {_CORE_ENTRIES} LEFT JOIN sizes ON sizes.table_name = e.name LEFT JOIN keys ON keys.table_name = e.name
WHERE sheet_id IS NULL"""


def existing_lake_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the month's last run to the existing account history and return the full history decrypted.

    The table keeps its lake catalog schema: the column added at the source is reported but not loaded,
    and the column dropped from the source is filled with nulls.
    """
    tables = open_tables(spark, data_dir)
    lake = Lake.scratch(spark)
    existing_df = tables["lake_account_info"].to(
        get_catalog_schema(tables["lake_catalog"], ACCOUNTS.lake_table)
    )
    accounts = lake.table(ACCOUNTS.lake_table)
    import_table(accounts, existing_df, ACCOUNT_ENCRYPTION, tables["lake_account_keys"])
    TableLoad(lake, tables, ACCOUNTS, build_table_plan(tables, ACCOUNTS)).run_date(
        LAST_DAY
    )
    return accounts.read_clear().select(*existing_df.columns)


def lake_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the new source column to the account history, append a run, and read all loads with the evolved schema."""
    tables = open_tables(spark, data_dir)
    lake = Lake.scratch(spark)
    catalog_schema = get_catalog_schema(tables["lake_catalog"], ACCOUNTS.lake_table)
    accounts = lake.table(ACCOUNTS.lake_table)
    import_table(
        accounts, tables["lake_account_info"].to(catalog_schema), ACCOUNT_ENCRYPTION
    )
    plan = plan_table(tables["data_dictionary"], None, ACCOUNTS).typed_like(
        catalog_schema
    )
    load = TableLoad(
        lake, tables, ACCOUNTS, plan, options=LoadOptions(add_columns=True)
    )
    load.writer.prepare_history()
    load.run_date(LAST_DAY)
    return accounts.history.read().select(
        LOADED_AT,
        "account_ref",
        "status",
        "balance",
        "branch_code",
        "tier",
        "updated_date",
    )


WIDENED_ACCOUNTS_SQL = f"""
SELECT row_loaded_ts, account_ref, status, balance, branch_code, NULL::VARCHAR AS tier, updated_date
FROM {sql.ACCOUNT_HISTORY}
UNION ALL
SELECT TIMESTAMP '2024-01-31 03:05:00', {sql.clean_columns("account_ref", "status")}, balance::DOUBLE, NULL,
       {sql.clean_columns("tier")}, updated_date
FROM {sql.ACCOUNTS} WHERE {sql.in_window("updated_date", "DATE '2024-01-30'")}"""


def lake_gap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing account versions just before the month's last run, and return them decrypted."""
    tables = open_tables(spark, data_dir)
    lake = Lake.scratch(spark)
    accounts = import_accounts(tables, lake)
    plan = plan_table(tables["data_dictionary"], None, ACCOUNTS).typed_like(
        accounts.history.data_schema()
    )
    repaired_at = datetime(2024, 1, 31, 2, tzinfo=UTC)
    TableLoad(lake, tables, ACCOUNTS, plan).repair_gaps(
        "account_ref", LAST_DAY, repaired_at
    )
    repaired_df = accounts.history.read_batches([repaired_at])
    keys_df = accounts.keys.read_batches([repaired_at])
    return decrypt_columns(repaired_df, keys_df, plan.sealing, hot=()).select(
        "account_ref",
        LOADED_AT,
        "account_number",
        "holder_name",
        "status",
        "balance",
        "updated_date",
    )


MISSED_ACCOUNTS_SQL = f"""
SELECT account_ref, TIMESTAMP '2024-01-31 02:00:00' AS row_loaded_ts,
       {sql.clean_columns("account_number", "holder_name", "status")}, balance::DOUBLE AS balance, updated_date
FROM {sql.ACCOUNTS} ANTI JOIN {sql.ACCOUNT_HISTORY} USING (account_ref, updated_date)
WHERE updated_date < TIMESTAMP '2024-01-29'"""
