"""Table definitions and shared configuration for the bank's jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from lakeload.jobs.adoption import import_table
from lakeload.operators.sealing import EncryptedColumn, EncryptionSpec
from lakeload.operators.versions import Versioning
from lakeload.plans.columns import DEFAULT_RULES, ColumnRules
from lakeload.plans.manifests import TableSpec
from lakeload.plans.table_plan import TablePlan, plan_table
from lakeload.sources.folder import TableFolder
from lakeload.sources.manifest_files import MANIFEST_SCHEMA
from lakeload.storage.lake import Lake, LakeTable

SCHEMAS = {
    "activity_request": (
        "id bigint, user_id bigint, activity_type string, channel string, http_status int, duration_ms int, "
        "note string, log_data string, request_date timestamp, received_at timestamp"
    ),
    "user_login_history": (
        "id bigint, user_id bigint, email string, phone string, full_name string, birth_date date, status string, "
        "referred_by bigint, update_date timestamp"
    ),
    "device_info": (
        "id bigint, user_id bigint, device_ref string, model_name string, os_level string, storage_gb string, "
        "is_rooted string, installed_on string, last_seen string, created_date timestamp"
    ),
    "account_info": (
        "account_ref string, user_id bigint, account_number string, holder_name string, product_code string, "
        "status string, balance decimal(18,2), tier string, updated_date timestamp"
    ),
    "donation_payment": (
        "id bigint, account_ref string, agency_code string, pay_method string, amount decimal(18,2), "
        "bni_trx_id_va decimal(20,0), signature binary, tags array<string>, detail_json string, is_anonymous boolean, "
        "call_to_action string, status string, due_on date, updated_date timestamp"
    ),
    "stadium_feed": "fetch_id bigint, http_status int, body_format string, body string",
    "lake_account_info": (
        "row_loaded_ts timestamp, account_ref string, user_id bigint, holder_name binary, account_number binary, "
        "status string, product_code string, balance double, branch_code string, updated_date timestamp"
    ),
    "lake_account_keys": "key_id string, keyset binary",
    "table_manifest": MANIFEST_SCHEMA,
    "data_dictionary": (
        "table_schema string, table_name string, ordinal int, column_name string, data_type string, pii string, "
        "encrypted_key string, supported_key string, required string, description string"
    ),
    "source_catalog": (
        "table_schema string, table_name string, column_name string, udt_name string, ordinal_position int, "
        "description string"
    ),
    "lake_catalog": (
        "lake_table string, column_name string, data_type string, ordinal_position int, is_partitioning_column string"
    ),
}

REQUESTS = TableSpec(
    "core", "identity", "activity_request", "request_date", encrypted=False
)
LOGINS = TableSpec(
    "core", "identity", "user_login_history", "update_date", encrypted=True
)
DEVICES = TableSpec("core", "identity", "device_info", "created_date", encrypted=False)
ACCOUNTS = TableSpec("core", "ledger", "account_info", "updated_date", encrypted=True)
PAYMENTS = TableSpec(
    "core", "ledger", "donation_payment", "updated_date", encrypted=False
)
SOURCES = (REQUESTS, LOGINS, DEVICES, ACCOUNTS, PAYMENTS)

# Row identifier column for each table that has a user_id.
ROW_ID_COLUMNS = {REQUESTS: "id", LOGINS: "id", DEVICES: "id", ACCOUNTS: "account_ref"}

USER_VERSIONING = Versioning("user_id", "update_date", tie_break="id")
ACCOUNT_VERSIONING = Versioning("account_ref", "updated_date")
ACCOUNT_ENCRYPTION = EncryptionSpec(
    "account_ref",
    (
        EncryptedColumn("account_number", "account_ref"),
        EncryptedColumn("holder_name", "product_code"),
    ),
)

# Date range covered by the tables, and the run date used by single-day jobs.
FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2024, 1, 30)
RUN_DATE = date(2024, 1, 15)


def open_tables(spark: SparkSession, data_dir: str) -> TableFolder:
    """Open the bank's tables in ``data_dir``."""
    return TableFolder(spark, data_dir, SCHEMAS)


def build_table_plan(
    tables: TableFolder, spec: TableSpec, rules: ColumnRules = DEFAULT_RULES
) -> TablePlan:
    """Build a source table's plan from the bank's data dictionary and source catalog."""
    return plan_table(tables["data_dictionary"], tables["source_catalog"], spec, rules)


def import_accounts(tables: TableFolder, lake: Lake) -> LakeTable:
    """Copy the account history and its encryption keys into ``lake`` for jobs that modify them."""
    accounts = lake.table(ACCOUNTS.lake_table)
    import_table(
        accounts,
        tables["lake_account_info"],
        ACCOUNT_ENCRYPTION,
        tables["lake_account_keys"],
    )
    return accounts
