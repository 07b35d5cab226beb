"""The bank's streaming jobs. Each takes its input streams, target tables and a ``StreamRunner``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from lakeload.bank.marts import FIRST_ERROR_STATUS
from lakeload.bank.tables import ACCOUNT_ENCRYPTION, USER_VERSIONING
from lakeload.names import LOADED_AT
from lakeload.plans.table_plan import ColumnPlan, TablePlan
from lakeload.storage.batches import BatchTable
from lakeload.storage.current import CurrentTable
from lakeload.storage.lake import LakeTable
from lakeload.storage.tables import Table
from lakeload.streaming import followers
from lakeload.streaming.decryption import decrypt_stream
from lakeload.streaming.loads import monitor_conversions
from lakeload.streaming.runner import StreamRunner

# Expected data type of each column in the device export.
DEVICE_EXPORT_TYPES = {
    "id": "INT64",
    "user_id": "INT64",
    "device_ref": "STRING",
    "model_name": "STRING",
    "os_level": "INT64",
    "storage_gb": "FLOAT64",
    "is_rooted": "BOOL",
    "installed_on": "DATE",
    "last_seen": "TIMESTAMP",
    "created_date": "TIMESTAMP",
}


def stream_user_status(
    logins: DataFrame, table: CurrentTable, runner: StreamRunner
) -> StreamingQuery:
    """Upsert each user's latest status and version count."""
    return followers.upsert_stream(
        logins.select("user_id", "id", "status", "update_date"),
        USER_VERSIONING,
        table,
        runner,
    )


def stream_account_versions(
    history: DataFrame, table: Table, runner: StreamRunner
) -> StreamingQuery:
    """Deduplicate account versions across loads, emitting each version once."""
    value_columns = ("user_id", "status", "product_code", "balance", "branch_code")
    return followers.deduplicate_stream(
        history.select("account_ref", "updated_date", *value_columns), table, runner
    )


def stream_window_stats(
    requests: DataFrame, table: CurrentTable, runner: StreamRunner
) -> StreamingQuery:
    """Maintain the row count, error count and latest change time per run window, so runs need no upfront count."""
    aggregates = [
        count("*").alias("row_count"),
        count_if(col("http_status") >= FIRST_ERROR_STATUS).alias("error_rows"),
        F.max("request_date").alias("last_change"),
    ]
    return followers.aggregate_run_windows(
        requests, "request_date", aggregates, table, runner
    )


def stream_account_numbers(
    history: DataFrame,
    keys: DataFrame,
    delivered: Table,
    backlog: LakeTable,
    runner: StreamRunner,
) -> StreamingQuery:
    """Decrypt each account number for a streaming consumer as soon as both the row and its key have arrived."""
    accounts = history.select(
        "account_ref", LOADED_AT, "account_number", "updated_date"
    )
    return decrypt_stream(
        accounts,
        keys,
        ACCOUNT_ENCRYPTION.only("account_number"),
        ["account_ref"],
        delivered,
        backlog,
        runner,
    )


def monitor_device_export(
    devices: DataFrame,
    counts: CurrentTable,
    quarantine: BatchTable,
    runner: StreamRunner,
) -> StreamingQuery:
    """Count type conversion failures per column in the device export and quarantine the affected rows."""
    plan = TablePlan(
        tuple(
            ColumnPlan(name, lake_type)
            for name, lake_type in DEVICE_EXPORT_TYPES.items()
        )
    )
    return monitor_conversions(devices, plan, counts, quarantine, runner)
