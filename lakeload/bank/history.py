"""Current state, point-in-time queries, change tracking and history maintenance for the bank's accounts and users."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, size

from lakeload.bank import sql
from lakeload.bank.tables import (
    ACCOUNT_ENCRYPTION,
    ACCOUNT_VERSIONING,
    ACCOUNTS,
    LAST_DAY,
    LOGINS,
    USER_VERSIONING,
    import_accounts,
    open_tables,
)
from lakeload.functions.clock import timestamp_literal
from lakeload.functions.text import clean_strings, clean_text
from lakeload.jobs import merges, migrations, retention
from lakeload.jobs.adoption import import_table
from lakeload.names import LOADED_AT
from lakeload.operators import versions
from lakeload.operators.extract import filter_by_run_window
from lakeload.plans.schedule import DAILY_SCHEDULE
from lakeload.storage.lake import Lake

AS_OF_TIMESTAMPS = tuple(datetime(2024, 1, day, 12, tzinfo=UTC) for day in (10, 20, 30))
# Run dates in merge order, including one out-of-order run and one rerun.
MERGE_RUN_DATES = tuple(date(2024, 1, day) for day in (15, 18, 16, 15))


def _read_account_history(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    history = open_tables(spark, data_dir)["lake_account_info"]
    return history.select(ACCOUNT_VERSIONING.key, *columns, *ACCOUNT_VERSIONING.order)


def latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each account, with the number of ``loads`` that included the account."""
    history = _read_account_history(
        spark, data_dir, "user_id", "status", "product_code", "balance", "branch_code"
    )
    # collect_set holds at most one entry per load and avoids the extra shuffle of a distinct count.
    load_count = size(collect_set(LOADED_AT)).cast("long")
    return versions.latest_state(history, ACCOUNT_VERSIONING, load_count.alias("loads"))


LATEST_STATE_SQL = f"""
SELECT account_ref, user_id, status, product_code, balance, branch_code, updated_date, row_loaded_ts, loads
FROM {sql.LATEST_ACCOUNTS}
JOIN (SELECT account_ref, count(DISTINCT row_loaded_ts) AS loads FROM lake_account_info GROUP BY 1)
    USING (account_ref)"""


def state_as_of(
    spark: SparkSession, data_dir: str, moments: Sequence[datetime] = AS_OF_TIMESTAMPS
) -> DataFrame:
    """Return each account's state as of each timestamp in ``moments``, ignoring rows loaded later."""
    return versions.get_state_as_of(
        _read_account_history(spark, data_dir, "status", "balance"),
        ACCOUNT_VERSIONING,
        moments,
    )


STATE_AS_OF_SQL = f"""
SELECT as_of, account_ref, status, balance, updated_date, row_loaded_ts
FROM {sql.ACCOUNT_HISTORY}
JOIN generate_series(TIMESTAMP '2024-01-10 12:00:00', TIMESTAMP '2024-01-30 12:00:00', INTERVAL 10 DAY) t(as_of)
  ON row_loaded_ts <= as_of
QUALIFY row_number() OVER (PARTITION BY as_of, account_ref ORDER BY updated_date DESC, row_loaded_ts DESC) = 1"""


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 account table with one validity interval per change of status, product or balance."""
    tracked_columns = ("status", "product_code", "balance")
    table = Lake.scratch(spark).derived("account_versions")
    table.rebuild(
        versions.build_scd2_history(
            _read_account_history(spark, data_dir, *tracked_columns),
            ACCOUNT_VERSIONING,
            tracked_columns,
        )
    )
    return table.read()


ACCOUNT_VERSIONS_SQL = f"""
WITH observed AS (
    SELECT * FROM {sql.ACCOUNT_HISTORY}
    QUALIFY row_number() OVER (PARTITION BY account_ref, updated_date ORDER BY row_loaded_ts DESC) = 1),
changed AS (
    SELECT * FROM observed WINDOW w AS (PARTITION BY account_ref ORDER BY updated_date)
    QUALIFY row_number() OVER w = 1 OR lag(status) OVER w IS DISTINCT FROM status
         OR lag(product_code) OVER w IS DISTINCT FROM product_code OR lag(balance) OVER w IS DISTINCT FROM balance)
SELECT account_ref, (row_number() OVER w)::INT AS version_no, status, product_code, balance, updated_date AS valid_from,
       lead(updated_date) OVER w AS valid_to, lead(updated_date) OVER w IS NULL AS is_current
FROM changed WINDOW w AS (PARTITION BY account_ref ORDER BY updated_date)"""


def column_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column-level changes between login record versions, exposing old and new values for ``status`` only."""
    pii_columns = ("email", "phone", "full_name")
    logins = clean_strings(open_tables(spark, data_dir)[LOGINS.table])
    return versions.get_column_changes(
        logins, USER_VERSIONING, (*pii_columns, "status"), hidden=pii_columns
    )


LOGIN_CHANGES_SQL = f"""
WITH cells AS (
    SELECT id, user_id, update_date, unnest(['email', 'phone', 'full_name', 'status']) AS column_name,
           unnest([email, phone, full_name, status]) AS cell
    FROM {sql.LOGINS} WHERE user_id IS NOT NULL),
paired AS (
    SELECT *, {sql.clean("cell")} AS new, lag({sql.clean("cell")}) OVER w AS old, lag(id) OVER w AS previous_id
    FROM cells WINDOW w AS (PARTITION BY user_id, column_name ORDER BY update_date NULLS FIRST, id))
SELECT id, column_name, user_id, previous_id, update_date AS changed_at,
       CASE column_name WHEN 'status' THEN old END AS old_value,
       CASE column_name WHEN 'status' THEN new END AS new_value
FROM paired WHERE previous_id IS NOT NULL AND old IS DISTINCT FROM new"""


def current_table_upsert(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = MERGE_RUN_DATES
) -> DataFrame:
    """Upsert daily extracts into the current users table in the given order, excluding PII columns.

    ``written_by`` is the run date that last wrote the row, or null if it is unchanged since the initial load.
    """
    logins = open_tables(spark, data_dir)[LOGINS.table].select(
        "user_id", "id", "status", "referred_by", "update_date"
    )
    table = Lake.scratch(spark).current("current_users", USER_VERSIONING.key)

    def upsert_batch(df: DataFrame, run_date: date | None) -> None:
        merges.upsert_versions(
            table,
            df.withColumn("written_by", lit(run_date).cast("date")),
            USER_VERSIONING,
        )

    upsert_batch(
        logins.where(
            col("update_date")
            < timestamp_literal(DAILY_SCHEDULE.window(min(run_dates)).start)
        ),
        None,
    )
    for run_date in run_dates:
        upsert_batch(filter_by_run_window(logins, "update_date", run_date), run_date)
    return table.read()


MERGED_USERS_SQL = f"""
SELECT user_id, id, status, referred_by, update_date,
       CASE WHEN update_date >= TIMESTAMP '2024-01-17' THEN DATE '2024-01-18'
            WHEN update_date >= TIMESTAMP '2024-01-16' THEN DATE '2024-01-16'
            WHEN update_date >= TIMESTAMP '2024-01-14' THEN DATE '2024-01-15' END AS written_by
FROM {sql.LOGINS} WHERE user_id IS NOT NULL AND update_date < TIMESTAMP '2024-01-19'
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY update_date DESC, id DESC) = 1"""


def _read_account_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir)[ACCOUNTS.table].withColumn(
        "balance", col("balance").cast("double")
    )


def source_lake_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that are missing from the lake, deleted at source, stale, or changed with no new update date."""
    string_columns = ("status", "product_code")
    compare_columns = ("user_id", *string_columns, "balance")
    source_df = _read_account_snapshot(spark, data_dir).withColumns(
        {name: clean_text(col(name)) for name in string_columns}
    )
    return versions.reconcile(
        source_df,
        _read_account_history(spark, data_dir, *compare_columns),
        ACCOUNT_VERSIONING,
        compare_columns,
    )


ACCOUNT_DIFFERENCES_SQL = f"""
SELECT account_ref,
       CASE WHEN l.account_ref IS NULL THEN 'missing_in_lake' WHEN s.account_ref IS NULL THEN 'deleted_at_source'
            WHEN s.updated_date IS DISTINCT FROM l.updated_date THEN 'date_differs'
            WHEN s.user_id IS DISTINCT FROM l.user_id OR {sql.clean("s.status")} IS DISTINCT FROM l.status
              OR {sql.clean("s.product_code")} IS DISTINCT FROM l.product_code
              OR s.balance::DOUBLE IS DISTINCT FROM l.balance THEN 'silent_change' END AS finding,
       s.updated_date AS source_date, l.updated_date AS lake_date
FROM {sql.ACCOUNTS} s FULL JOIN {sql.LATEST_ACCOUNTS} l USING (account_ref) WHERE finding IS NOT NULL"""


def snapshot_merge_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a full snapshot into the current accounts table. Source deletes can only be detected this way."""
    value_columns = ("user_id", "status", "balance")
    table = Lake.scratch(spark).current("current_accounts", ACCOUNT_VERSIONING.key)
    current_df = versions.latest_state(
        _read_account_history(spark, data_dir, *value_columns), ACCOUNT_VERSIONING
    ).drop(LOADED_AT)
    merges.init_snapshot_table(table, current_df)
    merges.merge_snapshot(
        table,
        _read_account_snapshot(spark, data_dir).select(*current_df.columns),
        DAILY_SCHEDULE.load_time(LAST_DAY),
    )
    return table.read()


MERGED_ACCOUNTS_SQL = f"""
SELECT account_ref, s.user_id, s.status, s.balance::DOUBLE AS balance, s.updated_date, NULL::TIMESTAMP AS deleted_at,
       CASE WHEN l.account_ref IS NULL THEN 'insert'
            WHEN s.user_id IS DISTINCT FROM l.user_id OR s.status IS DISTINCT FROM l.status
              OR s.balance::DOUBLE IS DISTINCT FROM l.balance OR s.updated_date IS DISTINCT FROM l.updated_date
            THEN 'update' ELSE 'keep' END AS merge_action
FROM {sql.ACCOUNTS} s LEFT JOIN {sql.LATEST_ACCOUNTS} l USING (account_ref)
UNION ALL
SELECT account_ref, user_id, status, balance, updated_date, TIMESTAMP '2024-01-31 03:05:00', 'delete'
FROM {sql.LATEST_ACCOUNTS} ANTI JOIN account_info USING (account_ref)"""


def overlap_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove account history duplicates caused by overlapping windows and reruns, and return the remaining rows."""
    deduplicated_df = retention.compact_overlaps(
        import_accounts(open_tables(spark, data_dir), Lake.scratch(spark))
    )
    return deduplicated_df.select(
        "account_ref",
        LOADED_AT,
        "updated_date",
        "status",
        "balance",
        "copies",
        "readable",
    )


def retention_purge(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 1, 17)
) -> DataFrame:
    """Purge non-current account versions loaded before ``cutoff_date`` and return counts per load date."""
    accounts = import_accounts(open_tables(spark, data_dir), Lake.scratch(spark))
    return retention.purge_expired(accounts, ACCOUNT_VERSIONING, cutoff_date)


EXPIRED_ROWS_SQL = f"""
WITH judged AS (
    SELECT row_loaded_ts::DATE AS load_date, key_id, count(*) AS size,
           row_loaded_ts < TIMESTAMP '2024-01-17' AND key_id NOT IN (SELECT key_id FROM {sql.LATEST_ACCOUNTS}) AS gone
    FROM {sql.ACCOUNT_HISTORY} GROUP BY row_loaded_ts, key_id)
SELECT load_date, coalesce(sum(size) FILTER (gone), 0)::BIGINT AS rows_deleted,
       coalesce(sum(size) FILTER (NOT gone), 0)::BIGINT AS rows_kept,
       coalesce(sum(keys) FILTER (gone), 0)::BIGINT AS keys_deleted
FROM judged LEFT JOIN (SELECT key_id, count(*) AS keys FROM lake_account_keys GROUP BY 1) USING (key_id) GROUP BY 1"""


def retype_stored_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the history's ``balance`` column from double to decimal, so sums no longer depend on row order."""
    accounts = Lake.scratch(spark).table(ACCOUNTS.lake_table)
    import_table(
        accounts, open_tables(spark, data_dir)["lake_account_info"], ACCOUNT_ENCRYPTION
    )
    migrations.retype_stored_column(accounts, "balance", "NUMERIC")
    return accounts.history.read().select(
        LOADED_AT, "account_ref", "status", "balance", "updated_date"
    )


EXACT_BALANCES_SQL = f"""
SELECT row_loaded_ts, account_ref, status, try_cast(balance::VARCHAR AS DECIMAL(38, 9)) AS balance, updated_date
FROM {sql.ACCOUNT_HISTORY}"""
