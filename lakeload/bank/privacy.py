"""Decryption, audit and maintenance jobs for the bank's encrypted account history and its keys."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, exists, length

from lakeload.bank import sql
from lakeload.bank.tables import (
    ACCOUNT_ENCRYPTION,
    ACCOUNT_VERSIONING,
    ACCOUNTS,
    LOGINS,
    REQUESTS,
    RUN_DATE,
    USER_VERSIONING,
    import_accounts,
    open_tables,
)
from lakeload.functions.clock import DAY, timestamp_literal, midnight
from lakeload.functions.crypto import hmac_token, mask
from lakeload.jobs import key_upkeep, migrations, subject_requests
from lakeload.jobs.adoption import import_keys
from lakeload.models.build import materialize_table
from lakeload.names import KEY_CREATED_AT, KEY_ID, KEYSET, LOADED_AT
from lakeload.operators.encryption import (
    PLAINTEXT,
    plaintext_values,
    decrypt_columns,
    decrypt_with_key_rings,
)
from lakeload.operators.key_rings import KEY_RING, build_key_rings
from lakeload.operators.relational import sum_or_zero, union_all
from lakeload.operators.sealing import (
    EncryptedColumn,
    EncryptionSpec,
    fingerprint,
    with_key_id,
)
from lakeload.operators.versions import latest_state
from lakeload.plans.schedule import DAILY_SCHEDULE
from lakeload.quality import encrypted
from lakeload.quality.leaks import find_leaked_contacts
from lakeload.session import pin, new_working_path
from lakeload.sources.folder import TableFolder
from lakeload.sources.records import read_json_records, write_json_records
from lakeload.storage.keys import KeyTable
from lakeload.storage.lake import Lake, LakeTable


def _copy_key_table(tables: TableFolder) -> KeyTable:
    key_table = Lake.scratch(tables.spark).table(ACCOUNTS.lake_table).keys
    import_keys(key_table, tables["lake_account_keys"])
    return key_table


def _get_current_accounts(tables: TableFolder, *columns: str) -> DataFrame:
    history_df = tables["lake_account_info"].select(
        ACCOUNT_VERSIONING.key, *ACCOUNT_VERSIONING.order, *columns
    )
    return latest_state(history_df, ACCOUNT_VERSIONING)


def get_users_with_status(tables: TableFolder, status: str) -> DataFrame:
    """Return the IDs of users whose latest login record has the given status."""
    users_df = latest_state(
        tables[LOGINS.table].select("user_id", *USER_VERSIONING.order, "status"),
        USER_VERSIONING,
    )
    return users_df.where(col("status") == status).select("user_id")


def _get_key_rings_with_created_at(
    table: LakeTable, sealing: EncryptionSpec, created_at: datetime
) -> DataFrame:
    """Return the table's key rings, with ``key_created_at`` set for key IDs issued a key at ``created_at``."""
    new_keys_df = table.keys.created(created_at).select(KEY_ID, KEY_CREATED_AT)
    return build_key_rings(table.history.read(), table.keys.read(), sealing).join(
        new_keys_df, KEY_ID, "left"
    )


def _summarize_key_deletions(key_table: KeyTable, deletions_df: DataFrame) -> DataFrame:
    """Return the deletion reason and the counts of deleted and remaining keys for each key ID."""
    return (
        union_all(
            [deletions_df.select(KEY_ID, "reason"), key_table.read().select(KEY_ID)]
        )
        .groupBy(KEY_ID)
        .agg(
            F.max("reason").alias("reason"),
            count("reason").alias("keys_deleted"),
            count_if(col("reason").isNull()).alias("keys_left"),
        )
    )


def row_key_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue keys for a batch of all requests in two attempts and return key metadata without exposing key material.

    The first attempt only covers requests through the run date. ``kept`` flags its keys, which the retry must
    preserve, and ``holders`` counts the key IDs that share a key.
    """
    requests_df = open_tables(spark, data_dir)[REQUESTS.table]
    key_table = Lake.scratch(spark).table(REQUESTS.lake_table).keys
    loaded_at = DAILY_SCHEDULE.load_time(RUN_DATE)
    batch_df = requests_df.withColumn(LOADED_AT, timestamp_literal(loaded_at))
    partial_batch_df = batch_df.where(
        col("request_date") < timestamp_literal(midnight(RUN_DATE + DAY))
    )
    first_attempt_at = key_table.issue(partial_batch_df, "id", [loaded_at])
    key_table.issue(batch_df, "id", [loaded_at])
    keys_df = key_table.read().withColumns(
        {"key_bytes": length(KEYSET), "fingerprint": fingerprint()}
    )
    return keys_df.select(
        KEY_ID,
        "key_bytes",
        count("*").over(Window.partitionBy("fingerprint")).alias("holders"),
        (col(KEY_CREATED_AT) == timestamp_literal(first_attempt_at)).alias("kept"),
    )


ISSUED_KEYS_SQL = f"""
SELECT id || '#1705374300000000' AS key_id, 32 AS key_bytes, 1::BIGINT AS holders,
       coalesce(bool_or(request_date < TIMESTAMP '2024-01-16'), false) AS kept
FROM {sql.REQUESTS} GROUP BY id"""


def lake_decrypt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decrypt the full account history. Values that cannot be decrypted are null and counted in ``unreadable``."""
    tables = open_tables(spark, data_dir)
    return decrypt_columns(
        tables["lake_account_info"], tables["lake_account_keys"], ACCOUNT_ENCRYPTION
    ).select(
        LOADED_AT,
        "account_ref",
        *ACCOUNT_ENCRYPTION.names,
        "product_code",
        "updated_date",
        "unreadable",
    )


def key_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report account rows with missing or multiple encryption keys, and orphaned keys with no matching row."""
    tables = open_tables(spark, data_dir)
    return encrypted.check_key_coverage(
        tables["lake_account_info"],
        tables["lake_account_keys"],
        ACCOUNT_ENCRYPTION.key_column,
    )


_KEY_COUNTS = "(SELECT key_id, count(*) AS keys FROM lake_account_keys GROUP BY 1)"

KEY_COVERAGE_SQL = f"""
SELECT key_id, coalesce(size, 0) AS lake_rows, coalesce(keys, 0) AS key_count,
       CASE WHEN keys IS NULL THEN 'no_key' WHEN size IS NULL THEN 'orphan' ELSE 'several_keys' END AS finding
FROM (SELECT key_id, count(*) AS size FROM {sql.ACCOUNT_HISTORY} GROUP BY 1) FULL JOIN {_KEY_COUNTS} USING (key_id)
WHERE size IS NULL OR keys IS DISTINCT FROM 1"""


def ciphertext_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authenticate every ciphertext in the account history and count the outcomes by load and column."""
    tables = open_tables(spark, data_dir)
    return encrypted.check_ciphertext_integrity(
        tables["lake_account_info"], tables["lake_account_keys"], ACCOUNT_ENCRYPTION
    )


def key_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotate the account keys, then return each row's plaintext and whether an old key can still decrypt it."""
    tables = open_tables(spark, data_dir)
    accounts = import_accounts(tables, Lake.scratch(spark))
    rotated_at = key_upkeep.rotate_keys(accounts)

    history_df = accounts.history.read()
    old_key_rings_df = build_key_rings(
        history_df, tables["lake_account_keys"], ACCOUNT_ENCRYPTION
    ).withColumnRenamed(KEY_RING, "former_keys")
    key_rings_df = _get_key_rings_with_created_at(
        accounts, ACCOUNT_ENCRYPTION, rotated_at
    ).join(old_key_rings_df, KEY_ID, "full")
    old_key_decrypts = exists(
        "former_keys", lambda key: ACCOUNT_ENCRYPTION.is_opened_by(history_df, key)
    )
    decrypted_df = decrypt_with_key_rings(
        history_df, key_rings_df, ACCOUNT_ENCRYPTION
    ).withColumns(
        {
            "rotated": col(KEY_CREATED_AT).isNotNull(),
            "old_key_opens": old_key_decrypts.eqNullSafe(True),
        }
    )
    return decrypted_df.select(
        LOADED_AT, "account_ref", "rotated", f"{PLAINTEXT}.*", "old_key_opens"
    )


def erase_closed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crypto-shred closed users' account data by deleting their encryption keys, and return a per-user summary."""
    tables = open_tables(spark, data_dir)
    history_df = tables["lake_account_info"].select("user_id", "account_ref", LOADED_AT)
    subject_df = subject_requests.filter_subject_rows(
        get_users_with_status(tables, "CLOSED"), history_df
    )
    to_erase_df = pin(
        with_key_id(
            subject_df.groupBy(*subject_df.columns).count(),
            ACCOUNT_ENCRYPTION.key_column,
        )
    )

    key_table = _copy_key_table(tables)
    deletions_df = subject_requests.erase_rows(
        key_table, to_erase_df, ACCOUNT_ENCRYPTION.key_column
    )
    return (
        to_erase_df.join(
            _summarize_key_deletions(key_table, deletions_df), KEY_ID, "left"
        )
        .groupBy("user_id")
        .agg(
            count_distinct("account_ref").alias("accounts"),
            F.sum("count").alias("lake_rows"),
            sum_or_zero("keys_deleted").alias("keys_deleted"),
            sum_or_zero("keys_left").alias("keys_left"),
        )
    )


ERASED_USERS_SQL = f"""
WITH erased AS (
    SELECT user_id, account_ref, key_id, count(*) AS size FROM {sql.ACCOUNT_HISTORY}
    WHERE user_id IN (SELECT user_id FROM {sql.LATEST_USERS} WHERE status = 'CLOSED') GROUP BY ALL)
SELECT user_id, count(DISTINCT account_ref) AS accounts, sum(size)::BIGINT AS lake_rows,
       coalesce(sum(keys), 0)::BIGINT AS keys_deleted, 0::BIGINT AS keys_left
FROM erased LEFT JOIN {_KEY_COUNTS} USING (key_id) GROUP BY user_id"""


def subject_access_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every version of closed users' accounts as decrypted JSON records for subject access before erasure."""
    tables = open_tables(spark, data_dir)
    subject_df = subject_requests.filter_subject_rows(
        get_users_with_status(tables, "CLOSED"), tables["lake_account_info"]
    )
    versions_df = subject_requests.export_subject_rows(
        subject_df, tables["lake_account_keys"], ACCOUNT_ENCRYPTION
    )
    export_path = new_working_path(spark, "disclosure")
    write_json_records(versions_df, export_path)
    return read_json_records(spark, export_path, versions_df.schema)


def orphan_key_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete unused account keys left by failed or duplicate loads and report the affected key IDs."""
    tables = open_tables(spark, data_dir)
    key_table = _copy_key_table(tables)
    deletions_df = key_upkeep.remove_unused_keys(
        key_table, tables["lake_account_info"], ACCOUNT_ENCRYPTION
    )
    return _summarize_key_deletions(key_table, deletions_df).where(
        col("keys_deleted") > 0
    )


def encrypt_stored_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclassify ``balance`` as PII, encrypt it across the account history, and read it back decrypted.

    ``key_added`` flags rows that had no key and were issued one by this migration.
    """
    accounts = import_accounts(open_tables(spark, data_dir), Lake.scratch(spark))
    balance_column = EncryptedColumn(
        "balance", associated_column="account_ref", plain_type="FLOAT64"
    )
    keys_created_at = migrations.encrypt_stored_column(
        accounts, ACCOUNT_ENCRYPTION.key_column, balance_column
    )

    encryption_spec = accounts.required_sealing().only("balance")
    decrypted_df = decrypt_with_key_rings(
        accounts.history.read(),
        _get_key_rings_with_created_at(accounts, encryption_spec, keys_created_at),
        encryption_spec,
    )
    return decrypted_df.withColumns(plaintext_values(encryption_spec)).select(
        LOADED_AT,
        "account_ref",
        "balance",
        col(KEY_CREATED_AT).isNotNull().alias("key_added"),
    )


ENCRYPTED_BALANCES_SQL = f"""
SELECT row_loaded_ts, account_ref, balance,
       balance IS NOT NULL AND key_id NOT IN (SELECT key_id FROM lake_account_keys WHERE octet_length(keyset) = 32)
           AS key_added
FROM {sql.ACCOUNT_HISTORY}"""


def masked_current_accounts(
    spark: SparkSession, data_dir: str, secret: str = "analyst-view"
) -> DataFrame:
    """Publish current accounts for analysts, with numbers masked for display and tokenized with ``secret`` for joins."""
    tables = open_tables(spark, data_dir)
    current_df = _get_current_accounts(tables, "account_number", "status")
    decrypted_df = decrypt_columns(
        current_df,
        tables["lake_account_keys"],
        ACCOUNT_ENCRYPTION.only("account_number"),
        hot=(),
    )
    masked_df = decrypted_df.select(
        "account_ref",
        mask(col("account_number")).alias("masked_number"),
        hmac_token(col("account_number"), secret).alias("number_token"),
        "status",
        "updated_date",
    )
    return materialize_table(Lake.scratch(spark), "masked_accounts", masked_df)


def check_unique_encrypted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with duplicate current account numbers without exposing the plaintext."""
    tables = open_tables(spark, data_dir)
    current_df = _get_current_accounts(tables, "account_number")
    duplicates_df = encrypted.find_duplicate_encrypted_values(
        current_df, tables["lake_account_keys"], ACCOUNT_ENCRYPTION, "account_number"
    )
    return duplicates_df.withColumnsRenamed(
        {"holders": "accounts_sharing", "first_holder": "first_account"}
    )


def unflagged_pii_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests whose unencrypted note contains any user's current or past email address or phone number."""
    tables = open_tables(spark, data_dir)
    return find_leaked_contacts(
        tables[REQUESTS.table], "id", "note", tables[LOGINS.table]
    )


UNFLAGGED_PII_SQL = """
WITH known AS (
    SELECT 'email' AS kind, unnest(regexp_extract_all(email, '[A-Za-z0-9._+@-]+')) AS token FROM user_login_history
    UNION SELECT 'phone', unnest(regexp_extract_all(phone, '[A-Za-z0-9._+@-]+')) FROM user_login_history),
quoted AS (SELECT id, unnest(regexp_extract_all(note, '[A-Za-z0-9._+@-]+')) AS token FROM activity_request)
SELECT id, kind, count(DISTINCT lower(quoted.token)) AS hits
FROM quoted JOIN known ON lower(quoted.token) = lower(known.token)
WHERE known.token LIKE CASE kind WHEN 'email' THEN '%@%' ELSE '+%' END GROUP BY ALL"""
