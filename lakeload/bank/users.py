"""The bank's user models: activity, account summaries and relationships between users."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_distinct, lit, zeroifnull

from lakeload.bank import sql
from lakeload.bank.marts import MONEY
from lakeload.bank.tables import (
    ACCOUNTS,
    DEVICES,
    LOGINS,
    PAYMENTS,
    REQUESTS,
    ROW_ID_COLUMNS,
    USER_VERSIONING,
    open_tables,
)
from lakeload.functions.crypto import create_ephemeral_tokenizer
from lakeload.functions.text import clean_text
from lakeload.models.build import materialize_table, materialize_view
from lakeload.models.data_tests import ColumnTests, require_passing, run_tests
from lakeload.operators.graph import find_chain_roots, linked_groups
from lakeload.operators.relational import sum_or_zero, union_all
from lakeload.operators.sessions import sessionize
from lakeload.operators.timeline import as_of_join
from lakeload.operators.versions import latest_state
from lakeload.plans.manifests import TableSpec
from lakeload.storage.lake import Lake

SESSION_GAP = timedelta(minutes=30)


def user_timeline_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the ``user_timeline`` view: requests, login changes, devices and account changes in a common schema."""
    tables = open_tables(spark, data_dir)

    def select_events(
        spec: TableSpec, detail_column: str, *extra_columns: str
    ) -> DataFrame:
        events = tables[spec.table].select(
            "user_id",
            lit(spec.table).alias("table_name"),
            col(ROW_ID_COLUMNS[spec]).cast("string").alias("row_ref"),
            col(spec.date_column).alias("happened_at"),
            col(detail_column).alias("detail"),
            *extra_columns,
        )
        return events.dropna(subset=["user_id", "happened_at"])

    event_dfs = [
        select_events(REQUESTS, "activity_type"),
        select_events(LOGINS, "status"),
        select_events(DEVICES, "model_name"),
        select_events(ACCOUNTS, "status", "balance"),
    ]
    return materialize_view("user_timeline", union_all(event_dfs))


USER_EVENTS_SQL = f"""
SELECT * FROM (
    SELECT user_id, 'activity_request' AS table_name, id::VARCHAR AS row_ref, request_date AS happened_at,
           activity_type AS detail, NULL::DECIMAL(18, 2) AS balance FROM {sql.REQUESTS}
    UNION ALL SELECT user_id, 'user_login_history', id::VARCHAR, update_date, status, NULL FROM {sql.LOGINS}
    UNION ALL SELECT user_id, 'device_info', id::VARCHAR, created_date, model_name, NULL FROM {sql.DEVICES}
    UNION ALL SELECT user_id, 'account_info', account_ref, updated_date, status, balance FROM {sql.ACCOUNTS})
WHERE user_id IS NOT NULL AND happened_at IS NOT NULL"""


def user_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and test a per-user summary of current status, requests, accounts, balance and donations.

    Each table is reduced to one row per join key before joining to avoid fan-out.
    """
    tables = open_tables(spark, data_dir)
    logins = (
        tables[LOGINS.table]
        .dropna(subset=["user_id"])
        .select("user_id", *USER_VERSIONING.order, "status")
    )
    request_stats = (
        tables[REQUESTS.table]
        .groupBy("user_id")
        .agg(
            count_distinct("id").alias("requests"),
            F.max("request_date").alias("last_request"),
        )
    )
    successful_payments = tables[PAYMENTS.table].where(col("status") == "SUCCESS")
    account_totals = (
        tables[ACCOUNTS.table]
        .join(
            successful_payments.groupBy("account_ref").agg(
                F.sum("amount").alias("donated")
            ),
            "account_ref",
            "left",
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("accounts"),
            sum_or_zero("balance").alias("total_balance"),
            sum_or_zero("donated").alias("donated"),
        )
    )
    joined = (
        latest_state(logins, USER_VERSIONING)
        .join(request_stats, "user_id", "left")
        .join(account_totals, "user_id", "left")
    )
    overview = joined.select(
        "user_id",
        "status",
        zeroifnull("requests").alias("requests"),
        "last_request",
        zeroifnull("accounts").alias("accounts"),
        *[
            zeroifnull(name).cast(MONEY).alias(name)
            for name in ("total_balance", "donated")
        ],
    )
    materialized = materialize_table(Lake.scratch(spark), "user_overview", overview)
    require_passing(
        run_tests(
            {"user_overview": materialized}, [ColumnTests("user_overview", "user_id")]
        )
    )
    return materialized


USER_TOTALS_SQL = f"""
SELECT user_id, status,
       (SELECT count(DISTINCT id) FROM activity_request r WHERE r.user_id = u.user_id) AS requests,
       (SELECT max(request_date) FROM {sql.REQUESTS} r WHERE r.user_id = u.user_id) AS last_request,
       (SELECT count(*) FROM account_info a WHERE a.user_id = u.user_id) AS accounts,
       (SELECT coalesce(sum(balance), 0) FROM account_info a WHERE a.user_id = u.user_id)::DECIMAL(28, 2)
           AS total_balance,
       (SELECT coalesce(sum(amount), 0) FROM account_info a JOIN donation_payment p USING (account_ref)
        WHERE a.user_id = u.user_id AND p.status = 'SUCCESS')::DECIMAL(28, 2) AS donated
FROM {sql.LATEST_USERS} u"""


def requests_with_user_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each request with the ID and status of the user's login record as of the request time."""
    tables = open_tables(spark, data_dir)
    requests = tables[REQUESTS.table].select("id", "user_id", "request_date")
    logins = tables[LOGINS.table].select("user_id", "id", "status", "update_date")
    joined = as_of_join(
        requests, logins, "user_id", "request_date", "update_date", "id"
    )
    return joined.select(
        *requests.columns,
        col("version.id").alias("version_id"),
        col("version.status").alias("user_status"),
    )


REQUEST_STATUSES_SQL = f"""
WITH versions AS (
    SELECT *, lead(update_date) OVER (PARTITION BY user_id ORDER BY update_date, id) AS replaced_at
    FROM {sql.LOGINS} WHERE update_date IS NOT NULL)
SELECT r.id, r.user_id, request_date, v.id AS version_id, v.status AS user_status
FROM {sql.REQUESTS} r LEFT JOIN versions v
  ON r.user_id = v.user_id AND update_date <= request_date AND coalesce(request_date < replaced_at, true)"""


def user_sessions(
    spark: SparkSession, data_dir: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Sessionize each user's distinct requests, splitting on inactivity over ``gap``. Sessions can span midnight."""
    requests = open_tables(spark, data_dir)[REQUESTS.table].select(
        "id", "user_id", "request_date"
    )
    return sessionize(
        requests, "user_id", "request_date", gap, distinct=True
    ).withColumnRenamed("events", "requests")


SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(request_date - lag(request_date) OVER (PARTITION BY user_id ORDER BY request_date, id)
                       > INTERVAL 30 MINUTE, true) AS opens
    FROM (SELECT DISTINCT id, user_id, request_date FROM {sql.REQUESTS}) WHERE COLUMNS(*) IS NOT NULL),
numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY user_id ORDER BY request_date, id))::INT AS session_no FROM marked)
SELECT user_id, session_no, min(request_date) AS started_at, max(request_date) AS ended_at, count(*) AS requests
FROM numbered GROUP BY ALL"""


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users linked by shared devices or phone numbers into connected components.

    Each component is likely one person and defines the scope of an erasure request.
    """
    tables = open_tables(spark, data_dir)
    tokenize = create_ephemeral_tokenizer()

    def select_identifiers(spec: TableSpec, column: str) -> DataFrame:
        # Tokenize because the grouping checkpoints these values. The prefix prevents phone/device collisions.
        token = tokenize(concat(lit(f"{column}:"), clean_text(col(column))))
        return tables[spec.table].select("user_id", token.alias("held"))

    return linked_groups(
        union_all(
            [
                select_identifiers(DEVICES, "device_ref"),
                select_identifiers(LOGINS, "phone"),
            ]
        ),
        "user_id",
        "held",
    )


def referral_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root of each user's referral chain, flagging cycles and unknown referrers."""
    logins = open_tables(spark, data_dir)[LOGINS.table].dropna(subset=["user_id"])
    users = latest_state(
        logins.select("user_id", *USER_VERSIONING.order, "referred_by"), USER_VERSIONING
    )
    return find_chain_roots(users, "user_id", "referred_by")


REFERRAL_CHAINS_SQL = f"""
WITH RECURSIVE users AS (SELECT user_id, referred_by FROM {sql.LATEST_USERS}),
reached AS (
    SELECT user_id, user_id AS root_id, 0 AS depth,
           CASE WHEN referred_by IS NULL THEN 'rooted' ELSE 'broken' END AS outcome
    FROM users WHERE referred_by IS NULL OR referred_by NOT IN (SELECT user_id FROM users)
    UNION ALL
    SELECT users.user_id, root_id, depth + 1, outcome FROM users JOIN reached ON referred_by = reached.user_id)
SELECT user_id, root_id, depth, coalesce(outcome, 'loop') AS outcome FROM users LEFT JOIN reached USING (user_id)"""
