"""Extract jobs that filter and sample the bank's source rows without running a load."""

from __future__ import annotations

from datetime import date, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from lakeload.bank import sql
from lakeload.bank.tables import (
    ACCOUNT_ENCRYPTION,
    FIRST_DAY,
    REQUESTS,
    ROW_ID_COLUMNS,
    RUN_DATE,
    SOURCES,
    open_tables,
)
from lakeload.models.build import materialize_table
from lakeload.operators import extract
from lakeload.operators.capping import cap_rows
from lakeload.operators.relational import stack_tables
from lakeload.operators.sampling import sample_entities
from lakeload.plans.columns import EXCLUDED_COLUMNS
from lakeload.plans.manifests import TableSpec
from lakeload.plans.schedule import Schedule, parse_run_label
from lakeload.session import run_concurrently
from lakeload.storage.lake import Lake

# Service accounts, whose requests are noise to analysts.
SERVICE_USERS = (7534, 7934)
# Columns that must not reach a development lake: PII, free text that may contain PII, and excluded columns.
CONFIDENTIAL_COLUMNS = (
    "email",
    "phone",
    "full_name",
    "birth_date",
    *ACCOUNT_ENCRYPTION.names,
    "note",
    *EXCLUDED_COLUMNS,
)


def window_count_gate(
    spark: SparkSession, data_dir: str, last_run_date: date = date(2024, 2, 2)
) -> DataFrame:
    """Return the extract window's row count and a ``should_load`` flag for each source table and run date."""
    tables = open_tables(spark, data_dir)
    counts = {
        s.table: extract.count_rows_per_window(
            tables[s.table], s.date_column, FIRST_DAY, last_run_date
        )
        for s in SOURCES
    }
    return stack_tables(counts).withColumn("should_load", col("row_count") > 0)


WINDOW_COUNTS_SQL = f"""
SELECT table_name, run_date, count(*) FILTER ({sql.in_window("changed_at", "run_date")}) AS row_count,
       row_count > 0 AS should_load
FROM {sql.CHANGES}, {sql.days("2024-01-01", "2024-02-02", "run_date")} GROUP BY 1, 2"""


def since_extract(
    spark: SparkSession, data_dir: str, label: str = "2024-01-15/10:00"
) -> DataFrame:
    """Extract all requests at or after the hour given by the run label."""
    requests = extract.filter_since(
        open_tables(spark, data_dir)[REQUESTS.table],
        "request_date",
        parse_run_label(label),
    )
    return requests.select(
        "id", "user_id", "activity_type", "http_status", "request_date"
    )


REQUESTS_SINCE_SQL = f"""
SELECT id, user_id, activity_type, http_status, request_date FROM {sql.REQUESTS}
WHERE request_date >= TIMESTAMP '2024-01-15 10:00:00'"""


def source_zone_extract(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Extract a run's requests using day boundaries in the source time zone (UTC+7), and add ``source_day``."""
    schedule = Schedule(source_zone=timezone(timedelta(hours=7)))
    requests = extract.filter_by_run_window(
        open_tables(spark, data_dir)[REQUESTS.table], "request_date", run_date, schedule
    )
    source_day = schedule.source_day(col("request_date")).alias("source_day")
    return requests.select("id", "user_id", "request_date", source_day)


LOCAL_WINDOW_SQL = f"""
SELECT id, user_id, request_date, (request_date + INTERVAL 7 HOUR)::DATE AS source_day FROM {sql.REQUESTS}
WHERE {sql.in_window("(request_date + INTERVAL 7 HOUR)")}"""


def excluded_ids_extract(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Extract a run's requests, excluding service accounts. ``gate_count`` shares the filter, so the counts match."""
    window_requests = extract.filter_by_run_window(
        open_tables(spark, data_dir)[REQUESTS.table], "request_date", run_date
    )
    requests = extract.exclude_ids(window_requests, "user_id", SERVICE_USERS)
    gate_count = requests.agg(count("*")).scalar().alias("gate_count")
    return requests.select("id", "user_id", "activity_type", "request_date", gate_count)


CUSTOMER_WINDOW_SQL = f"""
SELECT id, user_id, activity_type, request_date, count(*) OVER () AS gate_count FROM {sql.REQUESTS}
WHERE {sql.in_window("request_date")} AND user_id NOT IN (7534, 7934)"""


def capped_extract(
    spark: SparkSession, data_dir: str, limit: int = 1_000_000
) -> DataFrame:
    """Extract the oldest ``limit`` requests for a target with a row limit, along with the remaining row count."""
    requests = open_tables(spark, data_dir)[REQUESTS.table].select(
        "id", "user_id", "request_date"
    )
    return cap_rows(requests, limit, ["request_date", "id", "user_id"])


OLDEST_REQUESTS_SQL = f"""
SELECT id, user_id, request_date, greatest(count(*) OVER () - 1000000, 0) AS rows_left FROM {sql.REQUESTS}
ORDER BY request_date NULLS LAST, id NULLS LAST, user_id NULLS LAST LIMIT 1000000"""


def run_labels_and_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run label, extract window and row count for a run starting in each hour of the request log."""
    return extract.hourly_run_windows(
        open_tables(spark, data_dir)[REQUESTS.table], "request_date"
    )


HOURLY_WINDOWS_SQL = f"""
WITH runs AS (
    SELECT DISTINCT date_trunc('hour', request_date) AS logical_ts, (request_date + INTERVAL 7 HOUR)::DATE AS last_day
    FROM {sql.REQUESTS} WHERE request_date IS NOT NULL),
days AS (SELECT request_date::DATE AS day, count(*) AS size FROM {sql.REQUESTS} GROUP BY 1)
SELECT logical_ts, strftime(logical_ts + INTERVAL 7 HOUR, '%Y-%m-%d/%H:00') AS run_label, last_day - 1 AS first_day,
       last_day, coalesce(sum(size), 0)::BIGINT AS rows_in_window
FROM runs LEFT JOIN days ON {sql.in_window("day", "last_day")} GROUP BY ALL"""


def consistent_user_sample(
    spark: SparkSession, data_dir: str, modulus: int = 10
) -> DataFrame:
    """Write a deterministic sample of one in ``modulus`` users to a development lake and return the row IDs.

    All rows of each sampled user are included, so joins across tables still work.
    """
    tables = open_tables(spark, data_dir)
    lake = Lake.scratch(spark)

    def write_sample(spec: TableSpec) -> tuple[str, DataFrame]:
        sample_df = sample_entities(tables[spec.table], "user_id", modulus).drop(
            *CONFIDENTIAL_COLUMNS
        )
        materialized_df = materialize_table(lake, spec.table, sample_df)
        return spec.table, materialized_df.select(
            "user_id", col(ROW_ID_COLUMNS[spec]).cast("string").alias("row_ref")
        )

    return stack_tables(
        dict(
            run_concurrently(
                spark, [partial(write_sample, spec) for spec in ROW_ID_COLUMNS]
            )
        )
    )


SAMPLED_ROWS_SQL = """
SELECT * FROM (
    SELECT 'activity_request' AS table_name, user_id, id::VARCHAR AS row_ref FROM activity_request
    UNION ALL SELECT 'user_login_history', user_id, id::VARCHAR FROM user_login_history
    UNION ALL SELECT 'device_info', user_id, id::VARCHAR FROM device_info
    UNION ALL SELECT 'account_info', user_id, account_ref FROM account_info)
WHERE ('0x' || sha256(user_id::VARCHAR)[1:8])::BIGINT % 10 = 0"""
