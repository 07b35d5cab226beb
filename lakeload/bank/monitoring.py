"""Monitoring for the bank's load schedule: gaps, late-arriving rows, lost versions and volume anomalies."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakeload.bank import sql
from lakeload.bank.tables import (
    FIRST_DAY,
    LAST_DAY,
    LOGINS,
    PAYMENTS,
    REQUESTS,
    open_tables,
)
from lakeload.functions.clock import DAY, midnight
from lakeload.models.incremental import (
    DailyModel,
    build_daily_sketches,
    estimate_rolling_distinct,
)
from lakeload.operators.relational import stack_tables
from lakeload.plans.schedule import DAILY_SCHEDULE, TimeRange
from lakeload.quality import arrivals, volumes
from lakeload.storage.lake import Lake

# Backfill lookback for missed runs, in days.
CATCH_UP_DAYS = 8


def load_calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize account loads by day: missing or duplicate loads, new versions and data freshness."""
    return volumes.build_daily_load_summary(
        open_tables(spark, data_dir)["lake_account_info"],
        ["account_ref", "updated_date"],
    )


LOAD_CALENDAR_SQL = f"""
WITH loaded AS (SELECT *, row_loaded_ts::DATE AS day FROM {sql.ACCOUNT_HISTORY}),
calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS load_date FROM loaded),
debuts AS (SELECT min(day) AS day FROM loaded GROUP BY account_ref, updated_date),
counted AS (
    SELECT load_date, count(DISTINCT row_loaded_ts) AS loads, count(day) AS row_count
    FROM calendar LEFT JOIN loaded ON day = load_date GROUP BY 1)
SELECT *, (SELECT count(*) FROM debuts WHERE day = load_date) AS new_versions,
       CASE loads WHEN 0 THEN 'missing' WHEN 1 THEN 'ok' ELSE 'repeated' END AS outcome,
       (SELECT max(updated_date) FROM loaded WHERE day <= load_date) AS newest_change
FROM counted"""


def late_rows_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that no daily run will load because they arrived too late or have no request date."""
    requests_df = open_tables(spark, data_dir)[REQUESTS.table].select(
        "id", "request_date", "received_at"
    )
    return arrivals.find_missed_rows(requests_df, "request_date", "received_at")


MISSED_REQUESTS_SQL = f"""
SELECT id, request_date, received_at, request_date::DATE + INTERVAL '2 days 3 hours 5 minutes' AS last_chance,
       CASE WHEN request_date IS NULL THEN 'no_date' ELSE 'late' END AS reason
FROM {sql.REQUESTS} WHERE request_date IS NULL OR received_at > last_chance"""


def lookback_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare late-arriving requests captured against rows reloaded for each lookback window length."""
    requests_df = open_tables(spark, data_dir)[REQUESTS.table]
    return arrivals.compute_lookback_costs(
        requests_df, "request_date", "received_at", CATCH_UP_DAYS
    )


LOOKBACK_COSTS_SQL = f"""
WITH taken AS (
    SELECT lookback, len([
        later FOR later IN range(lookback + 1)
        IF coalesce(received_at <= request_date::DATE + later::INT + INTERVAL '1 day 3 hours 5 minutes', true)]) AS runs
    FROM {sql.REQUESTS}, range(9) t(lookback) WHERE request_date IS NOT NULL)
SELECT lookback::INT AS lookback_days, count(*) FILTER (runs > 0) AS rows_caught,
       count(*) FILTER (runs = 0) AS rows_missed, sum(runs)::BIGINT AS rows_loaded
FROM taken GROUP BY 1"""


def overwritten_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the login versions a daily extract would miss if the source kept only the latest version."""
    lost_versions_df = arrivals.lost_versions(
        open_tables(spark, data_dir)[LOGINS.table], "user_id", "update_date"
    )
    return lost_versions_df.withColumnRenamed("keys_affected", "users_affected")


LOST_VERSIONS_SQL = f"""
WITH judged AS (
    SELECT user_id, update_date::DATE AS change_day,
           lead(update_date) OVER (PARTITION BY user_id ORDER BY update_date, id)
               <= change_day + INTERVAL '1 day 3 hours 5 minutes' AS lost
    FROM {sql.LOGINS} WHERE user_id IS NOT NULL AND update_date IS NOT NULL)
SELECT change_day, count(*) AS versions, count(*) FILTER (lost) AS lost_versions,
       count(DISTINCT user_id) FILTER (lost) AS users_affected
FROM judged GROUP BY 1"""


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly row counts of high-volume source tables with the same hour of day over the previous week."""
    tables = open_tables(spark, data_dir)
    time_range = TimeRange(
        midnight(FIRST_DAY + volumes.BASELINE_DAYS * DAY), midnight(LAST_DAY + DAY)
    )
    monitored_specs = (REQUESTS, LOGINS, PAYMENTS)
    return stack_tables(
        {
            s.table: volumes.detect_volume_anomalies(
                tables[s.table], s.date_column, time_range
            )
            for s in monitored_specs
        }
    )


VOLUME_ANOMALIES_SQL = f"""
WITH grid AS (
    SELECT * FROM unnest(['activity_request', 'user_login_history', 'donation_payment']) n(table_name),
                  range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-31', INTERVAL 1 HOUR) h(hour_start)),
counted AS (
    SELECT table_name, hour_start, count(changed_at) AS row_count
    FROM grid LEFT JOIN (SELECT *, date_trunc('hour', changed_at) AS hour_start FROM {sql.CHANGES})
        USING (table_name, hour_start) GROUP BY ALL),
compared AS (
    SELECT *, quantile_disc(row_count, 0.5) OVER (
        PARTITION BY table_name, hour(hour_start) ORDER BY hour_start ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual
    FROM counted)
SELECT *, CASE WHEN usual < 10 THEN 'too_few' WHEN row_count < usual / 2 THEN 'low'
               WHEN row_count > usual * 2 THEN 'high' ELSE 'normal' END AS verdict
FROM compared WHERE hour_start >= TIMESTAMP '2024-01-08'"""


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the typical and worst-case lag before requests become visible at the source, per day."""
    lags_df = arrivals.estimate_arrival_lag_quantiles(
        open_tables(spark, data_dir)[REQUESTS.table], "request_date", "received_at"
    )
    return lags_df.withColumnRenamed("day", "request_day")


def approx_window_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, and therefore encryption keys, per day, extract window and backfill window."""
    table = Lake.scratch(spark).derived("daily_user_sketches", "run_date")
    build_sketches = partial(build_daily_sketches, day_column="run_date", key="user_id")
    DailyModel(table, "request_date", build_sketches).build(
        open_tables(spark, data_dir)[REQUESTS.table]
    )
    lookbacks = {
        "day_users": 0,
        "window_users": DAILY_SCHEDULE.lookback_days,
        "catch_up_users": CATCH_UP_DAYS,
    }
    return estimate_rolling_distinct(table.read(), "run_date", lookbacks)
