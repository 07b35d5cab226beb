"""SQL fragments shared by the jobs' ``*_SQL`` queries. Timestamps are converted to timezone-naive UTC on read."""

from __future__ import annotations

from lakeload.bank.tables import SOURCES

_LINE_BREAK_PATTERN = r"(\r\n|[\n\r\x0B\f\x1C-\x1E\x{85}\x{2028}\x{2029}])"


def _select_in_utc(table: str, *timestamp_columns: str) -> str:
    replacements = ", ".join(
        f"{name} AT TIME ZONE 'UTC' AS {name}" for name in timestamp_columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


REQUESTS = _select_in_utc("activity_request", "request_date", "received_at")
LOGINS = _select_in_utc("user_login_history", "update_date")
DEVICES = _select_in_utc("device_info", "created_date")
ACCOUNTS = _select_in_utc("account_info", "updated_date")
PAYMENTS = _select_in_utc("donation_payment", "updated_date")
ACCOUNT_HISTORY = f"""(
    SELECT *, account_ref || '#' || epoch_us(row_loaded_ts) AS key_id
    FROM {_select_in_utc("lake_account_info", "row_loaded_ts", "updated_date")})"""

LATEST_ACCOUNTS = f"""(
    SELECT * FROM {ACCOUNT_HISTORY}
    QUALIFY row_number() OVER (PARTITION BY account_ref ORDER BY updated_date DESC, row_loaded_ts DESC) = 1)"""

LATEST_USERS = f"""(
    SELECT * FROM {LOGINS} WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY update_date DESC NULLS LAST, id DESC) = 1)"""

# The table name and change timestamp of every row in the five source tables.
CHANGES = "({})".format(
    " UNION ALL ".join(
        f"SELECT '{spec.table}' AS table_name, {spec.date_column} AT TIME ZONE 'UTC' AS changed_at FROM {spec.table}"
        for spec in SOURCES
    )
)


def clean(expr: str) -> str:
    """Return SQL that flattens a string to one line and converts empty strings and null placeholders to NULL."""
    single_line = rf"regexp_replace(regexp_replace({expr}, '{_LINE_BREAK_PATTERN}\z', ''), '{_LINE_BREAK_PATTERN}', ' ', 'g')"
    return f"(CASE WHEN {single_line} NOT IN ('', 'None', 'NaT', 'nan') THEN {single_line} END)"


def clean_columns(*columns: str) -> str:
    """Return a select list that applies ``clean`` to each column and preserves its name."""
    return ", ".join(f"{clean(name)} AS {name}" for name in columns)


def in_window(column: str, run_date: str = "DATE '2024-01-15'") -> str:
    """Return a predicate that checks whether ``column`` falls on the run date or the day before."""
    return f"{column}::DATE BETWEEN {run_date} - 1 AND {run_date}"


def days(start_date: str, end_date: str, alias: str) -> str:
    """Return a subquery with one row per date from ``start_date`` to ``end_date``, inclusive."""
    return f"(SELECT day::DATE AS {alias} FROM generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 DAY) t(day))"
