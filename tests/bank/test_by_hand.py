"""Run jobs on small handwritten datasets, checking their results and stored tables against hand-computed values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from lakeload.bank import extracts, feeds, users
from lakeload.bank.tables import SCHEMAS
from lakeload.storage.lake import Lake
from tests.compare import assert_rows
from tests.support import at

PAYMENT_COLUMNS = "id account_ref agency_code amount status updated_date"


@pytest.fixture
def bank(frame, tmp_path):
    """Provide a helper that writes a source table from a subset of its columns and returns the data directory."""

    def write_table(table_name, columns, rows):
        partial_rows = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        full_rows = [
            tuple(map(row.get, StructType.fromDDL(SCHEMAS[table_name]).names))
            for row in partial_rows
        ]
        frame(SCHEMAS[table_name], full_rows).write.parquet(
            str(tmp_path / f"{table_name}.parquet")
        )
        return str(tmp_path)

    return write_table


@pytest.fixture
def job_lake(lake, monkeypatch):
    """Patch ``Lake.scratch`` so that jobs write to the test lake, and return that lake."""
    monkeypatch.setattr(Lake, "scratch", lambda _: lake)
    return lake


def test_user_overview_joins_do_not_fan_out(spark, bank):
    logins = [
        (1, 7, "NEW", at(1)),
        (2, 7, "ACTIVE", at(2)),
        (3, 8, None, None),
        (4, None, "NEW", at(1)),
    ]
    bank("user_login_history", "id user_id status update_date", logins)
    bank(
        "activity_request",
        "id user_id request_date",
        [(1, 7, at(3)), (1, 7, at(3)), (2, 7, at(4)), (3, 9, at(5))],
    )
    bank(
        "account_info",
        "account_ref user_id balance",
        [("a", 7, Decimal(10)), ("b", 7, Decimal(-3))],
    )
    payments = [
        (n, "a", "red", Decimal(2), status, None)
        for n, status in enumerate(["SUCCESS", "SUCCESS", "FAILED"])
    ]
    overview_df = users.user_overview(
        spark, bank("donation_payment", PAYMENT_COLUMNS, payments)
    )
    assert_rows(
        overview_df, [(7, "ACTIVE", 2, at(4), 2, 7, 4), (8, None, 0, None, 0, 0, 0)]
    )


def test_quarantines_failed_downloads_and_malformed_records(spark, bank, job_lake):
    downloads = [
        (1, 200, "csv", "1,a,2,,,,,\nshort"),
        (2, 503, "csv", ""),
        (3, 200, "json", "["),
        (4, 200, "json", ""),
    ]
    input_dir = bank("stadium_feed", "fetch_id http_status body_format body", downloads)
    assert (
        feeds.csv_to_json_records(spark, input_dir).count() == 1
        and feeds.json_records_read(spark, input_dir).isEmpty()
    )
    assert_rows(job_lake.derived("stadium_failed_downloads").read(), [(2, 503)])
    assert_rows(
        job_lake.derived("stadium_bad_lines").read(), [(1, 2, "short", "field_count")]
    )
    assert_rows(
        job_lake.derived("stadium_bad_payloads").read(), [(3, "broken"), (4, "missing")]
    )


def test_development_sample_excludes_pii_columns(spark, data_dir, job_lake):
    extracts.consistent_user_sample(spark, data_dir)
    columns_per_table = [set(table.read().columns) for table in job_lake.data.tables()]
    pii_columns = {
        "email",
        "phone",
        "full_name",
        "birth_date",
        "account_number",
        "holder_name",
        "note",
        "log_data",
    }
    assert len(columns_per_table) == 4 and all(
        pii_columns.isdisjoint(columns) for columns in columns_per_table
    )
