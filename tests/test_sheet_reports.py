"""Test data dictionary sheet and catalog reports against hand-computed results."""

import pytest

from lakeload.bank.tables import SCHEMAS
from lakeload.plans import columns
from lakeload.plans.drift import build_drift_report
from tests.compare import assert_rows


@pytest.fixture
def sheet(frame):
    sheet_rows = [
        ("row_loaded_ts", "TIMESTAMP", "FALSE", ""),
        ("id", "STRING", "FALSE", ""),
        ("nick", "STRING", "true", "ignored"),
        ("name", "STRING", "TRUE", "id"),
        ("phone", "STRING", "TRUE", "unlisted"),
        ("email", "STRING", "TRUE", "id"),
    ]
    return frame(
        SCHEMAS["data_dictionary"],
        [
            ("s", "t", ordinal, *row, "id", "", "")
            for ordinal, row in enumerate(sheet_rows, 1)
        ],
    )


@pytest.fixture
def catalog(frame):
    source_columns = [
        ("t", "id", "int8"),
        *(("t", name, "text") for name in ("name", "zip", "age", "log_data")),
    ]
    return frame(
        SCHEMAS["source_catalog"],
        [
            ("s", *row, 1, None)
            for row in (*source_columns, ("sheetless", "id", "int8"))
        ],
    )


def test_first_pii_row_determines_key_column(sheet):
    assert_rows(
        columns.get_key_columns(sheet).drop(*columns.TABLE_JOIN_KEYS),
        [
            ("id", 2, 4, "name", True, "STRING"),
            ("unlisted", 1, 5, "phone", False, None),
        ],
    )


def test_coverage_ignores_load_timestamp_and_excluded_columns(sheet, catalog):
    assert_rows(
        columns.check_sheet_coverage(sheet, catalog),
        [
            ("s", "t", 4, 5, "age,zip", "email,nick,phone"),
            ("s", "sheetless", 1, 0, "id", ""),
        ],
    )


def test_schema_drift_is_classified_per_column(frame, sheet, catalog):
    tasks_df = frame(
        "table_schema string, table_name string, lake_table string",
        [("s", "t", "old"), ("s", "t", "new")],
    )
    lake_types = {
        "row_loaded_ts": "TIMESTAMP",
        "id": "STRING",
        "nick": "BYTES",
        "name": "STRING",
        "phone": "BYTES",
    }
    lake_columns = [
        ("old", *column, 1, "NO") for column in (*lake_types.items(), ("fax", "STRING"))
    ]
    report_df = build_drift_report(
        tasks_df,
        columns.resolve_columns(sheet, catalog),
        frame(SCHEMAS["lake_catalog"], lake_columns),
    )
    assert dict(report_df.select("column_name", "drift").collect()) == {
        "row_loaded_ts": "matched",
        "id": "retyped",
        "nick": "pii_changed",
        "name": "pii_changed",
        "phone": "matched",
        "email": "new",
        "fax": "missing",
    }
    assert report_df.count() == 7
