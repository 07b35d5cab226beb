"""Small test dataset for the bank tables, consisting mostly of edge cases.

All people, numbers, keys and ciphertext corruption are synthetic.
"""

from __future__ import annotations

import hashlib
from datetime import timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeload.bank.tables import ACCOUNTS, SCHEMAS
from lakeload.functions.clock import EPOCH, to_micros
from tests import openssl
from tests.support import at

# Account history columns: plaintext type and, for PII columns, the associated data (AAD) column.
_ACCOUNT_COLUMNS = {
    "row_loaded_ts": ("TIMESTAMP", ""),
    "account_ref": ("STRING", ""),
    "user_id": ("INT64", ""),
    "holder_name": ("STRING", "product_code"),
    "account_number": ("STRING", "account_ref"),
    "status": ("STRING", ""),
    "product_code": ("STRING", ""),
    "balance": ("FLOAT64", ""),
    "branch_code": ("STRING", ""),
    "updated_date": ("TIMESTAMP", ""),
}
_REQUEST_COLUMNS = {
    "id": "INT64",
    "user_id": "INT64",
    "activity_type": "STRING",
    "channel": "STRING",
    "http_status": "INT64",
    "duration_ms": "INT64",
    "note": "STRING",
    "request_date": "TIMESTAMP",
}


def write_tables(output_dir: Path) -> None:
    """Write each table as ``<name>.parquet``. Columns missing from a row default to null."""
    tables = {**_build_source_tables(), **_build_account_history(), **_metadata()}
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )


def _make_records(columns: str, values) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def _build_source_tables() -> dict[str, list[dict]]:
    requests = [(0, 7, at(9), at(9))] * 150 + [
        (1, None, at(9), None),
        (2, 8, None, at(9)),
        (3, 9, EPOCH, at(1)),
    ]
    for i in range(4, 300):
        requested_at = at(1) + timedelta(hours=2 * i)
        requests.append(
            (i, i % 170, requested_at, requested_at + timedelta(minutes=i % 7 - 2))
        )

    logins = [
        (1, 1, "+1", "ACTIVE", None),
        (2, 1, "+2\n", "CLOSED", at(2)),
        (3, 2, "+2", "CLOSED", at(2)),
        (4, 2, "None", "ACTIVE", at(2)),
        (5, 3, "None", "closed", at(2)),
        (6, None, "+1", "CLOSED", at(2)),
    ]
    devices = [
        (2, "tablet"),
        (2, "tablet"),
        (4, "tablet"),
        (5, "+1"),
        (6, ""),
        (None, "tablet"),
    ]
    accounts = [
        ("sound", "0001", "Ann\r\nAsh\n", None, Decimal("0.10"), at(29)),
        ("new", "nan", None, "None", None, at(30, 23, 59, 59, 999999)),
        ("tomorrow", "0009", "Di Dogwood", "SAVE", Decimal(1), at(31)),
        ("undated", "0010", "Ed Elm", "SAVE", Decimal(1), None),
    ]
    cases = product(
        ["A", None],
        [Decimal(-5), None],
        ["FAILED", "SUCCESS", "failed", None],
        [at(2), at(24), None],
    )
    payments = [
        (-1, "never seen", Decimal(0), "FAILED", at(25)),
        *((n, *case) for n, case in enumerate(cases)),
    ]
    return {
        "activity_request": _make_records(
            "id user_id request_date received_at", requests
        ),
        "user_login_history": _make_records(
            "id user_id phone status update_date", logins
        ),
        "device_info": _make_records("user_id device_ref", devices),
        "account_info": _make_records(
            "account_ref account_number holder_name product_code balance updated_date",
            accounts,
        ),
        "donation_payment": _make_records(
            "id agency_code amount status updated_date", payments
        ),
    }


def _build_account_history() -> dict[str, list[dict]]:
    rows, keys = [], []

    def add_account(
        ref,
        day=3,
        number="0001",
        name="Ann Ash",
        has_key=True,
        invalid_keys=(),
        copies=1,
        **overrides,
    ):
        key_id = f"{ref}#{to_micros(at(day, 3, 5) - EPOCH)}"
        key = hashlib.sha256(key_id.encode()).digest()
        keys.extend(
            {"key_id": key_id, "keyset": keyset}
            for keyset in [*invalid_keys, *([key] if has_key else [])]
        )
        row = {
            "row_loaded_ts": at(day, 3, 5),
            "account_ref": ref,
            "user_id": 1,
            "updated_date": at(2),
        }
        row |= {
            "account_number": openssl.encrypt(number, key, ref),
            "holder_name": openssl.encrypt(name, key, None),
        }
        rows.extend([row | overrides] * copies)

    add_account("sound", copies=3)
    add_account("sound", day=4)
    add_account("with#mark", number="001", name="é🙂", balance=float("nan"))
    add_account("blank", number="", name=None, user_id=None)
    add_account("all null", number=None, name=None, invalid_keys=[bytes(32)])
    add_account("keyless", has_key=False)
    add_account("short key", has_key=False, invalid_keys=[b"short", bytes(16)])
    add_account(
        "flooded",
        invalid_keys=[bytes([i]) * 32 for i in range(30)],
        copies=20,
        user_id=2,
    )
    add_account("moved", product_code="ELSEWHERE")
    add_account("healed", holder_name=b"")
    add_account("healed", day=5)
    add_account("spoiled")
    add_account("spoiled", day=5, account_number=bytes(40), updated_date=at(4))
    keys += _make_records(
        "key_id keyset",
        [("orphan#1704251100000000", bytes(32)), ("no load time", bytes(32))],
    )
    return {"lake_account_info": rows, "lake_account_keys": keys}


def _metadata() -> dict[str, list[dict]]:
    dictionary_rows, lake_columns = [], []
    for position, (name, (plain_type, aad_column)) in enumerate(
        _ACCOUNT_COLUMNS.items(), 1
    ):
        lake_columns.append(
            (ACCOUNTS.lake_table, name, "BYTES" if aad_column else plain_type, position)
        )
        pii_fields = (
            ("TRUE", "account_ref", aad_column) if aad_column else ("FALSE", "", "")
        )
        if name != "branch_code":
            for schema in ("ledger", "billing"):
                dictionary_rows.append(
                    (
                        schema,
                        "account_info",
                        position,
                        name,
                        plain_type,
                        *pii_fields,
                        "",
                        "",
                    )
                )
    for position, (name, plain_type) in enumerate(_REQUEST_COLUMNS.items(), 1):
        dictionary_rows.append(
            (
                "identity",
                "activity_request",
                position,
                name,
                plain_type,
                "FALSE",
                "",
                "",
                "",
                "",
            )
        )
    dictionary_rows.append(("other", "unreviewed", 1, "", "", "maybe", "", "", "", ""))
    return {
        "data_dictionary": _make_records(
            " ".join(StructType.fromDDL(SCHEMAS["data_dictionary"]).names),
            dictionary_rows,
        ),
        "lake_catalog": _make_records(
            "lake_table column_name data_type ordinal_position", lake_columns
        ),
        "source_catalog": [],
    }
