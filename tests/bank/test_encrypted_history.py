"""Test the encrypted account jobs against a row-by-row reference that decrypts the same tables with OpenSSL."""

import hashlib
import hmac
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest

from lakeload.bank import history, loads, privacy, sql
from lakeload.functions.clock import EPOCH, to_micros
from tests import openssl
from tests.brute_force import clean
from tests.compare import assert_rows, normalize_value, run_sql, read_table_records
from tests.support import at

ASSOCIATED_COLUMNS = {"account_number": "account_ref", "holder_name": "product_code"}


def read_keys(bank_dir):
    keys = defaultdict(list)
    for row in read_table_records(bank_dir, "lake_account_keys"):
        keys[row["key_id"]].append(row["keyset"])
    return dict(keys)


def read_accounts(bank_dir):
    """Return each lake row with its PII decrypted, its key metadata and the keys that decrypt it."""
    keys, accounts = read_keys(bank_dir), []
    for row in read_table_records(bank_dir, "lake_account_info"):
        key_id = f"{row['account_ref']}#{to_micros(row['row_loaded_ts'] - EPOCH)}"
        decrypted, valid_keys = dict.fromkeys(ASSOCIATED_COLUMNS), set()
        for key in keys.get(key_id, []):
            for name, aad_column in ASSOCIATED_COLUMNS.items():
                if (
                    plaintext := openssl.decrypt(row[name], key, row[aad_column])
                ) is not None:
                    decrypted[name] = plaintext
                    valid_keys.add(key)
        readable = sum(plaintext is not None for plaintext in decrypted.values())
        unreadable = (
            sum(row[name] is not None for name in ASSOCIATED_COLUMNS) - readable
        )
        metadata = {
            "key_id": key_id,
            "has_key": key_id in keys,
            "working": valid_keys,
            "stored": row,
        }
        accounts.append(
            SimpleNamespace(
                **row | decrypted | metadata, readable=readable, unreadable=unreadable
            )
        )
    return accounts


@pytest.fixture(scope="module")
def accounts(bank_dir):
    return read_accounts(bank_dir)


@pytest.fixture(scope="module")
def current(accounts):
    sorted_accounts = sorted(
        accounts, key=lambda row: (row.updated_date, row.row_loaded_ts)
    )
    return list({row.account_ref: row for row in sorted_accounts}.values())


def assert_fields(result, rows):
    assert_rows(
        result, [[getattr(row, name) for name in result.columns] for row in rows]
    )


def test_lake_decrypt(spark, bank_dir, accounts):
    assert_fields(privacy.lake_decrypt(spark, bank_dir), accounts)


def test_ciphertext_integrity_audit(spark, bank_dir, accounts):
    outcome_counts = defaultdict(lambda: [0, 0, 0, 0])
    for row in accounts:
        for name in ASSOCIATED_COLUMNS:
            outcomes = [
                row.stored[name] is None,
                not row.has_key,
                getattr(row, name) is not None,
                True,
            ]
            outcome_counts[row.row_loaded_ts, name][outcomes.index(True)] += 1
    assert_rows(
        privacy.ciphertext_integrity_audit(spark, bank_dir),
        [(*key, *counts) for key, counts in outcome_counts.items()],
    )


def test_key_rotation(spark, bank_dir, accounts):
    def build_expected_row(row):
        rotated = row.has_key and row.unreadable == 0
        return SimpleNamespace(
            **vars(row), rotated=rotated, old_key_opens=not rotated and row.readable > 0
        )

    assert_fields(
        privacy.key_rotation(spark, bank_dir), map(build_expected_row, accounts)
    )


def test_orphan_key_cleanup(spark, bank_dir, accounts):
    valid_key_counts = {row.key_id: len(row.working) for row in accounts}
    expected = []
    for key_id, keys in read_keys(bank_dir).items():
        if key_id not in valid_key_counts:
            expected.append((key_id, "orphan", len(keys), 0))
        elif 0 < valid_key_counts[key_id] < len(keys):
            expected.append(
                (
                    key_id,
                    "surplus",
                    len(keys) - valid_key_counts[key_id],
                    valid_key_counts[key_id],
                )
            )
    assert_rows(privacy.orphan_key_cleanup(spark, bank_dir), expected)


def test_subject_access_export(spark, bank_dir, accounts):
    _, closed_users = run_sql(
        bank_dir, f"SELECT user_id FROM {sql.LATEST_USERS} WHERE status = 'CLOSED'"
    )
    result = privacy.subject_access_export(spark, bank_dir)
    load_times = defaultdict(list)
    for row in accounts:
        if (row.user_id,) in closed_users:
            version = tuple(
                normalize_value(getattr(row, name)) for name in result.columns[:-2]
            )
            load_times[version].append(row.row_loaded_ts)
    assert load_times
    assert_rows(
        result,
        [(*version, min(times), max(times)) for version, times in load_times.items()],
    )


def test_masked_current_accounts(spark, bank_dir, current):
    def mask_and_tokenize(number):
        if number is None:
            return None, None
        token = hmac.new(b"analyst-view", number.encode(), hashlib.sha256).hexdigest()
        return number[-4:].rjust(len(number), "*"), token

    expected = [
        (
            row.account_ref,
            *mask_and_tokenize(row.account_number),
            row.status,
            row.updated_date,
        )
        for row in current
    ]
    assert_rows(privacy.masked_current_accounts(spark, bank_dir), expected)


def test_check_unique_encrypted(spark, bank_dir, current):
    refs_by_number = defaultdict(list)
    for row in current:
        refs_by_number[row.account_number].append(row.account_ref)
    duplicate_groups = [
        refs
        for number, refs in refs_by_number.items()
        if number is not None and len(refs) > 1
    ]
    expected = [
        (ref, len(refs), min(refs)) for refs in duplicate_groups for ref in refs
    ]
    assert_rows(privacy.check_unique_encrypted(spark, bank_dir), expected)


def test_overlap_compaction(spark, bank_dir, accounts):
    def get_dedup_key(row):
        return tuple(
            value
            for name, value in row.stored.items()
            if name not in ("row_loaded_ts", *ASSOCIATED_COLUMNS)
        )

    copy_counts = Counter(map(get_dedup_key, accounts))
    lowest_priority_first = sorted(
        accounts, key=lambda row: (-row.readable, row.row_loaded_ts), reverse=True
    )
    deduplicated = {
        get_dedup_key(row): SimpleNamespace(
            **vars(row), copies=copy_counts[get_dedup_key(row)]
        )
        for row in lowest_priority_first
    }
    assert_fields(history.overlap_compaction(spark, bank_dir), deduplicated.values())


def test_existing_lake_append(spark, bank_dir, accounts):
    def to_lake_row(row):
        values = {
            name: clean(value) if isinstance(value, str) else value
            for name, value in row.items()
        }
        values["balance"] = None if row["balance"] is None else float(row["balance"])
        return SimpleNamespace(**values, row_loaded_ts=at(31, 3, 5), branch_code=None)

    source = read_table_records(bank_dir, "account_info")
    appended = [
        to_lake_row(row)
        for row in source
        if row["updated_date"] and at(29) <= row["updated_date"] < at(31)
    ]
    assert_fields(loads.existing_lake_append(spark, bank_dir), accounts + appended)
