"""Encrypting and decrypting columns. Keys, values and the damage done to them are made up for the tests."""

import hashlib
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lakeload.operators.encryption import (
    decrypt_columns,
    encrypt_columns,
    find_valid_keys,
)
from lakeload.operators.key_rings import KEY_RING, build_key_rings
from lakeload.operators.sealing import EncryptedColumn, EncryptionSpec
from lakeload.quality.encrypted import check_ciphertext_integrity
from tests.compare import assert_rows, records
from tests.support import at

LOADED = at(16, 3, 5)
ENCRYPTION_SPEC = EncryptionSpec("owner", (EncryptedColumn("secret", "context"),))
KEY_SCHEMA = "key_id string, keyset binary"
ENCRYPTED_SCHEMA = (
    "row_loaded_ts timestamp, owner string, context string, secret binary"
)


def key(owner: str, number: int = 0) -> tuple[str, bytes]:
    return (
        f"{owner}#1705374300000000",
        hashlib.sha256(f"{owner}{number}".encode()).digest(),
    )


def encrypt_test_rows(frame, rows, keys) -> list[tuple]:
    plaintext_df = frame(
        ENCRYPTED_SCHEMA.replace("binary", "string"), [(LOADED, *row) for row in rows]
    )
    return [
        tuple(row.values())
        for row in records(
            encrypt_columns(plaintext_df, frame(KEY_SCHEMA, keys), ENCRYPTION_SPEC)
        )
    ]


def test_encryption_round_trips_all_types(frame):
    values = {
        ("STRING", "string"): "é🙂",
        ("INT64", "bigint"): -(2**63),
        ("FLOAT64", "double"): float("inf"),
        ("NUMERIC", "decimal(38,9)"): Decimal("0.000000001"),
        ("BOOL", "boolean"): False,
        ("DATE", "date"): date(1950, 1, 1),
        ("TIMESTAMP", "timestamp"): at(5, 1, 2, 3, 4),
    }
    schema = ", ".join(
        f"a_{lake_type} {spark_type}" for lake_type, spark_type in values
    )
    spec = EncryptionSpec(
        "owner",
        tuple(
            EncryptedColumn(f"a_{name}", "row_loaded_ts", name) for name, _ in values
        ),
    )
    rows = [(LOADED, "a", *values.values()), (LOADED, "a", *[None] * len(values))]
    plaintext_df = frame(f"row_loaded_ts timestamp, owner string, {schema}", rows)
    keys_df = frame(KEY_SCHEMA, [key("a")])
    assert_rows(
        decrypt_columns(
            encrypt_columns(plaintext_df, keys_df, spec), keys_df, spec
        ).select(plaintext_df.columns),
        rows,
    )


def test_encryption_fails_on_missing_key(frame):
    with pytest.raises(Exception, match="no stored key"):
        encrypt_test_rows(frame, [("a", "x", "value")], [key("b")])


def test_decryption_tolerates_corruption_and_preserves_row_count(frame):
    owners = ["doubled", "moved", "cut", "keyless", "short_key"]
    ciphertexts = {
        row[1]: row[3]
        for row in encrypt_test_rows(
            frame, [(name, None, name) for name in owners], map(key, owners)
        )
    }
    rows = [
        (name, "elsewhere" if name == "moved" else "", ciphertexts[name])
        for name in owners
        if name != "cut"
    ]
    rows += [("cut", None, ciphertexts["cut"][:size]) for size in (0, 5, 20, -1)] + [
        ("cut", None, None)
    ]
    keys = [key("doubled", 1), *map(key, owners[:3]), (key("short_key")[0], b"short")]
    keys += [(None, key("nameless", number)[1]) for number in range(20)]
    result_df = decrypt_columns(
        frame(ENCRYPTED_SCHEMA, [(LOADED, *row) for row in rows]),
        frame(KEY_SCHEMA, keys),
        ENCRYPTION_SPEC,
    )
    assert_rows(
        result_df.select("owner", "secret", "unreadable"),
        [
            ("doubled", "doubled", 0),
            ("cut", None, 0),
            *[(name, None, 1) for name in owners[1:] + ["cut"] * 3],
        ],
    )


def test_decryption_handles_skewed_key_id_with_many_candidate_keys(frame):
    rows = encrypt_test_rows(frame, [("hot", "", "common")] * 3000, [key("hot", 1234)])
    other_rows = [("hot", "", "rare"), ("cold", "", "cold"), ("lost", "", "x")]
    rows += encrypt_test_rows(frame, other_rows, map(key, ["hot", "cold", "lost"]))
    keys = [key("cold"), *[key("hot", number) for number in range(3000)]]
    keys += [key("lost", number) for number in range(1, 20)]
    rows = frame(ENCRYPTED_SCHEMA, rows).checkpoint()
    keys = frame(KEY_SCHEMA, keys).checkpoint()

    counts_df = (
        decrypt_columns(rows, keys, ENCRYPTION_SPEC).groupBy("secret").agg(count("*"))
    )
    assert_rows(counts_df, [("common", 3000), ("rare", 1), ("cold", 1), (None, 1)])
    assert_rows(
        check_ciphertext_integrity(rows, keys, ENCRYPTION_SPEC),
        [(LOADED, "secret", 0, 0, 3002, 1)],
    )
    assert find_valid_keys(rows, keys, ENCRYPTION_SPEC).count() == 3


def test_oversized_key_rings_are_pruned_for_many_key_ids(frame):
    owners = [str(number) for number in range(9000)]
    df = frame(
        ENCRYPTED_SCHEMA,
        encrypt_test_rows(
            frame, [(name, "", name) for name in owners[::100]], map(key, owners[::100])
        ),
    )
    keys_df = frame(
        KEY_SCHEMA, [key(name, number) for name in owners for number in range(9)]
    ).checkpoint()
    ring_sizes_df = (
        build_key_rings(df, keys_df, ENCRYPTION_SPEC).groupBy(F.size(KEY_RING)).count()
    )
    assert_rows(ring_sizes_df, [(1, 90), (0, 8910)])
