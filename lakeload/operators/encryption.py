"""Encrypt and decrypt columns with per-row keys stored in a separate key table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, length, raise_error, struct

from lakeload.functions.casts import from_text
from lakeload.functions.crypto import KEY_BYTES
from lakeload.names import KEY_ID, KEYSET
from lakeload.operators.key_rings import (
    KEY_RING,
    try_decrypt_with_ring,
    build_key_rings,
    select_encrypted_values,
)
from lakeload.operators.sealing import EncryptionSpec, fingerprint, with_key_id
from lakeload.operators.skew import skew_aware_join

# Columns added by ``with_plaintext``: whether the row has any key, and a struct of its decrypted values as strings.
HAS_KEY = "_has_key"
PLAINTEXT = "_clear"


def encrypt_columns(
    df: DataFrame,
    keys_df: DataFrame,
    sealing: EncryptionSpec,
    hot: Sequence | None = None,
) -> DataFrame:
    """Replace the PII columns with ciphertext, using the stored keys in ``keys_df``. Nulls stay null.

    A value without a key fails the job, as it would otherwise silently become null.
    """
    usable_keys_df = (
        keys_df.where(length(KEYSET) == KEY_BYTES)
        .groupBy(KEY_ID)
        .agg(F.min(KEYSET).alias(KEYSET))
    )
    key = coalesce(
        KEYSET,
        raise_error("A row has no stored key; keys must be written before data."),
    )
    ciphertexts = {column.name: column.seal(df, key) for column in sealing.columns}
    joined_df = skew_aware_join(
        with_key_id(df, sealing.key_column), usable_keys_df, KEY_ID, hot=hot
    )
    return joined_df.withColumns(ciphertexts).select(*df.columns)


def decrypt_columns(
    df: DataFrame,
    keys_df: DataFrame,
    sealing: EncryptionSpec,
    hot: Sequence | None = None,
) -> DataFrame:
    """Decrypt columns to their original types (null on failure), adding ``key_id`` and an ``unreadable`` count."""
    decrypted_df = with_plaintext(df, keys_df, sealing, hot)
    return decrypted_df.withColumns(
        {"unreadable": unreadable_count(sealing), **plaintext_values(sealing)}
    ).drop(HAS_KEY, PLAINTEXT)


def with_plaintext(
    df: DataFrame,
    keys_df: DataFrame,
    sealing: EncryptionSpec,
    hot: Sequence | None = None,
) -> DataFrame:
    """Add the key id, ``HAS_KEY`` and ``PLAINTEXT`` columns.

    The ciphertext is preserved, and no row is dropped or duplicated, whatever the state of the keys and values.
    If the hot key ids are known, pass them as ``hot`` (empty if there are none) to skip sampling.
    """
    return decrypt_with_key_rings(
        df, build_key_rings(df, keys_df, sealing), sealing, hot
    )


def decrypt_with_key_rings(
    df: DataFrame,
    key_rings_df: DataFrame,
    sealing: EncryptionSpec,
    hot: Sequence | None = None,
) -> DataFrame:
    """Decrypt like ``with_plaintext``, using prebuilt key rings. The same join adds any extra columns they have."""
    joined_df = skew_aware_join(
        with_key_id(df, sealing.key_column), key_rings_df, KEY_ID, hot=hot
    )
    plaintexts = [
        try_decrypt_with_ring(df, column).alias(column.name)
        for column in sealing.columns
    ]
    return joined_df.withColumns(
        {HAS_KEY: col(KEY_RING).isNotNull(), PLAINTEXT: struct(*plaintexts)}
    ).drop(KEY_RING)


def plaintext_values(sealing: EncryptionSpec) -> dict[str, Column]:
    """Map each PII column to its ``PLAINTEXT`` value, cast to the original type."""
    return {
        column.name: from_text(col(PLAINTEXT)[column.name], column.plain_type)
        for column in sealing.columns
    }


def readable_count(sealing: EncryptionSpec) -> Column:
    """Count the successfully decrypted values in each row of ``with_plaintext`` output."""
    return sum(col(PLAINTEXT)[name].isNotNull().cast("int") for name in sealing.names)


def unreadable_count(sealing: EncryptionSpec) -> Column:
    """Count the non-null values that failed to decrypt in each row of ``with_plaintext`` output."""
    return sum(
        col(name).isNotNull().cast("int") for name in sealing.names
    ) - readable_count(sealing)


def find_valid_keys(
    df: DataFrame, keys_df: DataFrame, sealing: EncryptionSpec
) -> DataFrame:
    """Return the ``key_id`` and ``fingerprint`` of each key that decrypts at least one value with its key id."""
    joined_df = skew_aware_join(
        select_encrypted_values(df, sealing),
        build_key_rings(df, keys_df, sealing),
        KEY_ID,
        "inner",
    )
    valid_keys = F.filter(KEY_RING, lambda key: sealing.is_opened_by(df, key))
    return (
        joined_df.select(KEY_ID, explode(valid_keys).alias(KEYSET))
        .select(KEY_ID, fingerprint())
        .distinct()
    )
