"""Aggregate a key table to one row per key id, so that joining it never duplicates a lake row.

Duplicate loads and interrupted rotations leave several keys per id. These form a small key ring and are tried in turn.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from lakeload.names import KEY_ID, KEYSET
from lakeload.operators.relational import union_all
from lakeload.operators.sealing import (
    EncryptedColumn,
    EncryptionSpec,
    fingerprint,
    with_key_id,
)
from lakeload.operators.skew import hot_keys, skew_aware_join
from lakeload.session import pin

KEY_RING = "_ring"

# An id with more keys than this is oversized: its keys are validated before they are joined to its rows.
UNTESTED_KEY_LIMIT = 8
# Approximate number of keys per id that one task tests.
KEYS_PER_TRIAL = 1000


def build_key_rings(
    df: DataFrame, keys_df: DataFrame, sealing: EncryptionSpec
) -> DataFrame:
    """Return one row per key id in ``keys_df``, whose ``KEY_RING`` includes every key that decrypts a value in ``df``."""
    keys_df = keys_df.where(col(KEY_ID).isNotNull()).select(KEY_ID, KEYSET)
    num_buckets = ceil(col("count") / KEYS_PER_TRIAL).cast("int").alias("_parts")
    oversized_ids_df = (
        keys_df.groupBy(KEY_ID)
        .count()
        .where(col("count") > UNTESTED_KEY_LIMIT)
        .select(KEY_ID, num_buckets)
    )
    if oversized_ids_df.isEmpty():
        return _group_keys_into_rings(keys_df)
    return _group_keys_into_rings(
        _nullify_excess_keys(
            select_encrypted_values(df, sealing),
            keys_df,
            sealing,
            pin(oversized_ids_df),
        )
    )


def select_encrypted_values(df: DataFrame, sealing: EncryptionSpec) -> DataFrame:
    """Select only the columns needed for decryption: key id, ciphertexts and associated data."""
    required_columns = [
        KEY_ID,
        *sealing.names,
        *(column.associated_column for column in sealing.columns),
    ]
    return with_key_id(df, sealing.key_column).select(*dict.fromkeys(required_columns))


def try_decrypt_with_ring(df: DataFrame, column: EncryptedColumn) -> Column:
    """Decrypt ``column`` with the first matching key in the row's key ring, or return null if none matches."""
    return aggregate(
        KEY_RING,
        lit(None).cast("string"),
        lambda acc, key: coalesce(acc, column.unseal(df, key)),
    )


def _group_keys_into_rings(keys_df: DataFrame) -> DataFrame:
    return keys_df.groupBy(KEY_ID).agg(collect_set(KEYSET).alias(KEY_RING))


def _nullify_excess_keys(
    df: DataFrame,
    keys_df: DataFrame,
    sealing: EncryptionSpec,
    oversized_ids_df: DataFrame,
) -> DataFrame:
    """Return ``keys_df``, nulling out each key of an oversized id that decrypts none of that id's values in ``df``.

    Trying every key on every value would be quadratic. Rows with the same id almost always share one valid key,
    so all keys are tried on a single row first, then only on the rows that its keys cannot fully decrypt.
    Each id's keys are salted into ``_parts`` buckets and tested in parallel. Only fingerprints are checkpointed.
    """
    flagged_keys_df = skew_aware_join(keys_df, oversized_ids_df, KEY_ID)
    salt = pmod(F.hash(KEYSET), "_parts").alias("_part")
    candidate_keys_df = flagged_keys_df.dropna(subset="_parts").select(
        KEY_ID, KEYSET, fingerprint(), salt
    )
    hot_key_ids = hot_keys(df, KEY_ID)
    affected_df = skew_aware_join(
        df.dropna("all", subset=sealing.names),
        oversized_ids_df,
        KEY_ID,
        "inner",
        hot_key_ids,
    ).distinct()

    def find_matching_keys(probe_df: DataFrame) -> DataFrame:
        replicated_df = probe_df.withColumn(
            "_part", explode(sequence(lit(0), col("_parts") - 1))
        )
        trials_df = replicated_df.join(
            candidate_keys_df.hint("merge"), [KEY_ID, "_part"]
        )
        matches_df = pin(
            trials_df.where(sealing.is_opened_by(df, col(KEYSET)))
            .select(KEY_ID, "fingerprint")
            .distinct()
        )
        return candidate_keys_df.join(
            matches_df, [KEY_ID, "fingerprint"], "left_semi"
        ).select(KEY_ID, KEYSET)

    initial_keys_df = find_matching_keys(
        affected_df.groupBy(KEY_ID)
        .agg(F.min(struct("*")).alias("_row"))
        .select("_row.*")
    )
    joined_df = skew_aware_join(
        affected_df, _group_keys_into_rings(initial_keys_df), KEY_ID, hot=hot_key_ids
    )
    decrypt_failures = [
        col(column.name).isNotNull() & try_decrypt_with_ring(df, column).isNull()
        for column in sealing.columns
    ]
    fallback_keys_df = find_matching_keys(
        joined_df.where(reduce(operator.or_, decrypt_failures)).drop(KEY_RING)
    )
    untested_keys_df = flagged_keys_df.select(
        KEY_ID, when(col("_parts").isNull(), col(KEYSET)).alias(KEYSET)
    )
    return union_all([untested_keys_df, initial_keys_df, fallback_keys_df])
