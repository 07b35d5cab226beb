"""Handle data subject access and erasure requests.

``subjects_df`` is a DataFrame of any size with a single column, named after the lake table's plaintext
subject ID column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lakeload.names import BATCH_ID, KEY_ID, LOAD_DATE, LOADED_AT
from lakeload.operators.encryption import decrypt_columns
from lakeload.operators.sealing import EncryptionSpec, with_key_id
from lakeload.operators.skew import skew_aware_join
from lakeload.session import pin
from lakeload.storage.keys import KeyTable
from lakeload.storage.lake import LakeTable


def filter_subject_rows(subjects_df: DataFrame, df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that belong to the given data subjects."""
    (subject_column,) = subjects_df.columns
    return skew_aware_join(df, subjects_df.distinct(), subject_column, "left_semi")


def export_subject_rows(
    df: DataFrame, keys_df: DataFrame, sealing: EncryptionSpec
) -> DataFrame:
    """Decrypt ``df`` and return each distinct row version with its first and last load times.

    Only the keys for these rows are used, so no other subject's data is decrypted.
    """
    keyed_df = pin(with_key_id(df, sealing.key_column))
    decrypted_df = decrypt_columns(
        keyed_df, _get_keys_for_rows(keyed_df, keys_df, sealing.key_column), sealing
    )
    return decrypted_df.groupBy(*df.drop(LOADED_AT, LOAD_DATE, BATCH_ID).columns).agg(
        F.min(LOADED_AT).alias("first_loaded"), F.max(LOADED_AT).alias("last_loaded")
    )


def erase_subjects(
    table: LakeTable, subjects_df: DataFrame, key_copies: Sequence[KeyTable] = ()
) -> DataFrame:
    """Exclude subjects from future loads of ``table``, then destroy their row keys and return the deletion receipts.

    ``key_copies`` are replicas of the key table, such as one used by a decrypting stream. Erasure is final once
    ``table.remnants()`` is empty and the replicas have no leftover files.
    """
    key_column = table.required_sealing().key_column
    matched_df = filter_subject_rows(subjects_df, table.history.read())
    table.erased.add(subjects_df)
    for replica in key_copies:
        erase_rows(replica, matched_df, key_column)
    return erase_rows(table.keys, matched_df, key_column)


def erase_rows(key_table: KeyTable, df: DataFrame, key_column: str) -> DataFrame:
    """Crypto-shred the PII in ``df`` by destroying its row keys, without modifying the stored rows.

    Returns the keys' deletion receipts. Unlike ``erase_subjects``, this does not affect future loads.
    """
    return key_table.destroy(
        _get_keys_for_rows(df, key_table.read(), key_column).withColumn(
            "reason", lit("erased")
        )
    )


def _get_keys_for_rows(df: DataFrame, keys_df: DataFrame, key_column: str) -> DataFrame:
    return skew_aware_join(
        keys_df,
        with_key_id(df, key_column).select(KEY_ID).distinct(),
        KEY_ID,
        "left_semi",
    )
