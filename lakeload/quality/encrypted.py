"""Audits of encrypted lake tables. None of them returns or writes plaintext or key material."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from lakeload.functions.crypto import create_ephemeral_tokenizer
from lakeload.names import KEY_ID, LOADED_AT
from lakeload.operators.encryption import PLAINTEXT, HAS_KEY, with_plaintext
from lakeload.operators.relational import union_all
from lakeload.operators.sealing import EncryptionSpec, with_key_id
from lakeload.operators.skew import skew_aware_join
from lakeload.session import pin


def check_key_coverage(df: DataFrame, keys_df: DataFrame, key_column: str) -> DataFrame:
    """Return key IDs with no key, no rows or multiple keys; ``finding`` is 'no_key', 'orphan' or 'several_keys'.

    Both inputs are unioned and counted in a single aggregation, which avoids joining rows to keys.
    """
    combined_df = union_all(
        [
            with_key_id(df, key_column).select(KEY_ID, lit(True).alias("is_row")),
            keys_df.select(KEY_ID, lit(False).alias("is_row")),
        ]
    )
    finding = (
        when(col("key_count") == 0, "no_key")
        .when(col("lake_rows") == 0, "orphan")
        .when(col("key_count") > 1, "several_keys")
    )
    return (
        combined_df.groupBy(KEY_ID)
        .agg(
            count_if("is_row").alias("lake_rows"),
            count_if(~col("is_row")).alias("key_count"),
        )
        .withColumn("finding", finding)
        .where(col("finding").isNotNull())
    )


def check_ciphertext_integrity(
    df: DataFrame, keys_df: DataFrame, sealing: EncryptionSpec
) -> DataFrame:
    """Count values that are null, lack a key, decrypt, or fail authentication, per load and encrypted column."""

    def count_outcomes(name: str) -> Column:
        has_ciphertext = col(name).isNotNull()
        is_decrypted = col(f"_opened_{name}")
        return struct(
            lit(name).alias("column_name"),
            count_if(~has_ciphertext).alias("null_values"),
            count_if(has_ciphertext & ~col(HAS_KEY)).alias("no_key"),
            count_if(is_decrypted).alias("readable"),
            count_if(has_ciphertext & col(HAS_KEY) & ~is_decrypted).alias("failed"),
        )

    return (
        with_plaintext(df, keys_df, sealing)
        .withColumns(
            {
                f"_opened_{name}": col(PLAINTEXT)[name].isNotNull()
                for name in sealing.names
            }
        )
        .groupBy(LOADED_AT)
        .agg(array(*map(count_outcomes, sealing.names)).alias("tallies"))
        .select(LOADED_AT, inline("tallies"))
    )


def find_duplicate_encrypted_values(
    latest_df: DataFrame, keys_df: DataFrame, sealing: EncryptionSpec, column: str
) -> DataFrame:
    """Check the uniqueness of an encrypted column in ``latest_df``, which must have one row per entity.

    Returns each entity that shares its value, with the entity count (``holders``) and lowest ID (``first_holder``).
    Values are tokenized with an ephemeral per-call secret, so plaintext is never shuffled or stored.
    """
    entity_key = sealing.key_column
    decrypted_df = with_plaintext(latest_df, keys_df, sealing.only(column), hot=())
    token = create_ephemeral_tokenizer()(col(PLAINTEXT)[column])
    tokens_df = pin(decrypted_df.select(entity_key, token.alias("token"))).dropna(
        subset=["token"]
    )
    counts_df = tokens_df.groupBy("token").agg(
        count("*").alias("holders"), F.min(entity_key).alias("first_holder")
    )
    return skew_aware_join(
        tokens_df, counts_df.where(col("holders") > 1), "token", "inner"
    ).drop("token")
