"""Deterministic entity-level sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, conv, sha2, substring


def sample_entities(df: DataFrame, key: str, modulus: int) -> DataFrame:
    """Return all rows for about one in ``modulus`` entities. Null keys are never sampled.

    Selection depends only on a hash of the key, so it is consistent across tables, runs and engines.
    """
    key_hash = conv(substring(sha2(col(key).cast("string"), 256), 1, 8), 16, 10).cast(
        "long"
    )
    return df.where(key_hash % modulus == 0)
