"""Rotate, clean up and destroy per-row encryption keys.

Each job writes keys before the data that depends on them and deletes keys only after that data is gone, so an
interruption never makes a value undecryptable. Files from earlier runs are not deleted: old keys remain in
storage until an operator deletes the directories in ``Lake.leftovers``.
"""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, coalesce, col, lit

from lakeload.functions.clock import timestamp_literal
from lakeload.names import KEY_CREATED_AT, KEY_ID, KEYSET
from lakeload.operators.encryption import (
    PLAINTEXT,
    HAS_KEY,
    decrypt_with_key_rings,
    unreadable_count,
    find_valid_keys,
)
from lakeload.operators.key_rings import build_key_rings
from lakeload.operators.relational import union_all
from lakeload.operators.sealing import EncryptionSpec, fingerprint, with_key_id
from lakeload.operators.skew import hot_keys, skew_aware_join
from lakeload.quality.encrypted import check_key_coverage
from lakeload.session import pin
from lakeload.storage.batches import filter_by_load_date
from lakeload.storage.keys import KeyTable
from lakeload.storage.lake import LakeTable


def rotate_keys(
    table: LakeTable, first_day: date | None = None, last_day: date | None = None
) -> datetime:
    """Re-encrypt the history with new keys, destroy the old keys and return the new keys' creation timestamp.

    Large tables can be rotated one load date range at a time; dates outside the range are not read.
    A key ID is rotated only if all of its values can be decrypted. Other IDs keep their ciphertext and keys,
    in case the missing key or an uncorrupted copy is recovered. Plaintext exists only inside running tasks.
    """
    history = table.history
    key_table = table.keys
    sealing = table.required_sealing()
    df = filter_by_load_date(history.read(), first_day, last_day)
    rotated_at = datetime.now(UTC)
    is_new = col(KEY_CREATED_AT).eqNullSafe(timestamp_literal(rotated_at))
    old_keys = filter_by_load_date(key_table.read(), first_day, last_day).where(~is_new)
    key_rings = build_key_rings(df, old_keys, sealing)
    hot_ids = hot_keys(with_key_id(df, sealing.key_column), KEY_ID)
    decryptable_ids = (
        decrypt_with_key_rings(df, key_rings, sealing, hot_ids)
        .groupBy(KEY_ID, *history.partition_by)
        .agg(bool_and(col(HAS_KEY) & (unreadable_count(sealing) == 0)).alias("sound"))
        .where("sound")
    )
    key_table.generate(key_table.clustered(decryptable_ids), rotated_at)

    new_keys = key_table.created(rotated_at).select(
        KEY_ID, col(KEYSET).alias("new_key")
    )
    reencrypted = {
        column.name: coalesce(
            column.reseal(df, col(PLAINTEXT)[column.name], col("new_key")), column.name
        )
        for column in sealing.columns
    }
    rotated_df = decrypt_with_key_rings(
        df, key_rings.join(new_keys, KEY_ID), sealing, hot_ids
    ).withColumns(reencrypted)
    history.overwrite(history.clustered(rotated_df.select(*df.columns)))

    key_table.destroy(
        skew_aware_join(old_keys, new_keys, KEY_ID, "left_semi").withColumn(
            "reason", lit("rotated")
        )
    )
    return rotated_at


def remove_unused_keys(
    key_table: KeyTable, df: DataFrame, sealing: EncryptionSpec
) -> DataFrame:
    """Destroy the keys not used by the table's rows in ``df`` and return their deletion receipts.

    An 'orphan' key has no matching row. A 'surplus' key decrypts nothing while another key with the same ID does.
    Only IDs with multiple keys require decryption. Run this between loads: a load in progress has written its
    keys but not yet its rows.
    """
    findings = pin(
        check_key_coverage(df, key_table.read(), sealing.key_column).select(
            KEY_ID, "finding"
        )
    )
    hot_ids = hot_keys(key_table.read(), KEY_ID)
    flagged_keys = skew_aware_join(key_table.read(), findings, KEY_ID, "inner", hot_ids)
    orphans = flagged_keys.where(col("finding") == "orphan")
    conflicting_keys = flagged_keys.where(col("finding") == "several_keys")

    valid_keys = pin(find_valid_keys(df, conflicting_keys, sealing))
    resolved = skew_aware_join(
        key_table.read(),
        valid_keys.select(KEY_ID).distinct(),
        KEY_ID,
        "left_semi",
        hot_ids,
    )
    surplus = resolved.select("*", fingerprint()).join(
        valid_keys, [KEY_ID, "fingerprint"], "left_anti"
    )
    return key_table.destroy(
        union_all(
            [
                orphans.withColumn("reason", lit("orphan")),
                surplus.withColumn("reason", lit("surplus")),
            ]
        )
    )
