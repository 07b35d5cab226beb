"""Deduplicate reloaded rows, expire old versions and delete superseded runs. Encryption keys are deleted last."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    min_by,
    size,
    struct,
    unix_micros,
    when,
)

from lakeload.functions.clock import EPOCH
from lakeload.names import BATCH_ID, KEY_ID, LOAD_DATE, LOADED_AT
from lakeload.operators.encryption import with_plaintext, readable_count
from lakeload.operators.relational import sum_or_zero, union_all
from lakeload.operators.sealing import EncryptionSpec, with_key_id
from lakeload.operators.skew import skew_aware_join
from lakeload.operators.versions import Versioning
from lakeload.session import pin
from lakeload.storage.batches import ADOPTED_BATCH
from lakeload.storage.lake import LakeTable
from lakeload.storage.tables import Partition


def compact_overlaps(table: LakeTable) -> DataFrame:
    """Deduplicate rows that differ only in load time and ciphertext, and destroy the removed rows' keys.

    Keeps the row with the most decryptable values, breaking ties by earliest load time. Only partitions with
    removed rows are rewritten. Returns the retained rows with their group size (``copies``) and number of
    decryptable values (``readable``).
    """
    history = table.history
    sealing = table.sealing()
    columns = history.read().columns
    dedup_columns = (
        history.read()
        .drop(LOADED_AT, *history.partition_by, *(sealing.names if sealing else ()))
        .columns
    )
    dedup_key = struct(*dedup_columns).alias("_content")
    partition = struct(*history.partition_by)

    def read_scored_rows() -> DataFrame:
        df = history.read().select("*", dedup_key)
        if sealing is None:
            return df.withColumn("readable", lit(0))
        return with_plaintext(df, table.keys.read(), sealing).withColumn(
            "readable", readable_count(sealing)
        )

    grouped_df = (
        read_scored_rows()
        .groupBy("_content")
        .agg(
            min_by(struct(*columns), struct(-col("readable"), LOADED_AT)).alias(
                "_best"
            ),
            count("*").alias("copies"),
            collect_set(partition).alias("_places"),
        )
    )
    deduped_df = pin(
        grouped_df.where("copies > 1").select(
            "_best.*", "_content", "copies", "_places"
        )
    )
    # If any partition holds multiple copies, the retained row's own partition may also need rewriting.
    affected = when(col("copies") > size("_places"), col("_places")).otherwise(
        array_remove("_places", partition)
    )
    if to_rewrite := history.partitions_of(deduped_df.select(inline(affected))):
        unique_df = (
            history.read_partitions(to_rewrite)
            .select("*", dedup_key)
            .join(deduped_df, "_content", "left_anti")
        )
        retained_df = unique_df.select(*columns).union(
            deduped_df.where(history.is_in(to_rewrite)).select(*columns)
        )
        _retain_rows(table, to_rewrite, retained_df, "compacted")
    result_df = read_scored_rows().join(
        deduped_df.select("_content", "copies"), "_content", "left"
    )
    return result_df.select(
        *columns, "readable", coalesce("copies", lit(1)).alias("copies")
    )


def purge_expired(
    table: LakeTable, versioning: Versioning, keep_from: date
) -> DataFrame:
    """Delete rows loaded before ``keep_from``, then their keys. Each entity's latest version is retained.

    Later load dates are not rewritten. Returns counts of rows deleted, rows kept and keys deleted per load date.
    """
    history = table.history
    df = history.read()
    partition_counts = pin(
        df.groupBy(*history.partition_by).agg(count("*").alias("rows_before"))
    )
    expired_partitions = history.partitions_of(
        partition_counts.where(col(LOAD_DATE) < keep_from)
    )

    latest_df = df.groupBy(versioning.key).agg(
        F.max(versioning.recency()).alias("_latest")
    )
    candidates_df = skew_aware_join(
        history.read_partitions(expired_partitions), latest_df, versioning.key
    )
    is_superseded = versioning.recency() < col("_latest")
    retained_df = candidates_df.where(~is_superseded.eqNullSafe(True)).select(
        *df.columns
    )
    receipts = _retain_rows(table, expired_partitions, retained_df, "expired")

    count_dfs = [
        partition_counts.withColumn("key", lit(0)),
        history.read().select(LOAD_DATE, lit(1).alias("kept")),
    ]
    if receipts is not None:
        count_dfs.append(receipts.select(LOAD_DATE, lit(1).alias("key")))
    return (
        union_all(count_dfs)
        .groupBy(LOAD_DATE)
        .agg(
            (sum_or_zero("rows_before") - sum_or_zero("kept")).alias("rows_deleted"),
            sum_or_zero("kept").alias("rows_kept"),
            sum_or_zero("key").alias("keys_deleted"),
        )
    )


def expire_loads(table: LakeTable, keep_from: date) -> None:
    """Drop all history and quarantine partitions loaded before ``keep_from``, then destroy their keys."""
    for store in (table.history, table.quarantine):
        expired_partitions = {
            (day, batch)
            for day, batch in store.partitions()
            if day < keep_from.isoformat()
        }
        _record_in_ledger(table, expired_partitions)
        store.drop_partitions(expired_partitions)
    table.keys.destroy(
        table.keys.read()
        .where(col(LOAD_DATE) < keep_from)
        .withColumn("reason", lit("expired"))
    )


def delete_superseded(table: LakeTable, batch_ids: Collection[int]) -> None:
    """Delete each restated batch's data outside the date of its latest extract, then destroy the unused keys."""
    latest_load_times = table.ledger.latest_stamps()
    last_days = {
        str(batch): _micros_to_iso_date(latest_load_times[batch]) for batch in batch_ids
    }
    for store in (table.history, table.quarantine):
        store.drop_partitions(
            {
                (day, batch)
                for day, batch in store.partitions()
                if last_days.get(batch, day) != day
            }
        )
    if not table.history.exists():
        return
    is_superseded = unix_micros(LOADED_AT).isin(list(batch_ids))
    candidates = {
        (_micros_to_iso_date(batch), str(ADOPTED_BATCH)) for batch in batch_ids
    } & table.history.partitions()
    if imported := table.history.partitions_of(
        table.history.read_partitions(candidates).where(is_superseded)
    ):
        _retain_rows(
            table,
            imported,
            table.history.read_partitions(imported).where(~is_superseded),
            "restated",
        )
    if sealing := table.sealing():
        load_times = {
            *batch_ids,
            *(
                int(micros)
                for batch, micros in table.ledger.partitions()
                if batch in last_days
            ),
        }
        used_ids = _get_referenced_key_ids(
            table, sealing, set(map(_micros_to_iso_date, load_times))
        )
        unused = skew_aware_join(
            table.keys.read().where(col(BATCH_ID).isin(load_times)),
            used_ids,
            KEY_ID,
            "left_anti",
        )
        table.keys.destroy(unused.withColumn("reason", lit("restated")))


def _retain_rows(
    table: LakeTable, partitions: set[Partition], retained_df: DataFrame, reason: str
) -> DataFrame | None:
    """Overwrite ``partitions`` with ``retained_df``, then destroy the keys used only by the removed rows."""
    _record_in_ledger(table, partitions)
    sealing = table.sealing()
    if sealing is None:
        table.history.rewrite(partitions, retained_df)
        return None

    days = {day for day, _ in partitions}
    previous_ids = pin(_get_referenced_key_ids(table, sealing, days))
    table.history.rewrite(partitions, retained_df)
    unused_ids = previous_ids.join(
        _get_referenced_key_ids(table, sealing, days), KEY_ID, "left_anti"
    )
    unused_keys = skew_aware_join(
        table.keys.read().where(_load_date_filter(days)),
        unused_ids,
        KEY_ID,
        "left_semi",
    )
    return table.keys.destroy(unused_keys.withColumn("reason", lit(reason)))


def _record_in_ledger(table: LakeTable, partitions: set[Partition]) -> None:
    """Record the loads in ``partitions``, including imported ones, so they still count as complete after deletion."""
    imported = {
        (day, batch) for day, batch in partitions if int(batch) == ADOPTED_BATCH
    }
    batch_ids = {int(batch) for _, batch in partitions - imported}
    if imported:
        load_times_df = (
            table.history.read_partitions(imported)
            .select(unix_micros(LOADED_AT))
            .dropna()
            .distinct()
        )
        batch_ids |= {micros for (micros,) in load_times_df.collect()}
    table.ledger.record({batch: batch for batch in batch_ids})


def _get_referenced_key_ids(
    table: LakeTable, sealing: EncryptionSpec, days: set[str]
) -> DataFrame:
    return (
        with_key_id(
            table.history.read().where(_load_date_filter(days)), sealing.key_column
        )
        .select(KEY_ID)
        .distinct()
    )


def _load_date_filter(days: set[str]) -> Column:
    return col(LOAD_DATE).cast("string").isin(days)


def _micros_to_iso_date(stamp: int) -> str:
    return (EPOCH + timedelta(microseconds=stamp)).date().isoformat()
