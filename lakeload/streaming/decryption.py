"""Decrypt rows for a live consumer when rows and keys arrive on separate streams, in either order.

A stream-stream join without a watermark would keep every row and raw key in the state store, where they cannot be
erased, and would shuffle all duplicates of a row to one task. Instead, both are buffered in regular tables partitioned
by load date. A micro-batch only appends to these, and reads only the load dates for which it has rows or keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from lakeload.functions.clock import utc_day
from lakeload.functions.crypto import parse_key_load_time
from lakeload.names import (
    BATCH_ID,
    KEY_CREATED_AT,
    KEY_ID,
    KEYSET,
    LOAD_DATE,
    LOADED_AT,
)
from lakeload.operators.encryption import (
    PLAINTEXT,
    plaintext_values,
    with_plaintext,
    readable_count,
)
from lakeload.operators.relational import with_optimizer_barrier, union_all
from lakeload.operators.sealing import EncryptionSpec, with_key_id
from lakeload.session import pin
from lakeload.storage.lake import LakeTable
from lakeload.storage.tables import Table
from lakeload.streaming.runner import BATCH_NO, StreamRunner, write_batch

DELIVERY_PARTITIONS = (BATCH_NO, LOAD_DATE)


def decrypt_stream(
    rows: DataFrame,
    keys: DataFrame,
    sealing: EncryptionSpec,
    row_key: Sequence[str],
    delivered: Table,
    backlog: LakeTable,
    run: StreamRunner,
) -> StreamingQuery:
    """Append each row to ``delivered`` as plaintext in the first micro-batch that can decrypt any of its values.

    The unencrypted ``row_key`` columns identify a row within its load; duplicates are delivered once. ``delivered``
    must be partitioned by ``DELIVERY_PARTITIONS`` and belongs in restricted storage. Rows that arrive before their key
    are buffered, still encrypted, in ``backlog.history``. Every key is retained in ``backlog.keys`` for late-arriving
    rows, so pass that table to ``erase_subjects``.
    """
    encrypted_df = with_key_id(
        rows.dropna("all", subset=sealing.names), sealing.key_column
    )
    combined_df = union_all([encrypted_df, keys.select(KEY_ID, KEYSET).dropna()])
    combined_df = combined_df.withColumn(
        LOAD_DATE, utc_day(parse_key_load_time(col(KEY_ID)))
    ).dropna(subset=[LOAD_DATE])
    row_columns = [*rows.columns, LOAD_DATE]
    dedup_key = struct(LOADED_AT, *row_key).alias("_identity")

    def decrypt_batch(batch_df: DataFrame, batch_id: int) -> None:
        date_filter = col(LOAD_DATE).isin(
            [day for (day,) in batch_df.select(LOAD_DATE).distinct().collect()]
        )

        def exclude_delivered(
            df: DataFrame, first_batch_id: int, last_batch_id: int
        ) -> DataFrame:
            delivered_df = delivered.read().where(
                date_filter & col(BATCH_NO).between(first_batch_id, last_batch_id)
            )
            return df.join(delivered_df.select(dedup_key), "_identity", "left_anti")

        new_keys_df = batch_df.dropna(subset=[KEYSET]).select(KEY_ID, KEYSET, LOAD_DATE)
        _write_backlog(
            backlog.keys,
            new_keys_df.withColumn(KEY_CREATED_AT, lit(None).cast("timestamp")),
            batch_id,
        )

        # Candidates for decryption are the new rows, plus buffered rows whose key arrived in this micro-batch.
        candidates_df = batch_df.where(col(KEYSET).isNull()).select(
            *row_columns, KEY_ID, lit(True).alias("_is_new")
        )
        if backlog.history.exists():
            buffered_df = (
                backlog.history.read()
                .where(date_filter & (col(BATCH_ID) < batch_id))
                .select(*row_columns)
            )
            matched_df = with_key_id(buffered_df, sealing.key_column).join(
                new_keys_df.select(KEY_ID).distinct(), KEY_ID
            )
            candidates_df = candidates_df.unionByName(
                matched_df.withColumn("_is_new", lit(False))
            )
        candidates_df = (
            candidates_df.groupBy(dedup_key)
            .agg(min_by(struct("*"), "_is_new").alias("_row"))
            .select("_identity", "_row.*")
        )
        candidates_df = pin(
            exclude_delivered(candidates_df, 0, batch_id - 1)
            if delivered.exists()
            else candidates_df
        )

        decrypted_df = with_plaintext(
            candidates_df, backlog.keys.read().where(date_filter), sealing
        )
        readable_df = decrypted_df.withColumn(
            PLAINTEXT, with_optimizer_barrier(col(PLAINTEXT))
        ).where(readable_count(sealing) > 0)
        write_batch(
            delivered,
            readable_df.withColumns(plaintext_values(sealing)).select(*row_columns),
            batch_id,
        )
        _write_backlog(
            backlog.history,
            exclude_delivered(
                candidates_df.where("_is_new"), batch_id, batch_id
            ).select(*row_columns),
            batch_id,
        )

    return run.start(combined_df, decrypt_batch)


def _write_backlog(table: Table, df: DataFrame, batch_id: int) -> None:
    """Write one partition per load date to a backlog table. A replayed micro-batch overwrites its own partitions."""
    table.overwrite(
        table.clustered(df.withColumn(BATCH_ID, lit(batch_id).cast("long")))
    )
