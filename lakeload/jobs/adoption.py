"""Take over history and keys that were written elsewhere, so that loads and upkeep can continue on them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BinaryType, StructField, StructType

from lakeload.functions.casts import ENCRYPTED_TYPE, PLAIN_TYPES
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
from lakeload.operators.sealing import EncryptionSpec
from lakeload.session import run_concurrently
from lakeload.storage.batches import ADOPTED_BATCH, BatchTable
from lakeload.storage.keys import KeyTable
from lakeload.storage.lake import LakeTable


def import_table(
    table: LakeTable,
    rows: DataFrame,
    sealing: EncryptionSpec | None = None,
    keys: DataFrame | None = None,
) -> None:
    """Copy stamped rows and their keys, unchanged, into day partitions. Adopting them again replaces the copy."""
    table.create(rows.schema, sealing)
    copies = [partial(_copy, table.history, rows, col(LOADED_AT))]
    if keys is not None:
        copies.append(partial(import_keys, table.keys, keys))
    run_concurrently(rows.sparkSession, copies)


def import_keys(table: KeyTable, keys: DataFrame) -> None:
    """Copy keys into the partitions of the loads that their ids name. Their creation time stays unknown."""
    undated = keys.select(
        KEY_ID, KEYSET, lit(None).cast("timestamp").alias(KEY_CREATED_AT)
    )
    _copy(table, undated, parse_key_load_time(col(KEY_ID)))


def _copy(table: BatchTable, rows: DataFrame, loaded_at: Column) -> None:
    placed = rows.withColumns(
        {LOAD_DATE: utc_day(loaded_at), BATCH_ID: lit(ADOPTED_BATCH).cast("long")}
    )
    table.overwrite(table.clustered(placed))


def get_catalog_schema(lake_catalog: DataFrame, lake_table: str) -> StructType:
    """The schema that an exported warehouse catalog gives for one of its tables."""
    types = {**PLAIN_TYPES, ENCRYPTED_TYPE: BinaryType()}
    columns = lake_catalog.where(col("lake_table") == lake_table).collect()
    if not columns:
        raise ValueError(f"The catalog does not list {lake_table}.")
    in_order = sorted(columns, key=lambda column: column.ordinal_position)
    return StructType(
        [
            StructField(column.column_name, types[column.data_type])
            for column in in_order
        ]
    )
