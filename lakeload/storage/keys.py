"""The table of row-level encryption keys for an encrypted lake table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, length
from pyspark.sql.types import StructType

from lakeload.functions.clock import timestamp_literal
from lakeload.functions.crypto import KEY_BYTES, random_key
from lakeload.names import KEY_CREATED_AT, KEY_ID, KEYSET
from lakeload.operators.sealing import fingerprint, with_key_id
from lakeload.session import pin
from lakeload.storage.batches import BatchTable, with_batch_columns
from lakeload.storage.tables import Table

_KEY_SCHEMA = (
    StructType()
    .add(KEY_ID, "string")
    .add(KEYSET, "binary")
    .add(KEY_CREATED_AT, "timestamp")
)


@dataclass(frozen=True)
class KeyTable(BatchTable):
    """Encryption keys, partitioned like the rows they decrypt. Append-only, except for audited deletions."""

    @property
    def destruction_log(self) -> Table:
        """Audit log with one row per destroyed key: its id, the reason and a timestamp, but no key material."""
        return Table(self.area, f"{self.name}__destroyed")

    def read(self) -> DataFrame:
        """All keys; none before the first are stored."""
        return self.read_or_empty(_KEY_SCHEMA)

    def created(self, created_at: datetime) -> DataFrame:
        """Return the keys stored by the ``generate`` or ``issue`` call that returned ``created_at``."""
        return self.read().where(col(KEY_CREATED_AT) == timestamp_literal(created_at))

    def generate(
        self, key_ids_df: DataFrame, created_at: datetime | None = None
    ) -> datetime:
        """Store a new key for each input row (key id and partition columns) and return the creation timestamp."""
        created_at = created_at or datetime.now(UTC)
        key_columns = [
            random_key().alias(KEYSET),
            timestamp_literal(created_at).alias(KEY_CREATED_AT),
        ]
        self.append(key_ids_df.select(KEY_ID, *key_columns, *self.partition_by))
        return created_at

    def issue(
        self,
        df: DataFrame,
        key_column: str,
        load_times: Sequence[datetime] | None = None,
    ) -> datetime:
        """Generate one key for each key id in ``df`` without a valid key and return the creation timestamp.

        For newly loaded rows, pass their ``load_times`` so that only the keys of those batches are read.
        Otherwise ``df`` must come from the lake table and include its partition columns.
        """
        batch_df = with_batch_columns(df, load_times) if load_times else df
        key_ids_df = with_key_id(
            batch_df.dropna(subset=[key_column]), key_column
        ).select(KEY_ID, *self.partition_by)
        missing_ids_df = key_ids_df.distinct()
        if self.exists():
            existing_keys_df = (
                self.read_batches(load_times) if load_times else self.read()
            )
            valid_ids_df = (
                existing_keys_df.where(length(KEYSET) == KEY_BYTES)
                .select(KEY_ID)
                .distinct()
            )
            missing_ids_df = missing_ids_df.join(valid_ids_df, KEY_ID, "left_anti")
        return self.generate(
            missing_ids_df if load_times else self.clustered(missing_ids_df)
        )

    def destroy(self, keys_df: DataFrame) -> DataFrame:
        """Delete keys, given as rows of this table plus a ``reason`` column. Only affected partitions are rewritten.

        The audit log is written first, so no deletion goes unrecorded. Returns an audit record per key: its id,
        fingerprint, partition and reason.
        """
        audit_df = pin(
            keys_df.select(KEY_ID, fingerprint(), *self.partition_by, "reason")
        )
        affected_partitions = self.partitions_of(audit_df)
        if affected_partitions:
            self.destruction_log.append(
                audit_df.select(
                    KEY_ID, "reason", current_timestamp().alias("logged_at")
                )
            )
            existing_keys_df = self.read_partitions(affected_partitions).select(
                "*", fingerprint()
            )
            self.rewrite(
                affected_partitions,
                existing_keys_df.join(audit_df, [KEY_ID, "fingerprint"], "left_anti"),
            )
        return audit_df
