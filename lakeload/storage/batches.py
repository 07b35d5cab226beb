"""Tables partitioned by load date and batch ID."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.types import StructType

from lakeload.functions.clock import EPOCH, timestamp_literal, to_micros, utc_day
from lakeload.names import BATCH_ID, LOAD_DATE, LOADED_AT
from lakeload.storage.tables import Partition, Table

# A batch ID is the load time in epoch microseconds. This ID is reserved for history imported from elsewhere.
ADOPTED_BATCH = 0


def get_batch_number(loaded_at: datetime) -> int:
    """Return the ID of the batch loaded at ``loaded_at``."""
    return to_micros(loaded_at - EPOCH)


def get_batch_partition(loaded_at: datetime) -> Partition:
    """Return the partition of the batch loaded at ``loaded_at``."""
    return loaded_at.astimezone(UTC).date().isoformat(), str(
        get_batch_number(loaded_at)
    )


def build_batch_filter(load_times: Collection[datetime]) -> Column:
    """Build a partition filter for the batches with the given load times."""
    return col(BATCH_ID).isin([get_batch_number(loaded_at) for loaded_at in load_times])


def filter_by_load_date(
    rows: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Filter rows or keys to an inclusive load date range, pruning partitions. ``None`` leaves that end unbounded."""
    rows = rows.where(col(LOAD_DATE) >= start_date) if start_date else rows
    return rows.where(col(LOAD_DATE) <= end_date) if end_date else rows


def partitioned_schema(schema: StructType) -> StructType:
    """Return ``schema`` with the partition columns appended."""
    return StructType(list(schema)).add(LOAD_DATE, "date").add(BATCH_ID, "long")


def with_batch_columns(rows: DataFrame, load_times: Sequence[datetime]) -> DataFrame:
    """Add partition columns derived from the load time. For a single batch they are literals, which avoids a sort."""
    loaded_at = (
        timestamp_literal(load_times[0]) if len(load_times) == 1 else col(LOADED_AT)
    )
    return rows.withColumns(
        {LOAD_DATE: utc_day(loaded_at), BATCH_ID: unix_micros(loaded_at)}
    )


@dataclass(frozen=True)
class BatchTable(Table):
    """A table with one partition per load, which makes batch writes idempotent."""

    partition_by: tuple[str, ...] = (LOAD_DATE, BATCH_ID)

    def lacking(self, load_times: Sequence[datetime]) -> list[datetime]:
        """Return the ``load_times`` that have neither a loaded nor an imported batch in this table."""
        committed = self.partitions()

        def batch_exists(loaded_at: datetime) -> bool:
            load_date, batch_id = get_batch_partition(loaded_at)
            imported = (load_date, str(ADOPTED_BATCH))
            if (load_date, batch_id) in committed or imported not in committed:
                return (load_date, batch_id) in committed
            return (
                not self.read_partitions([imported])
                .where(col(LOADED_AT) == timestamp_literal(loaded_at))
                .isEmpty()
            )

        return [loaded_at for loaded_at in load_times if not batch_exists(loaded_at)]

    def read_batches(self, load_times: Collection[datetime]) -> DataFrame:
        """Read the batches with the given load times."""
        return self.read().where(build_batch_filter(load_times))

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the table or, if it is missing, return an empty DataFrame with ``schema`` and the partition columns."""
        if self.exists():
            return self.spark.table(self.full_name)
        return self.spark.range(0).drop("id").to(partitioned_schema(schema))


@dataclass(frozen=True)
class StagingTable(BatchTable):
    """Temporary storage for a load's extract, including plaintext, until the batch is committed to the lake."""

    def clear(self, load_times: Collection[datetime]) -> None:
        """Drop the given batches, and drop the table if none remain.

        Batches staged by a process that has since exited are dropped too, but their files are left orphaned.
        """
        staged = self.partitions()
        completed = set(map(get_batch_partition, load_times))
        self.drop_partitions(staged & completed)
        if staged <= completed:
            self._unregister()


@dataclass(frozen=True)
class BatchLedger(Table):
    """A record of all completed batches. Maintenance never modifies it, so purged batches are not reloaded.

    Each entry is an empty partition keyed by the batch ID and the load timestamp assigned to its rows. The two
    differ only for a restated batch. Reading and writing the ledger are therefore catalog-only operations.
    """

    partition_by: tuple[str, ...] = (BATCH_ID, "stamp")

    def record(self, timestamps: Mapping[int, int]) -> None:
        """Record completed batches, given a mapping of batch ID to load timestamp in epoch microseconds."""
        if timestamps:
            self.create(
                StructType()
                .add("note", "string")
                .add(BATCH_ID, "long")
                .add("stamp", "long")
            )
            self.add_empty_partitions(
                [
                    (str(batch_id), str(timestamp))
                    for batch_id, timestamp in timestamps.items()
                ]
            )

    def latest_stamps(self) -> dict[int, int]:
        """Return the timestamp of the latest extract for each completed batch."""
        return dict(
            sorted(
                (int(batch_id), int(timestamp))
                for batch_id, timestamp in self.partitions()
            )
        )
