"""Shared setup for streaming queries: explicit schemas, checkpointing and an on-disk state store."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakeload.session import override_session_settings, get_shuffle_partitions
from lakeload.storage.tables import Table

# The partition column of tables that a stream appends to.
BATCH_NO = "batch_no"

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive under ``path``, including its subdirectories."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    ).parquet(path)


def change_id(batch_df: DataFrame, number: int) -> str:
    """Return a micro-batch id that is stable across replays and unique across queries. Call inside ``foreachBatch``."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{query_id}-{number}"


def write_batch(table: Table, rows: DataFrame, number: int) -> None:
    """Idempotently append a micro-batch to a table partitioned by ``BATCH_NO``. A replay overwrites its own output."""
    table.overwrite(rows.withColumn(BATCH_NO, lit(number).cast("long")))


@dataclass(frozen=True)
class StreamRunner:
    """Configures and starts a streaming query. Restarting with the same ``checkpoint`` resumes it.

    Without a trigger ``interval``, such as '5 minutes', the query processes the available data and stops. A table
    partitioned by ``BATCH_NO`` must be written from a single checkpoint. ``state_partitions`` is fixed on the first
    start and defaults to the session's number of shuffle partitions.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch and its id. After a crash, the last micro-batch is replayed."""
        spark = stream.sparkSession
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        num_partitions = self.state_partitions or get_shuffle_partitions(spark)
        with override_session_settings(
            spark,
            {
                **_ROCKSDB_STATE_SETTINGS,
                "spark.sql.shuffle.partitions": str(num_partitions),
            },
        ):
            return writer.option("checkpointLocation", self.checkpoint).start()
