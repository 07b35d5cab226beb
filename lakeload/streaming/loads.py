"""Load a stream into the lake. No watermark is set, so late-arriving rows are never dropped."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    find_in_set,
    lit,
    struct,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from lakeload.functions.clock import EPOCH
from lakeload.jobs.writer import BatchWriter
from lakeload.names import BAD_COLUMNS, LOADED_AT
from lakeload.operators.conform import conform, fallible_columns, rejected_rows
from lakeload.operators.relational import aggregate_per_column
from lakeload.plans.table_plan import PlanError, TablePlan
from lakeload.storage.batches import BatchTable, with_batch_columns
from lakeload.storage.current import CurrentTable
from lakeload.streaming.runner import StreamRunner, change_id

_CELL_COUNTS = ("null_cells", "valid_cells", "invalid_cells")


def _conform_stream(stream: DataFrame, plan: TablePlan) -> DataFrame:
    """Conform the stream to the schema of ``plan``, adding each micro-batch's load timestamp.

    In a stream, ``current_timestamp`` is the micro-batch start time recorded in the checkpoint, so a replay
    gets the same load time, and therefore the same partition and key ids, as the first attempt.
    """
    return conform(stream.withColumn(LOADED_AT, current_timestamp()), plan)


def _get_load_time(batch_df: DataFrame) -> datetime | None:
    """Return the load timestamp shared by all rows of a micro-batch, or None if it is empty."""
    first_row = batch_df.select(unix_micros(LOADED_AT)).first()
    return EPOCH + timedelta(microseconds=first_row[0]) if first_row else None


def load_stream(
    stream: DataFrame, writer: BatchWriter, run: StreamRunner
) -> StreamingQuery:
    """Load each micro-batch like a daily run, with exactly-once semantics and any encryption the plan requires.

    The stream can replay a micro-batch itself, so nothing is staged and no plaintext copy is written.
    """

    def load_batch(conformed_df: DataFrame, _: int) -> None:
        loaded_at = _get_load_time(conformed_df)
        if loaded_at and writer.table.lacking([loaded_at]):
            writer.store(conformed_df, [loaded_at])

    return run.start(_conform_stream(stream, writer.plan), load_batch)


def monitor_conversions(
    stream: DataFrame,
    plan: TablePlan,
    counts: CurrentTable,
    quarantine: BatchTable,
    run: StreamRunner,
) -> StreamingQuery:
    """Maintain null, valid and invalid value counts per converted ``column_name``, and quarantine invalid rows."""
    monitored_columns = fallible_columns(stream, plan)
    if not monitored_columns:
        raise PlanError(
            "No column of this stream can fail to convert, so there is nothing to monitor."
        )

    def build_count_exprs(name: str) -> dict[str, Column]:
        invalid_count = count_if(find_in_set(lit(name), col(BAD_COLUMNS)) > 0)
        return dict(
            zip(
                _CELL_COUNTS,
                (count("*") - count(name) - invalid_count, count(name), invalid_count),
                strict=True,
            )
        )

    def add_counts(old: Column, new: Column) -> Column:
        return struct(
            *[
                (zeroifnull(old[name]) + zeroifnull(new[name])).alias(name)
                for name in _CELL_COUNTS
            ]
        )

    def monitor_batch(conformed_df: DataFrame, batch_id: int) -> None:
        if loaded_at := _get_load_time(conformed_df):
            quarantine.overwrite(
                with_batch_columns(rejected_rows(conformed_df, plan), [loaded_at])
            )
        counts_df = aggregate_per_column(
            conformed_df, {name: build_count_exprs(name) for name in monitored_columns}
        )
        counts.merge(counts_df, add_counts, change_id(conformed_df, batch_id))

    return run.start(_conform_stream(stream, plan), monitor_batch)
