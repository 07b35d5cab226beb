"""Keep derived tables up to date from streams.

Results are independent of arrival order, micro-batch boundaries and restarts. To guarantee this, no watermark is set:
state is stored on disk and retained for the lifetime of the checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, explode
from pyspark.sql.streaming import StreamingQuery

from lakeload.operators.extract import source_day
from lakeload.operators.versions import Versioning, latest_state
from lakeload.plans.schedule import DAILY_SCHEDULE, Schedule
from lakeload.storage.current import CurrentTable
from lakeload.storage.tables import Table
from lakeload.streaming.runner import StreamRunner, change_id, write_batch


def upsert_stream(
    stream: DataFrame, versioning: Versioning, table: CurrentTable, run: StreamRunner
) -> StreamingQuery:
    """Upsert the latest version of each key and a running count of its ``versions``. Rows may arrive out of order."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = latest_state(batch_df, versioning, count("*").alias("versions"))
        table.upsert(
            latest_df,
            versioning.order,
            summed=["versions"],
            change_id=change_id(batch_df, batch_id),
        )

    return run.start(stream.dropna(subset=[versioning.key]), upsert_batch)


def deduplicate_stream(
    stream: DataFrame, table: Table, run: StreamRunner
) -> StreamingQuery:
    """Append the first occurrence of each distinct row in ``stream`` to ``table``, partitioned by ``BATCH_NO``.

    ``dropDuplicates`` would send all duplicates of a row to one task. Partial aggregation combines them before the
    shuffle instead: a row is new if it was first seen in the current micro-batch.
    """
    timestamped_df = stream.withColumn("_seen_at", current_timestamp())
    seen_df = timestamped_df.groupBy(*stream.columns).agg(
        F.min("_seen_at").alias("_first"), F.max("_seen_at").alias("_last")
    )
    new_rows_df = seen_df.where(col("_first") == col("_last")).select(*stream.columns)
    return run.start(new_rows_df, partial(write_batch, table), mode="update")


def aggregate_run_windows(
    stream: DataFrame,
    date_column: str,
    aggregates: Sequence[Column],
    table: CurrentTable,
    run: StreamRunner,
    schedule: Schedule = DAILY_SCHEDULE,
) -> StreamingQuery:
    """Maintain ``aggregates`` over each ``run_date``'s extract window. The state holds one row per run date."""
    run_dates = schedule.run_dates_taking(source_day(stream, date_column, schedule))
    exploded_df = stream.where(col(date_column).isNotNull()).withColumn(
        "run_date", explode(run_dates)
    )
    return run.start(
        exploded_df.groupBy("run_date").agg(*aggregates),
        lambda totals_df, _: table.publish(totals_df),
        "complete",
    )
