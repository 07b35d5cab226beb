"""Load a source table: incremental loads, backfills, full loads and gap repair."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, unix_micros, when

from lakeload.functions.clock import timestamp_literal
from lakeload.jobs.retention import delete_superseded
from lakeload.jobs.writer import BatchWriter, ExtractFn, LoadOptions, Outcome
from lakeload.names import BATCH_ID, LOAD_DATE, LOADED_AT, RAW_VALUES
from lakeload.operators.conform import clean_and_cast
from lakeload.operators.extract import (
    backfill_windows,
    exclude_ids,
    filter_since,
    filter_by_spans,
    add_load_timestamp,
)
from lakeload.plans.manifests import TableSpec
from lakeload.plans.schedule import DAILY_SCHEDULE, Schedule, TimeRange, date_range
from lakeload.plans.table_plan import PlanError, TablePlan
from lakeload.session import create_literal_df
from lakeload.sources.base import Source
from lakeload.storage.batches import (
    ADOPTED_BATCH,
    get_batch_number,
    get_batch_partition,
    build_batch_filter,
)
from lakeload.storage.lake import Lake

log = logging.getLogger(__name__)


class TableLoad:
    """Idempotent load operations for one table. Rerunning after success or failure never duplicates rows."""

    def __init__(
        self,
        lake: Lake,
        source: Source,
        spec: TableSpec,
        plan: TablePlan,
        schedule: Schedule = DAILY_SCHEDULE,
        options: LoadOptions | None = None,
    ) -> None:
        self.lake = lake
        self.source = source
        self.spec = spec
        self.schedule = schedule
        self.table = lake.table(spec.lake_table)
        self.writer = BatchWriter(self.table, plan, options)

    def run_date(self, run_date: date, loaded_at: datetime | None = None) -> Outcome:
        """Load the window for one run date. ``loaded_at`` defaults to the run's scheduled load time."""
        window = self.schedule.window(run_date)
        window_df = filter_by_spans(
            self._source_rows(window), self._date_column(), window
        )
        return self._load_batch(
            window_df, loaded_at or self.schedule.load_time(run_date)
        )

    def since(self, start: datetime, loaded_at: datetime) -> Outcome:
        """Load rows changed at or after ``start``, with no upper bound. Suitable for append-only logs."""
        return self._load_batch(
            filter_since(self._source_rows(), self._date_column(), start), loaded_at
        )

    def whole_table(self, loaded_at: datetime) -> Outcome:
        """Run a full load, ignoring change dates."""
        return self._load_batch(self._source_rows(), loaded_at)

    def catch_up(self, first_run: date, last_run: date) -> Outcome:
        """Backfill the missing run dates in a range with one source scan. Equivalent to loading each separately."""
        return self.writer.load(
            *self._runs(date_range(first_run, last_run), col(LOADED_AT))
        )

    def restate(self, run_dates: Sequence[date], loaded_at: datetime) -> DataFrame:
        """Replace all data from the given scheduled runs with fresh extracts timestamped ``loaded_at``.

        A run's old rows, followed by their encryption keys, are deleted only after its new rows are written.
        Other runs, and runs already restated at or after ``loaded_at``, are unchanged. Returns ``rows_before``
        and ``rows_after`` per run.
        """
        extract, load_times = self._runs(run_dates, timestamp_literal(loaded_at))
        if loaded_at <= max(load_times):
            raise ValueError(
                "A restatement must be stamped later than the runs that it replaces."
            )
        old_counts = self._batch_sizes(load_times)
        versions = self.table.ledger.latest_stamps()
        stale = [
            time
            for time in load_times
            if versions.get(get_batch_number(time), 0) < get_batch_number(loaded_at)
        ]
        if stale:
            self.writer.reload(extract, stale, loaded_at)
        self.table.staging.clear(load_times)
        delete_superseded(self.table, [get_batch_number(time) for time in load_times])

        new_counts = self._batch_sizes(load_times)
        batch_by_date = {
            day: get_batch_number(self.schedule.load_time(day)) for day in run_dates
        }
        report = [
            (day, old_counts.get(batch, 0), new_counts.get(batch, 0))
            for day, batch in batch_by_date.items()
        ]
        return create_literal_df(
            self.lake.spark,
            report,
            "run_date date, rows_before bigint, rows_after bigint",
        )

    def repair_gaps(
        self, primary_key: str, next_run: date, loaded_at: datetime
    ) -> Outcome:
        """Load source row versions that are missing from the lake and predate the next run's window.

        Rows with a null change date cannot be matched to a version. They are skipped, and their primary keys
        are written to the table ``<lake table>__undated``.
        """
        source_df = self._source_rows()
        date_column = self._date_column()
        undated_table = self.lake.derived(f"{self.spec.lake_table}__undated")
        undated_table.rebuild(
            source_df.where(col(date_column).isNull()).select(primary_key)
        )
        log.info(
            "Keys of rows without a change date are in %s.", undated_table.full_name
        )

        join_keys = [primary_key, date_column]
        conformed_keys = [
            clean_and_cast(source_df, self.writer.plan.column(name)).alias(name)
            for name in join_keys
        ]
        missing_df = (
            source_df.select(*conformed_keys, struct("*").alias("_row"))
            .where(
                col(date_column)
                < timestamp_literal(self.schedule.window(next_run).start)
            )
            .join(
                self.table.history.read().select(*join_keys).distinct(),
                join_keys,
                "left_anti",
            )
        )
        return self._load_batch(missing_df.select("_row.*"), loaded_at)

    def retry_quarantine(
        self, fixes: Mapping[str, Callable[[Column], Column]], loaded_at: datetime
    ) -> Outcome:
        """Reprocess quarantined rows as a new batch, applying per-column ``fixes`` to their raw string values.

        Rows that still fail move to the new batch's quarantine partition. The quarantine stores no PII, so rows
        from an encrypted table must be corrected at the source instead.
        """
        plan = self.writer.plan
        quarantine = self.table.quarantine
        if plan.sealing:
            raise PlanError(
                f"The quarantine of {self.spec.table} lacks the personal columns."
            )
        to_retry = quarantine.partitions() - {get_batch_partition(loaded_at)}
        if not to_retry:
            return Outcome.EMPTY
        df = quarantine.read_partitions(to_retry).select(
            *[col(RAW_VALUES)[name].alias(name) for name in plan.names]
        )
        outcome = self._load_batch(
            df.withColumns({name: fix(col(name)) for name, fix in fixes.items()}),
            loaded_at,
        )
        if self.writer.stored_rows([loaded_at]).count() != df.count():
            raise RuntimeError(
                f"Another load of {self.spec.table} is stamped {loaded_at}; choose a new time."
            )
        quarantine.drop_partitions(to_retry)
        return outcome

    def _load_batch(self, df: DataFrame, loaded_at: datetime) -> Outcome:
        batch_df = add_load_timestamp(
            self._arrived(df, timestamp_literal(loaded_at)), loaded_at
        )
        return self.writer.load(lambda _: batch_df, [loaded_at])

    def _runs(
        self, run_dates: Sequence[date], as_of: Column
    ) -> tuple[ExtractFn, list[datetime]]:
        """Return an extract function and the load times for the given scheduled runs.

        The function reads any subset of the runs in one scan, excluding rows that arrived after ``as_of``.
        """
        date_column = self._date_column()
        run_date_by_load_time = {self.schedule.load_time(day): day for day in run_dates}

        def extract(load_times: Sequence[datetime]) -> DataFrame:
            days = [run_date_by_load_time[loaded_at] for loaded_at in load_times]
            source_df = self._source_rows(self.schedule.window(min(days), max(days)))
            runs_df = backfill_windows(
                source_df, date_column, days, self.schedule, "_run_date"
            )
            return self._arrived(
                runs_df.withColumn(
                    LOADED_AT, self.schedule.load_time_of(col("_run_date"))
                ),
                as_of,
            )

        return extract, list(run_date_by_load_time)

    def _arrived(self, df: DataFrame, as_of: Column) -> DataFrame:
        if not self.spec.arrival_column:
            return df
        arrived_at = col(self.spec.arrival_column)
        return df.where(arrived_at.isNull() | (arrived_at <= as_of))

    def _batch_sizes(self, load_times: Sequence[datetime]) -> dict[int, int]:
        load_dates = [day for day, _ in map(get_batch_partition, load_times)]
        is_adopted = (col(BATCH_ID) == ADOPTED_BATCH) & col(LOAD_DATE).cast(
            "string"
        ).isin(load_dates)
        batch = when(is_adopted, unix_micros(LOADED_AT)).otherwise(col(BATCH_ID))
        return dict(
            self.writer.history()
            .where(build_batch_filter(load_times) | is_adopted)
            .groupBy(batch)
            .count()
            .collect()
        )

    def _source_rows(self, time_range: TimeRange | None = None) -> DataFrame:
        df = self.source.extract(self.spec, time_range)
        for id_column, excluded_ids in self.spec.barred_ids.items():
            df = exclude_ids(df, id_column, excluded_ids)
        return df

    def _date_column(self) -> str:
        if not self.spec.date_column:
            raise ValueError(
                f"{self.spec.table} needs a date column to be loaded by date."
            )
        return self.spec.date_column
