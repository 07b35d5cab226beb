"""The write path shared by all loads: stage, quarantine, store encryption keys, append and clean up."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_micros
from pyspark.sql.types import StructType

from lakeload.functions.clock import timestamp_literal, utc_day
from lakeload.names import BAD_COLUMNS, BATCH_ID, KEY_ID, LOAD_DATE, LOADED_AT
from lakeload.operators.conform import (
    accepted_rows,
    conform,
    has_validation_columns,
    rejected_rows,
)
from lakeload.operators.encryption import encrypt_columns
from lakeload.operators.relational import union_all
from lakeload.operators.sealing import with_key_id
from lakeload.operators.skew import hot_keys
from lakeload.plans.drift import SchemaDrift, check_schema_drift, merge_encryption_specs
from lakeload.plans.table_plan import TablePlan
from lakeload.session import run_concurrently
from lakeload.storage.batches import (
    get_batch_number,
    get_batch_partition,
    build_batch_filter,
    with_batch_columns,
)
from lakeload.storage.lake import LakeTable
from lakeload.storage.tables import Partition

log = logging.getLogger(__name__)

# Takes batch load times and returns the source rows for those batches, with a load timestamp column.
ExtractFn = Callable[[Sequence[datetime]], DataFrame]


class Outcome(StrEnum):
    """The final status of a table load."""

    LOADED = "loaded"
    EMPTY = "empty"
    PAUSED = "paused"
    FAILED = "failed"


class CommitStep(StrEnum):
    """The commit points of a load."""

    STAGED = "staged"
    KEYS_STORED = "keys_stored"
    APPENDED = "appended"


@dataclass(frozen=True)
class LoadOptions:
    """Options shared by all load types.

    ``add_columns`` enables schema evolution for columns new to the plan. Otherwise they are logged and dropped.
    ``check_counts`` rereads the source to reconcile its row count with the lake and quarantine combined.
    ``direct`` skips staging for tables that need neither encryption keys nor quarantine. Their source is read
    only once anyway, so this halves the writes at the cost of re-extracting after a failure.
    ``on_step`` is a progress callback invoked after each completed step.
    """

    add_columns: bool = False
    check_counts: bool = False
    direct: bool = False
    on_step: Callable[[CommitStep], None] | None = None


class _WrittenPartitions(NamedTuple):
    """The partitions written to the history and quarantine tables."""

    loaded: set[Partition]
    rejected: set[Partition]


class BatchWriter:
    """Appends batches to a lake table idempotently, so a load interrupted at any point can be rerun.

    Batches are identified by load time. Previously committed batches are skipped, staged batches resume from
    their staged rows, and existing encryption keys are reused. Rows of erased data subjects are excluded.
    The constructor validates the plan against the existing table, so ``PlanError`` is raised before any write.
    """

    def __init__(
        self, table: LakeTable, plan: TablePlan, options: LoadOptions | None = None
    ) -> None:
        self.table = table
        self.plan = plan
        self.options = options or LoadOptions()
        self.drift = SchemaDrift()
        self._sealing = plan.sealing
        if table.history.exists():
            self.drift = check_schema_drift(
                plan.stored_schema, table.history.data_schema()
            )
            if self.drift != SchemaDrift():
                log.warning(
                    "%s differs from its plan: %s.", table.history.name, self.drift
                )
            if not self.options.add_columns:
                self.plan = plan.without(self.drift.new)
            self._sealing = merge_encryption_specs(self.plan.sealing, table.sealing())

    def load(self, extract: ExtractFn, load_times: Sequence[datetime]) -> Outcome:
        """Load the batches with the given load times. An empty extract writes nothing."""
        pending = self.table.lacking(load_times)
        conformed_df = self._take_in(extract, pending) if pending else None
        if conformed_df is not None:
            self.store(conformed_df, pending)
            if self.options.check_counts:
                self._check_counts(extract(pending), pending)
        elif len(pending) == len(load_times):
            return Outcome.EMPTY
        self.table.staging.clear(load_times)
        return Outcome.LOADED

    def store(self, conformed_df: DataFrame, load_times: Sequence[datetime]) -> None:
        """Write conformed rows and record their batches in the ledger. ``conformed_df`` must be deterministic."""
        written = self._write(
            conformed_df, load_times, partial(with_batch_columns, load_times=load_times)
        )
        self.table.ledger.record(
            {int(batch): int(batch) for _, batch in written.loaded | written.rejected}
        )
        self._report(CommitStep.APPENDED)

    def reload(
        self, extract: ExtractFn, load_times: Sequence[datetime], loaded_at: datetime
    ) -> None:
        """Re-extract batches and write them to the date partition of ``loaded_at``, keeping their batch ids."""
        load_date, _ = get_batch_partition(loaded_at)
        load_ts = timestamp_literal(loaded_at)
        self.table.staging.clear(load_times)
        written = _WrittenPartitions(set(), set())
        if (conformed_df := self._take_in(extract, load_times)) is not None:
            batch_columns = {
                BATCH_ID: unix_micros(LOADED_AT),
                LOADED_AT: load_ts,
                LOAD_DATE: utc_day(load_ts),
            }
            written = self._write(
                conformed_df.withColumns(batch_columns), [loaded_at], lambda df: df
            )

        # Drop partitions from an earlier extract on the same load date that the new extract did not overwrite.
        target_partitions = {
            (load_date, str(get_batch_number(time))) for time in load_times
        }
        for table, overwritten in (
            (self.table.history, written.loaded),
            (self.table.quarantine, written.rejected),
        ):
            table.drop_partitions(
                (target_partitions - overwritten) & table.partitions()
            )
        self.table.ledger.record(
            {get_batch_number(time): get_batch_number(loaded_at) for time in load_times}
        )
        self._report(CommitStep.APPENDED)

    def prepare_history(self) -> None:
        """Create the lake table if it does not exist, and add new columns if ``add_columns`` is enabled."""
        self.table.create(
            self.plan.stored_schema, self._sealing, self.plan.documentation
        )
        if self.drift.new and self.options.add_columns:
            if self._sealing:
                self.table.record_sealing(self._sealing)
            self.table.history.widen(self.plan.stored_schema)

    def history(self) -> DataFrame:
        """Read the history table, or return an empty DataFrame if no rows have been loaded yet."""
        return self.table.history.read_or_empty(self.plan.stored_schema)

    def stored_rows(self, load_times: Sequence[datetime]) -> DataFrame:
        """Return the union of history and quarantine rows for the given batches."""
        rejected_df = self.table.quarantine.read_or_empty(
            StructType().add(BAD_COLUMNS, "string")
        )
        return union_all([self.history(), rejected_df]).where(
            build_batch_filter(load_times)
        )

    def _write(
        self,
        df: DataFrame,
        load_times: Sequence[datetime],
        add_partition_columns: Callable[[DataFrame], DataFrame],
    ) -> _WrittenPartitions:
        """Write a conformed DataFrame, storing rejected rows and encryption keys before writing to history."""
        table = self.table
        df = table.erased.leave_out(df)
        valid_df = accepted_rows(df)
        tasks = {}
        if has_validation_columns(df):
            rejected_df = table.quarantine.clustered(
                add_partition_columns(rejected_rows(df, self.plan))
            )
            tasks["rejected"] = partial(table.quarantine.overwrite, rejected_df)
        if self.plan.sealing:
            tasks["keys"] = partial(
                table.keys.issue, valid_df, self.plan.key_column, load_times
            )
            tasks["hot"] = partial(
                hot_keys, with_key_id(valid_df, self.plan.key_column), KEY_ID
            )
        results = dict(
            zip(
                tasks,
                run_concurrently(table.history.spark, tasks.values()),
                strict=True,
            )
        )

        if self.plan.sealing:
            self._report(CommitStep.KEYS_STORED)
            valid_df = encrypt_columns(
                valid_df,
                table.keys.read_batches(load_times),
                self.plan.sealing,
                results["hot"],
            )
        self.prepare_history()
        return _WrittenPartitions(
            table.history.overwrite(add_partition_columns(valid_df)),
            results.get("rejected", set()),
        )

    def _take_in(
        self, extract: ExtractFn, load_times: Sequence[datetime]
    ) -> DataFrame | None:
        """Return the conformed rows for the given batches, extracting them only once, or None if empty."""
        staging = self.table.staging
        unstaged = staging.lacking(load_times)
        is_resumed = len(unstaged) < len(load_times)
        if unstaged:
            source_df = extract(unstaged)
            conformed_df = conform(source_df, self.plan)
            if source_df.isEmpty():
                return staging.read_batches(load_times) if is_resumed else None
            if (
                self.options.direct
                and not is_resumed
                and not has_validation_columns(conformed_df)
            ):
                return conformed_df
            staging.widen(conformed_df.schema)
            staging.overwrite(
                with_batch_columns(self.table.erased.leave_out(conformed_df), unstaged)
            )
            self._report(CommitStep.STAGED)
        return staging.read_batches(load_times)

    def _check_counts(
        self, source_df: DataFrame, load_times: Sequence[datetime]
    ) -> None:
        expected = self.table.erased.leave_out(conform(source_df, self.plan)).count()
        stored = self.stored_rows(load_times).count()
        if stored != expected:
            raise RuntimeError(
                f"{self.table.history.name}: {expected} rows at the source, but {stored} stored."
            )

    def _report(self, step: CommitStep) -> None:
        log.info("%s: %s.", self.table.history.name, step)
        if self.options.on_step:
            self.options.on_step(step)
