"""Load the tables listed in manifests concurrently and report the result for each."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, timestamp_micros, when, zeroifnull

from lakeload.functions.casts import convert
from lakeload.jobs.table_load import TableLoad
from lakeload.jobs.writer import LoadOptions, Outcome
from lakeload.names import BATCH_ID, LOADED_AT
from lakeload.operators.relational import union_all
from lakeload.plans.columns import DEFAULT_RULES, ColumnRules
from lakeload.plans.manifests import TableSpec, build_manifest_tasks
from lakeload.plans.schedule import DAILY_SCHEDULE, Schedule, date_range
from lakeload.plans.table_plan import DataDictionary
from lakeload.session import run_concurrently, create_literal_df
from lakeload.sources.base import Source
from lakeload.storage.lake import Lake

log = logging.getLogger(__name__)

_OUTCOME_SCHEMA = (
    f"task_no int, {LOADED_AT} timestamp, is_live boolean, lake_table string, table_schema string, table_name string, "
    "route string, outcome string, error string"
)
_ITEM_SCHEMA = f"task_no int, {BATCH_ID} bigint, is_key boolean, changed_at timestamp"

# Callback that runs the table load for a manifest task.
_TaskFn = Callable[[TableLoad, Row], Outcome]


@dataclass(frozen=True)
class _TaskResult:
    outcome: Outcome
    stored: DataFrame | None = None
    error: str | None = None


@dataclass(frozen=True)
class ManifestLoad:
    """Loads manifest tables into their target datasets, up to ``tables_at_once`` concurrently.

    A failed table does not stop the others. The report lists each manifest entry's route, outcome and error,
    plus row counts, key counts and change timestamps computed from storage. ``barred_ids`` and ``split_columns``
    map table names to the corresponding ``TableSpec`` settings.
    """

    lake: Lake
    source: Source
    dictionary: DataFrame
    catalog: DataFrame | None
    schedule: Schedule = DAILY_SCHEDULE
    rules: ColumnRules = DEFAULT_RULES
    options: LoadOptions | None = None
    barred_ids: Mapping[str, Mapping[str, Collection]] = field(default_factory=dict)
    split_columns: Mapping[str, str] = field(default_factory=dict)
    tables_at_once: int = 8

    def run(
        self, manifests: DataFrame, run_date: date, loaded_at: datetime | None = None
    ) -> DataFrame:
        """Load live-format tables incrementally for the ``run_date`` window, and legacy-format tables in full."""
        loaded_at = loaded_at or self.schedule.load_time(run_date)

        def load_table(load: TableLoad, task: Row) -> Outcome:
            return (
                load.run_date(run_date, loaded_at)
                if task.is_live
                else load.whole_table(loaded_at)
            )

        return self._for_each(
            build_manifest_tasks(manifests).collect(), load_table, [loaded_at]
        ).drop(LOADED_AT)

    def catch_up(
        self, manifests: DataFrame, first_run: date, last_run: date
    ) -> DataFrame:
        """Backfill missed runs with a single scan of each live-format table, and report per ``run_date``."""
        tasks = build_manifest_tasks(manifests).where("is_live").collect()
        load_times = [
            self.schedule.load_time(day) for day in date_range(first_run, last_run)
        ]
        report = self._for_each(
            tasks, lambda load, _: load.catch_up(first_run, last_run), load_times
        )
        return report.select(
            self.schedule.run_date_of(col(LOADED_AT)).alias("run_date"), "*"
        ).drop(LOADED_AT)

    def _for_each(
        self, tasks: list[Row], task_fn: _TaskFn, load_times: Sequence[datetime]
    ) -> DataFrame:
        enabled = [task for task in tasks if task.enabled]
        dictionary = DataDictionary.fetch(
            self.dictionary, self.catalog, {t.table_name for t in enabled}, self.rules
        )
        first_by_target = {
            (task.dataset, task.lake_table): task for task in reversed(enabled)
        }

        def run_task(task: Row) -> _TaskResult:
            if not task.enabled:
                return _TaskResult(Outcome.PAUSED)
            if first_by_target[task.dataset, task.lake_table] is not task:
                return _TaskResult(
                    Outcome.FAILED, error="An earlier entry loads the same lake table."
                )
            try:
                load = self._table_load(task, dictionary)
                outcome = task_fn(load, task)
                return _TaskResult(
                    outcome,
                    (
                        _read_stored_items(load, load_times)
                        if outcome == Outcome.LOADED
                        else None
                    ),
                )
            except Exception as error:
                log.error("Loading %s failed: %s", task.lake_table, error)
                return _TaskResult(Outcome.FAILED, error=str(error))

        results = run_concurrently(
            self.lake.spark,
            [partial(run_task, task) for task in tasks],
            self.tables_at_once,
        )
        return self._report(tasks, results, load_times)

    def _table_load(self, task: Row, dictionary: DataDictionary) -> TableLoad:
        date_column = task.date_col if task.is_live else None
        excluded_ids = self.barred_ids.get(task.table_name, {})
        spec = TableSpec(
            task.db_name,
            task.table_schema,
            task.table_name,
            date_column,
            task.encrypted,
            excluded_ids,
        )
        spec = replace(spec, split_column=self.split_columns.get(task.table_name))
        lake = self.lake.in_dataset(task.dataset)
        return TableLoad(
            lake, self.source, spec, dictionary.plan(spec), self.schedule, self.options
        )

    def _report(
        self,
        tasks: list[Row],
        results: list[_TaskResult],
        load_times: Sequence[datetime],
    ) -> DataFrame:
        outcomes = []
        item_dfs = [create_literal_df(self.lake.spark, [], _ITEM_SCHEMA)]
        for task_no, (task, result) in enumerate(zip(tasks, results, strict=True)):
            table_fields = (task.lake_table, task.table_schema, task.table_name)
            status_fields = (
                "encrypted" if task.encrypted else "plain",
                result.outcome.value,
                result.error,
            )
            outcomes += [
                (task_no, loaded_at, task.is_live, *table_fields, *status_fields)
                for loaded_at in load_times
            ]
            if result.stored is not None:
                item_dfs.append(result.stored.withColumn("task_no", lit(task_no)))
        metrics_df = (
            union_all(item_dfs)
            .groupBy("task_no", timestamp_micros(BATCH_ID).alias(LOADED_AT))
            .agg(
                count_if(~col("is_key")).alias("rows_stored"),
                count_if("is_key").alias("keys_stored"),
                F.min("changed_at").alias("first_change"),
                F.max("changed_at").alias("last_change"),
            )
        )

        succeeded = col("outcome").isin(Outcome.EMPTY.value, Outcome.LOADED.value)
        outcome = (
            when(~succeeded, col("outcome"))
            .when(col("is_live") & col("rows_stored").isNull(), Outcome.EMPTY.value)
            .otherwise(Outcome.LOADED.value)
        )
        counts = {
            name: when(succeeded, zeroifnull(name))
            for name in ("rows_stored", "keys_stored")
        }
        return (
            create_literal_df(self.lake.spark, outcomes, _OUTCOME_SCHEMA)
            .join(metrics_df, ["task_no", LOADED_AT], "left")
            .withColumns({"outcome": outcome, **counts})
            .drop("task_no", "is_live")
        )


def _read_stored_items(load: TableLoad, load_times: Sequence[datetime]) -> DataFrame:
    """Return one record per stored row and key in the given batches, with only the columns the report needs."""
    stored_df = load.writer.stored_rows(load_times)
    date_col = load.spec.date_column
    columns = [lit(False).alias("is_key")]
    if date_col in stored_df.columns:
        columns.append(
            convert(
                col(date_col), stored_df.schema[date_col].dataType, "TIMESTAMP"
            ).alias("changed_at")
        )
    item_dfs = [stored_df.select(BATCH_ID, *columns)]
    if load.writer.plan.sealing:
        item_dfs.append(
            load.table.keys.read_batches(load_times).select(
                BATCH_ID, lit(True).alias("is_key")
            )
        )
    return union_all(item_dfs)
