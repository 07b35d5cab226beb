"""Small synthetic source table and helpers for the load, maintenance and streaming tests."""

from __future__ import annotations

import contextlib
import io
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lakeload.jobs.table_load import TableLoad
from lakeload.jobs.writer import LoadOptions
from lakeload.plans.manifests import TableSpec
from lakeload.plans.table_plan import ColumnPlan, TablePlan
from lakeload.session import create_literal_df
from lakeload.storage.lake import Lake
from lakeload.storage.tables import Table


def at(day: int, *time_parts: int) -> datetime:
    """Return a UTC timestamp in January 2024."""
    return datetime(2024, 1, day, *time_parts, tzinfo=UTC)


MEMBER_SPEC = TableSpec("club", "public", "member", "changed")
MEMBER_SCHEMA = "id bigint, name string, level string, changed timestamp"
MEMBER_ROWS = [
    (1, "Ann\nAsh", "3", at(14, 9)),
    (2, "Bo Birch", "4.0", at(15, 9)),
    (2, "Bo Beech", "5", at(15, 10)),
    (3, None, None, at(16, 9)),
    (4, "Cy Cedar", "high", at(15, 11)),
    (None, "Di Dogwood", "1", at(15, 12)),
    (5, "Ed Elm", "2", None),
]
_OTHER_COLUMNS = (ColumnPlan("level", "INT64"), ColumnPlan("changed", "TIMESTAMP"))
PLAINTEXT_PLAN = TablePlan(
    (ColumnPlan("id", "INT64"), ColumnPlan("name", "STRING"), *_OTHER_COLUMNS)
)
ENCRYPTED_PLAN = TablePlan(
    (
        ColumnPlan("id", "INT64"),
        ColumnPlan("name", "STRING", "changed"),
        *_OTHER_COLUMNS,
    ),
    "id",
)


def changed(plan: TablePlan, name: str, **overrides) -> TablePlan:
    """Return a copy of the plan with the overrides applied to the named column."""
    return replace(
        plan,
        columns=tuple(
            replace(c, **overrides) if c.name == name else c for c in plan.columns
        ),
    )


@dataclass(frozen=True)
class StubSource:
    rows: DataFrame

    def extract(self, spec, span=None) -> DataFrame:
        return self.rows


def make_member_load(
    lake: Lake,
    plan: TablePlan = ENCRYPTED_PLAN,
    rows=MEMBER_ROWS,
    spec=MEMBER_SPEC,
    **options,
) -> TableLoad:
    source = StubSource(create_literal_df(lake.spark, rows, MEMBER_SCHEMA))
    return TableLoad(lake, source, spec, plan, options=LoadOptions(**options))


def read_parquet_bytes(directory: str) -> dict[str, bytes]:
    return {str(path): path.read_bytes() for path in Path(directory).rglob("*.parquet")}


def read_table_files(table: Table) -> dict[str, bytes]:
    return read_parquet_bytes(f"{table.area.location}/{table.name}")


def get_explain_output(rows: DataFrame, mode: str = "formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        rows.explain(mode)
    return output.getvalue()


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the Spark jobs triggered by ``action``. Each shuffle and each broadcast counts as one job."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group_id))
