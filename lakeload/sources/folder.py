"""Source tables exported to a directory as Parquet."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from lakeload.plans.manifests import TableSpec
from lakeload.plans.schedule import TimeRange


@dataclass(frozen=True)
class TableFolder:
    """A source that reads ``<table>.parquet``, or ``<schema>/<table>.parquet`` if ``by_schema`` is set.

    Declaring a table's columns in ``schemas`` avoids a schema inference job.
    """

    spark: SparkSession
    path: str
    schemas: Mapping[str, str] = field(default_factory=dict)
    by_schema: bool = False

    def __getitem__(self, table: str) -> DataFrame:
        reader = (
            self.spark.read.schema(self.schemas[table])
            if table in self.schemas
            else self.spark.read
        )
        return reader.parquet(f"{self.path}/{table}.parquet")

    def extract(self, spec: TableSpec, span: TimeRange | None = None) -> DataFrame:
        """Read the table. Files are split by size, so ``span`` is ignored."""
        return self[f"{spec.schema}/{spec.table}" if self.by_schema else spec.table]
