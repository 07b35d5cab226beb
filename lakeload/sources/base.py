"""The interface that data sources implement."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame

from lakeload.plans.manifests import TableSpec
from lakeload.plans.schedule import TimeRange


class Source(Protocol):
    """A data source that tables can be extracted from."""

    def extract(self, spec: TableSpec, span: TimeRange | None = None) -> DataFrame:
        """Read the table lazily. ``span`` is the caller's date filter, passed as a hint for partitioning the read."""
