"""A file-based model project that analysts can extend without writing Python.

Each ``models/<name>.sql`` holds one SELECT. Models default to views with no tests; ``project.toml`` overrides that::

    seed_folder = "hdfs:///analytics/seeds"   # in local mode, defaults to the project's seeds/ folder

    [models.agency_settlement]
    stored = true
    description = "What each agency is owed"
    columns = { payable = "Received less refunded" }
    tests = { agency_code = ["unique", "not_null"] }

    [seeds.agency_names]                      # read from <seed_folder>/agency_names.csv
    schema = "agency_code string, name string"
"""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame

from lakeload.models.build import Seed, SqlModel, build_models
from lakeload.models.data_tests import ColumnTests
from lakeload.plans.documentation import ColumnDocumentation, TableDocumentation
from lakeload.session import is_local_mode
from lakeload.storage.lake import Lake


@dataclass(frozen=True)
class Project:
    """A collection of SQL models, seeds and their data tests."""

    models: Sequence[SqlModel]
    seeds: Sequence[Seed]
    tests: Sequence[ColumnTests]
    has_local_seeds: bool = False

    @classmethod
    def read(cls, folder: Path) -> Project:
        """Read a project deployed with the job. Only the seed files need to be accessible to executors."""
        config = tomllib.loads((folder / "project.toml").read_text(encoding="utf-8"))
        model_configs = config.get("models", {})
        seed_configs = config.get("seeds", {})
        queries = {
            path.stem: path.read_text(encoding="utf-8")
            for path in sorted(folder.glob("models/*.sql"))
        }
        if missing_models := sorted(model_configs.keys() - queries.keys()):
            raise ValueError(
                f"project.toml names models that have no SQL file: {', '.join(missing_models)}."
            )

        seed_folder = config.get("seed_folder", f"file://{folder.resolve()}/seeds")
        return cls(
            models=[
                _build_sql_model(name, sql, model_configs.get(name, {}))
                for name, sql in queries.items()
            ],
            seeds=[
                Seed(name, f"{seed_folder}/{name}.csv", entry["schema"])
                for name, entry in seed_configs.items()
            ],
            tests=[
                ColumnTests(name, column, checks)
                for name, entry in {**model_configs, **seed_configs}.items()
                for column, checks in entry.get("tests", {}).items()
            ],
            has_local_seeds=bool(seed_configs) and "seed_folder" not in config,
        )

    def build(self, lake: Lake) -> dict[str, DataFrame]:
        """Build all models and seeds against the tables in ``lake`` and return them keyed by name."""
        if self.has_local_seeds and not is_local_mode(lake.spark):
            raise ValueError(
                "On a cluster, project.toml must name a seed_folder that all executors can read."
            )
        return build_models(lake, {}, self.models, self.seeds)


def _build_sql_model(name: str, sql: str, config: Mapping) -> SqlModel:
    """Create a SQL model from its config. Columns with a ``not_null`` test are documented as required."""
    descriptions = config.get("columns", {})
    tests = config.get("tests", {})
    columns = [
        ColumnDocumentation(c, descriptions.get(c), "not_null" in tests.get(c, ()))
        for c in {**descriptions, **tests}
    ]
    documentation = TableDocumentation(tuple(columns), config.get("description"))
    return SqlModel(name, sql, config.get("stored", False), documentation)
