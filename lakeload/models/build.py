"""Build a set of models in dependency order, and load seeds."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from graphlib import TopologicalSorter
from string import Formatter

from pyspark.sql import DataFrame

from lakeload.plans.documentation import TableDocumentation
from lakeload.sources.records import read_csv
from lakeload.storage.lake import Lake


def materialize_table(
    lake: Lake,
    name: str,
    rows: DataFrame,
    documentation: TableDocumentation = TableDocumentation(),
) -> DataFrame:
    """Write ``rows`` to a table, replacing any previous build, and return the table."""
    table = lake.derived(name)
    for column in documentation.columns:
        rows = (
            rows.withMetadata(column.name, {"comment": column.description})
            if column.description
            else rows
        )
    table.rebuild(rows, documentation.as_properties())
    return table.read()


def materialize_view(name: str, rows: DataFrame) -> DataFrame:
    """Register ``rows`` as a session-scoped temporary view and return the view."""
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)


@dataclass(frozen=True)
class FrameModel:
    """A DataFrame model materialized as a table. ``query`` receives one DataFrame per name in ``inputs``."""

    name: str
    query: Callable[..., DataFrame]
    inputs: Sequence[str] = ()
    documentation: TableDocumentation = TableDocumentation()

    def build(self, lake: Lake, relations: Mapping[str, DataFrame]) -> DataFrame:
        """Run the query and materialize the result as a table."""
        df = self.query(*[relations[name] for name in self.inputs])
        return materialize_table(lake, self.name, df, self.documentation)


@dataclass(frozen=True)
class SqlModel:
    """A Spark SQL model, built as a persistent view, or as a table if ``stored`` is set.

    ``sql`` references other models, seeds and lake tables as ``{name}``. Escape literal braces by doubling them.
    """

    name: str
    sql: str
    stored: bool = False
    documentation: TableDocumentation = TableDocumentation()

    @property
    def inputs(self) -> list[str]:
        """The names of the relations referenced in ``sql``."""
        return [name for _, name, _, _ in Formatter().parse(self.sql) if name]

    def build(self, lake: Lake, relations: Mapping[str, DataFrame]) -> DataFrame:
        """Materialize the model as a table, or create or replace its view."""
        compiled_sql = self.sql.format_map(
            {name: lake.data.qualify(name) for name in self.inputs}
        )
        if self.stored:
            return materialize_table(
                lake, self.name, lake.spark.sql(compiled_sql), self.documentation
            )
        lake.data.define_view(
            self.name, compiled_sql, self.documentation.as_properties()
        )
        return lake.derived(self.name).read()


@dataclass(frozen=True)
class Seed:
    """A manually maintained CSV file with a header, loaded as a table with an explicit schema."""

    name: str
    path: str
    schema: str

    def build(self, lake: Lake, relations: Mapping[str, DataFrame]) -> DataFrame:
        """Load the CSV file into a table, replacing any previous load."""
        return materialize_table(
            lake, self.name, read_csv(lake.spark, self.path, self.schema, header=True)
        )


def build_models(
    lake: Lake,
    sources: Mapping[str, DataFrame],
    models: Sequence[FrameModel | SqlModel],
    seeds: Sequence[Seed] = (),
) -> dict[str, DataFrame]:
    """Build models in dependency order, then load unreferenced seeds, and return all results keyed by name.

    An input that is not a model, seed or source must be an existing lake table. This is validated before any write.
    """
    definitions = {definition.name: definition for definition in (*models, *seeds)}
    build_order = [
        *TopologicalSorter(
            {model.name: model.inputs for model in models}
        ).static_order(),
        *definitions,
    ]
    lake_tables = [
        lake.derived(name)
        for name in build_order
        if name not in definitions and name not in sources
    ]
    missing_tables = [table.name for table in lake_tables if not table.exists()]
    if missing_tables:
        raise ValueError(
            f"No source, model, seed or lake table is named {', '.join(missing_tables)}."
        )

    external_inputs = {**sources, **{table.name: table.read() for table in lake_tables}}
    built_relations: dict[str, DataFrame] = {}
    for name in build_order:
        if name in definitions and name not in built_relations:
            built_relations[name] = definitions[name].build(
                lake, {**external_inputs, **built_relations}
            )
    return built_relations
