"""The validated column plan for a table, which is the only metadata a load keeps in memory."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType, StructField, StructType, TimestampType

from lakeload.functions.casts import PLAIN_TYPES, TYPE_NAMES
from lakeload.names import LOADED_AT, RESERVED_COLUMNS, RESERVED_COLUMNS_IF_ENCRYPTED
from lakeload.operators.sealing import EncryptedColumn, EncryptionSpec
from lakeload.plans.columns import DEFAULT_RULES, ColumnRules, resolve_columns
from lakeload.plans.documentation import ColumnDocumentation, TableDocumentation
from lakeload.plans.manifests import TableSpec
from lakeload.plans.validation import BLOCKING_ISSUES, with_validation_issues

log = logging.getLogger(__name__)


class PlanError(ValueError):
    """A table cannot be loaded as configured. Raised before anything is written."""


@dataclass(frozen=True)
class ColumnPlan:
    """A planned lake column. Columns with an ``associated_column`` contain PII and are stored encrypted."""

    name: str
    plain_type: str
    associated_column: str | None = None
    description: str = ""

    @property
    def is_personal(self) -> bool:
        """Whether the column is stored encrypted."""
        return self.associated_column is not None

    @property
    def stored_field(self) -> StructField:
        """The column's field in the lake schema, with its description as the comment."""
        data_type = BinaryType() if self.is_personal else PLAIN_TYPES[self.plain_type]
        return StructField(
            self.name,
            data_type,
            metadata={"comment": self.description} if self.description else {},
        )


@dataclass(frozen=True)
class TablePlan:
    """The ordered source columns to load for a table. The load timestamp column is implicit."""

    columns: tuple[ColumnPlan, ...]
    key_column: str | None = None
    documentation: TableDocumentation = TableDocumentation()

    @property
    def names(self) -> list[str]:
        """Names of the planned columns."""
        return [column.name for column in self.columns]

    @property
    def sealing(self) -> EncryptionSpec | None:
        """The table's encryption spec, or None if it has no PII columns."""
        encrypted_columns = [
            EncryptedColumn(c.name, c.associated_column, c.plain_type)
            for c in self.columns
            if c.is_personal
        ]
        return (
            EncryptionSpec(self.key_column, tuple(encrypted_columns))
            if encrypted_columns
            else None
        )

    @property
    def stored_schema(self) -> StructType:
        """The schema of a new lake table."""
        loaded_at_field = StructField(LOADED_AT, TimestampType())
        return StructType(
            [loaded_at_field, *(column.stored_field for column in self.columns)]
        )

    def column(self, name: str) -> ColumnPlan:
        """Look up a planned column by name."""
        for column in self.columns:
            if column.name == name:
                return column
        raise PlanError(f"The sheet does not list {name}.")

    def without(self, names: Collection[str]) -> TablePlan:
        """Return a copy without the named columns. Raises ``PlanError`` if any is needed to decrypt the rest."""
        remaining_columns = tuple(
            column for column in self.columns if column.name not in names
        )
        required_names = {
            name
            for c in remaining_columns
            if c.is_personal
            for name in (self.key_column, c.associated_column)
        }
        if required_names & set(names):
            raise PlanError(
                f"Encrypted values depend on {', '.join(sorted(required_names & set(names)))}."
            )
        return replace(
            self,
            columns=remaining_columns,
            key_column=self.key_column if required_names else None,
        )

    def typed_like(self, schema: StructType) -> TablePlan:
        """Return a copy that uses an existing table's types for unencrypted columns, for loads without a catalog."""
        stored_types = {
            field.name: TYPE_NAMES[field.dataType]
            for field in schema
            if field.dataType in TYPE_NAMES
        }
        columns = [
            replace(column, plain_type=stored_types.get(column.name, column.plain_type))
            for column in self.columns
        ]
        return replace(self, columns=tuple(columns))


@dataclass(frozen=True)
class DataDictionary:
    """The resolved dictionary sheets for a job's tables."""

    sheets: Mapping[tuple[str, str], list[Row]]

    @classmethod
    def fetch(
        cls,
        dictionary_df: DataFrame,
        catalog_df: DataFrame | None,
        table_names: Iterable[str],
        rules: ColumnRules = DEFAULT_RULES,
    ) -> DataDictionary:
        """Resolve and validate the sheets of the named tables, in any schema, with a single query."""
        filtered_df = dictionary_df.where(col("table_name").isin(list(table_names)))
        sheets = defaultdict(list)
        for row in with_validation_issues(
            resolve_columns(filtered_df, catalog_df, rules), rules
        ).collect():
            sheets[row.table_schema, row.table_name].append(row)
        return cls(
            {
                sheet_key: sorted(rows, key=lambda row: row.ordinal)
                for sheet_key, rows in sheets.items()
            }
        )

    def plan(self, spec: TableSpec) -> TablePlan:
        """Build the table's plan. Raises ``PlanError`` listing all blocking validation errors."""
        qualified_name = f"{spec.schema}.{spec.table}"
        sheet = self.sheets.get((spec.schema, spec.table), [])
        rows = [row for row in sheet if row.column_name != LOADED_AT]
        if not rows:
            raise PlanError(f"{qualified_name} has no dictionary sheet.")
        columns = [
            ColumnPlan(
                name=row.column_name,
                plain_type=row.plain_type.upper(),
                associated_column=row.associated_column,
                description=row.description,
            )
            for row in rows
        ]
        key_column = next((row.key_column for row in rows if row.key_column), None)
        column_docs = tuple(
            ColumnDocumentation(
                row.column_name, row.description or None, row.required == "REQUIRED"
            )
            for row in sheet
        )
        plan = TablePlan(
            tuple(columns),
            key_column,
            TableDocumentation(column_docs, source_table=spec.table),
        )

        errors = [
            f"unsupported type {c.plain_type!r} of {c.name}"
            for c in columns
            if c.plain_type not in PLAIN_TYPES
        ]
        reserved_names = (
            RESERVED_COLUMNS_IF_ENCRYPTED if plan.sealing else RESERVED_COLUMNS
        )
        errors += [
            f"reserved name {column.name}"
            for column in columns
            if column.name.lower() in reserved_names
        ]
        if spec.encrypted not in (None, plan.sealing is not None):
            errors.append(
                "flag_mismatch between the manifest and the sheet's personal columns"
            )
        for row in rows:
            for issue in row.problems:
                if issue in BLOCKING_ISSUES:
                    errors.append(f"{issue} in {row.column_name}")
                else:
                    log.warning("%s: %s in %s.", qualified_name, issue, row.column_name)
        if errors:
            raise PlanError(
                f"{qualified_name} cannot be loaded: {'; '.join(dict.fromkeys(errors))}."
            )
        return plan


def plan_table(
    dictionary_df: DataFrame,
    catalog_df: DataFrame | None,
    spec: TableSpec,
    rules: ColumnRules = DEFAULT_RULES,
) -> TablePlan:
    """Resolve and validate the plan for a single table."""
    return DataDictionary.fetch(dictionary_df, catalog_df, [spec.table], rules).plan(
        spec
    )
