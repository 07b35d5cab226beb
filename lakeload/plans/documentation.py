"""Table and column documentation, stored in table properties so it can be read without the data dictionary."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass

_TABLE_PROPERTY = "lakeload.about"
# Use one property per column because a metastore may limit the length of a property value.
_COLUMN_PROPERTY = "lakeload.column."


@dataclass(frozen=True)
class ColumnDocumentation:
    """A column's description and ``required`` flag. The flag is informational and is not enforced."""

    name: str
    description: str | None = None
    required: bool = False


@dataclass(frozen=True)
class TableDocumentation:
    """A table's description, its source table, and its column documentation in display order."""

    columns: tuple[ColumnDocumentation, ...] = ()
    description: str | None = None
    source_table: str | None = None

    def as_properties(self) -> dict[str, str]:
        """Serialize the documentation to table properties."""
        table_doc = {
            name: value
            for name in ("description", "source_table")
            if (value := getattr(self, name))
        }
        entries = {
            _COLUMN_PROPERTY + column.name: [index, asdict(column)]
            for index, column in enumerate(self.columns)
        }
        return {
            name: json.dumps(entry)
            for name, entry in {**entries, _TABLE_PROPERTY: table_doc}.items()
            if entry
        }

    @classmethod
    def from_properties(cls, properties: Mapping[str, str]) -> TableDocumentation:
        """Deserialize the table properties produced by ``as_properties``."""
        entries = [
            json.loads(entry)
            for name, entry in sorted(properties.items())
            if name.startswith(_COLUMN_PROPERTY)
        ]
        column_docs = tuple(
            ColumnDocumentation(**fields)
            for _, fields in sorted(entries, key=lambda entry: entry[0])
        )
        return cls(column_docs, **json.loads(properties.get(_TABLE_PROPERTY, "{}")))
