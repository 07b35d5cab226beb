"""Storage layout of a lake: its databases, tables and their locations."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeload.operators.encryption import decrypt_columns
from lakeload.operators.sealing import EncryptedColumn, EncryptionSpec
from lakeload.plans.documentation import TableDocumentation
from lakeload.plans.manifests import KEY_TABLE_SUFFIX
from lakeload.session import get_shuffle_partitions, create_literal_df, new_working_path
from lakeload.storage.batches import (
    BatchTable,
    BatchLedger,
    StagingTable,
    get_batch_number,
    filter_by_load_date,
    partitioned_schema,
)
from lakeload.storage.current import CurrentTable
from lakeload.storage.erasures import ErasureRegistry
from lakeload.storage.keys import KeyTable
from lakeload.storage.tables import StorageArea, Table

_PROPERTY_PREFIX = "lakeload."
_ENCRYPTION_PROPERTY = "lakeload.sealing"
_DOCUMENTATION_SCHEMA = (
    "lake_table string, table_name string, column_name string, position int, description string, "
    "is_required boolean, is_encrypted boolean, table_description string"
)


@dataclass(frozen=True)
class LakeTable:
    """A loaded table: its append-only history and its auxiliary tables.

    The history table stores its own encryption spec, so readers and maintenance jobs need no data dictionary.
    """

    history: BatchTable
    keys: KeyTable
    quarantine: BatchTable
    staging: StagingTable
    ledger: BatchLedger
    erased: ErasureRegistry

    def create(
        self,
        schema: StructType,
        sealing: EncryptionSpec | None,
        documentation: TableDocumentation = TableDocumentation(),
    ) -> None:
        """Create the history table if it does not exist, and update its documentation."""
        doc_properties = documentation.as_properties()
        if not self.history.exists():
            self.history.create(
                partitioned_schema(schema),
                doc_properties | _encryption_spec_to_properties(sealing),
            )
        elif not doc_properties.items() <= self.history.properties().items():
            self.history.set_properties(doc_properties)

    def lacking(self, load_times: Sequence[datetime]) -> list[datetime]:
        """Return the ``load_times`` whose batch never completed, regardless of later changes to its rows."""
        completed = self.ledger.latest_stamps()
        return self.history.lacking(
            [
                loaded_at
                for loaded_at in load_times
                if get_batch_number(loaded_at) not in completed
            ]
        )

    def remnants(self) -> list[str]:
        """List directories that may still hold destroyed keys, and all with staged plaintext. Call between jobs."""
        return self.keys.leftovers() + self.staging.area.unused_folders(
            self.staging.name, readers=[]
        )

    def sealing(self) -> EncryptionSpec | None:
        """Return the history table's encryption spec, or None if it is not encrypted."""
        return _encryption_spec_from_properties(self.history.properties())

    def required_sealing(self) -> EncryptionSpec:
        """Return the encryption spec, raising ``ValueError`` if the table has no encrypted columns."""
        spec = self.sealing()
        if spec is None:
            raise ValueError(f"{self.history.name} has no encrypted columns.")
        return spec

    def rebuild(self, df: DataFrame, sealing: EncryptionSpec | None) -> None:
        """Replace the history with ``df`` after a change of types or encryption, preserving its documentation."""
        properties = {
            name: value
            for name, value in self.history.properties().items()
            if name.startswith(_PROPERTY_PREFIX)
        }
        properties.pop(_ENCRYPTION_PROPERTY, None)
        old_schema = self.history.read().schema
        commented_df = df.select(
            *[
                df[name].alias(name, metadata=old_schema[name].metadata)
                for name in df.columns
            ]
        )
        self.history.rebuild(
            self.history.clustered(commented_df),
            properties | _encryption_spec_to_properties(sealing),
        )

    def record_sealing(self, sealing: EncryptionSpec) -> None:
        """Store the encryption spec in the history table's properties."""
        self.history.set_properties(_encryption_spec_to_properties(sealing))

    def read_clear(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Read the history table, decrypting any PII columns.

        Pass the load date range here instead of filtering afterwards, so only the keys for those dates are read.
        """
        history_df = filter_by_load_date(self.history.read(), start_date, end_date)
        spec = self.sealing()
        return (
            decrypt_columns(
                history_df,
                filter_by_load_date(self.keys.read(), start_date, end_date),
                spec,
            )
            if spec
            else history_df
        )


def _encryption_spec_from_properties(
    properties: Mapping[str, str],
) -> EncryptionSpec | None:
    if _ENCRYPTION_PROPERTY not in properties:
        return None
    fields = json.loads(properties[_ENCRYPTION_PROPERTY])
    return EncryptionSpec(
        fields["key_column"],
        tuple(EncryptedColumn(**column) for column in fields["columns"]),
    )


def _encryption_spec_to_properties(sealing: EncryptionSpec | None) -> dict[str, str]:
    return {_ENCRYPTION_PROPERTY: json.dumps(asdict(sealing))} if sealing else {}


@dataclass(frozen=True)
class Lake:
    """A lake dataset, made up of three catalog databases: data, keys and staging.

    Keys and staged plaintext are stored under ``restricted_root``, if given, so that access to them can be granted
    separately from access to ``root``. ``prefix`` lets several lakes share one catalog.
    """

    spark: SparkSession
    root: str
    dataset: str = "lake"
    restricted_root: str | None = None
    prefix: str = ""

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Return a new, empty lake in the session's shared working directory."""
        return cls(
            spark,
            new_working_path(spark, "lake"),
            prefix=f"scratch_{uuid.uuid4().hex[:12]}_",
        )

    def in_dataset(self, dataset: str) -> Lake:
        """Return another dataset of the same lake."""
        return replace(self, dataset=dataset)

    @property
    def data(self) -> StorageArea:
        """The database that analysts query."""
        return self._area("", self.root)

    @property
    def staging(self) -> StorageArea:
        """The database where loads stage their plaintext extracts."""
        return self._restricted_area("_staging")

    def table(self, name: str) -> LakeTable:
        """Return a handle to a loaded table, whether or not it exists yet."""
        return LakeTable(
            history=BatchTable(self.data, name),
            keys=KeyTable(self._restricted_area("_keys"), name + KEY_TABLE_SUFFIX),
            quarantine=BatchTable(self.data, f"{name}__quarantine"),
            staging=StagingTable(self.staging, f"{name}__temp"),
            ledger=BatchLedger(self.data, f"{name}__loads"),
            erased=ErasureRegistry(self._restricted_area("_keys"), f"{name}__erased"),
        )

    def derived(self, name: str, *partition_by: str) -> Table:
        """Return a table for derived data, such as a model, summary or report."""
        return Table(self.data, name, partition_by)

    def restricted(self, name: str, *partition_by: str) -> Table:
        """Return a table for keys or decrypted values, stored in the restricted database with the key tables."""
        return Table(self._restricted_area("_keys"), name, partition_by)

    def current(self, name: str, key: str, buckets: int | None = None) -> CurrentTable:
        """Return a table with one row per ``key``. New tables need about 1 bucket/GB (default: shuffle partitions)."""
        return CurrentTable(
            self.data, name, key, buckets or get_shuffle_partitions(self.spark)
        )

    def documentation(self) -> DataFrame:
        """Return one row per documented column of the dataset's tables and views, using only catalog metadata.

        ``table_name`` is the source table name for loaded tables, and the lake table name otherwise.
        """
        rows = []
        for table in self.data.tables():
            properties = table.properties()
            table_doc, spec = TableDocumentation.from_properties(
                properties
            ), _encryption_spec_from_properties(properties)
            existing_columns = table.read().columns if table_doc.columns else []
            table_names = (table.name, table_doc.source_table or table.name)
            for position, column in enumerate(
                (
                    column
                    for column in table_doc.columns
                    if column.name in existing_columns
                ),
                1,
            ):
                flags = (
                    column.required,
                    spec is not None and column.name in spec.names,
                )
                rows.append(
                    (
                        *table_names,
                        column.name,
                        position,
                        column.description,
                        *flags,
                        table_doc.description,
                    )
                )
        return create_literal_df(self.spark, rows, _DOCUMENTATION_SCHEMA)

    def leftovers(self) -> list[str]:
        """List the dataset's unreferenced directories. Destroyed keys may be recoverable until these are deleted."""
        areas = (self.data, self._restricted_area("_keys"), self.staging)
        return [directory for area in areas for directory in area.leftovers()]

    def _restricted_area(self, suffix: str) -> StorageArea:
        return self._area(suffix, self.restricted_root or self.root)

    def _area(self, suffix: str, root: str) -> StorageArea:
        return StorageArea(
            self.spark,
            f"{self.prefix}{self.dataset}{suffix}",
            f"{root}/{self.dataset}{suffix}",
        )
