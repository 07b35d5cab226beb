"""External Parquet tables in the Spark catalog. Each table supports one writer at a time.

Files are never overwritten. New data is written to a new directory, and the catalog is updated once it is complete.
Readers therefore never see a partial partition, a failed job corrupts nothing, and a restarted job can tell what is
done from the registered partitions. A directory that is no longer referenced is deleted if this run wrote it;
otherwise it is left for manual cleanup and reported by ``StorageArea.leftovers``.
"""

from __future__ import annotations

import threading
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit
from pyspark.sql.types import StructField, StructType

from lakeload.storage import folders

# A partition is identified by its values as strings. The catalog represents null with the placeholder below.
Partition = tuple[str, ...]
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The catalog tracks which directories are complete, so a _SUCCESS file would only linger after its data is deleted.
_NO_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}

# Tables are loaded in parallel, and a metastore may reject concurrent requests to create the same database.
_CREATE_DATABASE_LOCK = threading.Lock()


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    """Quote a string as a SQL literal. Dollar signs are escaped too, to prevent Spark's variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def _format_column_ddl(schema: StructType) -> str:
    """Return DDL column definitions, all nullable, including their comments."""

    def format_field(field: StructField) -> str:
        comment = (
            f" COMMENT {_quote_literal(field.metadata['comment'])}"
            if "comment" in field.metadata
            else ""
        )
        return (
            StructType().add(field.name, field.dataType).toNullable().toDDL() + comment
        )

    return ", ".join(map(format_field, schema))


def _format_properties_clause(properties: Mapping[str, str] | None) -> str:
    assignments = [
        f"{_quote_literal(name)} = {_quote_literal(value)}"
        for name, value in (properties or {}).items()
    ]
    return f"TBLPROPERTIES ({', '.join(assignments)})" if assignments else ""


@dataclass(frozen=True)
class StorageArea:
    """A catalog database and the directory where its tables are stored."""

    spark: SparkSession
    name: str
    location: str

    def create(self) -> None:
        """Create the database if it does not exist."""
        location = _quote_literal(folders.qualify_path(self.spark, self.location))
        with _CREATE_DATABASE_LOCK:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self.name)} LOCATION {location}"
            )

    def qualify(self, name: str) -> str:
        """Return the fully qualified, quoted name of a table or view in this database."""
        return f"{quote_identifier(self.name)}.{quote_identifier(name)}"

    def define_view(
        self, name: str, query: str, properties: Mapping[str, str] | None = None
    ) -> None:
        """Create or replace a permanent view in this database."""
        self.create()
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualify(name)} {_format_properties_clause(properties)} AS {query}"
        )

    def tables(self, views: bool = True) -> list[Table]:
        """List the tables in this database, including permanent views if ``views`` is true."""
        catalog = self.spark.catalog
        catalog_tables = (
            catalog.listTables(self.name)
            if catalog.databaseExists(quote_identifier(self.name))
            else []
        )
        table_types = (
            ("EXTERNAL", "MANAGED", "VIEW") if views else ("EXTERNAL", "MANAGED")
        )
        return [
            Table(self, table.name)
            for table in catalog_tables
            if table.tableType in table_types
        ]

    def leftovers(self) -> list[str]:
        """List unreferenced directories, which hold superseded data or failed writes. Call between jobs."""
        return self.unused_folders("*", self.tables(views=False))

    def unused_folders(
        self, table_pattern: str, readers: Collection[Table]
    ) -> list[str]:
        """List directories written for tables matching ``table_pattern``, excluding those ``readers`` reference."""
        catalog = self.spark.catalog
        if not catalog.databaseExists(quote_identifier(self.name)):
            return []
        # If the location differed from the one in the catalog, live tables would appear unreferenced.
        catalog_location = unquote(
            catalog.getDatabase(quote_identifier(self.name)).locationUri
        )
        if folders.qualify_path(self.spark, catalog_location) != folders.qualify_path(
            self.spark, self.location
        ):
            raise ValueError(
                f"The catalog keeps {self.name} in {catalog_location}, not in {self.location}."
            )
        referenced_dirs = [
            directory for table in readers for directory in table.locations()
        ]
        return folders.find_unreferenced_dirs(
            self.spark, f"{self.location}/{table_pattern}", referenced_dirs
        )


@dataclass(frozen=True)
class Table:
    """An external Parquet table, created on first write. Later writes are aligned to its schema by column name."""

    area: StorageArea
    name: str
    partition_by: tuple[str, ...] = ()
    bucket_by: str | None = None
    buckets: int = 0

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to access the table."""
        return self.area.spark

    @property
    def full_name(self) -> str:
        """The fully qualified, quoted name to use in SQL."""
        return self.area.qualify(self.name)

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.full_name)

    def read(self) -> DataFrame:
        """Return all rows, with the partition columns last."""
        return self.spark.table(self.full_name)

    def data_schema(self) -> StructType:
        """Return the schema without partition columns."""
        return self.read().drop(*self.partition_by).schema

    def create(
        self, schema: StructType, properties: Mapping[str, str] | None = None
    ) -> None:
        """Create the table if it does not exist. ``schema`` includes the partition columns.

        If a ``rebuild`` was interrupted between dropping the old table and renaming the new one, complete it instead.
        """
        if self.exists():
            return
        if self._draft.exists():
            self._promote_draft()
        else:
            self._register(schema, self._fresh_folder(), properties)

    def properties(self) -> dict[str, str]:
        """Read table properties directly from the catalog, as SQL redacts any that mention a token, password or URL."""
        catalog, identifier = self._catalog_entry()
        return dict(self._as_java(catalog.getTableMetadata(identifier).properties()))

    def locations(self) -> set[str]:
        """Return the URIs of the table's data directories from the catalog, without listing any files."""
        catalog, identifier = self._catalog_entry()
        metadata = catalog.getTableMetadata(identifier)
        if metadata.partitionColumnNames().isEmpty():
            return {metadata.location().toString()}
        partitions = self._as_java(
            catalog.listPartitions(identifier, self.spark._jvm.scala.Option.empty())
        )
        return {
            partitions.get(index).location().toString()
            for index in range(len(partitions))
        }

    def leftovers(self) -> list[str]:
        """List this table's unreferenced directories. See ``StorageArea.leftovers``."""
        return self.area.unused_folders(
            self.name, [table for table in (self, self._draft) if table.exists()]
        )

    def stored_buckets(self) -> int | None:
        """Return the bucket count the table was created with, or None if it is not bucketed or does not exist."""
        details = (
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.full_name}").collect()
            if self.exists()
            else []
        )
        return next(
            (int(row.data_type) for row in details if row.col_name == "Num Buckets"),
            None,
        )

    def set_properties(self, properties: Mapping[str, str]) -> None:
        """Add or update table properties."""
        self.spark.sql(
            f"ALTER TABLE {self.full_name} SET {_format_properties_clause(properties)}"
        )

    def widen(self, schema: StructType) -> None:
        """Add missing ``schema`` columns to an existing table without rewriting files. They are null in old rows."""
        existing_columns = self.read().columns if self.exists() else schema.names
        new_fields = StructType(
            [field for field in schema if field.name not in existing_columns]
        )
        if new_fields.names:
            self.spark.sql(
                f"ALTER TABLE {self.full_name} ADD COLUMNS ({_format_column_ddl(new_fields)})"
            )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._aligned(df).write.insertInto(self.full_name)
        # A micro-batch is written by a separate session, which leaves this session's file cache stale.
        self.spark.catalog.refreshTable(self.full_name)

    def overwrite(self, df: DataFrame) -> set[Partition]:
        """Overwrite the partitions present in ``df`` and return them. ``df`` may read from this table."""
        output_dir = self._fresh_folder()
        self._write(self._aligned(df), output_dir)
        return self._attach(output_dir)

    def rewrite(self, partitions: Collection[Partition], df: DataFrame) -> None:
        """Replace the contents of ``partitions`` with ``df``, dropping any of them that end up empty."""
        self.drop_partitions(set(partitions) - self.overwrite(self.clustered(df)))

    def rebuild(
        self, df: DataFrame, properties: Mapping[str, str] | None = None
    ) -> None:
        """Replace the table's data and schema. The old table stays readable until the new one is complete."""
        output_dir = self._fresh_folder()
        self._write(df, output_dir)
        is_replacement = self.exists()
        target_table = self._draft if is_replacement else self
        target_table._unregister()
        target_table._register(df.schema, output_dir, properties)
        if self.partition_by:
            target_table._attach(output_dir)
        if is_replacement:
            superseded_dirs = self.locations()
            self._unregister()
            self._promote_draft()
            folders.release_dirs(self.spark, superseded_dirs)

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by the partition columns, splitting skewed partitions, to write few, evenly sized files."""
        return df.hint("rebalance", *self.partition_by)

    def partitions(self) -> set[Partition]:
        """Return the committed partitions, using only catalog metadata."""
        if not self.exists():
            return set()
        return {
            self._partition_at(path)
            for (path,) in self.spark.sql(f"SHOW PARTITIONS {self.full_name}").collect()
        }

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the table partitions present in ``df``."""
        return {
            tuple(row)
            for row in df.select(*self._partition_texts()).distinct().collect()
        }

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions. All others are pruned without listing their files."""
        return self.read().where(self.is_in(partitions))

    def is_in(self, partitions: Collection[Partition]) -> Column:
        """Return a predicate that matches rows in any of ``partitions``."""
        return concat_ws("/", *self._partition_texts()).isin(
            ["/".join(partition) for partition in partitions]
        )

    def add_empty_partitions(self, partitions: Collection[Partition]) -> None:
        """Register partitions as committed even though they have no rows."""
        self.spark.sql(
            f"ALTER TABLE {self.full_name} ADD IF NOT EXISTS {' '.join(map(self._clause, partitions))}"
        )

    def drop_partitions(self, partitions: Collection[Partition]) -> None:
        """Permanently drop partitions from the table.

        An append creates new partitions under the table location and would pick up any stale files an earlier
        run left there. The table is therefore given a new location first; its other partitions are not moved.
        """
        if partitions:
            superseded_dirs = self._folders_of(partitions)
            self.spark.sql(
                f"ALTER TABLE {self.full_name} SET LOCATION {_quote_literal(self._fresh_folder())}"
            )
            self.spark.sql(
                f"ALTER TABLE {self.full_name} DROP IF EXISTS {', '.join(map(self._clause, partitions))}"
            )
            folders.release_dirs(self.spark, superseded_dirs)

    def _catalog_entry(self) -> tuple:
        """Return the JVM session catalog and this table's identifier in it."""
        state = self.spark._jsparkSession.sessionState()
        return state.catalog(), state.sqlParser().parseTableIdentifier(self.full_name)

    def _as_java(self, scala_collection):
        return self.spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
            scala_collection
        )

    def _fresh_folder(self) -> str:
        return folders.allocate_unique_path(
            folders.qualify_path(self.spark, f"{self.area.location}/{self.name}")
        )

    @property
    def _draft(self) -> Table:
        """The intermediate catalog table in which this table's next version is built."""
        return replace(self, name=f"{self.name}__draft")

    def _promote_draft(self) -> None:
        self.spark.sql(
            f"ALTER TABLE {self._draft.full_name} RENAME TO {self.full_name}"
        )

    def _register(
        self, schema: StructType, location: str, properties: Mapping[str, str] | None
    ) -> None:
        clauses = [
            "USING parquet",
            f"LOCATION {_quote_literal(location)}",
            _format_properties_clause(properties),
        ]
        if self.partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(quote_identifier, self.partition_by))})"
            )
        if self.bucket_by:
            clauses.append(
                f"CLUSTERED BY ({quote_identifier(self.bucket_by)}) INTO {self.buckets} BUCKETS"
            )
        self.area.create()
        self.spark.sql(
            f"CREATE TABLE {self.full_name} ({_format_column_ddl(schema)}) {' '.join(clauses)}"
        )

    def _unregister(self) -> None:
        """Drop the table from the catalog. It is external, so its files are kept."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name}")

    def _aligned(self, df: DataFrame) -> DataFrame:
        self.create(df.schema)
        return df.to(self.read().schema)

    def _write(self, df: DataFrame, output_dir: str) -> None:
        writer = (
            df.write.format("parquet")
            .partitionBy(*self.partition_by)
            .options(path=output_dir, **_NO_SUCCESS_MARKER_OPTIONS)
        )
        if self.bucket_by:
            # Spark only supports bucketing when saving to a table, so register one for the duration of the write.
            self._draft._unregister()
            writer.bucketBy(self.buckets, self.bucket_by).saveAsTable(
                self._draft.full_name
            )
            self._draft._unregister()
        else:
            writer.save()

    def _attach(self, output_dir: str) -> set[Partition]:
        """Point the catalog at each partition written under ``output_dir``."""
        partition_paths = folders.list_partition_paths(
            self.spark, output_dir, self.partition_by
        )
        locations = {
            self._partition_at(path): _quote_literal(path) for path in partition_paths
        }
        replaced = locations.keys() & self.partitions()
        if add_clauses := [
            f"{self._clause(partition)} LOCATION {locations[partition]}"
            for partition in locations.keys() - replaced
        ]:
            self.spark.sql(f"ALTER TABLE {self.full_name} ADD {' '.join(add_clauses)}")
        if replaced:
            superseded_dirs = self._folders_of(replaced)
            for partition in replaced:
                self.spark.sql(
                    f"ALTER TABLE {self.full_name} {self._clause(partition)} SET LOCATION {locations[partition]}"
                )
            folders.release_dirs(self.spark, superseded_dirs)
        return set(locations)

    def _partition_at(self, path: str) -> Partition:
        """Parse partition values from a path ending in Hive-style ``column=value`` directories."""
        return tuple(
            unquote(part.partition("=")[2])
            for part in path.split("/")[-len(self.partition_by) :]
        )

    def _folders_of(self, partitions: Collection[Partition]) -> set[str]:
        return {
            uri
            for uri in self.locations()
            if self._partition_at(unquote(uri)) in partitions
        }

    def _clause(self, partition: Partition) -> str:
        values = [
            "NULL" if value == _NULL_PARTITION else _quote_literal(value)
            for value in partition
        ]
        pairs = zip(map(quote_identifier, self.partition_by), values, strict=True)
        return f"PARTITION ({', '.join(f'{name} = {value}' for name, value in pairs)})"

    def _partition_texts(self) -> list[Column]:
        return [
            coalesce(col(name).cast("string"), lit(_NULL_PARTITION))
            for name in self.partition_by
        ]
