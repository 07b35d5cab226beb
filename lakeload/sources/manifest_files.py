"""Read table manifests from YAML files in the current or legacy format."""

from __future__ import annotations

from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from lakeload.session import create_literal_df

MANIFEST_SCHEMA = (
    "manifest_name string, db_name string, db_schema string, db_type string, dataset string, schedule string, "
    "entity string, sheet_id string, entries array<struct<name: string, encryption: boolean, date_col: string, "
    "status: string, db_schema: string, schedule: string>>"
)

# Manifest keys, in MANIFEST_SCHEMA column order.
_REQUIRED_KEYS = ("database", "schema", "type", "dataset", "schedule")
_OPTIONAL_KEYS = ("entity", "gsheet_id")
# YAML boolean literals.
_BOOLEAN_VALUES = {
    "true": True,
    "yes": True,
    "on": True,
    "false": False,
    "no": False,
    "off": False,
}


def read_manifests(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per ``.yaml`` or ``.yml`` file at ``path``.

    Manifests are small, hand-written config files, so they are parsed on the driver. Requires PyYAML.
    """
    files = spark.read.text(path, wholetext=True, pathGlobFilter="*.{yaml,yml}").select(
        "_metadata.file_name", "value"
    )
    return create_literal_df(
        spark,
        [_parse_manifest(name, text) for name, text in sorted(files.collect())],
        MANIFEST_SCHEMA,
    )


def _parse_manifest(file_name: str, text: str) -> tuple:
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "Reading manifest files needs PyYAML: install lakeload[yaml]."
        ) from error

    # BaseLoader keeps every scalar as a string, so a status of 'on' is not coerced to a boolean.
    manifest = yaml.load(text, Loader=yaml.BaseLoader) or {}
    missing = [key for key in _REQUIRED_KEYS if not manifest.get(key)]
    if missing:
        raise ValueError(f"Manifest {file_name} lacks {', '.join(missing)}.")
    settings = [manifest.get(key) or None for key in _REQUIRED_KEYS + _OPTIONAL_KEYS]
    entries = [
        _parse_table_entry(file_name, table) for table in manifest.get("tables") or []
    ]
    return PurePosixPath(file_name).stem, *settings, entries


def _parse_table_entry(file_name: str, table: dict[str, str]) -> dict:
    flag = table.get("encryption", "").lower()
    if flag and flag not in _BOOLEAN_VALUES:
        raise ValueError(
            f"Manifest {file_name}: encryption of {table.get('name')} is {flag!r}, not true or false."
        )
    return {
        "name": table.get("name") or None,
        "encryption": _BOOLEAN_VALUES.get(flag),
        "date_col": table.get("date_col") or None,
        "status": table.get("status") or None,
        "db_schema": table.get("schema") or None,
        "schedule": table.get("schedule") or None,
    }
