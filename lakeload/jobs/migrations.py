"""Migrate a column's type or encryption across a table's history.

A load fails if the data dictionary has changed a column's type or PII flag. These jobs migrate the table to
match. Each writes a new copy of the history and replaces the old one only after the write completes.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakeload.functions.casts import PLAIN_TYPES, TYPE_NAMES, convert
from lakeload.operators.encryption import decrypt_columns, encrypt_columns
from lakeload.operators.sealing import EncryptedColumn, EncryptionSpec
from lakeload.plans.drift import merge_encryption_specs
from lakeload.plans.table_plan import PlanError
from lakeload.storage.lake import LakeTable
from lakeload.storage.tables import Table


def encrypt_stored_column(
    table: LakeTable, key_column: str, column: EncryptedColumn
) -> datetime:
    """Encrypt an existing plaintext column and return the creation timestamp of any new keys.

    Existing row keys are reused. Keys are generated first for rows that have none.
    """
    history = table.history
    column_spec = EncryptionSpec(key_column, (column,))
    stored_spec = table.sealing()
    merged_spec = merge_encryption_specs(column_spec, stored_spec)
    if merged_spec == stored_spec:
        raise PlanError(f"{column.name} is encrypted already.")
    if merged_spec.depends_on.intersection(merged_spec.names):
        raise PlanError("Key and associated columns must stay in the clear.")

    df = history.read()
    created_at = table.keys.issue(df.where(col(column.name).isNotNull()), key_column)
    table.rebuild(encrypt_columns(df, table.keys.read(), column_spec), merged_spec)
    return created_at


def decrypt_stored_column(table: LakeTable, name: str) -> None:
    """Rewrite a column that is no longer classified as PII in plaintext. Erased and corrupt values become null."""
    spec = table.required_sealing()
    df = table.history.read()
    if name not in spec.names:
        raise PlanError(f"{name} is not encrypted.")
    remaining_spec = spec.only(*(other for other in spec.names if other != name))
    decrypted_df = decrypt_columns(df, table.keys.read(), spec.only(name))
    table.rebuild(
        decrypted_df.select(*df.columns),
        remaining_spec if remaining_spec.columns else None,
    )


def retype_stored_column(table: LakeTable, name: str, lake_type: str) -> DataFrame:
    """Cast a plaintext column using the load's conversion rules. No keys are needed, as ciphertext is unchanged.

    Values may be rounded or reformatted, and those that cannot be converted become null. Rows whose value
    does not round-trip are first saved, without their PII columns, to the
    table ``<lake table>__<column>__unconverted``, which is returned.
    """
    history = table.history
    spec = table.sealing()
    df = history.read()
    pii_columns = spec.names if spec else []
    if lake_type not in PLAIN_TYPES:
        raise PlanError(f"{lake_type!r} is not one of {', '.join(PLAIN_TYPES)}.")
    if name in pii_columns or (spec and name in spec.depends_on):
        raise PlanError(f"Encrypted values depend on how {name} is stored.")
    if df.schema[name].dataType == PLAIN_TYPES[lake_type]:
        raise PlanError(f"{name} is stored as {lake_type} already.")

    stored_type = df.schema[name].dataType
    converted = convert(col(name), stored_type, lake_type)
    if stored_type in TYPE_NAMES:
        round_tripped = convert(
            converted, PLAIN_TYPES[lake_type], TYPE_NAMES[stored_type]
        )
    else:
        round_tripped = converted.try_cast(stored_type)
    unconverted_table = Table(history.area, f"{history.name}__{name}__unconverted")
    unconverted_table.rebuild(
        df.where(~round_tripped.eqNullSafe(col(name))).drop(*pii_columns)
    )
    table.rebuild(df.withColumn(name, converted), spec)
    return unconverted_table.read()
