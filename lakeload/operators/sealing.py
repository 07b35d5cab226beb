"""Table encryption specs and the column expressions that encrypt and decrypt a row's values."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, substring, when

from lakeload.functions import crypto
from lakeload.functions.casts import to_text
from lakeload.names import KEY_ID, KEYSET, LOADED_AT


@dataclass(frozen=True)
class EncryptedColumn:
    """A PII column, encrypted with ``associated_column`` as associated data that must match on decryption.

    Each method takes the ``df`` its expression applies to, as a value's string encoding depends on its type.
    """

    name: str
    associated_column: str
    plain_type: str = "STRING"

    def seal(self, df: DataFrame, key: Column) -> Column:
        """Encrypt the value with ``key`` and a fresh nonce. The key is not evaluated for null values."""
        ciphertext = crypto.encrypt(
            _text(df, self.name), key, _text(df, self.associated_column)
        )
        return when(col(self.name).isNotNull(), ciphertext)

    def unseal(self, df: DataFrame, key: Column) -> Column:
        """Decrypt the stored value to a string, or return null if decryption with ``key`` fails for this row."""
        return crypto.try_decrypt(
            col(self.name), key, _text(df, self.associated_column)
        )

    def reseal(self, df: DataFrame, plaintext: Column, new_key: Column) -> Column:
        """Re-encrypt the stored value's ``plaintext`` with ``new_key``.

        The nonce is a hash of the old ciphertext, so it differs between values while exact duplicates stay identical.
        """
        nonce = substring(crypto.digest(col(self.name)), 1, crypto.NONCE_BYTES)
        return crypto.encrypt(
            plaintext, new_key, _text(df, self.associated_column), nonce
        )


@dataclass(frozen=True)
class EncryptionSpec:
    """Encryption settings for a table. Rows from the same load with the same ``key_column`` value share a key."""

    key_column: str
    columns: tuple[EncryptedColumn, ...]

    @property
    def names(self) -> list[str]:
        """Names of the encrypted columns."""
        return [column.name for column in self.columns]

    @property
    def depends_on(self) -> set[str]:
        """Names of the plaintext columns whose exact values are required for decryption."""
        return {self.key_column, *(column.associated_column for column in self.columns)}

    def only(self, *names: str) -> EncryptionSpec:
        """Return a copy restricted to the named columns, so that the others are never decrypted."""
        return replace(
            self,
            columns=tuple(column for column in self.columns if column.name in names),
        )

    def is_opened_by(self, df: DataFrame, key: Column) -> Column:
        """Return whether ``key`` decrypts any of a row's values."""
        return coalesce(
            *[column.unseal(df, key) for column in self.columns]
        ).isNotNull()


def with_key_id(df: DataFrame, key_column: str) -> DataFrame:
    """Add the id of each row's encryption key, unless the column already exists."""
    if KEY_ID in df.columns:
        return df
    return df.withColumn(KEY_ID, crypto.key_id(_text(df, key_column), col(LOADED_AT)))


def fingerprint() -> Column:
    """Return a hash that identifies a key without revealing it."""
    return crypto.digest(col(KEYSET)).alias("fingerprint")


def _text(df: DataFrame, column_name: str) -> Column:
    return to_text(col(column_name), df.schema[column_name].dataType)
