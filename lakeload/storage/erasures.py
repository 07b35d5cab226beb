"""A registry of erasure requests, which prevents later loads from re-ingesting erased data subjects."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from lakeload.functions.casts import to_text
from lakeload.storage.tables import Table


@dataclass(frozen=True)
class ErasureRegistry(Table):
    """Erased subject IDs as strings, partitioned by plaintext ID column. No other subject data is stored."""

    partition_by: tuple[str, ...] = ("owner_column",)

    def add(self, subjects: DataFrame) -> None:
        """Record the IDs in the single-column DataFrame ``subjects``."""
        (column,) = subjects.columns
        ids = (
            subjects.dropna()
            .select(_column_as_string(subjects, column).alias("erased_id"))
            .distinct()
        )
        self.append(ids.withColumn("owner_column", lit(column)))

    def leave_out(self, df: DataFrame) -> DataFrame:
        """Filter out the rows of erased subjects. Raise ``ValueError`` if a registered ID column is missing."""
        for (column,) in self.partitions():
            if column not in df.columns:
                raise ValueError(
                    f"People were erased by {column}, so rows cannot be loaded without it."
                )
            erased_ids = self.read_partitions([(column,)]).select(
                col("erased_id").alias("_erased_id")
            )
            df = df.join(
                erased_ids,
                _column_as_string(df, column) == col("_erased_id"),
                "left_anti",
            )
        return df


def _column_as_string(df: DataFrame, column: str) -> Column:
    return to_text(col(column), df.schema[column].dataType)
