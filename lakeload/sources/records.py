"""CSV and JSON file I/O for flat records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, header: bool = False
) -> DataFrame:
    """Read CSV files with an explicit schema. Fail on malformed lines or, with ``header``, a header mismatch."""
    return spark.read.csv(
        path,
        schema,
        header=header,
        escape='"',
        enforceSchema=not header,
        mode="FAILFAST",
    )


def write_json_records(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` as JSON Lines to a new ``folder``, including null fields."""
    rows.write.options(**_TIMESTAMP_OPTIONS).json(folder, ignoreNullFields=False)


def read_json_records(
    spark: SparkSession, path: str, schema: StructType | str, as_arrays: bool = False
) -> DataFrame:
    """Read JSON Lines files or, with ``as_arrays``, files that each contain one array of objects."""
    return spark.read.json(path, schema, multiLine=as_arrays, mode="FAILFAST")
