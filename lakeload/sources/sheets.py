"""Read and write the data dictionary as CSV sheets: ``table_schema=<schema>/table_name=<table>/<any name>.csv``.

A sheet has one row per column of its table, so it is always small enough for one file and one task.
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    first,
    format_string,
    get,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    row_number,
    size,
    split,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from lakeload.plans.columns import TABLE_JOIN_KEYS

# Maps each dictionary column to its sheet header, in the default order.
HEADERS = {
    "column_name": "Column Name",
    "data_type": "Data type",
    "pii": "PII",
    "encrypted_key": "Encrypted Key",
    "supported_key": "Supported Key",
    "required": "Required",
    "description": "Description",
}
# The other headers are optional. PII is required because a default could leave personal data unencrypted.
_REQUIRED_HEADERS = [HEADERS[name] for name in ("column_name", "data_type", "pii")]

_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+")?[^,\r\n]*+'
_HEADER_ROW_PATTERN = r"\A[\x{FEFF}\s]*+" + f"({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)"
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_sheets(dictionary: DataFrame, path: str) -> None:
    """Write one CSV file per sheet to a new directory at ``path``, with rows sorted by ``ordinal``."""
    num_partitions = dictionary.sparkSession.sparkContext.defaultParallelism
    sorted_df = dictionary.repartition(
        num_partitions, *TABLE_JOIN_KEYS
    ).sortWithinPartitions(*TABLE_JOIN_KEYS, "ordinal")
    output_df = sorted_df.select(
        *TABLE_JOIN_KEYS, *[col(name).alias(header) for name, header in HEADERS.items()]
    )
    output_df.write.options(**_CSV_OPTIONS, header=True, quoteAll=True).partitionBy(
        *TABLE_JOIN_KEYS
    ).csv(path)


def read_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Read all sheets into one data dictionary. Values are kept verbatim, and empty cells become ''.

    ``ordinal`` is a row's position in its file. Columns are matched by header, in any order, and unknown
    ones are ignored. The read fails if a file is missing the column name, data type or PII header.
    """
    # Read columns by position, using the widest file's width. Each file's first row maps positions to headers.
    cells = [f"cell_{index}" for index in range(_get_max_header_width(spark, path))]
    raw_df = (
        spark.read.schema(_build_string_schema(*cells, *TABLE_JOIN_KEYS))
        .options(**_CSV_OPTIONS, multiLine=True)
        .csv(path)
    )
    # Multi-line files are never split, so IDs increase in row order within each file.
    lines = raw_df.select(
        *TABLE_JOIN_KEYS,
        "_metadata.file_path",
        array(*cells).alias("cells"),
        monotonically_increasing_id().alias("line"),
    )
    window = Window.partitionBy(*TABLE_JOIN_KEYS, "file_path").orderBy("line")
    rows = lines.withColumns(
        {
            "headers": first("cells").over(window),
            "ordinal": row_number().over(window) - 1,
        }
    )

    missing_headers = array_join(array_except(lit(_REQUIRED_HEADERS), "headers"), ", ")
    error_message = format_string(
        "The header of %s lacks: %s.", "file_path", missing_headers
    )
    is_data_row = when(missing_headers != "", raise_error(error_message)).otherwise(
        col("ordinal") > 0
    )

    def get_cell_by_header(header: str) -> Column:
        return coalesce(
            get("cells", array_position("headers", header).cast("int") - 1), lit("")
        )

    return rows.where(is_data_row).select(
        *[coalesce(name, lit("")).alias(name) for name in TABLE_JOIN_KEYS],
        "ordinal",
        *[get_cell_by_header(header).alias(name) for name, header in HEADERS.items()],
    )


def _build_string_schema(*names: str) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _get_max_header_width(spark: SparkSession, path: str) -> int:
    """Return an upper bound on the columns in any header. Raise on blank files, which CSV readers silently skip."""
    files = spark.read.schema(_build_string_schema("value", *TABLE_JOIN_KEYS)).text(
        path, wholetext=True
    )
    header = regexp_extract("value", _HEADER_ROW_PATTERN, 1)
    widths = dict(
        files.where(header != "")
        .select("_metadata.file_path", size(split(header, ",")))
        .collect()
    )
    paths_with_header = {urlsplit(file).path for file in widths}
    for file in files.inputFiles():
        if urlsplit(file).path not in paths_with_header:
            raise ValueError(
                f"The header of {file} lacks: {', '.join(_REQUIRED_HEADERS)}."
            )
    return max(widths.values(), default=1)
