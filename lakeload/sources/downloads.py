"""Parse downloaded files, stored one per row, into typed records.

``downloads`` has the columns ``fetch_id``, ``http_status`` and ``body``. A record schema may have string and
bigint fields. Nothing is dropped silently: input that cannot be parsed is reported with a ``problem``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    concat,
    from_json,
    get,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    replace,
    split,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from lakeload.functions.text import is_full_match
from lakeload.operators.relational import with_optimizer_barrier

HTTP_OK = 200

# A quoted or unquoted field. Spark's CSV reader accepts unclosed quotes, which here indicate a truncated line.
_CSV_FIELD = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
_CSV_INTEGER_FIELD = r'"[0-9]{0,18}"|[0-9]{0,18}'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def get_failed_downloads(downloads: DataFrame) -> DataFrame:
    """Return the downloads that failed with an HTTP error, omitting their unusable bodies."""
    return downloads.where(col("http_status") != HTTP_OK).select(
        "fetch_id", "http_status"
    )


def _get_successful_bodies(downloads: DataFrame) -> DataFrame:
    return downloads.where(col("http_status") == HTTP_OK).select("fetch_id", "body")


def _is_long_field(field: StructField) -> bool:
    return isinstance(field.dataType, LongType)


def _split_csv_lines(downloads: DataFrame) -> DataFrame:
    lines = _get_successful_bodies(downloads).select(
        "fetch_id", posexplode(split("body", r"\r?\n")).alias("index", "line")
    )
    return lines.where(col("line") != "").select(
        "fetch_id", (col("index") + 1).alias("line_no"), "line"
    )


def _matches_field_patterns(patterns: list[str]) -> Column:
    return is_full_match(
        col("line"), ",".join(f"(?:{pattern})" for pattern in patterns)
    )


def _is_valid_line(schema: StructType) -> Column:
    return _matches_field_patterns(
        [
            _CSV_INTEGER_FIELD if _is_long_field(field) else _CSV_FIELD
            for field in schema
        ]
    )


def parse_csv_records(downloads: DataFrame, schema: StructType) -> DataFrame:
    """Parse headerless CSV bodies into one row per valid line, with its ``line_no``. Empty fields become null."""
    lines = _split_csv_lines(downloads).where(_is_valid_line(schema))
    cells = regexp_extract_all(concat("line", lit(",")), lit(f"({_CSV_FIELD}),"), 1)

    def parse_field(index: int, field: StructField) -> Column:
        cell = get("cells", index)
        unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
        text = when(cell.startswith('"'), unquoted).otherwise(cell)
        return nullif(text, lit("")).try_cast(field.dataType).alias(field.name)

    values = [parse_field(index, field) for index, field in enumerate(schema)]
    return lines.withColumn("cells", cells).select("fetch_id", "line_no", *values)


def find_malformed_csv_lines(downloads: DataFrame, schema: StructType) -> DataFrame:
    """Return the non-empty lines that ``parse_csv_records`` rejects, with the reason in ``problem``."""
    problem = (
        when(_matches_field_patterns([_CSV_FIELD] * len(schema)), "bad_number")
        .when(
            is_full_match(col("line"), f"(?:{_CSV_FIELD})(?:,(?:{_CSV_FIELD}))*+"),
            "field_count",
        )
        .otherwise("bad_quotes")
    )
    return (
        _split_csv_lines(downloads)
        .where(~_is_valid_line(schema))
        .withColumn("problem", problem)
    )


def _parse_json_payloads(downloads: DataFrame, schema: StructType) -> DataFrame:
    """Parse each body's string fields into ``records``, or null unless the body is exactly one array of objects.

    Spark stops reading after the first JSON value. To detect trailing content, the body is wrapped in an array
    whose next element must be a sentinel. The sentinel is a hash of the body, so the body cannot forge it.
    """
    element = StructType([field for field in schema if not _is_long_field(field)]).add(
        "_end_mark", StringType()
    )
    wrapper_schema = (
        StructType()
        .add("values", ArrayType(ArrayType(element)))
        .add("corrupt", StringType())
    )
    wrapped_json = concat(
        lit('{"values":['), "body", lit(',[{"_end_mark":"'), "end_mark", lit('"}]]}')
    )

    records = get("parsed.values", 0)
    sentinel = get("parsed.values", 1)
    is_valid = (
        col("parsed.corrupt").isNull()
        & (get(sentinel, 0)["_end_mark"] == col("end_mark"))
        & (array_size(array_compact(records)) == array_size(records))
    )
    return (
        _get_successful_bodies(downloads)
        .withColumn("end_mark", xxhash64("body").cast("string"))
        .withColumn(
            "parsed",
            with_optimizer_barrier(
                from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)
            ),
        )
        .select("fetch_id", "body", when(is_valid, records).alias("records"))
    )


def parse_json_records(
    downloads: DataFrame, schema: StructType, first: int | None = None
) -> DataFrame:
    """Parse JSON arrays of objects into one row per element, keeping at most ``first`` per body if given.

    Rows include ``record_no`` and the body's ``total_records``. A bigint field is null unless it is a JSON
    integer in range; an invalid value does not affect the record's other fields.
    """
    records = col("records") if first is None else F.slice("records", 1, first)
    # Parse bigint fields separately, because a type mismatch makes the parser mark the whole body as corrupt.
    long_schema = StructType([field for field in schema if _is_long_field(field)])
    long_values = with_optimizer_barrier(from_json("body", ArrayType(long_schema)))
    payloads = _parse_json_payloads(downloads, schema).select(
        "fetch_id",
        array_size("records").alias("total_records"),
        records.alias("records"),
        long_values.alias("counts"),
    )

    def extract_field(field: StructField) -> Column:
        parsed = get("counts", col("index")) if _is_long_field(field) else col("record")
        return parsed[field.name].alias(field.name)

    return payloads.select("*", posexplode("records").alias("index", "record")).select(
        "fetch_id",
        (col("index") + 1).alias("record_no"),
        *map(extract_field, schema),
        "total_records",
    )


def find_invalid_json_payloads(downloads: DataFrame, schema: StructType) -> DataFrame:
    """Return the downloads that ``parse_json_records`` rejects, with a ``problem`` of 'missing' or 'broken'."""
    problem = when(col("body") != "", "broken").otherwise("missing")
    rejected_df = _parse_json_payloads(downloads, schema).where(col("records").isNull())
    return rejected_df.select("fetch_id", problem.alias("problem"))
