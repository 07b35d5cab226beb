"""Lake data types and strict casts that return null for invalid values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, substring_index, to_json, when
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    LongType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakeload.functions.clock import from_utc_ntz, to_utc_ntz, utc_day, utc_midnight
from lakeload.functions.text import is_full_match

# Storage type of all encrypted columns. Never used for plaintext columns.
ENCRYPTED_TYPE = "BYTES"

# Type names that data dictionary sheets and catalogs may use for plaintext columns.
PLAIN_TYPES: dict[str, DataType] = {
    "STRING": StringType(),
    "INT64": LongType(),
    "FLOAT64": DoubleType(),
    "NUMERIC": DecimalType(38, 9),
    "BOOL": BooleanType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
    "TIME": StringType(),
    "INTERVAL": StringType(),
}
# Reverse lookup from each Spark type to its first name in PLAIN_TYPES.
TYPE_NAMES = {data_type: name for name, data_type in reversed(PLAIN_TYPES.items())}

_FIXED_POINT = r"[+-]?[0-9]+(?:\.[0-9]+)?"
_EXPONENT = r"(?:[eE][+-]?[0-9]+)?"
_NUMBER = rf"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+){_EXPONENT}"
_BOOLEAN = "(?i:true|false)"
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_FRACTION = r"(?:\.[0-9]{1,6})?"

# Accepted string formats. Stricter than Spark's casts, which also allow padding, 'yes', 'inf' or '2024-1-5'.
_PARSE_PATTERNS = {
    "INT64": _FIXED_POINT,
    "FLOAT64": _NUMBER,
    "NUMERIC": _NUMBER,
    "BOOL": _BOOLEAN,
    "DATE": f"(?!0000){_DATE}",
    "TIMESTAMP": f"(?!0000){_DATE} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]{_FRACTION}",
}

# Type inference patterns, narrowest type first.
_INFERENCE_PATTERNS = {
    "INT64": "[+-]?[0-9]{1,18}",
    "FLOAT64": _FIXED_POINT + _EXPONENT,
    "BOOL": _BOOLEAN,
    "DATE": _DATE,
    "TIMESTAMP": _DATE + " [0-9]{2}:[0-9]{2}:[0-9]{2}" + _FRACTION,
}


def infer_lake_type(text: Column) -> Column:
    """Infer the narrowest lake type from the format of ``text``. Dates are not checked for calendar validity."""
    matches = [
        when(is_full_match(text, pattern), lake_type)
        for lake_type, pattern in _INFERENCE_PATTERNS.items()
    ]
    return coalesce(*matches, lit("STRING"))


def to_text(value: Column, data_type: DataType) -> Column:
    """Serialize a value to a string: binary as hex, complex types as JSON and timestamps in UTC."""
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, ArrayType | MapType | StructType):
        return to_json(value)
    if isinstance(data_type, TimestampType):
        return to_utc_ntz(value).cast("string")
    return value.cast("string")


def from_text(text: Column, lake_type: str) -> Column:
    """Deserialize the output of ``to_text`` to ``lake_type``."""
    if lake_type == "TIMESTAMP":
        return concat(text, lit("Z")).try_cast("timestamp")
    return text.try_cast(PLAIN_TYPES[lake_type])


def parse_text(text: Column, lake_type: str) -> Column:
    """Strictly parse a source string, returning null for malformed or out-of-range values.

    Integer input may have a fractional part, which is rounded half away from zero. Timestamps are parsed as UTC.
    """
    if lake_type not in _PARSE_PATTERNS:
        return text
    is_valid = is_full_match(text, _PARSE_PATTERNS[lake_type])
    if lake_type == "INT64":
        return when(is_valid, text.try_cast("decimal(38,0)").try_cast("long"))
    value = from_text(text, lake_type)
    if lake_type == "FLOAT64":
        is_valid &= F.abs(value) < float("inf")
    return when(is_valid, value)


def is_always_convertible(source_type: DataType, lake_type: str) -> bool:
    """Return whether every value of ``source_type`` can be converted to ``lake_type``."""
    target_type = PLAIN_TYPES[lake_type]
    if source_type == target_type or isinstance(target_type, StringType):
        return True
    if isinstance(source_type, DecimalType) and isinstance(target_type, DecimalType):
        return (
            source_type.precision - source_type.scale
            < target_type.precision - target_type.scale
        )
    narrower_types = {
        "INT64": IntegralType,
        "NUMERIC": IntegralType,
        "FLOAT64": NumericType,
        "TIMESTAMP": (DateType, TimestampNTZType),
    }
    return isinstance(source_type, narrower_types.get(lake_type, ()))


def convert(value: Column, source_type: DataType, lake_type: str) -> Column:
    """Convert a source value to ``lake_type``, returning null if it cannot be represented."""
    target_type = PLAIN_TYPES[lake_type]
    if source_type == target_type:
        return value
    match source_type, lake_type:
        case FractionalType(), "INT64":
            return F.round(value).try_cast(target_type)
        case FloatType(), "FLOAT64":
            # Cast via string: a direct float-to-double cast would turn 0.1 into 0.10000000149.
            return value.cast("string").cast(target_type)
        case NumericType(), "INT64" | "FLOAT64" | "NUMERIC":
            return value.try_cast(target_type)
        case TimestampNTZType(), "TIMESTAMP":
            return from_utc_ntz(value)
        case TimestampNTZType(), "DATE":
            return value.cast(target_type)
        case DateType(), "TIMESTAMP":
            return utc_midnight(value)
        case TimestampType(), "DATE":
            return utc_day(value)
        case TimestampType() | TimestampNTZType(), "TIME":
            # JDBC returns TIME values as timestamps on 1970-01-01.
            return substring_index(to_text(value, source_type), " ", -1)
    return parse_text(to_text(value, source_type), lake_type)
