"""Column profiling for writing dictionary sheets and choosing key and split columns. Each profile takes one scan."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    desc,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    octet_length,
    row_number,
    sha2,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    AtomicType,
    IntegralType,
    StringType,
    StructField,
    TimestampType,
)

from lakeload.functions.casts import infer_lake_type, to_text
from lakeload.functions.text import clean_text, string_columns
from lakeload.operators.relational import aggregate_per_column, sum_or_zero, union_all
from lakeload.session import create_literal_df

# HyperLogLog with 2 ** 14 registers: a standard error of 0.8% in at most 16 KB.
SKETCH_PRECISION = 14

_SHA256_HEX_LENGTH = 64


def _comparison_key(index: int, field: StructField) -> Column:
    """Build an equality-preserving grouping key for a column, hashing long values to limit shuffle size."""
    value = col(field.name)
    number = lit(None)
    text = lit(None)
    if isinstance(field.dataType, IntegralType):
        number = value
    elif isinstance(field.dataType, TimestampType):
        number = unix_micros(value)
    else:
        value_str = to_text(value, field.dataType)
        text = when(octet_length(value_str) < _SHA256_HEX_LENGTH, value_str).otherwise(
            sha2(value_str, 256)
        )
    length = F.length(value) if isinstance(field.dataType, StringType) else lit(None)
    return struct(
        lit(index).alias("index"),
        number.cast("long").alias("number"),
        text.cast("string").alias("text"),
        length.cast("int").alias("length"),
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Compute each column's row, null and exact distinct counts, top value frequency and string length range."""
    cells = rows.select(
        inline(
            array(
                *[
                    _comparison_key(index, field)
                    for index, field in enumerate(rows.schema)
                ]
            )
        )
    )
    value_counts = cells.groupBy(*cells.columns).count()
    column_indexes = create_literal_df(
        rows.sparkSession, zip(range(len(rows.columns))), "index int"
    )
    is_not_null = col("number").isNotNull() | col("text").isNotNull()
    profile = (
        union_all([value_counts, column_indexes])
        .groupBy("index")
        .agg(
            sum_or_zero("count").alias("total_rows"),
            sum_or_zero(when(~is_not_null, col("count"))).alias("null_rows"),
            count_if(is_not_null).alias("distinct_values"),
            F.max(when(is_not_null, col("count")).otherwise(0)).alias("top_count"),
            F.min("length").alias("min_length"),
            F.max("length").alias("max_length"),
        )
    )
    return profile.select(
        get(lit(rows.columns), "index").alias("column_name"), *profile.columns[1:]
    )


def estimate_distinct(rows: DataFrame) -> DataFrame:
    """Return exact ``non_null_rows`` and a ``distinct_estimate`` per scalar column. Only sketches are shuffled."""

    def approx_distinct(name: str) -> Column:
        hashed = when(col(name).isNotNull(), xxhash64(name))
        return hll_sketch_estimate(hll_sketch_agg(hashed, SKETCH_PRECISION))

    scalar_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    ]
    return aggregate_per_column(
        rows,
        {
            name: {
                "non_null_rows": count(name),
                "distinct_estimate": approx_distinct(name),
            }
            for name in scalar_cols
        },
    )


def find_frequent_values(rows: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return the values that make up at least the fraction ``min_support`` of a column's non-null rows.

    A frequent-items sketch with n counters has an error below 4/n of the rows. It is sized to keep the error
    within ``min_support / 8``, and the threshold is lowered by the same amount. False positives are therefore
    possible, but none has a frequency below three quarters of ``min_support``.
    """
    tolerance = min_support / 8
    top_k = call_function(
        "approx_top_k",
        col(column),
        lit(math.ceil(2 / min_support)),
        lit(math.ceil(4 / tolerance)),
    ).alias("top")
    top_k_df = rows.where(col(column).isNotNull()).agg(
        top_k, count("*").alias("total_rows")
    )
    return (
        top_k_df.select(inline("top"), "total_rows")
        .where(col("count") >= (min_support - tolerance) * col("total_rows"))
        .select(
            col("item").alias(column), col("count").alias("rows_estimate"), "total_rows"
        )
    )


def infer_text_types(rows: DataFrame) -> DataFrame:
    """Count each string column's cleaned values by lake type, flagging the most common type as ``is_inferred``."""
    unpivoted_df = rows.unpivot([], string_columns(rows), "column_name", "text")
    cleaned_df = unpivoted_df.withColumn("text", clean_text(col("text")))
    lake_type = when(col("text").isNotNull(), infer_lake_type(col("text")))
    type_counts = cleaned_df.groupBy("column_name", lake_type.alias("kind")).agg(
        count("text").alias("cells")
    )
    rank = row_number().over(
        Window.partitionBy("column_name").orderBy(desc("cells"), "kind")
    )
    return type_counts.where(col("cells") > 0).withColumn("is_inferred", rank == 1)


def profile_string_cleaning(rows: DataFrame) -> DataFrame:
    """Count each string column's existing nulls and the values that cleaning nullifies, changes or preserves."""
    string_cols = string_columns(rows)
    # Null if the cleaned value is null; otherwise whether cleaning left the value unchanged.
    compared_df = rows.withColumns(
        {f"_same_{name}": clean_text(rows[name]) == rows[name] for name in string_cols}
    )

    def build_counts(name: str) -> dict[str, Column]:
        flag = f"_same_{name}"
        return {
            "cells": count("*"),
            "filled": count(name),
            "kept": count(flag),
            "unchanged": count_if(flag),
        }

    return aggregate_per_column(
        compared_df, {name: build_counts(name) for name in string_cols}
    ).selectExpr(
        "column_name",
        "cells - filled AS already_null",
        "filled - kept AS blanked",
        "kept - unchanged AS flattened",
        "unchanged",
    )
