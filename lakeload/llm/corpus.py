"""Helpers for reading, projecting and updating document tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    struct,
    when,
)

# Word delimiters: a word is a run of characters outside this class.
WHITESPACE = r"[\x20\x09-\x0D]"

MAX_BROADCAST_ROWS = 500_000
_SMALL_BYTES_PER_CORE = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small to give every core an input split."""
    docs = read_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    size_bytes = int(
        str(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        docs.repartition(cores) if size_bytes < cores * _SMALL_BYTES_PER_CORE else docs
    )


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def select_text_columns(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid name collisions with an operator's columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        sanitized_text().alias("text"),
        *extra_cols,
    )


def wrap_rows(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Apply ``select_text_columns``, preserving the original input row in the struct column ``row``."""
    return select_text_columns(docs, struct("*").alias("row"), *extra_cols)


def unwrap_rows(wrapped_df: DataFrame, new_text_col: str) -> DataFrame:
    """Restore the rows saved by ``wrap_rows``, updating ``text`` and ``n_chars`` where ``new_text_col`` differs."""
    updated_row = col("row").withField("text", col(new_text_col))
    row_schema = wrapped_df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        updated_row = updated_row.withField(
            "n_chars", length(new_text_col).cast(row_schema["n_chars"].dataType)
        )
    row = when(col(new_text_col) == col("text"), col("row")).otherwise(updated_row)
    return wrapped_df.select(row.alias("row")).select("row.*")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``MAX_BROADCAST_ROWS`` rows. Assumes narrow, fixed-width rows."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df
