"""Suggest personal-data flags for sheet rows, learned from the rows whose flag is settled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    lit,
    lower,
    regexp_extract_all,
    reverse,
    transform,
    upper,
)

from lakeload.learning import classifier
from lakeload.plans.columns import is_personal


def _tokenize(column: str) -> Column:
    return regexp_extract_all(lower(column), lit(r"[\p{L}\p{N}]+"), 0)


def _terms() -> Column:
    """Build features from the column name, description and data type. Key fields are excluded to avoid label leakage.

    Name suffixes are separate features because they indicate what a column holds: 'owner_phone' vs. 'phone_verified'.
    """
    name_tokens = _tokenize("column_name")
    reversed_tokens = reverse(name_tokens)
    suffixes = [
        concat(lit("end:"), array_join(F.slice(reversed_tokens, 1, size), " "))
        for size in (1, 2)
    ]
    return concat(
        array(*suffixes, concat(lit("type:"), upper("data_type"))),
        transform(name_tokens, lambda token: concat(lit("name:"), token)),
        _tokenize("description"),
    )


def suggest_flags(dictionary_df: DataFrame, is_holdout: Column) -> DataFrame:
    """Return unlabelled and holdout rows with ``score`` and ``suggested`` columns, training on the other rows."""
    is_training = col("pii").isin("TRUE", "FALSE") & ~is_holdout
    model = classifier.train(
        dictionary_df.where(is_training),
        _terms(),
        is_personal(),
        penalty=1e-4,
        iterations=20,
    )
    scored_df = classifier.score(model, dictionary_df.where(~is_training), _terms())
    return scored_df.withColumn("suggested", col("score") >= 0.5)
