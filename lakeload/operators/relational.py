"""Small relational building blocks."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    explode,
    inline,
    lit,
    struct,
    when,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def stack_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``tables``, adding a leading ``table_name`` column that identifies each row's source."""
    return union_all(
        df.select(lit(name).alias("table_name"), "*") for name, df in tables.items()
    )


def aggregate_per_column(
    df: DataFrame, aggregates: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute the same named aggregates for several columns in one scan, returning one row per column."""
    column_structs = [
        struct(
            lit(column).alias("column_name"),
            *[expr.alias(name) for name, expr in exprs.items()],
        )
        for column, exprs in aggregates.items()
    ]
    return df.agg(array(*column_structs).alias("columns")).select(inline("columns"))


def fields_differ(left: Column, right: Column, field_names: Sequence[str]) -> Column:
    """Return whether two structs differ in any of the named fields, using null-safe equality."""
    return reduce(
        lambda acc, name: acc | ~left[name].eqNullSafe(right[name]),
        field_names,
        lit(False),
    )


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the order given."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )


def sum_or_zero(column: Column | str) -> Column:
    """Sum ``column``, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def with_optimizer_barrier(expr: Column) -> Column:
    """Wrap ``expr`` so that the optimizer cannot inline it into downstream filters and evaluate it again."""
    return explode(array(expr))
