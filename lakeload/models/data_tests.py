"""Data tests that run on models and seeds after they are built."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from lakeload.operators.relational import sum_or_zero, union_all

# Failure-count aggregate for each check, computed over the tested column's value counts (``value``, ``count``).
_FAILURE_COUNTERS: dict[str, Callable[[], Column]] = {
    "unique": lambda: count_if(col("value").isNotNull() & (col("count") > 1)),
    "not_null": lambda: sum_or_zero(when(col("value").isNull(), col("count"))),
}


@dataclass(frozen=True)
class ColumnTests:
    """The tests to run on one column of a model or seed."""

    model: str
    column: str
    checks: Sequence[str] = tuple(_FAILURE_COUNTERS)

    def __post_init__(self) -> None:
        if not self.checks or not _FAILURE_COUNTERS.keys() >= set(self.checks):
            raise ValueError(
                f"The tests of {self.model}.{self.column} must be some of: {', '.join(_FAILURE_COUNTERS)}."
            )


def run_tests(
    relations: Mapping[str, DataFrame],
    tests: Sequence[ColumnTests],
    exclude: Collection[str] = (),
) -> DataFrame:
    """Return one row per test with the model's row count, the failure count and a 'pass' or 'fail' outcome.

    Tests on the same column share one scan. Tests on models in ``exclude`` are reported as 'skipped'.
    """

    def run_column_tests(test: ColumnTests) -> DataFrame:
        df = relations[test.model]
        is_skipped = test.model in exclude
        counts_df = (
            df.groupBy() if is_skipped else df.groupBy(col(test.column).alias("value"))
        ).count()
        results = [
            struct(
                lit(test.model).alias("model_name"),
                lit(test.column).alias("column_name"),
                lit(check).alias("check_name"),
                sum_or_zero("count").alias("model_rows"),
                (lit(None) if is_skipped else _FAILURE_COUNTERS[check]())
                .cast("long")
                .alias("failures"),
            )
            for check in test.checks
        ]
        return counts_df.agg(array(*results).alias("results")).select(inline("results"))

    outcome = (
        when(col("failures") == 0, "pass")
        .when(col("failures") > 0, "fail")
        .otherwise("skipped")
    )
    return union_all(map(run_column_tests, tests)).withColumn("outcome", outcome)


def require_passing(report_df: DataFrame) -> None:
    """Raise ``RuntimeError`` if a ``run_tests`` report contains a failed test."""
    failed_tests = report_df.where(col("outcome") == "fail").collect()
    if failed_tests:
        details = [
            f"{row.check_name} of {row.model_name}.{row.column_name} ({row.failures})"
            for row in failed_tests
        ]
        raise RuntimeError(f"Data tests failed: {'; '.join(details)}.")
