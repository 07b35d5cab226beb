"""Compute global running totals without moving the table into a single partition."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, get, lit, spark_partition_id

from lakeload.session import pin


def long_array(values: Iterable[int]) -> Column:
    """Build a constant bigint array. JSON needs a single JVM call, whereas ``lit`` would make one per element."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def with_offsets(
    df: DataFrame, order_by: Sequence[str | Column], amounts: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Add an exclusive prefix sum column for each entry in ``amounts``, and also return the grand totals.

    Rows are range-partitioned on ``order_by`` and summed per partition; only the partition totals are collected.
    Rows that tie on ``order_by`` share a partition. ``df`` is read twice, so it should be cheap to evaluate.
    """
    partitioned = df.withColumns(dict(amounts)).repartitionByRange(*order_by)
    partitioned = pin(partitioned.withColumn("_range", spark_partition_id()))
    sums = {
        row["_range"]: row
        for row in partitioned.groupBy("_range")
        .agg(*[F.sum(n).alias(n) for n in amounts])
        .collect()
    }
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    offsets, totals = {}, {}
    for name in amounts:
        partition_totals = [
            sums[idx][name] if idx in sums else 0
            for idx in range(max(sums, default=0) + 1)
        ]
        *partition_offsets, totals[name] = accumulate(partition_totals, initial=0)
        offsets[name] = (
            get(long_array(partition_offsets), col("_range"))
            + F.sum(name).over(window)
            - col(name)
        )
    return partitioned.withColumns(offsets).drop("_range"), totals
