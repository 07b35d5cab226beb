"""Handle data skew by detecting hot keys and spreading their rows across tasks.

Detection uses a fixed-size sample. The sample only determines how work is partitioned, so an unrepresentative
one can slow a job down but cannot change its result.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    element_at,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

# A slice is the portion of a key's rows that one task processes: about half of an average shuffle partition.
MAX_SLICES = 8192
MIN_SLICE_ROWS = 1000
SAMPLES_PER_SLICE = 50

# Cut points are serialized as JSON. At the default millisecond precision, they could not split rows sharing a timestamp.
_EXACT_JSON = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}


def _sample_for_slicing(rows: DataFrame, row_count: int | None) -> DataFrame | None:
    """Sample about ``SAMPLES_PER_SLICE`` rows per slice, or return None if all rows fit in one slice."""
    total_rows = rows.count() if row_count is None else row_count
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(2 * num_partitions, total_rows // MIN_SLICE_ROWS, MAX_SLICES)
    return (
        rows.sample(num_slices * SAMPLES_PER_SLICE / total_rows, seed=0)
        if num_slices > 1
        else None
    )


def _null_safe_isin(key: str, values: Sequence) -> Column:
    in_values = col(key).isin([value for value in values if value is not None])
    return (
        col(key).isNull() | in_values
        if None in values
        else col(key).isNotNull() & in_values
    )


def hot_keys(rows: DataFrame, key: str, row_count: int | None = None) -> list:
    """Return the values of ``key``, including null, that fill at least one slice (about ``MAX_SLICES`` at most)."""
    sample_df = _sample_for_slicing(rows.select(key), row_count)
    if sample_df is None:
        return []
    hot_keys_df = (
        sample_df.groupBy(key)
        .agg(count("*").alias("hits"))
        .where(col("hits") >= SAMPLES_PER_SLICE)
    )
    return [row[key] for row in hot_keys_df.collect()]


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    hot: Sequence | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` of any size that has one row, or a small fixed number, per ``key``.

    Hot keys use a broadcast join to avoid shuffling their rows, which is safe because the number of hot
    keys is bounded. Unless ``hot`` is given, ``rows`` is sampled to detect those keys, so
    it should be cheap to evaluate.
    """
    hot = hot_keys(rows, key) if hot is None else hot
    if not hot:
        return rows.join(table, key, how)
    is_hot = _null_safe_isin(key, hot)
    regular_df = rows.where(~is_hot).join(table, key, how)
    return regular_df.unionByName(
        rows.where(is_hot).join(broadcast(table.where(is_hot)), key, how)
    )


@dataclass(frozen=True)
class HotKeySlicing:
    """Cut points that range-partition the ordered rows of each hot key into slices of similar size.

    ``schema`` holds the key followed by the ordering columns; each cut point has one value per field.
    """

    schema: StructType
    cuts: Sequence[dict]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        key: str,
        order_by: Sequence[str],
        row_count: int | None = None,
    ) -> HotKeySlicing:
        """Choose cut points from a sample of ``rows``. The key must be a number, a string or a date."""
        sort_keys_df = rows.select(key, *order_by)
        sample_df = _sample_for_slicing(sort_keys_df, row_count)
        if sample_df is None:
            return cls(sort_keys_df.schema, ())

        def is_cut_point(point: Column, index: Column) -> Column:
            slice_start = get("points", index - SAMPLES_PER_SLICE)
            return (
                (index > 0)
                & (index % SAMPLES_PER_SLICE == 0)
                & point[key].eqNullSafe(slice_start[key])
            )

        sorted_sample_df = sample_df.agg(
            sort_array(collect_list(struct(key, *order_by))).alias("points")
        )
        cuts_json = to_json(F.filter("points", is_cut_point), _EXACT_JSON)
        return cls(
            sort_keys_df.schema,
            json.loads(sorted_sample_df.select(cuts_json).first()[0]),
        )

    def is_sliced(self) -> Column:
        """Return whether a row's key has cut points."""
        key = self.schema.names[0]
        return _null_safe_isin(key, list({cut[key] for cut in self.cuts}))

    def cut_array(self) -> Column:
        """Return the cut points as a constant ascending array. Cut point n (1-based) is the start of slice n."""
        return sort_array(
            from_json(lit(json.dumps(self.cuts)), ArrayType(self.schema), _EXACT_JSON)
        )

    def before_slice(self, slice_number: int) -> Column:
        """Return whether a row sorts before the given slice."""
        if not 0 < slice_number <= len(self.cuts):
            return lit(slice_number > 0)
        return struct(*self.schema.names) < element_at(self.cut_array(), slice_number)

    def numbered(self, rows: DataFrame, output_column: str) -> DataFrame:
        """Add each row's slice number, which is non-decreasing in a key's sort order and 0 for unsliced keys.

        The binary search is unrolled into one projection per step, so that it runs in whole-stage codegen.
        """
        cuts = self.cut_array()
        rows = rows.withColumns(
            {
                "_position": struct(*self.schema.names),
                output_column: when(self.is_sliced(), 0),
            }
        )
        for bit in reversed(range(len(self.cuts).bit_length())):
            candidate = col(output_column) + (1 << bit)
            is_at_or_after_cut = try_element_at(cuts, candidate) <= col("_position")
            rows = rows.withColumn(
                output_column,
                when(is_at_or_after_cut, candidate).otherwise(col(output_column)),
            )
        return rows.withColumn(output_column, zeroifnull(output_column)).drop(
            "_position"
        )
