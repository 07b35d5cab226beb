"""Select the first N rows of a table by sort key, without a global sort or a shuffle to a single partition."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, sequence, zeroifnull

from lakeload.operators.skew import HotKeySlicing

log = logging.getLogger(__name__)

# Maximum number of rows to rank in one task; larger slices are split recursively.
RANKED_AT_ONCE = 500_000


def cap_rows(rows: DataFrame, limit: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first ``limit`` rows (ascending, nulls last), with the excluded row count as ``rows_left``.

    Rows are split into range slices and counted. Slices fully within the limit need no shuffle, and only the
    boundary slice is ranked. ``order_by`` should uniquely identify each row, apart from exact duplicates.
    """
    total = rows.count()
    rows_left = lit(max(total - limit, 0)).cast("long").alias("rows_left")
    if total <= limit:
        return rows.select("*", rows_left)
    log.warning("The cap of %d rows leaves %d rows behind.", limit, total - limit)

    null_flags = {f"_no_{name}": col(name).isNull() for name in order_by}
    sort_keys = [
        name for pair in zip(null_flags, order_by, strict=True) for name in pair
    ]
    flagged_df = rows.withColumns({"_all": lit(0), **null_flags})
    return _take_first_rows(flagged_df, total, limit, sort_keys).select(
        *rows.columns, rows_left
    )


def _take_first_rows(
    rows: DataFrame, total: int, limit: int, order: Sequence[str]
) -> DataFrame:
    slicing = HotKeySlicing.fit(rows, "_all", order, total)
    slice_sizes = dict(
        slicing.numbered(rows, "_slice").groupBy("_slice").count().collect()
    )
    boundary_slice = 0
    while slice_sizes.get(boundary_slice, 0) <= limit and boundary_slice < len(
        slicing.cuts
    ):
        limit -= slice_sizes.get(boundary_slice, 0)
        boundary_slice += 1

    boundary_df = rows.where(
        ~slicing.before_slice(boundary_slice) & slicing.before_slice(boundary_slice + 1)
    )
    boundary_size = slice_sizes.get(boundary_slice, 0)
    if boundary_size <= RANKED_AT_ONCE:
        remainder_df = boundary_df.orderBy(*order).limit(limit)
    elif boundary_size < total / 2:
        remainder_df = _take_first_rows(boundary_df, boundary_size, limit, order)
    else:
        remainder_df = _take_first_duplicate_rows(boundary_df, limit, order)
    return rows.where(slicing.before_slice(boundary_slice)).unionByName(remainder_df)


def _take_first_duplicate_rows(
    rows: DataFrame, limit: int, order: Sequence[str]
) -> DataFrame:
    """Limit a slice with too many duplicates to split: count and rank distinct rows, then explode up to ``limit``."""
    counts_df = (
        rows.groupBy(*rows.columns)
        .agg(count("*").alias("_copies"))
        .orderBy(*order)
        .limit(limit)
    )
    offset = F.sum("_copies").over(
        Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    capped_df = counts_df.withColumn(
        "_fit", least("_copies", limit - zeroifnull(offset))
    ).where(col("_fit") > 0)
    return capped_df.withColumn("_copy", explode(sequence(lit(1), "_fit"))).select(
        *rows.columns
    )
