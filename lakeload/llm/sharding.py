"""Partition an ordered corpus into shards, minimizing the size of the largest shard.

Identical texts form a group that is never split, and groups are ordered by their minimum ``doc_id``. Binary search
finds the minimum capacity at which greedy packing fits within the requested number of shards.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    crc32,
    explode,
    get,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    when,
)

from lakeload.llm.corpus import select_text_columns
from lakeload.llm.offsets import long_array, with_offsets
from lakeload.operators.skew import skew_aware_join
from lakeload.session import pin

# Maximum number of group boundaries the search reads at a time, regardless of the total number of groups.
BOUNDARIES_PER_READ = 16_384
_PARTS_PER_GAP = 16


class Boundary(NamedTuple):
    """A boundary between two groups, expressed as the cumulative group, byte and row counts before it."""

    groups: int
    bytes: int
    rows: int


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (position in the shard) for each input row.

    A row's size is its text's UTF-8 byte length plus one; null texts are treated as empty. A group that exceeds the
    capacity gets its own shard, and shards are empty only when there are fewer groups than shards. Null ids
    sort first, and duplicate rows get consecutive slots.
    """
    return _compute_shard_assignments(docs, shards)


def write_shards(docs: DataFrame, shards: int, output_dir: str) -> None:
    """Write rows as Parquet under ``output_dir/shard=<n>``, adding or replacing the ``shard`` and ``slot`` columns."""
    indexed_df = pin(
        docs.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("number")
        )
    )
    assignments_df = _compute_shard_assignments(
        indexed_df.select("row.doc_id", "row.text", "number"), shards, "number"
    )
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    sharded_df = (
        indexed_df.join(assignments_df, "number")
        .select(row.alias("row"))
        .select("row.*")
    )
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _compute_shard_assignments(
    docs: DataFrame, shards: int, *passthrough_cols: str
) -> DataFrame:
    """Return the ``assign_shards`` columns, followed by ``passthrough_cols`` from the input."""
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    offsets_df, end = _with_group_offsets(docs, passthrough_cols)
    boundaries_df = offsets_df.where("opens_group").select(*Boundary._fields)

    def read_boundaries(group_indices: Sequence[int]) -> list[Boundary]:
        requested_df = docs.sparkSession.range(1, numPartitions=1).select(
            explode(long_array(group_indices)).alias("groups")
        )
        return [
            Boundary(*row)
            for row in boundaries_df.join(
                broadcast(requested_df), "groups", "left_semi"
            ).collect()
        ]

    shard_offsets = [
        start.rows
        for start in ShardBoundarySearch(read_boundaries, end, shards).shard_starts()
    ]
    sharded_df = offsets_df.withColumn("shard", _find_shard(col("rows"), shard_offsets))
    slot = col("rows") - get(long_array(shard_offsets), col("shard"))
    return sharded_df.select(
        "doc_id", "size", "text_crc32", "shard", slot.alias("slot"), *passthrough_cols
    )


def _size_and_checksum_columns() -> list[Column]:
    content = col("text").cast("binary")
    return [
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
    ]


def _with_group_offsets(
    docs: DataFrame, passthrough_cols: Sequence[str]
) -> tuple[DataFrame, Boundary]:
    """Return the rows (without text) with their group, byte and row offsets, and the corpus's end boundary."""
    digest = unhex(sha2("text", 256)).alias("digest")
    sort_key = struct("doc_id", monotonically_increasing_id().alias("arrival")).alias(
        "place"
    )
    hashed_df = pin(
        select_text_columns(docs, *map(col, passthrough_cols)).select(
            "doc_id", *_size_and_checksum_columns(), digest, sort_key, *passthrough_cols
        )
    )
    grouped_df = skew_aware_join(
        hashed_df,
        hashed_df.groupBy("digest").agg(F.min("place").alias("first")),
        "digest",
        "inner",
    ).select(
        *hashed_df.columns,
        col("first.doc_id").alias("first_id"),
        (col("place") == col("first")).alias("opens_group"),
    )
    increments = {
        "groups": col("opens_group").cast("int"),
        "bytes": col("size"),
        "rows": lit(1),
    }
    offsets_df, totals = with_offsets(
        grouped_df, ["first_id", "digest", "place"], increments
    )
    return pin(offsets_df.drop("first_id", "digest", "place")), Boundary(**totals)


def _find_shard(row_number: Column, shard_offsets: Sequence[int]) -> Column:
    """Binary search for the last shard that starts at or before ``row_number``."""
    offsets = long_array(shard_offsets)
    steps = array(
        *[lit(1 << bit) for bit in reversed(range(len(shard_offsets).bit_length()))]
    )
    return aggregate(
        steps,
        lit(0),
        lambda shard, step: when(
            get(offsets, shard + step) <= row_number, shard + step
        ).otherwise(shard),
    )


class ShardBoundarySearch:
    """Exact minimax search that loads group boundaries on demand.

    A gap is a range of unread boundaries between two known ones. Greedy packing that stops before each gap gives
    a lower bound on the true split points, and packing that includes each gap it reaches gives an upper bound.
    More boundaries are read only when the two disagree, from the gaps around their split points.
    """

    def __init__(
        self,
        read_boundaries: Callable[[Sequence[int]], Iterable[Boundary]],
        end: Boundary,
        shards: int,
        per_read: int = BOUNDARIES_PER_READ,
    ):
        self.read = read_boundaries
        self.end = end
        self.shards = shards
        self.per_read = per_read
        self.known = sorted({Boundary(0, 0, 0), end})

    def shard_starts(self) -> list[Boundary]:
        """Return each shard's start. Shards that greedy packing would leave empty each get one of the last groups."""
        capacity = self.least_capacity()
        while (lower_splits := self._fill(capacity, False)) != (
            upper_splits := self._fill(capacity, True)
        ):
            self._read_around(lower_splits + upper_splits)
        num_nonempty = min(self.shards, self.end.groups)
        splits = [
            min(
                self.known[lower_splits[shard]].groups,
                self.end.groups - num_nonempty + shard,
            )
            for shard in range(1, num_nonempty)
        ]
        boundary_by_group = {boundary.groups: boundary for boundary in self.known}
        if missing := [split for split in splits if split not in boundary_by_group]:
            boundary_by_group |= {
                boundary.groups: boundary for boundary in self.read(missing)
            }
        return [boundary_by_group[split] for split in (0, *splits)]

    def least_capacity(self) -> int:
        """Return the minimum shard capacity in bytes that fits the corpus. An oversized group fills one shard."""
        low, high = 0, self.end.bytes
        while low < high:
            mid = (low + high) // 2
            low, high = (low, mid) if self._fits(mid) else (mid + 1, high)
        return low

    def _fits(self, capacity: int) -> bool:
        while True:
            lower_splits, upper_splits = self._fill(capacity, False), self._fill(
                capacity, True
            )
            definitely_fits, may_fit = (
                self.known[splits[-1]] == self.end
                for splits in (lower_splits, upper_splits)
            )
            if definitely_fits == may_fit:
                return definitely_fits
            self._read_around(lower_splits + upper_splits)

    def _fill(self, capacity: int, include_gaps: bool) -> list[int]:
        """Pack shards greedily and return the indices in ``known`` of each shard's start and the last shard's end."""
        splits = [0]
        for _ in range(self.shards):
            start = splits[-1]
            stop = (
                bisect_right(
                    self.known,
                    self.known[start].bytes + capacity,
                    key=lambda boundary: boundary.bytes,
                )
                - 1
            )
            gap_size = self._groups_after(stop)
            should_advance = (
                include_gaps if gap_size > 1 else gap_size == 1 and stop == start
            )
            splits.append(stop + should_advance)
        return splits

    def _groups_after(self, index: int) -> int:
        """Return the number of groups between a known boundary and the next."""
        return (
            self.known[index + 1].groups - self.known[index].groups
            if 0 <= index < len(self.known) - 1
            else 0
        )

    def _read_around(self, splits: Sequence[int]) -> None:
        """Read evenly spaced boundaries from the gaps nearest to the split points."""
        nearest_first = (
            split + direction * distance
            for distance in range(self.per_read)
            for split in splits
            for direction in (1, -1)
        )
        nearby_indices = dict.fromkeys(
            islice(nearest_first, self.per_read + 2 * len(splits))
        )
        gaps = [index for index in nearby_indices if self._groups_after(index) > 1][
            : self.per_read // _PARTS_PER_GAP
        ]
        group_indices = []
        for index in gaps:
            step = -(-self._groups_after(index) // (self.per_read // len(gaps)))
            group_indices += range(
                self.known[index].groups + step, self.known[index + 1].groups, step
            )
        self.known = sorted([*self.known, *self.read(group_indices)])
