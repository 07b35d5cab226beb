"""Process a corpus in size-bounded chunks with access to corpus-wide fingerprint counts.

Most fingerprints are unique, and ruling them out dominates the cost of duplicate detection. Each chunk
pre-aggregates its fingerprints and sends each distinct one, as four bytes, to a bucket that sums the counts and
returns only those seen at least twice. Even a fingerprint in a third of all documents costs one entry per chunk.

Entries are shuffled in packets, one per row. With very many chunks and buckets, each pair would exchange a single
entry and row overhead would dominate. Packets are then routed through an intermediate shuffle whose groups, or
*relays*, each serve a range of adjacent chunks and an equally large range of adjacent buckets. Each of n chunks
then sends sqrt(n) large packets instead of n small ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from lakeload.llm import arrays
from lakeload.llm.corpus import broadcast_if_small, select_text_columns
from lakeload.llm.workers import ship_library
from lakeload.session import pin, get_shuffle_partitions

CHUNK_BYTES = 4 << 20
MAX_COUNT = 1 << 20
# Above this many chunks, a direct packet would hold fewer than about 20 entries, so relays are used.
MAX_DIRECT_CHUNKS = 1 << 15

_MIN_CHUNK_BYTES = 128 << 10
_ROW_OVERHEAD_BYTES = 64

CountLookup = Callable[[np.ndarray], np.ndarray]


class Chunk:
    """The rows of one chunk, sorted by id (nulls last) so that the order is deterministic across passes.

    ``texts`` holds the distinct texts, ``text_ids`` the minimum id of each, and ``text_of_row`` each row's
    index into ``texts``.
    """

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number: int = rows["chunk"][0].as_py()
        self.doc_ids = arrays.to_contiguous_array(rows["doc_id"])
        self.text_of_row, self.texts = arrays.factorize(rows["text"])
        self.text_ids = self.doc_ids.take(
            arrays.first_occurrence_indices(self.text_of_row)
        )


@dataclass(frozen=True)
class ChunkedCorpus:
    """Documents partitioned into ``count`` chunks of about ``size`` bytes. All passes in a query share one shuffle."""

    rows: DataFrame
    count: int
    size: int

    @classmethod
    def of(cls, docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> ChunkedCorpus:
        """Partition by text hash so duplicates are processed once, salting texts whose copies exceed one chunk."""
        spark = docs.sparkSession
        ship_library(spark)
        rows = select_text_columns(docs).withColumn("content", xxhash64("text"))
        row_bytes = octet_length("text") + _ROW_OVERHEAD_BYTES
        by_id_df = rows.groupBy("content", "doc_id").agg(
            F.sum(row_bytes).alias("bytes")
        )
        by_text_df = pin(
            by_id_df.groupBy("content").agg(
                F.sum("bytes").alias("bytes"), F.max("bytes").alias("of_one_id")
            )
        )
        size_stats = by_text_df.agg(
            F.sum("bytes"), F.max("bytes"), F.max("of_one_id")
        ).first()
        total_bytes, max_bytes_per_text, max_bytes_per_id = (
            value or 1 for value in size_stats
        )
        min_chunks = min(
            get_shuffle_partitions(spark) * 4, total_bytes // _MIN_CHUNK_BYTES
        )
        num_chunks = max(-(-total_bytes // chunk_bytes), min_chunks)
        size = -(-total_bytes // num_chunks)

        partition_key = col("content")
        if max_bytes_per_text > size:
            skewed_df = by_text_df.where(col("bytes") > size).withColumn(
                "parts", ceil(col("bytes") / size)
            )
            rows = rows.join(broadcast_if_small(skewed_df), "content", "left")
            rows = rows.withColumn("part", pmod(xxhash64("doc_id"), "parts"))
            if max_bytes_per_id > size:
                has_skewed_id = zeroifnull("of_one_id") > size
                rows = rows.where(~has_skewed_id).union(
                    _distribute_duplicates(rows.where(has_skewed_id))
                )
            partition_key = xxhash64("content", "part")
        return cls(
            rows.select(
                pmod(partition_key, num_chunks).alias("chunk"), "doc_id", "text"
            ),
            num_chunks,
            size,
        )

    @property
    def portion_bytes(self) -> int:
        """The number of bytes of a bucket's input that a task should process at a time."""
        return 2 * self.size

    def apply(
        self,
        func: Callable[[Chunk, pa.Table], pa.Table],
        other_df: DataFrame,
        schema: str,
    ) -> DataFrame:
        """Cogroup the corpus with ``other_df`` on the ``chunk`` column and apply ``func`` to each group."""
        cogrouped = (
            self._fresh_rows().groupBy("chunk").cogroup(other_df.groupBy("chunk"))
        )
        return cogrouped.applyInArrow(
            lambda rows, other_rows: func(Chunk(rows), other_rows), schema
        )

    def apply_with_counts(
        self,
        fingerprint_func: Callable[[Chunk], np.ndarray],
        func: Callable[[Chunk, CountLookup], pa.Table],
        schema: str,
        max_count: int = MAX_COUNT,
    ) -> DataFrame:
        """Count 64-bit fingerprints across all chunks, then call ``func`` with each chunk and a count lookup.

        Counts are consistent across chunks and capped at ``max_count``, which must be at least 2. Below the cap
        they are never underestimated, but may be overestimated because truncated fingerprints can collide.
        """
        buckets = self.count
        batch_bytes = self.portion_bytes
        span = math.isqrt(buckets) if buckets > MAX_DIRECT_CHUNKS else 1
        map_layout = _PacketLayout(bucket_span=span)
        reduce_layout = _PacketLayout(chunk_span=span)

        def count_fingerprints(rows: pa.Table) -> pa.Table:
            chunk = Chunk(rows)
            keys, counts = np.unique(
                _pack_bucket_keys(fingerprint_func(chunk), buckets), return_counts=True
            )
            return map_layout.packed(np.full(len(keys), chunk.number), keys, counts)

        def sum_counts(packets: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _aggregate_bucket_counts(
                arrays.iter_tables(packets, batch_bytes), reduce_layout, max_count
            )

        def process_chunk(chunk: Chunk, packets: pa.Table) -> pa.Table:
            _, keys, counts = map_layout.unpacked(packets)
            counts = np.append(counts, 1)
            return func(
                chunk,
                lambda hashes: counts[
                    arrays.find_indices(_pack_bucket_keys(hashes, buckets), keys)
                ],
            )

        partials_df = (
            self._fresh_rows()
            .groupBy("chunk")
            .applyInArrow(count_fingerprints, map_layout.schema)
        )
        totals_df = (
            _regroup_packets(partials_df, map_layout, reduce_layout)
            .groupBy("bucket")
            .applyInArrow(sum_counts, reduce_layout.schema)
        )
        return self.apply(
            process_chunk,
            _regroup_packets(totals_df, reduce_layout, map_layout),
            schema,
        )

    def _fresh_rows(self) -> DataFrame:
        """Return the rows with new expression ids, so Spark can distinguish multiple passes over them."""
        return self.rows.toDF(*self.rows.columns)


def _distribute_duplicates(rows: DataFrame) -> DataFrame:
    """Distribute each row's duplicates round-robin across ``parts`` salt values, starting from its own ``part``.

    Duplicates are indistinguishable, and a random salt would change on task retry. They are therefore collapsed
    to a count, and each part regenerates its share.
    """
    salt_offsets = sequence(lit(0).cast("long"), least("count", "parts") - 1)
    salted_df = (
        rows.groupBy(*rows.columns).count().withColumn("turn", explode(salt_offsets))
    )
    salted_df = salted_df.withColumn("part", (col("part") + col("turn")) % col("parts"))
    shuffled_df = salted_df.repartition(
        get_shuffle_partitions(rows.sparkSession), "content", "part"
    )
    return shuffled_df.withColumn(
        "repeat", explode(sequence("turn", col("count") - 1, "parts"))
    ).select(rows.columns)


@dataclass(frozen=True)
class _PacketLayout:
    """The layout of a packet covering ``chunk_span`` adjacent chunks and ``bucket_span`` adjacent buckets.

    At most one span exceeds 1. A packet stores its first chunk and bucket ids, and ``steps`` holds each entry's
    offset from the start of that span.
    """

    chunk_span: int = 1
    bucket_span: int = 1

    @property
    def span(self) -> int:
        return max(self.chunk_span, self.bucket_span)

    @property
    def schema(self) -> str:
        return "bucket bigint, chunk bigint, keys binary, counts binary" + (
            ", steps binary" if self.span > 1 else ""
        )

    def packed(
        self, chunks: np.ndarray, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Pack each run of entries in the same chunk range and bucket range into one packet."""
        buckets, payload = keys >> 32, {
            "keys": keys.astype("u4"),
            "counts": counts.astype("u4"),
        }
        if self.span > 1:
            chunk_offsets = chunks % self.chunk_span
            bucket_offsets = buckets % self.bucket_span
            chunks = chunks - chunk_offsets
            buckets = buckets - bucket_offsets
            payload["steps"] = (chunk_offsets + bucket_offsets).astype("u2")
        is_run_start = arrays.run_start_mask(chunks) | arrays.run_start_mask(buckets)
        payload = {
            name: arrays.to_binary(values, arrays.run_offsets(is_run_start))
            for name, values in payload.items()
        }
        return pa.table(
            {"bucket": buckets[is_run_start], "chunk": chunks[is_run_start]} | payload
        )

    def unpacked(self, packets: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unpack packets into ``(chunks, keys, counts)``. The inverse of ``packed``."""
        low_bits, offsets = arrays.from_binary(packets["keys"], "u4")
        buckets, chunks = (
            np.repeat(packets[name].to_numpy(), np.diff(offsets))
            for name in ("bucket", "chunk")
        )
        if self.chunk_span > 1:
            chunks += arrays.from_binary(packets["steps"], "u2")[0]
        if self.bucket_span > 1:
            buckets += arrays.from_binary(packets["steps"], "u2")[0]
        return (
            chunks,
            buckets << 32 | low_bits,
            arrays.from_binary(packets["counts"], "u4")[0],
        )


def _regroup_packets(
    packets_df: DataFrame, source_layout: _PacketLayout, target_layout: _PacketLayout
) -> DataFrame:
    """Repack entries into ``target_layout``. Each relay holds about as many entries as one chunk emits."""
    if source_layout == target_layout:
        return packets_df

    def repack(packets: pa.Table) -> pa.Table:
        chunks, keys, counts = source_layout.unpacked(packets)
        order = np.argsort(keys if target_layout.chunk_span > 1 else chunks)
        return target_layout.packed(chunks[order], keys[order], counts[order])

    relay_keys = {
        f"{name}s": floor(col(name) / source_layout.span)
        for name in ("chunk", "bucket")
    }
    return (
        packets_df.withColumns(relay_keys)
        .groupBy(*relay_keys)
        .applyInArrow(repack, target_layout.schema)
    )


def _pack_bucket_keys(fingerprints: np.ndarray, buckets: int) -> np.ndarray:
    """Build keys with the bucket id in the high 32 bits, preserving the fingerprint's low 32 bits."""
    return (
        (fingerprints >> 32) * np.uint64(buckets) >> 32 << 32
        | fingerprints & 0xFFFFFFFF
    ).view(np.int64)


def _aggregate_bucket_counts(
    tables: Iterator[tuple[pa.Table, bool]], layout: _PacketLayout, max_count: int
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's packets with total counts, dropping keys that occur only once.

    A key is emitted as soon as it reaches ``max_count``, which bounds the number of entries buffered per key.
    """
    pending = np.empty((3, 0), np.int64)
    capped_keys = np.empty(0, np.int64)
    for packets, is_last in tables:
        chunks, keys, counts = entries = np.concatenate(
            [pending, layout.unpacked(packets)], axis=1
        )
        codes, uniques = arrays.factorize(keys)
        totals = np.where(
            np.isin(uniques, capped_keys),
            max_count,
            np.bincount(codes, counts).clip(max=max_count),
        )[codes]
        should_emit = totals >= (2 if is_last else max_count)
        yield from layout.packed(
            chunks[should_emit], keys[should_emit], totals[should_emit]
        ).to_batches()
        if not is_last:
            pending = entries[:, ~should_emit]
            capped_keys = np.union1d(capped_keys, keys[should_emit])
