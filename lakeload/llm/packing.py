"""Pack tokenized documents into training sequences with little padding.

Texts are tokenized once and stored as pieces. Only the length histogram is collected to the driver. The packing
plan is broadcast as rank ranges, and each piece is assigned to a sequence by its rank.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
)

from lakeload.llm.arrays import (
    limit_batch_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_binary,
)
from lakeload.llm.corpus import select_text_columns
from lakeload.llm.offsets import with_offsets
from lakeload.llm.pack_plan import PackingPattern, plan_windows
from lakeload.llm.tokens import ID_TYPE, Vocabulary
from lakeload.session import create_literal_df, new_working_path

# For longer windows, lengths are rounded up to multiples of window / MAX_PLANNED_LENGTHS during planning.
MAX_PLANNED_LENGTHS = 1024

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_RANK_RANGES_SCHEMA = "units bigint, first_rank bigint, end_rank bigint, first_sequence bigint, per_sequence bigint"
_PLACEMENT_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)


@dataclass(frozen=True)
class Packing:
    """Stored pieces and their sequence assignments. ``ids`` are little-endian unsigned 32-bit integers."""

    stored: DataFrame
    placed: DataFrame
    window: int

    def layout(self) -> DataFrame:
        """Return the placement of each piece.

        Columns: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``.
        """
        return self.placed.select(*_PLACEMENT_COLUMNS)

    def pieces(self) -> DataFrame:
        """Return the layout joined with each piece's token ``ids``."""
        return self.placed.join(self.stored.select("piece", "ids"), "piece").select(
            *_PLACEMENT_COLUMNS, "ids"
        )

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return each sequence's ``ids``, padded to the window, with piece ``doc_ids`` and ``lengths`` for masking."""
        parts = sort_array(
            collect_list(struct("offset", "doc_id", "length", "ids"))
        ).alias("parts")
        padding = np.array(pad_id, ID_TYPE).tobytes()
        concatenated = aggregate(
            "parts.ids", lit(b""), lambda acc, piece: concat(acc, piece)
        )
        ids = rpad(concatenated, self.window * len(padding), lit(padding))
        columns = [
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
            ids.alias("ids"),
        ]
        return (
            self.pieces()
            .groupBy("sequence_id")
            .agg(parts)
            .select("sequence_id", *columns)
        )


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, window: int = 1024
) -> Packing:
    """Tokenize the documents and pack all tokens into sequences of at most ``window`` tokens.

    A document is split only into full windows and one remainder. Null and empty texts yield just the end token.
    Rows with null or duplicate ids are packed like any other. The layout does not depend on how ``docs`` is
    partitioned. The pieces remain in the session's shared directory because the result reads them lazily.
    """
    if window < 1:
        raise ValueError("A window holds at least one token.")
    spark = docs.sparkSession
    path = new_working_path(spark, "pieces")
    pieces_df = select_text_columns(docs).mapInArrow(
        partial(_tokenize_and_split, vocabulary, window), _PIECES_SCHEMA
    )
    pieces_df.withColumns(
        {"ids_crc32": crc32("ids"), "piece": monotonically_increasing_id()}
    ).write.parquet(path)
    stored_df = spark.read.parquet(path)

    capacity = min(window, MAX_PLANNED_LENGTHS)
    sizes_df = stored_df.drop("ids").withColumn(
        "units", ceil(col("length") * capacity / window)
    )
    patterns = plan_windows(dict(sizes_df.groupBy("units").count().collect()), capacity)
    sort_columns = ["units", "doc_id", "start", "ids_crc32", "doc_tokens", "piece"]
    ranked_df, _ = with_offsets(sizes_df, sort_columns, {"rank": lit(1)})

    # Safe to broadcast: a plan has only a few patterns per length, regardless of corpus size.
    rank_ranges_df = broadcast(
        create_literal_df(spark, _iter_rank_ranges(patterns), _RANK_RANGES_SCHEMA)
    )
    longest_first = Window.partitionBy("sequence_id").orderBy(desc("rank"))
    placements_df = (
        ranked_df.join(rank_ranges_df, "units")
        .where("rank >= first_rank AND rank < end_rank")
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) DIV per_sequence")
        )
        .withColumn("offset", F.sum("length").over(longest_first) - col("length"))
    )
    return Packing(stored_df, placements_df, window)


def _tokenize_and_split(
    vocabulary: Vocabulary, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_bytes(batches):
        ids, token_offsets = vocabulary.encode(batch["text"])
        doc_tokens = np.diff(token_offsets)
        piece_offsets = lengths_to_offsets(-(-doc_tokens // window))
        doc_idx = offsets_to_parent_indices(piece_offsets)
        start = (np.arange(len(doc_idx)) - piece_offsets[doc_idx]) * window
        length = np.minimum(doc_tokens[doc_idx] - start, window)
        columns = [
            batch["doc_id"].take(doc_idx),
            start,
            length,
            doc_tokens[doc_idx],
            to_binary(ids, lengths_to_offsets(length)),
        ]
        yield pa.record_batch(
            columns, names=["doc_id", "start", "length", "doc_tokens", "ids"]
        )


def _iter_rank_ranges(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece ranks assigned to each length in each pattern, with pieces ranked by length."""
    allocations, first_sequence = [], 0
    for contents, repeats in patterns:
        allocations += [
            (units, first_sequence, count, count * repeats)
            for units, count in contents.items()
        ]
        first_sequence += repeats
    rank = 0
    for units, first_sequence, per_sequence, num_pieces in sorted(allocations):
        yield units, rank, rank + num_pieces, first_sequence, per_sequence
        rank += num_pieces
