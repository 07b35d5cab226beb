"""Detect benchmark contamination in a corpus using approximate string matching.

An item that allows k edits is split into k + 1 pieces, so by the pigeonhole principle any match contains at least
one piece unchanged. Exact piece hits are found in one scan and verified with bit-parallel edit distance. Short
pieces cause many false positives, so an intermediate filter applies the same principle to *groups* of adjacent
pieces: at least one group must have fewer edits than pieces. This check is vectorized over thousands of hits.
No stage introduces false negatives.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, pmod, sha2, unhex, xxhash64

from lakeload.llm import myers
from lakeload.llm.arrays import (
    limit_batch_bytes,
    lengths_to_offsets,
    concat_ranges,
    split_by_weight,
)
from lakeload.llm.corpus import wrap_rows, select_text_columns, sanitized_text
from lakeload.llm.sieve import BloomFilterLookup
from lakeload.llm.workers import ship_library
from lakeload.operators.relational import union_all
from lakeload.session import pin

# Target size of each broadcast benchmark block. Larger benchmarks require one corpus scan per block.
BLOCK_CHARS = 2_000_000

_MATCHES_SCHEMA = (
    "doc_id bigint, digest binary, item_id bigint, distance bigint, item_chars bigint"
)
_CHARS_PER_ITEM = 32
_PIECES_PER_GROUP = 4
_HITS_PER_BATCH = 8192
# Groups are compared by code point modulo this value. Collisions can only underestimate the distance.
_SYMBOLS = 64


@dataclass(frozen=True)
class MatchTolerance:
    """Matching thresholds: a substring matches an item within ``edit_percent`` edits per 100 item characters.

    Case and whitespace are normalized before matching. Items shorter than ``min_chars``, such as "yes", never
    match because they are too common to indicate contamination.
    """

    edit_percent: int = 10
    min_chars: int = 20

    def __post_init__(self):
        if not 0 <= self.edit_percent < 100 or self.min_chars < 1:
            raise ValueError(
                "Edits must be 0 to 99 percent, and items must have at least one character."
            )

    def edits(self, item: str) -> int:
        return len(item) * self.edit_percent // 100


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per input row and matching ``benchmark`` item (``item_id``, ``text``).

    The output has ``doc_id``, ``item_id``, the minimum edit ``distance`` and ``item_chars``. Null texts on either
    side never match. Null and duplicate ids are passed through. The corpus is never shuffled.
    """
    return _find_matches(docs, benchmark, tolerance, block_chars).drop("digest")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns. Rows are filtered by text only."""
    contaminated = pin(
        _find_matches(docs, benchmark, tolerance, BLOCK_CHARS)
        .select("digest")
        .distinct()
    )
    return (
        BloomFilterLookup(contaminated, "digest")
        .unmatched(wrap_rows(docs, _text_digest()))
        .select("row.*")
    )


def normalize_text(text: str) -> str:
    """Lowercase and trim ``text``, collapsing each run of whitespace to a single space."""
    return " ".join(text.lower().split())


def _text_digest() -> Column:
    return unhex(sha2(sanitized_text(), 256)).alias("digest")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance, block_chars: int
) -> DataFrame:
    spark = docs.sparkSession
    ship_library(spark)
    rows = select_text_columns(docs, _text_digest())
    items = pin(
        benchmark.select(
            col("item_id").cast("long").alias("item_id"), sanitized_text().alias("text")
        ).distinct()
    )
    n_blocks = -(
        -(items.agg(F.sum(length("text") + _CHARS_PER_ITEM)).first()[0] or 1)
        // block_chars
    )

    def scan_block(block_idx: int) -> DataFrame:
        block = items.where(
            pmod(xxhash64("item_id", "text"), n_blocks) == block_idx
        ).collect()
        broadcast_block = spark.sparkContext.broadcast(
            _BenchmarkBlock([tuple(item) for item in block], tolerance)
        )
        matches = rows.mapInArrow(
            partial(_scan_batches, broadcast_block), _MATCHES_SCHEMA
        )
        if block_idx < n_blocks - 1:
            matches = pin(matches)
            broadcast_block.unpersist()
        return matches

    return union_all(map(scan_block, range(n_blocks)))


@dataclass
class _BenchmarkBlock:
    """A subset of benchmark items, indexed lazily once per Python worker."""

    items: Sequence[tuple[int | None, str]]
    tolerance: MatchTolerance

    @cached_property
    def index(self) -> PieceIndex:
        return PieceIndex([text for _, text in self.items], self.tolerance)


def _scan_batches(
    shipped: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block: _BenchmarkBlock = shipped.value
    for batch in limit_batch_bytes(batches):
        if matches := block.index.search(batch["text"].to_pylist()):
            row_indices, item_indices = zip(*matches)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(list(row_indices)),
                    "digest": batch["digest"].take(list(row_indices)),
                    "item_id": pa.array(
                        [block.items[item_idx][0] for item_idx in item_indices],
                        pa.int64(),
                    ),
                    "distance": list(matches.values()),
                    "item_chars": [
                        len(block.index.items[item_idx]) for item_idx in item_indices
                    ],
                }
            )


class PieceIndex:
    """An Aho-Corasick index of item pieces that maps each piece to its positions in groups and items."""

    def __init__(self, items: Sequence[str], tolerance: MatchTolerance):
        self.items = [normalize_text(item) for item in items]
        self.tolerance = tolerance
        uses, groups, patterns = defaultdict(list), [], []
        for item_idx, item in enumerate(self.items):
            if len(item) < tolerance.min_chars:
                continue
            n_pieces = tolerance.edits(item) + 1
            offsets = _even_split_bounds(len(item), n_pieces)
            for first, last in pairwise(
                _even_split_bounds(n_pieces, -(-n_pieces // _PIECES_PER_GROUP))
            ):
                for start, stop in pairwise(offsets[first : last + 1]):
                    uses[item[start:stop]].append(
                        (len(groups), stop - 1 - offsets[first])
                    )
                patterns.append(item[offsets[first] : offsets[last]][: myers.LANE_BITS])
                groups.append(
                    (item_idx, offsets[first], len(patterns[-1]), last - first - 1)
                )

        self.groups = np.array(
            groups, [(name, np.int64) for name in ("item", "start", "length", "edits")]
        )
        self.uses = np.array(
            list(chain.from_iterable(uses.values())),
            [("group", np.int64), ("end", np.int64)],
        )
        self.use_bounds = lengths_to_offsets(
            np.array([len(piece_uses) for piece_uses in uses.values()], np.int64)
        )
        self.masks = np.zeros((len(groups), _SYMBOLS), np.uint64)
        for masks, pattern in zip(self.masks, patterns):
            for symbol, mask in myers.build_position_masks(
                ord(char) % _SYMBOLS for char in pattern
            ).items():
                masks[symbol] = mask
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_idx, piece in enumerate(uses):
            self.automaton.add_word(piece, piece_idx)
        self.automaton.make_automaton()

    def search(self, texts: Sequence[str]) -> dict[tuple[int, int], int]:
        """Return the minimum edit distance for each matching (text index, item index) pair."""
        texts = [normalize_text(text) for text in texts]
        offsets = lengths_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        candidates = defaultdict(set)
        for hits, items, starts in self._promising_hits("\n".join(texts)):
            rows = np.searchsorted(offsets, hits, "right") - 1
            for row, item, start in zip(
                rows.tolist(), items.tolist(), (starts - offsets[rows]).tolist()
            ):
                candidates[row, item].add(start)

        matches = {}
        for (row, item_idx), starts in candidates.items():
            item = self.items[item_idx]
            max_edits = self.tolerance.edits(item)
            spans = _merge_ranges(
                (max(start - max_edits, 0), start + len(item) + max_edits)
                for start in sorted(starts)
            )
            if (
                distance := min(
                    myers.min_edit_distance(item, texts[row][a:b]) for a, b in spans
                )
            ) <= max_edits:
                matches[row, item_idx] = distance
        return matches

    def _promising_hits(
        self, text: str
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the positions, item indices and implied item start offsets of hits that pass the group filter."""
        if not len(self.groups):
            return
        symbols = (
            np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint8) % _SYMBOLS
        )
        all_hits = chain.from_iterable(self.automaton.iter(text))
        while len(
            hit_batch := np.fromiter(islice(all_hits, 2 * _HITS_PER_BATCH), np.int64)
        ):
            ends, pieces = hit_batch.reshape(-1, 2).T
            first_uses = self.use_bounds[pieces]
            counts = self.use_bounds[pieces + 1] - self.use_bounds[pieces]
            for part in split_by_weight(counts, 2 * _HITS_PER_BATCH):
                hits = np.repeat(ends[part], counts[part])
                uses = self.uses[concat_ranges(first_uses[part], counts[part])]
                groups, starts, mask_rows = (
                    self.groups[uses["group"]],
                    hits - uses["end"],
                    uses["group"] * _SYMBOLS,
                )
                min_starts, steps = starts - groups["edits"], range(
                    (groups["length"] + 2 * groups["edits"]).max()
                )
                masks = (
                    self.masks.take(
                        mask_rows + symbols.take(min_starts + step, mode="clip")
                    )
                    for step in steps
                )
                is_candidate = (
                    myers.batch_min_edit_distances(masks, groups["length"])
                    <= groups["edits"]
                )
                yield hits[is_candidate], groups["item"][is_candidate], (
                    starts - groups["start"]
                )[is_candidate]


def _even_split_bounds(total: int, n_parts: int) -> list[int]:
    return [total * part // n_parts for part in range(n_parts + 1)]


def _merge_ranges(ranges: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges. Both starts and stops must be in ascending order."""
    merged: list[tuple[int, int]] = []
    for start, stop in ranges:
        if merged and start <= merged[-1][1]:
            start, _ = merged.pop()
        merged.append((start, stop))
    return merged
