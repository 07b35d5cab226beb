"""Exact substring deduplication: remove every passage that also occurs in a document with a smaller id.

A *window* is ``min_bytes`` bytes of a text, and its *anchor* (minimizer) is the minimum rolling hash of its half-length
substrings. Equal windows have equal anchors, so the corpus's suffix array can be built in independent partitions:

1. Count anchors across the corpus. A window whose anchor occurs once has no duplicate.
2. Partition the remaining windows into buckets by anchor, combining consecutive windows with the same anchor
   into one *excerpt*.
3. Sort each bucket's suffixes with prefix-free parsing, which suits its highly repetitive text. Equal windows
   become adjacent, and all except those with the smallest id are reported as duplicates.
4. Remove the reported windows from each chunk's texts.

Excerpts are deduplicated per chunk before the shuffle. To limit skew, windows with a hot anchor are partitioned
individually by their own hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from lakeload.llm import arrays
from lakeload.llm.chunks import Chunk, ChunkedCorpus, CountLookup
from lakeload.llm.prefix_free import rolling_hashes, argsort_suffixes

CHUNK_BYTES = 2 << 20

# Excerpts overlap, so fully duplicated text expands by roughly this factor.
_BUCKETS_PER_CHUNK = 4
_WINDOWS_PER_BATCH = 1 << 15
_MAX_DOC_ID = np.iinfo(np.int64).max

# A finding marks ``windows`` consecutive windows from ``position`` in a chunk's texts as duplicates. If ``source`` is
# set, they inherit the status of the windows at that position instead. Rows with an ``excerpt`` are still unresolved.
_FINDINGS_SCHEMA = "chunk bigint, position bigint, windows bigint, source bigint"
_EXCERPTS_SCHEMA = f"{_FINDINGS_SCHEMA}, bucket bigint, doc_id bigint, excerpt binary"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` ranges of UTF-8 bytes, and the
    ``kept`` bytes. A range can end inside a character; use ``make_valid_utf8`` to convert the bytes back to text.
    Null texts are treated as empty. Rows with the same id are not deduplicated against each other, and null ids sort last.
    """
    if min_bytes < 2:
        raise ValueError("Passages must have at least two bytes.")
    corpus = ChunkedCorpus.of(docs, chunk_bytes)
    hot_anchor_threshold = max(corpus.size // (2 * min_bytes), 2)
    portion_bytes = corpus.portion_bytes

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for findings in _find_bucket_repeats(
            min_bytes, arrays.iter_tables(batches, portion_bytes)
        ):
            yield from findings.select(
                ["chunk", "position", "windows", "source"]
            ).to_batches()

    partition_fn = partial(
        _partition_excerpts,
        min_bytes,
        corpus.count * _BUCKETS_PER_CHUNK,
        hot_anchor_threshold,
    )
    excerpts = corpus.apply_with_counts(
        lambda chunk: _find_anchor_runs(chunk.texts, min_bytes)[2],
        partition_fn,
        _EXCERPTS_SCHEMA,
        hot_anchor_threshold,
    )
    findings = excerpts.groupBy("bucket").applyInArrow(find_repeats, _FINDINGS_SCHEMA)
    return corpus.apply(
        partial(_remove_chunk_repeats, min_bytes), findings, _RESULT_SCHEMA
    )


def _find_anchor_runs(
    texts: pa.Array, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the position, window count and anchor of each run of consecutive windows with the same anchor."""
    content, offsets = arrays.from_binary(texts)
    is_run_start = np.zeros(max(len(content) - min_bytes + 1, 0), bool)
    boundaries = np.concatenate([offsets, offsets - min_bytes + 1])
    is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(is_run_start))]] = (
        True
    )
    anchors = [np.empty(0, np.uint64)]
    for start in range(0, len(is_run_start), _WINDOWS_PER_BATCH):
        batch = slice(start, start + _WINDOWS_PER_BATCH)
        hashes = rolling_hashes(
            content[start : batch.stop + min_bytes - 1], min_bytes // 2
        )
        min_hashes = _sliding_minimum(hashes, min_bytes - min_bytes // 2 + 1)
        is_run_start[batch] |= arrays.run_start_mask(min_hashes)
        anchors.append(min_hashes[is_run_start[batch]])

    run_offsets = arrays.run_offsets(is_run_start)
    is_within_text = run_offsets[:-1] + min_bytes <= np.repeat(
        offsets[1:], np.diff(np.searchsorted(run_offsets[:-1], offsets))
    )
    return (
        run_offsets[:-1][is_within_text],
        np.diff(run_offsets)[is_within_text],
        _rehash_minima(np.concatenate(anchors)[is_within_text]),
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _rehash_minima(minima: np.ndarray) -> np.ndarray:
    """Rehash the minima, which are biased toward small values, across the full 64-bit range."""
    product = (minima ^ minima >> 29) * np.uint64(0xBF58476D1CE4E5B9)
    return product ^ product >> 32


def _partition_excerpts(
    min_bytes: int, buckets: int, crowd: int, chunk: Chunk, count_of: CountLookup
) -> pa.Table:
    """Assign the chunk's distinct excerpts to buckets and emit findings for their duplicates within the chunk.

    ``crowd`` is the count at which an anchor is considered hot and its windows are partitioned individually.
    """
    positions, window_counts, partition_keys = _find_anchor_runs(chunk.texts, min_bytes)
    anchor_counts = count_of(partition_keys)
    excerpts_per_run = np.select(
        [anchor_counts == 1, anchor_counts == crowd], [0, window_counts], 1
    )
    is_hot = np.repeat(anchor_counts == crowd, excerpts_per_run)
    positions, partition_keys = arrays.concat_ranges(
        positions, excerpts_per_run
    ), np.repeat(partition_keys, excerpts_per_run)
    window_counts = np.where(is_hot, 1, np.repeat(window_counts, excerpts_per_run))

    content, offsets = arrays.from_binary(chunk.texts)
    raw_bytes = content.tobytes()
    ends = positions + window_counts + min_bytes - 1
    codes, excerpts = arrays.factorize(
        pa.array(
            [raw_bytes[start:end] for start, end in zip(positions, ends)], pa.binary()
        )
    )
    doc_ids = chunk.text_ids.fill_null(_MAX_DOC_ID).to_numpy()[
        np.searchsorted(offsets, positions, "right") - 1
    ]
    first_indices = arrays.first_occurrence_indices(codes)
    hot_excerpts = excerpts.filter(is_hot[first_indices]).to_numpy(zero_copy_only=False)
    partition_keys[first_indices[is_hot[first_indices]]] = np.fromiter(
        map(xxh3_64_intdigest, hot_excerpts), np.uint64, len(hot_excerpts)
    )

    unresolved = _build_findings_table(
        chunk.number, positions[first_indices], window_counts[first_indices]
    )
    unresolved = unresolved.append_column(
        "bucket", pa.array(partition_keys[first_indices] % buckets, pa.int64())
    )
    unresolved = unresolved.append_column(
        "doc_id", pa.array(doc_ids[first_indices])
    ).append_column("excerpt", excerpts)

    source_indices = first_indices[codes]
    is_repeat = doc_ids > doc_ids[source_indices]
    is_back_ref = ~is_repeat & (positions > positions[source_indices])
    repeats = _merge_adjacent_findings(
        np.full(is_repeat.sum(), chunk.number),
        positions[is_repeat],
        window_counts[is_repeat],
    )
    back_refs = _build_findings_table(
        chunk.number,
        positions[is_back_ref],
        window_counts[is_back_ref],
        positions[source_indices[is_back_ref]],
    )
    resolved = pa.concat_tables([repeats, back_refs])
    resolved = resolved.append_column(
        "bucket", pa.array((resolved["position"].to_numpy() + chunk.number) % buckets)
    )
    return pa.concat_tables([unresolved, resolved], promote_options="default")


def _find_bucket_repeats(
    min_bytes: int, batches: Iterator[tuple[pa.Table, bool]]
) -> Iterator[pa.Table]:
    """Yield a bucket's findings, passing through those that are already resolved.

    An excerpt may occur in every chunk, so only its copies with the smallest id are buffered between batches.
    """
    buffered = []
    for batch, is_last in batches:
        yield batch.filter(batch["excerpt"].is_null())
        rows = pa.concat_tables([*buffered, batch.filter(batch["excerpt"].is_valid())])
        if is_last and len(rows):
            yield _find_repeated_windows(min_bytes, rows)
        else:
            (codes, distinct_excerpts), doc_ids = (
                arrays.factorize(rows["excerpt"]),
                rows["doc_id"].to_numpy(),
            )
            min_doc_ids = np.full(len(distinct_excerpts), _MAX_DOC_ID)
            np.minimum.at(min_doc_ids, codes, doc_ids)
            yield rows.filter(doc_ids > min_doc_ids[codes])
            buffered = [rows.filter(doc_ids == min_doc_ids[codes])]


def _find_repeated_windows(min_bytes: int, excerpts: pa.Table) -> pa.Table:
    """Return findings for the windows in ``excerpts`` that also occur in a document with a smaller id."""
    content, offsets = arrays.from_binary(excerpts["excerpt"])
    chunk_ids, positions, window_counts, doc_ids = (
        excerpts[name].to_numpy() for name in ("chunk", "position", "windows", "doc_id")
    )
    starts = arrays.concat_ranges(offsets[:-1], window_counts)
    suffix_order = argsort_suffixes(content, offsets, starts)

    windows = np.ndarray(
        len(content) - min_bytes + 1, f"S{min_bytes}", content, strides=1
    )
    group_offsets = arrays.run_offsets(
        arrays.run_start_mask(windows[starts[suffix_order]])
    )
    window_doc_ids = np.repeat(doc_ids, window_counts)[suffix_order]
    is_repeat = np.empty(len(suffix_order), bool)
    is_repeat[suffix_order] = window_doc_ids > np.repeat(
        np.minimum.reduceat(window_doc_ids, group_offsets[:-1]), np.diff(group_offsets)
    )

    repeat_positions = arrays.concat_ranges(positions, window_counts)[is_repeat]
    return _merge_adjacent_findings(
        np.repeat(chunk_ids, window_counts)[is_repeat],
        repeat_positions,
        np.ones_like(repeat_positions),
    )


def _build_findings_table(
    chunk_ids: np.ndarray | int,
    positions: np.ndarray,
    window_counts: np.ndarray,
    sources: np.ndarray | None = None,
) -> pa.Table:
    sources = pa.nulls(len(positions), pa.int64()) if sources is None else sources
    chunk_ids = np.full(len(positions), chunk_ids)
    return pa.table(
        {
            "chunk": chunk_ids,
            "position": positions,
            "windows": window_counts,
            "source": sources,
        }
    )


def _merge_adjacent_findings(
    chunk_ids: np.ndarray, positions: np.ndarray, window_counts: np.ndarray
) -> pa.Table:
    """Build a findings table, merging consecutive ranges that are contiguous within a chunk."""
    is_run_start = arrays.run_start_mask(chunk_ids)
    is_run_start[1:] |= positions[1:] != positions[:-1] + window_counts[:-1]
    return _build_findings_table(
        chunk_ids[is_run_start],
        positions[is_run_start],
        np.diff(
            arrays.lengths_to_offsets(window_counts)[arrays.run_offsets(is_run_start)]
        ),
    )


def _remove_chunk_repeats(min_bytes: int, chunk: Chunk, findings: pa.Table) -> pa.Table:
    """Remove repeated spans from the chunk's texts and return one result row per input row."""
    texts = chunk.texts.cast(pa.large_binary()).to_pylist()
    spans = _compute_removed_spans(
        min_bytes, arrays.from_binary(chunk.texts)[1], findings
    )
    text_ids = chunk.text_ids.to_pylist()
    sizes = []
    removed_spans = []
    deduplicated_texts = []
    for doc_id, text_index in zip(
        chunk.doc_ids.to_pylist(), chunk.text_of_row.tolist()
    ):
        text = texts[text_index]
        is_duplicate = doc_id != text_ids[text_index] and len(text) >= min_bytes
        row_spans = [(0, len(text))] if is_duplicate else spans[text_index]
        boundaries = [0, *(offset for span in row_spans for offset in span), len(text)]
        sizes.append(len(text))
        removed_spans.append(row_spans)
        deduplicated_texts.append(
            b"".join(
                text[start:stop]
                for start, stop in zip(boundaries[::2], boundaries[1::2])
            )
        )
    return pa.table(
        {
            "doc_id": chunk.doc_ids,
            "n_bytes": sizes,
            "removed": pa.array(removed_spans, _SPANS_TYPE),
            "kept": deduplicated_texts,
        }
    )


def _compute_removed_spans(
    min_bytes: int, offsets: np.ndarray, findings: pa.Table
) -> list[list[tuple[int, int]]]:
    """Return the maximal byte ranges covered by repeated windows in each text."""

    def expand_positions(rows: pa.Table, column: str) -> np.ndarray:
        return arrays.concat_ranges(rows[column].to_numpy(), rows["windows"].to_numpy())

    is_repeat = np.zeros(offsets[-1], bool)
    is_repeat[
        expand_positions(findings.filter(findings["source"].is_null()), "position")
    ] = True
    back_refs = findings.drop_null()
    is_repeat[expand_positions(back_refs, "position")] = is_repeat[
        expand_positions(back_refs, "source")
    ]

    starts, stops = (
        np.flatnonzero(np.diff(is_repeat, prepend=False, append=False)).reshape(-1, 2).T
    )
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    spans: list[list[tuple[int, int]]] = [[] for _ in offsets[1:]]
    for text_index, start, stop in np.stack(
        [text_indices, starts - offsets[text_indices], stops - offsets[text_indices]],
        axis=1,
    ).tolist():
        if spans[text_index] and start <= spans[text_index][-1][1]:
            start, _ = spans[text_index].pop()
        spans[text_index].append((start, stop + min_bytes - 1))
    return spans
