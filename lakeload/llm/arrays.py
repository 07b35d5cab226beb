"""NumPy and Arrow helpers for code that runs on executors.

Ragged arrays are stored as flat ``values`` plus ``offsets``: sequence i is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target bytes of text for a task to process per batch.
BATCH_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent sequence index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a run-start mask to run offsets."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def split_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices, each with a total weight below ``limit`` excluding its last element."""
    offsets = run_offsets(run_start_mask(lengths_to_offsets(weights)[:-1] // limit))
    return [slice(start, stop) for start, stop in pairwise(offsets.tolist())]


def limit_batch_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to hold about ``target_bytes`` of ``text`` each. A single oversized text is never split."""
    for batch in batches:
        for row_slice in split_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch[row_slice]


def iter_tables(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[tuple[pa.Table, bool]]:
    """Regroup batches into tables of about ``target_bytes``, yielding ``(table, is_last)`` pairs."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in split_by_weight(
            np.full(len(batch), batch.nbytes // len(batch)), target_bytes
        ):
            if buffered_bytes >= target_bytes:
                yield pa.Table.from_batches(buffer), False
                buffer, buffered_bytes = [], 0
            buffer.append(batch[row_slice])
            buffered_bytes += buffer[-1].nbytes
    yield pa.Table.from_batches(buffer), True


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return an Arrow column as a contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def factorize(
    values: np.ndarray | pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values in order of first appearance, returning the codes and the unique values."""
    encoded = to_contiguous_array(pc.dictionary_encode(values))
    return encoded.indices.to_numpy(), encoded.dictionary


def first_occurrence_indices(codes: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each code produced by ``factorize``."""
    return np.flatnonzero(run_start_mask(np.maximum.accumulate(codes)))


def find_indices(
    values: np.ndarray | pa.Array, value_set: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if not found."""
    return pc.index_in(values, pa.array(value_set)).fill_null(-1).to_numpy()


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary column without nulls to a flat ``dtype`` array and its offsets."""
    array = to_contiguous_array(column).cast(pa.large_binary())
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the bytes of each sequence."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array holding the elements of each sequence."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
