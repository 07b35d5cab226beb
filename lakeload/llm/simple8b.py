"""Simple-8b: unsigned integers packed into 64-bit words (Anh and Moffat, "Index compression using 64-bit words").

The top four bits of a word hold a selector, which sets the count and bit width of the values in the 60-bit payload.
The first value occupies the least significant bits. A stream is an array of words with this layout:

    value count, escape count
    the start offset of each block of ``BLOCK`` values in the packed words, then the end offset of the last block
    the packed words (a word never spans two blocks)
    the escape positions, then the escape values

An escape is a value wider than 60 bits. It is packed as zero and patched in during decoding.
"""

from __future__ import annotations

import numpy as np

from lakeload.llm.arrays import lengths_to_offsets

# Values per word and bits per value, indexed by selector. The first two selectors encode runs of zeros.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
BLOCK = 960
WORD = np.dtype("<u8")

_PAYLOAD_BITS = 60
_HEADER_WORDS = 2


def encode(values: np.ndarray) -> np.ndarray:
    """Encode an array of any unsigned integer type as a Simple-8b stream."""
    padded = np.pad(values, (0, -len(values) % BLOCK))
    escape_positions = np.flatnonzero(padded >= 1 << _PAYLOAD_BITS)
    padded[escape_positions] = 0
    candidate_selectors = _choose_densest_selectors(padded.reshape(-1, BLOCK)).ravel()
    word_starts = _find_word_starts(candidate_selectors)
    selectors = candidate_selectors[word_starts]

    words = selectors.astype(WORD) << _PAYLOAD_BITS
    for word_indices, count, width in _group_by_selector(selectors):
        group_starts = word_starts[word_indices]
        payload = np.zeros(len(word_indices), WORD)
        for slot in range(count):
            payload |= padded[slot:].take(group_starts).astype(WORD) << slot * width
        words[word_indices] |= payload

    block_offsets = np.searchsorted(word_starts, np.arange(0, len(padded) + 1, BLOCK))
    sections = [
        [len(values), len(escape_positions)],
        block_offsets,
        words,
        escape_positions,
        values[escape_positions],
    ]
    return np.concatenate(sections, dtype=WORD, casting="unsafe")


def decode(
    stream: np.ndarray,
    start: int = 0,
    stop: int | None = None,
    dtype: np.dtype | str = WORD,
) -> np.ndarray:
    """Decode the values ``[start:stop]`` of a stream, unpacking only the blocks that contain them."""
    value_count, block_offsets, packed_words, (escape_positions, escape_values) = (
        _parts(stream)
    )
    start, stop, _ = slice(start, stop).indices(value_count)
    words = packed_words[
        block_offsets[start // BLOCK] : block_offsets[-(-stop // BLOCK)]
    ]
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    value_offsets = lengths_to_offsets(COUNTS[selectors])

    values = np.zeros(value_offsets[-1], dtype)
    for word_indices, count, width in _group_by_selector(selectors):
        group_starts = value_offsets[word_indices]
        payload = words[word_indices]
        for slot in range(count):
            values[slot:][group_starts] = (
                payload >> slot * width & (1 << width) - 1
            ).astype(dtype)

    values = values[start % BLOCK :][: max(stop - start, 0)]
    in_range = (escape_positions >= start) & (escape_positions < stop)
    values[escape_positions[in_range] - start] = escape_values[in_range]
    return values


def split_streams(words: np.ndarray) -> list[np.ndarray]:
    """Split an array of concatenated streams into individual streams."""
    streams = []
    while len(words):
        _, *sections = _parts(words)
        size = _HEADER_WORDS + sum(section.size for section in sections)
        streams.append(words[:size])
        words = words[size:]
    return streams


def _parts(stream: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    value_count, escape_count = stream[:_HEADER_WORDS].tolist()
    block_offsets, rest = np.split(
        stream[_HEADER_WORDS:], [-(-value_count // BLOCK) + 1]
    )
    packed_words, rest = np.split(rest, [int(block_offsets[-1])])
    return (
        value_count,
        block_offsets,
        packed_words,
        rest[: 2 * escape_count].reshape(2, escape_count),
    )


def _choose_densest_selectors(blocks: np.ndarray) -> np.ndarray:
    """Return, for each position, the selector that packs the most values into a word starting there."""
    selectors = np.full(blocks.shape, len(COUNTS) - 1, np.uint8)
    rolling_or = blocks
    for selector in reversed(range(len(COUNTS) - 1)):
        count_delta = COUNTS[selector] - COUNTS[selector + 1]
        rolling_or = rolling_or[:, :-count_delta] | rolling_or[:, count_delta:]
        fits = rolling_or < 1 << WIDTHS[selector]
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors


def _find_word_starts(candidate_selectors: np.ndarray) -> np.ndarray:
    """Return the position of each word's first value, using a greedy scan vectorized across blocks."""
    is_start = np.zeros(len(candidate_selectors), bool)
    positions = np.arange(0, len(candidate_selectors), BLOCK)
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS.take(candidate_selectors[positions])
        positions = positions[positions % BLOCK != 0]
    return np.flatnonzero(is_start)


def _group_by_selector(selectors: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """Return (word indices, values per word, bit width) for each used selector that has a payload."""
    used_selectors = np.flatnonzero(np.bincount(selectors))
    return [
        (np.flatnonzero(selectors == s), COUNTS[s], WIDTHS[s])
        for s in used_selectors
        if WIDTHS[s]
    ]
