"""Suffix sorting for highly repetitive texts using prefix-free parsing.

Based on Boucher et al., "Prefix-free parsing for building big BWTs" (2019). A *trigger* is a short string whose
rolling hash is below a threshold. Each phrase runs from one trigger through the next, so repeated passages split
into the same phrases, and only distinct phrases are sorted byte by byte. A phrase suffix can be a proper prefix
of another only at the end of a text. Suffixes are therefore sorted by their phrase suffix, using the dictionary's
suffix array, and then by the following phrases, using the suffix array of the parse.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

from lakeload.llm.arrays import (
    lengths_to_offsets,
    factorize,
    from_binary,
    concat_ranges,
    run_offsets,
    run_start_mask,
    to_binary,
)

TRIGGER_BYTES = 4
PHRASE_BYTES = 12

_HASH_BASE = 0x9E3779B97F4A7C15
_HASHES_PER_BATCH = 1 << 15


class PrefixFreeParse(NamedTuple):
    """A parse in which phrase i starts at offset ``bounds[i]`` and is dictionary entry ``phrases[i]``."""

    bounds: np.ndarray
    phrases: np.ndarray
    ends_text: np.ndarray
    dictionary: np.ndarray
    dictionary_bounds: np.ndarray


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash, modulo 2**64, of every ``width``-byte window. The high bits are well mixed."""
    powers, inverse_powers = _hash_base_powers(_HASHES_PER_BATCH + width)
    hashes = np.empty(max(len(data) - width + 1, 0), np.uint64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        chunk = data[start : start + _HASHES_PER_BATCH + width - 1]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[1 : len(chunk) + 1], out=prefix_sums[1:])
        window_sums = prefix_sums[width:] - prefix_sums[:-width]
        np.multiply(
            window_sums,
            inverse_powers[: len(window_sums)],
            out=hashes[start : start + len(window_sums)],
        )
    return hashes


def parse(
    data: np.ndarray, offsets: np.ndarray, trigger_bytes: int, phrase_bytes: int
) -> PrefixFreeParse:
    """Split non-empty texts into phrases that start about ``phrase_bytes`` apart and overlap by their triggers."""
    hashes = rolling_hashes(data, trigger_bytes)
    is_phrase_start = np.zeros(len(data), bool)
    is_phrase_start[: len(hashes)] = hashes <= (2**64 - 1) // phrase_bytes
    for distance_from_end in range(1, trigger_bytes):
        is_phrase_start[np.maximum(offsets[1:] - distance_from_end, offsets[:-1])] = (
            False
        )
    is_phrase_start[offsets[:-1]] = True

    phrase_offsets = run_offsets(is_phrase_start)
    ends_text = np.zeros(len(phrase_offsets) - 1, bool)
    ends_text[np.searchsorted(phrase_offsets, offsets[1:]) - 1] = True
    lengths = np.diff(phrase_offsets) + trigger_bytes * ~ends_text
    phrases, dictionary = factorize(
        to_binary(
            data[concat_ranges(phrase_offsets[:-1], lengths)],
            lengths_to_offsets(lengths),
        )
    )
    return PrefixFreeParse(phrase_offsets, phrases, ends_text, *from_binary(dictionary))


def argsort_suffixes(
    data: np.ndarray,
    offsets: np.ndarray,
    positions: np.ndarray,
    trigger_bytes: int = TRIGGER_BYTES,
    phrase_bytes: int = PHRASE_BYTES,
) -> np.ndarray:
    """Return the indices that sort ``positions`` by suffix. Each suffix stops at the end of its own text."""
    parsed = parse(data, offsets, trigger_bytes, phrase_bytes)
    dictionary_ranks = suffix_ranks(parsed.dictionary, parsed.dictionary_bounds)
    entry_offsets = parsed.dictionary_bounds[parsed.phrases]
    parse_ranks = suffix_ranks(
        dictionary_ranks[entry_offsets], np.searchsorted(parsed.bounds, offsets)
    )
    next_parse_ranks = np.where(parsed.ends_text, 0, np.roll(parse_ranks, -1))

    phrase_idx = np.searchsorted(parsed.bounds, positions, "right") - 1
    phrase_suffix_ranks = dictionary_ranks[
        entry_offsets[phrase_idx] + positions - parsed.bounds[phrase_idx]
    ]
    return np.argsort(
        phrase_suffix_ranks.astype(np.int64) << 32 | next_parse_ranks[phrase_idx]
    )


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the 1-based inverse suffix array of the sequences. Equal suffixes share their minimum rank.

    Uses prefix doubling. The first pass sorts on as many symbols as fit in an integer; later passes sort only ties.
    """
    positions = np.arange(len(symbols), dtype=np.int32)
    remaining = np.repeat(offsets[1:].astype(np.int32), np.diff(offsets)) - positions
    symbol_bits = (int(symbols.max()) + 1).bit_length()
    depth = 63 // symbol_bits
    padded = np.pad(symbols.astype(np.int32) + 1, (0, depth))
    keys = np.zeros(len(symbols), np.int64)
    for lookahead in range(depth):
        keys <<= symbol_bits
        keys |= padded[lookahead : lookahead + len(symbols)] * (remaining > lookahead)

    ranks = np.ones(len(symbols), np.int32)
    tied, rank_slots = positions, positions + 1
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        is_run_start = run_start_mask(keys[order])
        ranks[tied] = np.maximum.accumulate(rank_slots * is_run_start)
        is_unresolved = ~(is_run_start & np.append(is_run_start[1:], True)) & (
            remaining[tied] >= depth
        )
        tied = tied[is_unresolved]
        rank_slots = rank_slots[is_unresolved]
        keys = ranks[tied].astype(np.int64) << 32 | ranks.take(
            tied + depth, mode="clip"
        ) * (remaining[tied] > depth)
        depth *= 2
    return ranks


@lru_cache(maxsize=4)
def _hash_base_powers(count: int) -> tuple[np.ndarray, ...]:
    """Return the first ``count`` powers of the hash base and of its modular inverse."""
    exponents = np.arange(count, dtype=np.uint64)
    return tuple(
        np.uint64(base) ** exponents
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
