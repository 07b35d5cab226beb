"""Word n-gram shingling and Jaccard similarity thresholds."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from lakeload.llm.arrays import (
    lengths_to_offsets,
    factorize,
    concat_ranges,
    run_start_mask,
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShingleSimilarity:
    """Two texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``%.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``words`` words has one shingle,
    and a text with no words has none. Shingles are compared by 64-bit fingerprints.
    """

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the similarity must be 1 to 100 percent."
            )

    def required_overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the number of shingles that sets of these sizes must share to match."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles that a set of this size must share with any matching set."""
        return -(-self.percent * size // 100)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle fingerprints as a flat array with per-text offsets."""
        word_hashes, word_counts = _word_fingerprints(texts)
        # Zero-pad each text so that a short text still produces one full shingle.
        padded_offsets = lengths_to_offsets(word_counts + self.words)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes
        window_hashes = padded
        for shift in range(1, self.words):
            window_hashes = window_hashes[:-1] * _ODD_MULTIPLIER + padded[shift:]

        shingle_counts = np.maximum(word_counts - self.words + 1, word_counts > 0)
        shingles = window_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
        offsets = lengths_to_offsets(shingle_counts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_first_occurrence = run_start_mask(shingles)
        is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
        distinct_indices = np.flatnonzero(is_first_occurrence)
        return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _word_fingerprints(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints of all words and the word count of each text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    codes, vocab = factorize(tokens.flatten())
    vocab_bytes = vocab.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    fingerprints = np.fromiter(
        map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    nonempty_indices = np.flatnonzero(pc.binary_length(tokens.flatten()).to_numpy())
    return fingerprints[codes[nonempty_indices]], np.diff(
        np.searchsorted(nonempty_indices, tokens.offsets.to_numpy())
    )
