"""Compute the minimum edit distance between a pattern and any substring of a text.

Implements Myers, "A fast bit-vector algorithm for approximate string matching based on dynamic programming" (1999).
Each column of the distance matrix is encoded as two bit vectors holding its positive and negative vertical deltas
(``vp``, ``vn``). The horizontal deltas are ``hp`` and ``hn``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import TypeVar

import numpy as np

LANE_BITS = 64

Bits = TypeVar("Bits", int, np.ndarray)


def build_position_masks(pattern: Iterable) -> dict:
    """Map each symbol in ``pattern`` to a bitmask of the positions where it occurs."""
    masks: dict = {}
    for position, symbol in enumerate(pattern):
        masks[symbol] = masks.get(symbol, 0) | 1 << position
    return masks


def min_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from a non-empty ``pattern`` of any length to a substring of ``text``."""
    masks = build_position_masks(pattern)
    return min(
        _iter_edit_distances(
            (masks.get(symbol, 0) for symbol in text),
            len(pattern),
            (1 << len(pattern)) - 1,
        )
    )


def batch_min_edit_distances(
    match_masks: Iterable[np.ndarray], lengths: np.ndarray
) -> np.ndarray:
    """Return minimum edit distances for a batch of patterns of 1 to ``LANE_BITS`` symbols, each with its own text.

    At each step, ``match_masks`` yields every pattern's position mask for the next symbol of its text.
    """
    lengths = lengths.astype(np.uint64)
    return reduce(
        np.minimum, _iter_edit_distances(match_masks, lengths, ~np.zeros_like(lengths))
    ).astype(np.int64)


def _iter_edit_distances(
    match_masks: Iterable[Bits], length: Bits, full_mask: Bits
) -> Iterator[Bits]:
    """Yield the minimum edit distance to a substring ending at each text position, starting with the empty prefix."""
    vp = full_mask
    vn = full_mask ^ full_mask
    distance = length
    last_row = length - 1
    yield distance
    for match_mask in match_masks:
        diagonal_zero = ((match_mask & vp) + vp ^ vp) | match_mask | vn
        hp = vn | ~(diagonal_zero | vp)
        hn = vp & diagonal_zero
        distance = distance + (hp >> last_row & 1) - (hn >> last_row & 1)
        hp = hp << 1
        vp = (hn << 1 | ~(diagonal_zero | hp)) & full_mask
        vn = hp & diagonal_zero & full_mask
        yield distance
