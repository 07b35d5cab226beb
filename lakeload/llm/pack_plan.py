"""Plan which sequence lengths to pack into each context window, using only a length histogram.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The cost depends on the
window capacity, not on the size of the corpus.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np

# The solver stops once no combination would reduce the residual by this many pieces; rounding error exceeds that.
_SOLVER_TOLERANCE = 0.5
_STEPS_PER_LENGTH = 4
_EPSILON = 1e-9


class PackingPattern(NamedTuple):
    """A window layout used ``repeats`` times. ``contents`` maps each piece length to its count per window."""

    contents: Mapping[int, int]
    repeats: int


def plan_windows(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that cover exactly the pieces in ``histogram``, a mapping of length to count.

    Repeat counts are rounded to the nearest integer or down, whichever yields fewer windows. With small counts,
    rounding up can use up the short pieces that would otherwise be packed with the remaining long ones.
    """
    demand = np.zeros(capacity + 1, np.int64)
    demand[list(histogram)] = list(histogram.values())
    combinations = exact_fit_combinations(capacity)
    solution = solve_nnls_repeats(combinations, demand)

    def build_plan(round_fn: Callable[[float], int]) -> list[PackingPattern]:
        patterns, remaining = [], demand.tolist()
        for index in sorted(solution, key=solution.get, reverse=True):
            contents = Counter(
                length for length in combinations[:, index].tolist() if length
            )
            available = min(
                remaining[length] // count for length, count in contents.items()
            )
            if repeats := min(round_fn(solution[index] + _EPSILON), available):
                patterns.append(PackingPattern(contents, repeats))
                for length, count in contents.items():
                    remaining[length] -= repeats * count
        return patterns + best_fit_decreasing(remaining, capacity)

    return min(
        map(build_plan, (round, math.floor)),
        key=lambda plan: sum(pattern.repeats for pattern in plan),
    )


def exact_fit_combinations(capacity: int) -> np.ndarray:
    """Return one column per combination of up to three lengths summing to ``capacity``. Zero marks an unused slot."""
    shortest, middle = np.ogrid[: capacity // 3 + 1, : capacity // 2 + 1]
    shortest, middle = np.nonzero(
        (shortest <= middle) & (middle <= capacity - shortest - middle)
    )
    return np.stack([capacity - shortest - middle, middle, shortest])


def solve_nnls_repeats(
    combinations: np.ndarray, demand: np.ndarray, tolerance: float = _SOLVER_TOLERANCE
) -> dict[int, float]:
    """Fit repeat counts to ``demand`` by non-negative least squares. Return them by column index, omitting zeros.

    Uses the Lawson-Hanson active-set method. At most one combination per length is in the basis at a time, so the
    inverse Gram matrix is small, and is updated incrementally as combinations enter and leave.
    """
    size = len(demand)
    basis, repeats, gram_inverse = (
        np.full(size, -1),
        np.zeros(size),
        np.zeros((size, size)),
    )

    def apply_rank_one_update(vector: np.ndarray, factor: float) -> None:
        nonzero = np.flatnonzero(np.abs(vector) > _EPSILON)
        gram_inverse[nonzero] += np.outer(vector[nonzero] * factor, vector)

    for _ in range(_STEPS_PER_LENGTH * size):
        lengths = combinations[:, basis] * (basis >= 0)
        residual = demand - np.bincount(
            lengths.ravel(), np.tile(repeats, len(lengths)), size
        )
        residual[0] = 0
        gains = residual.take(combinations).sum(axis=0)
        best, slot = gains.argmax(), basis.argmin()
        piece_counts = np.bincount(combinations[:, best], minlength=size)
        piece_counts[0] = 0
        gram_column = piece_counts[lengths].sum(axis=0)
        direction = -gram_column[gram_column > 0] @ gram_inverse[gram_column > 0]
        schur_complement = piece_counts @ piece_counts + gram_column @ direction
        if gains[best] <= tolerance or schur_complement <= _EPSILON:
            break

        basis[slot], direction[slot] = best, 1
        apply_rank_one_update(direction, 1 / schur_complement)
        target = repeats + direction * gains[best] / schur_complement
        while len(negative := np.flatnonzero(target < -_EPSILON)):
            step_sizes = repeats[negative] / (repeats[negative] - target[negative])
            slot = negative[step_sizes.argmin()]
            repeats += step_sizes.min() * (target - repeats)
            leaving_row = gram_inverse[slot].copy()
            target -= leaving_row * target[slot] / leaving_row[slot]
            apply_rank_one_update(leaving_row, -1 / leaving_row[slot])
            basis[slot] = -1
            gram_inverse[slot] = gram_inverse[:, slot] = repeats[slot] = target[
                slot
            ] = 0
        repeats = np.maximum(target, 0)
    return {
        index: count
        for index, count in zip(basis.tolist(), repeats.tolist())
        if index >= 0
    }


def best_fit_decreasing(counts: list[int], capacity: int) -> list[PackingPattern]:
    """Pack a length histogram by best-fit decreasing: longest first, each piece into the fullest window it fits."""
    by_space: list[list[PackingPattern]] = [[] for _ in range(capacity)] + [
        [PackingPattern(Counter(), sum(counts))]
    ]
    for length in range(capacity, 0, -1):
        remaining = counts[length]
        while remaining:
            free_space = next(
                space for space in range(length, capacity + 1) if by_space[space]
            )
            contents, repeats = by_space[free_space].pop()
            per_window = min(free_space // length, remaining)
            filled = min(repeats, remaining // per_window)
            if filled < repeats:
                by_space[free_space].append(PackingPattern(contents, repeats - filled))
            by_space[free_space - per_window * length].append(
                PackingPattern(contents + Counter({length: per_window}), filled)
            )
            remaining -= per_window * filled
    return [pattern for patterns in by_space[:capacity] for pattern in patterns]
