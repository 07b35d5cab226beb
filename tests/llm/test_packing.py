import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest

from lakeload.llm.pack_plan import (
    best_fit_decreasing,
    exact_fit_combinations,
    solve_nnls_repeats,
    plan_windows,
)
from lakeload.llm.packing import pack_documents
from tests.compare import assert_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_prose


def test_exact_fit_combinations_match_brute_force():
    expected = {
        lengths
        for lengths in combinations_with_replacement(range(20, -1, -1), 3)
        if sum(lengths) == 20
    }
    assert sorted(map(tuple, exact_fit_combinations(20).T.tolist())) == sorted(expected)


@pytest.mark.parametrize("seed", range(5))
def test_nnls_solver_converges_to_optimum(seed):
    combinations = exact_fit_combinations(48)
    demand = np.random.default_rng(seed).integers(0, 100, 49) * (
        np.arange(49) > seed * 3
    )
    matrix = np.stack(
        [np.bincount(column, minlength=49)[1:] for column in combinations.T], axis=1
    )
    solution = solve_nnls_repeats(combinations, demand, tolerance=1e-7)
    repeats = np.bincount(list(solution), list(solution.values()), matrix.shape[1])
    neg_gradient = matrix.T @ (demand[1:] - matrix @ repeats)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-5
        and np.abs(neg_gradient * repeats).max() < 1e-4
    )


def test_plan_covers_length_histogram_exactly():
    rng = random.Random(1)
    for _ in range(200):
        capacity = rng.randint(1, 40)
        histogram = {
            rng.randint(1, capacity): rng.choice([1, 2, 9, 10**9])
            for _ in range(rng.randint(0, 20))
        }
        packed_counts = Counter()
        for contents, repeats in plan_windows(histogram, capacity):
            assert (
                repeats > 0
                and 0
                < sum(length * count for length, count in contents.items())
                <= capacity
            )
            packed_counts.update(
                {length: count * repeats for length, count in contents.items()}
            )
        assert packed_counts == histogram


def test_least_squares_outperforms_greedy_packing():
    histogram = {40: 1000, 30: 2000}
    greedy_plan = best_fit_decreasing(
        [histogram.get(length, 0) for length in range(101)], 100
    )
    assert sum(pattern.repeats for pattern in plan_windows(histogram, 100)) == 1000
    assert sum(pattern.repeats for pattern in greedy_plan) == 1167


@pytest.mark.parametrize("window", [128, 1500])
def test_packs_every_token_exactly_once_with_low_padding(
    spark, vocabulary, ids_of, window
):
    rng = random.Random(2)
    rows = [
        (n, "hot" if n % 3 == 0 else generate_prose(rng, rng.randint(1, 300)))
        for n in range(900)
    ] + make_edge_case_rows()
    packing = pack_documents(documents(spark, rows), vocabulary, window)
    sequences = {row.sequence_id: row for row in packing.sequences(pad_id=7).collect()}

    actual_segments = Counter()
    tokens_per_sequence = defaultdict(int)
    for segment in sorted(
        packing.layout().collect(), key=lambda segment: segment.offset
    ):
        assert segment.offset == tokens_per_sequence[segment.sequence_id]
        tokens_per_sequence[segment.sequence_id] += segment.length
        ids = np.frombuffer(sequences[segment.sequence_id].ids, "<u4")[
            segment.offset :
        ][: segment.length]
        assert zlib.crc32(ids) == segment.ids_crc32
        actual_segments[
            segment.doc_id, segment.start, segment.doc_tokens, *ids.tolist()
        ] += 1

    encoded = [(doc_id, ids_of(text)) for doc_id, text in rows]
    splits = [
        (doc_id, start, ids)
        for doc_id, ids in encoded
        for start in range(0, len(ids), window)
    ]
    assert actual_segments == Counter(
        (doc_id, start, len(ids), *ids[start : start + window])
        for doc_id, start, ids in splits
    )
    assert sorted(tokens_per_sequence) == list(range(len(sequences)))
    for sequence_id, num_tokens in tokens_per_sequence.items():
        assert np.frombuffer(sequences[sequence_id].ids, "<u4")[
            num_tokens:
        ].tolist() == [7] * (window - num_tokens)
    assert sum(tokens_per_sequence.values()) > 0.99 * window * len(sequences)


def test_layout_is_independent_of_partitioning(spark, vocabulary):
    docs_df = documents(spark, [(n % 40, "tie " * (n % 9)) for n in range(100)])
    first_df, second_df = (
        pack_documents(docs_df.repartition(num_partitions), vocabulary, 16).layout()
        for num_partitions in (1, 5)
    )
    assert_rows(first_df, second_df.collect())


def test_empty_input_produces_no_sequences(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary).sequences().isEmpty()
