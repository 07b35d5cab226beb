import random

import numpy as np
import pytest

from lakeload.llm import myers
from lakeload.llm.decontamination import (
    PieceIndex,
    MatchTolerance,
    drop_contaminated,
    find_contamination,
    normalize_text,
)
from tests.compare import assert_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_prose

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_substring_distance(pattern, text):
    """Return the minimum edit distance from ``pattern`` to any substring of ``text`` using dynamic programming."""
    code_points = np.array(list(map(ord, text)))
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - positions) + positions
    return int(row.min())


def add_typos(rng, text, num_edits):
    """The text with typing errors, made up for the test."""
    for _ in range(num_edits):
        index = rng.randrange(len(text))
        text = (
            text[:index] + rng.choice(["", "é", "z" + text[index]]) + text[index + 1 :]
        )
    return text


def test_myers_edit_distance_matches_reference():
    rng = random.Random(1)
    pairs = [
        ["".join(rng.choices("abc", k=size)) for size in (length, 90)]
        for length in range(1, 130)
    ]
    expected = [reference_substring_distance(*pair) for pair in pairs]
    assert [myers.min_edit_distance(*pair) for pair in pairs] == expected
    masks = [
        [myers.build_position_masks(pattern).get(char, 0) for char in text]
        for pattern, text in pairs[:64]
    ]
    assert (
        myers.batch_min_edit_distances(
            np.array(masks, np.uint64).T, np.arange(1, 65)
        ).tolist()
        == expected[:64]
    )


@pytest.mark.parametrize("edit_percent", [0, 3, 10, 30])
def test_search_finds_all_matches_within_edit_tolerance(edit_percent):
    rng = random.Random(2)
    tolerance = MatchTolerance(edit_percent)
    items = [generate_prose(rng, rng.randint(6, 30)) for _ in range(6)] + ["ab " * 20]
    typo_cases = [
        (item, rng.randint(0, tolerance.edits(item) + 3))
        for item in items
        for _ in range(25)
    ]
    texts = [
        add_typos(rng, *case).join(
            generate_prose(rng, rng.choice([0, 8])) for _ in range(2)
        )
        for case in typo_cases
    ]
    expected = {
        (text_index, item_index): distance
        for text_index, text in enumerate(map(normalize_text, texts))
        for item_index, item in enumerate(map(normalize_text, items))
        if (distance := reference_substring_distance(item, text))
        <= tolerance.edits(item)
    }
    assert len(expected) > 15 and PieceIndex(items, tolerance).search(texts) == expected


@pytest.mark.parametrize("block_chars", [2_000_000, 400])
def test_contaminated_documents_are_reported_and_dropped(spark, frame, block_chars):
    rng = random.Random(3)
    item_a = generate_prose(rng, 30)
    item_b = generate_prose(rng, 20)
    benchmark_df = frame(
        BENCHMARK_SCHEMA,
        [(1, item_a), (1, item_a), (None, item_b), (3, None), (4, " "), (5, "ba")],
    )
    contaminated_rows = [
        (1, generate_prose(rng, 20_000) + item_a.upper().replace(" ", "\n ")),
        (None, f"{item_a[:50]}#{item_a[51:]} {item_b} {item_b}"),
    ]
    clean_rows = [(2, item_a[:100]), *make_edge_case_rows()]
    docs_df = documents(spark, contaminated_rows + clean_rows)
    matches_df = find_contamination(docs_df, benchmark_df, block_chars=block_chars)
    assert_rows(
        matches_df,
        [
            (1, 1, 0, len(item_a)),
            (None, 1, 1, len(item_a)),
            (None, None, 0, len(item_b)),
        ],
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_empty_corpus_or_benchmark_returns_no_matches(spark, frame):
    assert find_contamination(
        documents(spark, []), frame(BENCHMARK_SCHEMA, [(1, "x" * 30)])
    ).isEmpty()
    assert find_contamination(
        documents(spark, [(1, "x" * 30)]), frame(BENCHMARK_SCHEMA)
    ).isEmpty()
