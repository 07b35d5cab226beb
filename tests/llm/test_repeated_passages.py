import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from lakeload.llm.arrays import from_binary
from lakeload.llm.prefix_free import parse, rolling_hashes, argsort_suffixes
from lakeload.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_prose,
    replace_random_words,
)


def brute_force_repeated_passages(rows, min_bytes):
    ranked = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, raw in sorted(ranked, key=lambda row: row[1]):
        for start in range(len(raw) - min_bytes + 1):
            min_rank_by_window.setdefault(raw[start : start + min_bytes], rank)
    for doc_id, rank, raw in ranked:
        duplicate_mask = bytearray(len(raw))
        for start in range(len(raw) - min_bytes + 1):
            if min_rank_by_window[raw[start : start + min_bytes]] < rank:
                duplicate_mask[start : start + min_bytes] = b"x" * min_bytes
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(raw, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(raw), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], kept_bytes


def make_repetitive_corpus():
    rng = random.Random(1)
    passage = generate_prose(rng, 30)
    source = generate_prose(rng, 300)
    repeat_unit = generate_prose(rng, 12)
    texts = [
        f"{generate_prose(rng, rng.randint(0, 9))}{passage}{generate_prose(rng, rng.randint(0, 9))}"
        for _ in range(150)
    ]
    texts += [
        replace_random_words(rng, source, rng.randint(0, 40)) for _ in range(20)
    ] + [source] * 40
    texts += [
        f"<{source[start : start + size]}>"
        for start in range(0, 600, 60)
        for size in range(44, 52)
    ]
    texts += [
        source[700:760] + source[900:960],
        "a" * 49,
        "a" * 50,
        "ha ho " * 30,
        "short",
        "short",
    ]
    texts += [repeat_unit[start:] + repeat_unit * 4 for start in range(5)]
    rng.shuffle(texts)
    return list(enumerate(texts)) + make_edge_case_rows()


def test_rolling_hashes_are_position_independent():
    hashes = rolling_hashes(np.frombuffer(b"abcdefg" * 20_000, np.uint8), 25)
    assert (hashes[7:] == hashes[:-7]).all() and len(set(hashes[:7])) == 7


@pytest.mark.parametrize(
    "trigger_bytes, phrase_bytes", [(1, 2), (2, 3), (4, 12), (3, 1), (4, 10**9)]
)
def test_argsort_suffixes_matches_naive_sort(trigger_bytes, phrase_bytes):
    rng = random.Random(2)
    for _ in range(30):
        fragments = [
            bytes(rng.choices(b"ab\x00\xff", k=rng.randint(1, 12))) for _ in range(4)
        ]
        texts = [
            b"".join(rng.choices(fragments, k=rng.randint(1, 30)))
            for _ in range(rng.randint(1, 6))
        ]
        content, offsets = from_binary(pa.array(texts))
        suffixes = [text[start:] for text in texts for start in range(len(text))]
        order = argsort_suffixes(
            content, offsets, np.arange(len(content)), trigger_bytes, phrase_bytes
        )
        assert [suffixes[index] for index in order] == sorted(suffixes)


def test_repetitive_text_has_a_small_dictionary():
    rng = random.Random(3)
    original = generate_prose(rng, 500)
    content, offsets = from_binary(
        pa.array([replace_random_words(rng, original, 2) for _ in range(200)])
    )
    assert len(parse(content, offsets, 4, 12).dictionary) < len(content) / 20


@pytest.mark.parametrize(
    "min_bytes, division",
    [(50, {}), (50, {"chunk_bytes": 8000}), (7, {"chunk_bytes": 50_000})],
)
def test_passage_removal_matches_brute_force(spark, min_bytes, division):
    rows = make_repetitive_corpus()
    result = remove_repeated_passages(
        documents(spark, rows), min_bytes, **division
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    ]
    assert sorted(actual, key=str) == sorted(
        brute_force_repeated_passages(rows, min_bytes), key=str
    )


def test_passage_in_every_chunk_does_not_overflow_bucket(spark):
    rows = [(n, f"{n:03}" + "|One passage." * (n % 3 == 1)) for n in range(450)]
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows), 13, chunk_bytes=300
    ).select("doc_id", "kept")
    assert dict(deduplicated_df.collect()) == {
        doc_id: kept_bytes
        for doc_id, _, _, kept_bytes in brute_force_repeated_passages(rows, 13)
    }


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert remove_repeated_passages(documents(spark, rows)).collect() == [
        (1, 0, [], b"")
    ] * len(rows)
