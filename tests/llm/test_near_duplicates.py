import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeload.llm.arrays import lengths_to_offsets
from lakeload.llm.chunks import ChunkedCorpus
from lakeload.llm.divide_skip import divide_skip, build_inverted_lists
from lakeload.llm.near_duplicates import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from lakeload.llm.shingles import ShingleSimilarity
from tests.compare import assert_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_prose,
    replace_random_words,
    words,
)


def shingles(text, size):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def brute_force_duplicate_groups(rows, similarity):
    shingle_sets = [(doc_id, shingles(text, similarity.words)) for doc_id, text in rows]
    component_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (a, shingles_a), (b, shingles_b) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        overlap = len(shingles_a & shingles_b)
        if component_ids[a] != component_ids[
            b
        ] and 100 * overlap >= similarity.percent * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                doc_id: min_id if component == max_id else component
                for doc_id, component in component_ids.items()
            }
    return [
        (doc_id, len(doc_shingles), component_ids[doc_id])
        for doc_id, doc_shingles in shingle_sets
    ]


def make_near_duplicate_corpus():
    """Return rows with near-threshold clusters, a similarity chain, templated texts, a shared prefix and tiny texts."""
    rng = random.Random(1)
    originals = [generate_prose(rng, rng.randint(40, 150)) for _ in range(12)]
    texts = [
        replace_random_words(rng, text, rng.randint(0, 4))
        for text in originals
        for _ in range(rng.choice([1, 2, 30]))
    ]
    chain_words = words(rng, 400)
    template = generate_prose(rng, 60)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        f"{template} {' '.join(words(rng, rng.randint(5, 25)))}" for _ in range(60)
    ]
    texts += [
        f"The same nine words open each of these texts. {generate_prose(rng, rng.randint(0, 9))}"
        for _ in range(40)
    ]
    texts += [
        "Hello  World",
        "hello\tworld\n",
        "hello world again",
        "É",
        "é",
        "a b c d e f g",
        "a b c d e f g h",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts)) + make_edge_case_rows()


def test_divide_skip_matches_brute_force():
    rng = random.Random(2)
    for _ in range(60):
        sets = [
            {int(rng.expovariate(0.08)) for _ in range(rng.randint(1, 40))}
            for _ in range(30)
        ]
        flattened = np.array([element for elements in sets for element in elements])
        for query_id, inverted_lists in enumerate(
            build_inverted_lists(
                flattened, lengths_to_offsets(np.array(list(map(len, sets))))
            )
        ):
            threshold = rng.randint(1, 15)
            candidate_mask = bytearray(
                set_id != query_id and rng.random() < 0.8 for set_id in range(len(sets))
            )
            overlaps = [
                (set_id, len(elements & sets[query_id]))
                for set_id, elements in enumerate(sets)
                if candidate_mask[set_id]
            ]
            assert list(divide_skip(inverted_lists, threshold, candidate_mask)) == [
                pair for pair in overlaps if pair[1] >= threshold
            ]


@pytest.mark.parametrize(
    "similarity, division",
    [
        (ShingleSimilarity(), {}),
        (ShingleSimilarity(), {"chunk_bytes": 8000, "tile_weight": 12_000}),
        (ShingleSimilarity(words=2, percent=50), {"tile_weight": 30_000}),
    ],
)
def test_similar_groups_match_brute_force(spark, similarity, division):
    rows = make_near_duplicate_corpus()
    assert_rows(
        find_similar_groups(documents(spark, rows), similarity, **division),
        brute_force_duplicate_groups(rows, similarity),
    )


@pytest.mark.parametrize("division", [{}, {"chunk_bytes": 8000, "tile_weight": 80_000}])
def test_similar_pairs_match_brute_force(spark, division):
    rows = [(doc_id, text or "") for doc_id, text in make_near_duplicate_corpus()]
    min_id_by_text = {
        text: doc_id
        for doc_id, text in sorted(
            (row for row in rows if row[0] is not None), reverse=True
        )
    }
    shingle_sets = [
        (doc_id, shingles(text, 5)) for text, doc_id in min_id_by_text.items()
    ]
    pair_stats = [
        (*sorted((a, b)), len(x & y), len(x) + len(y) - len(x & y))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
    ]
    pairs_df, membership_df = find_similar_pairs(
        documents(spark, make_near_duplicate_corpus()), **division
    )
    assert_rows(
        pairs_df,
        [
            (a, b, overlap, union)
            for a, b, overlap, union in pair_stats
            if 4 * overlap >= 3 * union > 0
        ],
    )
    assert_rows(
        membership_df, [(doc_id, min_id_by_text.get(text)) for doc_id, text in rows]
    )


def test_groups_large_clusters_of_exact_and_near_duplicates(spark):
    rng = random.Random(3)
    duplicate_text = generate_prose(rng, 80)
    base_text = generate_prose(rng, 80)
    rows = [
        (
            n,
            [
                duplicate_text,
                replace_random_words(rng, base_text, 1),
                generate_prose(rng, 20),
            ][n % 3],
        )
        for n in range(9000)
    ]
    groups_df = find_similar_groups(documents(spark, rows), chunk_bytes=100_000).select(
        "doc_id", "component_id"
    )
    assert_rows(groups_df, [(n, n if n % 3 == 2 else n % 3) for n in range(9000)])


def test_oversized_duplicate_groups_are_split_across_chunks(spark):
    rows = [(n, "hot " * 50 if n % 3 == 0 else f"{n} " * 40) for n in range(6000)]
    corpus = ChunkedCorpus.of(documents(spark, rows), chunk_bytes=20_000)
    assert (
        corpus.rows.groupBy("chunk").count().agg(F.max("count")).first()[0]
        < 5 * 6000 / corpus.count
    )


def test_every_chunk_receives_global_counts(spark):
    def parse_numbers(chunk):
        return np.array(
            [int(text.split()[0]) for text in chunk.texts.to_pylist()], np.uint64
        )

    def hash_numbers(chunk):
        return parse_numbers(chunk) * np.uint64(0x9E3779B97F4A7C15)

    def build_count_table(chunk, lookup_counts):
        return pa.table(
            {
                "number": parse_numbers(chunk).astype(np.int64),
                "count": lookup_counts(hash_numbers(chunk)),
            }
        )

    counts = Counter(int(n**0.9) if n % 3 else 7 for n in range(500))
    rows = [(n, f"{number} {n}") for n, number in enumerate(counts.elements())]
    corpus = ChunkedCorpus.of(documents(spark, rows), chunk_bytes=200)
    result = corpus.apply_with_counts(
        hash_numbers, build_count_table, "number bigint, count bigint", max_count=20
    )
    assert_rows(
        result, [(number, min(counts[number], 20)) for number in counts.elements()]
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_prose(random.Random(4), 100)
    rows = [
        (3, text),
        (1, text + " More."),
        (2, text),
        (4, "b"),
        (4, "b"),
        (4, "a"),
        (None, text),
        (5, None),
        (6, ""),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [rows[1], (4, "a"), (None, text), (5, None), (6, "")],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_corpus_and_null_text(spark, rows):
    assert_rows(find_similar_groups(documents(spark, rows)), [(1, 0, 1)] * len(rows))
    pairs_df, membership_df = find_similar_pairs(documents(spark, rows))
    assert pairs_df.isEmpty()
    assert_rows(membership_df, [(1, 1)] * len(rows))
