"""Test that chunks stay small and receive the same corpus-wide counts with direct and relayed packet routing."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lakeload.llm import chunks
from lakeload.llm.near_duplicates import find_similar_groups
from lakeload.llm.repeated_passages import remove_repeated_passages
from lakeload.session import create_literal_df
from tests.compare import assert_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def generate_numeric_text(seed: int, count: int, upper_bound: int) -> str:
    return " ".join(
        map(str, random.Random(seed).choices(range(1, upper_bound), k=count))
    )


@pytest.mark.parametrize("max_direct_chunks", [1000, 1], ids=["direct", "relayed"])
def test_counts_are_aggregated_across_chunks(spark, monkeypatch, max_direct_chunks):
    monkeypatch.setattr(chunks, "MAX_DIRECT_CHUNKS", max_direct_chunks)
    texts = [f"0 {generate_numeric_text(seed, 40, 5000)}" for seed in range(150)]
    max_count = 20
    corpus = chunks.ChunkedCorpus.of(
        create_literal_df(spark, enumerate([*texts, "", None]), DOCUMENT_SCHEMA),
        chunk_bytes=1000,
    )

    def parse_words(chunk):
        return np.array(
            [int(word) for text in chunk.texts.to_pylist() for word in text.split()],
            np.int64,
        )

    def hash_words(chunk):
        return parse_words(chunk).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def build_count_table(chunk, lookup_counts):
        return pa.table(
            {"word": parse_words(chunk), "uses": lookup_counts(hash_words(chunk))}
        )

    result = corpus.apply_with_counts(
        hash_words, build_count_table, "word bigint, uses bigint", max_count
    ).collect()
    word_counts = Counter(int(word) for text in texts for word in text.split())
    assert corpus.count > 30
    assert Counter(map(tuple, result)) == {
        (word, min(count, max_count)): count for word, count in word_counts.items()
    }


def test_finds_near_duplicates_and_repeated_passages_with_relay_routing(
    spark, monkeypatch
):
    monkeypatch.setattr(chunks, "MAX_DIRECT_CHUNKS", 1)
    originals = [generate_numeric_text(seed, 80, 10**6) for seed in range(20)]
    docs_df = create_literal_df(
        spark,
        enumerate([*originals, *(f"{text} end" for text in originals), "", None]),
        DOCUMENT_SCHEMA,
    )

    groups = find_similar_groups(docs_df, chunk_bytes=1000).sort("doc_id").collect()
    assert [row.component_id for row in groups] == [*range(20), *range(20), 40, 41]
    deduplicated = (
        remove_repeated_passages(docs_df, chunk_bytes=1000).sort("doc_id").collect()
    )
    assert [row.kept.decode() for row in deduplicated] == [
        *originals,
        *[" end"] * 20,
        "",
        "",
    ]


def test_heavily_duplicated_rows_are_spread_across_chunks_and_preserved(spark):
    hot_text, null_id_text, unique_text = (
        generate_numeric_text(seed, 20, 10**6) for seed in range(3)
    )
    rows = (
        [(5, hot_text)] * 700
        + [(9, hot_text), (1, unique_text)]
        + [(None, null_id_text)] * 501
    )
    docs_df = create_literal_df(spark, rows, DOCUMENT_SCHEMA)
    chunk_bytes = 8000

    chunked_rows = chunks.ChunkedCorpus.of(docs_df, chunk_bytes).rows.collect()
    assert Counter((row.doc_id, row.text) for row in chunked_rows) == Counter(rows)
    assert max(Counter(row.chunk for row in chunked_rows).values()) < 250

    expected_groups = (
        [(5, 16, 5)] * 700 + [(9, 16, 5), (1, 16, 1)] + [(None, 16, None)] * 501
    )
    assert_rows(find_similar_groups(docs_df, chunk_bytes=chunk_bytes), expected_groups)
    deduplicated_df = remove_repeated_passages(docs_df, chunk_bytes=chunk_bytes).select(
        "doc_id", "kept"
    )
    assert_rows(
        deduplicated_df,
        [(doc_id, b"" if doc_id == 9 else text.encode()) for doc_id, text in rows],
    )
