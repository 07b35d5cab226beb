"""Check full-table reports against the brute-force reference implementations from the other test modules."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from lakeload.llm import queries
from lakeload.llm.shingles import ShingleSimilarity
from tests.compare import assert_rows, read_table_records
from tests.llm.test_near_duplicates import brute_force_duplicate_groups
from tests.llm.test_pii import BASELINE_DETECTORS
from tests.llm.test_quality import METRIC_COLUMNS, compute_expected_metrics
from tests.llm.test_repeated_passages import brute_force_repeated_passages


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    return dict(
        sorted(
            (row["doc_id"], row["text"] or "")
            for row in read_table_records(data_dir, "documents")
        )
    )


@pytest.fixture(scope="module")
def labels(data_dir) -> dict[int, dict]:
    return {row["doc_id"]: row for row in read_table_records(data_dir, "labels")}


def test_shard_sizes_are_balanced(spark, data_dir, texts):
    shard_sizes = dict(
        queries.balanced_shards(spark, data_dir).groupBy("shard").sum("size").collect()
    )
    group_sizes = [
        (len(text.encode()) + 1) * count
        for text, count in Counter(texts.values()).items()
    ]
    assert sorted(shard_sizes) == list(range(16)) and sum(shard_sizes.values()) == sum(
        group_sizes
    )
    assert max(shard_sizes.values()) <= sum(group_sizes) / 16 + max(group_sizes)


def test_held_out_toxicity_f1_meets_threshold(spark, data_dir, labels):
    scored = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    confusion = Counter(
        (row.predicted, labels.get(row.doc_id, {}).get("toxic"))
        for row in scored
        if row.held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        >= 0.7
    )


def test_pii_counts_and_digests_match_baseline(spark, data_dir, texts):
    def summarize_spans(text):
        matches = [
            (kind, match)
            for kind, (pattern, _) in BASELINE_DETECTORS.items()
            for match in re.finditer(pattern, text)
        ]
        serialized = ",".join(
            f"{kind}:{m.start()}:{m.end()}"
            for kind, m in matches
            if BASELINE_DETECTORS[kind][1](m[0])
        )
        return (
            *map(serialized.count, BASELINE_DETECTORS),
            hashlib.sha256(serialized.encode()).hexdigest(),
        )

    actual = queries.personal_data_spans(spark, data_dir).drop("spans")
    assert_rows(
        actual, [(doc_id, *summarize_spans(text)) for doc_id, text in texts.items()]
    )


def test_near_duplicate_groups(spark, data_dir, texts):
    assert_rows(
        queries.near_duplicate_groups(spark, data_dir),
        brute_force_duplicate_groups(texts.items(), ShingleSimilarity()),
    )


def test_secret_counts_match_token_assignments(spark, data_dir, texts):
    expected = [
        (doc_id, len(re.findall('token = "[0-9a-f]{40}', text)))
        for doc_id, text in texts.items()
    ]
    assert_rows(
        queries.secret_findings(spark, data_dir).select("doc_id", "n_secrets"), expected
    )


def test_token_files_and_packing_preserve_all_tokens(spark, data_dir, texts, ids_of):
    encoded = [np.array(ids_of(text), "<u4") for text in texts.values()]
    lengths = list(map(len, encoded))
    expected = zip(
        texts, np.cumsum([0, *lengths]).tolist(), lengths, map(zlib.crc32, encoded)
    )
    assert_rows(queries.token_file_round_trip(spark, data_dir), expected)

    seq_lengths = dict(
        queries.packed_pieces(spark, data_dir)
        .groupBy("sequence_id")
        .sum("length")
        .collect()
    )
    assert max(seq_lengths.values()) == 1024 and sum(seq_lengths.values()) == sum(
        lengths
    ) > 0.99 * 1024 * len(seq_lengths)


def test_quality_report_agrees_with_labels(spark, data_dir, texts, labels):
    report = queries.quality_report(spark, data_dir)
    assert_rows(
        report.select("doc_id", *METRIC_COLUMNS),
        [(doc_id, *compute_expected_metrics(text)) for doc_id, text in texts.items()],
    )
    base_passed_rows = report.where("NOT base_failed").collect()
    confusion = Counter(
        (row.kept, labels.get(row.doc_id, {}).get("quality"))
        for row in base_passed_rows
    )
    assert confusion[True, 0] + confusion[False, 1] <= 0.02 * confusion[True, 1]


def test_detects_verbatim_benchmark_leaks(spark, data_dir, texts):
    items = {
        row["item_id"]: row["text"] for row in read_table_records(data_dir, "benchmark")
    }
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    }
    detected = {
        (row.doc_id, row.item_id)
        for row in queries.benchmark_leaks(spark, data_dir).collect()
    }
    assert exact_matches <= detected and len(detected) <= 1.2 * len(exact_matches)


def test_repeated_passages(spark, data_dir, texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force_repeated_passages(
            texts.items(), 50
        )
    ]
    assert_rows(queries.repeated_passage_report(spark, data_dir), expected)
