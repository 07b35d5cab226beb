"""Key lookups return the same rows with a broadcast join, a Bloom filter or a regular join."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, sha2, unhex

from lakeload.llm.sieve import BloomFilterLookup
from lakeload.session import override_session_settings, create_literal_df

ROWS = [
    (key, f"text {key}", "own")
    for key in (*range(-50, 1500), 3, 3, 4, 4, None, None, 2**63 - 1, -(2**63))
]
LOOKUP_KEYS = [*range(-48, 1500, 3), None, 9000]
JOIN_STRATEGIES = pytest.mark.parametrize(
    "max_broadcast",
    [1000, 100, 5, 1],
    ids=["broadcast", "filter", "full filter", "join"],
)


@pytest.fixture
def rows(spark):
    return create_literal_df(spark, ROWS, "doc_id bigint, text string, _block string")


def collect_row_counts(df):
    return Counter(map(tuple, df.collect()))


@JOIN_STRATEGIES
def test_each_join_strategy_splits_matched_and_unmatched_rows(
    spark, rows, max_broadcast
):
    lookup_df = create_literal_df(
        spark, [(key, 1) for key in LOOKUP_KEYS], "doc_id int, label int"
    )
    lookup = BloomFilterLookup(lookup_df, "doc_id", max_broadcast)
    non_null_keys = set(LOOKUP_KEYS) - {None}
    assert collect_row_counts(lookup.matched(rows)) == Counter(
        (*row, 1) for row in ROWS if row[0] in non_null_keys
    )
    assert collect_row_counts(lookup.unmatched(rows)) == Counter(
        row for row in ROWS if row[0] not in non_null_keys
    )


def test_self_join_on_digest_key(rows):
    rows = rows.withColumn("digest", unhex(sha2("text", 256)))
    lookup = BloomFilterLookup(
        rows.where("doc_id >= 0").select("digest").distinct(),
        "digest",
        max_broadcast=100,
    )
    assert Counter(row.doc_id for row in lookup.unmatched(rows).collect()) == Counter(
        key for key, *_ in ROWS if key is None or key < 0
    )


def test_empty_tables(rows):
    empty_lookup = BloomFilterLookup(rows.select("doc_id").limit(0), "doc_id")
    assert empty_lookup.matched(rows).isEmpty()
    assert collect_row_counts(empty_lookup.unmatched(rows)) == Counter(ROWS)
    full_lookup = BloomFilterLookup(
        rows.select("doc_id").distinct(), "doc_id", max_broadcast=100
    )
    assert full_lookup.matched(rows.limit(0)).isEmpty()
    assert full_lookup.unmatched(rows.limit(0)).isEmpty()


def count_shuffled_text_rows(plan) -> int:
    """Count the shuffle records written by an executed plan's exchanges that include the ``text`` column."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_text_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_text_rows(plan.plan())
    shuffles_text = plan.nodeName() == "Exchange" and "text" in list(
        plan.schema().fieldNames()
    )
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value() if shuffles_text else 0
    )
    return records_written + sum(
        count_shuffled_text_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


@pytest.mark.parametrize(
    "side", [BloomFilterLookup.matched, BloomFilterLookup.unmatched]
)
def test_bloom_filter_avoids_shuffling_most_unmatched_rows(spark, side):
    docs = spark.range(100_000).select(
        col("id").alias("doc_id"), col("id").cast("string").alias("text")
    )
    lookup = BloomFilterLookup(
        spark.range(0, 100_000, 20).toDF("doc_id"), "doc_id", max_broadcast=1000
    )
    with override_session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        result = side(lookup, docs)
        result.collect()
    assert (
        5000
        <= count_shuffled_text_rows(result._jdf.queryExecution().executedPlan())
        < 5300
    )
