"""Test that skew-aware operators match their standard equivalents and split hot keys across partitions."""

import random
from bisect import bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, last, lead, lit, row_number

from lakeload.operators import capping
from lakeload.operators.skew import hot_keys, skew_aware_join
from lakeload.operators.timeline import (
    KeyedWindow,
    as_of_join,
    last_non_null,
    lead_struct,
    position,
    previous_row,
)
from tests.compare import assert_rows, records
from tests.support import at

ROW_COUNT = 12_000


@pytest.fixture(scope="module")
def events():
    """Skewed events: a third have key 1, half of those with the same timestamp. Key 2 and the null key are also hot."""
    rng = random.Random(7)
    rows = []
    for event_id in range(ROW_COUNT):
        key = rng.choices([1, 2, None, rng.randrange(3, 900)], [33, 20, 20, 27])[0]
        ts = (
            at(10)
            if key == 1 and event_id % 2
            else at(1) + timedelta(seconds=rng.randrange(2_000_000))
        )
        value = rng.choices([None, "a", "b"], [98, 1, 1])[0]
        rows.append((event_id, key, None if event_id % 50 == 0 else ts, value))
    return rows


@pytest.fixture(scope="module")
def event_frame(frame, events):
    return frame(
        "id bigint, key bigint, moment timestamp, value string", events
    ).checkpoint()


def test_detects_hot_keys(event_frame):
    assert set(hot_keys(event_frame, "key")) == {1, 2, None}
    assert hot_keys(event_frame, "id") == []
    assert hot_keys(event_frame.limit(0), "key") == []


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", [None, [1], [None]])
def test_skew_aware_join_matches_standard_join(frame, event_frame, how, hot):
    lookup_df = frame(
        "key bigint, label string", [(1, "one"), (5, "five"), (None, "none")]
    )
    expected = [
        row.values() for row in records(event_frame.join(lookup_df, "key", how))
    ]
    assert_rows(skew_aware_join(event_frame, lookup_df, "key", how, hot), expected)


def test_keyed_window_matches_standard_window(event_frame):
    keyed_window = KeyedWindow.of(event_frame, "key", ["moment", "id"])
    measures = {"before": previous_row("id"), "after": lead_struct("id")}
    measures |= {"known": last_non_null("value"), "place": position()}
    window = Window.partitionBy("key").orderBy("moment", "id")
    last_value = last("value", True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_columns = [
        "id",
        lag("id").over(window),
        lead("id").over(window),
        last_value,
        row_number().over(window),
    ]
    for predicate in (lit(True), col("id") % 997 == 0):
        annotated_df = keyed_window.where(predicate).annotate(measures).rows
        result_df = annotated_df.select(
            "id",
            col("before.id").alias("b"),
            col("after.id").alias("a"),
            "known",
            "place",
        )
        assert_rows(
            result_df,
            [
                row.values()
                for row in records(
                    event_frame.where(predicate).select(*expected_columns)
                )
            ],
        )


def test_hot_keys_are_split_across_window_partitions(event_frame):
    sliced_df = KeyedWindow.of(event_frame, "key", ["moment", "id"]).sliced_rows
    assert (
        sliced_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < ROW_COUNT / 5
    )


def test_slice_boundaries_can_split_rows_with_equal_timestamps(spark):
    df = spark.range(ROW_COUNT).withColumns(
        {"key": lit(1), "moment": lit(at(10, 1, 2, 3, 456789))}
    )
    sliced_df = KeyedWindow.of(df, "key", ["moment", "id"]).sliced_rows
    assert (
        sliced_df.groupBy("_slice").count().agg(F.max("count")).first()[0]
        < ROW_COUNT / 5
    )


def test_as_of_join_matches_binary_search(frame, events, event_frame):
    rng = random.Random(8)
    versions = [
        (version_id, rng.choice([2, None, *range(3, 9)]), at(rng.randrange(2, 25)))
        for version_id in range(200)
    ]
    versions += [(900, 1, at(3)), (901, 1, at(10)), (902, 1, at(10)), (903, 1, None)]
    versions_by_key = defaultdict(list)
    for ts, version_id, key in sorted(
        (ts, version_id, key) for version_id, key, ts in versions if key and ts
    ):
        versions_by_key[key].append((ts, version_id))

    def find_version_as_of(key, ts):
        index = bisect_right(versions_by_key[key], (ts, float("inf"))) if ts else 0
        return versions_by_key[key][index - 1][1] if index else None

    versions_df = frame("id bigint, key bigint, since timestamp", versions)
    joined_df = as_of_join(event_frame, versions_df, "key", "moment", "since", "id")
    assert_rows(
        joined_df.select("id", "moment", col("version.id").alias("version")),
        [
            (event_id, ts, find_version_as_of(key, ts))
            for event_id, key, ts, _ in events
        ],
    )


@pytest.mark.parametrize("limit", [0, 1, 4500, 5000, ROW_COUNT - 10, ROW_COUNT])
def test_cap_rows_keeps_first_rows_in_sort_order(
    events, event_frame, limit, monkeypatch, caplog
):
    monkeypatch.setattr(capping, "RANKED_AT_ONCE", 500)
    pairs = [(ts, key) for _, key, ts, _ in events]
    sorted_pairs = sorted(
        pairs, key=lambda pair: [(value is None, value or 0) for value in pair]
    )
    capped_df = capping.cap_rows(
        event_frame.select("moment", "key"), limit, ["moment", "key"]
    )
    assert_rows(
        capped_df, [(*pair, ROW_COUNT - limit) for pair in sorted_pairs[:limit]]
    )
    assert ("behind" in caplog.text) == (limit < ROW_COUNT)
