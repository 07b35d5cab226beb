"""Test physical plans for predicate pushdown, column pruning and shuffle counts."""

import re

import pytest

from lakeload.bank import extracts, feeds, history, monitoring, privacy
from lakeload.bank.tables import (
    DEVICES,
    REQUESTS,
    RUN_DATE,
    open_tables,
    build_table_plan,
)
from lakeload.operators.conform import conform
from lakeload.operators.extract import filter_by_run_window
from lakeload.session import override_session_settings
from lakeload.storage.tables import Table
from tests.support import get_explain_output


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", get_explain_output(df, "simple")))


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with override_session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.mark.parametrize("spec", [REQUESTS, DEVICES], ids=lambda spec: spec.table)
def test_extract_pushes_down_filters_and_prunes_columns_without_shuffle(
    spark, data_dir, spec
):
    tables = open_tables(spark, data_dir)
    staged_df = conform(
        filter_by_run_window(tables[spec.table], spec.date_column, RUN_DATE),
        build_table_plan(tables, spec),
    )
    plan = get_explain_output(staged_df)
    assert f"GreaterThanOrEqual({spec.date_column}" in plan
    assert f"LessThan({spec.date_column}" in plan
    assert "log_data" not in plan
    assert count_shuffles(staged_df) == 0


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (extracts.since_extract, 0),
        (extracts.source_zone_extract, 0),
        (monitoring.late_rows_missed, 0),
        (feeds.feed_preview, 0),
        (history.latest_state, 1),
        (history.state_as_of, 1),
        (history.column_change_feed, 1),
        (privacy.key_coverage_audit, 1),
        (privacy.lake_decrypt, 2),
        (history.source_lake_reconcile, 2),
    ],
)
def test_shuffle_count(spark, data_dir, job, expected):
    assert count_shuffles(job(spark, data_dir)) == expected


def test_expensive_expressions_are_not_duplicated(spark, data_dir):
    # Each payload is parsed twice: once for string fields and once for numeric fields.
    assert (
        get_explain_output(feeds.feed_preview(spark, data_dir)).count("from_json(") == 2
    )
    assert (
        get_explain_output(privacy.lake_decrypt(spark, data_dir)).count("aesDecrypt")
        == 2
    )


def test_merge_does_not_shuffle_target_table(spark, lake, monkeypatch):
    table = lake.current("current", "id", buckets=4)
    written_dfs = []
    df = spark.range(100).selectExpr("id", "id AS value")
    table.publish(df)
    monkeypatch.setattr(
        Table, "overwrite", lambda _, merged_df: written_dfs.append(merged_df)
    )
    table.merge(df, lambda old, new: new)
    assert count_shuffles(written_dfs[0]) == 1
