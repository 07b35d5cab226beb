"""Test data quality checks, profiles and audits against hand-computed results. Contacts and keys are synthetic."""

import hashlib
from datetime import date

import pytest
from pyspark.sql import functions as F

from lakeload.plans.schedule import TimeRange
from lakeload.quality import arrivals, checks, encrypted, leaks, profiles, volumes
from tests.compare import assert_rows
from tests.support import at


def test_uniqueness_check_ignores_nulls_and_is_case_sensitive(frame):
    df = frame("code string", zip(["a", "a", "a", "A", "", "", None, None]))
    assert_rows(
        checks.find_duplicate_values(df, "code"), [("code", "a", 3), ("code", "", 2)]
    )


def test_not_null_check_counts_null_like_strings(frame):
    df = frame("id int, name string", enumerate([None, "", "nan\n", "NaN", " "]))
    assert_rows(
        checks.count_nulls(df, ["id", "name"]),
        [("id", 5, 0, 0, True), ("name", 5, 1, 2, False)],
    )
    assert_rows(checks.count_nulls(df.limit(0), ["name"]), [("name", 0, 0, 0, True)])


def test_orphan_check_ignores_null_foreign_keys(frame):
    child_df = frame("owner int", zip([1, 2, 2, None]))
    parent_df = frame("id int", zip([1, 1, None]))
    assert_rows(
        checks.find_orphaned_values(child_df, "owner", parent_df, "id"),
        [("owner", "2", 2)],
    )


def test_profile_counts_values_and_code_points(frame):
    long_prefix = "x" * 100
    df = frame(
        "n int, text string, void date",
        [
            (1, "🙂", None),
            (1, long_prefix + "a", None),
            (None, long_prefix + "b", None),
        ],
    )
    assert_rows(
        profiles.profile_columns(df),
        [
            ("n", 3, 1, 1, 2, None, None),
            ("text", 3, 0, 3, 1, 1, 101),
            ("void", 3, 3, 0, 0, None, None),
        ],
    )


def test_infers_most_frequent_type_of_string_column(frame):
    df = frame(
        "a string, b string",
        [("1", "TRUE"), ("-2\n", "2024-13-45"), ("3.5", None), ("None", "")],
    )
    assert_rows(
        profiles.infer_text_types(df),
        [
            ("a", "INT64", 2, True),
            ("a", "FLOAT64", 1, False),
            ("b", "BOOL", 1, True),
            ("b", "DATE", 1, False),
        ],
    )


def test_cleaning_profile_counts_each_value_in_one_category(frame):
    df = frame(
        "id int, note string",
        enumerate([None, "", "NaT\r\n", "a\nb", "a\x85", " a ", "none", "\t"]),
    )
    assert_rows(profiles.profile_string_cleaning(df), [("note", 1, 2, 2, 3)])


@pytest.fixture
def arrived(frame):
    """Rows changed on 10 January that arrive on time, at the first run, at the second run, and just after it."""
    arrival_times = [None, at(11, 3, 5), at(12, 3, 5), at(12, 3, 5, 0, 1)]
    return frame(
        "changed timestamp, came timestamp",
        [*((at(10, 23), arrival_ts) for arrival_ts in arrival_times), (None, at(1))],
    )


def test_row_arriving_after_last_covering_run_is_missed(arrived):
    assert_rows(
        arrivals.find_missed_rows(arrived, "changed", "came").drop("changed"),
        [(at(12, 3, 5, 0, 1), at(12, 3, 5), "late"), (at(1), None, "no_date")],
    )


def test_longer_lookbacks_capture_more_rows_and_increase_load_volume(arrived):
    assert_rows(
        arrivals.compute_lookback_costs(arrived, "changed", "came", 2),
        [(0, 2, 2, 2), (1, 3, 1, 5), (2, 4, 0, 9)],
    )


def test_version_is_lost_if_superseded_by_extraction_time(frame):
    versions = [
        (1, at(10, 8)),
        (1, at(10, 9)),
        (1, at(11, 3, 5)),
        (2, at(10, 9)),
        (2, at(11, 3, 6)),
    ]
    df = frame("id int, changed timestamp", [*versions, (None, at(10)), (3, None)])
    expected = [(date(2024, 1, 10), 3, 2, 1), (date(2024, 1, 11), 2, 0, 0)]
    assert_rows(arrivals.lost_versions(df, "id", "changed"), expected)


def test_daily_summary_reports_missing_and_repeated_loads(frame):
    loads = [
        (at(2, 3), 1, at(1)),
        (at(4, 3), 1, at(1)),
        (at(4, 3), 2, at(3)),
        (at(4, 9), 2, at(3)),
    ]
    summary_df = volumes.build_daily_load_summary(
        frame("row_loaded_ts timestamp, id int, at timestamp", loads), ["id", "at"]
    )
    assert_rows(
        summary_df.withColumn("load_date", F.day("load_date")),
        [
            (2, 1, 1, 1, "ok", at(1)),
            (3, 0, 0, 0, "missing", at(1)),
            (4, 2, 3, 1, "repeated", at(3)),
        ],
    )


def test_hourly_volume_is_compared_with_previous_week_median(frame):
    baseline_times = [
        at(day, hour)
        for day in range(1, 8)
        for hour in range(4)
        for _ in range(500 if day == 1 else 10)
    ]
    current_times = [
        at(8, hour)
        for hour, row_count in enumerate([4, 5, 20, 21, 30])
        for _ in range(row_count)
    ]
    result_df = volumes.detect_volume_anomalies(
        frame("changed timestamp", zip(baseline_times + current_times)),
        "changed",
        TimeRange(at(8), at(8, 5)),
    )
    assert_rows(
        result_df.drop("hour_start"),
        [
            (4, 10, "low"),
            (5, 10, "normal"),
            (20, 10, "normal"),
            (21, 10, "high"),
            (30, 0, "too_few"),
        ],
    )


def test_key_coverage_reports_missing_duplicate_and_orphaned_keys(frame):
    df = frame(
        "id string, row_loaded_ts timestamp", [(row_id, at(1)) for row_id in "aabbc"]
    )
    key_a, key_b, key_c, key_d = (f"{row_id}#1704067200000000" for row_id in "abcd")
    assert_rows(
        encrypted.check_key_coverage(
            df, frame("key_id string", zip([key_a, key_c, key_c, key_d])), "id"
        ),
        [
            (key_b, 2, 0, "no_key"),
            (key_c, 1, 2, "several_keys"),
            (key_d, 0, 1, "orphan"),
        ],
    )


def test_leaked_contacts_are_counted_without_persisting_guessable_hashes(
    frame, monkeypatch
):
    checkpointed_rows = []
    monkeypatch.setattr(
        leaks, "pin", lambda df: checkpointed_rows.extend(df.collect()) or df
    )
    contacts_df = frame(
        "email string, phone string",
        [(" Ann@Example.com\n", "+100"), ("bo@example.com", None)],
    )
    notes = [
        (1, "ann@example.com, ANN@example.com; bo@example.com (+100)"),
        (2, "joann@example.com +1000"),
        (3, None),
    ]
    leaks_df = leaks.find_leaked_contacts(
        frame("id int, note string", notes), "id", "note", contacts_df
    )
    assert_rows(leaks_df, [(1, "email", 2), (1, "phone", 1)])
    unsalted_hash = hashlib.sha256(b"+100")
    assert checkpointed_rows and not any(
        row.token in (unsalted_hash.digest(), unsalted_hash.hexdigest())
        for row in checkpointed_rows
    )
