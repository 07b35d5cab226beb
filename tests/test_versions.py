"""Test point-in-time state, column changes and reconciliation against manually computed results."""

import hashlib
from datetime import date

import pytest
from pyspark.sql.functions import day

from lakeload.operators import versions
from lakeload.operators.sampling import sample_entities
from tests.compare import assert_rows
from tests.support import at

VERSIONING = versions.Versioning("id", "changed")


@pytest.fixture
def history(frame):
    """Entity 1 is loaded twice unchanged, then changes twice in a day; entity 2 has one late-arriving version."""
    rows = [
        (1, "a", at(1), at(2)),
        (1, "a", at(1), at(3)),
        (1, "b", at(4, 8), at(5)),
        (1, None, at(4, 9), at(6)),
        (2, "x", at(3), at(9)),
    ]
    return frame(
        "id int, status string, changed timestamp, row_loaded_ts timestamp", rows
    )


def test_state_as_of_excludes_rows_loaded_later(history):
    states_df = versions.get_state_as_of(
        history, VERSIONING, [at(1), at(5), at(9)]
    ).select("as_of", "id", "status")
    assert_rows(states_df, [(at(5), 1, "b"), (at(9), 1, None), (at(9), 2, "x")])


def test_daily_snapshots_forward_fill_end_of_day_state(history):
    snapshots_df = versions.build_daily_snapshots(
        history, VERSIONING, date(2024, 1, 2), date(2024, 1, 4)
    )
    expected = [(2, 1, "a"), (3, 1, "a"), (4, 1, None), (3, 2, "x"), (4, 2, "x")]
    assert_rows(snapshots_df.select(day("day"), "id", "status"), expected)


def test_column_changes_include_values_unless_masked(history):
    for masked_columns, value_pairs in [
        ((), [("a", "b"), ("b", None)]),
        (("status",), [(None, None)] * 2),
    ]:
        changes_df = versions.get_column_changes(
            history, VERSIONING, ["status"], masked_columns
        )
        expected = [(at(4, 8), *value_pairs[0]), (at(4, 9), *value_pairs[1])]
        assert_rows(changes_df.select("changed_at", "old_value", "new_value"), expected)


@pytest.mark.parametrize(
    ("snapshot", "findings"),
    [
        (
            [(1, None, at(4, 9)), (3, "new", None)],
            [(2, "deleted_at_source"), (3, "missing_in_lake")],
        ),
        (
            [(1, "c", at(4, 9)), (2, "y", None)],
            [(1, "silent_change"), (2, "date_differs")],
        ),
    ],
)
def test_reconcile_classifies_each_mismatch(frame, history, snapshot, findings):
    source_df = frame("id int, status string, changed timestamp", snapshot)
    assert_rows(
        versions.reconcile(source_df, history, VERSIONING, ["status"]).select(
            "id", "finding"
        ),
        findings,
    )


def test_sampling_selects_all_rows_of_an_entity_by_key_hash(frame):
    ids = [*range(200), *range(200), None]
    expected = [
        (n,)
        for n in ids[:-1]
        if int(hashlib.sha256(b"%d" % n).hexdigest()[:8], 16) % 10 == 0
    ]
    assert len(expected) > 20
    assert_rows(sample_entities(frame("id int", zip(ids)), "id", 10), expected)
