import random
from datetime import date, datetime, timedelta, timezone

import pytest

from lakeload.operators import extract, versions
from lakeload.operators.graph import find_chain_roots, linked_groups
from lakeload.operators.sessions import sessionize
from lakeload.plans.schedule import Schedule
from tests.brute_force import find_connected_components
from tests.compare import assert_rows
from tests.support import at

RUN_DATE = date(2024, 1, 15)
ONE_MICROSECOND = timedelta(microseconds=1)
CHANGE_LOG_SCHEMA = (
    "key string, changed timestamp, row_loaded_ts timestamp, value string"
)
VERSIONING = versions.Versioning("key", "changed")


def test_run_window_boundaries(frame):
    inside = [at(14), at(16) - ONE_MICROSECOND]
    df = frame(
        "changed timestamp", zip([*inside, at(14) - ONE_MICROSECOND, at(16), None])
    )
    assert_rows(extract.filter_by_run_window(df, "changed", RUN_DATE), zip(inside))


def test_window_counts_overlap_and_include_empty_windows(frame):
    df = frame(
        "changed timestamp",
        zip([at(11), at(14), at(14), at(16) - ONE_MICROSECOND, at(17), None]),
    )
    counts_df = extract.count_rows_per_window(
        df, "changed", date(2024, 1, 12), date(2024, 1, 16)
    )
    assert_rows(
        counts_df,
        [
            (date(2024, 1, day), row_count)
            for day, row_count in enumerate([1, 0, 2, 3, 1], 12)
        ],
    )


@pytest.mark.parametrize(
    ("data_type", "inside", "outside"),
    [
        ("date", date(2024, 1, 14), date(2024, 1, 16)),
        ("timestamp_ntz", datetime(2024, 1, 15, 23), datetime(2024, 1, 13, 23)),
        ("timestamp", at(13, 17), at(15, 17)),
        ("string", "2024-01-13 17:00:00\n", "soon"),
    ],
)
def test_run_window_uses_source_timezone_for_each_column_type(
    frame, data_type, inside, outside
):
    schedule = Schedule(source_zone=timezone(timedelta(hours=7)))
    df = frame(f"changed {data_type}", zip([inside, outside]))
    assert_rows(
        extract.filter_by_run_window(df, "changed", RUN_DATE, schedule), [(inside,)]
    )
    assert_rows(
        extract.backfill_windows(df, "changed", [RUN_DATE], schedule),
        [(inside, RUN_DATE)],
    )


def test_exclude_ids_drops_nulls_only_with_non_empty_exclusion_list(frame):
    df = frame("id bigint", zip([1, 2, None]))
    assert_rows(extract.exclude_ids(df, "id", [2]), [(1,)])
    assert extract.exclude_ids(df, "id", []).count() == 3


def test_latest_state_takes_all_columns_from_latest_row(frame):
    change_log = [
        ("a", at(1), at(9), "old"),
        ("a", at(2), at(3), "x"),
        ("a", at(2), at(4), None),
        ("b", None, at(3), "y"),
    ]
    df = frame(CHANGE_LOG_SCHEMA, change_log)
    assert_rows(
        versions.latest_state(df, VERSIONING),
        [("a", at(2), at(4), None), ("b", None, at(3), "y")],
    )


def test_scd2_history_ignores_reloads_and_tracks_reverted_values(frame):
    change_log = [
        (1, 2, None),
        (1, 3, None),
        (2, 3, None),
        (3, 4, "typo"),
        (3, 5, "x"),
        (4, 5, None),
    ]
    df = frame(
        CHANGE_LOG_SCHEMA,
        [
            ("a", at(change_day), at(load_day), value)
            for change_day, load_day, value in change_log
        ],
    )
    assert_rows(
        versions.build_scd2_history(df, VERSIONING, ["value"]),
        [
            ("a", 1, None, at(1), at(3), False),
            ("a", 2, "x", at(3), at(4), False),
            ("a", 3, None, at(4), None, True),
        ],
    )


def test_inactivity_equal_to_gap_continues_session(frame):
    gap = timedelta(minutes=30)
    times = [
        at(1, 23, 40),
        at(1, 23, 40),
        at(2, 0, 10),
        at(2, 0, 40) + ONE_MICROSECOND,
        None,
    ]
    sessions_df = sessionize(
        frame("key int, moment timestamp", [(1, ts) for ts in times]),
        "key",
        "moment",
        gap,
    )
    assert_rows(
        sessions_df, [(1, 1, times[0], times[2], 3), (1, 2, times[3], times[3], 1)]
    )


def test_connected_components_with_long_chain_and_hot_value(frame):
    chain = random.Random(3).sample(range(10_000, 20_000), 60)
    edges = [
        (member, f"link {index + offset}")
        for index, member in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(member, "crowd") for member in (*range(2500), 5, None)] + [
        (9000, None),
        (9001, None),
    ]
    components_df = linked_groups(
        frame("member bigint, held string", edges), "member", "held"
    )
    assert_rows(components_df, find_connected_components(edges))


def test_chains_are_classified_as_rooted_broken_or_cyclic(frame):
    edges = [(0, None), *[(node, node - 1) for node in range(1, 34)]]
    edges += [(50, 999), (51, 50), (60, 60), (70, 71), (71, 70), (72, 70)]
    assert_rows(
        find_chain_roots(frame("node bigint, parent bigint", edges), "node", "parent"),
        [(node, 0, node, "rooted") for node in range(34)]
        + [(50, 50, 0, "broken"), (51, 50, 1, "broken")]
        + [(node, None, None, "loop") for node in (60, 70, 71, 72)],
    )


def test_graph_operators_handle_empty_input(frame):
    assert find_chain_roots(
        frame("node bigint, parent bigint"), "node", "parent"
    ).isEmpty()
    assert linked_groups(
        frame("member bigint, held string"), "member", "held"
    ).isEmpty()
