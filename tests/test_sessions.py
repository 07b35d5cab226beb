"""Test that hot and non-hot users get the same sessions, and only hot users' requests are spread across tasks."""

import random
import re
from collections import defaultdict
from datetime import timedelta

import pytest

from lakeload.bank.users import user_sessions
from lakeload.functions.clock import EPOCH
from lakeload.operators import sessions
from tests.compare import assert_rows
from tests.support import at, get_explain_output

SESSION_GAP = timedelta(minutes=30)
ONE_MICROSECOND = timedelta(microseconds=1)
REQUEST_SCHEMA = "id bigint, user_id bigint, request_date timestamp"


def compute_expected_sessions(requests) -> list[tuple]:
    """Compute the expected sessions by iterating over each user's sorted request timestamps."""
    sessions_by_user = defaultdict(list)
    for user_id, ts in sorted(row[1:] for row in requests if None not in row[1:]):
        if (
            not sessions_by_user[user_id]
            or ts - sessions_by_user[user_id][-1][-1] > SESSION_GAP
        ):
            sessions_by_user[user_id].append([])
        sessions_by_user[user_id][-1].append(ts)
    return [
        (user_id, session_no, times[0], times[-1], len(times))
        for user_id in sessions_by_user
        for session_no, times in enumerate(sessions_by_user[user_id], 1)
    ]


def get_shuffle_keys(df) -> list[list[str]]:
    """Return the partitioning columns of each shuffle in the physical plan, from the top down."""
    exchanges = re.findall(r"Exchange \w+\((.*)\)", get_explain_output(df, "simple"))
    return [re.findall(r"(\w+)#", keys) for keys in exchanges]


@pytest.fixture(scope="module")
def awkward_requests():
    """Synthetic requests around the epoch with duplicates, reused IDs, ties, nulls and intervals near the session gap."""
    rng = random.Random(5)
    rows = [(1, 20, at(1)), (1, 21, None)]
    for user_id in (None, *range(10)):
        ts = EPOCH - 10 * SESSION_GAP
        for _ in range(60):
            ts += rng.choice(
                [
                    timedelta(0),
                    timedelta(0),
                    ONE_MICROSECOND,
                    SESSION_GAP / 3,
                    SESSION_GAP - ONE_MICROSECOND,
                    SESSION_GAP,
                    SESSION_GAP + ONE_MICROSECOND,
                    50 * SESSION_GAP,
                ]
            )
            rows += [(rng.choice([None, 1, 2, 3]), user_id, ts)] * rng.choice([1, 1, 3])
        rows.append((1, user_id, None))
    rng.shuffle(rows)
    return rows


@pytest.fixture
def sessions_of(spark, frame, tmp_path):
    def build_sessions(requests):
        frame(REQUEST_SCHEMA, requests).write.parquet(
            str(tmp_path / "activity_request.parquet")
        )
        return user_sessions(spark, str(tmp_path))

    return build_sessions


@pytest.mark.parametrize(
    "hot",
    [[], [None], [None, 3, 20], [*range(22)]],
    ids=["none", "null", "some", "all"],
)
def test_distinct_sessions_do_not_depend_on_which_keys_are_hot(
    frame, monkeypatch, awkward_requests, hot
):
    monkeypatch.setattr(sessions, "hot_keys", lambda *_: hot)
    result_df = sessions.sessionize(
        frame(REQUEST_SCHEMA, awkward_requests),
        "user_id",
        "request_date",
        SESSION_GAP,
        distinct=True,
    )
    assert_rows(result_df, compute_expected_sessions(set(awkward_requests)))


def test_duplicate_requests_are_counted_by_default(frame, awkward_requests):
    result_df = sessions.sessionize(
        frame(REQUEST_SCHEMA, awkward_requests), "user_id", "request_date", SESSION_GAP
    )
    assert_rows(result_df, compute_expected_sessions(awkward_requests))


@pytest.mark.parametrize(
    "requests", [[], [(1, None, at(1)), (2, 7, None)]], ids=["empty", "nulls"]
)
def test_returns_no_sessions_without_valid_requests(sessions_of, requests):
    result_df = sessions_of(requests)
    assert result_df.isEmpty()
    assert result_df.schema.simpleString() == (
        "struct<user_id:bigint,session_no:int,started_at:timestamp,ended_at:timestamp,requests:bigint>"
    )


def test_non_hot_users_are_shuffled_and_sorted_once(sessions_of):
    requests = [
        (request_id, request_id % 300, at(1) + request_id * SESSION_GAP / 400)
        for request_id in range(3000)
    ] * 2
    result_df = sessions_of(requests)
    assert get_shuffle_keys(result_df) == [["user_id"]]
    assert get_explain_output(result_df, "simple").count("Sort [") == 1
    assert_rows(result_df, compute_expected_sessions(set(requests)))


@pytest.mark.parametrize("ids", [range(1800), [1] * 1800], ids=["burst", "copies"])
def test_hot_user_is_partitioned_by_request_and_others_are_shuffled_once(
    sessions_of, ids
):
    # User 7 fills only a third of an average shuffle partition, which is already too skewed for a window function.
    requests = [
        (request_id, request_id % 300, at(1) + request_id * SESSION_GAP / 200)
        for request_id in range(48_000)
    ]
    requests += [(request_id, 7, at(2)) for request_id in ids]
    result_df = sessions_of(requests)
    non_hot_shuffle, *hot_shuffles = get_shuffle_keys(result_df)
    assert non_hot_shuffle == ["user_id"]
    assert len(hot_shuffles) == 3 and hot_shuffles[-1] == [
        "id",
        "user_id",
        "request_date",
    ]
    assert_rows(result_df, compute_expected_sessions(set(requests)))
