"""Test that streams produce the same tables regardless of arrival order or batch replay after a crash."""

import shutil
from functools import partial

import pytest
from pyspark.sql.functions import count, day

from lakeload.jobs.subject_requests import erase_subjects
from lakeload.jobs.writer import BatchWriter, LoadOptions, CommitStep
from lakeload.operators.versions import Versioning
from lakeload.session import override_session_settings
from lakeload.streaming import followers
from lakeload.streaming.decryption import DELIVERY_PARTITIONS, decrypt_stream
from lakeload.streaming.loads import load_stream, monitor_conversions
from lakeload.streaming.runner import BATCH_NO, StreamRunner, read_parquet_stream
from tests.compare import assert_rows, records
from tests.support import (
    MEMBER_ROWS,
    MEMBER_SCHEMA,
    PLAINTEXT_PLAN,
    ENCRYPTED_PLAN,
    at,
    read_table_files,
    make_member_load,
)


class StreamHarness:
    """Manage landing directories and a checkpoint to run a stream one input batch at a time."""

    def __init__(self, spark, frame, folder, start, *schemas):
        self.spark = spark
        self.frame = frame
        self.start = start
        self.landings = {
            folder / f"landing{index}": schema for index, schema in enumerate(schemas)
        }
        self.checkpoint = folder / "checkpoint"

    def deliver(self, *rows_per_source):
        for (landing_dir, schema), rows in zip(
            self.landings.items(), rows_per_source, strict=True
        ):
            self.frame(schema, rows).coalesce(1).write.mode("append").parquet(
                str(landing_dir)
            )
        self.run()

    def run(self):
        streams = [
            read_parquet_stream(self.spark, str(landing_dir), schema)
            for landing_dir, schema in self.landings.items()
        ]
        self.start(
            *streams, run=StreamRunner(str(self.checkpoint), state_partitions=2)
        ).awaitTermination()

    def replay_last_batch(self):
        """Simulate a crash just before the last commit by restarting from a checkpoint copy that omits it."""
        last_batch_id = max(
            self.checkpoint.glob("commits/[0-9]*"), key=lambda path: int(path.name)
        ).name
        checkpoint_copy = self.checkpoint.with_name(self.checkpoint.name + "_")
        commit_files = [last_batch_id, f".{last_batch_id}.crc"]
        shutil.copytree(
            self.checkpoint,
            checkpoint_copy,
            ignore=lambda folder, _: commit_files if folder.endswith("commits") else [],
        )
        self.checkpoint = checkpoint_copy
        self.run()
        assert (checkpoint_copy / "commits" / last_batch_id).exists()


@pytest.fixture
def feed(spark, frame, tmp_path):
    return partial(StreamHarness, spark, frame, tmp_path)


def test_encrypted_stream_recovers_from_crash_between_key_and_data_writes(lake, feed):
    table = lake.table("member")
    crash_steps = [CommitStep.KEYS_STORED]

    def crash_once(step):
        if step in crash_steps:
            raise OSError(crash_steps.pop())

    writer = BatchWriter(table, ENCRYPTED_PLAN, LoadOptions(on_step=crash_once))
    harness = feed(partial(load_stream, writer=writer), MEMBER_SCHEMA)
    with pytest.raises(Exception, match="keys_stored"):
        harness.deliver(MEMBER_ROWS[:2])
    initial_keys = records(table.keys.read())
    harness.run()
    assert_rows(table.keys.read(), [key.values() for key in initial_keys])
    harness.deliver(MEMBER_ROWS[2:])
    harness.replay_last_batch()

    expected = [
        (1, "Ann Ash"),
        (2, "Bo Birch"),
        (2, "Bo Beech"),
        (3, None),
        (5, "Ed Elm"),
    ]
    assert_rows(table.read_clear().select("id", "name"), expected)
    assert (
        len(table.history.partitions()),
        table.keys.read().count(),
        table.quarantine.read().count(),
    ) == (2, 5, 2)


def test_upsert_does_not_overwrite_newer_version_with_older(lake, feed):
    table = lake.current("current", "key", buckets=2)
    start = partial(
        followers.upsert_stream,
        versioning=Versioning("key", "changed", "id"),
        table=table,
    )
    harness = feed(start, "key int, id int, changed timestamp")
    harness.deliver([(1, 1, at(9)), (2, 2, None), (None, 3, at(1))])
    harness.deliver([(1, 4, at(2)), (2, 5, at(1))])
    harness.replay_last_batch()
    assert_rows(table.read(), [(1, 1, at(9), 2), (2, 5, at(1), 2)])


def test_new_stream_upserts_into_table_populated_by_other_writers(
    spark, lake, frame, tmp_path
):
    table = lake.current("current", "key", buckets=2)
    schema = "key int, id int, changed timestamp"
    table.publish(frame(f"{schema}, versions bigint", [(1, 1, at(1), 5)]))
    start = partial(
        followers.upsert_stream,
        versioning=Versioning("key", "changed", "id"),
        table=table,
    )
    for version, folder in enumerate(("first", "second"), 2):
        StreamHarness(spark, frame, tmp_path / folder, start, schema).deliver(
            [(1, version, at(version))]
        )
    assert_rows(table.read(), [(1, 3, at(3), 7)])


def test_deduplication_emits_each_distinct_row_once(lake, feed):
    table = lake.derived("distinct_rows", BATCH_NO)
    harness = feed(
        partial(followers.deduplicate_stream, table=table), "name string, amount double"
    )
    harness.deliver([("a", 0.0), ("a", 0.0), (None, float("nan"))])
    harness.deliver([("a", -0.0), (None, float("nan")), ("A", None)])
    harness.replay_last_batch()
    assert_rows(table.read(), [("a", 0.0, 0), (None, float("nan"), 0), ("A", None, 1)])


def test_window_aggregates_include_late_rows_without_double_counting(spark, lake, feed):
    table = lake.current("sizes", "run_date", buckets=1)
    row_count = count("*").alias("n")
    start = partial(
        followers.aggregate_run_windows,
        date_column="changed",
        aggregates=[row_count],
        table=table,
    )
    harness = feed(start, "changed timestamp")
    harness.deliver([(at(20),), (None,)])
    harness.deliver([(at(1),), (at(21),)])
    harness.replay_last_batch()
    assert_rows(
        table.read().select(day("run_date"), "n"),
        [(1, 1), (2, 1), (20, 1), (21, 2), (22, 1)],
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_conversion_counts_and_quarantine_are_idempotent_on_replay(lake, feed):
    counts = lake.current("counts", "column_name", buckets=1)
    quarantine = lake.table("member").quarantine
    harness = feed(
        partial(
            monitor_conversions,
            plan=PLAINTEXT_PLAN,
            counts=counts,
            quarantine=quarantine,
        ),
        MEMBER_SCHEMA,
    )
    harness.deliver(MEMBER_ROWS[:3])
    harness.deliver(MEMBER_ROWS[3:])
    harness.replay_last_batch()
    assert_rows(counts.read(), [("level", 1, 5, 1)])
    assert_rows(quarantine.read().select("id"), [(4,)])


def test_state_partitions_default_to_session_shuffle_partitions(spark, frame, tmp_path):
    frame("id int", [(1,)]).write.parquet(str(tmp_path / "landing"))
    counts_df = (
        read_parquet_stream(spark, str(tmp_path / "landing"), "id int")
        .groupBy("id")
        .count()
    )
    output_rows = []
    with override_session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        runner = StreamRunner(str(tmp_path / "progress"))
        runner.start(
            counts_df,
            lambda batch_df, _: output_rows.extend(batch_df.collect()),
            "update",
        ).awaitTermination()
    assert (
        output_rows == [(1, 1)]
        and len(list(tmp_path.glob("progress/state/0/[0-9]*"))) == 3
    )


def test_decryption_buffers_unmatched_rows_and_keys_in_append_only_tables(
    lake, frame, feed
):
    load = make_member_load(
        lake, rows=[(i % 4, f"name {i}", str(i), at(1)) for i in range(6)]
    )
    load.whole_table(at(2))
    encrypted_df = (
        load.table.history.read()
        .select(*ENCRYPTED_PLAN.stored_schema.names)
        .orderBy("level")
    )
    rows = [tuple(row.values()) for row in records(encrypted_df)]
    keys = [
        (key["key_id"], key["keyset"])
        for key in records(load.table.keys.read().orderBy("key_id"))
    ]

    output_table = lake.restricted("delivered", *DELIVERY_PARTITIONS)
    backlog = lake.table("backlog")
    start = partial(
        decrypt_stream,
        sealing=ENCRYPTED_PLAN.sealing,
        row_key=["level"],
        delivered=output_table,
        backlog=backlog,
    )
    harness = feed(start, encrypted_df.schema.toDDL(), "key_id string, keyset binary")
    harness.deliver(
        [rows[0], rows[0], rows[1], rows[3], rows[5]],
        [keys[0], keys[2], (keys[1][0], bytes(32))],
    )
    initial_files = read_table_files(backlog.history) | read_table_files(backlog.keys)
    harness.deliver([rows[2]], [keys[1]])
    harness.replay_last_batch()
    harness.deliver([rows[0], rows[1], rows[4]], [])
    assert_rows(
        output_table.read().select("level", BATCH_NO),
        [(0, 0), (1, 1), (2, 1), (5, 1), (4, 2)],
    )
    assert all(row.name == f"name {row.level}" for row in output_table.read().collect())
    assert_rows(backlog.history.read().select("level"), [(1,), (3,), (5,)])
    assert (
        initial_files.items()
        <= (read_table_files(backlog.history) | read_table_files(backlog.keys)).items()
    )

    erase_subjects(
        load.table, frame("id bigint", [(0,), (1,)]), key_copies=[backlog.keys]
    )
    assert_rows(backlog.keys.read().select("key_id", "keyset"), [keys[2]])
