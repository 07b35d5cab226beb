from dataclasses import replace
from datetime import date
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pytest
from pyspark.sql.functions import coalesce

from lakeload.jobs.writer import CommitStep
from lakeload.session import SHARED_DIR_CONFIG_KEY, pin, ensure_shared_dir
from lakeload.storage.lake import Lake
from lakeload.storage.tables import Table
from tests.compare import assert_rows
from tests.support import PLAINTEXT_PLAN, read_table_files, make_member_load

SCHEMA = "value int, part string"
SPECIAL_CHARS_VALUE = "a b/c'd=%20"


def test_rewrite_replaces_or_drops_only_target_partitions(lake, frame, tmp_path):
    lake = replace(lake, root=str(tmp_path / "my lake"))
    table = lake.derived("parts", "part")
    table.overwrite(
        frame(SCHEMA, [(1, SPECIAL_CHARS_VALUE), (2, "emptied"), (3, "spared")])
    )
    table.append(frame(SCHEMA, [(4, SPECIAL_CHARS_VALUE), (5, "appended")]))
    target_partitions = [(SPECIAL_CHARS_VALUE,), ("emptied",), ("appended",)]
    table.rewrite(
        target_partitions, table.read_partitions(target_partitions).where("value > 3")
    )
    assert_rows(
        table.read(), [(4, SPECIAL_CHARS_VALUE), (3, "spared"), (5, "appended")]
    )
    assert table.partitions() == {(SPECIAL_CHARS_VALUE,), ("spared",), ("appended",)}
    assert len(read_table_files(table)) == 3
    assert lake.leftovers() == []


def test_orphan_files_from_previous_runs_are_reported_but_not_deleted(
    lake, frame, next_run, caplog
):
    partitioned = lake.derived("parts", "part")
    unpartitioned = lake.derived("whole")
    partitioned.overwrite(frame(SCHEMA, [(1, "replaced"), (2, "emptied")]))
    unpartitioned.rebuild(frame(SCHEMA, [(1, "old")]))
    previous_files = read_table_files(partitioned) | read_table_files(unpartitioned)

    next_run()
    partitioned.rewrite(partitioned.partitions(), frame(SCHEMA, [(3, "replaced")]))
    unpartitioned.rebuild(frame("other int", [(4,)]))
    assert_rows(partitioned.read(), [(3, "replaced")])
    assert_rows(unpartitioned.read(), [(4,)])
    assert (
        previous_files.items()
        <= (read_table_files(partitioned) | read_table_files(unpartitioned)).items()
    )
    assert {Path(unquote(urlsplit(uri).path)) for uri in lake.leftovers()} == {
        Path(file).parent for file in previous_files
    }
    assert "leftovers" in caplog.text


def test_append_does_not_restore_dropped_partition_data(lake, frame, next_run):
    table = lake.derived("parts", "part")
    table.append(frame(SCHEMA, [(1, "dropped"), (2, "kept")]))
    next_run()
    table.drop_partitions([("dropped",)])
    table.append(frame(SCHEMA, [(3, "dropped"), (4, "kept")]))
    assert_rows(table.read(), [(2, "kept"), (3, "dropped"), (4, "kept")])
    assert [Path(uri).name for uri in table.leftovers()] == ["part=dropped"]


def test_table_properties_round_trip(lake, frame):
    properties = {"note": "a token's password, \\n and ${env:HOME}", "url": "here"}
    table = lake.derived("whole")
    table.rebuild(frame(SCHEMA), properties)
    assert properties.items() <= table.properties().items()


def test_upsert_writes_only_deltas_until_compaction(spark, lake):
    table = lake.current("current", "id", buckets=2)
    revisions_table = lake.derived("current__revisions")

    def upsert(version, row_count):
        df = spark.range(row_count).selectExpr(
            "id", f"{version} AS version", "1L AS seen", f"{row_count} AS batch"
        )
        table.upsert(df, ["version"], summed=["seen"], max_deltas=3)

    upsert(5, 1000)
    base_files = read_table_files(revisions_table)
    for version, row_count in [(6, 1), (5, 2), (4, 3)]:
        upsert(version, row_count)
    assert (
        base_files.items() <= read_table_files(revisions_table).items()
        and revisions_table.read().count() == 1006
    )
    assert_rows(
        table.read().where("id < 3"), [(0, 6, 4, 1), (1, 5, 3, 1000), (2, 5, 2, 1000)]
    )

    upsert(7, 1)
    assert [revision[:2] for revision in table.revisions()] == [(5, 5), (6, 5)]
    assert_rows(
        spark.table(lake.data.qualify("current")).where("id < 2"),
        [(0, 7, 5, 1), (1, 5, 3, 1000)],
    )


def test_orphan_file_scan_rejects_root_of_another_lake(spark, lake, frame):
    other_lake = Lake.scratch(spark)
    for target_lake in (lake, other_lake):
        target_lake.derived("whole").rebuild(frame(SCHEMA, [(1, "live")]))
    with pytest.raises(ValueError, match="The catalog keeps"):
        replace(lake, root=other_lake.root).leftovers()


def test_files_staged_by_crashed_run_are_loaded_then_reported_as_orphans(
    lake, next_run
):
    def fail_on_step(step):
        raise OSError(step)

    for day in (14, 15):
        with pytest.raises(OSError, match=CommitStep.STAGED):
            make_member_load(lake, PLAINTEXT_PLAN, on_step=fail_on_step).run_date(
                date(2024, 1, day)
            )
    next_run()
    load = make_member_load(lake, PLAINTEXT_PLAN, rows=[])
    load.run_date(date(2024, 1, 14))
    assert_rows(load.table.history.read().select("id"), [(1,)])
    assert {day for day, _ in load.table.staging.partitions()} == {"2024-01-16"}
    assert [Path(unquote(uri)).parent.name for uri in lake.leftovers()] == [
        "load_date=2024-01-15"
    ]


def test_next_write_completes_rebuild_interrupted_before_rename(
    lake, frame, monkeypatch
):
    def simulate_crash(_):
        raise OSError("made up for the test")

    table = lake.derived("parts", "part")
    table.overwrite(frame(SCHEMA, [(1, "old")]))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_promote_draft", simulate_crash)
        table.rebuild(frame(SCHEMA, [(2, "rebuilt")]))
    table.overwrite(frame(SCHEMA, [(3, "later")]))
    assert_rows(table.read(), [(2, "rebuilt"), (3, "later")])


def test_current_table_keeps_bucket_count_when_cluster_is_resized(spark, lake):
    df = spark.range(200).selectExpr("id", "id AS value")
    for num_buckets in (3, 5, 2):
        lake.current("current", "id", num_buckets).merge(
            df, lambda old, new: coalesce(new, old)
        )
    table = lake.current("current", "id")
    assert (table.buckets, table.read().count()) == (3, 200)


def test_sql_readers_see_only_latest_revision_even_if_empty(spark, lake):
    table = lake.current("current", "id", buckets=2)
    for row_count in (3, 2, 0, 1):
        table.publish(spark.range(row_count).selectExpr("id", "id AS value"))
        assert_rows(
            spark.table(lake.data.qualify("current")),
            [(row_id, row_id) for row_id in range(row_count)],
        )
        assert table.read().count() == row_count


def test_checkpoints_are_written_to_configured_shared_dir(spark):
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY)
    existing_checkpoints = set(Path(shared_dir).glob("*/rdd-*"))
    checkpointed_df = pin(spark.range(3))
    assert ensure_shared_dir(spark) == shared_dir
    assert set(Path(shared_dir).glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3
