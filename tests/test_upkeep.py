from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, when

from lakeload.jobs import key_upkeep, merges, migrations, retention, subject_requests
from lakeload.jobs.adoption import import_keys, import_table
from lakeload.operators.encryption import decrypt_columns
from lakeload.operators.sealing import EncryptedColumn
from lakeload.operators.versions import Versioning
from lakeload.plans.drift import SchemaDrift
from lakeload.plans.table_plan import PlanError
from lakeload.storage.batches import BatchTable
from lakeload.storage.keys import KeyTable
from tests.compare import assert_rows, records
from tests.support import (
    MEMBER_ROWS,
    PLAINTEXT_PLAN,
    ENCRYPTED_PLAN,
    at,
    changed,
    read_table_files,
    count_spark_jobs,
    make_member_load,
)

FIRST_RUN = date(2024, 1, 14)
LAST_RUN = date(2024, 1, 16)
VERSIONING = Versioning("id", "changed")
NAMES = [(1, "Ann Ash"), (2, "Bo Birch"), (2, "Bo Beech")]


@pytest.fixture
def table(lake):
    """Return a table with three overlapping loads, two copies of each row in ``NAMES`` and four encryption keys."""
    load = make_member_load(lake, rows=MEMBER_ROWS[:3])
    load.catch_up(FIRST_RUN, LAST_RUN)
    return load.table


def names(table):
    return table.read_clear().select("id", "name")


def raise_simulated_error(*_):
    raise OSError("made up for the test")


@pytest.mark.parametrize(
    ("owner", "step"), [(BatchTable, "overwrite"), (KeyTable, "destroy")]
)
def test_interrupted_key_rotation_preserves_data_and_can_be_retried(
    table, monkeypatch, owner, step
):
    old_keys_df = table.keys.read().checkpoint()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(owner, step, raise_simulated_error)
        key_upkeep.rotate_keys(table)
    assert_rows(names(table), NAMES * 2)

    key_upkeep.rotate_keys(table)
    assert_rows(names(table), NAMES * 2)
    assert table.keys.read().count() == 4
    assert (
        decrypt_columns(table.history.read(), old_keys_df, table.sealing())
        .where("unreadable = 0")
        .isEmpty()
    )


def test_read_and_key_rotation_can_target_single_load_date(table):
    load_date = date(2024, 1, 17)
    decrypted_df = table.read_clear(load_date, load_date)
    assert all(str(load_date) in path for path in decrypted_df.inputFiles())
    other_date_files = {
        item
        for item in (
            read_table_files(table.history) | read_table_files(table.keys)
        ).items()
        if str(load_date) not in item[0]
    }

    assert (
        table.keys.created(key_upkeep.rotate_keys(table, first_day=load_date)).count()
        == 1
    )
    assert (
        other_date_files
        <= (read_table_files(table.history) | read_table_files(table.keys)).items()
    )
    assert_rows(table.read_clear(load_date, load_date).select("id", "name"), NAMES[1:])
    assert_rows(names(table), NAMES * 2)


def test_key_rotation_preserves_exact_duplicates_and_distinct_nonces(lake, table):
    encrypted_df = table.history.read().select(*ENCRYPTED_PLAN.stored_schema.names)
    duplicated_table = lake.table("doubled")
    import_table(
        duplicated_table,
        encrypted_df.union(encrypted_df),
        ENCRYPTED_PLAN.sealing,
        table.keys.read(),
    )
    key_upkeep.rotate_keys(duplicated_table)
    ciphertexts = [row["name"] for row in records(duplicated_table.history.read())]
    assert (
        len(ciphertexts),
        len(set(ciphertexts)),
        len({value[:12] for value in ciphertexts}),
    ) == (12, 6, 6)


def test_erasure_is_permanent_and_logged_without_rewriting_history(lake, table):
    history_files = read_table_files(table.history)
    to_erase_df = table.history.read().where("id = 1")
    keysets = [
        row["keyset"]
        for row in records(table.keys.read().where(col("key_id").startswith("1#")))
    ]
    assert subject_requests.erase_rows(table.keys, to_erase_df, "id").count() == 2
    assert subject_requests.erase_rows(table.keys, to_erase_df, "id").isEmpty()
    make_member_load(lake, rows=MEMBER_ROWS[:3]).catch_up(FIRST_RUN, LAST_RUN)

    assert_rows(names(table), [(1, None), *NAMES[1:]] * 2)
    assert read_table_files(table.history) == history_files
    assert not any(
        keyset in content
        for keyset in keysets
        for content in read_table_files(table.keys).values()
    )
    log_df = table.keys.destruction_log.read()
    assert log_df.columns == ["key_id", "reason", "logged_at"]
    assert_rows(log_df.select("reason"), [("erased",)] * 2)


def test_cleanup_removes_orphan_keys_with_no_matching_load(frame, table):
    import_keys(
        table.keys, frame("key_id string, keyset binary", [("junk", b"made up")])
    )
    removed_keys_df = key_upkeep.remove_unused_keys(
        table.keys, table.history.read(), table.sealing()
    )
    assert_rows(removed_keys_df.select("key_id", "reason"), [("junk", "orphan")])
    assert table.keys.read().count() == 4


def test_stored_column_can_be_encrypted_only_once(lake, table):
    with pytest.raises(PlanError, match="must stay in the clear"):
        migrations.encrypt_stored_column(
            table, "id", EncryptedColumn("changed", "id", "TIMESTAMP")
        )
    level_column = EncryptedColumn("level", "id", "INT64")
    migrations.encrypt_stored_column(table, "id", level_column)
    assert dict(table.history.read().dtypes)["level"] == "binary"
    assert_rows(
        table.read_clear().select("name", "level"),
        [("Ann Ash", 3), ("Bo Birch", 4), ("Bo Beech", 5)] * 2,
    )
    assert {
        pq.read_schema(path).field("level").type
        for path in read_table_files(table.history)
    } == {pa.binary()}
    assert lake.leftovers() == []
    with pytest.raises(PlanError, match="encrypted already"):
        migrations.encrypt_stored_column(table, "id", level_column)


def test_decrypting_stored_column_restores_plaintext_except_erased_values(lake, table):
    subject_requests.erase_rows(table.keys, table.history.read().where("id = 1"), "id")
    with pytest.raises(PlanError, match="not encrypted"):
        migrations.decrypt_stored_column(table, "level")
    migrations.decrypt_stored_column(table, "name")
    assert table.sealing() is None
    assert_rows(table.history.read().select("id", "name"), [(1, None), *NAMES[1:]] * 2)
    assert make_member_load(lake, PLAINTEXT_PLAN).writer.drift == SchemaDrift()


def test_type_migration_saves_unconvertible_values_and_resolves_schema_drift(lake):
    string_level_plan = changed(ENCRYPTED_PLAN, "level", plain_type="STRING")
    load = make_member_load(
        lake, string_level_plan, [MEMBER_ROWS[1], MEMBER_ROWS[3], MEMBER_ROWS[4]]
    )
    load.whole_table(at(20))
    for column_name in ("id", "name", "changed"):
        with pytest.raises(PlanError, match="depend on how"):
            migrations.retype_stored_column(load.table, column_name, "STRING")

    unconverted_df = migrations.retype_stored_column(load.table, "level", "INT64")
    assert "name" not in unconverted_df.columns
    assert_rows(unconverted_df.select("id", "level"), [(2, "4.0"), (4, "high")])
    assert_rows(
        load.table.read_clear().select("name", "level"),
        [("Bo Birch", 4), (None, None), ("Cy Cedar", None)],
    )
    assert make_member_load(lake, ENCRYPTED_PLAN).writer.drift == SchemaDrift()


def test_type_migration_saves_values_that_lose_precision(lake):
    amounts = ["1e-12", "0.1234567891234", "0.5", None]
    load = make_member_load(
        lake,
        changed(PLAINTEXT_PLAN, "level", plain_type="FLOAT64"),
        [(1, "", amount, None) for amount in amounts],
    )
    load.whole_table(at(20))
    saved_df = migrations.retype_stored_column(load.table, "level", "NUMERIC")
    assert_rows(saved_df.select("level"), [(1e-12,), (0.1234567891234,)])


def test_erasure_persists_across_subsequent_jobs(lake, frame, table, next_run):
    next_run()
    subject_requests.erase_subjects(table, frame("id bigint", [(1,)]))
    paths_with_erased_keys = set(table.remnants())
    assert len(paths_with_erased_keys) == 2

    updated_rows = [
        *MEMBER_ROWS[:3],
        (1, "Ann Alder", "3", at(18)),
        (6, "Fe Fir", "1", at(18)),
    ]
    for job in (
        lambda: migrations.encrypt_stored_column(
            table, "id", EncryptedColumn("level", "id", "INT64")
        ),
        lambda: key_upkeep.rotate_keys(table),
        lambda: make_member_load(
            lake, ENCRYPTED_PLAN.without(["level"]), updated_rows
        ).catch_up(FIRST_RUN, date(2024, 1, 18)),
    ):
        next_run()
        job()
        assert_rows(names(table).where("id < 6"), [(1, None), *NAMES[1:]] * 2)
        assert paths_with_erased_keys <= set(table.remnants()) <= set(lake.leftovers())
    assert_rows(names(table).where("id = 6"), [(6, "Fe Fir")])


@pytest.mark.parametrize("adopted", [False, True])
@pytest.mark.parametrize(
    "shrink",
    [
        retention.compact_overlaps,
        lambda table: retention.purge_expired(table, VERSIONING, date(2025, 1, 1)),
        lambda table: retention.expire_loads(table, date(2024, 1, 17)),
    ],
    ids=["compaction", "purge", "expiry"],
)
def test_backfill_does_not_restore_data_removed_by_retention_jobs(
    lake, table, next_run, shrink, adopted
):
    if adopted:
        encrypted_df = table.history.read().select(*ENCRYPTED_PLAN.stored_schema.names)
        keys_df = table.keys.read()
        lake = lake.in_dataset("heir")
        import_table(
            table := lake.table(table.history.name),
            encrypted_df,
            ENCRYPTED_PLAN.sealing,
            keys_df,
        )
    next_run()
    shrink(table)
    assert table.history.read().count() <= 3 and table.keys.read().count() <= 2
    files_before = read_table_files(table.history) | read_table_files(table.keys)
    make_member_load(lake, rows=MEMBER_ROWS[:3]).catch_up(FIRST_RUN, LAST_RUN)
    assert (
        read_table_files(table.history) | read_table_files(table.keys) == files_before
    )


def test_compaction_does_not_rewrite_unaffected_partitions(table):
    first_day_files = {
        path: content
        for path, content in read_table_files(table.history).items()
        if "2024-01-15" in path
    }
    retention.compact_overlaps(table)
    compacted_files = read_table_files(table.history)
    assert first_day_files.items() <= compacted_files.items()
    retention.compact_overlaps(table)
    assert read_table_files(table.history) == compacted_files


def test_load_and_key_rotation_stay_within_spark_job_limits_without_listing_files(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(type(spark.range(0)), "inputFiles", raise_simulated_error)
    load = make_member_load(lake)
    assert count_spark_jobs(spark, lambda: load.run_date(date(2024, 1, 15))) <= 12
    assert count_spark_jobs(spark, lambda: key_upkeep.rotate_keys(load.table)) <= 30


def test_export_includes_each_version_of_requested_subjects_once(frame, table):
    subject_df = subject_requests.filter_subject_rows(
        frame("id bigint", [(2,), (2,), (9,), (None,)]), table.history.read()
    )
    assert_rows(
        subject_requests.export_subject_rows(
            subject_df, table.keys.read(), table.sealing()
        ),
        [
            (2, "Bo Birch", 4, at(15, 9), at(16, 3, 5), at(17, 3, 5)),
            (2, "Bo Beech", 5, at(15, 10), at(16, 3, 5), at(17, 3, 5)),
        ],
    )


def test_compaction_keeps_earliest_duplicate_and_is_idempotent(table):
    assert_rows(
        retention.compact_overlaps(table).select("copies", "readable"), [(2, 1)] * 3
    )
    assert_rows(retention.compact_overlaps(table).select("copies"), [(1,)] * 3)
    assert_rows(names(table), NAMES)
    assert table.keys.read().count() == 2
    assert {load_date for load_date, _ in table.history.partitions()} == {
        "2024-01-15",
        "2024-01-16",
    }


def test_purge_preserves_unexpired_partitions_and_drops_empty_ones(table):
    last_day_files = {
        path: content
        for path, content in read_table_files(table.history).items()
        if "2024-01-17" in path
    }
    report_df = retention.purge_expired(table, VERSIONING, keep_from=date(2024, 1, 17))
    assert_rows(
        report_df,
        [
            (date(2024, 1, 15), 1, 0, 1),
            (date(2024, 1, 16), 2, 1, 1),
            (date(2024, 1, 17), 0, 2, 0),
        ],
    )
    assert_rows(names(table), NAMES)
    assert last_day_files.items() <= read_table_files(table.history).items()
    assert not any(
        "2024-01-15" in path
        for path in read_table_files(table.history) | read_table_files(table.keys)
    )


def test_purge_keeps_key_shared_with_retained_row(table):
    retention.purge_expired(table, VERSIONING, keep_from=date(2025, 1, 1))
    assert_rows(names(table), [(1, "Ann Ash"), (2, "Bo Beech")])


def test_plaintext_tables_can_be_compacted_and_purged(lake):
    load = make_member_load(lake, PLAINTEXT_PLAN, MEMBER_ROWS[:3])
    load.catch_up(FIRST_RUN, LAST_RUN)
    retention.compact_overlaps(load.table)
    assert_rows(names(load.table), NAMES)
    assert (
        retention.purge_expired(load.table, VERSIONING, date(2025, 1, 1))
        .where("keys_deleted = 0")
        .count()
        == 2
    )
    assert_rows(names(load.table), [(1, "Ann Ash"), (2, "Bo Beech")])


def test_failed_merge_leaves_table_unchanged(lake, frame):
    current_table = lake.current("current", "id", buckets=2)
    schema = "id bigint, changed timestamp, row_loaded_ts timestamp"
    merges.upsert_versions(
        current_table, frame(schema, [(1, at(2), at(3))]), VERSIONING
    )
    updates_df = frame(schema, [(1, at(5), at(6))]).checkpoint()
    with pytest.raises(Exception, match="made up"):
        current_table.merge(
            updates_df,
            lambda old, new: when(old.isNull(), new).otherwise(raise_error("made up")),
        )
    assert_rows(current_table.read(), [(1, at(2), at(3))])

    for row in [(1, at(1), at(9)), (2, None, at(9)), (None, at(1), at(9))]:
        merges.upsert_versions(current_table, frame(schema, [row]), VERSIONING)
    assert_rows(current_table.read(), [(1, at(2), at(3)), (2, None, at(9))])
    assert [revision.base for revision in current_table.revisions()] == [1] * 4


def test_snapshot_merge_soft_deletes_once_and_restores_reinserted_rows(lake, frame):
    current_table = lake.current("current", "id", buckets=2)
    schema = "id bigint, value string"
    merges.init_snapshot_table(
        current_table, frame(schema, [(1, None), (2, "b"), (3, "c")])
    )
    snapshot = [(1, None), (2, None), (4, "d")]
    for day in (1, 2):
        merges.merge_snapshot(current_table, frame(schema, snapshot), at(day))
        assert_rows(
            current_table.read(),
            [
                (1, None, None, "keep"),
                (2, None, None, "update"),
                (3, "c", at(1), "delete"),
                (4, "d", None, "insert"),
            ],
        )
    merges.merge_snapshot(current_table, frame(schema, [*snapshot, (3, "c")]), at(3))
    assert_rows(current_table.read().where("id = 3"), [(3, "c", None, "insert")])
