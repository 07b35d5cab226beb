from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lakeload.bank.tables import SCHEMAS
from lakeload.jobs import migrations
from lakeload.jobs.adoption import import_table
from lakeload.jobs.manifest_load import ManifestLoad
from lakeload.jobs.table_load import TableLoad
from lakeload.jobs.writer import Outcome, CommitStep
from lakeload.operators.sealing import EncryptedColumn
from lakeload.plans.drift import SchemaDrift
from lakeload.plans.table_plan import ColumnPlan, PlanError, TablePlan, plan_table
from tests import openssl
from tests.compare import assert_rows, records
from tests.support import (
    MEMBER_ROWS,
    MEMBER_SCHEMA,
    MEMBER_SPEC,
    PLAINTEXT_PLAN,
    ENCRYPTED_PLAN,
    StubSource,
    at,
    changed,
    read_table_files,
    read_parquet_bytes,
    make_member_load,
)

RUN_DATE = date(2024, 1, 15)
LOADED = [(1, "Ann Ash", 3), (2, "Bo Birch", 4), (2, "Bo Beech", 5)]


class SimulatedInterruption(Exception):
    pass


def stop_after(last_step):
    def on_step(step):
        if step == last_step:
            raise SimulatedInterruption

    return on_step


def members(load):
    return load.table.read_clear().select("id", "name", "level")


def test_encrypted_load_writes_ciphertext_keys_and_quarantine(lake):
    load = make_member_load(lake, check_counts=True)
    assert load.run_date(RUN_DATE) == Outcome.LOADED

    keys = {row["key_id"]: row["keyset"] for row in records(load.table.keys.read())}
    assert sorted(keys) == ["1#1705374300000000", "2#1705374300000000"]
    (stored_row,) = records(load.table.history.read().where("id = 1"))
    assert (
        openssl.decrypt(
            stored_row["name"], keys["1#1705374300000000"], "2024-01-14 09:00:00"
        )
        == "Ann Ash"
    )
    assert load.table.history.partitions() == {("2024-01-16", "1705374300000000")}
    assert_rows(
        load.table.quarantine.read().select(
            "id", "reject_reason", "bad_columns", "raw_values.level"
        ),
        [(4, "invalid_value", "level", "high"), (None, "null_key", None, "1")],
    )
    lake_bytes = b"".join(read_parquet_bytes(lake.root).values())
    assert not any(
        name in lake_bytes for name in (b"Ann", b"Birch", b"Cedar", b"Dogwood")
    )


def test_rerun_is_noop_even_if_source_changed(lake):
    make_member_load(lake).run_date(RUN_DATE)
    files_before = read_parquet_bytes(lake.root)
    assert (
        make_member_load(lake, rows=MEMBER_ROWS * 2).run_date(RUN_DATE)
        == Outcome.LOADED
    )
    assert read_parquet_bytes(lake.root) == files_before


def test_empty_window_writes_nothing(lake):
    load = make_member_load(lake)
    assert load.run_date(date(2023, 1, 1)) == Outcome.EMPTY
    assert not Path(lake.root).exists()
    assert (
        load.writer.history().select("row_loaded_ts", *ENCRYPTED_PLAN.names).isEmpty()
    )


@pytest.mark.parametrize("step", list(CommitStep))
def test_interrupted_load_resumes_from_staging_and_reuses_keys(lake, step):
    interrupted_load = make_member_load(lake, on_step=stop_after(step))
    with pytest.raises(SimulatedInterruption):
        interrupted_load.run_date(RUN_DATE)
    assert read_table_files(interrupted_load.table.staging)
    assert interrupted_load.table.history.exists() == (step == CommitStep.APPENDED)
    keys_before = records(interrupted_load.table.keys.read())

    resumed_load = make_member_load(lake, rows=[])
    assert resumed_load.run_date(RUN_DATE) == Outcome.LOADED
    assert_rows(members(resumed_load), LOADED)
    keys_after = records(resumed_load.table.keys.read())
    assert len(keys_after) == 2
    assert all(key in keys_after for key in keys_before)
    assert not read_table_files(resumed_load.table.staging)


def test_backfill_matches_daily_runs_and_skips_completed_runs(lake):
    daily_load = make_member_load(lake, PLAINTEXT_PLAN)
    backfill_load = make_member_load(lake.in_dataset("other"), PLAINTEXT_PLAN)
    for day in (17, 13, 15, 14, 16):
        daily_load.run_date(date(2024, 1, day))
    backfill_load.run_date(RUN_DATE)
    committed_files = read_table_files(backfill_load.table.history)
    with pytest.raises(SimulatedInterruption):
        make_member_load(
            backfill_load.lake, PLAINTEXT_PLAN, on_step=stop_after(CommitStep.STAGED)
        ).catch_up(RUN_DATE, date(2024, 1, 16))
    backfill_load.catch_up(date(2024, 1, 13), date(2024, 1, 17))

    assert_rows(
        backfill_load.table.history.read(),
        [row.values() for row in records(daily_load.table.history.read())],
    )
    assert (
        committed_files.items() <= read_table_files(backfill_load.table.history).items()
    )
    assert len(backfill_load.table.history.partitions()) == 4
    assert not backfill_load.table.staging.exists()


def test_direct_load_stages_only_when_keys_or_quarantine_require_it(lake):
    for dataset, plan, expected in [
        ("sure", PLAINTEXT_PLAN.without(["level"]), [CommitStep.APPENDED]),
        ("fallible", PLAINTEXT_PLAN, [CommitStep.STAGED, CommitStep.APPENDED]),
    ]:
        steps = []
        load = make_member_load(
            lake.in_dataset(dataset),
            plan,
            direct=True,
            check_counts=True,
            on_step=steps.append,
        )
        assert [load.run_date(RUN_DATE), load.run_date(RUN_DATE)] == [
            Outcome.LOADED
        ] * 2
        assert steps == expected


def test_load_since_timestamp_has_no_upper_bound(lake):
    load = make_member_load(lake, PLAINTEXT_PLAN.without(["level"]))
    load.since(at(15, 11), loaded_at=at(20))
    assert_rows(load.table.history.read().select("id"), [(3,), (4,), (None,)])


def test_excluded_ids_are_ignored_by_empty_check_and_extract(lake):
    load = make_member_load(
        lake, PLAINTEXT_PLAN, spec=replace(MEMBER_SPEC, barred_ids={"id": [1, 4]})
    )
    assert load.run_date(date(2024, 1, 14)) == Outcome.EMPTY
    load.run_date(RUN_DATE)
    assert_rows(members(load), LOADED[1:])


def test_invalid_config_fails_before_any_write(lake):
    with pytest.raises(ValueError, match="needs a date column"):
        make_member_load(lake, spec=replace(MEMBER_SPEC, date_column=None)).run_date(
            RUN_DATE
        )
    with pytest.raises(PlanError, match="lacks columns"):
        make_member_load(lake, TablePlan((ColumnPlan("absent", "STRING"),))).run_date(
            RUN_DATE
        )
    assert not Path(lake.root).exists()


def test_existing_table_rejects_incompatible_plan(lake):
    make_member_load(lake).writer.prepare_history()
    for plan, expected_error in [
        (PLAINTEXT_PLAN, "personal-data flag"),
        (changed(ENCRYPTED_PLAN, "level", plain_type="STRING"), "changed its type"),
        (changed(ENCRYPTED_PLAN, "name", associated_column="id"), "is encrypted as"),
        (replace(ENCRYPTED_PLAN, key_column="level"), "is encrypted as"),
    ]:
        with pytest.raises(PlanError, match=expected_error):
            make_member_load(lake, plan)


def test_new_columns_are_ignored_unless_add_columns_is_set(lake):
    make_member_load(lake, ENCRYPTED_PLAN.without(["name"])).run_date(date(2024, 1, 14))
    drifted_load = make_member_load(lake, ENCRYPTED_PLAN.without(["level"]))
    assert drifted_load.writer.drift == SchemaDrift(new=("name",), missing=("level",))
    drifted_load.run_date(date(2024, 1, 17))
    assert "name" not in drifted_load.table.history.read().columns
    files_before = read_table_files(drifted_load.table.history)

    evolved_load = make_member_load(lake, add_columns=True)
    evolved_load.run_date(RUN_DATE)
    assert_rows(members(evolved_load), [(1, None, 3), (3, None, None), *LOADED])
    assert files_before.items() <= read_table_files(evolved_load.table.history).items()


def test_imported_batch_is_not_reloaded_but_can_be_restated(lake):
    original_load = make_member_load(lake, PLAINTEXT_PLAN)
    original_load.run_date(RUN_DATE)
    target_lake = lake.in_dataset("heir")
    import_table(
        target_lake.table(MEMBER_SPEC.lake_table),
        original_load.table.history.read().select(*PLAINTEXT_PLAN.stored_schema.names),
    )
    load = make_member_load(target_lake, PLAINTEXT_PLAN)
    load.run_date(RUN_DATE)
    assert load.table.history.read().count() == 4
    load.run_date(RUN_DATE, loaded_at=at(16, 9))
    assert load.table.history.read().count() == 8
    assert_rows(
        make_member_load(target_lake, PLAINTEXT_PLAN, MEMBER_ROWS[:1]).restate(
            [RUN_DATE], at(20)
        ),
        [(RUN_DATE, 4, 1)],
    )
    assert load.table.history.read().count() == 5


def test_repair_loads_only_missing_rows(lake):
    load = make_member_load(lake, rows=[*MEMBER_ROWS[:4], MEMBER_ROWS[-1]])
    load.run_date(date(2024, 1, 14))
    assert load.repair_gaps("id", date(2024, 1, 17), at(20)) == Outcome.LOADED
    assert load.repair_gaps("id", date(2024, 1, 17), at(21)) == Outcome.EMPTY
    assert_rows(members(load), LOADED)
    assert_rows(lake.derived(f"{MEMBER_SPEC.lake_table}__undated").read(), [(5,)])


def test_quarantined_rows_can_be_fixed_and_retried(lake):
    load = make_member_load(
        lake,
        PLAINTEXT_PLAN,
        rows=[MEMBER_ROWS[0], MEMBER_ROWS[4], (6, "Fe Fir", "low", at(15))],
    )
    load.run_date(RUN_DATE)
    fixes = {"level": lambda text: F.replace(text, lit("high"), lit("9"))}
    for _ in range(2):
        load.retry_quarantine(fixes, at(20))
        assert_rows(
            load.table.history.read().select("id", "level", "changed"),
            [(1, 3, at(14, 9)), (4, 9, at(15, 11))],
        )
        assert_rows(
            load.table.quarantine.read().select("id", "row_loaded_ts"), [(6, at(20))]
        )


def test_fully_quarantined_batch_is_not_reloaded(lake):
    load = make_member_load(lake, PLAINTEXT_PLAN, rows=[MEMBER_ROWS[4]])
    load.run_date(RUN_DATE)
    load.retry_quarantine({"level": lambda _: lit("9")}, at(20))
    files_before = read_parquet_bytes(lake.root)
    assert load.catch_up(RUN_DATE, RUN_DATE) == Outcome.LOADED
    assert read_parquet_bytes(lake.root) == files_before


@pytest.mark.parametrize("step", list(CommitStep))
def test_interrupted_restatement_resumes_without_duplicates_or_stale_keys(lake, step):
    initial_load = make_member_load(lake, rows=[*MEMBER_ROWS[:2], MEMBER_ROWS[3]])
    initial_load.catch_up(date(2024, 1, 14), date(2024, 1, 16))
    unaffected_files = {
        path: content
        for path, content in read_table_files(initial_load.table.history).items()
        if "2024-01-17" in path
    }
    restated_dates = [date(2024, 1, 14), RUN_DATE]
    with pytest.raises(SimulatedInterruption):
        make_member_load(lake, on_step=stop_after(step)).restate(
            restated_dates, at(17, 9)
        )
    assert initial_load.table.history.read().count() >= 5

    load = make_member_load(lake)
    assert_rows(
        load.restate(restated_dates, at(17, 9)).drop("rows_before"),
        zip(restated_dates, (1, 3)),
    )
    assert_rows(members(load), [LOADED[0], *LOADED, LOADED[1], (3, None, None)])
    assert unaffected_files.items() <= read_table_files(load.table.history).items()
    assert {row.load_date.day for row in load.table.keys.read().collect()} == {17}
    committed_files = read_parquet_bytes(lake.root)
    assert_rows(
        make_member_load(lake, rows=[]).restate(restated_dates, at(17, 9)),
        zip(restated_dates, (1, 3), (1, 3)),
    )
    assert read_parquet_bytes(lake.root) == committed_files


def test_restatement_includes_late_arriving_rows(lake, frame):
    rows = [
        (1, at(15), None),
        (2, at(15), at(16, 3, 5)),
        (3, at(15), at(17)),
        (4, at(15), at(19)),
    ]
    source = StubSource(frame("id bigint, changed timestamp, came timestamp", rows))
    load = TableLoad(
        lake,
        source,
        replace(MEMBER_SPEC, arrival_column="came"),
        PLAINTEXT_PLAN.without(["name", "level"]),
    )
    load.run_date(RUN_DATE)
    assert_rows(load.restate([RUN_DATE], at(18)), [(RUN_DATE, 2, 3)])


def test_restatement_supports_same_load_date_and_empty_source(lake):
    make_member_load(lake, rows=MEMBER_ROWS[:1]).run_date(RUN_DATE)
    assert_rows(
        make_member_load(lake).restate([RUN_DATE], at(16, 9)), [(RUN_DATE, 1, 3)]
    )
    load = make_member_load(lake, rows=[])
    assert_rows(members(load), LOADED)
    assert_rows(load.restate([RUN_DATE], at(16, 10)), [(RUN_DATE, 3, 0)])
    assert load.table.keys.read().isEmpty() and load.table.quarantine.read().isEmpty()
    with pytest.raises(ValueError, match="stamped later"):
        load.restate([RUN_DATE], at(16))


def test_column_metadata_is_preserved_across_appends_and_rewrites(lake, frame):
    special_chars_comment = "The member's \\n token,\nor ${env:HOME}"
    sheet_rows = [
        ("id", "INT64", "FALSE", "", "", "REQUIRED", "From the sheet"),
        ("row_loaded_ts", "TIMESTAMP", "FALSE", "", "", "", "Load time"),
        ("name", "STRING", "TRUE", "id", "id", "REQUIRED", special_chars_comment),
        ("level", "STRING", "FALSE", "", "", "required", ""),
    ]
    sheet_df = frame(
        SCHEMAS["data_dictionary"],
        [("public", "member", 3 * n, *row) for n, row in enumerate(sheet_rows)],
    )
    catalog_rows = [("id", "int8", 1, "From the catalog"), ("name", "text", 2, "")]
    catalog_df = frame(
        SCHEMAS["source_catalog"], [("public", "member", *row) for row in catalog_rows]
    )
    load = make_member_load(lake, plan_table(sheet_df, catalog_df, MEMBER_SPEC))
    load.run_date(RUN_DATE)
    load.run_date(date(2024, 1, 17))
    migrations.encrypt_stored_column(load.table, "id", EncryptedColumn("level", "id"))
    migrations.decrypt_stored_column(load.table, "name")

    assert_rows(
        lake.documentation().drop("lake_table", "table_description"),
        [
            ("member", "id", 1, "From the catalog", True, False),
            ("member", "row_loaded_ts", 2, "Load time", False, False),
            ("member", "name", 3, special_chars_comment, True, False),
            ("member", "level", 4, None, False, True),
        ],
    )
    history_df = load.table.history.read()
    assert (
        history_df.schema["name"].metadata["comment"] == special_chars_comment
        and history_df.where("name IS NULL").count() == 1
    )


def test_keys_and_staging_use_restricted_root(lake, tmp_path):
    load = make_member_load(
        replace(lake, restricted_root=str(tmp_path)),
        on_step=stop_after(CommitStep.APPENDED),
    )
    with pytest.raises(SimulatedInterruption):
        load.run_date(RUN_DATE)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "lake_keys",
        "lake_staging",
    ]
    assert [path.name for path in Path(lake.root).iterdir()] == ["lake"]


def test_manifest_load_reports_outcome_per_table(lake, frame):
    def make_manifest(name, sheet_id, *entries):
        return (
            name,
            "club",
            "public",
            "postgresql",
            name,
            "0 0 * * *",
            None,
            sheet_id,
            list(entries),
        )

    names = ("a", "flagged", "sheetless")
    daily_entries = [
        {"name": name, "date_col": "changed", "encryption": name == "flagged"}
        for name in names
    ]
    full_load_entries = [
        {"name": "a", "status": "on"},
        {"name": "a", "status": "on"},
        {"name": "flagged", "status": "off"},
    ]
    manifests_df = frame(
        SCHEMAS["table_manifest"],
        [
            make_manifest("daily", "sheet", *daily_entries),
            make_manifest("whole", None, *full_load_entries),
        ],
    )
    sheet_rows = [
        ("public", table, 1, "id", "INT64", "FALSE", "", "", "", "")
        for table in ("a", "flagged")
    ]
    source = StubSource(frame(MEMBER_SCHEMA, MEMBER_ROWS))
    job = ManifestLoad(
        lake, source, frame(SCHEMAS["data_dictionary"], sheet_rows), None
    )

    other_outcomes = [
        *[(name, "failed", None) for name in names],
        ("flagged", "paused", None),
    ]
    for run_date, outcome, expected_count in [
        (date(2023, 1, 1), "empty", 0),
        (RUN_DATE, "loaded", 5),
        (RUN_DATE, "loaded", 5),
    ]:
        report_df = job.run(manifests_df, run_date).select(
            "table_name", "outcome", "rows_stored"
        )
        assert_rows(
            report_df,
            [("a", outcome, expected_count), ("a", "loaded", 7), *other_outcomes],
        )

    report_df = replace(job, barred_ids={"a": {"id": [2]}}).catch_up(
        manifests_df, date(2024, 1, 13), date(2024, 1, 16)
    )
    assert_rows(
        report_df.where("table_name = 'a'").select(
            F.day("run_date"), "outcome", "rows_stored"
        ),
        [(13, "empty", 0), (14, "loaded", 1), (15, "loaded", 5), (16, "loaded", 2)],
    )
