import uuid

import pytest

from lakeload.bank.tables import SCHEMAS
from lakeload.cli import NOT_FINAL, main
from tests.compare import assert_rows
from tests.support import MEMBER_ROWS, MEMBER_SCHEMA, MEMBER_SPEC

SHEET_CSV = """Column Name,Data type,PII,Encrypted Key,Supported Key,Required,Description
row_loaded_ts,TIMESTAMP,FALSE,,,,
id,INT64,FALSE,,,REQUIRED,The member's number
name,STRING,TRUE,id,id,,
changed,TIMESTAMP,FALSE,,,,
"""


@pytest.fixture
def site(frame, tmp_path):
    """Write a table export, its data dictionary sheet and a manifest; return the directory and dataset name."""
    dataset = f"cli_{uuid.uuid4().hex}"
    frame(MEMBER_SCHEMA, MEMBER_ROWS[:3]).write.parquet(
        str(tmp_path / "export" / "member.parquet")
    )
    sheet_path = (
        tmp_path / "sheets" / "table_schema=public" / "table_name=member" / "sheet.csv"
    )
    sheet_path.parent.mkdir(parents=True)
    sheet_path.write_text(SHEET_CSV)
    (tmp_path / "club.yaml").write_text(
        f"database: club\nschema: public\ntype: postgresql\ndataset: {dataset}\n"
        "schedule: daily\ngsheet_id: x\ntables:\n"
        "- {name: member, encryption: true, date_col: changed}\n- {name: gone, date_col: changed}\n"
    )
    return tmp_path, dataset


def test_table_lifecycle_from_initial_load_to_purge(spark, site, capsys):
    folder, dataset = site
    lake_args = f"--lake {folder}/lake --dataset {dataset}"
    source_args = f"--folder {folder}/export --sheets {folder}/sheets --database club --schema public --table member"
    for command, expected_output in [
        (
            f"load {lake_args} {source_args} --date-column changed --run-date 2024-01-15/10:00 --encrypted",
            "loaded",
        ),
        (
            f"load {lake_args} {source_args} --date-column changed --since 2024-01-10 --run-date 2024-01-20",
            "loaded",
        ),
        (f"rotate-keys {lake_args} {MEMBER_SPEC.lake_table}", "4 keys rotated"),
        (f"compact {lake_args} {MEMBER_SPEC.lake_table}", "3 rows kept"),
        (f"clean-keys {lake_args} {MEMBER_SPEC.lake_table}", "0 keys destroyed"),
        (
            f"purge {lake_args} {MEMBER_SPEC.lake_table} --primary-key id --date-column changed --keep-from 2025-01-01",
            "2024-01-16\t1\t1\t0",
        ),
        (f"audit {lake_args} {MEMBER_SPEC.lake_table}", "name\t0\t0\t1\t0"),
    ]:
        assert main(command.split(), spark) == 0
        assert expected_output in capsys.readouterr().out


def test_data_subject_requests_and_column_migrations(spark, site, capsys):
    folder, dataset = site
    (folder / "people.txt").write_text("1\n")
    lake_args = f"--lake {folder}/lake --dataset {dataset}"
    plan_args = f"--sheets {folder}/sheets --database club"
    table_args = f"{lake_args} {MEMBER_SPEC.lake_table}"
    subject_args = f"--owner-column id --people {folder}/people.txt"
    stream_cmd = f"stream {lake_args} {plan_args} --schema public --table member --landing {folder}/export"
    assert (
        main(
            [
                *stream_cmd.split(),
                "--checkpoint",
                f"{folder}/progress",
                "--file-schema",
                MEMBER_SCHEMA,
            ],
            spark,
        )
        == 0
    )
    for command, expected_output in [
        (f"disclose {table_args} {subject_args} --output {folder}/copy", ""),
        (f"erase {table_args} {subject_args}", "1 keys destroyed"),
        (
            f"retype-column {table_args} changed DATE",
            "3 values could not be converted without loss",
        ),
        (
            f"calendar {table_args} --primary-key id --date-column changed",
            "1\t3\t2\tok\t2024-01-15",
        ),
        (
            f"encrypt-column {table_args} changed --key-column id --associated-column id",
            "1 keys added",
        ),
        (f"decrypt-column {table_args} name", ""),
    ]:
        assert main(command.split(), spark) == 0
        assert expected_output in capsys.readouterr().out
    assert_rows(spark.read.json(f"{folder}/copy").select("name"), [("Ann Ash",)])
    assert_rows(
        spark.table(f"{dataset}.{MEMBER_SPEC.lake_table}").select("name"),
        [(None,), ("Bo Birch",), ("Bo Beech",)],
    )


def test_commands_report_deleted_keys_remaining_in_storage(
    spark, site, capsys, next_run
):
    folder, dataset = site
    (folder / "people.txt").write_text("1\n")
    lake_args = f"--lake {folder}/lake --dataset {dataset}"
    source_args = f"--folder {folder}/export --sheets {folder}/sheets --database club --schema public --table member"
    load_cmd = (
        f"load {lake_args} {source_args} --date-column changed --run-date 2024-01-15"
    )
    for command, output in [
        (load_cmd, "loaded"),
        (
            f"{load_cmd} --restate-from 2024-01-15 --loaded-at 2024-01-17T09:00Z",
            "2024-01-15\t3\t3",
        ),
        (f"describe {lake_args}", "member\tid\t2\tThe member's number\tTrue\tFalse"),
    ]:
        assert main(command.split(), spark) == 0
        assert output in capsys.readouterr().out

    erase_cmd = (
        f"erase --owner-column id --people {folder}/people.txt --backlog unmatched"
    )
    for command in (erase_cmd, "expire --keep-from 2025-01-01"):
        next_run()
        assert (
            main(f"{command} {lake_args} {MEMBER_SPEC.lake_table}".split(), spark)
            == NOT_FINAL
        )
        output = capsys.readouterr().out
        assert "destroyed" not in output and f"{MEMBER_SPEC.lake_table}_keys/" in output


def test_unscheduled_loads_require_loaded_at(spark, site):
    folder, dataset = site
    path_args = f"--lake {folder}/lake --dataset {dataset} --folder {folder}/export --sheets {folder}/sheets"
    load_cmd = f"load {path_args} --database club --schema public --table member --date-column changed --run-date 2024-01-20"
    with pytest.raises(SystemExit, match="loaded-at"):
        main(f"{load_cmd} --whole".split(), spark)
    for scope_args, expected_count in [
        ("--whole --bar member id 2 --loaded-at 2024-01-20T08:00Z", 1),
        ("--repair id --loaded-at 2024-01-20T09:00Z", 3),
    ]:
        assert main(f"{load_cmd} {scope_args}".split(), spark) == 0
        assert (
            spark.table(f"{dataset}.{MEMBER_SPEC.lake_table}").count() == expected_count
        )


def test_load_from_jdbc_source(spark, frame, site):
    folder, dataset = site
    url = f"jdbc:derby:memory:{dataset}"
    frame(MEMBER_SCHEMA.upper(), MEMBER_ROWS[:3]).write.jdbc(
        f"{url};create=true", "club.member"
    )
    (folder / "sheets" / "table_schema=club").symlink_to(
        folder / "sheets" / "table_schema=public"
    )
    frame(SCHEMAS["source_catalog"]).write.parquet(f"{folder}/catalog")

    source_args = f"--jdbc-url {url} --catalog {folder}/catalog --database club --schema club --table member"
    path_args = f"--lake {folder}/lake --dataset {dataset} --sheets {folder}/sheets"
    window_args = "--date-column changed --run-date 2024-01-16 --lookback-days 3"
    assert main(f"load {source_args} {path_args} {window_args}".split(), spark) == 0
    assert_rows(
        spark.table(f"{dataset}.dl__club__club__member__dev").select("id"),
        [(1,), (2,), (2,)],
    )


def test_failed_data_test_fails_build_unless_excluded(spark, site):
    folder, dataset = site
    (folder / "models").mkdir()
    (folder / "models" / "ids.sql").write_text("SELECT 1 AS id UNION ALL SELECT NULL")
    (folder / "project.toml").write_text("models.ids.tests.id = ['not_null']")
    build_cmd = f"build --lake {folder}/lake --dataset {dataset} {folder}"
    assert [
        main(command.split(), spark)
        for command in (build_cmd, f"{build_cmd} --exclude ids")
    ] == [1, 0]


def test_errors_return_nonzero_exit_code(spark, site, capsys):
    pytest.importorskip("yaml")
    folder, _ = site
    input_args = f"--manifests {folder}/club.yaml --sheets {folder}/sheets"
    assert main(f"validate {input_args}".split(), spark) == 1
    assert "gone\tno_sheet" in capsys.readouterr().out
    path_args = f"--lake {folder}/lake --folder {folder}/export"
    command = (
        f"load-manifests {input_args} {path_args} --database club --run-date 2024-01-15"
    )
    assert main(command.split(), spark) == 1
    assert "member\tencrypted\tloaded\tNone\t3\t2" in capsys.readouterr().out


def test_error_lists_missing_arguments(capsys):
    with pytest.raises(SystemExit):
        main(["load", "--folder", "export"])
    assert (
        "--schema, --table, --database, --sheets, --run-date, --date-column"
        in capsys.readouterr().err
    )
