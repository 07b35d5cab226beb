from datetime import date

import pytest

from lakeload.models.build import FrameModel, Seed, SqlModel, build_models
from lakeload.models.data_tests import ColumnTests, require_passing, run_tests
from lakeload.models.incremental import DailyModel
from lakeload.models.project import Project
from tests.compare import assert_rows
from tests.support import at, read_table_files

MODELS = [
    SqlModel("ones", "SELECT * FROM {ids} WHERE id = 1"),
    FrameModel("ids", lambda source: source, inputs=["source"]),
]


def test_models_are_built_in_dependency_order_and_tested(lake, frame):
    built_models = build_models(
        lake, {"source": frame("id bigint", [(1,), (None,)])}, MODELS
    )
    report_df = run_tests(
        built_models, [ColumnTests(name, "id") for name in built_models]
    )
    assert_rows(
        report_df.drop("column_name"),
        [
            ("ids", "unique", 2, 0, "pass"),
            ("ids", "not_null", 2, 1, "fail"),
            ("ones", "unique", 1, 0, "pass"),
            ("ones", "not_null", 1, 0, "pass"),
        ],
    )
    with pytest.raises(RuntimeError, match="not_null of ids.id"):
        require_passing(report_df)
    require_passing(
        run_tests(built_models, [ColumnTests("ids", "id")], exclude=["ids"])
    )


def test_rebuild_replaces_table_only_on_success(lake, frame):
    build_models(lake, {"source": frame("id bigint", [(7,)])}, MODELS)
    failing_df = (
        frame("id bigint", [(1,)])
        .checkpoint()
        .selectExpr("id", "string(raise_error('made up')) AS flaw")
    )
    with pytest.raises(Exception, match="made up"):
        build_models(lake, {"source": failing_df}, MODELS)
    assert_rows(lake.derived("ids").read(), [(7,)])
    rebuilt_models = build_models(
        lake, {"source": frame("id bigint, x string", [(1, "new")])}, MODELS
    )
    assert_rows(rebuilt_models["ones"], [(1, "new")])


def test_rejects_unknown_inputs_before_building(lake):
    with pytest.raises(ValueError, match="named source"):
        build_models(lake, {}, MODELS)


def test_seed_overwrites_previous_load(lake, tmp_path):
    seed = Seed("codes", str(tmp_path / "codes.csv"), "code string, weight int")
    for code in ("007", "008"):
        (tmp_path / "codes.csv").write_text(f"code,weight\n{code},1\n")
        assert_rows(build_models(lake, {}, [], [seed])["codes"], [(code, 1)])


def test_project_builds_from_lake_tables_and_seeds(lake, frame, tmp_path, monkeypatch):
    lake.derived("visits").rebuild(frame("code string", [("a",), ("a",), ("{b}",)]))
    files = {
        "models/named.sql": "SELECT name FROM {braced} LEFT JOIN {names} USING (code)",
        "models/braced.sql": "-- All of them.\nSELECT * FROM {visits} WHERE code IN ('a', '{{b}}')\n",
        "seeds/names.csv": "code,name\na,first\n",
        "project.toml": (
            "models.named = { stored = true, tests = { name = ['unique', 'not_null'] } }\n"
            "models.braced = { description = 'All visits', columns = { code = 'Where to' } }\n"
            "seeds.names = { schema = 'code string, name string', tests = { code = ['unique'] } }\n"
        ),
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)

    project = Project.read(tmp_path)
    report_df = run_tests(project.build(lake), project.tests).select(
        "model_name", "check_name", "failures"
    )
    assert_rows(
        report_df,
        [("named", "unique", 1), ("named", "not_null", 1), ("names", "unique", 0)],
    )
    assert read_table_files(lake.derived("named")) and not read_table_files(
        lake.derived("braced")
    )
    assert_rows(
        lake.documentation().select(
            "table_name",
            "column_name",
            "description",
            "is_required",
            "table_description",
        ),
        [
            ("braced", "code", "Where to", False, "All visits"),
            ("named", "name", None, True, None),
        ],
    )

    monkeypatch.setattr(lake.spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="seed_folder"):
        project.build(lake)


def test_rejects_unknown_model_and_test_names(tmp_path):
    (tmp_path / "project.toml").write_text("models.absent = { stored = true }")
    with pytest.raises(ValueError, match="no SQL file: absent"):
        Project.read(tmp_path)
    with pytest.raises(ValueError, match="some of: unique, not_null"):
        ColumnTests("ids", "id", ["uniqe"])


def test_incremental_update_rewrites_only_affected_partitions(lake, frame):
    model = DailyModel(
        lake.derived("sizes", "day"), "changed", lambda df: df.groupBy("day").count()
    )
    old_rows = [(at(1),), (at(2),), (at(3),)]
    new_rows = [(at(1, 23),), (at(3),), (None,)]
    model.build(frame("changed timestamp", old_rows))
    unaffected_files = {
        path: content
        for path, content in read_table_files(model.table).items()
        if "2024-01-02" in path
    }
    for _ in range(2):
        updated_days = model.update(
            frame("changed timestamp", old_rows + new_rows),
            frame("changed timestamp", new_rows),
        )
        assert updated_days == [date(2024, 1, 1), date(2024, 1, 3)]
        assert_rows(
            model.table.read(),
            [(2, date(2024, 1, 1)), (1, date(2024, 1, 2)), (2, date(2024, 1, 3))],
        )
    assert (
        unaffected_files
        and unaffected_files.items() <= read_table_files(model.table).items()
    )
