from dataclasses import replace

import pytest

from lakeload.bank.tables import SCHEMAS
from lakeload.plans.columns import ColumnRules, map_catalog_types
from lakeload.plans.documentation import ColumnDocumentation, TableDocumentation
from lakeload.plans.manifests import TableSpec, build_manifest_tasks
from lakeload.plans.table_plan import ColumnPlan, PlanError, TablePlan, plan_table
from tests.compare import assert_rows
from tests.support import MEMBER_SPEC

ID = ("id", "STRING", "FALSE", "", "")
NAME_SHEET_ROW = ("name", "string", "TRUE", "id", "id")


@pytest.fixture
def plan(frame):
    def build_plan(*sheet_rows, encrypted=None, source_type="int4"):
        rows = [
            ("public", "member", ordinal, *row, "", "")
            for ordinal, row in enumerate(sheet_rows, 1)
        ]
        other_schema_row = ("other", "member", 1, "id", "BOOL", "TRUE", "", "", "", "")
        dictionary_df = frame(
            SCHEMAS["data_dictionary"], [other_schema_row, *reversed(rows)]
        )
        catalog_df = frame(
            SCHEMAS["source_catalog"],
            [("public", "member", "id", source_type, 1, None)],
        )
        return plan_table(
            dictionary_df, catalog_df, replace(MEMBER_SPEC, encrypted=encrypted)
        )

    return build_plan


def test_plan_takes_columns_from_sheet_and_types_from_catalog(plan):
    documentation = TableDocumentation(
        (ColumnDocumentation("id"), ColumnDocumentation("name")), source_table="member"
    )
    assert plan(ID, NAME_SHEET_ROW) == TablePlan(
        (ColumnPlan("id", "INT64"), ColumnPlan("name", "STRING", "id")),
        "id",
        documentation,
    )
    assert plan(ID, source_type="").columns == (ColumnPlan("id", "STRING"),)


@pytest.mark.parametrize(
    ("rows", "settings", "fault"),
    [
        ([], {}, "no dictionary sheet"),
        ([ID, ID], {}, "repeated_column"),
        ([ID], {"source_type": "inet"}, "unsupported type 'INET'"),
        ([ID], {"encrypted": True}, "flag_mismatch"),
        ([ID, NAME_SHEET_ROW], {"encrypted": False}, "flag_mismatch"),
        ([ID, ("log_data", *ID[1:])], {}, "excluded_column"),
        ([ID, ("load_date", *ID[1:])], {}, "reserved name"),
        ([ID, ("name", "STRING", "TRUE", "name", "id")], {}, "bad_key"),
        ([ID, ("name", "STRING", "TRUE", "id", "")], {}, "bad_associated_column"),
    ],
)
def test_invalid_sheets_raise_plan_error(plan, rows, settings, fault):
    with pytest.raises(PlanError, match=fault):
        plan(*rows, **settings)


def test_plan_uses_first_key_column_and_warns_about_second(plan, caplog):
    assert (
        plan(
            ID,
            NAME_SHEET_ROW,
            ("code", *ID[1:]),
            ("mail", "STRING", "TRUE", "code", "id"),
        ).key_column
        == "id"
    )
    assert "second_key in mail" in caplog.text


def test_type_mapping_applies_overrides_and_exclusions(frame):
    source_types = {
        "a": "int2",
        "b": "numeric",
        "c": "_text",
        "d": "bool",
        "e": "timestamptz",
    }
    source_types |= {"price": "numeric", "blob": "text"}
    catalog_df = frame(
        SCHEMAS["source_catalog"],
        [("s", "t", name, udt, 1, None) for name, udt in source_types.items()],
    )
    mapped_df = map_catalog_types(
        catalog_df, ColumnRules({"price": "NUMERIC"}, ("blob",))
    ).select("column_name", "data_type")
    assert_rows(
        mapped_df,
        zip(
            source_types,
            ["INT64", "FLOAT64", "STRING", "BOOL", "TIMESTAMP", "NUMERIC"],
            strict=False,
        ),
    )


def test_status_and_overrides_apply_only_to_legacy_manifests(frame):
    entries = [
        {"name": "t", "status": "On", "db_schema": "x", "schedule": "own"},
        {"status": "on", "encryption": True},
    ]
    sheet_ids = {"new": "id", "old": None}
    manifests = [
        (name, "db", "s", "pg", "lake", "base", None, sheet_id, entries)
        for name, sheet_id in sheet_ids.items()
    ]
    tasks_df = build_manifest_tasks(frame(SCHEMAS["table_manifest"], manifests))
    assert_rows(
        tasks_df.select("schedule", "enabled", "lake_table", "key_table"),
        [
            ("5 3 * * *", True, "dl__db__s__t__dev", None),
            ("5 3 * * *", True, None, None),
            ("own", False, "dl__db__x__t__dev", None),
            ("base", True, None, None),
        ],
    )


def test_table_spec_requires_fully_qualified_name():
    with pytest.raises(ValueError, match="schema"):
        TableSpec("db", "", "t")
