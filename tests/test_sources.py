"""Readers. The payloads, their corruptions and the credentials are made up for the tests."""

import json
import uuid
from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from lakeload.bank.tables import SCHEMAS
from lakeload.functions.clock import EPOCH
from lakeload.operators.extract import filter_by_run_window
from lakeload.plans.manifests import TableSpec
from lakeload.sources import downloads
from lakeload.sources.folder import TableFolder
from lakeload.sources.manifest_files import read_manifests
from lakeload.sources.records import read_csv, read_json_records, write_json_records
from lakeload.sources.sheets import read_sheets, write_sheets
from tests.compare import assert_rows, records
from tests.support import at

RECORD_SCHEMA = StructType().add("rank", "long").add("name", "string")
DOWNLOAD_SCHEMA = "fetch_id bigint, http_status int, body string"


def make_downloads_df(frame, bodies):
    return frame(
        DOWNLOAD_SCHEMA,
        [(fetch_id, 200, body) for fetch_id, body in enumerate(bodies)]
        + [(-1, 503, "[{}]")],
    )


def test_csv_lines_are_parsed_or_reported_as_malformed(frame):
    valid_lines = {
        '1,"a, ""b"""': (1, 'a, "b"'),
        '"007",5" disk': (7, '5" disk'),
        ',""': (None, None),
    }
    valid_lines["2, é\rx "] = (2, " é\rx ")
    valid_lines['3,"' + 'long ""' * 20_000 + '"'] = (3, 'long "' * 20_000)
    malformed_lines = {
        '1,"cut': "bad_quotes",
        '1,"a"b': "bad_quotes",
        "1": "field_count",
        "1,a,": "field_count",
    }
    malformed_lines["-1,a"] = "bad_number"
    downloads_df = make_downloads_df(
        frame,
        ["\r\n".join(valid_lines) + "\n\n" + "\n".join(malformed_lines), None, ""],
    )
    assert_rows(
        downloads.parse_csv_records(downloads_df, RECORD_SCHEMA),
        [(0, line_no, *row) for line_no, row in enumerate(valid_lines.values(), 1)],
    )
    assert_rows(
        downloads.find_malformed_csv_lines(downloads_df, RECORD_SCHEMA),
        [(0, line_no, *row) for line_no, row in enumerate(malformed_lines.items(), 7)],
    )
    assert_rows(downloads.get_failed_downloads(downloads_df), [(-1, 503)])


def test_long_fields_accept_only_in_range_json_integers(frame):
    ranks = [
        "-5",
        '"5"',
        "5.0",
        "5e0",
        "true",
        "[5]",
        str(2**63),
        "null",
        '{"a": 1, "a": 2}',
        '""',
    ]
    body = (
        "["
        + ",".join(
            f'{{"rank": {rank}, "Name": "no", "name": "a\\u00e9"}}' for rank in ranks
        )
        + ", {}]"
    )
    expected = [(-5, "aé"), *[(None, "aé")] * 9, (None, None)]
    assert_rows(
        downloads.parse_json_records(
            make_downloads_df(frame, [body]), RECORD_SCHEMA
        ).select("rank", "name"),
        expected,
    )


def test_json_payload_must_be_single_array_of_objects(frame):
    invalid_bodies = [
        "{}",
        "null",
        " ",
        "[1]",
        "[{}, null]",
        "[[]]",
        '[""]',
        '""',
        "[{},]",
        "[{'rank': 1}]",
        '[{"x": NaN}]',
    ]
    invalid_bodies += [
        "[{}] junk",
        "[{}],[{}]",
        "[{}]]}",
        '[{"rank": tru, "name": "x"}]',
        '[{"name": "cut',
    ]
    downloads_df = make_downloads_df(frame, [None, "", " [ ]\n", *invalid_bodies])
    assert downloads.parse_json_records(downloads_df, RECORD_SCHEMA).isEmpty()
    expected = [
        (0, "missing"),
        (1, "missing"),
        *[(index + 3, "broken") for index in range(len(invalid_bodies))],
    ]
    assert_rows(
        downloads.find_invalid_json_payloads(downloads_df, RECORD_SCHEMA), expected
    )


EDITS = st.tuples(
    st.integers(0, 60), st.integers(0, 3), st.sampled_from(['"', *"[]{},: x", ""])
)


@given(st.lists(EDITS, min_size=150))
def test_fuzzed_payload_record_counts_match_python_json_parser(frame, edits):
    valid_body = '[{"rank": 1, "name": "a", "more": [{"x": null}]}, {"rank": 22}]'
    bodies = [
        valid_body[:offset] + replacement + valid_body[offset + length :]
        for offset, length, replacement in edits
    ]

    def count_records(body):
        try:
            parsed = json.loads(body)
        except ValueError:
            return 0
        return (
            len(parsed)
            if isinstance(parsed, list)
            and all(isinstance(item, dict) for item in parsed)
            else 0
        )

    expected = [
        (fetch_id,)
        for fetch_id, body in enumerate(bodies)
        for _ in range(count_records(body))
    ]
    assert_rows(
        downloads.parse_json_records(
            make_downloads_df(frame, bodies), RECORD_SCHEMA
        ).select("fetch_id"),
        expected,
    )


def test_json_and_csv_file_io(spark, frame, tmp_path):
    schema = "name string, seen timestamp"
    rows = [(None, at(1, 2, 3, 4, 567891))]
    write_json_records(frame(schema, rows), str(tmp_path / "lines"))
    assert '"name":null' in "".join(
        path.read_text() for path in tmp_path.glob("lines/*.json")
    )
    assert_rows(read_json_records(spark, str(tmp_path / "lines"), schema), rows)

    (tmp_path / "array.json").write_text('[{"rank": 1},\n {"name": "b"}]')
    json_array_df = read_json_records(
        spark, str(tmp_path / "array.json"), RECORD_SCHEMA, as_arrays=True
    )
    assert_rows(json_array_df, [(1, None), (None, "b")])
    (tmp_path / "bare.csv").write_text('1,"a ""b"""\n')
    assert_rows(
        read_csv(spark, str(tmp_path / "bare.csv"), RECORD_SCHEMA), [(1, 'a "b"')]
    )


def test_sheet_round_trip_preserves_values(spark, frame, tmp_path):
    cells = [
        "",
        " pad ",
        'say "hi", then',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "back\\",
        '""',
        "#é🙂",
        "Column Name",
        "\n",
    ]
    rows = [
        ("007", "a b/c", ordinal, *[cell] * 7) for ordinal, cell in enumerate(cells, 1)
    ] + [("007", "1", 1, *["x"] * 7)]
    write_sheets(
        frame(SCHEMAS["data_dictionary"], rows[::-1]), str(tmp_path / "sheets")
    )
    assert len(list(tmp_path.rglob("*.csv"))) == 2
    assert_rows(read_sheets(spark, str(tmp_path / "sheets")), rows)


@pytest.fixture
def sheet_file(tmp_path):
    path = tmp_path / "table_schema=s" / "table_name=t" / "sheet.csv"
    path.parent.mkdir(parents=True)
    return path


def test_reads_sheet_with_crlf_line_endings(spark, tmp_path, sheet_file):
    header = (
        "Column Name,Data type,PII,Encrypted Key,Supported Key,Required,Description"
    )
    sheet_file.write_bytes(
        f'{header}\r\nid,INT64,FALSE,,,,"two\nlines"\r\nx,BOOL,FALSE,,,,last\r\n'.encode()
    )
    assert_rows(
        read_sheets(spark, str(tmp_path)).select("ordinal", "description"),
        [(1, "two\nlines"), (2, "last")],
    )


def test_sheet_columns_are_resolved_by_header_name(spark, tmp_path, sheet_file):
    sheet_file.write_text(
        "PII,Owner,Data type,Column Name\nFALSE,sales,INT64,id\nTRUE\n",
        encoding="utf-8-sig",
    )
    expected = [
        ("s", "t", 1, "id", "INT64", "FALSE", *[""] * 4),
        ("s", "t", 2, "", "", "TRUE", *[""] * 4),
    ]
    assert_rows(read_sheets(spark, str(tmp_path)), expected)


def test_sheet_without_pii_header_raises(spark, tmp_path, sheet_file):
    header = (
        "Column Name,Data type,Secret,Encrypted Key,Supported Key,Required,Description"
    )
    sheet_file.write_text(f"{header}\nid,INT64,,,,,\n")
    with pytest.raises(Exception, match="sheet.csv lacks: PII"):
        read_sheets(spark, str(tmp_path)).select("column_name").collect()


def test_reads_sheet_with_many_extra_columns(spark, tmp_path, sheet_file):
    header = [
        '"two\nlines"',
        *(f"Note {n}" for n in range(34)),
        "Column Name,Data type,PII,Required,Description",
    ]
    sheet_file.write_text(
        ",".join(header) + "\n" + "," * 35 + "id,INT64,FALSE,REQUIRED,The number\n"
    )
    assert_rows(
        read_sheets(spark, str(tmp_path)).select("required", "description"),
        [("REQUIRED", "The number")],
    )


@pytest.mark.parametrize("content", ["", "\n", " \r\n\n"])
def test_blank_sheet_raises(spark, tmp_path, sheet_file, content):
    sheet_file.with_name("sound.csv").write_text("Column Name,Data type,PII\n")
    sheet_file.write_text(content)
    with pytest.raises(ValueError, match="sheet.csv lacks: .*PII"):
        read_sheets(spark, str(tmp_path))


def test_reads_current_and_legacy_manifest_formats(spark, tmp_path):
    pytest.importorskip("yaml")
    common_yaml = "database: club\nschema: public\ntype: postgresql\ndataset: lake\nschedule: 0 17 * * *\n"
    current_yaml = (
        "gsheet_id: abc\ntables:\n- {name: a, encryption: true, date_col: changed}\n"
    )
    (tmp_path / "live.yaml").write_text(common_yaml + current_yaml)
    (tmp_path / "older.yml").write_text(
        common_yaml + "tables:\n- {name: b, status: on, schema: other}\n"
    )
    current, legacy = records(read_manifests(spark, str(tmp_path)))
    assert (current["sheet_id"], legacy["sheet_id"], legacy["manifest_name"]) == (
        "abc",
        None,
        "older",
    )
    assert list(current["entries"][0].values()) == [
        "a",
        True,
        "changed",
        None,
        None,
        None,
    ]
    assert list(legacy["entries"][0].values()) == ["b", None, None, "on", "other", None]

    (tmp_path / "typo.yaml").write_text(
        common_yaml + "tables:\n- {name: c, encryption: ture}\n"
    )
    with pytest.raises(ValueError, match="encryption of c"):
        read_manifests(spark, str(tmp_path))


VISITS = [
    (hour, at(10) + timedelta(hours=hour, microseconds=1)) for hour in range(241)
] + [(-1, None)]


@pytest.fixture(scope="module")
def database_url(frame):
    """Create an in-memory Derby database in the test JVM and return its JDBC URL."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    frame("ID bigint, CHANGED timestamp", VISITS).write.jdbc(
        f"{url};create=true", "club.visit"
    )
    frame("ID bigint, CHANGED timestamp").write.jdbc(url, "club.vacant")
    frame("ID bigint, CHANGED timestamp", [*VISITS[::-1], (-2, EPOCH)]).write.jdbc(
        url, "club.lopsided"
    )
    return url


def test_exported_tables_with_same_name_are_resolved_by_schema(spark, tmp_path):
    for row_count, schema in enumerate(("club", "shop"), 1):
        spark.range(row_count).write.parquet(str(tmp_path / schema / "visit.parquet"))
    assert (
        TableFolder(spark, str(tmp_path), by_schema=True)
        .extract(TableSpec("db", "shop", "visit"))
        .count()
        == 2
    )
