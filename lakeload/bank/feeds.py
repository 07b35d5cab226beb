"""Ingest the third-party stadium feed, delivered as headerless CSV or JSON arrays."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from lakeload.bank.tables import open_tables
from lakeload.models.build import materialize_table
from lakeload.session import run_concurrently
from lakeload.sources import downloads
from lakeload.sources.records import read_json_records, write_json_records
from lakeload.storage.lake import Lake

# Schema of a feed record. Field order matches the CSV column order.
STADIUM_SCHEMA = (
    StructType()
    .add("rank", "long")
    .add("stadium", "string")
    .add("capacity", "long")
    .add("region", "string")
    .add("country", "string")
    .add("city", "string")
    .add("images", "string")
    .add("home_team", "string")
)


def _read_feed(spark: SparkSession, data_dir: str, body_format: str) -> DataFrame:
    return open_tables(spark, data_dir)["stadium_feed"].where(
        col("body_format") == body_format
    )


def csv_to_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert CSV downloads to JSON files and return the records. Quarantine failed downloads and malformed lines."""
    feed = _read_feed(spark, data_dir, "csv")
    lake = Lake.scratch(spark)
    records = downloads.parse_csv_records(feed, STADIUM_SCHEMA)
    output_dir = f"{lake.root}/stadium_records"
    run_concurrently(
        spark,
        [
            partial(write_json_records, records, output_dir),
            partial(
                materialize_table,
                lake,
                "stadium_failed_downloads",
                downloads.get_failed_downloads(feed),
            ),
            partial(
                materialize_table,
                lake,
                "stadium_bad_lines",
                downloads.find_malformed_csv_lines(feed, STADIUM_SCHEMA),
            ),
        ],
    )
    return read_json_records(spark, output_dir, records.schema)


_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",][^,]*|'

CSV_RECORDS_SQL = rf"""
WITH bodies AS (
    SELECT fetch_id, regexp_split_to_array(body, '\r?\n') AS lines
    FROM stadium_feed WHERE body_format = 'csv' AND http_status = 200),
lines AS (SELECT fetch_id, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line FROM bodies),
cells AS (
    SELECT fetch_id, line_no,
           [nullif(CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
            FOR cell IN regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1)] AS c
    FROM lines WHERE regexp_full_match(line, '(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN})){{7}}'))
SELECT fetch_id, line_no, try_cast(c[1] AS BIGINT) AS rank, c[2] AS stadium, try_cast(c[3] AS BIGINT) AS capacity,
       c[4] AS region, c[5] AS country, c[6] AS city, c[7] AS images, c[8] AS home_team
FROM cells
WHERE regexp_full_match(coalesce(c[1], ''), '\d{{0,18}}') AND regexp_full_match(coalesce(c[3], ''), '\d{{0,18}}')"""


def json_records_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid JSON downloads into typed records. Missing and malformed payloads are listed in an error table."""
    feed = _read_feed(spark, data_dir, "json")
    materialize_table(
        Lake.scratch(spark),
        "stadium_bad_payloads",
        downloads.find_invalid_json_payloads(feed, STADIUM_SCHEMA),
    )
    return downloads.parse_json_records(feed, STADIUM_SCHEMA).drop("total_records")


_JSON_ELEMENTS = r"""(
    WITH payloads AS (
        SELECT fetch_id, json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS elements
        FROM stadium_feed WHERE body_format = 'json' AND http_status = 200),
    elements AS (
        SELECT fetch_id, generate_subscripts(elements, 1)::INT AS record_no, unnest(elements) AS e,
               len(elements)::INT AS total_records
        FROM payloads WHERE list_bool_and([json_type(element) = 'OBJECT' FOR element IN elements]))
    SELECT fetch_id, record_no,
           try_cast(regexp_extract((e -> 'rank')::VARCHAR, '^-?\d+$') AS BIGINT) AS rank, e ->> 'stadium' AS stadium,
           try_cast(regexp_extract((e -> 'capacity')::VARCHAR, '^-?\d+$') AS BIGINT) AS capacity,
           e ->> 'region' AS region, e ->> 'country' AS country, e ->> 'city' AS city, e ->> 'images' AS images,
           e ->> 'home_team' AS home_team, total_records
    FROM elements)"""

JSON_RECORDS_SQL = f"SELECT * EXCLUDE (total_records) FROM {_JSON_ELEMENTS}"


def feed_preview(spark: SparkSession, data_dir: str, records: int = 10) -> DataFrame:
    """Return the rank and stadium of the first ``records`` records of each JSON download, with its total count."""
    preview_schema = StructType([STADIUM_SCHEMA["rank"], STADIUM_SCHEMA["stadium"]])
    return downloads.parse_json_records(
        _read_feed(spark, data_dir, "json"), preview_schema, first=records
    )


FEED_PREVIEW_SQL = f"""
SELECT fetch_id, record_no, rank, stadium, total_records FROM {_JSON_ELEMENTS} WHERE record_no <= 10"""
