"""Multi-step workflows on a persistent lake, where jobs share state only through stored data."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_micros, zeroifnull
from pyspark.sql.types import StructType

from lakeload.bank import sql
from lakeload.bank.loads import (
    BULK_LOAD_OPTIONS,
    FIRST_MISSED_RUN,
    read_core_manifests,
    create_manifest_job,
)
from lakeload.bank.privacy import get_users_with_status
from lakeload.bank.tables import (
    LOGINS,
    PAYMENTS,
    REQUESTS,
    RUN_DATE,
    open_tables,
    build_table_plan,
)
from lakeload.jobs.key_upkeep import rotate_keys
from lakeload.jobs.retention import expire_loads
from lakeload.jobs.subject_requests import erase_subjects
from lakeload.jobs.table_load import TableLoad
from lakeload.models.build import FrameModel, build_models
from lakeload.names import BATCH_ID, KEY_ID, LOAD_DATE, LOADED_AT
from lakeload.operators.encryption import plaintext_values, decrypt_with_key_rings
from lakeload.operators.key_rings import build_key_rings
from lakeload.operators.relational import union_all
from lakeload.plans.documentation import ColumnDocumentation, TableDocumentation
from lakeload.plans.schedule import DAILY_SCHEDULE, date_range
from lakeload.storage.lake import Lake

log = logging.getLogger(__name__)

FIRST_RETAINED_RUN = date(2024, 1, 11)
LAST_CATCH_UP_RUN = date(2024, 1, 17)
RESTATED_RUNS = date_range(date(2024, 1, 10), date(2024, 1, 12))
RESTATED_AT = datetime(2024, 1, 16, 9, tzinfo=UTC)

PAYMENT_IDS = FrameModel(
    "payment_ids",
    lambda payments: payments.select("id"),
    inputs=["payments"],
    documentation=TableDocumentation(
        (ColumnDocumentation("id", "The primary key for this table", True),),
        "A starter model",
    ),
)


def _with_run_date(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "run_date", DAILY_SCHEDULE.run_date_of(timestamp_micros(BATCH_ID))
    )


def lake_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load logins, erase closed users, expire old runs, rotate keys, then catch up without restoring deleted data.

    Returns the stored rows, each with its birth date (null if no longer decryptable) and encryption key count.
    """
    tables = open_tables(spark, data_dir)
    lake = Lake.scratch(spark)
    plan = build_table_plan(tables, LOGINS)

    initial_load = TableLoad(lake, tables, LOGINS, plan)
    initial_load.writer.prepare_history()
    initial_load.catch_up(FIRST_MISSED_RUN, RUN_DATE)
    erase_subjects(
        lake.table(LOGINS.lake_table), get_users_with_status(tables, "CLOSED")
    )
    expire_loads(
        lake.table(LOGINS.lake_table),
        keep_from=DAILY_SCHEDULE.load_time(FIRST_RETAINED_RUN).date(),
    )
    rotate_keys(lake.table(LOGINS.lake_table))
    TableLoad(lake, tables, LOGINS, plan).catch_up(FIRST_MISSED_RUN, LAST_CATCH_UP_RUN)

    logins = lake.table(LOGINS.lake_table)
    for stale_dir in logins.remnants():
        log.warning("%s still holds destroyed keys or plaintext.", stale_dir)
    history = logins.history.read()
    keys = logins.keys.read()
    encryption_spec = plan.sealing.only("birth_date")
    key_rings = build_key_rings(history, keys, encryption_spec).join(
        keys.groupBy(KEY_ID).count(), KEY_ID
    )
    decrypted_df = _with_run_date(
        decrypt_with_key_rings(history, key_rings, encryption_spec).withColumns(
            plaintext_values(encryption_spec)
        )
    )
    key_count = zeroifnull("count").alias("keys_stored")
    return decrypted_df.select(
        "run_date", "id", LOADED_AT, "user_id", "birth_date", "update_date", key_count
    )


REMAINING_LOGINS_SQL = f"""
WITH closed AS (SELECT user_id, true AS is_closed FROM {sql.LATEST_USERS} WHERE status = 'CLOSED')
SELECT run_date, id, run_date + INTERVAL '1 day 3 hours 5 minutes' AS row_loaded_ts, user_id,
       CASE WHEN is_closed IS NULL THEN birth_date END AS birth_date, update_date,
       (is_closed IS NULL)::BIGINT AS keys_stored
FROM {sql.LOGINS} LEFT JOIN closed USING (user_id)
JOIN {sql.days("2024-01-11", "2024-01-17", "run_date")} ON {sql.in_window("update_date", "run_date")}
WHERE user_id IS NOT NULL AND (is_closed IS NULL OR run_date <= DATE '2024-01-15')"""


def run_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load eight runs of requests as of their load times, then restate three to include late-arriving rows."""
    tables = open_tables(spark, data_dir)
    spec_with_arrival = replace(REQUESTS, arrival_column="received_at")
    load = TableLoad(
        Lake.scratch(spark),
        tables,
        spec_with_arrival,
        build_table_plan(tables, REQUESTS),
        options=BULK_LOAD_OPTIONS,
    )
    load.catch_up(FIRST_MISSED_RUN, RUN_DATE)
    for run_summary in load.restate(RESTATED_RUNS, RESTATED_AT).collect():
        log.info("Run %s had %d rows and now has %d.", *run_summary)
    history = _with_run_date(load.writer.history())
    return history.select(
        "run_date",
        LOADED_AT,
        LOAD_DATE,
        "id",
        "user_id",
        "activity_type",
        "note",
        "request_date",
    )


RESTATED_REQUESTS_SQL = f"""
SELECT run_date,
       CASE WHEN run_date BETWEEN DATE '2024-01-10' AND DATE '2024-01-12' THEN TIMESTAMP '2024-01-16 09:00:00'
            ELSE run_date + INTERVAL '1 day 3 hours 5 minutes' END AS row_loaded_ts,
       row_loaded_ts::DATE AS load_date, id, user_id, {sql.clean_columns("activity_type", "note")}, request_date
FROM {sql.REQUESTS} JOIN {sql.days("2024-01-08", "2024-01-15", "run_date")}
  ON {sql.in_window("request_date", "run_date")}
WHERE received_at IS NULL OR received_at <= row_loaded_ts"""


def lake_documentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly load, build a model, and return the column metadata of the stored tables."""
    tables = open_tables(spark, data_dir)
    manifests = read_core_manifests(tables, live=True)
    job = create_manifest_job(tables)
    job.run(manifests, RUN_DATE)

    dataset_names = {
        job.lake.dataset,
        *(dataset for (dataset,) in manifests.select("dataset").collect()),
    }
    datasets = [job.lake.in_dataset(name) for name in sorted(dataset_names)]
    id_schema = StructType().add("id", "long")
    payments = union_all(
        dataset.table(PAYMENTS.lake_table).history.read_or_empty(id_schema)
        for dataset in datasets
    )
    build_models(job.lake, {"payments": payments}, [PAYMENT_IDS])
    return union_all(dataset.documentation() for dataset in datasets).drop("lake_table")


DOCUMENTED_COLUMNS_SQL = f"""
WITH loaded AS (
    SELECT db_schema AS table_schema, unnest(entries).name AS table_name
    FROM table_manifest WHERE db_name = 'core' AND sheet_id IS NOT NULL)
SELECT table_name, column_name, (row_number() OVER (PARTITION BY table_name ORDER BY ordinal))::INT AS position,
       coalesce(nullif(c.description, ''), nullif(d.description, '')) AS description,
       required = 'REQUIRED' AS is_required, pii = 'TRUE' AS is_encrypted, NULL AS table_description
FROM data_dictionary d SEMI JOIN loaded USING (table_schema, table_name)
LEFT JOIN source_catalog c USING (table_schema, table_name, column_name)
WHERE table_name IN (SELECT table_name FROM {sql.CHANGES} WHERE {sql.in_window("changed_at")})
UNION ALL SELECT 'payment_ids', 'id', 1, 'The primary key for this table', true, false, 'A starter model'"""
