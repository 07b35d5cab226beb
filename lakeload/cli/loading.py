"""Commands for ingesting data into the lake."""

from __future__ import annotations

import os
from argparse import ArgumentParser, ArgumentTypeError, BooleanOptionalAction, Namespace
from dataclasses import replace
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from lakeload.cli.common import (
    CommandRegistry,
    open_lake,
    print_report,
    require_deleted,
)
from lakeload.jobs.manifest_load import ManifestLoad
from lakeload.jobs.table_load import TableLoad
from lakeload.jobs.writer import BatchWriter, LoadOptions, Outcome
from lakeload.plans.manifests import TableSpec
from lakeload.plans.schedule import (
    DAILY_SCHEDULE,
    Schedule,
    date_range,
    parse_run_label,
)
from lakeload.plans.table_plan import plan_table
from lakeload.sources.base import Source
from lakeload.sources.database import KEEP_ZONELESS, Database
from lakeload.sources.folder import TableFolder
from lakeload.sources.manifest_files import read_manifests
from lakeload.sources.sheets import read_sheets
from lakeload.streaming.loads import load_stream
from lakeload.streaming.runner import StreamRunner, read_parquet_stream

PASSWORD_ENV_VAR = "LAKELOAD_DB_PASSWORD"
STREAM_BATCH_BYTES = 64 << 30


def register(registry: CommandRegistry) -> None:
    """Register the ingestion commands."""
    load = registry.on_lake("load", _load, "load one table for a run date")
    _add_table_arguments(load)
    _add_batch_arguments(load)
    load.add_argument("--date-column", required=True)
    load.add_argument(
        "--arrival-column",
        help="take only the rows that this column shows as there by the load time",
    )
    mode_group = load.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--since",
        type=_run_date,
        help="also catch up the missed run dates from this one on",
    )
    mode_group.add_argument(
        "--changed-from",
        type=parse_run_label,
        help="take all rows from this label on, not a window",
    )
    mode_group.add_argument(
        "--whole", action="store_true", help="take all rows, not a window"
    )
    mode_group.add_argument(
        "--repair",
        metavar="PRIMARY_KEY",
        help="take the rows before the window that the lake lacks",
    )
    mode_group.add_argument(
        "--restate-from",
        type=_run_date,
        help="replace the runs from this one on by fresh extracts",
    )

    manifests = registry.on_lake(
        "load-manifests", _load_manifests, "load all tables of a database's manifests"
    )
    _add_batch_arguments(manifests)
    manifests.add_argument(
        "--manifests", required=True, help="folder of YAML manifests"
    )
    manifests.add_argument(
        "--since", type=_run_date, help="catch up the missed run dates from this one on"
    )
    manifests.add_argument(
        "--tables-at-once", type=int, default=ManifestLoad.tables_at_once
    )

    stream = registry.on_lake(
        "stream", _stream, "load Parquet files as they arrive, each row once"
    )
    _add_table_arguments(stream)
    _add_plan_arguments(stream)
    stream.add_argument(
        "--landing", required=True, help="folder in which the files arrive"
    )
    stream.add_argument(
        "--file-schema",
        required=True,
        help="the files' columns, as in 'id bigint, name string'",
    )
    stream.add_argument(
        "--checkpoint",
        required=True,
        help="folder in which the stream keeps its progress",
    )
    stream.add_argument(
        "--interval",
        help="keep running, with a batch every, say, '5 minutes' (default: stop)",
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        default=STREAM_BATCH_BYTES,
        help="bytes of files to take per batch",
    )


def _add_table_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--schema", required=True)
    parser.add_argument("--table", required=True)
    parser.add_argument(
        "--encrypted", action=BooleanOptionalAction, help="fail unless the sheet agrees"
    )


def _add_plan_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--database", required=True)
    parser.add_argument("--sheets", required=True, help="folder of dictionary sheets")
    parser.add_argument("--catalog", help="exported source catalog, as Parquet")
    parser.add_argument(
        "--add-columns",
        action="store_true",
        help="widen existing tables by new sheet columns",
    )


def _add_batch_arguments(parser: ArgumentParser) -> None:
    _add_plan_arguments(parser)
    parser.add_argument(
        "--run-date",
        required=True,
        type=_run_date,
        help="2024-01-15, or a label: 2024-01-15/10:00",
    )
    parser.add_argument(
        "--loaded-at",
        type=_parse_timestamp,
        help="load time with its offset (default: as scheduled)",
    )
    parser.add_argument(
        "--lookback-days", type=int, default=DAILY_SCHEDULE.lookback_days
    )
    parser.add_argument(
        "--source-zone",
        type=ZoneInfo,
        default=DAILY_SCHEDULE.source_zone,
        help="zone of the source's days",
    )
    parser.add_argument(
        "--direct",
        action="store_true",
        help="skip staging where no keys or quarantine need it",
    )
    parser.add_argument(
        "--check-counts",
        action="store_true",
        help="count the source again, and fail if it differs",
    )
    parser.add_argument(
        "--bar",
        nargs=3,
        action="append",
        default=[],
        metavar=("TABLE", "COLUMN", "ID"),
        help="never load this id",
    )

    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--jdbc-url",
        help=f"source database; its password is read from ${PASSWORD_ENV_VAR}",
    )
    source_group.add_argument("--folder", help="folder of exported <table>.parquet")
    parser.add_argument(
        "--by-schema",
        action="store_true",
        help="the folder holds <schema>/<table>.parquet",
    )
    parser.add_argument("--user")
    parser.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="connections per table",
    )
    parser.add_argument(
        "--connect-timeout",
        type=int,
        default=Database.connect_timeout,
        help="in seconds",
    )
    split_help = "divide a table by a column that never changes, so that a row updated meanwhile is read once"
    parser.add_argument(
        "--split",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "COLUMN"),
        help=split_help,
    )


def _run_date(text: str) -> date:
    return parse_run_label(text).date() if "/" in text else date.fromisoformat(text)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is None:
        raise ArgumentTypeError("give the offset too, as in 2024-01-16T03:05Z")
    return timestamp


def _read_exported_catalog(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return spark.read.parquet(args.catalog) if args.catalog else None


def _source(spark: SparkSession, args: Namespace) -> tuple[Source, DataFrame | None]:
    """Return the folder or JDBC source and its catalog, if available."""
    catalog = _read_exported_catalog(spark, args)
    if args.folder:
        return TableFolder(spark, args.folder, by_schema=args.by_schema), catalog
    database = Database(
        spark,
        args.jdbc_url,
        args.user,
        os.environ.get(PASSWORD_ENV_VAR),
        args.connections,
        connect_timeout=args.connect_timeout,
        clock_zone=args.source_zone,
        options=KEEP_ZONELESS,
    )
    return database, database.catalog() if catalog is None else catalog


def _build_schedule(args: Namespace) -> Schedule:
    return Schedule(lookback_days=args.lookback_days, source_zone=args.source_zone)


def _build_load_options(args: Namespace) -> LoadOptions:
    return LoadOptions(
        add_columns=args.add_columns, check_counts=args.check_counts, direct=args.direct
    )


def _parse_excluded_ids(args: Namespace) -> dict[str, dict[str, list[str]]]:
    excluded_ids: dict[str, dict[str, list[str]]] = {}
    for table, column, value in args.bar:
        excluded_ids.setdefault(table, {}).setdefault(column, []).append(value)
    return excluded_ids


def _load(spark: SparkSession, args: Namespace) -> bool:
    if (
        args.changed_from or args.whole or args.repair or args.restate_from
    ) and not args.loaded_at:
        raise SystemExit(
            "A load other than the scheduled one needs its own --loaded-at, to tell the two apart."
        )
    excluded_ids = _parse_excluded_ids(args).get(args.table, {})
    spec = TableSpec(
        args.database,
        args.schema,
        args.table,
        args.date_column,
        args.encrypted,
        excluded_ids,
    )
    spec = replace(
        spec,
        arrival_column=args.arrival_column,
        split_column=dict(args.split).get(args.table),
    )
    source, catalog = _source(spark, args)
    plan = plan_table(read_sheets(spark, args.sheets), catalog, spec)
    job = TableLoad(
        open_lake(spark, args),
        source,
        spec,
        plan,
        _build_schedule(args),
        _build_load_options(args),
    )
    if args.restate_from:
        print_report(
            job.restate(date_range(args.restate_from, args.run_date), args.loaded_at)
        )
        outcome = Outcome.LOADED
    elif args.since:
        outcome = job.catch_up(args.since, args.run_date)
    elif args.changed_from:
        outcome = job.since(args.changed_from, args.loaded_at)
    elif args.whole:
        outcome = job.whole_table(args.loaded_at)
    elif args.repair:
        outcome = job.repair_gaps(args.repair, args.run_date, args.loaded_at)
    else:
        outcome = job.run_date(args.run_date, args.loaded_at)
    print(spec.lake_table, outcome)
    return require_deleted(job.table.staging.leftovers())


def _load_manifests(spark: SparkSession, args: Namespace) -> bool:
    source, catalog = _source(spark, args)
    job = ManifestLoad(
        open_lake(spark, args),
        source,
        read_sheets(spark, args.sheets),
        catalog,
        _build_schedule(args),
        options=_build_load_options(args),
        barred_ids=_parse_excluded_ids(args),
        split_columns=dict(args.split),
        tables_at_once=args.tables_at_once,
    )
    manifests = read_manifests(spark, args.manifests)
    db_manifests = manifests.where(manifests.db_name == args.database)
    if args.since:
        report = job.catch_up(db_manifests, args.since, args.run_date)
    else:
        report = job.run(db_manifests, args.run_date, args.loaded_at)
    if any(row.outcome == Outcome.FAILED for row in print_report(report)):
        return False
    datasets = [
        job.lake.in_dataset(name)
        for (name,) in db_manifests.select("dataset").distinct().collect()
    ]
    return require_deleted(
        [folder for dataset in datasets for folder in dataset.staging.leftovers()]
    )


def _stream(spark: SparkSession, args: Namespace) -> bool:
    spec = TableSpec(args.database, args.schema, args.table, encrypted=args.encrypted)
    plan = plan_table(
        read_sheets(spark, args.sheets), _read_exported_catalog(spark, args), spec
    )
    writer = BatchWriter(
        open_lake(spark, args).table(spec.lake_table),
        plan,
        LoadOptions(args.add_columns),
    )
    source_stream = read_parquet_stream(
        spark, args.landing, args.file_schema, args.batch_bytes
    )
    load_stream(
        source_stream, writer, StreamRunner(args.checkpoint, args.interval)
    ).awaitTermination()
    return True
