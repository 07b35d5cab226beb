"""Commands for validating and profiling data dictionary sheets, tables and models."""

from __future__ import annotations

from argparse import Namespace
from pathlib import Path

from pyspark.sql import SparkSession

from lakeload.cli.common import (
    CommandRegistry,
    add_load_date_arguments,
    open_lake,
    open_table,
    print_report,
)
from lakeload.models.data_tests import run_tests
from lakeload.models.project import Project
from lakeload.names import LOAD_DATE
from lakeload.plans.manifests import build_manifest_tasks
from lakeload.plans.validation import validate_sheets
from lakeload.quality.encrypted import check_ciphertext_integrity
from lakeload.quality.profiles import profile_columns
from lakeload.quality.volumes import build_daily_load_summary
from lakeload.sources.manifest_files import read_manifests
from lakeload.sources.sheets import read_sheets
from lakeload.storage.batches import filter_by_load_date


def register(registry: CommandRegistry) -> None:
    """Register the data quality commands."""
    validate = registry.add(
        "validate", _validate, "list the faults in manifests and sheets"
    )
    validate.add_argument("--manifests", required=True)
    validate.add_argument("--sheets", required=True)

    profile = registry.add(
        "profile",
        _profile,
        "describe the columns of an exported table, to write its sheet by",
    )
    profile.add_argument("path", help="the table, as Parquet")

    build = registry.on_lake(
        "build", _build, "build a project's models and seeds, then run its data tests"
    )
    build.add_argument(
        "project", type=Path, help="folder with project.toml and models/"
    )
    build.add_argument(
        "--exclude",
        action="append",
        default=[],
        metavar="MODEL",
        help="skip this model's tests",
    )

    calendar = registry.on_table(
        "calendar", _calendar, "show day by day which loads are missing or doubled"
    )
    calendar.add_argument("--primary-key", required=True)
    calendar.add_argument("--date-column", required=True)

    add_load_date_arguments(
        registry.on_table("audit", _audit, "authenticate every encrypted value")
    )


def _validate(spark: SparkSession, args: Namespace) -> bool:
    tasks = build_manifest_tasks(read_manifests(spark, args.manifests)).where("enabled")
    return not print_report(validate_sheets(tasks, read_sheets(spark, args.sheets)))


def _profile(spark: SparkSession, args: Namespace) -> bool:
    print_report(profile_columns(spark.read.parquet(args.path)))
    return True


def _build(spark: SparkSession, args: Namespace) -> bool:
    project = Project.read(args.project)
    models = project.build(open_lake(spark, args))
    print("built", *models)
    results = (
        print_report(run_tests(models, project.tests, args.exclude))
        if project.tests
        else []
    )
    return all(result.outcome != "fail" for result in results)


def _calendar(spark: SparkSession, args: Namespace) -> bool:
    daily_summary = build_daily_load_summary(
        open_table(spark, args).history.read(), [args.primary_key, args.date_column]
    )
    return all(
        row.outcome == "ok" for row in print_report(daily_summary.orderBy(LOAD_DATE))
    )


def _audit(spark: SparkSession, args: Namespace) -> bool:
    table = open_table(spark, args)
    history = filter_by_load_date(table.history.read(), args.first_day, args.last_day)
    keys = filter_by_load_date(table.keys.read(), args.first_day, args.last_day)
    report = check_ciphertext_integrity(history, keys, table.required_sealing())
    return not any(row.failed for row in print_report(report))
