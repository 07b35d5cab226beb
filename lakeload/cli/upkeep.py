"""Maintenance commands that modify a lake table's existing data. Do not run them while that table is loading."""

from __future__ import annotations

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakeload.cli.common import (
    CommandRegistry,
    add_load_date_arguments,
    open_lake,
    open_table,
    print_report,
    require_deleted,
)
from lakeload.functions.casts import PLAIN_TYPES, TYPE_NAMES
from lakeload.jobs import key_upkeep, migrations, retention, subject_requests
from lakeload.operators.sealing import EncryptedColumn
from lakeload.operators.versions import Versioning
from lakeload.sources.records import read_csv, write_json_records
from lakeload.storage.keys import KeyTable
from lakeload.storage.lake import LakeTable


def register(registry: CommandRegistry) -> None:
    """Register the maintenance commands."""
    add_load_date_arguments(
        registry.on_table(
            "rotate-keys", _rotate_keys, "re-encrypt a table under new keys"
        )
    )
    registry.on_table("clean-keys", _clean_keys, "destroy keys that no row uses")
    registry.on_table(
        "compact", _compact, "remove the copies that overlapping loads added"
    )

    purge = registry.on_table("purge", _purge, "expire old versions and their keys")
    purge.add_argument("--primary-key", required=True)
    purge.add_argument("--date-column", required=True)
    expire = registry.on_table(
        "expire", _expire, "drop old loads altogether, with their keys"
    )
    for parser in (purge, expire):
        parser.add_argument(
            "--keep-from",
            required=True,
            type=date.fromisoformat,
            help="first load day to keep whole",
        )

    disclose = registry.on_table(
        "disclose",
        _export_subject_data,
        "write some people's rows, decrypted, as JSON records",
    )
    disclose.add_argument("--output", required=True, help="a new folder")
    erase = registry.on_table(
        "erase",
        _erase,
        "destroy the keys of some people's rows, and never load them again",
    )
    erase.add_argument(
        "--backlog",
        action="append",
        default=[],
        help="a decrypting stream's backlog, to erase in too",
    )
    for parser in (disclose, erase):
        parser.add_argument(
            "--owner-column",
            required=True,
            help="the clear column that says whose a row is",
        )
        parser.add_argument(
            "--people",
            required=True,
            help="file with one value of that column per line",
        )

    encrypt = registry.on_table(
        "encrypt-column", _encrypt_column, "encrypt a column throughout the history"
    )
    decrypt = registry.on_table(
        "decrypt-column", _decrypt_column, "store an encrypted column in the clear"
    )
    retype = registry.on_table(
        "retype-column",
        _retype_column,
        "give a column another type throughout the history",
    )
    for parser in (encrypt, decrypt, retype):
        parser.add_argument("column")
    encrypt.add_argument("--key-column", required=True)
    encrypt.add_argument("--associated-column", required=True)
    retype.add_argument("type", choices=PLAIN_TYPES)

    registry.on_lake(
        "describe", _describe, "list the documented columns of all tables and models"
    )
    registry.on_lake(
        "leftovers", _handle_leftovers, "list the folders that no table reads any more"
    )


def _rotate_keys(spark: SparkSession, args: Namespace) -> bool:
    table = open_table(spark, args)
    rotated_at = key_upkeep.rotate_keys(table, args.first_day, args.last_day)
    print(table.keys.created(rotated_at).count(), "keys rotated")
    return require_deleted(table.remnants())


def _clean_keys(spark: SparkSession, args: Namespace) -> bool:
    table = open_table(spark, args)
    deletion_records = key_upkeep.remove_unused_keys(
        table.keys, table.history.read(), table.required_sealing()
    )
    return _report_destroyed_keys(table, deletion_records)


def _report_destroyed_keys(
    table: LakeTable, deletion_records: DataFrame, *key_copies: KeyTable
) -> bool:
    stale_folders = table.remnants() + [
        folder for key_table in key_copies for folder in key_table.leftovers()
    ]
    print(
        deletion_records.count(),
        "keys taken out of use" if stale_folders else "keys destroyed",
    )
    return require_deleted(stale_folders)


def _compact(spark: SparkSession, args: Namespace) -> bool:
    table = open_table(spark, args)
    retention.compact_overlaps(table)
    print(table.history.read().count(), "rows kept")
    return require_deleted(table.remnants())


def _purge(spark: SparkSession, args: Namespace) -> bool:
    table = open_table(spark, args)
    print_report(
        retention.purge_expired(
            table, Versioning(args.primary_key, args.date_column), args.keep_from
        )
    )
    return require_deleted(table.remnants())


def _expire(spark: SparkSession, args: Namespace) -> bool:
    table = open_table(spark, args)
    retention.expire_loads(table, args.keep_from)
    return require_deleted(table.remnants())


def _read_subjects(table: LakeTable, args: Namespace) -> DataFrame:
    return read_csv(
        table.history.spark,
        args.people,
        table.history.read().select(args.owner_column).schema,
    )


def _export_subject_data(spark: SparkSession, args: Namespace) -> bool:
    table = open_table(spark, args)
    subject_rows = subject_requests.filter_subject_rows(
        _read_subjects(table, args), table.history.read()
    )
    decrypted_versions = subject_requests.export_subject_rows(
        subject_rows, table.keys.read(), table.required_sealing()
    )
    write_json_records(decrypted_versions, args.output)
    return True


def _erase(spark: SparkSession, args: Namespace) -> bool:
    table = open_table(spark, args)
    key_copies = [open_lake(spark, args).table(name).keys for name in args.backlog]
    return _report_destroyed_keys(
        table,
        subject_requests.erase_subjects(table, _read_subjects(table, args), key_copies),
        *key_copies,
    )


def _encrypt_column(spark: SparkSession, args: Namespace) -> bool:
    table = open_table(spark, args)
    stored_type = table.history.data_schema()[args.column].dataType
    if stored_type not in TYPE_NAMES:
        raise SystemExit(f"{args.column} is not stored in the clear.")
    column = EncryptedColumn(
        args.column, args.associated_column, TYPE_NAMES[stored_type]
    )
    added_at = migrations.encrypt_stored_column(table, args.key_column, column)
    print(table.keys.created(added_at).count(), "keys added")
    return require_deleted(table.history.leftovers() + table.remnants())


def _decrypt_column(spark: SparkSession, args: Namespace) -> bool:
    migrations.decrypt_stored_column(open_table(spark, args), args.column)
    return True


def _retype_column(spark: SparkSession, args: Namespace) -> bool:
    conversion_failures = migrations.retype_stored_column(
        open_table(spark, args), args.column, args.type
    )
    print(conversion_failures.count(), "values could not be converted without loss")
    return True


def _describe(spark: SparkSession, args: Namespace) -> bool:
    print_report(open_lake(spark, args).documentation())
    return True


def _handle_leftovers(spark: SparkSession, args: Namespace) -> bool:
    for folder in open_lake(spark, args).leftovers():
        print(folder)
    return True
