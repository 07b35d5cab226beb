"""Shared CLI helpers for registering commands, opening the lake and printing reports."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession

from lakeload.storage.lake import Lake, LakeTable

# A command handler. Returns True on success.
Run = Callable[[SparkSession, Namespace], bool]


class CleanupIncomplete(Exception):
    """Raised when a command has finished but the folders in ``args`` still contain data it should have deleted."""


def require_deleted(folders: Sequence[str]) -> bool:
    """Raise ``CleanupIncomplete`` if ``folders`` is non-empty; otherwise return True."""
    if folders:
        raise CleanupIncomplete(*folders)
    return True


class CommandRegistry:
    """Registers subcommands. Each method returns the new subparser so that callers can add arguments."""

    def __init__(self, parser: ArgumentParser) -> None:
        self._subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(self, name: str, handler: Run, summary: str) -> ArgumentParser:
        """Register a command that does not require a lake."""
        parser = self._subparsers.add_parser(name, help=summary, description=summary)
        parser.set_defaults(run=handler)
        return parser

    def on_lake(self, name: str, handler: Run, summary: str) -> ArgumentParser:
        """Register a command with the arguments used by ``open_lake``."""
        parser = self.add(name, handler, summary)
        parser.add_argument(
            "--lake",
            required=True,
            help="root folder of the lake, as an absolute path or URL",
        )
        parser.add_argument(
            "--restricted",
            help="root folder for keys and staging (default: the lake's)",
        )
        parser.add_argument("--dataset", default="lake")
        return parser

    def on_table(self, name: str, handler: Run, summary: str) -> ArgumentParser:
        """Register a command with the arguments used by ``open_table``."""
        parser = self.on_lake(name, handler, summary)
        parser.add_argument("lake_table")
        return parser


def add_load_date_arguments(parser: ArgumentParser) -> None:
    """Add options that limit a command to a range of load dates."""
    parser.add_argument(
        "--first-day",
        type=date.fromisoformat,
        help="first load day to work on (default: all)",
    )
    parser.add_argument(
        "--last-day",
        type=date.fromisoformat,
        help="last load day to work on (default: all)",
    )


def open_lake(spark: SparkSession, args: Namespace) -> Lake:
    """Open the lake specified by the command-line arguments."""
    return Lake(spark, args.lake, args.dataset, args.restricted)


def open_table(spark: SparkSession, args: Namespace) -> LakeTable:
    """Open the lake table specified by the command-line arguments."""
    return open_lake(spark, args).table(args.lake_table)


def print_report(report: DataFrame) -> list[Row]:
    """Collect a small report (one row per table, column or load), print it as TSV and return its rows."""
    rows = report.collect()
    for row in (report.columns, *rows):
        print(*row, sep="\t")
    return rows
