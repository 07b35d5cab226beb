"""The command line, for a scheduler to call.

The exit status is 1 if a table failed or a check found faults, and 3 if the work is done but not final, because
destroyed keys or plaintext are still in folders that an earlier run wrote.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lakeload.cli import checking, loading, upkeep
from lakeload.cli.common import CommandRegistry, CleanupIncomplete
from lakeload.session import build_session

NOT_FINAL = 3


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakeload", description=__doc__)
    registry = CommandRegistry(parser)
    for module in (loading, checking, upkeep):
        module.register(registry)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command. The default Spark session uses the Hive metastore so that lake tables persist across runs."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lakeload").setLevel(logging.INFO)
    spark = spark or build_session(settings={"spark.sql.catalogImplementation": "hive"})
    try:
        return 0 if args.run(spark, args) else 1
    except CleanupIncomplete as exc:
        print(
            "Not final. Finish any stopped load, then delete what remains of these folders of keys or plaintext:"
        )
        print(*exc.args, sep="\n")
        return NOT_FINAL
