"""Shared fixtures. The session time zone is deliberately not UTC, because results must not depend on it."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from lakeload.session import build_session, create_literal_df
from lakeload.storage import folders
from lakeload.storage.lake import Lake
from tests import small_bank

# The tests run many small one-off queries, so the JVM's optimizing JIT compiler is not worth its overhead.
SHORT_RUN_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
)

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir} {SHORT_RUN_JVM_OPTIONS}",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that creates a DataFrame from a schema and row tuples."""
    return lambda schema, rows=(): create_literal_df(spark, rows, schema)


@pytest.fixture
def lake(spark):
    return Lake.scratch(spark)


@pytest.fixture
def next_run(monkeypatch):
    """Return a callable that simulates a new process by resetting the in-memory record of earlier writes."""
    return lambda: monkeypatch.setattr(folders, "_names_made_here", set())


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    """Return the bank dataset path, preferring the variant with nulls and duplicates unless TEST_DATA_SET is set."""
    default = "odd" if (data_root / "odd").is_dir() else "sf0.01"
    return str(data_root / os.environ.get("TEST_DATA_SET", default))


@pytest.fixture(scope="session", params=["small", "full"])
def bank_dir(request, spark, tmp_path_factory) -> str:
    """Parametrize a test over a small edge-case dataset and the tables in ``data_dir``."""
    if request.param == "full":
        return request.getfixturevalue("data_dir")
    tmp_dir = tmp_path_factory.mktemp("small_bank")
    small_bank.write_tables(tmp_dir)
    return str(tmp_dir)
