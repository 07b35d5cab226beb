"""Make this library importable in the executors' Python processes."""

from __future__ import annotations

import sys
import threading
import zipfile
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip this package and distribute it to executors once per application, unless it was loaded from an archive."""
    spark_files_dir = Path(SparkFiles.getRootDirectory())
    archive_path = spark_files_dir / "outgoing" / f"{_PACKAGE_DIR.name}-sources.zip"
    with _ship_lock:
        if (
            not _PACKAGE_DIR.is_dir()
            or str(spark_files_dir / archive_path.name) in sys.path
        ):
            return
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as archive:
            for source_path in _PACKAGE_DIR.rglob("*.py"):
                archive.write(source_path, source_path.relative_to(_PACKAGE_DIR.parent))
        spark.sparkContext.addPyFile(str(archive_path))
