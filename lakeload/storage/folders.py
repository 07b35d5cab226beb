"""File system helpers. Only this module deletes from storage, and only directories that this process created."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Collection, Sequence
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

_UUID_GLOB = "[0-9a-f]" * 32
_names_made_here: set[str] = set()


def _get_fs_and_path(spark: SparkSession, location: object) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string or Java URI."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path of ``folder``, so the catalog and writers resolve it to the same location."""
    file_system, path = _get_fs_and_path(spark, folder)
    return file_system.makeQualified(path).toString()


def to_uri(spark: SparkSession, folder: str) -> str:
    """Return ``folder`` as a fully qualified, percent-encoded URI."""
    file_system, path = _get_fs_and_path(spark, folder)
    return file_system.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, folder: str) -> bool:
    """Return whether the path exists."""
    file_system, path = _get_fs_and_path(spark, folder)
    return file_system.exists(path)


def allocate_unique_path(parent: str) -> str:
    """Return a unique path under ``parent`` and register it as owned by this process."""
    name = uuid.uuid4().hex
    _names_made_here.add(name)
    return f"{parent}/{name}"


def list_partition_paths(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> list[str]:
    """List the partition directories written under ``folder``, without listing their files."""
    file_system, pattern = _get_fs_and_path(
        spark, "/".join([folder, *(f"{name}=*" for name in columns)])
    )
    return [
        status.getPath().toString() for status in file_system.globStatus(pattern) or []
    ]


def find_unreferenced_dirs(
    spark: SparkSession, parent: str, in_use: Collection[str]
) -> list[str]:
    """Return the URIs of data directories not ``in_use``, within the paths that any run allocated under ``parent``.

    ``parent`` may be a glob pattern. Incomplete writes are included. Only directory names are fetched.
    """

    def glob_status(pattern: str) -> Sequence:
        file_system, path = _get_fs_and_path(spark, pattern)
        return file_system.globStatus(path) or []

    referenced = {unquote(urlsplit(folder).path).rstrip("/") for folder in in_use}
    dir_glob = f"{parent}/{_UUID_GLOB}"
    unreferenced = [
        status.getPath()
        for status in glob_status(f"{dir_glob}/{{_temporary,.spark-staging-*}}")
    ]
    while paths := [status.getPath() for status in glob_status(dir_glob)]:
        candidates = [
            path for path in paths if path.toUri().getPath() not in referenced
        ]
        unreferenced += [
            path for path in candidates if glob_status(f"{path.toString()}/*.parquet")
        ]
        dir_glob += "/*=*"
    return sorted(path.toUri().toString() for path in unreferenced)


def release_dirs(spark: SparkSession, folders: Collection[str]) -> None:
    """Delete the given unreferenced directories if this process owns them. Only warn about those from earlier runs."""
    owned_dirs = [folder for folder in folders if _is_owned_by_process(folder)]
    for folder in owned_dirs:
        file_system, path = _get_fs_and_path(spark, spark._jvm.java.net.URI(folder))
        file_system.delete(path, True)
        parent = path.getParent()
        while _is_owned_by_process(parent.toString()) and not file_system.listStatus(
            parent
        ):
            file_system.delete(parent, False)
            parent = parent.getParent()
    if orphan_count := len(folders) - len(owned_dirs):
        log.warning(
            "%d folders of earlier runs are now unused; `lakeload leftovers` lists them.",
            orphan_count,
        )


def _is_owned_by_process(folder: str) -> bool:
    """Return whether ``folder`` is at or under a path that ``allocate_unique_path`` returned in this process."""
    return not _names_made_here.isdisjoint(folder.split("/"))
