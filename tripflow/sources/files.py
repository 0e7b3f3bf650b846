"""Utilities for listing, renaming and replacing files through the Hadoop FileSystem API."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

# Backup directory next to an overwritten table. Spark readers ignore names with a leading underscore.
REPLACED = "_replaced"


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location``."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def contains(spark: SparkSession, directory: str, location: str) -> bool:
    """Return whether ``location`` is ``directory`` or a path under it."""
    return f"{qualify_path(spark, location)}/".startswith(
        qualify_path(spark, directory).rstrip("/") + "/"
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is an existing file, as opposed to a directory or glob pattern."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.isFile(path)


def stored_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of files and directories matching a glob pattern."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within the same file system."""
    fs, path = _resolve_hadoop_path(spark, source)
    if not fs.rename(path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


@contextmanager
def replacing(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a staging directory that replaces ``location`` only if the block succeeds.

    Existing data stays readable until then, including from within the block. On failure, the staging
    directory is deleted. On success, the old data is backed up to the sibling ``_replaced`` directory.
    The swap takes two renames, so it is fast on file systems with cheap directory renames.
    If ``location`` does not exist yet, it is yielded directly, without staging.
    """
    fs, path = _resolve_hadoop_path(spark, location)
    if not fs.exists(path):
        yield location
        return
    parent, _, name = qualify_path(spark, location).rpartition("/")
    suffix = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    staging_path = f"{parent}/_draft-{name}-{suffix}"
    backup_path = f"{parent}/{REPLACED}/{name}-{suffix}"
    try:
        yield staging_path
    except BaseException:
        fs.delete(_resolve_hadoop_path(spark, staging_path)[1], True)
        raise
    fs.mkdirs(_resolve_hadoop_path(spark, backup_path)[1].getParent())
    rename(spark, location, backup_path)
    try:
        rename(spark, staging_path, location)
    except BaseException:
        rename(spark, backup_path, location)
        raise
    spark.catalog.refreshByPath(location)
