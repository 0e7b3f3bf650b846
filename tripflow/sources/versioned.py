"""Versioned tables that store each version as an immutable, numbered Parquet directory.

A version is committed once Spark writes its ``_SUCCESS`` marker. Partial writes are therefore invisible
to readers, and a retry overwrites only that version's directory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from tripflow.operators.filters import union_all
from tripflow.sources.files import glob_paths
from tripflow.sources.tables import overwrite_staging

VERSION_COLUMN = "version"
TOMBSTONE_COLUMN = "removed"
SNAPSHOT_INTERVAL = 32


class VersionStore:
    """Manages the ``version=N`` directories under a base path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def committed(self, before: int | None = None) -> list[int]:
        """Return committed versions in ascending order, optionally only those less than ``before``."""
        markers = glob_paths(self.spark, f"{self.path}/{VERSION_COLUMN}=*/_SUCCESS")
        versions = sorted(
            int(marker.split("/")[-2].removeprefix(f"{VERSION_COLUMN}="))
            for marker in markers
        )
        return [version for version in versions if before is None or version < before]

    def write(self, version: int, frame: DataFrame) -> DataFrame:
        """Write a version and read it back."""
        commit_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
        return overwrite_staging(frame, self._folder(version), **commit_options)

    def read(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, including the ``version`` partition column."""
        return self.spark.read.option("basePath", self.path).parquet(
            *map(self._folder, versions)
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/{VERSION_COLUMN}={version}"


class KeyedTable:
    """A merge-on-read table with one current row per key, updated by writing only changed rows.

    Versions start at 0. A full snapshot is written every ``snapshot_every`` versions, which bounds the number
    of versions read and allows those before the latest snapshot to be expired. Files are sorted by
    key, so filters on the leading keys skip most Parquet pages and are applied before any shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ):
        self.versions = VersionStore(spark, path)
        self.keys = list(keys)
        self.snapshot_every = snapshot_every

    def next_version(self) -> int:
        """Return the version number for the next write."""
        return max(self.versions.committed(), default=-1) + 1

    def upsert(
        self, version: int, updates: DataFrame, remove: Column | None = None
    ) -> None:
        """Upsert rows by key, deleting the keys of rows that match the ``remove`` condition."""
        changes = updates.withColumn(
            TOMBSTONE_COLUMN, lit(False) if remove is None else remove
        )
        prior_versions = (
            self._since_snapshot(before=version)
            if version % self.snapshot_every == 0
            else []
        )
        if prior_versions:
            history = union_all(
                [
                    self.versions.read(prior_versions),
                    changes.withColumn(VERSION_COLUMN, lit(version)),
                ]
            )
            changes = self._latest(history).filter(~col(TOMBSTONE_COLUMN))
        self.versions.write(version, changes.sortWithinPartitions(*self.keys))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        versions = self._since_snapshot(before)
        if not versions:
            raise FileNotFoundError(f"{self.versions.path} holds no finished version")
        history = self.versions.read(versions)
        latest = (
            self._latest(history) if len(versions) > 1 else history.drop(VERSION_COLUMN)
        )
        return latest.filter(~col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)

    def _since_snapshot(self, before: int | None) -> list[int]:
        versions = self.versions.committed(before)
        snapshot_version = max(
            (version for version in versions if version % self.snapshot_every == 0),
            default=0,
        )
        return [version for version in versions if version >= snapshot_version]

    def _latest(self, history: DataFrame) -> DataFrame:
        columns = [name for name in history.columns if name != VERSION_COLUMN]
        values = struct(*[name for name in columns if name not in self.keys])
        latest = history.groupBy(*self.keys).agg(
            max_by(values, VERSION_COLUMN).alias("latest")
        )
        return latest.select(*self.keys, "latest.*").select(*columns)
