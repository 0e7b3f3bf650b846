"""Incremental deduplication across sequential batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack

from tripflow.operators.dedup import deduplicate, row_sort_key
from tripflow.operators.filters import union_all
from tripflow.operators.joins import prefilter_by_keys
from tripflow.operators.layout import partition_count_for
from tripflow.operators.pruning import build_range_predicate
from tripflow.sources.tables import overwrite_staging
from tripflow.sources.versioned import VERSION_COLUMN, VersionStore

SIGN_COLUMN = "sign"
LOCALITY_COLUMN = "locality"
COMPACTION_INTERVAL = 8


class DedupStateTable:
    """Tracks the surviving row for each key and emits a changelog for every batch.

    State is stored in a table rather than on executors, so it can grow as large as the data. ``locality``
    is a non-null clustering expression derived from the key, such as a day. Entries are sorted by it, so a
    batch reads only the Parquet pages near its own values. Compaction is tiered: every ``merge_every``
    directories of a tier are merged into one, so a batch opens only a few dozen even after a million batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order_by: Sequence[str],
        locality: Column,
        merge_every: int = COMPACTION_INTERVAL,
    ):
        self.versions = VersionStore(spark, path)
        self.keys = list(keys)
        self.order_by = list(order_by)
        self.locality = locality
        self.merge_every = merge_every

    def record(self, version: int, rows: DataFrame) -> DataFrame:
        """Apply a batch to the state and return its changelog. Replaying a version is idempotent.

        ``sign`` 1 marks the new surviving row for a key. ``sign`` -1 retracts the previous one, which was
        superseded by a row that sorts earlier by ``order_by``. Duplicates that change nothing emit no rows.
        """
        incoming_df = deduplicate(rows, self.keys, self.order_by)
        previous_versions = self.versions.committed(before=version)
        if previous_versions:
            incoming_df = overwrite_staging(
                incoming_df, f"{self.versions.path}/arrivals"
            )
            existing_df = self._entries(
                previous_versions, incoming_df, self.keys
            ).filter(col(SIGN_COLUMN) == 1)
            changes_df = self._displace(existing_df.select(*rows.columns), incoming_df)
        else:
            changes_df = incoming_df.withColumn(SIGN_COLUMN, lit(1))
        entries_df = changes_df.withColumn(
            LOCALITY_COLUMN, self.locality
        ).sortWithinPartitions(LOCALITY_COLUMN)
        return self.versions.write(version, entries_df).drop(LOCALITY_COLUMN)

    def survivors(self, lookup_df: DataFrame, through: int) -> DataFrame:
        """Return the surviving rows as of version ``through`` that match ``lookup_df`` on all of its columns."""
        entries_df = self._entries(
            self.versions.committed(before=through + 1), lookup_df, lookup_df.columns
        )
        entries_df = entries_df.join(lookup_df, lookup_df.columns, "left_semi")
        columns = [name for name in entries_df.columns if name != SIGN_COLUMN]
        return (
            entries_df.groupBy(*columns)
            .agg(F.sum(SIGN_COLUMN).alias(SIGN_COLUMN))
            .filter(col(SIGN_COLUMN) > 0)
            .drop(SIGN_COLUMN)
        )

    def nearby(self, versions: Sequence[int], lookup_df: DataFrame) -> DataFrame:
        """Read state pruned to the locality ranges of ``lookup_df``. ``versions`` must list all versions so far."""
        segment_dfs = []
        while versions:
            span = 1
            while len(versions) % (span * self.merge_every) == 0:
                span *= self.merge_every
            segment_dfs.append(self._merged(versions[-span:]))
            versions = versions[:-span]
        return union_all(segment_dfs).filter(
            build_range_predicate(col(LOCALITY_COLUMN), lookup_df.select(self.locality))
        )

    def _merged(self, versions: Sequence[int]) -> DataFrame:
        """Read consecutive versions from a single directory, compacting them on first access."""
        if len(versions) == 1:
            return self.versions.read(versions).drop(VERSION_COLUMN)
        tier_store = VersionStore(
            self.versions.spark, f"{self.versions.path}/merged-{len(versions)}"
        )
        if versions[-1] not in tier_store.committed():
            step = len(versions) // self.merge_every
            merged_df = union_all(
                self._merged(versions[start : start + step])
                for start in range(0, len(versions), step)
            )
            sorted_df = merged_df.repartitionByRange(
                partition_count_for(merged_df), LOCALITY_COLUMN, *self.keys
            ).sortWithinPartitions(LOCALITY_COLUMN)
            tier_store.write(versions[-1], sorted_df)
        return tier_store.read(versions[-1:]).drop(VERSION_COLUMN)

    def _entries(
        self, versions: Sequence[int], lookup_df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        return prefilter_by_keys(
            self.nearby(versions, lookup_df).drop(LOCALITY_COLUMN), lookup_df, join_keys
        )

    def _displace(self, existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        sort_key = row_sort_key(incoming_df, self.keys, self.order_by)
        combined_df = union_all(
            [
                existing_df.select(*self.keys, sort_key.alias("old")),
                incoming_df.select(*self.keys, sort_key.alias("new")),
            ]
        )
        candidates_df = combined_df.groupBy(*self.keys).agg(
            F.min("old").alias("old"), F.min("new").alias("new")
        )
        upserts_df = candidates_df.filter(
            col("old").isNull() | (col("new") < col("old"))
        )
        changes_df = upserts_df.select(
            *self.keys,
            stack(lit(2), lit(1), "new", lit(-1), "old").alias(SIGN_COLUMN, "row"),
        )
        columns = [
            name if name in self.keys else f"row.{name}" for name in incoming_df.columns
        ]
        return changes_df.filter(col("row").isNotNull()).select(*columns, SIGN_COLUMN)
