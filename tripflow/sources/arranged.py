"""Writers that control how rows are distributed across output files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tripflow.functions.columns import unique_column_name
from tripflow.operators.hot_keys import find_dominant_keys
from tripflow.operators.layout import (
    cluster_by,
    shuffle_partition_count,
    repartition_with_salt,
)
from tripflow.sources.tables import publish


def files_per_key(scan_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows``, ``file_count`` and first ``file_name`` for each key in a file scan."""
    per_file_df = scan_df.groupBy(
        *keys, col("_metadata.file_name").alias("file_name")
    ).count()
    return per_file_df.groupBy(*keys).agg(
        F.sum("count").alias("rows"),
        count("*").alias("file_count"),
        F.min("file_name").alias("file_name"),
    )


def write_clustered(
    df: DataFrame, path: str, keys: Sequence[str], max_files: int = 200
) -> DataFrame:
    """Overwrite a directory with at most ``max_files`` files, clustered so that each key is in a single file.

    Each key is written by one task regardless of its size; if skew makes that too slow, use
    :func:`write_balanced`. Returns :func:`files_per_key` for the written files.
    """
    num_files = min(max_files, shuffle_partition_count(df.sparkSession, per_core=2))
    return files_per_key(
        publish(cluster_by(df, keys, num_files), path, maxRecordsPerFile=0), keys
    )


def write_balanced(
    df: DataFrame,
    path: str,
    key: str,
    hot_share: float = 0.05,
    max_files: int = 32,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite a directory, partitioned by ``key``, salting each hot key across up to ``max_files`` files.

    A key is hot if it holds at least ``hot_share`` of the rows; every other key gets one file. Returns
    :func:`files_per_key` for the written files, with an ``is_hot`` column.
    """
    hot_keys = find_dominant_keys(df, [key], hot_share)
    size_col = unique_column_name("key_rows", df)
    is_hot = col(size_col).isNotNull()
    salted_df = repartition_with_salt(
        hot_keys.with_size(df, size_col), [key], is_hot, max_files, salt_by=salt_by
    ).drop(size_col)
    file_stats_df = files_per_key(
        publish(salted_df, path, [key], maxRecordsPerFile=0), [key]
    )
    return (
        hot_keys.with_size(file_stats_df, size_col)
        .withColumn("is_hot", is_hot)
        .drop(size_col)
    )
