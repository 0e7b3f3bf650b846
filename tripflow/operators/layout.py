"""Partition sizing and repartitioning. These operators change how rows are distributed, not their contents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when

from tripflow.functions.columns import column, unique_column_name
from tripflow.functions.hashing import row_salt, shuffle_partition
from tripflow.runtime import SHUFFLE_PARTITIONS_CONF, is_local
from tripflow.sources.files import stored_bytes

# Compressed columnar input grows several times larger when decoded into rows.
INPUT_BYTES_PER_PARTITION_CONF = "spark.tripflow.inputBytesPerPartition"
DEFAULT_INPUT_BYTES_PER_PARTITION = 32 * 1024 * 1024
UNKNOWN_SIZE = 2**63 - 1


def shuffle_partition_count(
    spark: SparkSession, floor: int = 1, per_core: int = 1
) -> int:
    """Return a partition count that scales with the cluster and is at least the session's configured count.

    Spark's default of 200 applies only on a cluster, where some executors may not have started yet.
    """
    configured = int(
        spark.conf.get(SHUFFLE_PARTITIONS_CONF, "1")
        if is_local(spark)
        else spark.conf.get(SHUFFLE_PARTITIONS_CONF)
    )
    return max(floor, per_core * spark.sparkContext.defaultParallelism, configured)


def partition_count_for(df: DataFrame, floor: int = 1, per_core: int = 1) -> int:
    """Scale :func:`shuffle_partition_count` up with the DataFrame's input size to keep partition sizes stable."""
    spark = df.sparkSession
    target_bytes = int(
        spark.conf.get(
            INPUT_BYTES_PER_PARTITION_CONF, str(DEFAULT_INPUT_BYTES_PER_PARTITION)
        )
    )
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        _estimate_table_bytes(spark, leaves.apply(index))
        for index in range(leaves.size())
    ]
    return max(
        shuffle_partition_count(spark, floor, per_core),
        sum(size for size in sizes if size < UNKNOWN_SIZE) // target_bytes,
    )


def _estimate_table_bytes(spark: SparkSession, leaf) -> int:
    """Estimate the size in bytes of a leaf node of a query plan.

    A checkpoint inherits the estimate of the plan that produced it, which for a join is the product of both
    sides' sizes, so its files are measured instead.
    """
    if (
        leaf.nodeName() == "LogicalRDD"
        and (checkpoint_dir := leaf.rdd().getCheckpointFile()).isDefined()
    ):
        return stored_bytes(spark, checkpoint_dir.get())
    return int(str(leaf.stats().sizeInBytes()))


def repartition_evenly(df: DataFrame, partitions: int) -> DataFrame:
    """Distribute rows round-robin across the given number of partitions.

    This shuffles even for one partition, because ``coalesce(1)`` would run all upstream work in a single task.
    """
    return df.repartition(partitions)


def cluster_by(df: DataFrame, keys: Sequence[str], partitions: int) -> DataFrame:
    """Hash partition and sort by the keys, so that each key's rows are contiguous within one partition."""
    columns = [column(key) for key in keys]
    return df.repartition(partitions, *columns).sortWithinPartitions(*columns)


def rebalance_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rebalance rows by key for a partitioned write; Spark splits skewed partitions and coalesces small ones."""
    return df.hint("rebalance", *keys)


def ensure_scan_parallelism(scan: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prepare a file scan, whose files are already grouped by the keys, for a write partitioned by them.

    A scan with enough splits for the cluster is returned unchanged: each task writes what it reads, without a
    shuffle, regardless of key skew. A smaller scan is range partitioned into one partition per core.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if 2 * scan.rdd.getNumPartitions() > cores:
        return scan
    salt_col = unique_column_name("salt", scan)
    return (
        scan.withColumn(salt_col, row_salt(scan, cores))
        .repartitionByRange(cores, *keys, salt_col)
        .drop(salt_col)
    )


def repartition_with_salt(
    df: DataFrame,
    keys: Sequence[str],
    is_hot: Column,
    buckets: int = 32,
    partitions: int | None = None,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Salt each hot key across up to ``buckets`` partitions, and send every other key to exactly one.

    A hot key's salts map to consecutive ids among the first ``partitions``, so that they do not collide in the
    same task. Other keys use a separate set of partitions of the same size, so hot keys never delay them. See
    :func:`row_salt` for ``salt_by``.
    """
    partitions = partitions or partition_count_for(df, floor=buckets, per_core=2)
    base_id = shuffle_partition(partitions, *map(column, keys))
    salted_id = (base_id + row_salt(df, buckets, salt_by)) % partitions
    partition_col = unique_column_name("partition", df)
    assigned = df.withColumn(
        partition_col,
        when(is_hot, salted_id).otherwise(partitions + base_id).cast("int"),
    )
    return assigned.repartitionById(2 * partitions, partition_col).drop(partition_col)
