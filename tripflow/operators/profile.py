"""Key distribution profiling, to predict skew before running a shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, inline, lit, struct

from tripflow.functions.hashing import shuffle_partition
from tripflow.functions.numbers import safe_divide, total
from tripflow.operators.filters import union_all


def key_shares(
    df: DataFrame, keys: Mapping[str, Column], min_share: float, weight: Column
) -> DataFrame:
    """For each candidate key, find the values that account for at least ``min_share`` of the rows.

    Each key is a string expression, and each input row counts as ``weight`` rows. Returns
    ``key_name``, ``key_value``, ``rows``, ``share`` and the key's cardinality as ``distinct_values``.
    """
    pairs = [
        struct(lit(name).alias("key_name"), value.alias("key_value"))
        for name, value in keys.items()
    ]
    unpivoted = df.select(inline(array(*pairs)), weight.alias("rows"))
    counts = unpivoted.groupBy("key_name", "key_value").agg(F.sum("rows").alias("rows"))
    key_stats = counts.groupBy("key_name").agg(
        F.sum("rows").alias("all_rows"), count("*").alias("distinct_values")
    )
    # Safe to broadcast: there is one row per entry of ``keys``, regardless of data size.
    shares = counts.join(broadcast(key_stats), "key_name").withColumn(
        "share", col("rows") / col("all_rows")
    )
    return shares.filter(col("share") >= min_share).select(
        *counts.columns, "share", "distinct_values"
    )


def partition_load(df: DataFrame, keys: Sequence[str], partitions: int) -> DataFrame:
    """Compute the load on each partition of a hash shuffle on the keys, including empty partitions.

    Returns ``partition_id``, ``row_count``, the number of distinct keys as ``key_count``, and ``share``.
    """
    key_counts = df.groupBy(*keys).agg(count("*").alias("key_rows"))
    assigned = key_counts.select(
        shuffle_partition(partitions, *keys).alias("partition_id"), "key_rows"
    )
    all_ids = df.sparkSession.range(partitions, numPartitions=1).select(
        col("id").cast("int").alias("partition_id")
    )
    loads = union_all([assigned, all_ids]).groupBy("partition_id")
    loads = loads.agg(
        total("key_rows").alias("row_count"), count("key_rows").alias("key_count")
    )
    return loads.withColumn(
        "share",
        safe_divide(col("row_count"), key_counts.agg(F.sum("key_rows")).scalar()),
    )
