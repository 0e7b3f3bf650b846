"""Hash expressions for shuffle partitioning, salting and row fingerprints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, spark_partition_id, xxhash64

from tripflow.functions.columns import column

# A row's index within its Parquet file. It distinguishes exact duplicates and is stable across retries.
ROW_INDEX_COLUMNS = ("_metadata.row_index",)


def shuffle_partition(num_partitions: int | Column, *keys: Column | str) -> Column:
    """Return the partition ID that hash partitioning on the keys assigns to a row."""
    return pmod(F.hash(*keys), lit(num_partitions))


def salt(num_buckets: int | Column, *columns: Column | str) -> Column:
    """Hash the columns to a deterministic salt from 0 to ``num_buckets`` - 1."""
    return pmod(xxhash64(*columns), lit(num_buckets))


def row_salt(
    df: DataFrame, num_buckets: int | Column, salt_by: Sequence[str] = ()
) -> Column:
    """Return a salt that distributes rows across buckets, even when many are exact duplicates.

    Hashes the partition ID with ``salt_by``, or with all hashable columns by default. Unlike a random number
    or a row counter, these inputs are stable when a lost task is rerun, so retries neither drop nor duplicate
    rows. Duplicates within a partition share a salt unless ``salt_by`` distinguishes them, for example with
    :data:`ROW_INDEX_COLUMNS`.
    """
    hashable_cols = [
        column(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return salt(num_buckets, spark_partition_id(), *(salt_by or hashable_cols))


def fingerprint(*columns: Column | str) -> Column:
    """Return a 64-bit hash of the values and their null flags, since Spark's built-in hashes skip nulls."""
    values = [column(value) if isinstance(value, str) else value for value in columns]
    return xxhash64(*[part for value in values for part in (value, value.isNull())])
