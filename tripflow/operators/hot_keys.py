"""Detection of hot keys, which have too many rows for one task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    create_map,
    lit,
    shiftright,
    try_element_at,
)
from pyspark.sql.types import StructType

from tripflow.functions.columns import column, unique_column_name
from tripflow.functions.hashing import fingerprint

MAX_GROUP_ROWS_CONF = "spark.tripflow.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 50_000

SLOT_BITS = 18
# Up to this many slots are inlined in the plan as a map literal; more use a broadcast join.
MAX_LITERAL_SLOTS = 64
MIN_SHARE = 2**-SLOT_BITS


@dataclass(frozen=True)
class HotKeys:
    """An immutable snapshot of a DataFrame's hot keys and their row counts.

    Keys are identified by hash slot, the leading ``bits`` of their fingerprint. ``sizes`` maps each slot to the
    row count of its largest hot key, so any number of hot keys fits in bounded space. A small key that collides
    with a hot key is split as well, which adds a little overhead but does not affect results.
    """

    keys: StructType
    bits: int
    sizes: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.sizes)

    def with_size(self, df: DataFrame, name: str) -> DataFrame:
        """Add a column with an upper bound on each hot key's row count. It is null only for keys that are not hot."""
        if not self:
            return df.withColumn(name, lit(None).cast("bigint"))
        slot = _hash_slot(
            [column(key.name).try_cast(key.dataType) for key in self.keys], self.bits
        )
        if len(self.sizes) <= MAX_LITERAL_SLOTS:
            entries = [
                lit(number).cast("bigint") for number in chain(*self.sizes.items())
            ]
            return df.withColumn(name, try_element_at(create_map(*entries), slot))
        slot_col = unique_column_name("slot", df)
        sizes = df.sparkSession.createDataFrame(
            pa.table({slot_col: [*self.sizes], name: [*self.sizes.values()]})
        )
        return df.join(broadcast(sizes), slot == col(slot_col), "left").drop(slot_col)


NO_HOT_KEYS = HotKeys(StructType(), SLOT_BITS, {})


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may sort or hold."""
    return int(spark.conf.get(MAX_GROUP_ROWS_CONF, str(DEFAULT_MAX_GROUP_ROWS)))


def has_oversized_group(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key has more rows than :func:`max_group_rows`."""
    return (
        not _group_sizes(df, keys)
        .filter(col("rows") > max_group_rows(df.sparkSession))
        .isEmpty()
    )


def find_oversized_keys(
    df: DataFrame,
    keys: Sequence[str],
    limit: int | None = None,
    weight: str | None = None,
) -> HotKeys:
    """Find all keys with more than ``limit`` rows, by default :func:`max_group_rows`.

    For pre-aggregated input, ``weight`` names the column that holds the row counts.
    """
    limit = limit or max_group_rows(df.sparkSession)
    return _collect_hot_keys(
        df, keys, _group_sizes(df, keys, weight).filter(col("rows") > limit), SLOT_BITS
    )


def find_dominant_keys(df: DataFrame, keys: Sequence[str], min_share: float) -> HotKeys:
    """Find the keys that account for at least ``min_share`` of all rows. Null is treated as a regular key.

    ``min_share`` bounds the number of such keys, so their full fingerprints are stored to avoid false positives.
    """
    if not MIN_SHARE <= min_share <= 1:
        raise ValueError(f"min_share must lie between {MIN_SHARE} and 1")
    sizes = _group_sizes(df, keys)
    return _collect_hot_keys(
        df,
        keys,
        sizes.filter(col("rows") / sizes.agg(F.sum("rows")).scalar() >= min_share),
        64,
    )


def _group_sizes(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    aliased_keys = [column(key).alias(f"key_{index}") for index, key in enumerate(keys)]
    return df.groupBy(*aliased_keys).agg(
        (F.sum(weight) if weight else count("*")).alias("rows")
    )


def _hash_slot(keys: Sequence[Column | str], bits: int) -> Column:
    return shiftright(fingerprint(*keys), 64 - bits)


def _collect_hot_keys(
    df: DataFrame, keys: Sequence[str], hot: DataFrame, bits: int
) -> HotKeys:
    slot_sizes = hot.groupBy(_hash_slot(hot.drop("rows").columns, bits)).agg(
        F.max("rows")
    )
    return HotKeys(
        df.select(*map(column, keys)).schema.toNullable(),
        bits,
        dict(slot_sizes.collect()),
    )
