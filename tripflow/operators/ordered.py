"""Running sums, row numbers and lag over ordered groups of any size.

A window sends a whole group to one task, so these operators use a plain window only when every group is small.
Otherwise they range partition the rows, apply the window within each partition, and carry one summary row
from each partition to the next.

``order_by`` is ascending and must break any ties within a group that matter to the caller. ``split``
controls whether to range partition; by default this is decided by counting the rows per group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
)

from tripflow.functions.columns import alias_columns, unique_column_name
from tripflow.functions.numbers import total
from tripflow.operators.hot_keys import has_oversized_group
from tripflow.operators.layout import partition_count_for
from tripflow.runtime import materialize

SortOrder = Sequence[Column | str]


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    sums: Mapping[str, Column],
    split: bool | None = None,
) -> DataFrame:
    """Add a per-group running sum for each entry of ``sums``, up to and including the current row."""

    def build_running_sums(*partition_cols: str) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return {
            name: coalesce(F.sum(value).over(window), lit(0))
            for name, value in sums.items()
        }

    if not _should_split(df, keys, split):
        return df.withColumns(build_running_sums(*keys))
    ranges = _RangePartitions(df, keys, order_by)
    preceding_window = ranges.across.rowsBetween(Window.unboundedPreceding, -1)
    with_offsets = ranges.carry(
        ranges.rows.withColumns(build_running_sums(ranges.piece)),
        summary={name: total(value) for name, value in sums.items()},
        value=struct(
            *[F.sum(name).over(preceding_window).alias(name) for name in sums]
        ),
    )
    totals = {
        name: col(name) + coalesce(col(ranges.carried)[name], lit(0)) for name in sums
    }
    return with_offsets.withColumns(totals).drop(ranges.carried)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    name: str,
    split: bool | None = None,
) -> DataFrame:
    """Number the rows of each group from 1."""
    return with_running_sums(df, keys, order_by, {name: lit(1)}, split)


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    name: str,
    value: Column,
    split: bool | None = None,
) -> DataFrame:
    """Add a column with the previous row's ``value``, or null for the first row of a group."""

    def build_lag(*partition_cols: str) -> Column:
        return lag(struct(value.alias("value"))).over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )

    if not _should_split(df, keys, split):
        return df.withColumn(name, build_lag(*keys)["value"])
    ranges = _RangePartitions(df, keys, order_by)
    lagged = ranges.carry(
        ranges.rows.withColumn(name, build_lag(ranges.piece)),
        summary={name: max_by(struct(value.alias("value")), struct(*order_by))},
        value=lag(name).over(ranges.across),
    )
    return lagged.withColumn(name, coalesce(name, ranges.carried)["value"]).drop(
        ranges.carried
    )


def _should_split(df: DataFrame, keys: Sequence[str], split: bool | None) -> bool:
    return has_oversized_group(df, keys) if split is None else split


class _RangePartitions:
    """A range-partitioned DataFrame. ``piece`` identifies a segment: the rows of one group in one partition."""

    def __init__(self, df: DataFrame, keys: Sequence[str], order_by: SortOrder):
        self.piece = unique_column_name("piece", df)
        self.carried = unique_column_name("carried", df)
        key_cols = [col(key).alias(f"key_{index}") for index, key in enumerate(keys)]
        range_df = df.repartitionByRange(partition_count_for(df), *keys, *order_by)
        # Range bounds are sampled, so materialize to ensure that both passes see the same partitioning.
        self.rows = materialize(
            range_df.withColumn(
                self.piece, struct(spark_partition_id().alias("range"), *key_cols)
            )
        )
        segment = col(self.piece)
        self.across = Window.partitionBy(
            *[segment[f"key_{index}"] for index in range(len(keys))]
        ).orderBy(segment["range"])

    def carry(
        self, df: DataFrame, summary: Mapping[str, Column], value: Column
    ) -> DataFrame:
        """Attach ``value``, a window expression over the summaries of a group's segments, to each row.

        Only segments that continue a group from an earlier partition get a value. There is at most one per
        partition, so the broadcast size is bounded by the number of partitions.
        """
        segments = self.rows.groupBy(self.piece).agg(*alias_columns(summary))
        numbered = segments.select(
            self.piece,
            value.alias(self.carried),
            row_number().over(self.across).alias("n"),
        )
        carry_values = numbered.filter(col("n") > 1).drop("n")
        return df.join(broadcast(carry_values), self.piece, "left").drop(self.piece)
