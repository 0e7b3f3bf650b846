"""Range maximum queries over a series, without joining each range to all of its points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from tripflow.operators.hot_keys import find_oversized_keys
from tripflow.operators.joins import salted_join

NODE_KEY = ["level", "block"]


def range_maxima(ranges_df: DataFrame, series_df: DataFrame) -> DataFrame:
    """Return the ``maximum`` of a series (``position``, ``value``) in each range (``id``, ``first``, ``stop``).

    Positions are integers and ``stop`` is exclusive. Ranges that contain no points are omitted.

    The series is pre-aggregated into blocks of 1, 2, 4, ... positions, as in a segment tree. A range needs at
    most two blocks of each size, so even one that spans the whole series joins only a few dozen rows.
    """
    max_length = ranges_df.agg(F.max(col("stop") - col("first"))).first()[0] or 0
    levels = explode(sequence(lit(0), lit(max(0, max_length.bit_length() - 1)))).alias(
        "level"
    )

    def get_block_index(position: Column) -> Column:
        return call_function("shiftright", position, col("level"))

    grouped_by_block = series_df.select("*", levels).groupBy(
        "level", get_block_index(col("position")).alias("block")
    )
    low = -get_block_index(-col("first"))
    high = get_block_index(col("stop"))
    # Include a boundary block unless its parent block covers both it and its sibling within the range.
    boundary_blocks = array(
        when(pmod(low, 2) == 1, low), when(pmod(high, 2) == 1, high - 1)
    )
    range_blocks_df = (
        ranges_df.select("*", levels)
        .filter(low < high)
        .withColumn("block", explode(array_compact(boundary_blocks)))
    )
    block_maxima_df = grouped_by_block.agg(F.max("value").alias("value"))
    joined_df = salted_join(
        range_blocks_df.select("id", *NODE_KEY),
        block_maxima_df,
        NODE_KEY,
        "inner",
        hot=find_oversized_keys(range_blocks_df, NODE_KEY),
    )
    return joined_df.groupBy("id").agg(F.max("value").alias("maximum"))
