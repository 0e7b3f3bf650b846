"""Data-skipping predicates that limit a scan of a sorted table to the ranges relevant to a batch."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from tripflow.operators.ordered import with_lag

MAX_RANGES = 32


def build_range_predicate(
    col: Column, values: DataFrame, ranges: int = MAX_RANGES
) -> Column:
    """Build a pushdown predicate on ``col`` that covers every non-null value of a single-column DataFrame.

    The predicate is an OR of at most ``ranges`` closed ranges. If there are few enough values, each is matched
    exactly. Otherwise the widest gaps are excluded; for strings, which have no distance, the choice is arbitrary.
    """
    distinct = values.toDF("value").filter(F.col("value").isNotNull()).distinct()
    lagged = with_lag(distinct, [], ["value"], "below", F.col("value"))
    gap = F.col("value").try_cast("double") - F.col("below").try_cast("double")
    starts_df = lagged.orderBy(
        F.col("below").isNotNull(), gap.desc(), xxhash64("value")
    ).limit(ranges)
    max_value = distinct.agg(F.max("value")).scalar()
    starts = sorted(starts_df.withColumn("highest", max_value).collect())
    ends = [
        *[start.below for start in starts[1:]],
        *[start.highest for start in starts[:1]],
    ]
    return reduce(
        or_,
        [col.between(start.value, end) for start, end in zip(starts, ends)],
        lit(False),
    )
