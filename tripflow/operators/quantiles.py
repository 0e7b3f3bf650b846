"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from tripflow.functions.columns import alias_columns, unique_column_name
from tripflow.operators.hot_keys import HotKeys, find_oversized_keys
from tripflow.operators.joins import broadcast_if_small
from tripflow.operators.ordered import with_running_sums

# Maps each input column to {output column name: quantile fraction}.
Quantiles = Mapping[str, Mapping[str, float]]


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Quantiles,
    aggregates: Mapping[str, Column] | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return one row per group with the given aggregates and exact, linearly interpolated quantiles.

    Group sizes are counted first. Small groups are sorted in memory after a single shuffle; oversized groups
    use distributed ranking. Pass a precomputed :func:`find_oversized_keys` result as ``hot`` to skip the
    count. Nulls are ignored.
    """
    hot = find_oversized_keys(df, keys) if hot is None else hot
    if not hot:
        return _quantiles_in_memory(
            df, keys, quantiles, aggregates or {}, is_small=lit(True)
        )

    size_col, group_col, ranked_col = (
        unique_column_name(name, df) for name in ("group_rows", "group", "ranked")
    )
    sized_df = hot.with_size(df, size_col)
    is_small = col(size_col).isNull()
    summary_df = _quantiles_in_memory(
        sized_df, keys, quantiles, aggregates or {}, is_small
    )
    hot_quantiles_df = _quantiles_by_rank(
        sized_df.filter(~is_small), keys, quantiles
    ).toDF(group_col, ranked_col)
    joined_df = summary_df.join(
        hot_quantiles_df, struct(*keys) == col(group_col), "left"
    )
    quantile_exprs = {
        name: coalesce(name, col(ranked_col)[name])
        for names in quantiles.values()
        for name in names
    }
    return joined_df.withColumns(quantile_exprs).drop(group_col, ranked_col)


def _interpolate(lower: Column, upper: Column, position: Column) -> Column:
    weight = position - floor(position)
    return when(lower == upper, lower).otherwise((1 - weight) * lower + weight * upper)


def _quantiles_in_memory(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Quantiles,
    aggregates: Mapping[str, Column],
    is_small: Column,
) -> DataFrame:
    """Aggregate all rows, but collect values for quantiles only where ``is_small`` is true."""
    sorted_arrays = {
        f"sorted_{source}": sort_array(collect_list(when(is_small, col(source))))
        for source in quantiles
    }

    def build_quantile_expr(array_col: str, fraction: float) -> Column:
        position = (size(array_col) - 1) * float(fraction)
        lower, upper = (
            get(array_col, round_fn(position).cast("int")) for round_fn in (floor, ceil)
        )
        return _interpolate(lower, upper, position)

    quantile_exprs = [
        build_quantile_expr(array_col, fraction).alias(name)
        for array_col, fractions in zip(sorted_arrays, quantiles.values())
        for name, fraction in fractions.items()
    ]
    return (
        df.groupBy(*keys)
        .agg(*alias_columns(aggregates), *alias_columns(sorted_arrays))
        .select(*keys, *aggregates, *quantile_exprs)
    )


def _quantiles_by_rank(
    df: DataFrame, keys: Sequence[str], quantiles: Quantiles
) -> DataFrame:
    """Compute quantiles by looking up the target ranks in the cumulative counts of sorted distinct values."""
    series_keys = ["group", "measure"]
    measures = array(*[col(source).cast("double") for source in quantiles])
    values_df = df.select(
        struct(*keys).alias("group"), posexplode(measures).alias("measure", "value")
    )
    counts_df = (
        values_df.filter(col("value").isNotNull())
        .groupBy(*series_keys, "value")
        .count()
    )
    cumulative_df = with_running_sums(
        counts_df, series_keys, ["value"], {"up_to": col("count")}, split=True
    )
    totals_df = cumulative_df.groupBy(*series_keys).agg(F.sum("count").alias("n"))

    def build_quantile_expr(measure_index: int, fraction: float) -> Column:
        position = when(
            col("measure") == measure_index, (col("n") - 1) * float(fraction)
        )
        lower = F.min(when(col("up_to") > floor(position), col("value")))
        upper = F.min(when(col("up_to") > ceil(position), col("value")))
        return _interpolate(lower, upper, F.max(position))

    quantile_exprs = [
        build_quantile_expr(measure_index, fraction).alias(name)
        for measure_index, fractions in enumerate(quantiles.values())
        for name, fraction in fractions.items()
    ]
    with_totals_df = cumulative_df.join(broadcast_if_small(totals_df), series_keys)
    return with_totals_df.groupBy("group").agg(struct(*quantile_exprs))
