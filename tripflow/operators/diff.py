"""Comparison of two DataFrames as multisets of rows."""

from collections import defaultdict
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from tripflow.functions.numbers import total
from tripflow.operators.hot_keys import has_oversized_group
from tripflow.operators.joins import prefilter_by_keys
from tripflow.operators.ordered import with_lag, with_running_sums
from tripflow.runtime import materialize


class SchemaMismatchError(ValueError):
    """Raised when two DataFrames cannot be compared row by row because their schemas differ."""


def same_schema(left: DataFrame, right: DataFrame) -> bool:
    """Return whether column names, order and types match, ignoring nullability."""
    return left.dtypes == right.dtypes


def diff_results(
    left: DataFrame,
    right: DataFrame,
    counts: tuple[str, str] = ("left_count", "right_count"),
) -> DataFrame:
    """Return each distinct row whose count differs between the two sides, with both counts.

    The comparison is null-safe. It takes one shuffle, with duplicates pre-aggregated into counts.
    """
    if not same_schema(left, right):
        raise SchemaMismatchError(
            f"Columns differ: {left.dtypes} against {right.dtypes}"
        )
    return (
        _count_rows_by_side(left, right)
        .filter(col("left") != col("right"))
        .toDF(*left.columns, *counts)
    )


def compare_results(
    before: DataFrame, after: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Return a one-row summary with ``before_rows``, ``after_rows``, ``same_schema`` and ``differing_rows``.

    A row differs if it has no one-to-one match on the other side. Floating-point values are compared
    with a relative ``tolerance``, because their sums depend on the order of addition. If the schemas
    differ, all rows count as differing.
    """
    before_rows, after_rows = (df.agg(F.count("*")).scalar() for df in (before, after))
    schemas_match = same_schema(before, after)
    diff_count = (
        _count_unmatched_rows(before, after, tolerance).scalar()
        if schemas_match
        else before_rows + after_rows
    )
    return before.sparkSession.range(1, numPartitions=1).select(
        before_rows.alias("before_rows"),
        after_rows.alias("after_rows"),
        lit(schemas_match).alias("same_schema"),
        diff_count.alias("differing_rows"),
    )


def _count_rows_by_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row on each side. Columns are renamed by position."""
    names = [f"c{index}" for index in range(len(left.columns))]
    tagged_dfs = [
        df.toDF(*names).withColumn("side", lit(side))
        for side, df in enumerate((left, right))
    ]
    grouped = tagged_dfs[0].union(tagged_dfs[1]).groupBy(*names)
    return grouped.agg(
        count_if(col("side") == 0).alias("left"),
        count_if(col("side") == 1).alias("right"),
    )


def _count_unmatched_rows(
    left: DataFrame, right: DataFrame, tolerance: float
) -> DataFrame:
    """Count the rows left unmatched by a maximum matching between the two sides.

    Rows are grouped by their non-float columns. Each float column in turn is sorted within those groups and
    splits them into bands wherever adjacent values differ by more than the tolerance, so matching rows always
    share a band. For a band no wider than the tolerance, the result is the difference between the two sides'
    counts. Only wider bands need bipartite matching.
    """
    row_counts = _count_rows_by_side(left, right)
    float_cols = [
        name for name, dtype in row_counts.dtypes if dtype in ("double", "float")
    ]
    group_cols = [
        name
        for name in row_counts.columns
        if name not in (*float_cols, "left", "right")
    ]
    delta = F.abs(col("left") - col("right"))
    if not float_cols:
        return row_counts.agg(total(delta))
    mismatched = materialize(row_counts.filter(delta > 0))
    if mismatched.isEmpty():
        return mismatched.agg(total(delta))

    # Keep rows that match exactly: reassigning one to an approximate match may free its counterpart for another row.
    rows = materialize(
        prefilter_by_keys(row_counts, mismatched, group_cols)
        if group_cols
        else row_counts
    )
    split = has_oversized_group(rows, group_cols)
    for name in float_cols:
        order_by = [name, *[other for other in float_cols if other != name]]
        is_band_start = when(
            _is_within_tolerance(col("neighbour"), col(name), tolerance), 0
        ).otherwise(1)
        rows = with_lag(rows, group_cols, order_by, "neighbour", col(name), split)
        rows = with_running_sums(
            rows, group_cols, order_by, {f"{name}_band": is_band_start}, split
        ).drop("neighbour")
        group_cols.append(f"{name}_band")
    rows = materialize(
        rows.select(struct(*group_cols).alias("band"), *float_cols, "left", "right")
    )
    is_narrow = least(
        lit(True),
        *[
            _is_within_tolerance(F.min(name), F.max(name), tolerance)
            for name in float_cols
        ],
    )
    bands = rows.groupBy("band").agg(
        (is_narrow | (F.max(delta) == 0)).alias("cancels"),
        F.abs(F.sum("left") - F.sum("right")).alias("unpaired"),
    )
    wide_bands = rows.join(bands.filter(~col("cancels")), "band", "left_semi")
    unmatched = wide_bands.groupBy("band").applyInArrow(
        _make_bipartite_matcher(float_cols, tolerance), "unpaired bigint"
    )
    return (
        bands.filter("cancels")
        .select("unpaired")
        .union(unmatched)
        .agg(total("unpaired"))
    )


def _is_within_tolerance(low: Column, high: Column, tolerance: float) -> Column:
    relative_diff = try_divide(high - low, greatest(F.abs(low), F.abs(high)))
    return low.eqNullSafe(high) | coalesce(relative_diff <= tolerance, lit(False))


def _make_bipartite_matcher(
    float_cols: Sequence[str], tolerance: float
) -> Callable[[pa.Table], pa.Table]:
    """Build a function that counts a band's unmatched rows after maximum bipartite matching by augmenting paths."""

    def count_unmatched(band: pa.Table) -> pa.Table:
        # Null and non-finite values get their own bands, so any number is a safe placeholder for them.
        values = np.nan_to_num(
            np.column_stack([band[name].fill_null(0).to_numpy() for name in float_cols])
        )
        free_left = band["left"].to_pylist()
        free_right = band["right"].to_pylist()
        matches = [defaultdict(int) for _ in free_right]

        def find_augmenting_path(start: int) -> list[tuple[int, int]]:
            """Return the pairs to add. Each frees the next pair's left row, and the last ends at a free right row."""
            queue, visited = [(start, [])], {start}
            for row, path in queue:
                max_diff = tolerance * np.maximum(np.abs(values), np.abs(values[row]))
                for other in np.flatnonzero(
                    (np.abs(values - values[row]) <= max_diff).all(axis=1)
                ):
                    if free_right[other]:
                        return [*path, (row, other)]
                    next_rows = {
                        left_row for left_row, count in matches[other].items() if count
                    } - visited
                    queue += [
                        (left_row, [*path, (row, other)]) for left_row in next_rows
                    ]
                    visited |= next_rows
            return []

        for start in range(len(free_left)):
            while free_left[start] and (added := find_augmenting_path(start)):
                removed = [
                    (row, other) for (_, other), (row, _) in zip(added, added[1:])
                ]
                count = min(
                    free_left[start],
                    free_right[added[-1][1]],
                    *[matches[other][row] for row, other in removed],
                )
                for pairs, delta in ((added, count), (removed, -count)):
                    for row, other in pairs:
                        matches[other][row] += delta
                free_left[start] -= count
                free_right[added[-1][1]] -= count
        return pa.table({"unpaired": [sum(free_left) + sum(free_right)]})

    return count_unmatched
