import math
import random

import pytest

from tests.support import assert_rows_equal, frame
from tripflow.operators.diff import SchemaMismatchError, compare_results, diff_results

NAN, INFINITY = float("nan"), float("inf")


def test_diff_compares_duplicate_counts_and_ignores_row_order(spark):
    left = frame(
        spark,
        "`left` int, side double",
        [(1, NAN), (None, None), (2, 0.5), (2, 0.5), (3, 1.0)],
    )
    right = frame(
        spark, "`left` int, side double", [(4, 1.0), (2, 0.5), (None, None), (1, NAN)]
    )
    assert_rows_equal(
        diff_results(left, right), [(2, 0.5, 2, 1), (3, 1.0, 1, 0), (4, 1.0, 0, 1)]
    )
    assert diff_results(left, left).isEmpty()


@pytest.mark.parametrize("other", ["a bigint, b int", "a int, B int", "b int, a int"])
def test_detects_schema_mismatch(spark, other):
    left = frame(spark, "a int, b int", [(1, 1)])
    right = frame(spark, other, [(1, 1), (2, 2)])
    with pytest.raises(SchemaMismatchError):
        diff_results(left, right)
    assert_rows_equal(compare_results(left, right), [(1, 2, False, 3)])


@pytest.mark.parametrize(
    ("before", "after", "differing"),
    [
        ([(1, 0.1 + 0.2, 5.0), (1, 0.3, 9.0)], [(1, 0.3, 5.0), (1, 0.1 + 0.2, 9.0)], 0),
        (
            [(None, None, 1.0), (1, NAN, 1.0)],
            [(None, None, 1 + 1e-12), (1, NAN, 1 + 1e-12)],
            0,
        ),
        ([(1, 1.0, 1.0)], [(1, 1.000001, 1.0)], 2),
        ([(1, 1.0, 1.0), (1, 2.0, 1.0), (1, 2.0, 1.0)], [(1, 2 + 1e-12, 1.0)], 2),
        ([(1, 0.0, 1.0), (1, 1e300, 1.0)], [(1, None, 1.0), (1, INFINITY, 1.0)], 4),
        ([(1, 1.0, 1.0)], [(2, 1.0, 1.0)], 2),
        (
            [(1, 1.0, NAN), (1, 1.0000000009, NAN)],
            [(1, 1.0000000018, NAN), (1, 1.0000000027, NAN)],
            2,
        ),
    ],
)
def test_matches_rows_within_float_tolerance(spark, before, after, differing):
    dfs = [frame(spark, "k int, x double, y double", rows) for rows in (before, after)]
    assert_rows_equal(
        compare_results(*dfs), [(len(before), len(after), True, differing)]
    )


def max_matching_size(before, after):
    """Return the size of a maximum bipartite matching of approximately equal rows, by exhaustive search."""
    if not before:
        return 0
    match_indices = [
        i for i, row in enumerate(after) if all(map(math.isclose, before[0], row))
    ]
    matching_sizes = [
        1 + max_matching_size(before[1:], after[:i] + after[i + 1 :])
        for i in match_indices
    ]
    return max([max_matching_size(before[1:], after), *matching_sizes])


def test_matching_with_overlapping_tolerances_agrees_with_brute_force(spark):
    rng = random.Random(0)

    def generate_rows(key):
        return [
            (key, 1 + rng.randrange(5) * 7e-10, -5 - rng.randrange(3) * 4e-9)
            for _ in range(rng.randrange(7))
        ]

    cases = [(generate_rows(key), generate_rows(key)) for key in range(400)]
    expected = sum(
        len(before) + len(after) - 2 * max_matching_size(before, after)
        for before, after in cases
    )
    dfs = [
        frame(spark, "k int, x double, y double", sum(side, [])) for side in zip(*cases)
    ]
    assert compare_results(*dfs).first().differing_rows == expected
