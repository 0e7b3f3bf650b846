import random

import pytest
from pyspark.sql.functions import col

from tests.support import assert_rows_equal, frame
from tripflow.operators.pruning import build_range_predicate
from tripflow.operators.ranges import range_maxima


def test_range_maxima_match_brute_force(spark):
    values = dict(zip(range(-4, 33), random.Random(0).sample(range(-50, 50), 37)))
    ranges = [
        (f"{first}:{stop}", first, stop) for first in values for stop in range(-4, 34)
    ]
    series_df = frame(spark, "position long, value long", values.items())
    maxima_df = range_maxima(
        frame(spark, "id string, first long, stop long", ranges), series_df
    )
    values_by_range = [
        (range_id, [values[pos] for pos in range(first, stop)])
        for range_id, first, stop in ranges
    ]
    assert_rows_equal(
        maxima_df,
        [
            (range_id, max(range_values))
            for range_id, range_values in values_by_range
            if range_values
        ],
    )


@pytest.mark.parametrize("days", [[], [None], [7, 7, 9], [3, *range(1000, 4000), 9000]])
def test_range_predicate_matches_all_values_and_excludes_gaps(spark, days):
    filtered_df = spark.range(10_000).filter(
        build_range_predicate(col("id"), frame(spark, "day long", zip(days)), ranges=3)
    )
    assert_rows_equal(filtered_df, zip(set(days) - {None}))


def test_range_predicate_supports_strings(spark):
    names_df = frame(
        spark, "name string", [(f"app-{number}",) for number in range(300)]
    )
    expected_df = names_df.filter("name LIKE 'app-2%'")
    assert_rows_equal(
        names_df.filter(build_range_predicate(col("name"), expected_df, ranges=4)),
        expected_df,
    )
