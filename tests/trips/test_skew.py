"""Check predicted partitioning against actual shuffles and output files, and estimates against exact counts."""

from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from tests.odd_tables import write_table
from tests.support import assert_rows_equal, partition_sizes, run_sql, session_settings
from tripflow.sources.datasets import load
from tripflow.trips import queries
from tripflow.trips.fares import extract_fares
from tripflow.trips.model import PICKUP_TIME, ROUTE, TRIP_KEY, filter_trips_with_route
from tripflow.trips.skew import rule_partition_load, compare_partition_counts


def shuffled(df, num_partitions, keys):
    """Repartition by the given keys and return the rows in each partition."""
    rows_by_partition = defaultdict(list)
    for row in (
        df.repartition(num_partitions, *keys)
        .withColumn("partition", spark_partition_id())
        .collect()
    ):
        rows_by_partition[row.partition].append(row)
    return [rows_by_partition[partition_id] for partition_id in range(num_partitions)]


def distinct(rows, columns):
    return len({tuple(row[name] for name in columns) for row in rows})


def test_predicted_partition_load_matches_actual_shuffle(spark, odd_dir):
    fares = extract_fares(load(spark, odd_dir, "trips"))
    partitions = shuffled(fares, 256, ["fare_rule"])
    total_rows = fares.count()
    expected = [
        (i, len(rows), distinct(rows, ["fare_rule"]), len(rows) / total_rows)
        for i, rows in enumerate(partitions)
    ]
    assert_rows_equal(queries.partition_load(spark, odd_dir), expected)
    assert [partitions[i][0].fare_rule for i in (75, 96, 143)] == [
        "STANDARD",
        "SPECIAL:UNKNOWN",
        "SPECIAL:2",
    ]


def test_predicted_salted_partition_load_matches_actual_shuffle(spark, odd_dir):
    salt = expr(
        "pmod(xxhash64(tpep_pickup_datetime, VendorID, PULocationID, DOLocationID), 8192)"
    )
    fares = extract_fares(load(spark, odd_dir, "trips")).withColumn("salt", salt)
    keys = ["fare_rule", "salt"]
    partitions = shuffled(fares, 256, keys)
    mean_rows = fares.count() / 256
    expected = [
        (i, len(rows), distinct(rows, keys), len(rows) / mean_rows)
        for i, rows in enumerate(partitions)
    ]
    assert_rows_equal(queries.partition_load_salted(spark, odd_dir), expected)


def test_salting_reduces_partition_skew(spark, data_dir):
    assert queries.partition_load(spark, data_dir).agg(F.max("share")).first()[0] > 0.8
    assert (
        queries.partition_load_salted(spark, data_dir)
        .agg(F.max("load_over_mean"))
        .first()[0]
        < 2.5
    )


def test_partition_count_comparison_matches_actual_shuffles(spark, odd_dir):
    history = filter_trips_with_route(load(spark, odd_dir, "trips"))
    expected = []
    for name, df in (
        ("history", history),
        ("quarter", history.filter("pickup_year = 2024 AND pickup_month >= 10")),
    ):
        for num_partitions in (8, 256):
            partitions = shuffled(df, num_partitions, ROUTE)
            sizes = [len(partition) for partition in partitions]
            max_distinct_trips = max(
                distinct(partition, TRIP_KEY) for partition in partitions
            )
            expected.append(
                (
                    name,
                    num_partitions,
                    sum(sizes),
                    max(sizes),
                    max_distinct_trips,
                    sizes.count(0),
                )
            )
    assert_rows_equal(queries.shuffle_width_comparison(spark, odd_dir), expected)


def test_predictions_handle_empty_input(spark, odd_dir):
    empty_df = load(spark, odd_dir, "trips").filter("pickup_year = 0")
    assert_rows_equal(
        rule_partition_load(empty_df, partitions=2), [(0, 0, 0, None), (1, 0, 0, None)]
    )
    expected = [("history", 8, 0, 0, 0, 8), ("quarter", 8, 0, 0, 0, 8)]
    assert_rows_equal(
        compare_partition_counts(empty_df, lit(True), widths=[8]), expected
    )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_cardinality_estimates_are_within_tolerance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = filter_trips_with_route(load(spark, folder, "trips")).toArrow().to_pylist()
    estimates = queries.approx_key_cardinality(spark, folder).collect()
    assert {row.pickup_year for row in estimates} == {
        row["pickup_year"] for row in rows
    }
    for year, row_count, approx_trips, approx_routes in estimates:
        cumulative_rows = [row for row in rows if row["pickup_year"] <= year]
        assert row_count == len(cumulative_rows)
        assert approx_trips == pytest.approx(
            distinct(cumulative_rows, TRIP_KEY), rel=0.02
        )
        assert approx_routes == pytest.approx(
            distinct(cumulative_rows, ROUTE), rel=0.02
        )


def test_each_route_is_in_one_file(spark, odd_dir):
    expected = run_sql(
        odd_dir,
        "SELECT PULocationID, DOLocationID, count(*), 1 FROM trips GROUP BY ALL",
    )
    assert_rows_equal(
        queries.cluster_trips_by_route(spark, odd_dir).drop("file_name"), expected
    )


def test_hot_pickup_zones_are_split_across_files(spark, data_dir):
    counts = Counter(run_sql(data_dir, "SELECT PULocationID FROM trips")[0].to_pylist())
    report = queries.hot_key_balanced_write(spark, data_dir).collect()
    assert_rows_equal(
        [row[:3] for row in report],
        [(zone, n, 20 * n >= counts.total()) for zone, n in counts.items()],
    )
    assert all(
        2 <= row.file_count <= 32 if row.is_hot else row.file_count == 1
        for row in report
    )


def test_duplicate_rows_from_single_file_are_spread_across_partitions(
    spark, odd_tables, tmp_path, no_automatic_broadcast
):
    trip = odd_tables["trips"][0] | {
        "pickup_year": 2024,
        "RatecodeID": 1,
        PICKUP_TIME: datetime(2024, 1, 1),
    }
    write_table(tmp_path, "trips", [trip] * 6400)
    assert queries.hot_key_balanced_write(spark, str(tmp_path)).first().file_count == 32
    assert len(queries.fare_extract_by_rule(spark, str(tmp_path)).inputFiles()) == 32
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        sizes = partition_sizes(queries.hot_key_join(spark, str(tmp_path)))
    assert sum(sizes) == 6400 and max(sizes) < 1000
