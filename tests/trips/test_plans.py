"""Test the physical execution of the trip jobs: scans, shuffles and output file layout."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_rows_equal,
    get_data_file_mtimes,
    frame,
    physical_plan,
    session_settings,
)
from tripflow.functions.fares import DESCRIBED_RATE_CODES, FARE_RULES, fare_rule
from tripflow.functions.numbers import money_sum
from tripflow.operators.layout import INPUT_BYTES_PER_PARTITION_CONF
from tripflow.runtime import SHUFFLE_PARTITIONS_CONF
from tripflow.sources.datasets import load
from tripflow.sources.tables import temporary_name
from tripflow.trips import routes
from tripflow.trips.export import export_parts
from tripflow.trips.fares import enrich_fares, write_fares_by_rule
from tripflow.trips.flows import borough_flows, route_dimension
from tripflow.trips.ingest import write_trips
from tripflow.trips.model import is_before_period, is_in_periods
from tripflow.trips.routes import route_stats


@pytest.fixture(scope="module")
def trips(spark, odd_dir, tmp_path_factory):
    return write_trips(
        load(spark, odd_dir, "trips"), str(tmp_path_factory.mktemp("trips"))
    )


@pytest.fixture(scope="module")
def zones(spark, odd_dir):
    return load(spark, odd_dir, "zones")


def shuffle_keys(df):
    return re.findall(r"Exchange hashpartitioning\((\w+)", physical_plan(df))


def test_quarterly_route_stats_prune_partitions_and_columns(trips):
    plan = physical_plan(route_stats(trips, [2024], (10, 12)))
    assert re.search(r"PartitionFilters: \[[^\]]*pickup_year#\d+ = 2024", plan)
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime)" in plan
    assert "fare_amount" not in plan


def test_fare_enrichment_avoids_shuffle(trips, no_automatic_broadcast):
    assert shuffle_keys(enrich_fares(trips)) == []
    assert "fare_rule" in shuffle_keys(enrich_fares(trips, strategy="merge"))


def test_borough_flows_shuffle_only_for_aggregation(
    trips, zones, no_automatic_broadcast
):
    assert shuffle_keys(borough_flows(trips, zones)) == ["pickup_borough"]
    assert "PULocationID" in shuffle_keys(borough_flows(trips, zones, strategy="merge"))


def test_salted_enrichment_avoids_broadcast(trips, no_automatic_broadcast):
    salted = enrich_fares(trips, strategy="salted")
    assert "Broadcast" not in physical_plan(salted) and "salt" in physical_plan(salted)
    assert_rows_equal(salted, enrich_fares(trips))


def test_route_dimension_cross_joins_large_lookup(spark):
    pairs = route_dimension(
        spark.range(2001).select(
            col("id").alias("LocationID"), lit("North").alias("Borough")
        )
    )
    assert pairs.count() == 4_004_001 and "collect_list" not in physical_plan(pairs)


def test_period_filters_are_pushed_down_on_unpartitioned_table(spark, odd_dir):
    df = load(spark, odd_dir, "trips")
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert "EqualTo(pickup_year,2024), EqualTo(pickup_month,3)" in physical_plan(
            df.filter(is_in_periods([(2024, 3)]))
        )
        assert "LessThan(pickup_month,3)" in physical_plan(
            df.filter(is_before_period((2024, 3)))
        )


def test_deduplication_scales_shuffle_partitions_without_modifying_session(
    spark, trips, tmp_path, monkeypatch
):
    def record_partition_counts(stats, *_, **__):
        partition_counts.extend(
            int(session.conf.get(SHUFFLE_PARTITIONS_CONF))
            for session in (stats.sparkSession, spark)
        )

    partition_counts = []
    monkeypatch.setattr(routes, "write_table", record_partition_counts)
    with session_settings(spark, {INPUT_BYTES_PER_PARTITION_CONF: 10}), temporary_name(
        trips, "trips"
    ) as table:
        routes.write_route_stats(spark, table, str(tmp_path))
    assert partition_counts[0] > 1000 and partition_counts[1] == 8


def test_only_standard_rule_partition_has_multiple_files(trips, tmp_path):
    write_fares_by_rule(trips, str(tmp_path), standard_writers=4)
    file_counts = Counter(name.split("/")[0] for name in get_data_file_mtimes(tmp_path))
    assert file_counts.pop("fare_rule=STANDARD") == 4 and set(file_counts.values()) == {
        1
    }
    write_fares_by_rule(trips.filter("RatecodeID = 1"), str(tmp_path))
    assert {name.split("/")[0] for name in get_data_file_mtimes(tmp_path)} == {
        "fare_rule=STANDARD"
    }


def test_export_writes_at_least_64_files(trips, tmp_path):
    export_parts(trips.coalesce(1), str(tmp_path))
    assert len(get_data_file_mtimes(tmp_path)) >= 64


def test_money_sum_is_exact_regardless_of_partitioning(spark):
    amounts = frame(
        spark,
        "amount double",
        zip([0.1] * 1000 + [987654321098.76, -987654321098.76, None]),
    )
    assert {
        amounts.repartition(num_partitions).agg(money_sum("amount")).first()[0]
        for num_partitions in (1, 7)
    } == {100.0}


def test_described_rate_codes_match_fare_rule_lookup(spark):
    codes = frame(spark, "code int", zip([*DESCRIBED_RATE_CODES, None]))
    assert_rows_equal(
        codes.select(fare_rule("code")), [(rule,) for rule, _ in FARE_RULES]
    )
