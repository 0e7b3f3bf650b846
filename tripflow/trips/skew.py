"""Profile key and partition skew in the trip data before any job shuffles it."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
)

from tripflow.functions.fares import fare_rule, composite_key
from tripflow.functions.hashing import fingerprint, salt, shuffle_partition
from tripflow.functions.numbers import total
from tripflow.operators.filters import filter_not_null, union_all
from tripflow.operators.joins import SALT_BUCKETS
from tripflow.operators.profile import key_shares, partition_load
from tripflow.runtime import materialize
from tripflow.sources.tables import lookup_table
from tripflow.trips.fares import FARE_YEARS, extract_fares
from tripflow.trips.model import PICKUP_TIME, ROUTE, TRIP_KEY, filter_trips_with_route

# Columns hashed to derive a salt that is deterministic across clusters.
SALT_COLUMNS = (PICKUP_TIME, "VendorID", "PULocationID", "DOLocationID")

# 2^16 registers give a standard error of 0.4%.
SKETCH_PRECISION = 16


def hot_key_profile(trips: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the values of each join or grouping key that account for at least ``min_share`` of trips."""
    pickup, dropoff = ROUTE
    keys = {
        "fare_rule": fare_rule("RatecodeID"),
        "pickup_zone": composite_key(pickup),
        "dropoff_zone": composite_key(dropoff),
        "route": composite_key(pickup, dropoff),
    }
    key_counts = trips.groupBy("RatecodeID", *ROUTE).count()
    return key_shares(
        key_counts, keys, min_share, weight=col("count")
    ).withColumnRenamed("rows", "trips")


def find_hot_routes(trips: DataFrame, min_share: float = 0.0025) -> DataFrame:
    """Return routes that account for at least ``min_share`` of trips with non-null pickup and dropoff zones.

    Counts are exact because each task shuffles only one partial count per route, which takes no more
    space than a sketch of the required accuracy.
    """
    counts = (
        filter_not_null(trips, *ROUTE)
        .groupBy(*ROUTE)
        .agg(count("*").alias("estimated_trips"))
    )
    with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("estimated_trips")).scalar()
    )
    return with_total.filter(col("estimated_trips") >= min_share * col("total_rows"))


def rule_partition_load(
    trips: DataFrame, partitions: int = 256, years: Iterable[int] = FARE_YEARS
) -> DataFrame:
    """Return row and rule counts per partition for a simulated shuffle of the fare extract by fare rule."""
    load = partition_load(extract_fares(trips, years), ["fare_rule"], partitions)
    return load.withColumnRenamed("key_count", "rule_count")


def salted_partition_load(
    trips: DataFrame,
    partitions: int = 256,
    buckets: int = SALT_BUCKETS,
    years: Iterable[int] = FARE_YEARS,
) -> DataFrame:
    """Return each partition's row count and ratio to the mean if the fare extract were shuffled by rule and salt."""
    salted = extract_fares(trips, years).withColumn(
        "salt", salt(buckets, *SALT_COLUMNS)
    )
    return partition_load(salted, ["fare_rule", "salt"], partitions).select(
        "partition_id",
        "row_count",
        col("key_count").alias("salted_keys"),
        (col("share") * partitions).alias("load_over_mean"),
    )


def compare_partition_counts(
    trips: DataFrame, in_quarter: Column, widths: Sequence[int] = (8, 256)
) -> DataFrame:
    """Return the maximum row and distinct trip counts per partition for a simulated shuffle by route.

    Produces one row per partition count in ``widths`` and input range (the full ``history`` or the
    ``quarter``), all from a single scan.
    """
    range_filters = {"history": lit(True), "quarter": in_quarter}
    scenarios = [
        (name, num_partitions) for name in range_filters for num_partitions in widths
    ]
    scenario_columns = ("input_range", "partition_count")

    range_counts = [
        count_if(condition).alias(name) for name, condition in range_filters.items()
    ]
    rows_per_trip = filter_trips_with_route(trips).groupBy(*TRIP_KEY).agg(*range_counts)
    route_counts = rows_per_trip.groupBy(*ROUTE).agg(
        *[
            struct(
                F.sum(name).alias("rows"), count_if(col(name) > 0).alias("trips")
            ).alias(name)
            for name in range_filters
        ]
    )
    partition_assignments = [
        struct(
            lit(name).alias("input_range"),
            lit(num_partitions).alias("partition_count"),
            shuffle_partition(num_partitions, *ROUTE).alias("partition_id"),
            col(name).alias("load"),
        )
        for name, num_partitions in scenarios
    ]
    all_scenarios = lookup_table(trips.sparkSession, scenarios, scenario_columns)
    assigned_routes = union_all(
        [route_counts.select(inline(array(*partition_assignments))), all_scenarios]
    )
    partition_loads = assigned_routes.groupBy(*scenario_columns, "partition_id").agg(
        total("load.rows").alias("rows"), total("load.trips").alias("trips")
    )
    return partition_loads.groupBy(*scenario_columns).agg(
        F.sum("rows").alias("row_count"),
        F.max("rows").alias("max_rows"),
        F.max("trips").alias("max_trips"),
        (col("partition_count") - count_if(col("rows") > 0)).alias("empty_partitions"),
    )


def cumulative_cardinality(trips: DataFrame) -> DataFrame:
    """Return cumulative row counts and approximate distinct trip and route counts through each year.

    Each year is aggregated into two HyperLogLog sketches, which are then merged into those of all later years.
    """
    keys = {"distinct_trips": TRIP_KEY, "distinct_routes": ROUTE}
    sketches = [
        hll_sketch_agg(fingerprint(*key), SKETCH_PRECISION).alias(name)
        for name, key in keys.items()
    ]
    yearly = materialize(
        filter_trips_with_route(trips)
        .groupBy("pickup_year")
        .agg(count("*").alias("row_count"), *sketches)
    )
    with_years = yearly.withColumn(
        "years", yearly.agg(collect_list("pickup_year")).scalar()
    )
    exploded = with_years.withColumn(
        "pickup_year",
        explode(F.filter("years", lambda year: year >= col("pickup_year"))),
    )
    return exploded.groupBy("pickup_year").agg(
        F.sum("row_count").alias("row_count"),
        *[hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in keys],
    )
