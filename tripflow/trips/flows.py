"""Trip aggregates by pickup and drop-off borough."""

from collections.abc import Iterable
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, count

from tripflow.functions.numbers import money_sum
from tripflow.operators.joins import (
    broadcast_if_small,
    enrich,
    fits_broadcast,
    salted_join,
)
from tripflow.operators.layout import repartition_evenly, shuffle_partition_count
from tripflow.trips.model import HISTORY_YEARS, ROUTE, filter_period

BOROUGHS = ("pickup_borough", "dropoff_borough")

# Maps each monetary output column to the trip column it sums.
MONEY_TOTALS = {
    "fares": "fare_amount",
    "tips": "tip_amount",
    "tolls": "tolls_amount",
    "revenue": "total_amount",
}


def route_dimension(zones: DataFrame) -> DataFrame:
    """Build the route dimension: every pair of pickup and drop-off zones, with their boroughs.

    This requires a cross join, so the pickup side is repartitioned for parallelism. Reports do not need
    this table because they can join the pickup and drop-off zones separately.
    """
    pickups, dropoffs = _pickup_dropoff_lookups(zones)
    return repartition_evenly(
        pickups, shuffle_partition_count(zones.sparkSession)
    ).crossJoin(broadcast_if_small(dropoffs))


def with_boroughs(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup and drop-off boroughs, dropping trips with a null or unknown zone.

    Uses broadcast joins to avoid shuffling the trips if the lookup is small enough, and salted joins
    otherwise. ``trips`` may be a streaming DataFrame.
    """
    can_broadcast = fits_broadcast(zones.select("LocationID", "Borough"))
    for join_key, lookup in zip(ROUTE, _pickup_dropoff_lookups(zones)):
        trips = (
            trips.join(broadcast(lookup), join_key)
            if can_broadcast
            else salted_join(trips, lookup, [join_key], "inner")
        )
    return trips


def borough_flows(
    trips: DataFrame,
    zones: DataFrame,
    years: Iterable[int] = HISTORY_YEARS,
    strategy: Literal["broadcast", "merge"] = "broadcast",
) -> DataFrame:
    """Aggregate trip count, passengers, monetary totals and average distance by pickup and drop-off borough.

    The ``merge`` strategy shuffles the trips by route to join them to the route dimension. It returns the
    same rows and serves as a benchmark baseline for the default strategy.
    """
    trips = filter_period(trips, years)
    if strategy == "broadcast":
        enriched = with_boroughs(trips, zones)
    else:
        enriched = enrich(trips, route_dimension(zones), ROUTE, "inner", strategy)
    return enriched.groupBy(*BOROUGHS).agg(
        count("*").alias("trips"),
        F.sum("passenger_count").alias("passengers"),
        *[
            money_sum(amount_col).alias(name)
            for name, amount_col in MONEY_TOTALS.items()
        ],
        avg("trip_distance").alias("average_distance"),
    )


def _pickup_dropoff_lookups(zones: DataFrame) -> list[DataFrame]:
    return [
        zones.select("LocationID", "Borough").toDF(*names)
        for names in zip(ROUTE, BOROUGHS)
    ]
