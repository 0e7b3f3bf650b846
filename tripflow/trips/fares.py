"""Fare extracts. Most trips use the standard rate, making its fare rule the hot key in all of these jobs."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from tripflow.functions.fares import FARE_RULES, STANDARD_RULE, fare_rule
from tripflow.operators.filters import filter_not_null
from tripflow.operators.joins import JoinStrategy, enrich, salted_join
from tripflow.operators.layout import repartition_with_salt
from tripflow.sources.tables import lookup_table, publish
from tripflow.trips.model import DROPOFF_TIME, PICKUP_TIME, ROUTE, filter_period

FARE_YEARS = (2022, 2023, 2024)

# Trip columns included in a fare extract.
FARE_COLUMNS = (
    "VendorID",
    PICKUP_TIME,
    DROPOFF_TIME,
    *ROUTE,
    "RatecodeID",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "total_amount",
)


def rule_lookup(spark: SparkSession) -> DataFrame:
    """Build a lookup table of published fare rules and their descriptions."""
    return lookup_table(spark, FARE_RULES, ("fare_rule", "rule_description"))


def extract_fares(
    trips: DataFrame, years: Iterable[int] = FARE_YEARS, by_route: bool = False
) -> DataFrame:
    """Select the fare columns and derive ``fare_rule`` for trips with a non-null pickup time.

    With ``by_route``, non-standard rules also include the pickup and dropoff zones.
    """
    rule = fare_rule("RatecodeID", *(ROUTE if by_route else ()))
    return filter_not_null(filter_period(trips, years), PICKUP_TIME).select(
        *FARE_COLUMNS, rule.alias("fare_rule")
    )


def enrich_fares(
    trips: DataFrame,
    years: Iterable[int] = FARE_YEARS,
    strategy: JoinStrategy = "broadcast",
) -> DataFrame:
    """Left join the fare extract to the rule descriptions, keeping unmatched trips."""
    return enrich(
        extract_fares(trips, years),
        rule_lookup(trips.sparkSession),
        ["fare_rule"],
        "left",
        strategy,
    )


def write_fares_by_rule(
    trips: DataFrame,
    output_path: str,
    years: Iterable[int] = FARE_YEARS,
    standard_writers: int = 32,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite ``output_path`` with fares partitioned by route-level rule and read them back.

    The standard rule is salted across ``standard_writers`` tasks; every other rule is written by one task.
    """
    is_standard = col("fare_rule") == STANDARD_RULE
    fares = extract_fares(trips, years, by_route=True)
    repartitioned = repartition_with_salt(
        fares, ["fare_rule"], is_standard, standard_writers, salt_by=salt_by
    )
    return publish(repartitioned, output_path, ["fare_rule"])


def with_historical_fares(
    trips: DataFrame,
    years: Iterable[int],
    historical_years: Iterable[int],
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Enrich each trip with the trip count and average fare for its route-level rule in ``historical_years``.

    The lookup table grows with the data, so the join is salted rather than broadcast.
    """
    historical_stats = (
        extract_fares(trips, historical_years, by_route=True)
        .groupBy("fare_rule")
        .agg(
            count("*").alias("earlier_trips"),
            avg("fare_amount").alias("earlier_average_fare"),
        )
    )
    current_fares = extract_fares(trips, years, by_route=True)
    columns = ("fare_rule", "VendorID", PICKUP_TIME, *ROUTE, "fare_amount")
    return salted_join(
        current_fares.select(*columns), historical_stats, ["fare_rule"], salt_by=salt_by
    )
