"""Shared definitions for the trip jobs: column groups, period helpers and the deduplication key."""

from collections.abc import Collection, Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.types import StructType

from tripflow.operators.filters import filter_not_null
from tripflow.sources.datasets import TRIP_RECORD

# A (year, month) pair. A row's period comes from its source file, not its timestamp.
Period = tuple[int, int]

PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"
PERIOD = ("pickup_year", "pickup_month")
ROUTE = ("PULocationID", "DOLocationID")

# Rows with the same TRIP_KEY are duplicates; deduplication keeps the first by DEDUP_ORDER.
TRIP_KEY = ("VendorID", PICKUP_TIME, DROPOFF_TIME, *ROUTE, "total_amount")
DEDUP_ORDER = (*PERIOD, "trip_distance")

# Spark sorts on a prefix of the first column, so grouping is fastest with a high-cardinality column first.
TRIP_KEY_TIME_FIRST = (PICKUP_TIME, *[name for name in TRIP_KEY if name != PICKUP_TIME])

HISTORY_YEARS = range(2019, 2025)


def record_schema() -> StructType:
    """Return the target schema that all raw trip files are conformed to."""
    return StructType.fromDDL(TRIP_RECORD)


def month_number(period: Period | tuple[Column, Column]) -> int | Column:
    """Convert a period to months since year 0, so that periods can be compared and subtracted."""
    year, month = period
    return year * 12 + month - 1


def period_month_number() -> Column:
    """Return the :func:`month_number` of each row's period."""
    return month_number((col("pickup_year"), col("pickup_month")))


def collect_periods(trips: DataFrame) -> list[Period]:
    """Collect the distinct periods to the driver as a sorted list. There are at most twelve per year."""
    return sorted(tuple(row) for row in trips.select(*PERIOD).distinct().collect())


def is_in_periods(periods: Collection[Period]) -> Column:
    """Return a predicate for rows in ``periods``. Compares the partition columns directly to allow partition pruning."""
    months_by_year = {
        year: [month for period_year, month in sorted(periods) if period_year == year]
        for year, _ in sorted(periods)
    }
    predicates = [
        (col("pickup_year") == year) & col("pickup_month").isin(months_by_year[year])
        for year in months_by_year
    ]
    return reduce(or_, predicates, lit(False))


def is_before_period(period: Period) -> Column:
    """Return a predicate for rows before ``period``, in a form that allows partition pruning."""
    year, month = period
    return (col("pickup_year") < year) | (
        (col("pickup_year") == year) & (col("pickup_month") < month)
    )


def matches_years_and_months(
    years: Iterable[int], months: tuple[int, int] | None = None
) -> Column:
    """Return a predicate for periods in ``years`` and, if given, the inclusive ``months`` range."""
    in_years = col("pickup_year").isin(list(years))
    return (
        in_years if months is None else in_years & col("pickup_month").between(*months)
    )


def filter_period(
    trips: DataFrame, years: Iterable[int] | None, months: tuple[int, int] | None = None
) -> DataFrame:
    """Filter trips by years and months, with partition pruning. ``None`` disables the corresponding filter."""
    if years is not None:
        return trips.filter(matches_years_and_months(years, months))
    return (
        trips if months is None else trips.filter(col("pickup_month").between(*months))
    )


def calendar_months(spark: SparkSession, years: Sequence[int]) -> DataFrame:
    """Generate one row for each month of the given years."""
    month = col("id").cast("int").alias("pickup_month")
    return spark.range(1, 13, numPartitions=1).select(
        explode(lit(list(years))).alias("pickup_year"), month
    )


def filter_trips_with_route(trips: DataFrame) -> DataFrame:
    """Keep trips that have a pickup time and both zones, as required for route statistics."""
    return filter_not_null(trips, PICKUP_TIME, *ROUTE)
