"""Monthly route statistics over deduplicated trips."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, unix_date

from tripflow.functions.numbers import money_sum
from tripflow.operators.dedup import deduplicate
from tripflow.operators.layout import shuffle_partition_count, partition_count_for
from tripflow.operators.survivors import DedupStateTable
from tripflow.runtime import SHUFFLE_PARTITIONS_CONF
from tripflow.sources.tables import (
    read_table,
    overwrite_partitions,
    with_settings,
    write_table,
)
from tripflow.trips.model import (
    PERIOD,
    PICKUP_TIME,
    ROUTE,
    DEDUP_ORDER,
    TRIP_KEY,
    TRIP_KEY_TIME_FIRST,
    Period,
    is_before_period,
    is_in_periods,
    filter_period,
    month_number,
    filter_trips_with_route,
)

ROUTE_STATS_SCHEMA = """
    pickup_year int, pickup_month int, PULocationID bigint, DOLocationID bigint,
    trips bigint, revenue double, average_distance double
"""


def distinct_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate trips, keeping the row from the earliest period and breaking ties by shortest distance."""
    return deduplicate(trips, TRIP_KEY_TIME_FIRST, DEDUP_ORDER)


def select_route_stats_input(trips: DataFrame) -> DataFrame:
    """Select the rows and columns needed to compute route statistics."""
    return filter_trips_with_route(trips).select(*TRIP_KEY, *DEDUP_ORDER)


def trip_dedup_state(spark: SparkSession, path: str) -> DedupStateTable:
    """Return the trip deduplication state table. Duplicates share a pickup date, so state is looked up by date."""
    return DedupStateTable(
        spark,
        path,
        TRIP_KEY_TIME_FIRST,
        DEDUP_ORDER,
        unix_date(col(PICKUP_TIME).cast("date")),
    )


def summarize_routes(trips: DataFrame) -> DataFrame:
    """Aggregate trip count, revenue and average distance by period and route, without deduplicating."""
    return trips.groupBy(*PERIOD, *ROUTE).agg(
        count("*").alias("trips"),
        money_sum("total_amount").alias("revenue"),
        avg("trip_distance").alias("average_distance"),
    )


def route_stats(
    trips: DataFrame,
    years: Iterable[int] | None = None,
    months: tuple[int, int] | None = None,
) -> DataFrame:
    """Compute route statistics over deduplicated trips.

    The period filter is applied first, so a duplicate outside the range cannot cause a trip to be dropped.
    """
    return summarize_routes(
        distinct_trips(select_route_stats_input(filter_period(trips, years, months)))
    )


def write_route_stats(
    spark: SparkSession,
    trip_table: str,
    output: str,
    years: Iterable[int] | None = None,
    months: tuple[int, int] | None = None,
    partitions: int | None = None,
    format: str = "parquet",
) -> DataFrame:
    """Overwrite ``output`` with route statistics computed from the table named ``trip_table``.

    Deduplication shuffles nearly every trip, so the shuffle partition count determines whether tasks spill.
    Unless ``partitions`` is given, the count scales with table size and is at least 256 and at least four per core.
    """
    stats = route_stats(spark.table(trip_table), years, months)
    num_partitions = partitions or partition_count_for(stats, floor=256, per_core=4)
    write_table(
        with_settings(stats, {SHUFFLE_PARTITIONS_CONF: num_partitions}),
        output,
        format=format,
    )
    return read_table(spark, output, schema=stats.schema, format=format)


class RouteStatsTable:
    """A route statistics table, partitioned by period and updated incrementally by month.

    ``state`` is the deduplication state directory and must be new for each build. A refresh reads only
    the new month and the state for the same pickup dates, never the full history.
    """

    def __init__(self, spark: SparkSession, path: str, state: str):
        self.spark = spark
        self.path = path
        self.counted = trip_dedup_state(spark, state)

    def build(self, trips: DataFrame, before: Period) -> None:
        """Overwrite the table with statistics for all periods earlier than ``before``."""
        last_month = month_number(before) - 1
        if set(self.counted.versions.committed()) - {last_month}:
            raise ValueError(
                f"{self.counted.versions.path} belongs to another build; use a new state folder"
            )
        deduped_trips = self.counted.record(
            last_month, select_route_stats_input(trips.filter(is_before_period(before)))
        )
        write_table(self._by_period(deduped_trips), self.path, PERIOD)

    def add_month(self, trips: DataFrame, period: Period) -> None:
        """Add one period without modifying other partitions. This operation is idempotent.

        Periods must be added in order, since a trip is counted in the earliest period that contains it.
        """
        month = month_number(period)
        committed_months = self.counted.versions.committed()
        if not committed_months:
            raise ValueError("Build the table before adding months to it")
        if month <= committed_months[0]:
            return
        if month < committed_months[-1] and month not in committed_months:
            raise ValueError(
                f"Later periods than {period} have been added already; build the table again"
            )
        deduped_trips = self.counted.record(
            month, select_route_stats_input(trips.filter(is_in_periods([period])))
        )
        overwrite_partitions(self._by_period(deduped_trips), self.path, PERIOD)

    def read(self) -> DataFrame:
        """Read the current route statistics."""
        return read_table(self.spark, self.path, schema=ROUTE_STATS_SCHEMA)

    def _by_period(self, deduped_trips: DataFrame) -> DataFrame:
        """Aggregate route statistics and repartition by period.

        One write task per period is enough, since a period has at most one row per route regardless of trip volume.
        """
        return summarize_routes(deduped_trips).repartition(
            shuffle_partition_count(self.spark), *PERIOD
        )
