"""Incremental, in-place updates to a trip table from a new delivery."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, when

from tripflow.functions.numbers import money_sum
from tripflow.operators.dedup import deduplicate
from tripflow.operators.filters import union_all
from tripflow.operators.joins import prefilter_by_keys
from tripflow.operators.layout import rebalance_by, ensure_scan_parallelism
from tripflow.sources.datasets import SCHEMAS
from tripflow.sources.tables import append_rows, read_table, overwrite_partitions, stage
from tripflow.trips.model import (
    PERIOD,
    DEDUP_ORDER,
    TRIP_KEY,
    TRIP_KEY_TIME_FIRST,
    Period,
    is_in_periods,
    collect_periods,
)


def monthly_totals(trips: DataFrame) -> DataFrame:
    """Aggregate row count and revenue by period."""
    return trips.groupBy(*PERIOD).agg(
        count("*").alias("row_count"), money_sum("total_amount").alias("revenue")
    )


def replace_months(
    table: str, incoming: DataFrame, republished: Collection[Period]
) -> DataFrame:
    """Overwrite the republished periods of a trip table and backfill missing periods.

    All other partitions are left untouched, including republished periods with no incoming rows.
    Returns the updated table's monthly totals, with each period marked ``replaced``, ``added`` or ``kept``.
    """
    spark = incoming.sparkSession
    existing_periods = set(
        collect_periods(read_table(spark, table, schema=SCHEMAS["trips"]))
    )
    incoming_periods = set(collect_periods(incoming))
    replaced = incoming_periods & existing_periods & set(republished)
    added = incoming_periods - existing_periods
    overwrite_partitions(
        ensure_scan_parallelism(
            incoming.filter(is_in_periods(replaced | added)), PERIOD
        ),
        table,
        PERIOD,
    )
    origin = (
        when(is_in_periods(replaced), "replaced")
        .when(is_in_periods(added), "added")
        .otherwise("kept")
    )
    totals = monthly_totals(read_table(spark, table, schema=SCHEMAS["trips"]))
    return totals.select(*PERIOD, origin.alias("origin"), "row_count", "revenue")


def unseen_trips(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the deduplicated incoming trips that are not in any period of ``existing``.

    Existing keys are unioned in and always rank first in the deduplication, so a single shuffle removes
    both duplicates within the delivery and trips that are already stored.
    """
    existing_keys = prefilter_by_keys(existing.select(*TRIP_KEY), incoming, TRIP_KEY)
    candidates = union_all(
        [
            incoming.withColumn("is_new", lit(True)),
            existing_keys.withColumn("is_new", lit(False)),
        ]
    )
    return (
        deduplicate(candidates, TRIP_KEY_TIME_FIRST, ["is_new", *DEDUP_ORDER])
        .filter("is_new")
        .drop("is_new")
    )


def merge_trips(table: str, incoming: DataFrame) -> DataFrame:
    """Append the incoming trips that are not already in the table (an insert-only merge).

    New trips are identified against the table itself, so rerunning after an interruption adds only the
    remaining rows. Returns the updated table's monthly totals and the number of rows added per period.
    """
    spark = incoming.sparkSession
    new_trips = stage(
        unseen_trips(incoming, read_table(spark, table, schema=SCHEMAS["trips"])),
        "unseen-trips",
    )
    append_rows(rebalance_by(new_trips, PERIOD), table, PERIOD)
    added_counts = new_trips.groupBy(*PERIOD).agg(count("*").alias("added_rows"))
    totals = monthly_totals(read_table(spark, table, schema=SCHEMAS["trips"])).join(
        added_counts, list(PERIOD), "left"
    )
    return totals.fillna(0, "added_rows").select(
        *PERIOD, "row_count", "added_rows", "revenue"
    )
