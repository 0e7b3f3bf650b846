"""Data quality checks for stored and incoming trips that reports would drop, misattribute or double-count."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    inline_outer,
    lit,
    posexplode,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from tripflow.functions.columns import column
from tripflow.functions.fares import DESCRIBED_RATE_CODES
from tripflow.functions.hashing import fingerprint
from tripflow.functions.numbers import money_sum
from tripflow.operators.checks import key_completeness
from tripflow.operators.conform import (
    ColumnMatch,
    conform_to_schema,
    conversion_problems,
    match_columns,
)
from tripflow.operators.diff import diff_results
from tripflow.operators.filters import all_not_null, union_all
from tripflow.operators.hot_keys import find_oversized_keys
from tripflow.operators.joins import prefilter_by_keys, salted_join
from tripflow.runtime import materialize, run_concurrently
from tripflow.sources.deliveries import SOURCE_FILE_COLUMN
from tripflow.sources.tables import read_table, write_table
from tripflow.trips.fares import FARE_COLUMNS
from tripflow.trips.ingest import conform_trips, is_monthly_file
from tripflow.trips.model import (
    HISTORY_YEARS,
    PERIOD,
    PICKUP_TIME,
    ROUTE,
    DEDUP_ORDER,
    TRIP_KEY,
    calendar_months,
    period_month_number,
    month_number,
    record_schema,
)


def period_completeness(
    trips: DataFrame, years: Sequence[int] = HISTORY_YEARS
) -> DataFrame:
    """Count rows per period, marking each ``present``, ``missing`` or ``unexpected`` (outside ``years``)."""
    return key_completeness(trips, calendar_months(trips.sparkSession, years))


def required_field_audit(trips: DataFrame) -> DataFrame:
    """Count, per period, the rows with a null pickup time or zone and the rows that reports can use."""
    required_cols = dict(
        zip(("pickup_time", "pickup_zone", "dropoff_zone"), (PICKUP_TIME, *ROUTE))
    )
    return trips.groupBy(*PERIOD).agg(
        count("*").alias("row_count"),
        *[
            count_if(col(source_col).isNull()).alias(f"null_{name}")
            for name, source_col in required_cols.items()
        ],
        count_if(all_not_null(*ROUTE)).alias("with_both_zones"),
        count_if(all_not_null(PICKUP_TIME, *ROUTE)).alias("with_time_and_zones"),
    )


def out_of_period_trips(trips: DataFrame) -> DataFrame:
    """Aggregate trips whose pickup time is outside their period, by period and actual pickup month."""
    year = F.year(PICKUP_TIME)
    month = F.month(PICKUP_TIME)
    derived_cols = {
        "actual_year": year,
        "actual_month": month,
        "months_late": period_month_number() - month_number((year, month)),
    }
    out_of_period = trips.withColumns(derived_cols).filter(col("months_late") != 0)
    return out_of_period.groupBy(*PERIOD, *derived_cols).agg(
        *_trip_and_revenue_aggregates()
    )


def unmatched_lookup_keys(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trip count and revenue for zone IDs missing from the lookup and rate codes with no description.

    Trips are pre-aggregated by key in a single scan, so only the totals are joined to the zones.
    """
    is_rate_code = col("column_name") == "RatecodeID"
    unpivoted = trips.unpivot(
        "total_amount", [*ROUTE, "RatecodeID"], "column_name", "key_value"
    )
    candidates = unpivoted.filter(
        ~is_rate_code | ~col("key_value").isin(*DESCRIBED_RATE_CODES)
    )
    totals = candidates.groupBy("column_name", "key_value").agg(
        *_trip_and_revenue_aggregates()
    )
    return totals.join(
        zones, ~is_rate_code & (col("key_value") == col("LocationID")), "left_anti"
    )


def duplicate_trip_groups(trips: DataFrame) -> DataFrame:
    """Find groups of duplicate trips and flag those whose rows differ in period or distance.

    The first pass shuffles only fingerprints to find duplicate keys. The matching rows are then counted once
    by period and once by distance, which avoids collecting a trip's duplicates into an array.
    """
    fingerprinted = trips.select(
        *TRIP_KEY, *DEDUP_ORDER, fingerprint(*TRIP_KEY).alias("trip")
    )
    duplicate_keys = materialize(
        fingerprinted.groupBy("trip").count().filter(col("count") > 1)
    )
    hot_keys = find_oversized_keys(duplicate_keys, ["trip"], weight="count")
    duplicates = salted_join(
        prefilter_by_keys(fingerprinted, duplicate_keys, ["trip"]),
        duplicate_keys.select("trip"),
        ["trip"],
        "inner",
        hot=hot_keys,
    )

    facets = posexplode(
        array(period_month_number().cast("double"), "trip_distance")
    ).alias("facet", "value")
    value_counts = (
        duplicates.select(*TRIP_KEY, facets)
        .groupBy(*TRIP_KEY, "facet", "value")
        .count()
    )
    is_period = col("facet") == 0
    groups = value_counts.groupBy(*TRIP_KEY).agg(
        F.sum(when(is_period, col("count"))).alias("copies"),
        count_if(is_period).alias("periods"),
        count_if(~is_period).alias("distances"),
    )
    return groups.filter(col("copies") > 1).withColumn(
        "survivor_matters", greatest("periods", "distances") > 1
    )


def schema_drift(raw_dfs: Sequence[DataFrame]) -> DataFrame:
    """Report drift from the trip schema and the non-null count for each source file and column."""

    def summarize_column(match: ColumnMatch) -> Column:
        source = match.source
        return struct(
            lit(match.name).alias("column_name"),
            lit(source and source.name).cast("string").alias("source_name"),
            lit(source and source.dataType.simpleString())
            .cast("string")
            .alias("source_type"),
            lit(match.status).alias("status"),
            count(column(source.name) if source else lit(None)).alias("filled_rows"),
        )

    def build_report(raw_df: DataFrame) -> DataFrame:
        matches = match_columns(raw_df.drop(SOURCE_FILE_COLUMN).schema, record_schema())
        per_file = raw_df.groupBy(SOURCE_FILE_COLUMN).agg(
            array(*map(summarize_column, matches)).alias("columns")
        )
        return per_file.select(SOURCE_FILE_COLUMN, inline_outer("columns"))

    return union_all(map(build_report, raw_dfs))


def quarantine_lossy_rows(
    raw_dfs: Sequence[DataFrame], accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid, conformed rows to ``accepted_path`` and invalid rows, with their problems, to ``quarantine_path``.

    A row is invalid if its conversion is lossy or its source is not a monthly file. Quarantined rows retain their
    file name and their original values as JSON. Returns quarantined row counts by file, column and problem.
    """
    json_options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    original_json = to_json(struct("*"), json_options).alias("original")
    file_problems = {
        SOURCE_FILE_COLUMN: when(is_monthly_file(), None).otherwise("unknown_file")
    }
    valid_dfs, invalid_dfs = [], []
    for raw_df in raw_dfs:
        problems = conversion_problems(raw_df.schema, record_schema()) | file_problems
        is_valid = coalesce(*problems.values()).isNull()
        valid_dfs.append(conform_trips(raw_df.filter(is_valid)))
        invalid_dfs.append(
            raw_df.filter(~is_valid).select(
                SOURCE_FILE_COLUMN,
                _collect_problems(problems).alias("problems"),
                original_json,
            )
        )
    spark = raw_dfs[0].sparkSession
    quarantined = union_all(invalid_dfs)
    writes = [
        partial(write_table, union_all(valid_dfs), accepted_path),
        partial(write_table, quarantined, quarantine_path),
    ]
    run_concurrently(spark, writes)
    reasons = read_table(spark, quarantine_path, schema=quarantined.schema).select(
        SOURCE_FILE_COLUMN, inline("problems")
    )
    return reasons.groupBy(*reasons.columns).agg(count("*").alias("row_count"))


def fare_differences(stored: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return the fare records whose counts differ between the stored trips and a republished delivery."""
    schema = record_schema()
    delivered = conform_to_schema(
        raw_df, StructType([schema[name] for name in FARE_COLUMNS])
    )
    return diff_results(
        stored.select(*FARE_COLUMNS),
        delivered,
        counts=("stored_count", "delivered_count"),
    )


def _collect_problems(problems: Mapping[str, Column]) -> Column:
    checks = array(
        *[
            struct(lit(name), problem.alias("problem"))
            for name, problem in problems.items()
        ]
    )
    typed_checks = checks.cast("array<struct<column_name: string, problem: string>>")
    return F.filter(typed_checks, lambda check: check["problem"].isNotNull())


def _trip_and_revenue_aggregates() -> list[Column]:
    return [count("*").alias("trips"), money_sum("total_amount").alias("revenue")]
