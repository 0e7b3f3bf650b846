"""Entry points for running the trip jobs against a data directory.

Jobs that write output use a new directory under ``spark.checkpoint.dir`` and return the result read from it.
To choose the output location, call the underlying function directly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripflow.functions.hashing import ROW_INDEX_COLUMNS
from tripflow.runtime import scratch_path
from tripflow.sources.arranged import write_balanced, write_clustered
from tripflow.sources.datasets import load, load_tables, raw_trip_paths, table_path
from tripflow.sources.deliveries import read_by_schema
from tripflow.sources.tables import (
    publish,
    read_table,
    temporary_name,
    unique_table_name,
)
from tripflow.trips import (
    export,
    fares,
    flows,
    ingest,
    maintenance,
    quality,
    repairs,
    routes,
    skew,
)
from tripflow.trips.model import (
    DROPOFF_TIME,
    PERIOD,
    PICKUP_TIME,
    ROUTE,
    is_before_period,
    filter_period,
    matches_years_and_months,
    collect_periods,
)

LATEST_YEAR = 2024
LATEST_QUARTER = (10, 12)


def ingest_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monthly files for 2019 to 2024, regardless of source schema, into one table partitioned by period."""
    return ingest.ingest_trips(
        spark, raw_trip_paths(data_dir), scratch_path(spark, "trips")
    )


def ingest_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone table from the CSV lookup, after checking that the lookup is complete."""
    return ingest.ingest_zones(
        spark, table_path(data_dir, "zone_lines"), scratch_path(spark, "zones")
    )


def ingest_all_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a full load after the trips step, resume it to load the zones, and return row counts for both tables."""
    root = scratch_path(spark, "load")
    full_load = ingest.ResumableFullLoad(
        trip_sources=raw_trip_paths(data_dir),
        zone_source=table_path(data_dir, "zone_lines"),
        trip_table=table_path(root, "trips"),
        zone_table=table_path(root, "zones"),
        progress=f"{root}/progress",
        trip_name=unique_table_name("trips"),
        zone_name=unique_table_name("zones"),
    )
    full_load.run(spark, until="trips")
    full_load.run(spark)
    return full_load.row_counts(spark)


def raw_files_to_borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a delivery and its zone lookup, then report borough flows from the two new tables."""
    root = scratch_path(spark, "delivery")
    zones = ingest.ingest_zones(
        spark, table_path(data_dir, "zone_lines"), table_path(root, "zones")
    )
    trips = ingest.ingest_trips(
        spark, raw_trip_paths(data_dir), table_path(root, "trips")
    )
    return publish(flows.borough_flows(trips, zones), table_path(root, "borough_flows"))


def replace_republished_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the latest quarter and backfill missing months from the delivery, in a copy of the trip table."""
    first_month, last_month = LATEST_QUARTER
    republished = [(LATEST_YEAR, month) for month in range(first_month, last_month + 1)]
    return maintenance.replace_months(
        _create_working_copy(spark, data_dir),
        _load_delivered_trips(spark, data_dir),
        republished,
    )


def merge_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an insert-only merge of the delivered trips into a copy of the trip table."""
    return maintenance.merge_trips(
        _create_working_copy(spark, data_dir), _load_delivered_trips(spark, data_dir)
    )


def route_stats_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trip count, revenue and average distance by month and route for the latest quarter."""
    with temporary_name(load(spark, data_dir, "trips"), "trips") as table:
        output = scratch_path(spark, "route-stats")
        return routes.write_route_stats(
            spark, table, output, [LATEST_YEAR], LATEST_QUARTER
        )


def route_stats_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trip count, revenue and average distance by month and route for the full history."""
    with temporary_name(load(spark, data_dir, "trips"), "trips") as table:
        return routes.write_route_stats(
            spark, table, scratch_path(spark, "route-stats")
        )


def route_stats_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build route statistics for periods before the latest quarter, then add each later month incrementally."""
    trips = load(spark, data_dir, "trips")
    root = scratch_path(spark, "route-stats")
    cutoff_period = (LATEST_YEAR, LATEST_QUARTER[0])
    table = routes.RouteStatsTable(spark, f"{root}/table", f"{root}/state")
    table.build(trips, before=cutoff_period)
    for period in collect_periods(trips.filter(~is_before_period(cutoff_period))):
        table.add_month(trips, period)
    return table.read()


def deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the full trip history, keeping the columns that reports use."""
    measures = (
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "total_amount",
    )
    trips = load(spark, data_dir, "trips").select(
        "VendorID", PICKUP_TIME, DROPOFF_TIME, *ROUTE, *measures, *PERIOD
    )
    return routes.distinct_trips(trips)


def fare_rule_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fare extract with each pricing rule's description, without shuffling the trips."""
    return publish(
        fares.enrich_fares(load(spark, data_dir, "trips")), scratch_path(spark, "fares")
    )


def fare_rule_enrichment_salted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched fare extract using a salted sort-merge join, for clusters that cannot use broadcast joins."""
    enriched = fares.enrich_fares(load(spark, data_dir, "trips"), strategy="salted")
    return publish(enriched, scratch_path(spark, "fares"))


def fare_extract_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fare extract partitioned by route-level rule, salting the standard rule across write tasks."""
    trips = load(spark, data_dir, "trips")
    output = scratch_path(spark, "fares-by-rule")
    return fares.write_fares_by_rule(trips, output, salt_by=ROW_INDEX_COLUMNS)


def hot_key_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip from 2022 to 2024 to its route-level rule's historical fares from 2019 to 2021."""
    trips = load(spark, data_dir, "trips")
    return fares.with_historical_fares(
        trips, fares.FARE_YEARS, range(2019, 2022), salt_by=ROW_INDEX_COLUMNS
    )


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trip count, passengers, monetary totals and average distance by pickup and drop-off borough."""
    report = flows.borough_flows(*load_tables(spark, data_dir, "trips", "zones"))
    return publish(report, scratch_path(spark, "borough-flows"))


def route_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the route dimension: every pair of pickup and drop-off zones, with their boroughs."""
    return flows.route_dimension(load(spark, data_dir, "zones"))


def export_trips_csv_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the 2023 and 2024 trips as gzip CSV part files."""
    return export.export_parts(
        load(spark, data_dir, "trips"), scratch_path(spark, "export")
    )


def export_trips_csv_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the 2023 and 2024 trips as a single gzip CSV file, compressed in parallel."""
    return export.export_single_file(
        load(spark, data_dir, "trips"), scratch_path(spark, "export")
    )


def cluster_trips_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the trips clustered so that each route is in a single file, and return the route-to-file mapping."""
    files = write_clustered(
        load(spark, data_dir, "trips"), scratch_path(spark, "trips-by-route"), ROUTE
    )
    return files.withColumnRenamed("rows", "trips")


def hot_key_balanced_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the trips partitioned by pickup zone, splitting only hot zones across multiple files."""
    trips = load(spark, data_dir, "trips")
    output = scratch_path(spark, "trips-by-zone")
    files = write_balanced(trips, output, "PULocationID", salt_by=ROW_INDEX_COLUMNS)
    return files.select(
        "PULocationID", col("rows").alias("trips"), "is_hot", "file_count"
    )


def period_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per month in the trip table, flagging missing and unexpected months."""
    return quality.period_completeness(load(spark, data_dir, "trips"))


def required_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per month that reports exclude because of a null pickup time or zone."""
    return quality.required_field_audit(load(spark, data_dir, "trips"))


def out_of_period_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip count and revenue for trips whose pickup time is outside their period."""
    return quality.out_of_period_trips(load(spark, data_dir, "trips"))


def unmatched_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip count and revenue for zone IDs and rate codes missing from the lookups."""
    return quality.unmatched_lookup_keys(
        *load_tables(spark, data_dir, "trips", "zones")
    )


def duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of duplicate trips and flag those where it matters which row is kept."""
    return quality.duplicate_trip_groups(load(spark, data_dir, "trips"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift from the trip schema and the non-null count for each source file and column."""
    return quality.schema_drift(read_by_schema(spark, raw_trip_paths(data_dir)))


def conversion_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split a delivery into valid and quarantined rows, and count the quarantined rows by reason."""
    raw_dfs = read_by_schema(spark, raw_trip_paths(data_dir))
    root = scratch_path(spark, "screened")
    return quality.quarantine_lossy_rows(
        raw_dfs, f"{root}/accepted", f"{root}/quarantine"
    )


def result_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fare records from 2022 to 2024 whose counts differ between the trip table and the delivery."""
    stored = filter_period(load(spark, data_dir, "trips"), fares.FARE_YEARS)
    return quality.fare_differences(
        stored, read_table(spark, table_path(data_dir, "raw_trips_late"))
    )


def repair_equivalence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the baseline and optimized variants of three reports, and count the rows that differ."""
    return repairs.validate_optimizations(
        *load_tables(spark, data_dir, "trips", "zones"), scratch_path(spark, "repairs")
    )


def hot_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fare rules, zones and routes that account for at least 1% of all trips."""
    return skew.hot_key_profile(load(spark, data_dir, "trips"))


def approx_hot_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes frequent enough to skew a shuffle, using a single low-cost pass."""
    return skew.find_hot_routes(load(spark, data_dir, "trips"))


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative number of distinct trips and routes by year."""
    return skew.cumulative_cardinality(load(spark, data_dir, "trips"))


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count per partition for a 256-partition shuffle by fare rule."""
    return skew.rule_partition_load(load(spark, data_dir, "trips"))


def partition_load_salted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count per partition for a 256-partition shuffle by fare rule with 8,192 salt buckets."""
    return skew.salted_partition_load(load(spark, data_dir, "trips"))


def shuffle_width_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the largest deduplication task at 8 and 256 shuffle partitions, for a quarter and the full history."""
    return skew.compare_partition_counts(
        load(spark, data_dir, "trips"),
        matches_years_and_months([LATEST_YEAR], LATEST_QUARTER),
    )


def _load_delivered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.conform_delivery(read_by_schema(spark, raw_trip_paths(data_dir)))


def _create_working_copy(spark: SparkSession, data_dir: str) -> str:
    table = scratch_path(spark, "trips")
    ingest.write_trips(load(spark, data_dir, "trips"), table)
    return table
