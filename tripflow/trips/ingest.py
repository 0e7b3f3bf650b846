"""Ingest raw trip files and the zone lookup into tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, substring
from pyspark.sql.types import StructType

from tripflow.operators.checks import DataCheckError, check_row_count, key_completeness
from tripflow.operators.conform import conform_to_schema
from tripflow.operators.filters import union_all
from tripflow.operators.layout import ensure_scan_parallelism
from tripflow.sources.csv_files import parse_csv_lines, read_csv
from tripflow.sources.datasets import SCHEMAS
from tripflow.sources.deliveries import SOURCE_FILE_COLUMN, read_by_schema
from tripflow.sources.tables import publish, read_table, register_table
from tripflow.sources.versioned import VersionStore
from tripflow.trips.model import (
    HISTORY_YEARS,
    PERIOD,
    calendar_months,
    filter_period,
    record_schema,
)

# Monthly file name pattern, e.g. trips_2024-03.parquet.
FILE_PREFIX = "trips_"
FILE_SUFFIX = r"[0-9]{4}-(0[1-9]|1[0-2])\.parquet"
ZONE_COUNT = 265


def is_monthly_file(file_prefix: str = FILE_PREFIX) -> Column:
    """Return a predicate for rows whose ``source_file`` matches the monthly file name pattern."""
    return col(SOURCE_FILE_COLUMN).rlike(rf"\A\Q{file_prefix}\E{FILE_SUFFIX}\z")


def file_period(file_prefix: str = FILE_PREFIX) -> dict[str, Column]:
    """Return expressions that parse the period columns from a monthly file name."""
    year, month = (
        substring(SOURCE_FILE_COLUMN, len(file_prefix) + start, length)
        for start, length in ((1, 4), (6, 2))
    )
    return {"pickup_year": year.try_cast("int"), "pickup_month": month.try_cast("int")}


def conform_trips(raw_df: DataFrame, file_prefix: str = FILE_PREFIX) -> DataFrame:
    """Conform raw rows to the trip schema and add the period columns."""
    return (
        conform_to_schema(raw_df, record_schema(), keep=[SOURCE_FILE_COLUMN])
        .withColumns(file_period(file_prefix))
        .drop(SOURCE_FILE_COLUMN)
    )


def conform_delivery(
    raw_dfs: Sequence[DataFrame], file_prefix: str = FILE_PREFIX
) -> DataFrame:
    """Conform and union a delivery's monthly files, skipping files that do not match the name pattern."""
    monthly_dfs = [raw_df.filter(is_monthly_file(file_prefix)) for raw_df in raw_dfs]
    return union_all(conform_trips(raw_df, file_prefix) for raw_df in monthly_dfs)


def check_months_complete(
    raw_dfs: Sequence[DataFrame], years: Sequence[int], file_prefix: str = FILE_PREFIX
) -> None:
    """Raise ``DataCheckError`` if any month in ``years`` has no rows. Reads only the file name column."""
    files = (
        union_all(raw_df.select(SOURCE_FILE_COLUMN) for raw_df in raw_dfs)
        .distinct()
        .filter(is_monthly_file(file_prefix))
    )
    expected = calendar_months(files.sparkSession, years)
    months = key_completeness(files.withColumns(file_period(file_prefix)), expected)
    missing = months.filter(col("status") == "missing").select(*PERIOD).collect()
    if missing:
        raise DataCheckError(
            "No rows for "
            + ", ".join(f"{year}-{month:02d}" for year, month in sorted(missing))
        )


def read_validated_delivery(
    spark: SparkSession,
    sources: Sequence[str],
    years: Sequence[int] = HISTORY_YEARS,
    file_prefix: str = FILE_PREFIX,
) -> DataFrame:
    """Read and conform the monthly files for ``years``, validating that every month has rows."""
    raw_dfs = read_by_schema(spark, sources)
    check_months_complete(raw_dfs, years, file_prefix)
    return filter_period(conform_delivery(raw_dfs, file_prefix), years)


def write_trips(trips: DataFrame, table: str, format: str = "parquet") -> DataFrame:
    """Atomically overwrite a trip table, partitioned by period, and return the written table."""
    return publish(ensure_scan_parallelism(trips, PERIOD), table, PERIOD, format)


def ingest_trips(
    spark: SparkSession,
    sources: Sequence[str],
    table: str,
    years: Sequence[int] = HISTORY_YEARS,
    file_prefix: str = FILE_PREFIX,
    format: str = "parquet",
) -> DataFrame:
    """Overwrite the trip table from :func:`read_validated_delivery`. A failure leaves the existing table intact."""
    return write_trips(
        read_validated_delivery(spark, sources, years, file_prefix), table, format
    )


def read_zone_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Read the zone lookup from a CSV file with a header, or from a ``.parquet`` table of raw CSV lines."""
    if source.rstrip("/").endswith(".parquet"):
        records = parse_csv_lines(
            read_table(spark, source, schema=SCHEMAS["zone_lines"])
        )
    else:
        records = read_csv(spark, source)
    schema = StructType.fromDDL(SCHEMAS["zones"])
    return records.select(
        *[
            col(field.name).try_cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )


def ingest_zones(
    spark: SparkSession,
    source: str,
    table: str,
    expected: int = ZONE_COUNT,
    format: str = "parquet",
) -> DataFrame:
    """Validate the lookup's row count, then overwrite the zone table."""
    zones = read_zone_lookup(spark, source)
    check_row_count(zones, expected, "zones")
    return publish(zones, table, format=format)


@dataclass(frozen=True)
class ResumableFullLoad:
    """A full load of the trip and zone tables that can resume after an interruption at any point.

    ``progress`` is the checkpoint directory where this load records completed steps. A restart with the
    same directory skips them, so use a new directory for each delivery. Each step overwrites its whole
    table, which makes an interrupted step safe to rerun.
    """

    trip_sources: Sequence[str]
    zone_source: str
    trip_table: str
    zone_table: str
    progress: str
    trip_name: str = "taxi_trips"
    zone_name: str = "taxi_zones"
    years: Sequence[int] = HISTORY_YEARS
    file_prefix: str = FILE_PREFIX
    zone_count: int = ZONE_COUNT

    STEPS = ("trips", "zones")

    def run(self, spark: SparkSession, until: str = "zones") -> None:
        """Run the pending steps, up to and including ``until``.

        The zone lookup is validated first, so an invalid lookup cannot leave new trips with stale zones.
        """
        zones = read_zone_lookup(spark, self.zone_source)
        check_row_count(zones, self.zone_count, "zones")
        checkpoints = VersionStore(spark, self.progress)
        completed_steps = checkpoints.committed()
        steps = [
            (self.trip_name, self.trip_table, lambda: self._load_trips(spark)),
            (self.zone_name, self.zone_table, lambda: publish(zones, self.zone_table)),
        ]
        for step_index, (name, table, write) in enumerate(
            steps[: self.STEPS.index(until) + 1]
        ):
            if step_index not in completed_steps:
                write()
                checkpoints.write(
                    step_index,
                    spark.range(1, numPartitions=1).select(lit(table).alias("table")),
                )
            register_table(spark, name, table)

    def row_counts(self, spark: SparkSession) -> DataFrame:
        """Count the rows in each trip partition and in the zone table, using the registered table names."""
        row_count = count("*").alias("row_count")
        trip_counts = spark.table(self.trip_name).groupBy(*PERIOD).agg(row_count)
        zone_counts = spark.table(self.zone_name).agg(row_count)
        return union_all(
            counts.select(lit(name).alias("table_name"), "*")
            for name, counts in zip(self.STEPS, (trip_counts, zone_counts))
        )

    def _load_trips(self, spark: SparkSession) -> DataFrame:
        return ingest_trips(
            spark, self.trip_sources, self.trip_table, self.years, self.file_prefix
        )
