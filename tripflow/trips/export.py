"""Trip exports in gzip-compressed CSV format."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tripflow.functions.times import format_wall_clock
from tripflow.operators.filters import project, filter_not_null
from tripflow.operators.layout import shuffle_partition_count
from tripflow.sources.csv_files import read_csv, write_csv_file, write_csv_parts
from tripflow.trips.model import DROPOFF_TIME, PICKUP_TIME, filter_period

EXPORT_YEARS = (2023, 2024)

# Maps each CSV header name to its source trip column.
EXPORT_FIELDS = {
    "vendor_id": "VendorID",
    "pickup_at": PICKUP_TIME,
    "dropoff_at": DROPOFF_TIME,
    "pickup_location_id": "PULocationID",
    "dropoff_location_id": "DOLocationID",
    "passenger_count": "passenger_count",
    "trip_distance": "trip_distance",
    "fare_amount": "fare_amount",
    "tip_amount": "tip_amount",
    "total_amount": "total_amount",
}


def export_records(trips: DataFrame, years: Iterable[int] = EXPORT_YEARS) -> DataFrame:
    """Project trips with a non-null pickup time onto the export schema, formatting timestamps as strings."""
    filtered = filter_not_null(filter_period(trips, years), PICKUP_TIME)
    formatted = filtered.withColumns(
        {name: format_wall_clock(name) for name in (PICKUP_TIME, DROPOFF_TIME)}
    )
    return project(formatted, EXPORT_FIELDS)


def export_parts(
    trips: DataFrame,
    output_path: str,
    years: Iterable[int] = EXPORT_YEARS,
    num_parts: int | None = None,
) -> DataFrame:
    """Overwrite ``output_path`` with CSV part files (by default two per core, at least 64) and read them back."""
    records = export_records(trips, years)
    write_csv_parts(
        records,
        output_path,
        num_parts or shuffle_partition_count(trips.sparkSession, floor=64, per_core=2),
    )
    return read_csv(trips.sparkSession, output_path, records.schema)


def export_single_file(
    trips: DataFrame, output_path: str, years: Iterable[int] = EXPORT_YEARS
) -> DataFrame:
    """Overwrite ``output_path`` with a single ``trips.csv.gz`` file and read it back."""
    records = export_records(trips, years)
    write_csv_file(records, output_path, "trips")
    return read_csv(trips.sparkSession, output_path, records.schema)
