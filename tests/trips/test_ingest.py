from dataclasses import replace
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows_equal, get_data_file_mtimes
from tripflow.operators.checks import DataCheckError
from tripflow.sources.deliveries import read_by_schema
from tripflow.trips.ingest import ResumableFullLoad, ingest_trips, ingest_zones
from tripflow.trips.quality import quarantine_lossy_rows

PICKUP = datetime(2001, 1, 1, 12, 0, 0, 500)


def write_source_files(source_dir, months=range(1, 13), prefix="trips_"):
    """Write monthly 2024 files (two trips each, with schema drift from July) and a two-row zone lookup."""
    source_dir.mkdir()
    for month in months:
        drift_columns = (
            {"passenger_count": [1.5, 2.0]}
            if month < 7
            else {"PASSENGER_COUNT": [1, 2], "note": ["a", "b"]}
        )
        table = pa.table({"tpep_pickup_datetime": [PICKUP] * 2, **drift_columns})
        pq.write_table(table, source_dir / f"{prefix}2024-{month:02d}.parquet")
    (source_dir / "zones.csv").write_text(
        'Zone,Borough,service_zone,LocationID\n"a, b",North,,007\nc,N/A,x,none\n'
    )
    return [f"{source_dir}/*.parquet"]


@pytest.fixture
def load(tmp_path):
    return ResumableFullLoad(
        trip_sources=write_source_files(tmp_path / "raw"),
        zone_source=str(tmp_path / "raw" / "zones.csv"),
        trip_table=str(tmp_path / "trips"),
        zone_table=str(tmp_path / "zones"),
        progress=str(tmp_path / "progress"),
        years=[2024],
        zone_count=2,
    )


def test_ingest_scans_once_per_schema_and_derives_partitions_from_file_names(
    spark, tmp_path
):
    sources = write_source_files(tmp_path / "raw", prefix="cab.data_")
    assert len(read_by_schema(spark, sources)) == 2
    for _ in range(2):
        trips = ingest_trips(
            spark, sources, str(tmp_path / "trips"), [2024], file_prefix="cab.data_"
        )
    assert_rows_equal(
        trips.select(
            "pickup_year",
            "pickup_month",
            "tpep_pickup_datetime",
            "passenger_count",
            "airport_fee",
        ),
        [
            (2024, month, PICKUP, passengers, None)
            for month in range(1, 13)
            for passengers in (1, 2)
        ],
    )
    assert (tmp_path / "trips" / "pickup_year=2024" / "pickup_month=12").is_dir()


def test_monthly_source_can_be_directory_of_part_files(spark, tmp_path):
    sources = write_source_files(tmp_path / "raw", months=range(1, 12))
    spark.range(0, 6, numPartitions=3).toDF("VendorID").write.parquet(
        str(tmp_path / "raw" / "trips_2024-12.parquet")
    )
    trips = ingest_trips(spark, sources, str(tmp_path / "trips"), [2024])
    assert_rows_equal(
        trips.filter("pickup_month = 12").select("VendorID"), zip(range(6))
    )


def test_missing_or_empty_month_fails_without_modifying_table(spark, load, tmp_path):
    ingest_trips(spark, load.trip_sources, load.trip_table, [2024])
    original_mtimes = get_data_file_mtimes(load.trip_table)
    sources = write_source_files(tmp_path / "short", months=range(1, 11))
    pq.write_table(
        pa.table({"passenger_count": [1]})[:0],
        tmp_path / "short" / "trips_2024-11.parquet",
    )
    with pytest.raises(DataCheckError, match="No rows for 2024-11, 2024-12$"):
        ingest_trips(spark, sources, load.trip_table, [2024])
    assert get_data_file_mtimes(load.trip_table) == original_mtimes


def test_zone_count_mismatch_fails_without_modifying_table(spark, load):
    zones = ingest_zones(spark, load.zone_source, load.zone_table, expected=2)
    with pytest.raises(DataCheckError, match="Expected 265 zones, found 2"):
        ingest_zones(spark, load.zone_source, load.zone_table)
    assert_rows_equal(zones, [(7, "North", "a, b", None), (None, "N/A", "c", "x")])


def test_resumed_load_skips_completed_steps_and_matches_full_load(spark, load):
    legacy_df = spark.sql(
        "SELECT 'x' AS retired_column, 2018 AS pickup_year, 1 AS pickup_month"
    )
    legacy_df.write.partitionBy("pickup_year", "pickup_month").parquet(load.trip_table)
    load.run(spark, until="trips")
    original_mtimes = get_data_file_mtimes(load.trip_table)
    assert not get_data_file_mtimes(load.zone_table)
    load.run(spark)
    assert get_data_file_mtimes(load.trip_table) == original_mtimes
    monthly_counts = [("trips", 2024, month, 2) for month in range(1, 13)]
    assert_rows_equal(
        load.row_counts(spark), [*monthly_counts, ("zones", None, None, 2)]
    )


def test_invalid_zone_lookup_fails_load_before_any_write(spark, load):
    with pytest.raises(DataCheckError):
        replace(load, zone_count=3).run(spark)
    assert not get_data_file_mtimes(load.trip_table)


def test_every_source_row_is_accepted_or_quarantined_with_original_values(
    spark, load, tmp_path
):
    accepted_path = str(tmp_path / "accepted")
    quarantine_path = str(tmp_path / "quarantine")
    reasons = quarantine_lossy_rows(
        read_by_schema(spark, load.trip_sources), accepted_path, quarantine_path
    )
    assert_rows_equal(
        reasons,
        [
            (f"trips_2024-0{month}.parquet", "passenger_count", "truncated", 1)
            for month in range(1, 7)
        ],
    )
    assert spark.read.parquet(accepted_path).count() == 18
    raw_records = [
        row.original for row in spark.read.parquet(quarantine_path).collect()
    ]
    assert len(raw_records) == 6 and all(
        '12:00:00.000500","passenger_count":1.5' in record for record in raw_records
    )
