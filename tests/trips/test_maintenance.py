from datetime import datetime

import pytest

from tests.support import assert_rows_equal, get_data_file_mtimes, frame
from tripflow.trips.ingest import write_trips
from tripflow.trips.maintenance import merge_trips, replace_months
from tripflow.trips.routes import RouteStatsTable, route_stats


def trips(spark, *rows):
    """Build 2024 trips on one route from (month, amount, distance) tuples. Rows with equal amounts share a trip key."""
    defaults = {
        "pickup_year": 2024,
        "tpep_pickup_datetime": datetime(2024, 1, 1),
        "PULocationID": 1,
        "DOLocationID": 2,
    }
    columns = ("pickup_month", "total_amount", "trip_distance")
    return frame(spark, "trips", [defaults | dict(zip(columns, row)) for row in rows])


def get_partition_files(table_dir, month):
    return {
        name: mtime
        for name, mtime in get_data_file_mtimes(table_dir).items()
        if f"pickup_month={month}/" in name
    }


def test_only_republished_and_missing_months_are_rewritten(spark, tmp_path):
    write_trips(trips(spark, (1, 1.0), (2, 2.0), (3, 3.0)), str(tmp_path))
    original_files = get_partition_files(tmp_path, 1) | get_partition_files(tmp_path, 3)
    source_df = trips(spark, (1, 10.0), (2, 20.0), (2, 20.0), (4, 40.0))
    republished = [(2024, 2), (2024, 3)]
    first_run = (
        replace_months(str(tmp_path), source_df, republished)
        .drop("pickup_year")
        .collect()
    )
    assert_rows_equal(
        first_run,
        [
            (1, "kept", 1, 1.0),
            (2, "replaced", 2, 40.0),
            (3, "kept", 1, 3.0),
            (4, "added", 1, 40.0),
        ],
    )
    second_run = replace_months(str(tmp_path), source_df, republished)
    assert_rows_equal(
        second_run.select("row_count", "revenue"), [row[2:] for row in first_run]
    )
    assert (
        get_partition_files(tmp_path, 1) | get_partition_files(tmp_path, 3)
        == original_files
    )


def test_resumed_merge_inserts_only_missing_trips(spark, tmp_path):
    write_trips(trips(spark, (5, 1.0), (5, 1.0), (5, None)), str(tmp_path))
    source_df = trips(
        spark, (1, 1.0), (1, None), (3, 2.0), (2, 2.0), (4, 3.0), (4, 3.0)
    )
    merge_trips(str(tmp_path), source_df.filter("pickup_month = 2"))
    summary = merge_trips(str(tmp_path), source_df).drop("pickup_year")
    assert_rows_equal(summary, [(2, 1, 0, 2.0), (4, 1, 1, 3.0), (5, 3, 0, 2.0)])
    assert merge_trips(str(tmp_path), source_df).filter("added_rows > 0").isEmpty()


def test_uncommitted_output_from_killed_merge_does_not_create_duplicates(
    spark, tmp_path
):
    write_trips(trips(spark, (5, 1.0)), str(tmp_path))
    source_df = trips(spark, (2, 2.0))
    # Simulate a job killed after a task commit, but before the job commit moved the task's files into the table.
    write_trips(
        source_df,
        str(tmp_path / "_temporary" / "0" / "task_202401010000000000_0001_m_000000"),
    )
    assert_rows_equal(
        merge_trips(str(tmp_path), source_df).drop("pickup_year"),
        [(2, 1, 1, 2.0), (5, 1, 0, 1.0)],
    )


def test_months_are_appended_in_order_without_rewriting_earlier_partitions(
    spark, tmp_path
):
    history = trips(
        spark,
        (1, 1.0, 9.0),
        (3, 1.0, 1.0),
        (3, 2.0, None),
        (4, 2.0, 4.0),
        (4, 3.0, 5.0),
    )
    table = RouteStatsTable(spark, str(tmp_path / "table"), str(tmp_path / "state"))
    with pytest.raises(ValueError, match="Build the table"):
        table.add_month(history, (2024, 3))
    table.build(history, before=(2024, 2))
    original_files = get_partition_files(tmp_path / "table", 1)
    for month in (3, 4, 3, 1):
        table.add_month(history, (2024, month))
    assert_rows_equal(table.read(), route_stats(history))
    assert get_partition_files(tmp_path / "table", 1) == original_files
    with pytest.raises(ValueError, match="Later periods"):
        table.add_month(history, (2024, 2))
    with pytest.raises(ValueError, match="another build"):
        table.build(history, before=(2024, 2))
