"""Tests for streaming jobs with incremental input, restarts between deliveries and batch replay."""

import os
from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from tests.odd_tables import ALL_SCHEMAS, write_table
from tests.support import (
    assert_matches_reference_sql,
    assert_rows_equal,
    partition_sizes,
    run_sql,
    session_settings,
)
from tripflow.operators.joins import salted_join
from tripflow.sources.datasets import RAW_TRIP_LAYOUTS, SCHEMAS, load, table_path
from tripflow.sources.tables import read_table
from tripflow.statements import load_statement
from tripflow.streaming.live_table import LiveTable
from tripflow.streaming.logs import (
    LiveOpenTasks,
    LivePressureWindows,
    LiveRunStatus,
    LiveStageProgress,
)
from tripflow.streaming.runner import await_stream, read_stream
from tripflow.streaming.trips import LiveBoroughFlows, LiveRouteStats, start_trip_ingest
from tripflow.trips.model import PICKUP_TIME
from tripflow.trips.routes import route_stats

DELIVERIES = 3
MONTHLY_ROWS_SQL = (
    f"SELECT * FROM ({load_statement('raw_trips')}) WHERE pickup_year IS NOT NULL"
)


@pytest.fixture(autouse=True)
def frequent_snapshots(monkeypatch):
    monkeypatch.setattr(LiveTable, "snapshot_every", 2)


def delete_checkpoint_commit(checkpoint_dir, batch_id):
    """Delete a batch's commit file to simulate a crash after its output was written."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=name.startswith("."))


@pytest.mark.parametrize(
    ("name", "table", "job"),
    [
        ("stream_route_stats", "trips", LiveRouteStats),
        ("stream_borough_flows", "trips", LiveBoroughFlows),
        ("stream_run_status", "event_log", LiveRunStatus),
        ("stream_stage_progress", "event_log", LiveStageProgress),
        ("stream_open_tasks", "event_log", LiveOpenTasks),
        ("stream_pressure_windows", "event_log", LivePressureWindows),
    ],
)
def test_result_matches_reference_sql_after_each_delivery(
    spark, odd_tables, odd_dir, tmp_path, name, table, job
):
    input_dir = tmp_path / "inbox"
    job_dir = tmp_path / "job"
    lookups = [load(spark, odd_dir, "zones")] if job is LiveBoroughFlows else []
    write_table(input_dir, "zones", odd_tables["zones"])
    for delivery in range(DELIVERIES):
        write_table(input_dir, table, odd_tables[table][delivery::DELIVERIES], delivery)
        stream_df = read_stream(
            spark, table_path(str(input_dir), table), SCHEMAS[table]
        )
        result_df = job(spark, str(job_dir), *lookups).catch_up(stream_df)
        assert_matches_reference_sql(result_df, input_dir, name)
        if delivery == 1:
            delete_checkpoint_commit(job_dir / "checkpoint", delivery)


@pytest.mark.usefixtures("everything_is_large")
def test_streaming_borough_flows_handle_lookup_too_large_to_broadcast(
    spark, odd_dir, tmp_path
):
    job = LiveBoroughFlows(spark, str(tmp_path), load(spark, odd_dir, "zones"))
    stream_df = read_stream(spark, table_path(odd_dir, "trips"), SCHEMAS["trips"])
    assert_matches_reference_sql(job.catch_up(stream_df), odd_dir, "borough_flows")


@pytest.mark.usefixtures("no_automatic_broadcast")
def test_streaming_salted_join_distributes_hot_key_across_tasks(spark, tmp_path):
    spark.range(4000).selectExpr("id", "1L AS key").write.parquet(f"{tmp_path}/facts")
    stream_df = spark.readStream.schema("id long, key long").parquet(
        f"{tmp_path}/facts"
    )
    joined_df = salted_join(stream_df, spark.range(3).toDF("key"), ["key"], "inner")
    sizes = []
    writer = joined_df.writeStream.foreachBatch(
        lambda batch_df, _: sizes.extend(partition_sizes(batch_df))
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        writer.trigger(availableNow=True).start(
            checkpointLocation=f"{tmp_path}/checkpoint"
        ).awaitTermination()
    assert sum(sizes) == 4000 and max(sizes) < 2000


def test_ingest_appends_each_file_exactly_once(spark, odd_tables, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "table")
    checkpoint_dir = tmp_path / "checkpoint"
    source_schemas = {
        table_path(str(input_dir), name): StructType.fromDDL(ALL_SCHEMAS[name])
        for name in RAW_TRIP_LAYOUTS
    }
    for delivery in range(DELIVERIES):
        for name in RAW_TRIP_LAYOUTS:
            write_table(
                input_dir, name, odd_tables[name][delivery::DELIVERIES], delivery
            )
        await_stream(
            start_trip_ingest(spark, source_schemas, output_dir, str(checkpoint_dir))
        )
        if delivery == 1:
            delete_checkpoint_commit(checkpoint_dir, delivery)
    assert_rows_equal(
        read_table(spark, output_dir, schema=SCHEMAS["trips"]),
        run_sql(input_dir, MONTHLY_ROWS_SQL),
    )


def test_ingest_loses_no_rows_after_interruption_and_backdated_file(
    spark, odd_tables, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "table")
    checkpoint_dir = str(tmp_path / "checkpoint")
    source_schemas = {
        table_path(str(input_dir), name): StructType.fromDDL(ALL_SCHEMAS[name])
        for name in RAW_TRIP_LAYOUTS
    }
    for name in RAW_TRIP_LAYOUTS:
        for part in range(6):
            write_table(input_dir, name, odd_tables[name][part::30], part)
    await_stream(
        start_trip_ingest(
            spark, source_schemas, output_dir, checkpoint_dir, batch_bytes=1
        ),
        max_batches=1,
    )
    write_table(input_dir, "raw_trips_late", odd_tables["raw_trips_late"][:9], part=6)
    os.utime(input_dir / "raw_trips_late.parquet" / "part-6.parquet", (1, 1))
    await_stream(start_trip_ingest(spark, source_schemas, output_dir, checkpoint_dir))
    assert_rows_equal(
        read_table(spark, output_dir, schema=SCHEMAS["trips"]),
        run_sql(input_dir, MONTHLY_ROWS_SQL),
    )


def test_running_stream_fully_retracts_superseded_duplicates(spark, tmp_path):
    def make_trip(month, amount, distance):
        defaults = {
            "pickup_year": 2024,
            PICKUP_TIME: datetime(2024, 1, 1),
            "PULocationID": 1,
            "DOLocationID": 2,
        }
        return defaults | {
            "pickup_month": month,
            "total_amount": amount,
            "trip_distance": distance,
        }

    deliveries = [
        [
            make_trip(2, 1.0, 0.01),
            make_trip(2, 2.0, 9876543210.9),
            make_trip(2, 3.0, float("nan")),
            make_trip(3, 4.0, 1.0),
        ],
        [make_trip(1, 2.0, 1.0), make_trip(1, 3.0, None), make_trip(1, 4.0, 2.0)],
    ]
    write_table(tmp_path, "trips", [])
    job = LiveRouteStats(spark, str(tmp_path / "job"))
    stream_df = read_stream(spark, table_path(str(tmp_path), "trips"), SCHEMAS["trips"])
    query = job.follow(stream_df, every="100 milliseconds")
    try:
        for part, rows in enumerate(deliveries, start=1):
            write_table(tmp_path / "outbox", "trips", rows, part)
            part_file = f"trips.parquet/part-{part}.parquet"
            (tmp_path / part_file).hardlink_to(tmp_path / "outbox" / part_file)
            query.processAllAvailable()
            assert_rows_equal(
                job.read(), route_stats(load(spark, str(tmp_path), "trips"))
            )
    finally:
        query.stop()


def test_streams_partitioned_table_in_small_batches(spark, odd_dir, tmp_path):
    trips_df = load(spark, odd_dir, "trips")
    zones_df = load(spark, odd_dir, "zones")
    source_path = table_path(str(tmp_path), "trips")
    trips_df.coalesce(1).write.partitionBy("pickup_year", "pickup_month").parquet(
        source_path
    )
    job = LiveBoroughFlows(spark, str(tmp_path / "job"), zones_df)
    stream_df = read_stream(spark, source_path, SCHEMAS["trips"], batch_bytes=40_000)
    assert_matches_reference_sql(job.catch_up(stream_df), odd_dir, "borough_flows")
    assert job.table.next_version() > 1
