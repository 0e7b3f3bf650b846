"""Entry points that run the streaming jobs over the files currently in a data directory.

Each run starts with empty state in a new directory under ``spark.checkpoint.dir``. To run a job
continuously or resume it later, use the underlying class with a dedicated directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tripflow.functions.numbers import money_sum
from tripflow.runtime import scratch_path
from tripflow.sources.datasets import SCHEMAS, load, raw_trip_paths, table_path
from tripflow.sources.tables import read_table
from tripflow.streaming.logs import (
    LiveOpenTasks,
    LivePressureWindows,
    LiveRunStatus,
    LiveStageProgress,
)
from tripflow.streaming.runner import await_stream, read_stream
from tripflow.streaming.trips import LiveBoroughFlows, LiveRouteStats, start_trip_ingest
from tripflow.trips.model import PERIOD


def stream_ingest_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both raw schemas into one trip table, restarting after the first batch, and return monthly totals."""
    root = scratch_path(spark, "streamed-trips")
    output_path = f"{root}/table"
    checkpoint_path = f"{root}/checkpoint"
    schemas_by_path = {
        path: read_table(spark, path).schema for path in raw_trip_paths(data_dir)
    }
    await_stream(
        start_trip_ingest(spark, schemas_by_path, output_path, checkpoint_path),
        max_batches=1,
    )
    await_stream(
        start_trip_ingest(spark, schemas_by_path, output_path, checkpoint_path)
    )
    trips_by_month = read_table(spark, output_path, schema=SCHEMAS["trips"]).groupBy(
        *PERIOD
    )
    return trips_by_month.agg(
        count("*").alias("row_count"),
        F.sum("passenger_count").alias("passengers"),
        money_sum("congestion_surcharge").alias("congestion_surcharges"),
        money_sum("airport_fee").alias("airport_fees"),
        money_sum("total_amount").alias("revenue"),
    )


def stream_route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute monthly route statistics from deduplicated trips."""
    return LiveRouteStats(spark, scratch_path(spark, "route-stats")).catch_up(
        _read_table_stream(spark, data_dir, "trips")
    )


def stream_borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate trips by pickup and dropoff borough."""
    flows = LiveBoroughFlows(
        spark, scratch_path(spark, "borough-flows"), load(spark, data_dir, "zones")
    )
    return flows.catch_up(_read_table_stream(spark, data_dir, "trips"))


def stream_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track application status and job progress from the event log stream."""
    return LiveRunStatus(spark, scratch_path(spark, "run-status")).catch_up(
        _read_table_stream(spark, data_dir, "event_log")
    )


def stream_stage_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track active and finished stage attempts from the event log stream."""
    return LiveStageProgress(spark, scratch_path(spark, "stages")).catch_up(
        _read_table_stream(spark, data_dir, "event_log")
    )


def stream_open_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track running tasks and their age from the event log stream."""
    return LiveOpenTasks(spark, scratch_path(spark, "open-tasks")).catch_up(
        _read_table_stream(spark, data_dir, "event_log")
    )


def stream_pressure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track failures, GC, fetch wait and spill per application and minute from the event log stream."""
    return LivePressureWindows(spark, scratch_path(spark, "pressure")).catch_up(
        _read_table_stream(spark, data_dir, "event_log")
    )


def _read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return read_stream(spark, table_path(data_dir, table_name), SCHEMAS[table_name])
