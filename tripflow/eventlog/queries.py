"""Event log jobs that run on a data directory containing the ``event_log`` table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripflow.diagnostics.stages import summarize_slowest_stage
from tripflow.eventlog import tables
from tripflow.eventlog.events import read_events
from tripflow.eventlog.loading import (
    build_history_report,
    load_logs,
    get_logged_app_ids,
    merge_logged_runs,
    merge_logs,
)
from tripflow.functions.settings import setting_value
from tripflow.operators.filters import filter_not_null
from tripflow.runtime import SHUFFLE_PARTITIONS_CONF, run_concurrently, scratch_path
from tripflow.sources.datasets import load, table_path
from tripflow.sources.tables import stage, write_table
from tripflow.sources.versioned import KeyedTable


def load_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all telemetry tables, quarantine bad lines, and return row counts per application."""
    return load_logs(
        load(spark, data_dir, "event_log"), scratch_path(spark, "telemetry")
    ).drop("has_run")


def refresh_history_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the logs into a working copy of the telemetry, and report regressions and joins changed at run time."""
    log_df = load(spark, data_dir, "event_log")
    scratch_dir = scratch_path(spark, "telemetry")
    writes = [
        partial(write_table, load(spark, data_dir, name), table_path(scratch_dir, name))
        for name in tables.TELEMETRY
    ]
    run_concurrently(spark, writes)
    return build_history_report(log_df, merge_logs(log_df, scratch_dir))


def log_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's name, start, end, exit code and shuffle partition count, even for truncated logs."""
    log_df = load(spark, data_dir, "event_log")
    shuffle_partitions = setting_value("settings", SHUFFLE_PARTITIONS_CONF).try_cast(
        "int"
    )
    runs = (
        tables.RUNS.from_log(log_df)
        .withColumn("shuffle_partitions", shuffle_partitions)
        .drop("settings")
    )
    return get_logged_app_ids(log_df).join(runs, "app_id", "left")


def log_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every started job, with its end time and outcome if they were logged."""
    return tables.JOBS.from_log(load(spark, data_dir, "event_log"))


def log_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every completed stage attempt, including failed attempts."""
    return tables.STAGES.from_log(load(spark, data_dir, "event_log"))


def log_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of metrics per finished task."""
    return tables.TASKS.from_log(load(spark, data_dir, "event_log"))


def log_executors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the host, cores and lifetime of every executor that was added."""
    return tables.EXECUTORS.from_log(load(spark, data_dir, "event_log"))


def log_final_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final physical plan and the number of plan versions for each SQL execution."""
    plans = filter_not_null(
        tables.SQL_PLANS.from_log(load(spark, data_dir, "event_log")), "plan_text"
    )
    version_count = col("plan_version").cast("bigint") + 1
    return plans.select(
        "app_id", "execution_id", version_count.alias("versions"), "plan_text"
    )


def upsert_runs_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert logged runs into a working copy of the runs table, closing runs that were still open."""
    table = KeyedTable(spark, scratch_path(spark, "runs"), ["app_id"])
    table.upsert(0, load(spark, data_dir, "runs"))
    return merge_logged_runs(table, load(spark, data_dir, "event_log")).drop("settings")


def logs_to_slowest_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged application's slowest stage attempt, with its median and max task duration and spill."""
    stages, tasks = tables.STAGES, tables.TASKS
    log_df = load(spark, data_dir, "event_log")
    task_fields = (
        "task_stage_id",
        "task_stage_attempt",
        "task_id",
        "failed",
        "launch_ms",
        "finish_ms",
    )
    fields = (*stages.fields, *task_fields, "disk_spill_bytes")
    events = stage(
        read_events(log_df, stages.kinds + tasks.kinds, fields), "log-events"
    )
    return summarize_slowest_stage(
        stages.from_events(events), tasks.from_events(events)
    )
