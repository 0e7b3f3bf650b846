"""Telemetry table definitions, each built from events with a single aggregation.

Events are deduplicated by keeping the first in log order, so duplicate or reordered lines do not affect
the result. Partial aggregation removes duplicates within each task before the shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    max_by,
    min_by,
    nullifzero,
    size,
    try_add,
    try_subtract,
    when,
)

from tripflow.eventlog.events import (
    FIELDS,
    get_nested_fields,
    first_event,
    is_kind,
    log_position,
    read_events,
)
from tripflow.operators.filters import filter_not_null
from tripflow.sources.datasets import TASK_METRICS


@dataclass(frozen=True)
class LogTable:
    """A table's build function and the event types and fields it requires."""

    kinds: tuple[str, ...]
    fields: tuple[str, ...]
    build: Callable[[DataFrame], DataFrame]

    def from_log(self, log_df: DataFrame) -> DataFrame:
        """Build the table from raw lines, parsing only what it needs."""
        return self.build(read_events(log_df, self.kinds, self.fields))

    def from_events(self, events: DataFrame) -> DataFrame:
        """Build the table from lines that are parsed already. A plain field that was left out is null."""
        missing_columns = {
            name: lit(None).cast(FIELDS[name][0])
            for name in self.fields
            if name not in events.columns
        }
        return self.build(
            events.filter(is_kind(*self.kinds)).withColumns(missing_columns)
        )


def _build_runs(events: DataFrame) -> DataFrame:
    name = col("app_name").alias("name")
    runs = events.groupBy("app_id").agg(
        first_event(
            "ApplicationStart", name, col("timestamp_ms").alias("start_ms")
        ).alias("start"),
        first_event(
            "ApplicationEnd", col("timestamp_ms").alias("end_ms"), "exit_code"
        ).alias("end"),
        first_event("EnvironmentUpdate", "settings").alias("environment"),
    )
    return runs.select("app_id", "start.*", "end.*", "environment.*")


def _build_jobs(events: DataFrame) -> DataFrame:
    execution_id = col("job_execution_id").try_cast("bigint").alias("execution_id")
    start = first_event(
        "JobStart",
        "description",
        execution_id,
        "stage_ids",
        col("job_start_ms").alias("start_ms"),
    )
    end = first_event("JobEnd", col("job_end_ms").alias("end_ms"), "outcome")
    jobs = (
        filter_not_null(events, "job_id")
        .groupBy("app_id", "job_id")
        .agg(start.alias("start"), end.alias("end"))
    )
    return filter_not_null(jobs, "start").select("app_id", "job_id", "start.*", "end.*")


def _build_stages(events: DataFrame) -> DataFrame:
    keys = ("app_id", "stage_id", "stage_attempt")
    completion = first_event(
        "StageCompleted",
        col("stage_name").alias("name"),
        "num_tasks",
        "parent_ids",
        "scopes",
        col("stage_start_ms").alias("start_ms"),
        col("stage_end_ms").alias("end_ms"),
        "failure_reason",
    )
    return (
        filter_not_null(events, *keys)
        .groupBy(*keys)
        .agg(completion.alias("stage"))
        .select(*keys, "stage.*")
    )


def _build_tasks(events: DataFrame) -> DataFrame:
    end = first_event(
        "TaskEnd",
        col("task_stage_id").alias("stage_id"),
        col("task_stage_attempt").alias("stage_attempt"),
        "partition_id",
        "attempt",
        col("task_executor_id").alias("executor_id"),
        "failed",
        "end_reason",
        "launch_ms",
        try_subtract("finish_ms", "launch_ms").alias("duration_ms"),
        *TASK_METRICS,
    )
    task_events = events.withColumn(
        "shuffle_read_bytes", try_add("remote_read_bytes", "local_read_bytes")
    )
    tasks = (
        filter_not_null(task_events, "task_id")
        .groupBy("app_id", "task_id")
        .agg(end.alias("task"))
    )
    return tasks.select("app_id", "task_id", "task.*")


def _build_executors(events: DataFrame) -> DataFrame:
    added = first_event(
        "ExecutorAdded", "host", "cores", col("timestamp_ms").alias("added_ms")
    )
    removed = first_event("ExecutorRemoved", col("timestamp_ms").alias("removed_ms"))
    by_executor = filter_not_null(events, "executor_id").groupBy(
        "app_id", "executor_id"
    )
    lifetimes = by_executor.agg(added.alias("added"), removed.alias("removed"))
    return filter_not_null(lifetimes, "added").select(
        "app_id", "executor_id", "added.*", "removed.*"
    )


def _build_plans(events: DataFrame) -> DataFrame:
    """Return each execution's last plan, plus the first if it has several. Plan columns are null if it has none."""
    position = when(col("plan_text").isNotNull(), log_position())
    # A plan is logged again once per stage it lists, so the collected positions are smaller than the plan text.
    last_version = nullifzero(size(collect_set(position))) - 1
    by_execution = filter_not_null(events, "execution_id").groupBy(
        "app_id", "execution_id"
    )
    return by_execution.agg(
        last_version.alias("plan_version"),
        max_by("plan_text", position).alias("plan_text"),
        when(last_version > 0, min_by("plan_text", position)).alias("first_plan_text"),
    )


RUNS = LogTable(
    ("ApplicationStart", "ApplicationEnd", "EnvironmentUpdate"),
    ("app_name", "timestamp_ms", "exit_code", "settings"),
    _build_runs,
)
JOBS = LogTable(
    ("JobStart", "JobEnd"),
    (
        "job_id",
        "description",
        "job_execution_id",
        "stage_ids",
        "job_start_ms",
        "job_end_ms",
        "outcome",
    ),
    _build_jobs,
)
STAGES = LogTable(("StageCompleted",), get_nested_fields("Stage Info"), _build_stages)
TASKS = LogTable(
    ("TaskEnd",),
    (
        "task_stage_id",
        "task_stage_attempt",
        "end_reason",
        *get_nested_fields("Task Info"),
        *get_nested_fields("Task Metrics"),
    ),
    _build_tasks,
)
EXECUTORS = LogTable(
    ("ExecutorAdded", "ExecutorRemoved"),
    ("executor_id", "host", "cores", "timestamp_ms"),
    _build_executors,
)
SQL_PLANS = LogTable(
    ("SQLExecutionStart", "SQLAdaptiveExecutionUpdate"),
    ("execution_id", "plan_text"),
    _build_plans,
)

TELEMETRY = {
    "runs": RUNS,
    "jobs": JOBS,
    "stages": STAGES,
    "tasks": TASKS,
    "executors": EXECUTORS,
    "sql_plans": SQL_PLANS,
}
