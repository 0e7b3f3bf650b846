"""Streaming telemetry tables built from Spark event log lines.

Results are unaffected by late, duplicate or out-of-order lines, including end events that arrive before
their start events. Lines that are not valid events are skipped.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    col,
    count_if,
    explode,
    get,
    greatest,
    lit,
    try_subtract,
    when,
    zeroifnull,
)

from tripflow.diagnostics.common import (
    STAGE_ATTEMPT_KEY,
    salted_join_by_app,
    find_large_runs,
    task_counts,
    totals,
)
from tripflow.eventlog.events import first_event, is_kind, parse_lines, read_events
from tripflow.functions.columns import alias_columns
from tripflow.functions.numbers import total
from tripflow.functions.times import floor_ms
from tripflow.operators.dedup import drop_local_duplicates
from tripflow.operators.filters import filter_not_null, union_all
from tripflow.operators.joins import prefilter_by_keys
from tripflow.operators.pruning import build_range_predicate
from tripflow.operators.survivors import SIGN_COLUMN, DedupStateTable
from tripflow.sources.tables import overwrite_staging
from tripflow.streaming.live_table import LiveTable

TASK_STAGE_COLUMNS = {
    "task_stage_id": "stage_id",
    "task_stage_attempt": "stage_attempt",
}


def _task_duration_ms() -> Column:
    return try_subtract("finish_ms", "launch_ms")


class LiveRunStatus(LiveTable):
    """Tracks each application's name, status, and counts of started, active and failed jobs.

    Job events are exploded into markers, such as "job 7 ended", which are deduplicated and counted. Active
    jobs are computed as jobs seen minus jobs ended, so the count is independent of arrival order.
    """

    keys = ("app_id",)

    def transform(self, stream: DataFrame) -> DataFrame:
        events = filter_not_null(
            parse_lines(stream, ("app_name", "exit_code", "job_id", "outcome")), "kind"
        )
        is_job = is_kind("JobStart", "JobEnd") & col("job_id").isNotNull()
        is_lifecycle = is_kind("ApplicationStart", "ApplicationEnd")
        failure_marker = when(
            is_kind("JobEnd") & (col("outcome") == "JobFailed"), "JobFailed"
        )
        marker_kinds = (
            when(is_job, array_compact(array(lit("JobSeen"), "kind", failure_marker)))
            .when(is_lifecycle, array("kind"))
            .otherwise(lit(["Other"]))
        )
        # Other events only indicate that the application exists, so one row per file is enough.
        markers = events.select(
            "app_id",
            explode(marker_kinds).alias("kind"),
            when(is_job, col("job_id")).alias("job_id"),
            when(~is_job, col("file_no")).alias("file_no"),
            *[
                when(is_lifecycle, col(name)).alias(name)
                for name in ("line_no", "app_name", "exit_code")
            ],
        )
        deduplicated = drop_local_duplicates(markers).dropDuplicates()
        end_event = first_event("ApplicationEnd", "exit_code")
        final_status = when(end_event["exit_code"] != 0, "failed").otherwise(
            "completed"
        )
        return deduplicated.groupBy("app_id").agg(
            first_event("ApplicationStart", "app_name")["app_name"].alias("name"),
            when(end_event.isNull(), "running").otherwise(final_status).alias("status"),
            count_if(is_kind("JobStart")).alias("started_jobs"),
            (count_if(is_kind("JobSeen")) - count_if(is_kind("JobEnd"))).alias(
                "active_jobs"
            ),
            count_if(is_kind("JobFailed")).alias("failed_jobs"),
        )


class LivePressureWindows(LiveTable):
    """Aggregates task counts, failures, task time, GC, fetch wait and spill by application and finish minute."""

    keys = ("app_id", "window_start_ms")
    window_ms = 60_000

    def transform(self, stream: DataFrame) -> DataFrame:
        metrics = ("gc_ms", "fetch_wait_ms", "disk_spill_bytes")
        task_ends = read_events(
            stream,
            ["TaskEnd"],
            ("failed", "end_reason", "launch_ms", "finish_ms", *metrics),
        )
        finished_tasks = filter_not_null(task_ends, "finish_ms").filter(
            ~col("end_reason").eqNullSafe("Resubmitted")
        )
        window_start = floor_ms("finish_ms", self.window_ms).alias("window_start_ms")
        windows = (
            drop_local_duplicates(finished_tasks)
            .dropDuplicates(["log_path", "line_no"])
            .groupBy("app_id", window_start)
        )
        return windows.agg(
            *task_counts(),
            total(_task_duration_ms()).alias("task_ms"),
            *totals(*metrics),
        )


class LiveOpenTasks(LiveTable):
    """Tracks running tasks and their age relative to the application's latest task event time.

    That timestamp is stored once per application, in a row with a null task ID, so advancing it rewrites
    one row instead of every open task.
    """

    keys = ("app_id", "task_id")

    def transform(self, stream: DataFrame) -> DataFrame:
        column_mapping = {
            **TASK_STAGE_COLUMNS,
            "task_executor_id": "executor_id",
            "launch_ms": "launch_ms",
        }
        events = read_events(
            stream, ["TaskStart", "TaskEnd"], ("task_id", "finish_ms", *column_mapping)
        )
        task_id_with_null = explode(array_distinct(array("task_id", lit(None))))
        return (
            events.withColumnsRenamed(column_mapping)
            .withColumn("task_id", task_id_with_null)
            .groupBy(*self.keys)
            .agg(
                first_event("TaskStart", *column_mapping.values()).alias("start"),
                bool_or(is_kind("TaskEnd")).alias("ended"),
                F.max(greatest("launch_ms", "finish_ms")).alias("latest_ms"),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            batch_id, batch, remove=col("ended") & col("task_id").isNotNull()
        )

    def read(self) -> DataFrame:
        state = self.table.read()
        latest_times = state.filter(col("task_id").isNull()).select(
            "app_id", "latest_ms"
        )
        open_tasks = filter_not_null(state, "task_id").select(*self.keys, "start.*")
        age = try_subtract("latest_ms", "launch_ms").alias("age_ms")
        return salted_join_by_app(
            open_tasks, latest_times, find_large_runs(open_tasks)
        ).select(*open_tasks.columns, age)


class LiveStageProgress(LiveTable):
    """Tracks status, planned, succeeded and failed task counts, and maximum task duration per stage attempt.

    Only a task's first end event in log order is counted. If it arrives late, the previously counted event
    is retracted and the maximum task duration is recomputed for the affected stages only.
    """

    keys = STAGE_ATTEMPT_KEY
    statuses = ("active", "complete", "failed")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.ends = DedupStateTable(
            spark,
            f"{root}/ends",
            ["app_id", "task_id"],
            ["file_no", "line_no"],
            col("app_id"),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        stage_fields = ("stage_id", "stage_attempt", "num_tasks", "failure_reason")
        task_fields = (
            "task_id",
            "failed",
            "launch_ms",
            "finish_ms",
            *TASK_STAGE_COLUMNS,
        )
        return read_events(
            stream,
            ["TaskEnd", "StageSubmitted", "StageCompleted"],
            (*stage_fields, *task_fields),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        events = overwrite_staging(batch, f"{self.root}/batch")
        phase = (
            when(is_kind("StageSubmitted"), 0)
            .when(col("failure_reason").isNull(), 1)
            .otherwise(2)
        )
        planned_tasks = col("num_tasks").alias("planned_tasks")
        stage_events = events.filter(~is_kind("TaskEnd")).select(
            *self.keys, planned_tasks, phase.alias("phase")
        )
        changes = self.ends.record(batch_id, self._task_ends(events))
        frames = [
            union_all([stage_events, self._as_counts(changes)]).withColumn(
                "touched", lit(True)
            )
        ]
        if batch_id > 0:
            pruned_state = self.table.read(before=batch_id).filter(
                build_range_predicate(col("app_id"), events.select("app_id"))
            )
            prior_state = prefilter_by_keys(pruned_state, frames[0], self.keys)
            frames += self._without_displaced_maxima(prior_state, changes, batch_id)
        progress = (
            filter_not_null(union_all(frames), *self.keys)
            .groupBy(*self.keys)
            .agg(
                *totals("ended_tasks", "succeeded_tasks", "failed_tasks"),
                *[
                    F.max(name).alias(name)
                    for name in ("planned_tasks", "max_task_ms", "phase", "touched")
                ],
            )
        )
        has_no_events = (col("ended_tasks") == 0) & col("phase").isNull()
        self.table.upsert(
            batch_id, progress.filter("touched").drop("touched"), remove=has_no_events
        )

    def read(self) -> DataFrame:
        status = get(lit(list(self.statuses)), zeroifnull("phase")).alias("status")
        count_columns = ("planned_tasks", "succeeded_tasks", "failed_tasks")
        return self.table.read().select(
            *self.keys, *count_columns, "max_task_ms", status
        )

    @staticmethod
    def _task_ends(events: DataFrame) -> DataFrame:
        stage_keys = [
            col(source).alias(name) for source, name in TASK_STAGE_COLUMNS.items()
        ]
        task_ends = filter_not_null(events.filter(is_kind("TaskEnd")), "task_id")
        return task_ends.select(
            "app_id",
            "task_id",
            "file_no",
            "line_no",
            *stage_keys,
            "failed",
            _task_duration_ms().alias("task_ms"),
        )

    def _as_counts(self, changes: DataFrame) -> DataFrame:
        sign, failed = col(SIGN_COLUMN), col("failed")
        metrics = {
            "ended_tasks": sign,
            "succeeded_tasks": when(~failed, sign),
            "failed_tasks": when(failed, sign),
            "max_task_ms": when(sign > 0, col("task_ms")),
        }
        return changes.select(*self.keys, *alias_columns(metrics))

    def _without_displaced_maxima(
        self, prior_state: DataFrame, changes: DataFrame, batch_id: int
    ) -> list[DataFrame]:
        affected_stages = (
            changes.filter(col(SIGN_COLUMN) < 0).select(*self.keys).distinct()
        )
        if affected_stages.isEmpty():
            return [prior_state]
        return [
            prior_state.join(affected_stages, self.keys, "left_anti"),
            prior_state.join(affected_stages, self.keys, "left_semi").drop(
                "max_task_ms"
            ),
            self.ends.survivors(affected_stages, through=batch_id).select(
                *self.keys, col("task_ms").alias("max_task_ms")
            ),
        ]
