"""Aggregate task metrics by job and SQL execution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    min_by,
    size,
    when,
)

from tripflow.diagnostics.common import (
    EXECUTION_KEY,
    STAGE_KEY,
    elapsed_ms,
    left_join_fill_zero,
    map_stages_to_jobs,
    task_counts,
    totals,
)


def job_summary(jobs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Summarize each job's duration, executed and skipped stage counts, and task metrics."""
    job_key = ["app_id", "job_id"]
    metrics = ("tasks", "failed_tasks", "task_ms")
    per_stage = tasks.groupBy(*STAGE_KEY).agg(
        *task_counts(), F.sum("duration_ms").alias("task_ms")
    )
    job_stages = per_stage.join(map_stages_to_jobs(jobs), STAGE_KEY)
    per_job = job_stages.groupBy(*job_key).agg(
        count("*").alias("run_stages"), *totals(*metrics)
    )
    listed_stages = (
        size(array_distinct(array_compact("stage_ids")))
        .cast("bigint")
        .alias("listed_stages")
    )
    job_details = jobs.select(
        *job_key,
        "description",
        "outcome",
        elapsed_ms().alias("duration_ms"),
        listed_stages
    )
    skipped_stages = (col("listed_stages") - col("run_stages")).alias("skipped_stages")
    return left_join_fill_zero(job_details, per_job, job_key).select(
        *job_details.columns, "run_stages", skipped_stages, *metrics
    )


def summarize_executions(jobs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Summarize each SQL execution's job and task counts, duration, rows read and written, shuffle and spill."""
    metrics = ("input_rows", "output_rows", "shuffle_write_bytes", "disk_spill_bytes")
    per_stage = tasks.groupBy(*STAGE_KEY).agg(
        count("*").alias("tasks"), *totals(*metrics)
    )
    per_execution = (
        per_stage.join(map_stages_to_jobs(jobs, "execution_id"), STAGE_KEY)
        .groupBy(*EXECUTION_KEY)
        .agg(*totals("tasks", *metrics))
    )
    all_jobs_completed = count("end_ms") == count("*")
    executions = jobs.filter(col("execution_id").isNotNull()).groupBy(*EXECUTION_KEY)
    execution_details = executions.agg(
        min_by("description", "job_id").alias("description"),
        count("*").alias("jobs"),
        when(all_jobs_completed, F.max("end_ms") - F.min("start_ms")).alias(
            "duration_ms"
        ),
    )
    return left_join_fill_zero(execution_details, per_execution, EXECUTION_KEY)
