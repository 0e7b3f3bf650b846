"""Failure analysis for failed runs: cause, lost task time, and time to recovery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    max_by,
    struct,
    substring_index,
)

from tripflow.diagnostics.common import (
    EXECUTOR_KEY,
    STAGE_KEY,
    get_completed_runs,
    left_join_fill_zero,
    succeeded,
)
from tripflow.operators.filters import filter_not_null
from tripflow.operators.hot_keys import find_oversized_keys
from tripflow.operators.joins import prefilter_by_keys, salted_join
from tripflow.operators.ordered import with_running_sums
from tripflow.runtime import materialize

PARTITION_KEY = [*STAGE_KEY, "partition_id"]


def build_postmortems(
    runs: DataFrame,
    jobs: DataFrame,
    stages: DataFrame,
    tasks: DataFrame,
    executors: DataFrame,
) -> DataFrame:
    """Return one postmortem row per failed run.

    The fatal stage is the first stage whose last attempt failed. ``partition_id`` is its partition with the most
    ``failures``; if they span several ``hosts``, the data is a more likely cause than a bad host. All of the run's
    task time counts as lost. Missing values are null, except counts and sums, which default to 0.
    """
    failed_runs = materialize(_with_next_successful_run(runs))
    stages, tasks = (
        prefilter_by_keys(table, failed_runs, ["app_id"]) for table in (stages, tasks)
    )
    failed_job_stages = jobs.filter(col("outcome") == "JobFailed").withColumn(
        "stage_id", explode("stage_ids")
    )
    failure_details = (
        _find_fatal_attempts(stages)
        .join(
            failed_job_stages.groupBy(*STAGE_KEY).agg(F.min("job_id").alias("job_id")),
            STAGE_KEY,
            "left",
        )
        .join(_find_most_failed_partitions(tasks, executors), STAGE_KEY, "left")
    )
    lost_time = tasks.groupBy("app_id").agg(F.sum("duration_ms").alias("lost_task_ms"))
    report = (
        left_join_fill_zero(failed_runs, lost_time, ["app_id"])
        .join(failure_details, "app_id", "left")
        .fillna(0, ["failures", "hosts"])
    )
    cause_cols = (
        "job_id",
        "stage_id",
        "stage_attempt",
        "reason",
        "partition_id",
        "failures",
        "hosts",
    )
    return report.select(
        "app_id", *cause_cols, "lost_task_ms", "recovered_app_id", "recovery_ms"
    )


def _with_next_successful_run(runs: DataFrame) -> DataFrame:
    """Join each failed run to its workload's next successful run, matching on the count of prior successes."""
    completed_runs = filter_not_null(get_completed_runs(runs), "exit_code").drop(
        "settings"
    )
    success_flag = succeeded().cast("int")
    runs_with_counts = with_running_sums(
        completed_runs, ["name"], ["start_ms", "app_id"], {"earlier": success_flag}
    )
    runs_with_counts = materialize(
        runs_with_counts.withColumn("earlier", col("earlier") - success_flag)
    )
    join_keys = ["name", "earlier"]
    failed_runs = runs_with_counts.filter(~succeeded())
    recoveries = runs_with_counts.filter(succeeded()).select(
        *join_keys, struct("app_id", "end_ms").alias("recovery")
    )
    return salted_join(
        failed_runs,
        recoveries,
        join_keys,
        hot=find_oversized_keys(failed_runs, join_keys),
    ).select(
        "app_id",
        col("recovery.app_id").alias("recovered_app_id"),
        (col("recovery.end_ms") - col("end_ms")).alias("recovery_ms"),
    )


def _find_fatal_attempts(stages: DataFrame) -> DataFrame:
    reason = substring_index("failure_reason", "\n", 1).alias("reason")
    last_attempt = max_by(
        struct("end_ms", "stage_id", "stage_attempt", reason), "stage_attempt"
    ).alias("attempt")
    failed_stages = (
        stages.groupBy(*STAGE_KEY)
        .agg(last_attempt)
        .filter(col("attempt.reason").isNotNull())
    )
    return (
        failed_stages.groupBy("app_id")
        .agg(F.min("attempt").alias("fatal"))
        .select("app_id", "fatal.*")
    )


def _find_most_failed_partitions(tasks: DataFrame, executors: DataFrame) -> DataFrame:
    """Return each stage's most-failed partition, if any, with failure and host counts. Ties go to the lowest ID."""
    failure_counts = materialize(
        tasks.filter("failed").groupBy(*PARTITION_KEY, "executor_id").count()
    )
    partitions = failure_counts.groupBy(*PARTITION_KEY).agg(
        F.sum("count").alias("failures")
    )
    top_partition = F.min(struct(-col("failures"), "partition_id"))[
        "partition_id"
    ].alias("partition_id")
    top_failures = failure_counts.join(
        partitions.groupBy(*STAGE_KEY).agg(top_partition), PARTITION_KEY
    )
    with_hosts = top_failures.join(
        executors.select(*EXECUTOR_KEY, "host"), EXECUTOR_KEY, "left"
    )
    return with_hosts.groupBy(*PARTITION_KEY).agg(
        F.sum("count").alias("failures"), count_distinct("host").alias("hosts")
    )
