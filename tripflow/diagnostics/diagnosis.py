"""End-to-end diagnosis: find slow runs, profile the tasks of their longest stages, and suggest a change to test."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tripflow.diagnostics.causes import select_top_cause
from tripflow.diagnostics.common import (
    EXECUTION_KEY,
    STAGE_KEY,
    STAGE_ATTEMPT_KEY,
    get_completed_runs,
    left_join_fill_zero,
    map_stages_to_jobs,
    totals,
    with_previous_run,
)
from tripflow.diagnostics.executors import classify_executor_pressure
from tripflow.diagnostics.parallelism import with_active_cores
from tripflow.diagnostics.runs import SLOWDOWN_FACTOR, growth_ratio
from tripflow.diagnostics.shapes import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    classify_stages,
    build_task_profile,
)
from tripflow.diagnostics.stages import get_longest_attempts
from tripflow.functions.numbers import total
from tripflow.operators.joins import prefilter_by_keys
from tripflow.plans.reports import missed_broadcasts
from tripflow.runtime import materialize


def find_slow_runs(
    completed_runs: DataFrame, *metrics: str, factor: float = SLOWDOWN_FACTOR
) -> DataFrame:
    """Return completed runs that took at least ``factor`` times as long as the previous run, with the ``slowdown``."""
    run_pairs = with_previous_run(
        completed_runs.drop("settings"), "duration_ms", *metrics
    )
    return run_pairs.withColumn("slowdown", growth_ratio("duration_ms")).filter(
        col("slowdown") >= factor
    )


def run_diagnosis(
    runs: DataFrame,
    stages: DataFrame,
    tasks: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return each slow run with its longest stage attempt and the ``shape`` of that attempt's task distribution."""
    bottlenecks = materialize(
        find_slow_runs(get_completed_runs(runs)).join(
            get_longest_attempts(stages), "app_id", "left"
        )
    )
    bottleneck_tasks = prefilter_by_keys(tasks, bottlenecks, STAGE_ATTEMPT_KEY)
    classified = bottlenecks.join(
        classify_stages(bottleneck_tasks, thresholds), STAGE_ATTEMPT_KEY, "left"
    )
    return classified.select(
        "app_id", "name", "slowdown", "stage_id", "stage_attempt", "wall_ms", "shape"
    )


def diagnose_root_causes(
    runs: DataFrame,
    jobs: DataFrame,
    stages: DataFrame,
    tasks: DataFrame,
    executors: DataFrame,
    plans: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return each slow run's most likely root cause, the supporting evidence, and a change that would test it.

    A cause is ``corroborated`` if independent sources agree on it, and ``suspected`` if only one supports it.
    """
    evidence = materialize(
        _gather_evidence(runs, jobs, stages, tasks, executors, plans, thresholds)
    )
    diagnoses = evidence.withColumn("verdict", select_top_cause(thresholds))
    previous_app_id = col("previous.app_id").alias("previous_app_id")
    stage_columns = ("stage_id", "stage_attempt", "description", "shape")
    return diagnoses.select(
        "app_id", "name", previous_app_id, "slowdown", *stage_columns, "verdict.*"
    ).drop("score")


def _gather_evidence(
    runs: DataFrame,
    jobs: DataFrame,
    stages: DataFrame,
    tasks: DataFrame,
    executors: DataFrame,
    plans: DataFrame,
    thresholds: Thresholds,
) -> DataFrame:
    """Build one row per slow run with its totals, the previous run's totals, and its longest stage attempt's details.

    ``cores`` is the run's peak concurrent core count, so executors removed before the run ends still count.
    """
    join_counts = materialize(
        missed_broadcasts(plans)
        .groupBy(*EXECUTION_KEY)
        .agg(
            count("*").alias("merge_joins"),
            count_if(col("small_side") != "none").alias("small_merge_joins"),
        )
    )
    failed_ms = total(when(col("failed"), col("duration_ms"))).alias("failed_ms")
    lost_tasks = count_if(col("end_reason") == "ExecutorLostFailure").alias(
        "lost_tasks"
    )
    core_counts = with_active_cores(
        executors.select("app_id", "added_ms"), executors, "added_ms"
    )
    run_aggregates = [
        tasks.groupBy("app_id").agg(
            *totals("input_bytes", "shuffle_write_bytes"),
            F.sum("duration_ms").alias("task_ms"),
            failed_ms,
            lost_tasks
        ),
        stages.groupBy("app_id").agg(count("failure_reason").alias("failed_attempts")),
        core_counts.groupBy("app_id").agg(F.max("cores").alias("cores")),
        join_counts.groupBy("app_id").agg(*totals("small_merge_joins")),
    ]
    runs_with_metrics = get_completed_runs(runs)
    for metrics in run_aggregates:
        runs_with_metrics = left_join_fill_zero(runs_with_metrics, metrics, ["app_id"])
    slow_runs = find_slow_runs(
        runs_with_metrics,
        *[name for metrics in run_aggregates for name in metrics.columns[1:]]
    )
    bottlenecks = materialize(
        slow_runs.join(get_longest_attempts(stages), "app_id", "left")
    )

    bottleneck_tasks = prefilter_by_keys(tasks, bottlenecks, STAGE_ATTEMPT_KEY)
    profiles = build_task_profile(bottleneck_tasks, thresholds).withColumn(
        "shape", thresholds.shape()
    )
    hosts = executors.select(
        "app_id", col("executor_id").alias("slowest_executor_id"), "host"
    )
    return (
        bottlenecks.join(profiles, STAGE_ATTEMPT_KEY, "left")
        .join(
            classify_executor_pressure(bottleneck_tasks, thresholds),
            STAGE_ATTEMPT_KEY,
            "left",
        )
        .join(stages.select(*STAGE_ATTEMPT_KEY, "scopes"), STAGE_ATTEMPT_KEY, "left")
        .join(
            map_stages_to_jobs(jobs, "description", "execution_id"), STAGE_KEY, "left"
        )
        .join(join_counts.drop("small_merge_joins"), EXECUTION_KEY, "left")
        .join(hosts, ["app_id", "slowest_executor_id"], "left")
    )
