"""Analyze utilization, resource pressure and task failures by executor and host."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    when,
    zeroifnull,
)

from tripflow.diagnostics.common import (
    EXECUTOR_KEY,
    STAGE_ATTEMPT_KEY,
    left_join_fill_zero,
    salted_join_by_app,
    find_large_runs,
    get_successful_tasks,
    task_counts,
    totals,
)
from tripflow.diagnostics.parallelism import core_usage
from tripflow.diagnostics.shapes import DEFAULT_THRESHOLDS, Thresholds
from tripflow.functions.numbers import safe_divide, total
from tripflow.operators.filters import filter_not_null
from tripflow.operators.hot_keys import find_oversized_keys
from tripflow.operators.joins import salted_join
from tripflow.operators.quantiles import aggregate_with_quantiles
from tripflow.runtime import materialize


def executor_usage(
    runs: DataFrame, executors: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Compute each executor's lifetime utilization and its share of the application's task time."""
    task_metrics = tasks.groupBy(*EXECUTOR_KEY).agg(
        *task_counts(),
        F.sum("duration_ms").alias("busy_ms"),
        *totals("gc_ms", "shuffle_read_bytes"),
    )
    executor_metrics = materialize(
        left_join_fill_zero(executors, task_metrics, EXECUTOR_KEY)
    )
    run_totals = executor_metrics.groupBy("app_id").agg(
        F.sum("busy_ms").alias("run_busy_ms")
    )
    per_run = run_totals.join(runs.select("app_id", "end_ms"), "app_id", "left")
    alive_ms = coalesce("removed_ms", "end_ms") - col("added_ms")
    with_lifetime = salted_join_by_app(
        executor_metrics, per_run, find_large_runs(executors)
    ).withColumn("alive_ms", alive_ms)
    return with_lifetime.select(
        *EXECUTOR_KEY,
        "host",
        "cores",
        *task_metrics.drop(*EXECUTOR_KEY).columns,
        "alive_ms",
        core_usage("alive_ms").alias("core_usage"),
        safe_divide(col("busy_ms"), col("run_busy_ms")).alias("load_share"),
    )


def classify_executor_pressure(
    tasks: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Classify multi-executor stage attempts by whether ``one``, ``some`` or ``all`` executors are under pressure."""
    per_executor = get_successful_tasks(tasks).groupBy(
        *STAGE_ATTEMPT_KEY, "executor_id"
    )
    pressure_flags = per_executor.agg(thresholds.under_pressure().alias("pressured"))
    attempts = pressure_flags.groupBy(*STAGE_ATTEMPT_KEY).agg(
        count("*").alias("executors"),
        count_if("pressured").alias("pressured_executors"),
        F.min(when(col("pressured"), col("executor_id"))).alias("suspect"),
    )
    executor_count = col("executors")
    pressured_count = col("pressured_executors")
    return attempts.filter((executor_count > 1) & (pressured_count > 0)).select(
        *STAGE_ATTEMPT_KEY,
        executor_count,
        pressured_count,
        when(pressured_count == executor_count, "all")
        .when(pressured_count == 1, "one")
        .otherwise("some")
        .alias("extent"),
        when(pressured_count == 1, col("suspect")).alias("suspect_executor_id"),
    )


def host_health(tasks: DataFrame, executors: DataFrame) -> DataFrame:
    """Summarize each host across all runs: failures, GC share, and task slowdown relative to the stage median."""
    tasks = tasks.select(
        *STAGE_ATTEMPT_KEY, "task_id", "executor_id", "failed", "duration_ms", "gc_ms"
    )
    successful_ms = when(~col("failed"), col("duration_ms"))
    hot_attempts = find_oversized_keys(tasks, STAGE_ATTEMPT_KEY)
    successful_tasks = tasks.filter(~col("failed"))
    medians = aggregate_with_quantiles(
        successful_tasks,
        STAGE_ATTEMPT_KEY,
        {"duration_ms": {"median_ms": 0.5}},
        hot=hot_attempts,
    )
    tasks_with_median = salted_join(tasks, medians, STAGE_ATTEMPT_KEY, hot=hot_attempts)
    hot_executors = find_oversized_keys(tasks, EXECUTOR_KEY)
    tasks_with_host = salted_join(
        tasks_with_median,
        executors.select(*EXECUTOR_KEY, "host"),
        EXECUTOR_KEY,
        "inner",
        hot=hot_executors,
    )
    slowdown = safe_divide(successful_ms, col("median_ms")).alias("slowdown")
    host_metrics = aggregate_with_quantiles(
        materialize(
            tasks_with_host.select("host", "failed", "duration_ms", "gc_ms", slowdown)
        ),
        ["host"],
        {"slowdown": {"median_slowdown": 0.5}},
        {
            "tasks": count("*"),
            "failed_tasks": count_if("failed"),
            "gc_share": safe_divide(total("gc_ms"), F.sum("duration_ms")),
        },
    )
    hosts = executors.groupBy("host").agg(count("*").alias("executors"))
    return hosts.join(host_metrics, "host", "left").fillna(0, ["tasks", "failed_tasks"])


def summarize_failure_reasons(
    runs: DataFrame, tasks: DataFrame, executors: DataFrame
) -> DataFrame:
    """Summarize task failures by workload and reason: counts, time lost, and the worst host's share of failures."""
    failures = (
        tasks.filter("failed")
        .groupBy(*EXECUTOR_KEY, "end_reason")
        .agg(count("*").alias("failed_tasks"), F.sum("duration_ms").alias("lost_ms"))
    )
    failures_with_host = materialize(
        failures.join(executors.select(*EXECUTOR_KEY, "host"), EXECUTOR_KEY, "left")
    )
    workload_failures = salted_join_by_app(
        failures_with_host,
        runs.select("app_id", "name"),
        find_large_runs(failures_with_host),
    )
    group_key = ["name", "end_reason"]
    failure_totals = workload_failures.groupBy(*group_key).agg(
        count_distinct("app_id").alias("runs"), *totals("failed_tasks", "lost_ms")
    )
    per_host = (
        filter_not_null(workload_failures, "host")
        .groupBy(*group_key, "host")
        .agg(F.sum("failed_tasks").alias("on_host"))
    )
    worst_host = F.min(struct(-col("on_host"), "host", "on_host")).alias("worst")
    host_summary = per_host.groupBy(*group_key).agg(
        count("*").alias("hosts"), worst_host
    )
    return failure_totals.join(host_summary, group_key, "left").select(
        *failure_totals.columns,
        zeroifnull("hosts").alias("hosts"),
        col("worst.host").alias("worst_host"),
        (col("worst.on_host") / col("failed_tasks")).alias("worst_host_share"),
    )
