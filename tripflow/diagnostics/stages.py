"""Stage-level diagnostics: wall time ranking, resource pressure and retry cost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from tripflow.diagnostics.common import (
    STAGE_KEY,
    STAGE_ATTEMPT_KEY,
    elapsed_ms,
    left_join_fill_zero,
    salted_join_by_app,
    find_large_runs,
    get_successful_tasks,
    task_counts,
    totals,
)
from tripflow.functions.numbers import safe_divide, total
from tripflow.operators.filters import filter_not_null
from tripflow.operators.joins import prefilter_by_keys
from tripflow.operators.ordered import with_row_number
from tripflow.operators.quantiles import aggregate_with_quantiles
from tripflow.runtime import materialize


def rank_stages(
    runs: DataFrame, stages: DataFrame, tasks: DataFrame, top: int | None = None
) -> DataFrame:
    """Rank each run's stages by wall time, including all retries. If set, ``top`` limits the stages per run."""
    wall_times = stages.groupBy(*STAGE_KEY).agg(
        count("*").alias("attempts"),
        count("failure_reason").alias("failed_attempts"),
        total(elapsed_ms()).alias("wall_ms"),
    )
    volumes = totals("shuffle_read_bytes", "shuffle_write_bytes", "disk_spill_bytes")
    task_stats = tasks.groupBy(*STAGE_KEY).agg(count("*").alias("tasks"), *volumes)
    large_runs = find_large_runs(stages)
    longest_first = [-col("wall_ms"), "stage_id"]
    ranked = with_row_number(
        left_join_fill_zero(wall_times, task_stats, STAGE_KEY),
        ["app_id"],
        longest_first,
        "stage_rank",
        split=bool(large_runs),
    )
    if top is not None:
        ranked = ranked.filter(col("stage_rank") <= top)
    return salted_join_by_app(
        ranked, runs.select("app_id", elapsed_ms().alias("run_ms")), large_runs, "left"
    ).select(
        *STAGE_KEY,
        col("stage_rank").cast("int"),
        *wall_times.drop(*STAGE_KEY).columns,
        safe_divide(col("wall_ms"), col("run_ms")).alias("run_share"),
        *task_stats.drop(*STAGE_KEY).columns,
    )


def get_longest_attempts(stages: DataFrame) -> DataFrame:
    """Return each application's stage attempt with the largest ``wall_ms``; ties go to the earliest."""
    timed_attempts = filter_not_null(
        stages.withColumn("wall_ms", elapsed_ms()), "wall_ms"
    )
    columns = ("stage_id", "stage_attempt", "wall_ms")
    longest = F.min(struct(-col("wall_ms"), *columns)).alias("longest")
    return (
        timed_attempts.groupBy("app_id")
        .agg(longest)
        .select("app_id", *[f"longest.{name}" for name in columns])
    )


def summarize_slowest_stage(stages: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return each application's longest stage attempt with the count, durations and spill of its successful tasks."""
    longest_attempts = materialize(get_longest_attempts(stages))
    attempt_tasks = prefilter_by_keys(
        get_successful_tasks(tasks), longest_attempts, STAGE_ATTEMPT_KEY
    )
    task_stats = aggregate_with_quantiles(
        materialize(
            attempt_tasks.select(*STAGE_ATTEMPT_KEY, "duration_ms", "disk_spill_bytes")
        ),
        STAGE_ATTEMPT_KEY,
        {"duration_ms": {"median_task_ms": 0.5}},
        {
            "tasks": count("*"),
            "max_task_ms": F.max("duration_ms"),
            "disk_spill_bytes": F.sum("disk_spill_bytes"),
        },
    )
    summary = longest_attempts.join(task_stats, STAGE_ATTEMPT_KEY, "left").fillna(
        0, ["tasks", "disk_spill_bytes"]
    )
    return summary.select(
        *STAGE_ATTEMPT_KEY,
        "wall_ms",
        "tasks",
        "median_task_ms",
        "max_task_ms",
        "disk_spill_bytes",
    )


def stage_pressure(tasks: DataFrame) -> DataFrame:
    """Compute failures, retries, spill, and the GC, fetch wait and CPU shares of task time per stage attempt."""
    task_ms = F.sum("duration_ms")
    scheduler_delay = col("duration_ms") - col("run_ms") - zeroifnull("deserialize_ms")
    return tasks.groupBy(*STAGE_ATTEMPT_KEY).agg(
        *task_counts(),
        count_if(col("attempt") > 0).alias("retried_tasks"),
        *totals("memory_spill_bytes", "disk_spill_bytes"),
        (count_if(col("disk_spill_bytes") > 0) / count("*")).alias("spilling_share"),
        safe_divide(total("gc_ms"), task_ms).alias("gc_share"),
        safe_divide(total("fetch_wait_ms"), task_ms).alias("fetch_wait_share"),
        safe_divide(total(col("cpu_ns").cast("double")) / 1e6, task_ms).alias(
            "cpu_share"
        ),
        total(when(scheduler_delay > 0, scheduler_delay)).alias("scheduler_delay_ms"),
    )


def retry_cost(tasks: DataFrame) -> DataFrame:
    """Compute the task time each stage lost to failed tasks and recomputed partitions."""
    is_failed = col("failed")
    duration = col("duration_ms")
    first_success = F.min(when(~is_failed, struct("launch_ms", "task_id", duration)))
    partition_costs = tasks.groupBy(*STAGE_KEY, "partition_id").agg(
        count_if(is_failed).alias("failed_tasks"),
        greatest(count_if(~is_failed) - 1, lit(0)).alias("redone_tasks"),
        F.sum(duration).alias("task_ms"),
        (F.sum(duration) - zeroifnull(first_success["duration_ms"])).alias("wasted_ms"),
    )
    stage_costs = partition_costs.groupBy(*STAGE_KEY).agg(
        *totals("failed_tasks", "redone_tasks", "wasted_ms", "task_ms")
    )
    attempt_counts = tasks.groupBy(*STAGE_KEY).agg(
        count_distinct("stage_attempt").alias("stage_attempts")
    )
    reason_counts = tasks.filter(is_failed).groupBy(*STAGE_KEY, "end_reason").count()
    top_reasons = reason_counts.groupBy(*STAGE_KEY).agg(
        F.min(struct(-col("count"), "end_reason"))["end_reason"].alias("top_reason")
    )
    affected_stages = stage_costs.filter(
        col("failed_tasks") + col("redone_tasks") > 0
    ).join(attempt_counts, STAGE_KEY)
    return affected_stages.join(top_reasons, STAGE_KEY, "left").select(
        *STAGE_KEY,
        "stage_attempts",
        "failed_tasks",
        "redone_tasks",
        "wasted_ms",
        safe_divide(col("wasted_ms"), col("task_ms")).alias("wasted_share"),
        "top_reason",
    )
