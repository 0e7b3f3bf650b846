"""Detect stages with too few or too many tasks for the available cores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    stack,
    when,
)

from tripflow.diagnostics.common import (
    STAGE_ATTEMPT_KEY,
    elapsed_ms,
    left_join_fill_zero,
    get_successful_tasks,
)
from tripflow.diagnostics.shapes import DEFAULT_THRESHOLDS, Thresholds
from tripflow.functions.numbers import safe_divide
from tripflow.operators.filters import filter_not_null, union_all
from tripflow.operators.ordered import with_running_sums
from tripflow.operators.quantiles import aggregate_with_quantiles
from tripflow.runtime import materialize

# Minimum partition counts recommended for a shuffle that spills: in total and per core.
WIDE_SHUFFLE, PARTITIONS_PER_CORE = 256, 4


def with_active_cores(
    df: DataFrame, executors: DataFrame, time_column: str
) -> DataFrame:
    """Add the number of ``cores`` active in each row's application as of ``time_column``.

    Executor add and remove events are unioned with the input rows and accumulated as a running sum, which
    avoids joining each row to every executor of its application.
    """
    cores = col("cores").cast("bigint")
    valid_executors = executors.filter(
        coalesce(col("removed_ms") > col("added_ms"), col("added_ms").isNotNull())
    )
    core_deltas = valid_executors.select(
        "app_id",
        stack(lit(2), "added_ms", cores, "removed_ms", -cores).alias(
            time_column, "step"
        ),
    )
    timeline = union_all([df, filter_not_null(core_deltas, time_column)])
    is_input_row = col("step").isNull()
    running_totals = with_running_sums(
        timeline, ["app_id"], [time_column, is_input_row], {"cores": col("step")}
    )
    return running_totals.filter(is_input_row).drop("step")


def stage_parallelism(
    stages: DataFrame, tasks: DataFrame, executors: DataFrame
) -> DataFrame:
    """Compute the initial core count, number of task waves and core utilization of each started stage attempt."""
    wall_ms = elapsed_ms().alias("wall_ms")
    started_attempts = filter_not_null(stages, "start_ms").select(
        *STAGE_ATTEMPT_KEY, "num_tasks", wall_ms, "start_ms"
    )
    attempts_with_cores = (
        with_active_cores(started_attempts, executors, "start_ms")
        .drop("start_ms")
        .withColumn("waves", _count_task_waves("num_tasks"))
    )
    task_metrics = tasks.groupBy(*STAGE_ATTEMPT_KEY).agg(
        count_distinct("executor_id").alias("executors_used"),
        F.sum("duration_ms").alias("busy_ms"),
    )
    return left_join_fill_zero(
        attempts_with_cores, task_metrics, STAGE_ATTEMPT_KEY
    ).withColumn("core_usage", core_usage("wall_ms"))


def core_usage(duration_column: str) -> Column:
    """Return core utilization, ``busy_ms`` / (``cores`` * duration in ms), or null unless both factors are positive."""
    capacity = when(
        col("cores") > 0, col("cores").cast("double") * col(duration_column)
    )
    return safe_divide(col("busy_ms"), capacity)


def shuffle_width_advice(
    tasks: DataFrame,
    executors: DataFrame,
    min_partitions: int = WIDE_SHUFFLE,
    partitions_per_core: int = PARTITIONS_PER_CORE,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Recommend a partition count for shuffle stages where most tasks spill, with its bytes per task and wave count."""
    attempts = (
        get_successful_tasks(tasks)
        .groupBy(*STAGE_ATTEMPT_KEY)
        .agg(
            count("*").alias("tasks"),
            F.sum("shuffle_read_bytes").alias("shuffled"),
            F.min("launch_ms").alias("start_ms"),
            thresholds.mostly_spills().alias("spills"),
        )
    )
    shuffle_bytes = col("shuffled")
    spilling_attempts = materialize(
        attempts.filter((shuffle_bytes > 0) & col("spills"))
    )
    recommendations = with_active_cores(
        spilling_attempts, executors, "start_ms"
    ).withColumn(
        "advised_partitions",
        greatest(lit(min_partitions), col("cores") * partitions_per_core, "tasks"),
    )
    return recommendations.select(
        *STAGE_ATTEMPT_KEY,
        "tasks",
        "cores",
        "advised_partitions",
        (shuffle_bytes / col("tasks")).alias("bytes_per_task"),
        (shuffle_bytes / col("advised_partitions")).alias("advised_bytes_per_task"),
        _count_task_waves("advised_partitions").alias("advised_waves"),
    )


def overpartitioned_stages(
    tasks: DataFrame, min_tasks: int = 64, short_task_ms: int = 1000
) -> DataFrame:
    """Find stage attempts with many tasks and a short median duration; report empty tasks, file sizes and overhead."""
    has_output = col("output_bytes") > 0
    count_metrics = {
        "tasks": count("*"),
        "empty_tasks": count_if(col("read_bytes") == 0),
        "writing_tasks": count_if(has_output),
    }
    cost_metrics = {
        "mean_output_bytes": avg(when(has_output, col("output_bytes"))),
        "overhead_ms": F.sum(greatest(col("duration_ms") - col("run_ms"), lit(0))),
    }
    quantiles = {"duration_ms": {"median_task_ms": 0.5}}
    attempts = aggregate_with_quantiles(
        get_successful_tasks(tasks),
        STAGE_ATTEMPT_KEY,
        quantiles,
        count_metrics | cost_metrics,
    )
    overpartitioned = attempts.filter(
        (col("tasks") >= min_tasks) & (col("median_task_ms") < short_task_ms)
    )
    return overpartitioned.select(
        *STAGE_ATTEMPT_KEY, *count_metrics, "median_task_ms", *cost_metrics
    )


def _count_task_waves(task_count_column: str) -> Column:
    return ceil(safe_divide(col(task_count_column), col("cores")))
