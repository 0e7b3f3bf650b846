"""Task metric distributions per stage, which reveal causes of slowness that averages hide.

Failed tasks are excluded because they stop at arbitrary points.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tripflow.diagnostics.common import (
    EXECUTOR_KEY,
    STAGE_ATTEMPT_KEY,
    get_successful_tasks,
)
from tripflow.functions.numbers import safe_divide
from tripflow.operators.hot_keys import HotKeys, find_oversized_keys
from tripflow.operators.joins import salted_join
from tripflow.operators.quantiles import aggregate_with_quantiles

DISTRIBUTED_METRICS = (
    "duration_ms",
    "gc_ms",
    "fetch_wait_ms",
    "disk_spill_bytes",
    "read_bytes",
)
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for detecting task skew and resource pressure."""

    skew: float = 10
    spilling_share: float = 0.5
    waiting_share: float = 0.2

    def is_outlier(self, value: Column, metric: str) -> Column:
        """Check if a value is positive and at least ``skew`` times the baseline of a :func:`build_task_profile` row."""
        scaled, baseline = _scale_with_baseline(value, metric)
        return (value > 0) & (scaled >= baseline * self.skew)

    def is_skewed(self, metric: str) -> Column:
        """Check if the metric's maximum in a :func:`build_task_profile` row is an outlier."""
        return self.is_outlier(col(f"max_{metric}"), metric)

    def mostly_spills(self) -> Column:
        """Return an aggregate that checks if the fraction of tasks spilling to disk meets the threshold."""
        return spilling_share() >= self.spilling_share

    def under_pressure(self) -> Column:
        """Return an aggregate that checks if tasks meet the threshold for spill or for GC and fetch wait time."""
        has_high_wait = when(
            F.sum("duration_ms") > 0, waiting_share() >= self.waiting_share
        ).otherwise(_waiting_ms() > 0)
        return self.mostly_spills() | has_high_wait

    def shape(self) -> Column:
        """Classify a :func:`build_task_profile` row as the first of the five shapes that matches."""
        has_long_tail = self.is_skewed("duration_ms")
        return (
            when(col("tasks") == 1, "serial")
            .when(has_long_tail & self.is_skewed("read_bytes"), "data_skew")
            .when(has_long_tail, "straggler")
            .when(col("under_pressure"), "pressure")
            .otherwise("balanced")
        )


DEFAULT_THRESHOLDS = Thresholds()


def spilling_share() -> Column:
    """Return an aggregate for the fraction of tasks that spill to disk."""
    return count_if(col("disk_spill_bytes") > 0) / count("*")


def waiting_share() -> Column:
    """Return an aggregate for the fraction of task time spent on GC and fetch waits."""
    return safe_divide(_waiting_ms(), F.sum("duration_ms"))


def build_task_profile(
    tasks: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute the median, max and total of ``duration_ms`` and ``read_bytes``, and related stats, per stage attempt.

    Spark prunes any columns that the downstream report does not use.
    """
    metrics = ("duration_ms", "read_bytes")
    aggregates = {
        "tasks": count("*"),
        "tasks_with_input": count_if(col("read_bytes") > 0),
        **{f"max_{metric}": F.max(metric) for metric in metrics},
        **{f"total_{metric}": F.sum(metric) for metric in metrics},
        "fullest_partition": F.min(struct(-col("read_bytes"), "partition_id"))[
            "partition_id"
        ],
        "slowest_executor_id": F.max(struct("duration_ms", "executor_id"))[
            "executor_id"
        ],
        "shuffled_bytes": F.sum("shuffle_read_bytes"),
        "spilling_share": spilling_share(),
        "waiting_share": waiting_share(),
        "under_pressure": thresholds.under_pressure(),
    }
    medians = {metric: {f"median_{metric}": 0.5} for metric in metrics}
    return aggregate_with_quantiles(
        get_successful_tasks(tasks), STAGE_ATTEMPT_KEY, medians, aggregates, hot
    )


def task_distribution(
    tasks: DataFrame, metrics: Sequence[str] = DISTRIBUTED_METRICS
) -> DataFrame:
    """Compute the minimum, exact quartiles, maximum and mean, with one row per stage attempt and metric."""

    def build_summary_stats(metric: str) -> Column:
        return struct(
            count_if(col(metric) > 0).alias("positive_tasks"),
            F.min(metric).alias("min_value"),
            F.max(metric).alias("max_value"),
            avg(metric).alias("mean_value"),
        )

    def build_metric_row(metric: str) -> Column:
        quartiles = [col(f"{metric}_{name}").alias(name) for name in QUARTILES]
        return struct(lit(metric).alias("metric"), f"{metric}_extremes.*", *quartiles)

    wide_stats = aggregate_with_quantiles(
        get_successful_tasks(tasks),
        STAGE_ATTEMPT_KEY,
        {
            metric: {
                f"{metric}_{name}": fraction for name, fraction in QUARTILES.items()
            }
            for metric in metrics
        },
        {
            "tasks": count("*"),
            **{f"{metric}_extremes": build_summary_stats(metric) for metric in metrics},
        },
    )
    return wide_stats.select(
        *STAGE_ATTEMPT_KEY, "tasks", inline(array(*map(build_metric_row, metrics)))
    ).select(
        *STAGE_ATTEMPT_KEY,
        "metric",
        "tasks",
        "positive_tasks",
        "min_value",
        *QUARTILES,
        "max_value",
        "mean_value",
    )


def stage_skew(
    tasks: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute duration and data skew ratios for each stage attempt, and identify its hottest partition."""
    time_ratio = skew_ratio("duration_ms")
    data_ratio = skew_ratio("read_bytes")
    return build_task_profile(tasks).select(
        *STAGE_ATTEMPT_KEY,
        "tasks",
        "tasks_with_input",
        time_ratio.alias("time_ratio"),
        data_ratio.alias("data_ratio"),
        (zeroifnull(time_ratio) >= thresholds.skew).alias("time_skew"),
        (zeroifnull(data_ratio) >= thresholds.skew).alias("data_skew"),
        when(col("tasks_with_input") > 0, col("fullest_partition")).alias(
            "hot_partition_id"
        ),
        safe_divide(col("max_read_bytes"), col("total_read_bytes")).alias("hot_share"),
    )


def skew_ratio(metric: str) -> Column:
    """Return the max-to-baseline ratio for a :func:`build_task_profile` row, or null if the baseline is 0."""
    return try_divide(*_scale_with_baseline(col(f"max_{metric}"), metric))


def classify_stages(
    tasks: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Classify each stage attempt as ``serial``, ``data_skew``, ``straggler``, ``pressure`` or ``balanced``."""
    return build_task_profile(tasks, thresholds).select(
        *STAGE_ATTEMPT_KEY, "tasks", thresholds.shape().alias("shape")
    )


def long_tail_tasks(
    tasks: DataFrame, executors: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return tasks far slower than their stage's median, with their host and whether input size is the cause."""
    successful_tasks = get_successful_tasks(tasks)
    hot_keys = find_oversized_keys(successful_tasks, STAGE_ATTEMPT_KEY)
    median = col("median_duration_ms")
    skewed_stages = build_task_profile(tasks, hot=hot_keys).filter(
        (median > 0) & thresholds.is_skewed("duration_ms")
    )
    candidates = successful_tasks.select(
        *STAGE_ATTEMPT_KEY,
        "task_id",
        "partition_id",
        "executor_id",
        "duration_ms",
        "read_bytes",
    )
    with_profile = salted_join(
        candidates, skewed_stages, STAGE_ATTEMPT_KEY, "inner", hot=hot_keys
    )
    slow_tasks = with_profile.filter(col("duration_ms") >= median * thresholds.skew)
    return slow_tasks.join(
        executors.select(*EXECUTOR_KEY, "host"), EXECUTOR_KEY, "left"
    ).select(
        "app_id",
        "task_id",
        "stage_id",
        "stage_attempt",
        "partition_id",
        "host",
        "duration_ms",
        "read_bytes",
        (col("duration_ms") / median).alias("slowdown"),
        when(thresholds.is_outlier(col("read_bytes"), "read_bytes"), "data")
        .otherwise("other")
        .alias("cause"),
    )


def _waiting_ms() -> Column:
    return F.sum(col("gc_ms") + col("fetch_wait_ms"))


def _scale_with_baseline(value: Column, metric: str) -> tuple[Column, Column]:
    """Return the value and the metric's baseline on the same scale.

    The baseline is the median, falling back to the mean when the median is 0 (most tasks are empty).
    In that case both sides are multiplied by the task count to avoid rounding errors at the threshold.
    """
    median = col(f"median_{metric}")
    scaled = when(median != 0, value).otherwise(value * col("tasks").cast("double"))
    return scaled, when(median != 0, median).otherwise(col(f"total_{metric}"))
