"""Compare run metrics before and after a change."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from tripflow.diagnostics.common import (
    GIB,
    SIDES,
    STAGE_KEY,
    get_completed_runs,
    finish_ms,
    left_join_fill_zero,
    salted_join_by_app,
    find_large_runs,
    value_for_side,
    join_rows_to_run_pairs,
    map_stages_to_jobs,
    succeeded,
    get_successful_tasks,
    totals,
    with_previous_run,
)
from tripflow.diagnostics.shapes import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    skew_ratio,
    build_task_profile,
)
from tripflow.functions.columns import alias_columns
from tripflow.functions.numbers import safe_divide, total
from tripflow.operators.hot_keys import find_oversized_keys
from tripflow.operators.joins import prefilter_by_keys, salted_join
from tripflow.operators.ordered import with_row_number
from tripflow.runtime import materialize
from tripflow.sources.tables import lookup_table

# Fix targets: the required speedup per fix type, the minimum spill worth fixing, and the minimum writer count.
SPILL_SPEEDUP = 2
SHUFFLE_SPEEDUP = 3
WRITE_SPEEDUP = 5
HEAVY_SPILL_BYTES = 2 * GIB
MIN_PARALLEL_WRITERS = 64

# Maps each fix type to the metric it should change and the duration it should reduce.
TARGET_MEASURES = {
    "spill": ("disk_spill_bytes", "duration_ms"),
    "skew": ("worst_skew", "longest_task_ms"),
    "shuffle": ("shuffle_write_bytes", "shuffle_ms"),
    "write": ("writers", "write_ms"),
}


def compare_by_stage(runs: DataFrame, jobs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Compare each successful run with the previous one, stage by stage.

    Stage IDs change between runs, so stages are matched by job description and by position among
    the stages with that description.
    """
    return _compare_pairs(
        with_previous_run(runs.filter(succeeded()).drop("settings")), jobs, tasks
    )


def compare_two_runs(
    jobs: DataFrame, tasks: DataFrame, before: str, after: str
) -> DataFrame:
    """Compare any two applications as in :func:`compare_by_stage`, reading only their rows."""
    previous = struct(lit(before).alias("app_id")).alias("previous")
    pair = tasks.sparkSession.range(1, numPartitions=1).select(
        lit(after).alias("app_id"), previous
    )
    in_pair = col("app_id").isin(before, after)
    return _compare_pairs(pair, jobs.filter(in_pair), tasks.filter(in_pair))


def _compare_pairs(
    run_pairs: DataFrame, jobs: DataFrame, tasks: DataFrame
) -> DataFrame:
    metrics = {
        "tasks": count("*"),
        "span_ms": F.max(finish_ms()) - F.min("launch_ms"),
        "max_task_ms": F.max("duration_ms"),
        "shuffle_bytes": total("shuffle_read_bytes"),
        "spill_bytes": total("disk_spill_bytes"),
    }
    stage_metrics = tasks.groupBy(*STAGE_KEY).agg(*alias_columns(metrics))
    stages = materialize(
        stage_metrics.join(map_stages_to_jobs(jobs, "description"), STAGE_KEY, "left")
    )
    large_runs = find_large_runs(stages)
    numbered_stages = with_row_number(
        stages,
        ["app_id", "description"],
        ["stage_id"],
        "stage_position",
        split=bool(large_runs),
    )
    run_pair_stages = join_rows_to_run_pairs(run_pairs, numbered_stages, large_runs)
    stage_pairs = run_pair_stages.groupBy(
        "app_id",
        col("previous_app_id").alias("before_app_id"),
        "description",
        col("stage_position").cast("int").alias("stage_position"),
    )
    return stage_pairs.agg(
        *[
            value_for_side(side, name).alias(f"{side}_{name}")
            for name in metrics
            for side in SIDES
        ]
    )


def evaluate_fixes(runs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Check whether each successful rerun met the spill, shuffle and serial-write targets and kept its row count."""
    run_metrics = _aggregate_run_metrics(tasks)
    runs_with_metrics = left_join_fill_zero(
        _get_successful_runs(runs), run_metrics, ["app_id"]
    )
    target_checks = _build_target_checks(DEFAULT_THRESHOLDS)
    return with_previous_run(
        runs_with_metrics, "duration_ms", *run_metrics.drop("app_id").columns
    ).select(
        "app_id",
        _previous_value("app_id").alias("before_app_id"),
        *[
            target_checks[target].alias(f"{target}_target")
            for target in ("spill", "shuffle", "write")
        ],
        _has_same_row_count(),
    )


def evaluate_run_pairs(
    pairs: DataFrame,
    runs: DataFrame,
    tasks: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Evaluate (``before_app_id``, ``app_id``) pairs against the four fix targets, regardless of run name or order.

    Return one row per pair of completed runs and target, with both runs' :data:`TARGET_MEASURES`, whether the target
    is ``met``, and whether output row counts match (``same_rows``). Only these runs' successful tasks are measured.
    """
    pairs = materialize(pairs.select("before_app_id", "app_id").distinct())
    pair_tasks = prefilter_by_keys(
        tasks, pairs.select(explode(array(*pairs.columns)).alias("app_id")), ["app_id"]
    )
    skew_metrics = (
        build_task_profile(pair_tasks)
        .groupBy("app_id")
        .agg(
            F.max(greatest(skew_ratio("duration_ms"), skew_ratio("read_bytes"))).alias(
                "worst_skew"
            ),
            F.max("max_duration_ms").alias("longest_task_ms"),
        )
    )
    durations = get_completed_runs(runs).select("app_id", "duration_ms")
    run_metrics = materialize(
        left_join_fill_zero(
            durations,
            _aggregate_run_metrics(pair_tasks).join(skew_metrics, "app_id"),
            ["app_id"],
        )
    )
    baselines = pairs.toDF("app_id", "after")
    baselines = salted_join_by_app(
        baselines,
        run_metrics.select("app_id", struct("*").alias("previous")),
        find_large_runs(baselines),
    )
    paired_metrics = salted_join_by_app(
        baselines.select(col("after").alias("app_id"), "previous"),
        run_metrics,
        find_large_runs(pairs),
    )

    def build_target_result(target: str, is_met: Column) -> Column:
        value_column, time_column = TARGET_MEASURES[target]
        values = {
            "before_value": _previous_value(value_column).cast("double"),
            "after_value": col(value_column).cast("double"),
        }
        times = {
            "before_ms": _previous_value(time_column),
            "after_ms": col(time_column),
        }
        return struct(
            *alias_columns({"target": lit(target), **values, **times, "met": is_met})
        )

    target_results = inline(
        array(
            *[
                build_target_result(*check)
                for check in _build_target_checks(thresholds).items()
            ]
        )
    )
    return paired_metrics.select(
        _previous_value("app_id").alias("before_app_id"),
        "app_id",
        target_results,
        _has_same_row_count(),
    )


def evaluate_two_runs(
    runs: DataFrame, tasks: DataFrame, before: str, after: str
) -> DataFrame:
    """Evaluate any two applications as in :func:`evaluate_run_pairs`, reading only their rows."""
    pair = lookup_table(
        runs.sparkSession, [(before, after)], ["before_app_id", "app_id"]
    )
    in_pair = col("app_id").isin(before, after)
    return evaluate_run_pairs(pair, runs.filter(in_pair), tasks.filter(in_pair))


def pair_with_longest_run(runs: DataFrame) -> DataFrame:
    """Pair each workload's successful runs with its longest one (``before_app_id``), breaking ties by lowest ID."""
    successful_runs = _get_successful_runs(runs).select("name", "app_id", "duration_ms")
    longest_run_id = F.min(struct(-col("duration_ms"), "app_id"))["app_id"].alias(
        "before_app_id"
    )
    pairs = salted_join(
        successful_runs,
        successful_runs.groupBy("name").agg(longest_run_id),
        ["name"],
        hot=find_oversized_keys(successful_runs, ["name"]),
    )
    return pairs.filter(col("app_id") != col("before_app_id")).select(
        "before_app_id", "app_id"
    )


def evaluate_skew_fixes(
    runs: DataFrame, tasks: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """For each successful run following one with data skew, report the speedup and whether the skew was removed."""
    is_skewed = thresholds.shape() == "data_skew"
    skew_metrics = (
        build_task_profile(tasks, thresholds)
        .groupBy("app_id")
        .agg(
            count_if(is_skewed).alias("skewed_stages"),
            F.max(skew_ratio("read_bytes")).alias("worst_data_ratio"),
            F.max("max_duration_ms").alias("longest_task_ms"),
        )
    )
    metric_columns = skew_metrics.drop("app_id").columns
    runs_with_metrics = materialize(
        _get_successful_runs(runs).join(skew_metrics, "app_id")
    )
    pairs = with_previous_run(runs_with_metrics, "duration_ms", *metric_columns).filter(
        _previous_value("skewed_stages") > 0
    )
    return pairs.select(
        "app_id",
        _previous_value("app_id").alias("before_app_id"),
        *[column for name in metric_columns for column in _before_and_after(name)],
        safe_divide(_previous_value("duration_ms"), col("duration_ms")).alias(
            "speedup"
        ),
        (col("skewed_stages") == 0).alias("skew_removed"),
    )


def _aggregate_run_metrics(tasks: DataFrame) -> DataFrame:
    has_output = col("output_rows") > 0
    return (
        get_successful_tasks(tasks)
        .groupBy("app_id")
        .agg(
            *totals("disk_spill_bytes", "shuffle_write_bytes", "output_rows"),
            total(when(col("shuffle_read_bytes") > 0, col("duration_ms"))).alias(
                "shuffle_ms"
            ),
            count_if(has_output).alias("writers"),
            (
                F.max(when(has_output, finish_ms()))
                - F.min(when(has_output, col("launch_ms")))
            ).alias("write_ms"),
        )
    )


def _build_target_checks(thresholds: Thresholds) -> dict[str, Column]:
    """Build a success predicate for each fix type, comparing a run's metrics with those in its ``previous`` struct."""

    def has_decreased(metric: str) -> Column:
        return col(metric) < _previous_value(metric)

    def meets_speedup(metric: str, factor: int) -> Column:
        return _previous_value(metric) >= col(metric) * factor

    had_heavy_spill = _previous_value("disk_spill_bytes") >= HEAVY_SPILL_BYTES
    is_write_parallelized = (_previous_value("writers") == 1) & (
        col("writers") >= MIN_PARALLEL_WRITERS
    )
    return {
        "spill": had_heavy_spill
        & has_decreased("disk_spill_bytes")
        & meets_speedup("duration_ms", SPILL_SPEEDUP),
        "skew": (_previous_value("worst_skew") >= thresholds.skew)
        & (col("worst_skew") < thresholds.skew),
        "shuffle": has_decreased("shuffle_write_bytes")
        & meets_speedup("shuffle_ms", SHUFFLE_SPEEDUP),
        "write": is_write_parallelized & meets_speedup("write_ms", WRITE_SPEEDUP),
    }


def _has_same_row_count() -> Column:
    return (col("output_rows") == _previous_value("output_rows")).alias("same_rows")


def _get_successful_runs(runs: DataFrame) -> DataFrame:
    return get_completed_runs(runs).filter(succeeded()).drop("settings")


def _previous_value(name: str) -> Column:
    return col(f"previous.{name}")


def _before_and_after(metric: str) -> tuple[Column, Column]:
    return _previous_value(metric).alias(f"before_{metric}"), col(metric).alias(
        f"after_{metric}"
    )
