"""Run-level summaries and change detection. A workload is the set of runs with the same name."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    max_by,
    posexplode,
    size,
    when,
)

from tripflow.diagnostics.common import (
    elapsed_ms,
    get_completed_runs,
    left_join_fill_zero,
    task_counts,
    totals,
    with_previous_run,
)
from tripflow.functions.numbers import safe_divide
from tripflow.operators.hot_keys import find_oversized_keys
from tripflow.operators.joins import salted_join
from tripflow.operators.quantiles import aggregate_with_quantiles

SLOWDOWN_FACTOR = 2


def run_overview(runs: DataFrame, jobs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return every run with its status, duration, job and task counts, and data volumes."""
    final_status = when(col("exit_code") != 0, "failed").otherwise("completed")
    status = when(col("end_ms").isNull(), "unfinished").otherwise(final_status)
    run_info = runs.select(
        "app_id", "name", status.alias("status"), elapsed_ms().alias("duration_ms")
    )
    job_counts = jobs.groupBy("app_id").agg(count("*").alias("jobs"))
    volumes = totals(
        "input_bytes", "shuffle_write_bytes", "disk_spill_bytes", "output_rows"
    )
    task_stats = tasks.groupBy("app_id").agg(*task_counts(), *volumes)
    return left_join_fill_zero(
        left_join_fill_zero(run_info, job_counts, ["app_id"]), task_stats, ["app_id"]
    )


def run_regressions(
    runs: DataFrame, tasks: DataFrame, factor: float = SLOWDOWN_FACTOR
) -> DataFrame:
    """Compare each completed run's duration and input with the previous run, using ``factor`` as the threshold."""
    run_metrics = left_join_fill_zero(
        get_completed_runs(runs),
        tasks.groupBy("app_id").agg(*totals("input_bytes")),
        ["app_id"],
    )
    comparisons = with_previous_run(
        run_metrics.drop("settings"), "duration_ms", "input_bytes"
    ).select(
        "app_id",
        "name",
        col("previous.app_id").alias("previous_app_id"),
        "duration_ms",
        "input_bytes",
        growth_ratio("duration_ms").alias("duration_ratio"),
        growth_ratio("input_bytes").alias("input_ratio"),
    )
    is_slower = col("duration_ratio") >= factor
    has_more_input = col("input_ratio") >= factor
    verdict = (
        when(is_slower & has_more_input, "slower_with_more_input")
        .when(is_slower, "slower")
        .otherwise("steady")
    )
    return comparisons.withColumn("verdict", verdict)


def growth_ratio(metric: str) -> Column:
    """Divide a run's metric by the previous run's; return null unless the previous value is positive."""
    return safe_divide(col(metric), col(f"previous.{metric}"))


def detect_duration_anomalies(
    runs: DataFrame, min_runs: int = 4, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Flag each workload's duration outliers as ``slow`` or ``fast`` using the interquartile range (IQR) rule."""
    durations = get_completed_runs(runs).select("app_id", "name", "duration_ms")
    hot_keys = find_oversized_keys(durations, ["name"])
    quartiles = {"q1_ms": 0.25, "median_ms": 0.5, "q3_ms": 0.75}
    workload_stats = aggregate_with_quantiles(
        durations, ["name"], {"duration_ms": quartiles}, {"runs": count("*")}, hot_keys
    )
    with_stats = salted_join(
        durations,
        workload_stats.filter(col("runs") >= min_runs),
        ["name"],
        "inner",
        hot=hot_keys,
    )
    duration = col("duration_ms")
    q1 = col("q1_ms")
    q3 = col("q3_ms")
    margin = (q3 - q1) * iqr_multiplier
    anomaly = (
        when(duration - q3 > margin, "slow")
        .when(q1 - duration > margin, "fast")
        .otherwise("none")
    )
    return with_stats.select(*durations.columns, *quartiles, anomaly.alias("anomaly"))


def find_setting_changes(runs: DataFrame) -> DataFrame:
    """Return the settings that differ from the workload's previous run, with the number of changes per run."""
    run_settings = runs.select(
        "app_id", "name", "start_ms", coalesce("settings", array()).alias("settings")
    )
    changed_runs = with_previous_run(run_settings, "settings").filter(
        col("settings") != col("previous.settings")
    )
    entries = changed_runs.select(
        "name",
        "app_id",
        col("previous.app_id").alias("previous_app_id"),
        size("previous.settings").alias("earlier_entries"),
        concat("previous.settings", "settings").alias("entries"),
    ).select("*", posexplode("entries").alias("position", "entry"))
    is_new = col("position") >= col("earlier_entries")

    def last_value(condition: Column) -> Column:
        return max_by("entry.setting_value", when(condition, col("position")))

    # Including name in the keys lets the aggregation and window reuse the shuffle from with_previous_run.
    run_key = ("name", "app_id")
    settings = entries.groupBy(*run_key, "previous_app_id", "entry.setting").agg(
        last_value(~is_new).alias("previous_value"),
        last_value(is_new).alias("new_value"),
    )
    changes = settings.filter(
        col("setting").isNotNull() & ~col("previous_value").eqNullSafe(col("new_value"))
    )
    return changes.withColumn(
        "changed_settings", count("*").over(Window.partitionBy(*run_key))
    ).drop("name")
