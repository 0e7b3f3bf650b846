"""Cluster capacity usage while each run was active.

Metrics come from running sums over a single timeline, evaluated at each run's start and end. This avoids joining
each run to the runs and executors that overlap it, regardless of concurrency.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, stack, when, zeroifnull

from tripflow.diagnostics.common import elapsed_ms, salted_join_by_app, find_large_runs
from tripflow.functions.columns import alias_columns
from tripflow.functions.numbers import total
from tripflow.operators.filters import union_all
from tripflow.operators.hot_keys import find_oversized_keys
from tripflow.operators.joins import salted_join
from tripflow.operators.ordered import with_running_sums
from tripflow.operators.ranges import range_maxima
from tripflow.runtime import materialize

# Summing cores * timestamp over the full history would overflow a long and lose precision in a double.
EXACT_DECIMAL_TYPE = "decimal(38,0)"


def compute_capacity_usage(runs: DataFrame, executors: DataFrame) -> DataFrame:
    """Compute overlapping run counts and core usage for each run with a positive duration.

    Intervals are half-open, ``[start, end)``, and executor lifetimes are clipped to their run.
    ``own_cores`` and ``other_cores`` are time-weighted averages; ``peak_cores`` is the cluster maximum during the run.
    """
    active_runs = runs.filter(elapsed_ms() > 0).select(
        "app_id", "name", "start_ms", "end_ms"
    )
    boundary_columns = stack(lit(2), "start_ms", lit(True), "end_ms", lit(False)).alias(
        "at", "is_start"
    )
    boundaries = active_runs.select("app_id", "name", boundary_columns)
    allocations = materialize(_get_core_allocations(active_runs, executors))
    allocated_core_ms = col("cores").cast(EXACT_DECIMAL_TYPE) * (
        col("until") - col("since")
    )
    own_core_ms = zeroifnull("own_ms")
    duration = elapsed_ms()
    return (
        active_runs.join(
            _count_overlapping_runs(boundaries, [], "overlapping_runs"), "app_id"
        )
        .join(_count_overlapping_runs(boundaries, ["name"], "same_name_runs"), "app_id")
        .join(
            allocations.groupBy("app_id").agg(F.sum(allocated_core_ms).alias("own_ms")),
            "app_id",
            "left",
        )
        .join(_aggregate_allocated_cores(boundaries, allocations), "app_id")
        .select(
            "app_id",
            "overlapping_runs",
            "same_name_runs",
            (own_core_ms.cast("double") / duration).alias("own_cores"),
            ((col("core_ms") - own_core_ms).cast("double") / duration).alias(
                "other_cores"
            ),
            "peak_cores",
        )
    )


def _get_core_allocations(active_runs: DataFrame, executors: DataFrame) -> DataFrame:
    """Return each executor's ``cores`` and allocation interval, clipped to its run."""
    run_executors = salted_join_by_app(
        executors.filter(col("cores") > 0), active_runs, find_large_runs(executors)
    )
    interval = {
        "since": greatest("added_ms", "start_ms"),
        "until": least("removed_ms", "end_ms"),
    }
    return run_executors.select("app_id", "cores", *alias_columns(interval)).filter(
        col("since") < col("until")
    )


def _count_overlapping_runs(
    boundaries: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    """Count each run's overlaps: runs started before its end, minus runs ended by its start, minus itself."""
    is_start = col("is_start")
    sums = {"started": is_start.cast("int"), "ended": (~is_start).cast("int")}
    running_counts = with_running_sums(
        boundaries, keys, ["at", "is_start", "app_id"], sums
    )
    signed_count = when(is_start, -col("ended")).otherwise(col("started"))
    return running_counts.groupBy("app_id").agg(
        (F.sum(signed_count) - 1).alias(output_column)
    )


def _aggregate_allocated_cores(
    boundaries: DataFrame, allocations: DataFrame
) -> DataFrame:
    """Compute cluster-wide ``core_ms`` and ``peak_cores`` over each run's interval."""
    core_deltas = allocations.select(
        stack(lit(2), "since", "cores", "until", -col("cores")).alias("at", "step")
    )
    net_deltas = (
        union_all([core_deltas, boundaries.select("at")])
        .groupBy("at")
        .agg(total("step").alias("step"))
    )
    timestamp = col("at").cast(EXACT_DECIMAL_TYPE)
    delta = col("step")
    sums = {"position": lit(1), "value": delta, "moment": delta * timestamp}
    timeline = with_running_sums(materialize(net_deltas), [], ["at"], sums)
    timeline = materialize(
        timeline.withColumn("so_far", col("value") * timestamp - col("moment"))
    )
    boundary_totals = salted_join(
        boundaries, timeline, ["at"], hot=find_oversized_keys(boundaries, ["at"])
    )
    run_ranges = boundary_totals.groupBy(col("app_id").alias("id")).agg(
        F.min("position").alias("first"),
        F.max("position").alias("stop"),
        (F.max("so_far") - F.min("so_far")).alias("core_ms"),
    )
    run_ranges = materialize(run_ranges)
    core_usage = run_ranges.select("id", "core_ms").join(
        range_maxima(run_ranges, timeline), "id"
    )
    return core_usage.toDF("app_id", "core_ms", "peak_cores")
