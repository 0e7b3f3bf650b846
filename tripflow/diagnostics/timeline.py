"""How many tasks an application had running, moment by moment.

A task is a step up at its launch and a step down at its finish. The level is the running sum of the
steps, and it is computed in two tiers: within slices of time, which hold at most one step per
millisecond, and then over one summary row per slice. Neither grows with the number of tasks, so one
huge application cannot overload a task.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    stack,
    when,
)

from tripflow.diagnostics.common import get_completed_runs, finish_ms
from tripflow.functions.numbers import total
from tripflow.functions.times import floor_ms
from tripflow.operators.filters import union_all

SLICE_MS = 10_000
SLICE_KEY = ["app_id", "slice_ms"]


def build_concurrency_timeline(tasks: DataFrame, slice_ms: int = SLICE_MS) -> DataFrame:
    """Per application and slice with any running task: the tasks seen, their busy time, and the peak."""
    instants = _compute_slice_concurrency(_get_task_deltas(tasks), slice_ms)
    at_opening = col("at_ms") == col("slice_ms")
    slices = instants.groupBy(*SLICE_KEY).agg(
        F.sum("step").alias("net"),
        F.sum(when(at_opening, col("step")).otherwise(col("rises"))).alias("joined"),
        F.sum(col("step") * (col("slice_ms") + slice_ms - col("at_ms"))).alias(
            "added_ms"
        ),
        greatest(F.max("level"), when(~bool_or(at_opening), 0)).alias("peak"),
    )
    slices = slices.withColumns(
        {
            "carried": _concurrency_at_slice_start(),
            "next_slice_ms": lead("slice_ms").over(_slice_window()),
        }
    )

    # Tasks that outlast a slice also fill the slices up to the next step.
    carried = col("carried")
    closing = col("carried") + col("net")
    last_ms = when(closing > 0, col("next_slice_ms") - slice_ms).otherwise(
        col("slice_ms")
    )
    covered = slices.withColumn(
        "slice_start_ms", explode(sequence("slice_ms", last_ms, lit(slice_ms)))
    )
    has_steps = col("slice_start_ms") == col("slice_ms")
    timeline = covered.select(
        "app_id",
        "slice_start_ms",
        when(has_steps, carried + col("joined")).otherwise(closing).alias("tasks"),
        when(has_steps, carried * slice_ms + col("added_ms"))
        .otherwise(closing * slice_ms)
        .alias("busy_ms"),
        when(has_steps, carried + col("peak")).otherwise(closing).alias("peak_tasks"),
    )
    return timeline.filter(col("tasks") > 0)


def compute_idle_and_serial_time(
    runs: DataFrame, tasks: DataFrame, slice_ms: int = SLICE_MS
) -> DataFrame:
    """Split each run's wall time into time with no task, one task and several, and find the longest pause.

    Time outside the run is ruled out by treating it as if two more tasks were running. Since the level
    is never negative, only a slice's lowest level can be idle, and only that or the next can be serial.
    """
    timed = get_completed_runs(runs).filter(col("duration_ms") > 0)
    outside = 2
    steps = union_all(
        [
            _get_task_deltas(tasks),
            _intervals_to_deltas(timed, "start_ms", "end_ms", -outside),
        ]
    )
    instants = _compute_slice_concurrency(steps, slice_ms)
    in_slice = Window.partitionBy(*SLICE_KEY)
    stretches = instants.withColumns(
        {
            "length_ms": lead("at_ms").over(in_slice.orderBy("at_ms")) - col("at_ms"),
            "above_lowest": col("level") - F.min("level").over(in_slice),
        }
    )
    at_lowest, one_above = (
        when(col("above_lowest") == height, col("length_ms")) for height in (0, 1)
    )
    slices = stretches.groupBy(*SLICE_KEY).agg(
        F.sum("step").alias("net"),
        F.min("level").alias("lowest"),
        F.sum(at_lowest).alias("at_lowest_ms"),
        F.max(at_lowest).alias("longest_at_lowest_ms"),
        F.sum(one_above).alias("one_above_ms"),
        F.min("at_ms").alias("first_ms"),
        F.max("at_ms").alias("last_ms"),
    )
    gap = lead("first_ms").over(_slice_window()) - col("last_ms")
    slices = slices.withColumns(
        {"carried": _concurrency_at_slice_start() + outside, "gap_ms": gap}
    )

    def time_at(level: int, offset: str, length: str) -> Column:
        return when(col("carried") + col(offset) == level, col(length))

    pauses = greatest(
        time_at(0, "lowest", "longest_at_lowest_ms"),
        time_at(0, "net", "gap_ms"),
        lit(0),
    )
    times = slices.groupBy("app_id").agg(
        (
            total(time_at(0, "lowest", "at_lowest_ms"))
            + total(time_at(0, "net", "gap_ms"))
        ).alias("idle_ms"),
        (
            total(time_at(0, "lowest", "one_above_ms"))
            + total(time_at(1, "lowest", "at_lowest_ms"))
            + total(time_at(1, "net", "gap_ms"))
        ).alias("serial_ms"),
        F.max(pauses).alias("longest_idle_ms"),
    )
    parallel = (col("duration_ms") - col("idle_ms") - col("serial_ms")).alias(
        "parallel_ms"
    )
    shares = ("idle_ms", "serial_ms", parallel)
    return timed.join(times, "app_id").select(
        "app_id", "duration_ms", *shares, "longest_idle_ms"
    )


def _intervals_to_deltas(
    intervals: DataFrame, start: Column | str, end: Column | str, height: int
) -> DataFrame:
    up_and_down = stack(lit(2), start, lit(height), end, lit(-height))
    return intervals.select("app_id", up_and_down.alias("at_ms", "step"))


def _get_task_deltas(tasks: DataFrame) -> DataFrame:
    return _intervals_to_deltas(
        tasks.filter(col("duration_ms") > 0), "launch_ms", finish_ms(), 1
    )


def _compute_slice_concurrency(steps: DataFrame, slice_ms: int) -> DataFrame:
    """One row per instant: its net ``step``, its ``rises``, and the ``level`` relative to its slice's opening."""
    rises = count_if(col("step") > 0).alias("rises")
    instants = steps.groupBy("app_id", "at_ms").agg(rises, F.sum("step").alias("step"))
    sliced = instants.withColumn("slice_ms", floor_ms("at_ms", slice_ms))
    return sliced.withColumn(
        "level", F.sum("step").over(Window.partitionBy(*SLICE_KEY).orderBy("at_ms"))
    )


def _slice_window() -> WindowSpec:
    return Window.partitionBy("app_id").orderBy("slice_ms")


def _concurrency_at_slice_start() -> Column:
    """The level that a slice takes over from all earlier ones."""
    return F.sum("net").over(_slice_window()) - col("net")
