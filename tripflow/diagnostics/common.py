"""Join keys and helpers shared by the diagnostic reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    stack,
    struct,
    when,
)

from tripflow.functions.numbers import total
from tripflow.operators.hot_keys import HotKeys, find_oversized_keys
from tripflow.operators.joins import salted_join
from tripflow.operators.ordered import with_lag
from tripflow.sources.datasets import TASK_METRICS

STAGE_KEY = ["app_id", "stage_id"]
STAGE_ATTEMPT_KEY = ["app_id", "stage_id", "stage_attempt"]
EXECUTOR_KEY = ["app_id", "executor_id"]
EXECUTION_KEY = ["app_id", "execution_id"]
SIDES = ("before", "after")

GIB = 1024**3


def elapsed_ms() -> Column:
    """Return the duration of a run, job or stage attempt, or null if its start or end is missing."""
    return col("end_ms") - col("start_ms")


def finish_ms() -> Column:
    """Return the task's finish time."""
    return col("launch_ms") + col("duration_ms")


def succeeded() -> Column:
    """Return true for runs that exited without an error."""
    return col("exit_code") == 0


def get_completed_runs(runs: DataFrame) -> DataFrame:
    """Return completed runs, including failed ones, with their ``duration_ms``."""
    return runs.filter(col("end_ms").isNotNull()).withColumn(
        "duration_ms", elapsed_ms()
    )


def get_successful_tasks(tasks: DataFrame) -> DataFrame:
    """Return successful tasks, filling null metrics with 0 and adding ``read_bytes`` (input plus shuffle read)."""
    successful_tasks = tasks.filter(~col("failed")).fillna(
        0, [name for name in TASK_METRICS if name in tasks.columns]
    )
    return successful_tasks.withColumn(
        "read_bytes", col("input_bytes") + col("shuffle_read_bytes")
    )


def task_counts() -> list[Column]:
    """Return the ``tasks`` and ``failed_tasks`` aggregates."""
    return [count("*").alias("tasks"), count_if("failed").alias("failed_tasks")]


def totals(*metrics: str) -> list[Column]:
    """Return a sum aggregate for each metric, keeping its name and treating null as 0."""
    return [total(metric).alias(metric) for metric in metrics]


def left_join_fill_zero(df: DataFrame, metrics: DataFrame, on: list[str]) -> DataFrame:
    """Left-join counts and sums, filling them with 0 for unmatched rows."""
    return df.join(metrics, on, "left").fillna(
        0, [name for name in metrics.columns if name not in on]
    )


def find_large_runs(df: DataFrame) -> HotKeys:
    """Find applications with too many rows in ``df`` for a single task."""
    return find_oversized_keys(df, ["app_id"])


def salted_join_by_app(
    df: DataFrame, per_run_df: DataFrame, large_runs: HotKeys, how: str = "inner"
) -> DataFrame:
    """Join on ``app_id``, salting the hot keys from :func:`find_large_runs` to spread their rows across tasks."""
    return salted_join(df, per_run_df, ["app_id"], how, hot=large_runs)


def map_stages_to_jobs(jobs: DataFrame, *job_columns: str) -> DataFrame:
    """Map each stage to its owning job, including that job's ``job_columns``.

    Later jobs list a stage again when they reuse its output, so the owner is the first job that lists it.
    """
    job_stages = jobs.select(
        "app_id",
        "job_id",
        *job_columns,
        explode(array_compact("stage_ids")).alias("stage_id")
    )
    owner_columns = [min_by(name, "job_id").alias(name) for name in job_columns]
    return job_stages.groupBy(*STAGE_KEY).agg(
        *owner_columns, F.min("job_id").alias("job_id")
    )


def with_previous_run(runs: DataFrame, *columns: str) -> DataFrame:
    """Add ``previous``, a struct of the prior same-name run's ``app_id`` and ``columns``; drop runs without one."""
    lagged_runs = with_lag(
        runs, ["name"], ["start_ms", "app_id"], "previous", struct("app_id", *columns)
    )
    return lagged_runs.filter(col("previous").isNotNull())


def join_rows_to_run_pairs(
    pairs: DataFrame, df: DataFrame, large_runs: HotKeys
) -> DataFrame:
    """Join each run's rows to the one or two pairs from :func:`with_previous_run` that include the run.

    Pairs are keyed by ``app_id`` and ``previous_app_id``; ``is_later`` indicates which run a row came from.
    This produces both sides of every comparison in a single pass over ``df``.
    """
    pair_ids = pairs.select("app_id", "previous.app_id").toDF(
        "later_app_id", "previous_app_id"
    )
    sides = stack(lit(2), "previous_app_id", lit(False), "later_app_id", lit(True))
    pair_members = pair_ids.select("*", sides.alias("app_id", "is_later"))
    return (
        salted_join_by_app(df, pair_members, large_runs)
        .drop("app_id")
        .withColumnRenamed("later_app_id", "app_id")
    )


def value_for_side(side: str, column: str) -> Column:
    """Aggregate :func:`join_rows_to_run_pairs` rows to the ``before`` or ``after`` run's value, or null if absent."""
    return F.max(when(col("is_later") == (side == "after"), col(column)))
