"""Root cause rules for slow runs, and the evidence that supports each.

The expressions expect one row per slow run, with its totals, the ``previous`` run's totals, and the task
profile, executors and plan of its longest stage attempt.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_max,
    coalesce,
    col,
    format_string,
    greatest,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from tripflow.diagnostics.parallelism import PARTITIONS_PER_CORE, WIDE_SHUFFLE
from tripflow.diagnostics.runs import growth_ratio
from tripflow.diagnostics.shapes import Thresholds, skew_ratio
from tripflow.functions.numbers import safe_divide


@dataclass(frozen=True)
class RootCauseRule:
    """A candidate root cause of a slow run, with a single ``change`` to test it.

    ``sign`` is the required primary evidence and sets the base score to ``weight``. Each match in ``support``,
    which is evidence from a different source, adds one. Specific causes have higher weights than general ones.
    """

    name: str
    weight: float
    sign: Column
    support: Sequence[Column]
    change: str

    def assess(self) -> Column:
        """Return the rule's score, evidence and proposed change for a run, or null if ``sign`` is null."""
        evidence = array_compact(array(self.sign, *self.support))
        assessment = struct(
            (size(evidence) - 1 + float(self.weight)).alias("score"),
            lit(self.name).alias("cause"),
            when(size(evidence) > 1, "corroborated")
            .otherwise("suspected")
            .alias("confidence"),
            array_join(evidence, "; ").alias("evidence"),
            lit(self.change).alias("change_to_test"),
        )
        return when(self.sign.isNotNull(), assessment)


def select_top_cause(thresholds: Thresholds) -> Column:
    """Return the assessment with the highest score."""
    return array_max(
        array(
            *[
                rule.assess()
                for rule in (*_build_stage_rules(thresholds), *_build_run_rules())
            ]
        )
    )


def _evidence_when(condition: Column, template: str, *values: Column | str) -> Column:
    """Return a formatted evidence message when ``condition`` is true, otherwise null."""
    return when(condition, format_string(template, *values))


def _input_growth_evidence() -> Column:
    return _evidence_when(
        growth_ratio("input_bytes") >= 1.5,
        "input grew %.1f times",
        growth_ratio("input_bytes"),
    )


def _stage_duration_percent() -> Column:
    return safe_divide(col("wall_ms"), col("duration_ms")) * 100


def _is_stage_significant() -> Column:
    """Check whether the longest stage could explain the slowdown: it must last at least 25% of the added time."""
    return col("wall_ms") * 4 >= col("duration_ms") - col("previous.duration_ms")


def _build_stage_rules(thresholds: Thresholds) -> list[RootCauseRule]:
    """Build the rules based on the longest stage's task metrics."""

    def stage_evidence(
        condition: Column, template: str, *values: Column | str
    ) -> Column:
        return _evidence_when(_is_stage_significant() & condition, template, *values)

    shape = col("shape")
    spill_ratio = col("spilling_share")
    wait_ratio = col("waiting_share")
    isolated_pressure = stage_evidence(
        col("extent") == "one",
        "only executor %s is under pressure",
        "suspect_executor_id",
    )
    global_pressure = stage_evidence(
        col("extent") == "all", "all %d executors are under pressure", "executors"
    )
    skew_args = (
        "partition %d read %.0f times a typical one",
        "fullest_partition",
        skew_ratio("read_bytes"),
    )
    straggler = stage_evidence(
        shape == "straggler",
        "a task on %s took %.0f times the usual without more input",
        coalesce("host", "slowest_executor_id"),
        skew_ratio("duration_ms"),
    )
    is_same_executor = straggler.isNotNull() & (
        col("suspect_executor_id") == col("slowest_executor_id")
    )
    is_spilling = spill_ratio >= thresholds.spilling_share
    spill_args = (spill_ratio * 100, "tasks")
    reads_shuffle = col("shuffled_bytes") > 0
    is_underpartitioned = col("tasks") < greatest(
        lit(WIDE_SHUFFLE), col("cores") * PARTITIONS_PER_CORE
    )
    return [
        RootCauseRule(
            "data_skew",
            weight=4,
            sign=stage_evidence(shape == "data_skew", *skew_args),
            support=[
                _evidence_when(col("merge_joins") > 0, "its plan has a sort-merge join")
            ],
            change="Salt the hot key, or turn on spark.sql.adaptive.skewJoin.enabled",
        ),
        RootCauseRule(
            "narrow_shuffle",
            weight=3,
            sign=stage_evidence(
                is_spilling & reads_shuffle & is_underpartitioned,
                "%.0f%% of only %d shuffle tasks spill",
                *spill_args,
            ),
            support=[_input_growth_evidence(), global_pressure],
            change=f"Raise spark.sql.shuffle.partitions to {PARTITIONS_PER_CORE} per core and at least {WIDE_SHUFFLE}",
        ),
        RootCauseRule(
            "spill_in_wide_shuffle",
            weight=3,
            sign=stage_evidence(
                is_spilling & reads_shuffle & ~is_underpartitioned,
                "%.0f%% of as many as %d shuffle tasks spill",
                *spill_args,
            ),
            support=[_input_growth_evidence(), global_pressure],
            change="Give each executor core more memory",
        ),
        RootCauseRule(
            "spill_without_shuffle",
            weight=3,
            sign=stage_evidence(
                is_spilling & ~reads_shuffle,
                "%.0f%% of %d tasks spill without reading a shuffle",
                *spill_args,
            ),
            support=[_input_growth_evidence(), global_pressure],
            change="Lower spark.sql.files.maxPartitionBytes, so that each task reads less",
        ),
        RootCauseRule(
            "serial_stage",
            weight=3,
            sign=stage_evidence(
                shape == "serial",
                "one task takes %.0f%% of the run",
                _stage_duration_percent(),
            ),
            support=[
                _evidence_when(col("cores") > 1, "%d cores stand by", "cores"),
                _evidence_when(
                    array_contains("scopes", "Coalesce"), "the stage is coalesced"
                ),
            ],
            change="Repartition to at least 64 tasks instead of coalescing to one",
        ),
        RootCauseRule(
            "unhealthy_executor",
            weight=3,
            sign=coalesce(straggler, isolated_pressure),
            support=[when(is_same_executor, isolated_pressure)],
            change="Exclude the executor's host, or turn on spark.speculation",
        ),
        RootCauseRule(
            "gc_or_fetch_wait",
            weight=2.5,
            sign=stage_evidence(
                wait_ratio >= thresholds.waiting_share,
                "%.0f%% of task time is GC or fetch wait",
                wait_ratio * 100,
            ),
            support=[global_pressure],
            change="Give each executor core more memory",
        ),
    ]


def _build_run_rules() -> list[RootCauseRule]:
    """Build the rules that compare the whole run with the previous run."""
    cores = col("cores")
    shuffle_growth = growth_ratio("shuffle_write_bytes")
    task_time_growth = growth_ratio("task_ms")
    failed_time_percent = (
        zeroifnull(safe_divide(col("failed_ms"), col("task_ms"))) * 100
    )
    failure_args = (
        "%d stage attempts failed and %.0f%% of task time was lost",
        "failed_attempts",
        failed_time_percent,
    )
    has_more_small_joins = col("small_merge_joins") > col("previous.small_merge_joins")
    return [
        RootCauseRule(
            "missed_broadcast",
            weight=3.5,
            sign=_evidence_when(
                has_more_small_joins, "a new sort-merge join has a small side"
            ),
            support=[
                _evidence_when(
                    shuffle_growth >= 2, "shuffle grew %.1f times", shuffle_growth
                )
            ],
            change="Broadcast the small side, or restore spark.sql.autoBroadcastJoinThreshold",
        ),
        RootCauseRule(
            "retries",
            weight=2,
            sign=_evidence_when(
                (failed_time_percent >= 10) | (col("failed_attempts") > 0),
                *failure_args,
            ),
            support=[
                _evidence_when(
                    col("lost_tasks") > 0,
                    "%d tasks were lost with their executor",
                    "lost_tasks",
                )
            ],
            change="Remove the most frequent failure reason and rerun otherwise unchanged",
        ),
        RootCauseRule(
            "fewer_cores",
            weight=2,
            sign=_evidence_when(
                (cores > 0) & (growth_ratio("cores") <= 0.5),
                "cores fell from %d to %d",
                "previous.cores",
                cores,
            ),
            support=[
                _evidence_when(col("tasks") > cores, "%d tasks queue for them", "tasks")
            ],
            change="Rerun with the earlier number of executors",
        ),
        RootCauseRule(
            "data_growth",
            weight=1.75,
            sign=_input_growth_evidence(),
            support=[
                _evidence_when(col("shape") == "balanced", "the tasks are balanced")
            ],
            change="Rerun on the earlier input range; if that is fast, add cores in proportion",
        ),
        RootCauseRule(
            "time_outside_tasks",
            weight=1,
            sign=_evidence_when(
                task_time_growth < 1.25,
                "task time is %.1f times that of the previous run",
                task_time_growth,
            ),
            support=[
                _evidence_when(
                    ~_is_stage_significant(),
                    "the longest stage takes only %.0f%% of the run",
                    _stage_duration_percent(),
                )
            ],
            change="Time the steps between jobs: start-up, file listing and planning",
        ),
        RootCauseRule(
            "undetermined",
            weight=0,
            sign=lit("no clue stands out"),
            support=[],
            change="Rerun unchanged to see whether the slowdown repeats",
        ),
    ]
