import pytest

from tests.support import assert_rows_equal, frame
from tripflow.diagnostics.comparison import compare_two_runs, evaluate_fixes
from tripflow.diagnostics.parallelism import stage_parallelism
from tripflow.diagnostics.shapes import (
    Thresholds,
    classify_stages,
    stage_skew,
    task_distribution,
)
from tripflow.diagnostics.stages import rank_stages, stage_pressure
from tripflow.diagnostics.timeline import (
    build_concurrency_timeline,
    compute_idle_and_serial_time,
)
from tripflow.sources.datasets import load_tables

MIB, GIB = 2**20, 2**30
DEFAULT_STAGE_ATTEMPT = {"app_id": "a", "stage_id": 0, "stage_attempt": 0}


def tasks(spark, columns, rows):
    defaults = DEFAULT_STAGE_ATTEMPT | {
        "executor_id": "1",
        "failed": False,
        "launch_ms": 0,
    }
    records = [
        defaults | {"task_id": i, "partition_id": i} | dict(zip(columns, row))
        for i, row in enumerate(rows)
    ]
    return frame(spark, "tasks", records)


def test_uniform_tasks_that_all_spill_are_classified_as_pressure(spark):
    # Duration, shuffle read and disk spill of a deduplication run with too few partitions.
    seconds = (103.1, 92.0, 97.4, 107.2, 102.1, 98.7, 109.6, 103.9)
    read_gb = (1.01, 0.84, 0.92, 1.10, 1.00, 0.95, 1.11, 1.01)
    spilled_gb = (0.93, 0.78, 0.85, 1.01, 0.92, 0.88, 1.02, 0.93)
    metrics = zip(seconds, read_gb, spilled_gb)
    rows = [
        (round(duration * 1e3), round(read * 1e9), round(spill * 1e9))
        for duration, read, spill in metrics
    ]
    tasks_df = tasks(
        spark, ("duration_ms", "shuffle_read_bytes", "disk_spill_bytes"), rows
    )
    assert classify_stages(tasks_df).first().shape == "pressure"
    assert stage_skew(tasks_df).first().time_ratio == pytest.approx(1.07, abs=0.005)
    durations = task_distribution(tasks_df, ["duration_ms"]).drop(
        *DEFAULT_STAGE_ATTEMPT, "metric"
    )
    assert_rows_equal(
        durations, [(8, 8, 92_000, 98_375.0, 102_600.0, 104_725.0, 109_600, 101_750.0)]
    )
    assert_rows_equal(
        stage_pressure(tasks_df).select("disk_spill_bytes", "spilling_share"),
        [(7_320_000_000, 1.0)],
    )
    attempts = frame(
        spark,
        "stages",
        [DEFAULT_STAGE_ATTEMPT | {"num_tasks": 8, "start_ms": 0, "end_ms": 109_700}],
    )
    usage = stage_parallelism(
        attempts, tasks_df, frame(spark, "executors", [("a", "1", "h", 8, 0, None)])
    ).first()
    assert usage.waves == 1 and usage.core_usage == pytest.approx(0.93, abs=0.005)


def test_hot_key_join_is_classified_as_data_skew(spark):
    # Most of the 256 partitions are empty, so the median shuffle read is zero.
    nonempty = {
        75: (118_120, round(3.24 * GIB)),
        96: (15_010, round(222.4 * MIB)),
        143: (11_970, round(112.9 * MIB)),
    }
    tasks_df = tasks(
        spark,
        ("duration_ms", "shuffle_read_bytes"),
        [nonempty.get(i, (153, 0)) for i in range(256)],
    )
    skew = stage_skew(tasks_df).first()
    assert round(skew.time_ratio) == 772 and skew.hot_partition_id == 75
    assert skew.data_ratio == pytest.approx(256 * skew.hot_share)
    assert classify_stages(tasks_df).first().shape == "data_skew"
    assert classify_stages(tasks_df, Thresholds(skew=500)).first().shape == "straggler"


@pytest.mark.parametrize(
    ("rows", "shape"),
    [
        ([(10, 0), (10, 0), (100, 0)], "straggler"),
        ([(10, 0), (10, 0), (99, 0)], "balanced"),
        ([(3, 0)] + [(0, 0)] * 9, "straggler"),
        ([(3, 0)] + [(0, 0)] * 8, "balanced"),
        ([(7, 3), (8, 0)], "pressure"),
        ([(8, 3), (8, 0)], "balanced"),
        ([(0, 0), (0, None)], "balanced"),
    ],
)
def test_classification_at_threshold_boundaries(spark, rows, shape):
    assert (
        classify_stages(tasks(spark, ("duration_ms", "gc_ms"), rows)).first().shape
        == shape
    )


def test_back_to_back_tasks_are_not_concurrent(spark):
    timings = [(5000, 5000), (10000, 25000), (12000, 1000), (70000, 0), (-3, 1)]
    tasks_df = tasks(spark, ("launch_ms", "duration_ms"), timings)
    expected = [
        (-10000, 1, 1, 1),
        (0, 1, 5000, 1),
        (10000, 2, 11000, 2),
        (20000, 1, 10000, 1),
        (30000, 1, 5000, 1),
    ]
    assert_rows_equal(build_concurrency_timeline(tasks_df).drop("app_id"), expected)
    runs = frame(spark, "runs", [("a", "n", 6000, 50000, 0, None)])
    assert_rows_equal(
        compute_idle_and_serial_time(runs, tasks_df),
        [("a", 44000, 15000, 28000, 1000, 15000)],
    )


def test_fix_target_thresholds_are_inclusive(spark):
    runs = frame(
        spark,
        "runs",
        [("slow", "n", 0, 2000, 0, None), ("fast", "n", 5000, 6000, 0, None)],
    )
    columns = (
        "app_id",
        "duration_ms",
        "output_rows",
        "shuffle_read_bytes",
        "shuffle_write_bytes",
        "disk_spill_bytes",
    )
    before = [("slow", 500, 64), ("slow", 300, 0, 1, 2, 2 * GIB)]
    after = [("fast", 100, 1)] * 64 + [("fast", 100, 0, 1, 1, 0)]
    assert_rows_equal(
        evaluate_fixes(runs, tasks(spark, columns, before + after)),
        [("fast", "slow", True, True, True, True)],
    )


def test_run_comparison_matches_stages_by_position_not_id(spark):
    rows = [("old", 3, 900), ("old", 5, 70), ("new", 8, 100), ("other", 3, 1)]
    comparison = compare_two_runs(
        frame(spark, "jobs", []),
        tasks(spark, ("app_id", "stage_id", "duration_ms"), rows),
        before="old",
        after="new",
    )
    assert_rows_equal(
        comparison.select("stage_position", "before_span_ms", "after_span_ms"),
        [(1, 900, 100), (2, 70, None)],
    )


def test_top_n_stages_match_full_ranking(spark, odd_dir):
    tables = load_tables(spark, odd_dir, "runs", "stages", "tasks")
    assert_rows_equal(
        rank_stages(*tables, top=2),
        [row for row in rank_stages(*tables).collect() if row.stage_rank <= 2],
    )
