"""Tests for loading and merging event logs. The inline log lines are synthetic."""

import pytest

from tests.support import assert_rows_equal, get_data_file_mtimes, frame, physical_plan
from tests.telemetry.test_events import log
from tests.worked_examples import plan, make_task_end_event
from tripflow.eventlog import tables
from tripflow.eventlog.loading import build_history_report, load_logs, merge_logs
from tripflow.plans.queries import plan_census
from tripflow.sources.datasets import load, table_path
from tripflow.sources.merging import merge_rows
from tripflow.sources.tables import write_table

START_EVENT = {
    "Event": "SparkListenerApplicationStart",
    "App Name": "n",
    "Timestamp": 5,
}
END_EVENT = {"Event": "SparkListenerApplicationEnd", "Timestamp": 25, "ExitCode": 0}


def planned(*operators):
    event = {"Event": "SparkListenerSQLAdaptiveExecutionUpdate", "executionId": 0}
    return event | {"physicalPlanDescription": plan(*operators)}


def test_loaded_plans_capture_runtime_join_strategy_changes(spark, data_dir, tmp_path):
    load_logs(load(spark, data_dir, "event_log"), str(tmp_path))
    plan_stats_df = plan_census(spark, str(tmp_path))
    assert (
        plan_stats_df.count(),
        plan_stats_df.filter("planned_sort_merge_joins != sort_merge_joins").count(),
    ) == (28, 3)


def test_reports_application_without_start_event(spark, tmp_path):
    lines_df = log(spark, [START_EVENT], "whole").union(
        log(spark, ['{"Event":"SparkListenerAppl', make_task_end_event(1, 0, 9)], "cut")
    )
    report_df = load_logs(lines_df, str(tmp_path)).select(
        "app_id", "has_run", "tasks", "bad_lines"
    )
    assert_rows_equal(report_df, [("whole", True, 0, 0), ("cut", False, 1, 1)])


def test_plans_are_partially_aggregated_before_single_shuffle(spark, odd_dir):
    plan_text = physical_plan(
        tables.SQL_PLANS.from_log(load(spark, odd_dir, "event_log"))
    )
    assert plan_text.count("Exchange") == 1 and plan_text.index(
        "Exchange"
    ) < plan_text.index("partial_max_by")


def test_merge_logs_preserves_history_and_rerun_writes_nothing(spark, tmp_path):
    existing_tables = {
        "runs": [("old", "n", 0, 10, 0, None)],
        "tasks": [
            {"app_id": "old", "task_id": 1},
            {"app_id": "a", "task_id": 1, "input_bytes": 99},
        ],
        "sql_plans": [
            (app_id, 0, 7, plan("SortMergeJoin", "SortMergeJoin"), None)
            for app_id in ("old", "a")
        ],
    }
    for name, rows in existing_tables.items():
        write_table(frame(spark, name, rows), table_path(str(tmp_path), name))
    events = [
        START_EVENT,
        *map(planned, ["SortMergeJoin", "Sort", "BroadcastHashJoin"]),
        make_task_end_event(1, 0, 9),
        "{",
        END_EVENT,
    ]
    lines_df = log(spark, events).union(
        log(spark, [make_task_end_event(1, 0, 9)], "cut")
    )
    merged_tables = merge_logs(lines_df, str(tmp_path))
    expected = [
        ("old", True, 0, 0, 1, 0, 2, 2, None, None),
        ("a", True, 0, 0, 1, 0, 1, 0, "old", "slower"),
        ("cut", False, 0, 0, 1, 0, 0, 0, None, None),
    ]
    assert_rows_equal(build_history_report(lines_df, merged_tables), expected)
    assert_rows_equal(
        merged_tables["sql_plans"].select("app_id", "plan_version"),
        [("old", 7), ("a", 0), ("a", 2)],
    )
    assert_rows_equal(merged_tables["bad_lines"].select("line_no", "line"), [(6, "{")])
    assert merged_tables["tasks"].filter("input_bytes = 99").isEmpty()
    mtimes_before = get_data_file_mtimes(tmp_path)
    merge_logs(lines_df.union(lines_df), str(tmp_path))
    assert get_data_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize(
    ("offered", "keeps_files"),
    [([(1, "a"), (3, "c")], True), ([(1, None), (3, "c")], False)],
)
def test_merge_rewrites_files_only_when_existing_rows_change(
    spark, tmp_path, offered, keeps_files
):
    path = str(tmp_path / "table")
    write_table(frame(spark, "k int, v string", [(1, "a"), (2, "b")]), path)
    mtimes_before = get_data_file_mtimes(path)
    assert_rows_equal(
        merge_rows(frame(spark, "k int, v string", offered), path, ["k"]),
        [*offered, (2, "b")],
    )
    assert (mtimes_before.items() <= get_data_file_mtimes(path).items()) == keeps_files
