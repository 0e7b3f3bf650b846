"""Small synthetic tables covering nulls, ties and boundary values, with hand-computed expected results."""

import json
from dataclasses import dataclass
from datetime import datetime

GIB = 2**30
NOON = datetime(2024, 1, 15, 12)


@dataclass(frozen=True)
class Example:
    """A job's input tables and its expected output rows after applying the ``where`` filter."""

    tables: dict[str, list[dict]]
    expected: list[tuple]
    where: str = "true"


def rows(columns: str, *values: tuple, **defaults) -> list[dict]:
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in values]


def trips(columns: str, *values: tuple) -> dict:
    return {"trips": rows(columns, *values, pickup_year=2024, pickup_month=1)}


def runs(columns: str, *values: tuple) -> dict:
    return {
        "runs": rows(f"app_id {columns}", *values, name="n", start_ms=0, exit_code=0)
    }


def tasks(columns: str, *values: tuple) -> dict:
    default_keys = {
        "app_id": "a",
        "stage_id": 0,
        "stage_attempt": 0,
        "executor_id": "1",
    }
    task_rows = rows(
        columns,
        *values,
        **default_keys,
        attempt=0,
        failed=False,
        launch_ms=0,
        duration_ms=10,
    )
    return {
        "tasks": [
            {"task_id": i, "partition_id": i} | task for i, task in enumerate(task_rows)
        ]
    }


def executors(columns: str, *values: tuple) -> dict:
    return {
        "executors": rows(columns, *values, app_id="a", host="h", cores=1, added_ms=0)
    }


def plan(*operators: str) -> str:
    return "== Physical Plan ==\n" + "\n".join(
        f"{'+- ' * i}{name} ({i})" for i, name in enumerate(operators)
    )


def make_stage_completed_event(
    stage_id: int, attempt: int, start_ms: int | None, end_ms: int
) -> dict:
    info = {
        "Stage ID": stage_id,
        "Stage Attempt ID": attempt,
        "Submission Time": start_ms,
        "Completion Time": end_ms,
    }
    return {"Event": "SparkListenerStageCompleted", "Stage Info": info}


def make_task_end_event(
    task_id: int,
    stage_id: int,
    duration_ms: int,
    failed: bool = False,
    spilled: int | None = None,
) -> dict:
    info = {
        "Task ID": task_id,
        "Launch Time": 5,
        "Finish Time": 5 + duration_ms,
        "Failed": failed,
    }
    event = {
        "Event": "SparkListenerTaskEnd",
        "Stage ID": stage_id,
        "Stage Attempt ID": 1,
        "Task Info": info,
    }
    return event | {"Task Metrics": {"Disk Bytes Spilled": spilled}}


def event_log(*events: dict) -> dict:
    lines = enumerate(map(json.dumps, events), start=1)
    return {
        "event_log": rows("line_no line", *lines, log_path="eventlog_v2_a/events_1_a")
    }


ZONES = {"zones": rows("LocationID Borough", (1, "North"), (2, None))}
EARLY = "trips_2019-01.parquet"
LATE = "trips_2024-13.parquet"
RAW_TRIP_TABLES = {
    "raw_trips_early": rows(
        "source_file VendorID passenger_count congestion_surcharge",
        (EARLY, 1, float("nan"), ""),
    ),
    "raw_trips_late": rows(
        "source_file RateCodeID dispatch_note", (LATE, 2**31, "x"), (LATE, None, None)
    ),
}
JOBS_AND_TASKS = {
    "jobs": rows(
        "job_id description execution_id stage_ids start_ms end_ms outcome",
        (0, "list", None, [0], 0, 10, "JobSucceeded"),
        (1, None, 5, [0, 1, 1, None, 2], 10, 40, "JobFailed"),
        (2, "save", 5, [1, 3], 50, 90, "JobSucceeded"),
        (3, "open", 6, [], 95, None, None),
        app_id="a",
    ),
    **tasks(
        "stage_id failed duration_ms input_rows output_rows",
        (0, False, 5, 100, None),
        (1, False, 7, 10, None),
        (1, True, 3, None, None),
        (3, False, 20, 1, 4),
        (9, False, 99, 99, 99),
    ),
}

EXAMPLES = {
    "required_field_audit": Example(
        trips(
            "pickup_month tpep_pickup_datetime PULocationID DOLocationID",
            *[(1, NOON, 1, 2)] * 2,
            (1, None, 1, 999),
            (1, NOON, None, 2),
            (1, None, None, None),
            (2, NOON, 1, None),
        ),
        [(2024, 1, 5, 2, 2, 1, 3, 2), (2024, 2, 1, 0, 0, 1, 0, 0)],
    ),
    "out_of_period_trips": Example(
        trips(
            "tpep_pickup_datetime total_amount",
            (datetime(2023, 12, 31, 23, 59, 59, 999_999), 0.1),
            (datetime(2023, 12, 1), 0.2),
            (datetime(2024, 1, 1), 9.0),
            (datetime(2024, 2, 1), None),
            (datetime(2009, 1, 15), -5.0),
            (None, 9.0),
        ),
        [
            (2024, 1, 2023, 12, 1, 2, 0.3),
            (2024, 1, 2024, 2, -1, 1, None),
            (2024, 1, 2009, 1, 180, 1, -5.0),
        ],
    ),
    "unmatched_lookup_keys": Example(
        ZONES
        | trips(
            "PULocationID DOLocationID RatecodeID total_amount",
            (1, 2, None, 1.0),
            (None, 1, 99, 2.0),
            (7, 7, 7, 4.0),
            (7, 1, 6, None),
            (1, None, 0, None),
        ),
        [
            ("PULocationID", None, 1, 2.0),
            ("PULocationID", 7, 2, 4.0),
            ("DOLocationID", 7, 1, 4.0),
            ("DOLocationID", None, 1, None),
            ("RatecodeID", 7, 1, 4.0),
            ("RatecodeID", 0, 1, None),
        ],
    ),
    "duplicate_trip_groups": Example(
        trips(
            "total_amount pickup_month trip_distance",
            *[(1.0, 1, 2.0)] * 2,
            (2.0, 1, None),
            (2.0, 1, 3.0),
            (None, 1, 1.0),
            *[(None, 2, 1.0)] * 2,
            (9.0, 1, 1.0),
        ),
        [
            (*[None] * 5, *row)
            for row in [
                (1.0, 2, 1, 1, False),
                (2.0, 2, 1, 2, True),
                (None, 3, 2, 1, True),
            ]
        ],
    ),
    "schema_drift_report": Example(
        RAW_TRIP_TABLES,
        [
            (EARLY, "VendorID", "VendorID", "bigint", "retyped", 1),
            (EARLY, "passenger_count", "passenger_count", "double", "retyped", 1),
            (EARLY, "RatecodeID", "RatecodeID", "double", "retyped", 0),
            (
                EARLY,
                "congestion_surcharge",
                "congestion_surcharge",
                "string",
                "retyped",
                1,
            ),
            (EARLY, "airport_fee", None, None, "missing", 0),
            (LATE, "passenger_count", "passenger_count", "bigint", "retyped", 0),
            (LATE, "RatecodeID", "RateCodeID", "bigint", "retyped", 1),
            (LATE, "airport_fee", "Airport_fee", "double", "respelled", 0),
            (LATE, "dispatch_note", "dispatch_note", "string", "extra", 1),
        ],
        where="status != 'same'",
    ),
    "conversion_quarantine": Example(
        RAW_TRIP_TABLES,
        [
            (EARLY, "passenger_count", "unconvertible", 1),
            (EARLY, "congestion_surcharge", "unconvertible", 1),
            (LATE, "RatecodeID", "unconvertible", 1),
            (LATE, "source_file", "unknown_file", 2),
        ],
    ),
    "hot_key_profile": Example(
        trips(
            "RatecodeID PULocationID DOLocationID",
            *[(1, 1, 2)] * 197,
            *[(None, None, 2)] * 2,
            (5, 3, 2),
        ),
        [
            ("fare_rule", "STANDARD", 197, 0.985, 3),
            ("fare_rule", "SPECIAL:UNKNOWN", 2, 0.01, 3),
            ("pickup_zone", "1", 197, 0.985, 3),
            ("pickup_zone", "UNKNOWN", 2, 0.01, 3),
            ("dropoff_zone", "2", 200, 1.0, 1),
            ("route", "1:2", 197, 0.985, 3),
            ("route", "UNKNOWN:2", 2, 0.01, 3),
        ],
    ),
    "approx_hot_routes": Example(
        trips(
            "PULocationID DOLocationID",
            *[(1, 2)] * 996,
            *[(2, 1)] * 3,
            (3, 3),
            *[(None, 2)] * 50,
        ),
        [(1, 2, 996, 1000), (2, 1, 3, 1000)],
    ),
    "repair_equivalence_check": Example(
        ZONES
        | trips(
            "tpep_pickup_datetime PULocationID DOLocationID",
            *[(NOON, 1, 2), (NOON, 1, 2), (NOON, 2, 9), (None, 1, 1), (None, 2, 1)],
        ),
        [
            ("route_stats_history", 2, 2, True, 0),
            ("fare_rule_enrichment", 3, 3, True, 0),
            ("borough_flows", 3, 3, True, 0),
        ],
    ),
    "logs_to_slowest_stage": Example(
        event_log(
            make_stage_completed_event(0, 0, 0, 50),
            make_stage_completed_event(2, 1, 0, 100),
            make_stage_completed_event(1, 1, 100, 200),
            make_stage_completed_event(3, 0, None, 999),
            make_task_end_event(1, 1, 10, spilled=5),
            make_task_end_event(2, 1, 30),
            make_task_end_event(2, 1, 900),
            make_task_end_event(3, 1, 500, failed=True, spilled=7),
            make_task_end_event(4, 2, 70),
        ),
        [("a", 1, 1, 100, 2, 20.0, 30, 5)],
    ),
    "run_regressions": Example(
        runs(
            "name start_ms end_ms",
            *[("b", "n", 0, 200), ("a", "n", 0, 100), ("c", "n", 5, None)],
            *[("d", "n", 6, 406), ("e", "n", 7, 806), ("f", "N", 8, 9000)],
        )
        | tasks("app_id input_bytes", ("a", 10), ("b", 20), ("b", None), ("e", 5)),
        [
            ("b", "n", "a", 200, 20, 2.0, 2.0, "slower_with_more_input"),
            ("d", "n", "b", 400, 0, 2.0, 0.0, "slower"),
            ("e", "n", "d", 799, 5, 1.9975, None, "steady"),
        ],
    ),
    "run_series_anomalies": Example(
        runs(
            "name end_ms",
            *[
                (f"r{duration_ms}", "n", duration_ms)
                for duration_ms in (69, 70, 100, 105, 110, 115, 120, 150, 151, None)
            ],
            *[
                (f"s{duration_ms}", "three runs", duration_ms)
                for duration_ms in (1, 2, 900)
            ],
        ),
        [
            (f"r{duration_ms}", "n", duration_ms, 100.0, 110.0, 120.0, anomaly)
            for duration_ms, anomaly in [
                (69, "fast"),
                (70, "none"),
                (150, "none"),
                (151, "slow"),
            ]
        ],
        where="duration_ms NOT BETWEEN 100 AND 120",
    ),
    "run_setting_changes": Example(
        runs(
            "settings",
            ("a", None),
            ("b", [("x", "1"), ("x", "2"), ("y", "1")]),
            ("c", [("y", "1"), ("x", "2"), (None, "z"), None]),
            ("d", [("x", None), ("y", "1")]),
        ),
        [
            ("b", "a", "x", None, "2", 2),
            ("b", "a", "y", None, "1", 2),
            ("d", "c", "x", "2", None, 1),
        ],
    ),
    "job_summary": Example(
        JOBS_AND_TASKS,
        [
            ("a", 0, "list", "JobSucceeded", 10, 1, 1, 0, 1, 0, 5),
            ("a", 1, None, "JobFailed", 30, 3, 1, 2, 2, 1, 10),
            ("a", 2, "save", "JobSucceeded", 40, 2, 1, 1, 1, 0, 20),
            ("a", 3, "open", None, None, 0, 0, 0, 0, 0, 0),
        ],
    ),
    "sql_execution_summary": Example(
        JOBS_AND_TASKS,
        [
            ("a", 5, None, 2, 80, 3, 11, 4, 0, 0),
            ("a", 6, "open", 1, None, 0, 0, 0, 0, 0),
        ],
    ),
    "stage_pressure": Example(
        tasks(
            "stage_id attempt failed duration_ms run_ms deserialize_ms gc_ms fetch_wait_ms cpu_ns disk_spill_bytes",
            (0, 0, False, 100, 80, 5, 10, 4, 50_500_000, 70),
            (0, 1, False, 60, 70, None, 20, None, None, 0),
            (0, 0, True, 40, *[None] * 6),
            (1, 0, False, 0, 0, 0, 3, 0, 0, 0),
        ),
        [
            ("a", 0, 0, 3, 1, 1, 0, 70, 1 / 3, 0.15, 0.02, 0.2525, 15),
            ("a", 1, 0, 1, 0, 0, 0, 0, 0.0, *[None] * 3, 0),
        ],
    ),
    "retry_cost": Example(
        tasks(
            "stage_id stage_attempt partition_id failed end_reason launch_ms duration_ms",
            (0, 0, 0, True, "a", 0, 5),
            (0, 0, 0, True, "B", 1, 5),
            (0, 0, 0, False, "Success", 2, 20),
            (0, 1, 0, False, "Success", 2, 10),
            (0, 1, 1, False, "Success", 3, 10),
            *[(1, 0, 0, False, "Success", 0, 0)] * 2,
            (2, 0, 0, False, "Success", 0, 9),
        ),
        [("a", 0, 2, 2, 1, 20, 0.4, "B"), ("a", 1, 1, 0, 1, 0, None, None)],
    ),
    "task_distribution": Example(
        tasks(
            "failed duration_ms gc_ms input_bytes shuffle_read_bytes",
            (False, 10, None, 1, 2),
            (False, 10, 0, None, None),
            (False, 20, 4, None, 5),
            (False, 50, 8, 0, 0),
            (True, 999, 999, 999, 999),
        ),
        [
            ("a", 0, 0, "duration_ms", 4, 4, 10, 10.0, 15.0, 27.5, 50, 22.5),
            ("a", 0, 0, "gc_ms", 4, 2, 0, 0.0, 2.0, 5.0, 8, 3.0),
            ("a", 0, 0, "read_bytes", 4, 2, 0, 0.0, 1.5, 3.5, 5, 2.0),
            ("a", 0, 0, "fetch_wait_ms", 4, 0, 0, 0.0, 0.0, 0.0, 0, 0.0),
            ("a", 0, 0, "disk_spill_bytes", 4, 0, 0, 0.0, 0.0, 0.0, 0, 0.0),
        ],
    ),
    "long_tail_tasks": Example(
        executors("executor_id", ("1",))
        | tasks(
            "failed duration_ms input_bytes executor_id",
            *[(False, 10, None, "1")] * 7,
            (False, 99, 0, "1"),
            (False, 100, 0, "1"),
            (False, 200, 70, "9"),
            (True, 5000, 0, "1"),
        ),
        [
            ("a", 8, 0, 0, 8, "h", 100, 0, 10.0, "other"),
            ("a", 9, 0, 0, 9, None, 200, 70, 20.0, "data"),
        ],
    ),
    "shuffle_width_advice": Example(
        executors(
            "executor_id cores added_ms removed_ms",
            ("1", 60, 0, None),
            ("2", 10, 10, 11),
            ("3", 50, 0, 10),
        )
        | tasks(
            "stage_id launch_ms shuffle_read_bytes disk_spill_bytes",
            *[(0, 10, 500, 1), (0, 20, 60, None)],
            (1, 10, 0, 1),
            *[(2, 10, 9, 1), (2, 10, 9, 0), (2, 10, 9, 0)],
            (3, -5, 512, 1),
        ),
        [
            ("a", 0, 0, 2, 70, 280, 280.0, 2.0, 4),
            ("a", 3, 0, 1, 0, 256, 512.0, 2.0, None),
        ],
    ),
    "overpartitioned_stages": Example(
        tasks(
            "stage_id duration_ms run_ms input_bytes output_bytes",
            *[(0, 999, 900, None, None), (0, 1000, 2000, 1, 6)] * 32,
            *[(1, 1, 1, 1, 1)] * 63,
            *[(2, 1000, 1, 1, 1)] * 64,
        ),
        [("a", 0, 0, 64, 32, 32, 999.5, 6.0, 3168)],
    ),
    "executor_pressure_scope": Example(
        tasks(
            "stage_id executor_id duration_ms gc_ms disk_spill_bytes",
            *[(0, "1", 100, 20, 0), (0, "2", 100, 19, 0)],
            *[(1, "1", 100, 0, 1), (1, "1", 100, 0, 0), (1, "2", 0, 1, None)],
            *[(2, "1", 9, 0, 1), (2, "2", 9, 0, 1), (2, "3", 0, None, 0)],
            (3, "1", 9, 9, 1),
        ),
        [
            ("a", 0, 0, 2, 1, "one", "1"),
            ("a", 1, 0, 2, 2, "all", None),
            ("a", 2, 0, 3, 2, "some", None),
        ],
    ),
    "host_health": Example(
        executors(
            "app_id executor_id host",
            ("a", "1", "h"),
            ("b", "1", "h"),
            ("a", "2", "H"),
            ("a", "3", "idle"),
        )
        | tasks(
            "executor_id failed duration_ms gc_ms",
            *[("1", False, 10, 3), ("1", False, 20, None)],
            *[("2", False, 60, 30), ("2", True, 40, None)],
            ("9", False, 20, 20),
        ),
        [
            ("h", 2, 2, 0, 0.1, 0.75),
            ("H", 1, 2, 1, 0.3, 3.0),
            ("idle", 1, 0, 0, None, None),
        ],
    ),
    "task_failure_reasons": Example(
        runs("", ("a",), ("b",))
        | executors(
            "app_id executor_id host", ("a", "1", "x"), ("a", "2", "y"), ("b", "1", "y")
        )
        | tasks(
            "app_id executor_id failed end_reason",
            *[
                (app_id, executor_id, True, "FetchFailed")
                for app_id, executor_id in ("a1", "a2", "b1", "b9")
            ],
            ("a", "9", True, "TaskKilled"),
            ("a", "1", False, "Success"),
        ),
        [
            ("n", "FetchFailed", 2, 4, 40, 2, "y", 0.5),
            ("n", "TaskKilled", 1, 1, 10, 0, None, None),
        ],
    ),
    "runtime_growth_model": Example(
        runs(
            "name end_ms exit_code",
            *[
                ("a", "n", 1000, 0),
                ("b", "n", 4000, 0),
                ("c", "n", 4000, 0),
                ("d", "n", 99_000, 1),
            ],
            *[(app_id, "same input", 1000, 0) for app_id in "xyz"],
        )
        | tasks(
            "app_id failed input_bytes",
            ("b", False, GIB),
            ("b", True, GIB),
            *[("c", False, GIB)] * 2,
        ),
        [("n", 3, 1.5, 1.5, 7.5)],
    ),
    "plan_changes_between_runs": Example(
        runs("exit_code", ("a", 0), ("b", 0), ("c", 1), ("d", 0))
        | {
            "sql_plans": rows(
                "app_id execution_id plan_version plan_text",
                ("a", 0, 0, plan("SortMergeJoin", "Scan")),
                ("a", 0, 1, plan("BroadcastHashJoin", "Scan")),
                ("c", 0, 0, plan("Window")),
                ("d", 0, 0, plan("SortMergeJoin")),
                ("d", 1, 0, plan("Scan")),
            )
        },
        [("d", "a", "BroadcastHashJoin", 1, 0), ("d", "a", "SortMergeJoin", 0, 1)],
    ),
    "skew_repair_verdicts": Example(
        runs("end_ms", ("a", 1000), ("b", 400), ("c", 400))
        | tasks(
            "app_id duration_ms input_bytes",
            *[("a", 10, 1), ("b", 10, 1), ("c", 10, 1)] * 2,
            *[("a", 100, 10), ("b", 100, 9)],
        ),
        [("b", "a", 1, 0, 10.0, 9.0, 100, 100, 2.5, True)],
    ),
    "judge_chosen_run_pairs": Example(
        runs(
            "end_ms exit_code", ("fast", 500, 0), ("slow", 1000, 0), ("broken", 5000, 1)
        )
        | tasks(
            "app_id duration_ms disk_spill_bytes shuffle_write_bytes shuffle_read_bytes output_rows",
            ("slow", 500, 2 * GIB, 9, None, 64),
            *[("slow", 16, 0, 0, 1, 0)] * 2,
            *[("fast", 100, None, 0, 0, 1)] * 64,
            ("fast", 11, 0, 8, 1, 0),
        ),
        [
            ("slow", "fast", "spill", 2.0 * GIB, 0.0, 1000, 500, True, True),
            ("slow", "fast", "skew", 31.25, 65.0, 500, 100, False, True),
            ("slow", "fast", "shuffle", 9.0, 8.0, 32, 11, False, True),
            ("slow", "fast", "write", 1.0, 64.0, 500, 100, True, True),
        ],
    ),
    "failed_run_postmortem": Example(
        runs(
            "start_ms end_ms exit_code",
            *[
                ("a", 0, 50, 1),
                ("b", 10, 20, 2),
                ("open", 15, None, 0),
                ("ok", 20, 90, 0),
                ("z", 20, 40, 1),
            ],
        )
        | {
            "jobs": rows(
                "job_id outcome stage_ids",
                *[
                    (0, "JobSucceeded", [2]),
                    (4, "JobFailed", [2]),
                    (7, "JobFailed", [2, 3]),
                ],
                app_id="a",
            ),
            "stages": rows(
                "stage_id stage_attempt end_ms failure_reason",
                *[
                    (1, 0, 5, "retried"),
                    (1, 1, 8, None),
                    (2, 0, 30, "Boom\n at x"),
                    (3, 0, 30, "Aborted"),
                ],
                app_id="a",
            ),
        }
        | executors("executor_id host", ("1", "x"), ("2", "y"))
        | tasks(
            "stage_id partition_id executor_id failed",
            *[(2, 5, executor_id, True) for executor_id in "129"],
            *[(2, 6, "1", True)] * 3,
            (2, 6, "1", False),
        ),
        [
            ("a", 4, 2, 0, "Boom", 5, 3, 2, 70, "ok", 40),
            ("b", *[None] * 5, 0, 0, 0, "ok", 70),
            ("z", *[None] * 5, 0, 0, 0, None, None),
        ],
    ),
    "run_capacity_context": Example(
        runs(
            "name start_ms end_ms",
            ("a", "n", 0, 100),
            ("b", "n", 50, 150),
            ("c", "N", 100, 200),
            ("d", "n", 70, 70),
        )
        | executors(
            "app_id executor_id cores added_ms removed_ms",
            *[
                ("a", "1", 4, -10, None),
                ("a", "2", 2, 50, 75),
                ("b", "1", 8, 90, 500),
                ("b", "2", -3, 50, None),
            ],
            *[("c", "1", 1, 150, None), ("d", "1", 99, 0, None)],
        ),
        [
            ("a", 1, 1, 4.5, 0.8, 12),
            ("b", 2, 1, 4.8, 2.5, 12),
            ("c", 1, 0, 0.5, 4.0, 8),
        ],
    ),
}
