"""Tests for event log parsing. All log lines here are synthetic, and many are deliberately malformed."""

import json
from functools import reduce

from tests.support import assert_rows_equal, frame, physical_plan
from tripflow.eventlog import tables
from tripflow.eventlog.events import FIELDS, parse_lines
from tripflow.eventlog.loading import merge_logged_runs
from tripflow.sources.datasets import load
from tripflow.sources.versioned import KeyedTable

# Maps each field type to (logged value, expected parsed value).
SAMPLES = {
    "string": ("7", "7"),
    "bigint": (7, 7),
    "int": (7, 7),
    "boolean": (False, False),
    "ids": ([7], [7]),
    "scopes": ([{"Scope": '{"name": "Sort"}'}], ["Sort"]),
    "settings": ({"a": "b"}, [{"setting": "a", "setting_value": "b"}]),
}


def log(spark, lines, app_id="a", file=1):
    raw_lines = [line if isinstance(line, str) else json.dumps(line) for line in lines]
    path = f"eventlog_v2_{app_id}/events_{file}_{app_id}"
    return frame(
        spark,
        "event_log",
        [(path, line_no, line) for line_no, line in enumerate(raw_lines, start=1)],
    )


def make_event_with_all_fields(**overrides):
    event = {}
    for name, (field_type, path) in FIELDS.items():
        *parents, leaf = path.split(" > ")
        reduce(lambda node, key: node.setdefault(key, {}), parents, event)[leaf] = (
            overrides.get(name, SAMPLES[field_type][0])
        )
    return event | {"Event": "SparkListenerTaskEnd"}


def test_rejects_line_truncated_at_any_position(spark):
    full_line = json.dumps(
        {"Event": ""} | make_event_with_all_fields(), separators=(",", ":")
    )
    parsed_df = parse_lines(
        log(spark, [full_line[:length] for length in range(len(full_line) + 1)])
    )
    assert_rows_equal(
        parsed_df.filter("kind IS NOT NULL").select("line_no"), [(len(full_line) + 1,)]
    )


def test_accepts_only_single_valid_json_object_with_event_name(spark):
    prefix = '{"Event":"SparkListenerJobStart"'
    invalid_lines = ["", "null", "7", f"[{prefix}}}]", f'{prefix},"Job ID":tru,"a":1}}']
    invalid_lines += [f"{prefix}}} x", f"{prefix}}}" * 2, f"{prefix}}}}}"]
    invalid_lines += [
        f'{prefix},"a":NaN}}',
        "{'Event':'x'}",
        '{"Event":null}',
        '{"Event":{}}',
        '{"event":"x"}',
    ]
    suffixes = (
        ',"x":1',
        ',"complete":true} junk',
        ",{}",
        '],"x":[1',
        "]} junk",
        ',{"seal":0}]}',
    )
    invalid_lines += [f"{prefix}}}{suffix}" for suffix in suffixes]
    valid_lines = [
        f" {prefix}}} ",
        '{"Event":"x.y.SparkListenerSQLExecutionEnd"}',
        '{"Event":"Heartbeat"}',
    ]
    parsed_df = parse_lines(
        log(spark, invalid_lines + valid_lines), keep_bad_text=True
    ).select("kind", "line")
    assert_rows_equal(
        parsed_df,
        [(None, line) for line in invalid_lines]
        + [(kind, None) for kind in ("JobStart", "SQLExecutionEnd", "")],
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    expected_fields = {
        name: SAMPLES[field_type][1]
        for name, (field_type, _) in FIELDS.items()
        if name != "event"
    }
    cases = [
        (name, invalid_value)
        for name in expected_fields
        for invalid_value in ("7", 7, 7.5, True, None, [[7], {"a": 7}], {"a": [7]})
        if type(invalid_value) is not type(SAMPLES[FIELDS[name][0]][0])
    ]
    parsed_df = parse_lines(
        log(
            spark,
            [
                make_event_with_all_fields(**{name: invalid_value})
                for name, invalid_value in cases
            ],
        )
    )
    events = (
        parsed_df.filter("kind = 'TaskEnd'")
        .orderBy("line_no")
        .select(*expected_fields)
        .toArrow()
        .to_pylist()
    )
    assert events == [expected_fields | {name: None} for name, _ in cases]


def test_recognizes_event_name_with_unicode_escapes(spark):
    lines = ['{"Event":"SparkListener\\u004aobStart","Job ID":3}']
    assert_rows_equal(tables.JOBS.from_log(log(spark, lines)).select("job_id"), [(3,)])


def test_rolling_log_files_are_ordered_numerically(spark):
    def make_plan_update(plan_text):
        return {
            "Event": "SparkListenerSQLAdaptiveExecutionUpdate",
            "executionId": 0,
            "physicalPlanDescription": plan_text,
        }

    lines_df = log(spark, [make_plan_update("last")], file=10).union(
        log(spark, [make_plan_update("first"), make_plan_update("second")], file=9)
    )
    assert_rows_equal(
        tables.SQL_PLANS.from_log(lines_df.union(lines_df)),
        [("a", 0, 2, "last", "first")],
    )


def test_parses_events_with_large_or_deeply_nested_plans(spark):
    template = '{"Event":"SparkListenerSQLExecutionStart","executionId":%d,"physicalPlanDescription":"%s","tree":%s}'
    lines = [
        template % (0, "x" * 21_000_000, "[]"),
        template % (1, "x", "[" * 3000 + "]" * 3000),
    ]
    plans_df = tables.SQL_PLANS.from_log(log(spark, lines))
    assert_rows_equal(
        plans_df.selectExpr("execution_id", "length(plan_text)"),
        [(0, 21_000_000), (1, 1)],
    )


def test_each_line_is_parsed_once(spark, odd_dir):
    assert (
        physical_plan(tables.JOBS.from_log(load(spark, odd_dir, "event_log"))).count(
            "from_json"
        )
        == 1
    )


def test_merge_logged_runs_is_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["app_id"])
    table.upsert(
        0,
        frame(
            spark,
            "runs",
            [("open", "n", 1, None, None, []), ("other", "n", 2, 3, 0, None)],
        ),
    )
    start_event = {
        "Event": "SparkListenerApplicationStart",
        "App Name": "m",
        "Timestamp": 5,
    }
    end_event = {"Event": "SparkListenerApplicationEnd", "Timestamp": 9, "ExitCode": 1}
    lines_df = (
        log(spark, [end_event], "open")
        .union(log(spark, [start_event], "new"))
        .union(log(spark, [end_event], "nameless"))
    )
    expected_runs = [
        ("open", "n", 1, 9, 1, []),
        ("other", "n", 2, 3, 0, None),
        ("new", "m", 5, None, None, None),
    ]
    for actions in (("updated", "kept", "inserted"), ("kept",) * 3):
        assert_rows_equal(
            merge_logged_runs(table, lines_df),
            [(*run, action) for run, action in zip(expected_runs, actions)],
        )
