"""Check each job's output against its reference SQL query."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    FORCE_LARGE_DATA_CONF,
    assert_matches_reference_sql,
    physical_plan,
    session_settings,
)
from tripflow.catalog import queries
from tripflow.statements import statement_files

QUERIES_WITH_SQL = [name for name in queries() if name in statement_files()]

# Streaming jobs have their own tests, which process the edge-case tables in multiple micro-batches.
BATCH_QUERIES = [name for name in QUERIES_WITH_SQL if not name.startswith("stream_")]

# Jobs that take a different code path when a group or lookup table is large.
SIZE_DEPENDENT_QUERIES = (
    "fare_rule_enrichment",
    "borough_flows",
    "duplicate_trip_groups",
    "logs_to_slowest_stage",
    "run_regressions",
    "run_series_anomalies",
    "run_setting_changes",
    "rank_stages",
    "task_distribution",
    "classify_stages",
    "long_tail_tasks",
    "stage_parallelism",
    "executor_usage",
    "host_health",
    "task_failure_reasons",
    "stage_critical_path",
    "stage_upstream_lineage",
    "compare_runs_by_stage",
    "judge_chosen_run_pairs",
    "failed_run_postmortem",
    "run_capacity_context",
)

# Scenario name -> (job names, data directory fixture name, session settings).
SCENARIOS = {
    "stored": (QUERIES_WITH_SQL, "data_dir", {}),
    "odd": (
        BATCH_QUERIES,
        "odd_dir",
        {"spark.sql.session.timeZone": "America/New_York"},
    ),
    "large": (SIZE_DEPENDENT_QUERIES, "odd_dir", FORCE_LARGE_DATA_CONF),
}
CASES = [
    (scenario, name) for scenario, (names, _, _) in SCENARIOS.items() for name in names
]


def check(spark, name, folder, settings):
    session = spark.newSession()
    with session_settings(session, settings):
        original_conf = session.conf.getAll
        result = queries()[name](session, folder)
        assert session.conf.getAll == original_conf
        assert_matches_reference_sql(result, folder, name)
    operators = set(
        re.findall(r"(?m)^[ :+-]*(?:\*\(\d+\) )?(\w+)", physical_plan(result))
    )
    assert bool(operators & {"CartesianProduct", "BroadcastNestedLoopJoin"}) == (
        name == "route_dimension"
    )
    assert "BatchEvalPython" not in operators


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected cases in a thread pool, since one job on small tables cannot saturate the cores."""
    pool, futures = ThreadPoolExecutor(4), {}
    for item in request.session.items:
        if item.module is request.module:
            scenario = item.callspec.params["scenario"]
            name = item.callspec.params["name"]
            _, fixture_name, settings = SCENARIOS[scenario]
            futures[scenario, name] = pool.submit(
                check, spark, name, request.getfixturevalue(fixture_name), settings
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("scenario", "name"), CASES)
def test_job_matches_reference_sql(checks, scenario, name):
    checks[scenario, name].result()
