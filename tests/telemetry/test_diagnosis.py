"""Tests for heuristic reports, using synthetic runs with a known root cause or change injected."""

from collections import Counter, defaultdict

from tests.support import assert_rows_equal, frame, run_sql
from tripflow.diagnostics import queries
from tripflow.diagnostics.diagnosis import diagnose_root_causes, run_diagnosis
from tripflow.diagnostics.matching import match_stages
from tripflow.diagnostics.stages import summarize_slowest_stage
from tripflow.operators.quantiles import aggregate_with_quantiles
from tripflow.statements import load_statement

SMALL_SIDE_PLAN = """== Physical Plan ==
SortMergeJoin Inner (3)
:- ShuffleQueryStage (1), Statistics(sizeInBytes=9.0 GiB)
+- ShuffleQueryStage (2), Statistics(sizeInBytes=2.0 KiB)
"""


class TelemetryBuilder:
    """Builds telemetry tables for synthetic runs. App IDs have the form ``<workload>/<number>``."""

    def __init__(self):
        self.rows = defaultdict(list)

    def add(self, table, app_id, **values):
        self.rows[table].append({"app_id": app_id, **values})

    def run(
        self,
        app_id,
        duration_ms=1000,
        cores=4,
        plan=None,
        description="save",
        removed_ms=None,
    ):
        name, run_number = app_id.split("/")
        self.add(
            "runs",
            app_id,
            name=name,
            start_ms=int(run_number),
            end_ms=int(run_number) + duration_ms,
            exit_code=0,
        )
        self.add(
            "jobs",
            app_id,
            job_id=0,
            description=description,
            execution_id=0,
            stage_ids=list(range(20)),
        )
        for executor_id in "01":
            lifetime = {"added_ms": 0, "removed_ms": removed_ms}
            self.add(
                "executors",
                app_id,
                executor_id=executor_id,
                host=f"host-{executor_id}",
                cores=cores,
                **lifetime,
            )
        if plan:
            self.add(
                "sql_plans", app_id, execution_id=0, plan_version=0, plan_text=plan
            )

    def stage(
        self, app_id, stage_id, scopes=(), parents=(), wall_ms=900, tasks=({},) * 8
    ):
        stage_key = {"stage_id": stage_id, "stage_attempt": 0}
        lineage = {"parent_ids": list(parents), "scopes": list(scopes)}
        self.add(
            "stages",
            app_id,
            **stage_key,
            **lineage,
            name="save",
            start_ms=0,
            end_ms=wall_ms,
        )
        for index, task in enumerate(tasks):
            defaults = {
                "partition_id": index,
                "executor_id": str(index % 2),
                "failed": False,
                "duration_ms": 100,
            }
            self.add(
                "tasks",
                app_id,
                **stage_key
                | defaults
                | {"input_bytes": 100, "shuffle_write_bytes": 10}
                | task,
            )

    def tables(self, spark, *names):
        return [frame(spark, name, self.rows[name]) for name in names]


def test_identifies_each_injected_root_cause(spark):
    slow_task = {"duration_ms": 300}
    spilling_task = slow_task | {"disk_spill_bytes": 1, "input_bytes": 500}
    scenarios = {
        "data_skew": (
            [{"duration_ms": 2500, "shuffle_read_bytes": 9000}] + [{}] * 7,
            {},
        ),
        "unhealthy_executor": ([{}] * 7 + [{"duration_ms": 2500, "gc_ms": 2000}], {}),
        "narrow_shuffle": ([spilling_task | {"shuffle_read_bytes": 500}] * 8, {}),
        "spill_in_wide_shuffle": (
            [spilling_task | {"shuffle_read_bytes": 500}] * 256,
            {},
        ),
        "spill_without_shuffle": ([spilling_task] * 2000, {}),
        "gc_or_fetch_wait": ([slow_task | {"fetch_wait_ms": 200}] * 8, {}),
        "serial_stage": ([{"duration_ms": 2500}], {}),
        "retries": ([{"failed": True, "input_bytes": 0}] * 8 + [{}] * 8, {}),
        "data_growth": ([slow_task | {"input_bytes": 300}] * 8, {}),
        "fewer_cores": ([{}] * 8, {"cores": 1, "removed_ms": 2950}),
        "missed_broadcast": (
            [slow_task | {"shuffle_write_bytes": 900}] * 8,
            {"plan": SMALL_SIDE_PLAN},
        ),
        "time_outside_tasks": ([{}] * 8, {}),
        "undetermined": ([slow_task] * 8, {}),
    }
    telemetry = TelemetryBuilder()
    for cause, (tasks, options) in scenarios.items():
        telemetry.run(f"{cause}/1")
        telemetry.stage(f"{cause}/1", 0)
        telemetry.run(f"{cause}/2", duration_ms=3000, **options)
        telemetry.stage(f"{cause}/2", 0, wall_ms=2900, tasks=tasks)
    tables = telemetry.tables(
        spark, "runs", "jobs", "stages", "tasks", "executors", "sql_plans"
    )
    diagnoses = {row.name: row for row in diagnose_root_causes(*tables).collect()}
    assert {name: row.cause for name, row in diagnoses.items()} == {
        cause: cause for cause in scenarios
    }
    assert (
        diagnoses["missed_broadcast"].confidence == "corroborated"
        and diagnoses["data_skew"].confidence == "suspected"
    )
    assert "host-1" in diagnoses["unhealthy_executor"].evidence
    assert "cores fell from 8 to 2" in diagnoses["fewer_cores"].evidence


def test_profiles_only_selected_stage_attempts(spark, monkeypatch):
    def spy_on_aggregate(tasks_df, *args):
        profiled_stages.append(
            {tuple(row) for row in tasks_df.select("app_id", "stage_id").collect()}
        )
        return aggregate_with_quantiles(tasks_df, *args)

    telemetry = TelemetryBuilder()
    profiled_stages = []
    for app_id, duration_ms in (("n/1", 1000), ("n/2", 3000)):
        telemetry.run(app_id, duration_ms)
        telemetry.stage(app_id, 0, wall_ms=10)
        telemetry.stage(app_id, 1)
    for module in ("shapes", "stages"):
        monkeypatch.setattr(
            f"tripflow.diagnostics.{module}.aggregate_with_quantiles", spy_on_aggregate
        )
    run_diagnosis(*telemetry.tables(spark, "runs", "stages", "tasks"))
    summarize_slowest_stage(*telemetry.tables(spark, "stages", "tasks"))
    assert profiled_stages == [{("n/2", 1)}, {("n/1", 1), ("n/2", 1)}]


def test_every_slow_run_gets_exactly_one_hypothesis(spark, odd_dir):
    diagnoses_df = queries.root_cause_hypothesis(spark, odd_dir).dropna(
        subset=["cause", "evidence", "change_to_test"]
    )
    expected = run_sql(odd_dir, load_statement("run_diagnosis")).drop_columns("wall_ms")
    assert_rows_equal(diagnoses_df.select(*expected.column_names), expected)


def test_broadcast_merges_join_stage_into_scan_stage(spark):
    def make_plan(operator, codegen_id):
        return f"== Physical Plan ==\n* {operator} Inner (1)\n\n(1) {operator} [codegen id : {codegen_id}]"

    telemetry = TelemetryBuilder()
    for app_id in ("flows/1", "flows/3"):
        telemetry.run(app_id, plan=make_plan("SortMergeJoin", 3))
        telemetry.stage(app_id, 0, ["parallelize"])
        telemetry.stage(
            app_id, 1, ["Scan parquet trips", "WholeStageCodegen (1)", "Exchange"]
        )
        telemetry.stage(
            app_id, 2, ["Scan parquet zones", "WholeStageCodegen (2)", "Exchange"]
        )
        telemetry.stage(
            app_id, 3, ["WholeStageCodegen (3)", "Exchange"], parents=[1, 2]
        )
        telemetry.stage(app_id, 4, ["WholeStageCodegen (4)", "WriteFiles"], parents=[3])
    telemetry.run("flows/2", plan=make_plan("BroadcastHashJoin", 2))
    telemetry.stage(
        "flows/2",
        10,
        ["Scan parquet zones", "WholeStageCodegen (1)", "BroadcastExchange"],
    )
    telemetry.stage(
        "flows/2",
        11,
        ["Scan parquet trips", "WholeStageCodegen (2)", "Exchange"],
        parents=[10],
    )
    telemetry.stage(
        "flows/2", 12, ["WholeStageCodegen (3)", "WriteFiles"], parents=[11]
    )

    matched_df = match_stages(
        *telemetry.tables(spark, "runs", "jobs", "stages", "tasks", "sql_plans")
    )
    to_broadcast = [
        (0, None, "removed"),
        (1, 11, "changed"),
        (2, 10, "changed"),
        (3, 11, "merged"),
        (4, 12, "same"),
    ]
    to_sort_merge = [
        (None, 0, "added"),
        (11, 1, "changed"),
        (10, 2, "changed"),
        (11, 3, "split"),
        (12, 4, "same"),
    ]
    assert_rows_equal(
        matched_df.select("app_id", "before_stage_id", "after_stage_id", "relation"),
        [("flows/2", *row) for row in to_broadcast]
        + [("flows/3", *row) for row in to_sort_merge],
    )


def test_each_stage_of_compared_runs_is_reported_once(
    spark, odd_dir, odd_tables, everything_is_large
):
    matches = queries.match_stages_across_changed_plans(spark, odd_dir).collect()
    stage_keys = {(row["app_id"], row["stage_id"]) for row in odd_tables["stages"]}
    for app_col, stage_col, excluded_relation in (
        ("before_app_id", "before_stage_id", "split"),
        ("app_id", "after_stage_id", "merged"),
    ):
        counts = Counter(
            (row[app_col], row[stage_col])
            for row in matches
            if row[stage_col] is not None and row.relation != excluded_relation
        )
        compared_app_ids = {row[app_col] for row in matches}
        assert compared_app_ids and counts == Counter(
            key for key in stage_keys if key[0] in compared_app_ids
        )
