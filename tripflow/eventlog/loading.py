"""Load event logs into telemetry tables by overwrite or upsert."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from tripflow.diagnostics.common import (
    EXECUTION_KEY,
    EXECUTOR_KEY,
    STAGE_ATTEMPT_KEY,
    left_join_fill_zero,
    totals,
)
from tripflow.diagnostics.runs import run_regressions
from tripflow.eventlog.events import log_lines, parse_lines
from tripflow.eventlog.tables import RUNS, TELEMETRY
from tripflow.operators.filters import all_not_null, filter_not_null, union_all
from tripflow.plans.reports import plan_census, plan_versions
from tripflow.runtime import run_concurrently
from tripflow.sources.datasets import load, table_path
from tripflow.sources.files import exists
from tripflow.sources.merging import merge_rows
from tripflow.sources.tables import publish, stage
from tripflow.sources.versioned import KeyedTable

Tables = Mapping[str, DataFrame]

RUN_VALUE_COLUMNS = ("name", "start_ms", "end_ms", "exit_code")

# Upsert key columns for each table.
MERGE_KEYS = {
    "runs": ["app_id"],
    "jobs": ["app_id", "job_id"],
    "stages": STAGE_ATTEMPT_KEY,
    "tasks": ["app_id", "task_id"],
    "executors": EXECUTOR_KEY,
    "sql_plans": EXECUTION_KEY,
    "bad_lines": ["log_path", "line_no"],
}


def get_logged_app_ids(log_df: DataFrame) -> DataFrame:
    """Return the distinct ``app_id`` values of all logs, including truncated or malformed ones."""
    return log_lines(log_df.select("log_path").distinct()).select("app_id").distinct()


def load_logs(log_df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the six telemetry tables in ``output_dir`` with data from the event logs.

    Lines are parsed once and all tables are written concurrently. Lines that are not valid events are
    quarantined in ``bad_lines``. The output directory can be used as the data directory of any diagnostic
    report. Returns the line count and per-table row counts for each application. ``has_run`` is false when an
    application has no valid start event: its other rows are kept, but it is excluded from run reports.
    """
    parsed_lines = stage(parse_lines(log_df, keep_bad_text=True), "log-events")
    tables = _build_log_tables(parsed_lines)
    tables["runs"] = filter_not_null(tables["runs"], "name", "start_ms")
    writes = [
        partial(publish, df, table_path(output_dir, name))
        for name, df in tables.items()
    ]
    published = dict(zip(tables, run_concurrently(log_df.sparkSession, writes)))
    distinct_lines = parsed_lines.select("app_id", "log_path", "line_no").distinct()
    line_tables = {"line_count": distinct_lines, "bad_lines": published["bad_lines"]}
    return _count_rows_per_app(
        {
            **line_tables,
            **_select_tables_to_count(published),
            "sql_plans": published["sql_plans"],
        }
    )


def merge_logs(log_df: DataFrame, data_dir: str) -> Tables:
    """Upsert new logs into the telemetry tables in ``data_dir`` and return the updated tables.

    Runs are merged as in :func:`merge_logged_runs`. Other rows are upserted by key, and an execution's stored
    plans are replaced by its first and last logged plans. Unmatched rows are preserved. Each application's log
    must be supplied from its first line. The merge is idempotent and safe to retry after an interruption.
    """
    spark = log_df.sparkSession
    updates = _build_log_tables(
        stage(parse_lines(log_df, keep_bad_text=True), "log-events")
    )
    existing_runs = (
        load(spark, data_dir, "runs")
        if exists(spark, table_path(data_dir, "runs"))
        else updates["runs"].limit(0)
    )
    updates["runs"] = _get_changed_runs(existing_runs, updates["runs"]).drop(
        "merge_action"
    )
    updates["sql_plans"] = plan_versions(
        filter_not_null(updates["sql_plans"], "plan_text")
    )
    merges = [
        partial(merge_rows, df, table_path(data_dir, name), MERGE_KEYS[name])
        for name, df in updates.items()
    ]
    return dict(zip(updates, run_concurrently(spark, merges)))


def build_history_report(log_df: DataFrame, tables: Tables) -> DataFrame:
    """Report row counts, planned and executed sort-merge joins, and regressions per logged or stored application."""
    app_ids = (
        get_logged_app_ids(log_df).union(tables["runs"].select("app_id")).distinct()
    )
    row_counts = left_join_fill_zero(
        app_ids, _count_rows_per_app(_select_tables_to_count(tables)), ["app_id"]
    ).fillna(False, "has_run")
    plans_by_app = plan_census(tables["sql_plans"]).groupBy("app_id")
    report = left_join_fill_zero(
        row_counts,
        plans_by_app.agg(*totals("planned_sort_merge_joins", "sort_merge_joins")),
        ["app_id"],
    )
    regressions = run_regressions(tables["runs"], tables["tasks"]).select(
        "app_id", "previous_app_id", "verdict"
    )
    return report.join(regressions, "app_id", "left")


def merge_logged_runs(table: KeyedTable, log_df: DataFrame) -> DataFrame:
    """Upsert runs from new logs and return the merged table with a ``merge_action`` column.

    Logged values overwrite stored ones unless they are null, and a new run requires a name and a start time.
    Only changed runs are written, as a new table version, so an interruption cannot lose data.
    """
    changes = stage(
        _get_changed_runs(table.read(), RUNS.from_log(log_df)), "run-changes"
    )
    table.upsert(table.next_version(), changes.drop("merge_action"))
    return (
        table.read()
        .join(changes.select("app_id", "merge_action"), "app_id", "left")
        .fillna("kept", "merge_action")
    )


def _build_log_tables(lines: DataFrame) -> dict[str, DataFrame]:
    bad_lines = (
        lines.filter(col("kind").isNull())
        .select("app_id", "log_path", "line_no", "line")
        .distinct()
    )
    return {name: table.from_events(lines) for name, table in TELEMETRY.items()} | {
        "bad_lines": bad_lines
    }


def _get_changed_runs(existing_runs: DataFrame, logged_runs: DataFrame) -> DataFrame:
    updates = logged_runs.select(
        "app_id", struct(*RUN_VALUE_COLUMNS, "settings").alias("offer")
    )
    joined = updates.join(
        existing_runs.withColumn("before", struct(*RUN_VALUE_COLUMNS)), "app_id", "left"
    )
    merged = joined.withColumns(
        {name: coalesce(f"offer.{name}", name) for name in RUN_VALUE_COLUMNS}
    )
    if "settings" in existing_runs.columns:
        merged = merged.withColumn("settings", coalesce("settings", "offer.settings"))
    is_new = col("before").isNull()
    has_changed = col("before") != struct(*RUN_VALUE_COLUMNS)
    changes = merged.filter(
        when(is_new, all_not_null("name", "start_ms")).otherwise(has_changed)
    )
    return changes.select(
        *existing_runs.columns,
        when(is_new, "inserted").otherwise("updated").alias("merge_action"),
    )


def _select_tables_to_count(tables: Tables) -> Tables:
    aliases = {"runs": "has_run", "stages": "stage_attempts"}
    return {
        aliases.get(name, name): tables[name]
        for name in ("runs", "jobs", "stages", "tasks", "executors")
    }


def _count_rows_per_app(tables: Tables) -> DataFrame:
    tagged_rows = union_all(
        df.select("app_id", lit(name).alias("counted_as"))
        for name, df in tables.items()
    )
    counts = tagged_rows.groupBy("app_id").agg(
        *[count_if(col("counted_as") == name).alias(name) for name in tables]
    )
    return counts.withColumn("has_run", col("has_run") > 0)
