"""Entry points that run the diagnostic reports on a directory of telemetry tables."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.diagnostics import (
    capacity,
    comparison,
    diagnosis,
    executors,
    jobs,
    lineage,
    matching,
    models,
    parallelism,
    postmortem,
    runs,
    shapes,
    stages,
    timeline,
)
from tripflow.plans.reports import load_plans
from tripflow.sources.datasets import load, load_tables


def run_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every run with its status, duration and data volume."""
    return runs.run_overview(*load_tables(spark, data_dir, "runs", "jobs", "tasks"))


def run_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's duration and input with the previous run of its workload."""
    return runs.run_regressions(*load_tables(spark, data_dir, "runs", "tasks"))


def run_series_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag runs whose duration is an outlier for their workload."""
    return runs.detect_duration_anomalies(load(spark, data_dir, "runs"))


def run_setting_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List setting changes between consecutive runs, to confirm that an experiment changed only one."""
    return runs.find_setting_changes(load(spark, data_dir, "runs"))


def job_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every job: its duration, the stages it ran and skipped, and its tasks."""
    return jobs.job_summary(*load_tables(spark, data_dir, "jobs", "tasks"))


def sql_execution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every SQL execution: its duration, rows, shuffle and spill."""
    return jobs.summarize_executions(*load_tables(spark, data_dir, "jobs", "tasks"))


def rank_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's stages by wall time to find the bottleneck."""
    return stages.rank_stages(*load_tables(spark, data_dir, "runs", "stages", "tasks"))


def stage_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spill, GC, fetch wait, scheduler delay, retries and failures for each stage attempt."""
    return stages.stage_pressure(load(spark, data_dir, "tasks"))


def retry_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the task time each stage lost to failures and recomputation."""
    return stages.retry_cost(load(spark, data_dir, "tasks"))


def task_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, quartiles and mean of five task metrics for each stage attempt."""
    return shapes.task_distribution(load(spark, data_dir, "tasks"))


def stage_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure duration and data skew for each stage attempt, and identify its hottest partition."""
    return shapes.stage_skew(load(spark, data_dir, "tasks"))


def classify_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stage attempt as serial, data skew, straggler, pressure or balanced."""
    return shapes.classify_stages(load(spark, data_dir, "tasks"))


def long_tail_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List straggler tasks with their host and whether data skew is the cause."""
    return shapes.long_tail_tasks(*load_tables(spark, data_dir, "tasks", "executors"))


def stage_parallelism(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stage attempt's task count with its available cores."""
    return parallelism.stage_parallelism(
        *load_tables(spark, data_dir, "stages", "tasks", "executors")
    )


def shuffle_width_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend more shuffle partitions for stages in which most tasks spill."""
    return parallelism.shuffle_width_advice(
        *load_tables(spark, data_dir, "tasks", "executors")
    )


def overpartitioned_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stages with so many short tasks that per-task overhead dominates."""
    return parallelism.overpartitioned_stages(load(spark, data_dir, "tasks"))


def executor_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each executor's utilization and its share of the run's work."""
    return executors.executor_usage(
        *load_tables(spark, data_dir, "runs", "executors", "tasks")
    )


def executor_pressure_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether resource pressure affects one executor or all executors of a stage."""
    return executors.classify_executor_pressure(load(spark, data_dir, "tasks"))


def host_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hosts across all runs by failures, GC and task speed."""
    return executors.host_health(*load_tables(spark, data_dir, "tasks", "executors"))


def task_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each workload's task failure reasons, their cost, and whether a single host is responsible."""
    return executors.summarize_failure_reasons(
        *load_tables(spark, data_dir, "runs", "tasks", "executors")
    )


def task_concurrency_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each application's task concurrency in ten-second slices."""
    return timeline.build_concurrency_timeline(load(spark, data_dir, "tasks"))


def run_idle_and_serial_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each run's wall time into idle, serial and parallel time."""
    return timeline.compute_idle_and_serial_time(
        *load_tables(spark, data_dir, "runs", "tasks")
    )


def run_capacity_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shared capacity usage during each run, to distinguish a slow job from a busy cluster."""
    return capacity.compute_capacity_usage(
        *load_tables(spark, data_dir, "runs", "executors")
    )


def failed_run_postmortem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each failed run's fatal stage and partition, lost task time, and time to recovery."""
    return postmortem.build_postmortems(
        *load_tables(spark, data_dir, "runs", "jobs", "stages", "tasks", "executors")
    )


def stage_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's critical path: the chain of stages that sets a lower bound on its duration."""
    return lineage.compute_critical_path(load(spark, data_dir, "stages"))


def stage_upstream_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each stage's upstream lineage: stages, sources, input and task time."""
    return lineage.compute_upstream_lineage(
        *load_tables(spark, data_dir, "stages", "tasks")
    )


def compare_runs_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's stages with those of the previous run."""
    return comparison.compare_by_stage(
        *load_tables(spark, data_dir, "runs", "jobs", "tasks")
    )


def fix_target_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each rerun against the targets for a spill, shuffle or serial-write fix."""
    return comparison.evaluate_fixes(*load_tables(spark, data_dir, "runs", "tasks"))


def judge_chosen_run_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every successful run against its workload's longest run on all four fix targets."""
    run_history, tasks = load_tables(spark, data_dir, "runs", "tasks")
    return comparison.evaluate_run_pairs(
        comparison.pair_with_longest_run(run_history), run_history, tasks
    )


def skew_repair_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a run's data skew was resolved in the next run, and report the speedup."""
    return comparison.evaluate_skew_fixes(
        *load_tables(spark, data_dir, "runs", "tasks")
    )


def match_stages_across_changed_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match equivalent stages of consecutive runs, and report which were added, removed, merged or split."""
    tables = load_tables(spark, data_dir, "runs", "jobs", "stages", "tasks")
    return matching.match_stages(*tables, load_plans(spark, data_dir))


def run_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that slowed down, along with their slowest stage and its task distribution."""
    return diagnosis.run_diagnosis(
        *load_tables(spark, data_dir, "runs", "stages", "tasks")
    )


def root_cause_hypothesis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each slow run's most likely root cause, the evidence, and one change to test."""
    tables = load_tables(
        spark, data_dir, "runs", "jobs", "stages", "tasks", "executors"
    )
    return diagnosis.diagnose_root_causes(*tables, load_plans(spark, data_dir))


def approx_task_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of task durations for each workload."""
    return models.compute_workload_percentiles(
        *load_tables(spark, data_dir, "runs", "tasks")
    )


def runtime_growth_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each workload's runtime against input size, and predict the runtime for twice the input."""
    return models.fit_runtime_growth(*load_tables(spark, data_dir, "runs", "tasks"))


def spill_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the earliest 70% of runs, and score the later runs' shuffle stages for spill risk."""
    return models.predict_spill_risk(
        *load_tables(spark, data_dir, "runs", "stages", "tasks")
    )


def stage_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stage attempts into four groups by task distribution."""
    return models.cluster_stage_shapes(load(spark, data_dir, "tasks"))
