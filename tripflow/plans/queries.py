"""Entry points that run the plan reports on a directory of telemetry tables."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.plans import reports
from tripflow.sources.datasets import load, load_tables


def plan_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scans, exchanges and joins by strategy in each SQL execution's final plan."""
    return reports.plan_census(reports.load_plans(spark, data_dir))


def missed_broadcasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report both input sizes of every sort-merge join and flag a side small enough to broadcast."""
    return reports.missed_broadcasts(reports.load_plans(spark, data_dir))


def exchange_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every shuffle with its keys, partition count and bytes per partition."""
    return reports.exchange_inventory(reports.load_plans(spark, data_dir))


def stage_plan_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the plan operators executed by each stage."""
    tables = load_tables(spark, data_dir, "jobs", "stages")
    return reports.stage_operators(*tables, reports.load_plans(spark, data_dir))


def stage_shuffle_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each stage attempt's task shape and the shuffles it read, with their keys and partition counts."""
    tables = load_tables(spark, data_dir, "jobs", "stages", "tasks")
    return reports.shuffle_inputs(*tables, reports.load_plans(spark, data_dir))


def plan_changes_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report operators added or removed since a workload's previous run, such as a dropped broadcast."""
    return reports.plan_changes(
        load(spark, data_dir, "runs"), reports.load_plans(spark, data_dir)
    )
