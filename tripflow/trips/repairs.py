"""Validate that performance optimizations do not change job results."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tripflow.operators.diff import compare_results
from tripflow.operators.filters import union_all
from tripflow.runtime import run_concurrently
from tripflow.sources.tables import publish, temporary_name
from tripflow.trips.fares import enrich_fares
from tripflow.trips.flows import borough_flows
from tripflow.trips.routes import write_route_stats

REPORT_VARIANTS = ("before", "after")
BASELINE_SHUFFLE_PARTITIONS = 8


def validate_optimizations(
    trips: DataFrame, zones: DataFrame, output: str
) -> DataFrame:
    """Write the baseline and optimized variants of each report under ``output`` and compare the results.

    The optimizations are more shuffle partitions for the route statistics, salting for the fare enrichment,
    and broadcast joins for the borough flows.
    """
    spark = trips.sparkSession

    def run_route_stats(path: str, partitions: int | None) -> DataFrame:
        with temporary_name(trips, "trips") as table:
            return write_route_stats(spark, table, path, partitions=partitions)

    def run_fare_enrichment(path: str, strategy: str) -> DataFrame:
        return publish(enrich_fares(trips, strategy=strategy), path)

    def run_borough_flows(path: str, strategy: str) -> DataFrame:
        return publish(borough_flows(trips, zones, strategy=strategy), path)

    def compare_variants(
        job_name: str, run_job: Callable[..., DataFrame], *options: object
    ) -> DataFrame:
        results = [
            run_job(f"{output}/{job_name}/{variant}", option)
            for variant, option in zip(REPORT_VARIANTS, options)
        ]
        return compare_results(*results).select(lit(job_name).alias("job_name"), "*")

    checks = [
        partial(
            compare_variants,
            "route_stats_history",
            run_route_stats,
            BASELINE_SHUFFLE_PARTITIONS,
            None,
        ),
        partial(
            compare_variants,
            "fare_rule_enrichment",
            run_fare_enrichment,
            "merge",
            "salted",
        ),
        partial(
            compare_variants, "borough_flows", run_borough_flows, "merge", "broadcast"
        ),
    ]
    return union_all(run_concurrently(spark, checks))
