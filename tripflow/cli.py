"""Command-line interface to list jobs, run a job, load trips or event logs, or compare two runs."""

import argparse
import inspect
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripflow.catalog import queries
from tripflow.diagnostics.comparison import compare_two_runs, evaluate_two_runs
from tripflow.eventlog.loading import build_history_report, load_logs, merge_logs
from tripflow.runtime import scratch_path
from tripflow.session import build_session
from tripflow.sources.datasets import SCHEMAS, load_tables, table_path
from tripflow.sources.files import contains
from tripflow.sources.log_files import read_log_files
from tripflow.sources.tables import publish, read_table
from tripflow.trips.ingest import FILE_PREFIX, ZONE_COUNT, ResumableFullLoad
from tripflow.trips.model import HISTORY_YEARS


def _run_query(spark: SparkSession, options: argparse.Namespace) -> Iterator[DataFrame]:
    if options.output and contains(spark, options.output, options.data_dir):
        raise SystemExit(
            f"Replacing {options.output} would destroy the data folder; choose another --output"
        )
    result = queries()[options.job](spark, options.data_dir)
    yield publish(result, options.output) if options.output else result


def _load_trips(
    spark: SparkSession, options: argparse.Namespace
) -> Iterator[DataFrame]:
    first_year, last_year = options.years
    full_load = ResumableFullLoad(
        trip_sources=options.trips,
        zone_source=options.zones,
        trip_table=table_path(options.data_dir, "trips"),
        zone_table=table_path(options.data_dir, "zones"),
        progress=options.progress or scratch_path(spark, "load-progress"),
        years=range(first_year, last_year + 1),
        file_prefix=options.file_prefix,
        zone_count=options.zone_count,
    )
    full_load.run(spark)
    yield full_load.row_counts(spark)


def _load_logs(spark: SparkSession, options: argparse.Namespace) -> Iterator[DataFrame]:
    if options.logs.rstrip("/").endswith(".parquet"):
        log = read_table(spark, options.logs, schema=SCHEMAS["event_log"])
    else:
        log = read_log_files(spark, options.logs)
    yield (
        build_history_report(log, merge_logs(log, options.data_dir))
        if options.merge
        else load_logs(log, options.data_dir)
    )


def _compare_runs(
    spark: SparkSession, options: argparse.Namespace
) -> Iterator[DataFrame]:
    runs, jobs, tasks = load_tables(spark, options.data_dir, "runs", "jobs", "tasks")
    yield compare_two_runs(jobs, tasks, options.before, options.after)
    yield evaluate_two_runs(runs, tasks, options.before, options.after)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripflow", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to print"
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="describe every job").set_defaults(action=None)

    run_parser = subparsers.add_parser("run", help="run one job on a data folder")
    run_parser.add_argument(
        "job", choices=queries(), metavar="job", help="a name from the list command"
    )
    run_parser.add_argument("data_dir", help="the folder that holds the tables")
    run_parser.add_argument(
        "--output", help="a Parquet table to replace with the whole result"
    )
    run_parser.set_defaults(action=_run_query)

    trips_parser = subparsers.add_parser(
        "load-trips", help="replace the trip and zone tables of a data folder"
    )
    trips_parser.add_argument("data_dir", help="the folder to write the tables to")
    trips_parser.add_argument(
        "--trips",
        nargs="+",
        required=True,
        help="monthly Parquet files, or glob patterns for them",
    )
    trips_parser.add_argument(
        "--zones", required=True, help="the zone lookup, a CSV file with a header"
    )
    trips_parser.add_argument(
        "--years",
        nargs=2,
        type=int,
        default=(HISTORY_YEARS[0], HISTORY_YEARS[-1]),
        metavar="YEAR",
    )
    trips_parser.add_argument(
        "--file-prefix",
        default=FILE_PREFIX,
        help="what stands before YYYY-MM in a file's name",
    )
    trips_parser.add_argument(
        "--zone-count",
        type=int,
        default=ZONE_COUNT,
        help="how many zones the lookup must have",
    )
    trips_parser.add_argument(
        "--progress",
        help="a folder for this load; name it again to resume after a stop",
    )
    trips_parser.set_defaults(action=_load_trips)

    logs_parser = subparsers.add_parser(
        "load-logs", help="replace or extend the telemetry tables of a data folder"
    )
    logs_parser.add_argument("data_dir", help="the folder to write the tables to")
    logs_parser.add_argument(
        "--logs",
        required=True,
        help="Spark's event log folder, or a .parquet table of log lines",
    )
    logs_parser.add_argument(
        "--merge",
        action="store_true",
        help="keep the stored history and add the logs to it",
    )
    logs_parser.set_defaults(action=_load_logs)

    compare_parser = subparsers.add_parser(
        "compare", help="set two applications side by side and judge the change"
    )
    compare_parser.add_argument(
        "data_dir", help="the folder that holds the telemetry tables"
    )
    compare_parser.add_argument(
        "before", help="the id of the application before a change"
    )
    compare_parser.add_argument("after", help="the id of the application after it")
    compare_parser.set_defaults(action=_compare_runs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.action is None:
        for name, query in queries().items():
            print(f"{name:35} {inspect.getdoc(query).splitlines()[0]}")
    else:
        for result in options.action(build_session("tripflow"), options):
            result.show(options.rows, truncate=80)
