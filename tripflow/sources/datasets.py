"""Table schemas and loaders. Each table is stored in the data directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

# Trip record schema, with column names and order as published.
TRIP_RECORD = """
    VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
    passenger_count int, trip_distance double, RatecodeID int, store_and_fwd_flag string,
    PULocationID bigint, DOLocationID bigint, payment_type int, fare_amount double, extra double,
    mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double,
    total_amount double, congestion_surcharge double, airport_fee double
"""

TASK_METRICS = (
    "deserialize_ms",
    "run_ms",
    "cpu_ns",
    "gc_ms",
    "memory_spill_bytes",
    "disk_spill_bytes",
    "shuffle_read_bytes",
    "shuffle_read_rows",
    "fetch_wait_ms",
    "shuffle_write_bytes",
    "input_bytes",
    "input_rows",
    "output_bytes",
    "output_rows",
)

SCHEMAS = {
    "trips": f"{TRIP_RECORD}, pickup_year int, pickup_month int",
    "zones": "LocationID bigint, Borough string, Zone string, service_zone string",
    "zone_lines": "line_no bigint, line string",
    "event_log": "log_path string, line_no bigint, line string",
    "runs": """
        app_id string, name string, start_ms bigint, end_ms bigint, exit_code int,
        settings array<struct<setting: string, setting_value: string>>
    """,
    "jobs": """
        app_id string, job_id bigint, description string, execution_id bigint, stage_ids array<bigint>,
        start_ms bigint, end_ms bigint, outcome string
    """,
    "stages": """
        app_id string, stage_id bigint, stage_attempt int, name string, num_tasks int,
        parent_ids array<bigint>, scopes array<string>, start_ms bigint, end_ms bigint, failure_reason string
    """,
    "tasks": f"""
        app_id string, task_id bigint, stage_id bigint, stage_attempt int, partition_id bigint, attempt int,
        executor_id string, failed boolean, end_reason string, launch_ms bigint, duration_ms bigint,
        {", ".join(f"{metric} bigint" for metric in TASK_METRICS)}
    """,
    "executors": """
        app_id string, executor_id string, host string, cores int, added_ms bigint, removed_ms bigint
    """,
    # When only the latest version of each plan is stored, first_plan_text holds version 0.
    "sql_plans": "app_id string, execution_id bigint, plan_version int, plan_text string, first_plan_text string",
    "bad_lines": "app_id string, log_path string, line_no bigint, line string",
}

# Raw trip files arrive with varying schemas, so these tables have no declared schema.
RAW_TRIP_LAYOUTS = ("raw_trips_early", "raw_trips_late")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory of files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_trip_paths(data_dir: str) -> list[str]:
    """Return the paths of the raw trip files, one per layout."""
    return [table_path(data_dir, name) for name in RAW_TRIP_LAYOUTS]


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Load the named tables in the given order."""
    return [load(spark, data_dir, name) for name in names]
