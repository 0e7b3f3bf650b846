"""Small synthetic test tables made up mostly of edge cases.

Values are sampled from small pools to produce combinations of ties, duplicates, nulls, zeros and orphaned foreign keys.
"""

import json
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripflow.sources.datasets import SCHEMAS, TASK_METRICS, TRIP_RECORD

EARLY_SCHEMA = "source_file string, " + (
    TRIP_RECORD.replace("VendorID int", "VendorID bigint")
    .replace("passenger_count int", "passenger_count double")
    .replace("RatecodeID int", "RatecodeID double")
    .replace(
        "congestion_surcharge double, airport_fee double", "congestion_surcharge string"
    )
)
LATE_SCHEMA = "source_file string, dispatch_note string, " + (
    TRIP_RECORD.replace("passenger_count int", "passenger_count bigint")
    .replace("RatecodeID int", "RateCodeID bigint")
    .replace("airport_fee", "Airport_fee")
)
ALL_SCHEMAS = {
    **SCHEMAS,
    "raw_trips_early": EARLY_SCHEMA,
    "raw_trips_late": LATE_SCHEMA,
}

# 2024-03-10 02:30 does not exist in New York: it falls in the daylight saving time gap.
TIMES = (
    None,
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 10, 31, 23, 59, 59, 999999),
    datetime(2010, 1, 1),
)
RESULTS = ("JobFailed", "JobSucceeded")
OPERATORS = (
    "Exchange",
    "Exchange",
    "SortMergeJoin Inner",
    "SortMergeJoin(skew=true) LeftOuter",
    "BroadcastExchange",
    "ReusedExchange",
    "Sort",
    "CartesianProduct",
    "Scan parquet lake.Exchange (old)",
    "ShuffleQueryStage",
)
ARGUMENTS = (
    "hashpartitioning(a#12, b#13L, 200), ENSURE_REQUIREMENTS, [plan_id=5]",
    "rangepartitioning(a#12 ASC NULLS FIRST, c#1 DESC NULLS LAST, 0), ENSURE_REQUIREMENTS",
    "RoundRobinPartitioning(64), REPARTITION_BY_NUM",
    "SinglePartition, ENSURE_REQUIREMENTS",
    "UnknownPartitioning(3)",
)


def write_table(data_dir: Path, name: str, rows: list[dict], part: int = 0) -> None:
    """Write rows as one Parquet part file of the named table."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(ALL_SCHEMAS[name]))
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_dir / f"part-{part}.parquet"
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table as two Parquet part files and return the data directory path."""
    for name, rows in tables.items():
        for part in range(2):
            write_table(data_dir, name, rows[part::2], part)
    return str(data_dir)


class EdgeCaseTableGenerator:
    """Generate all twelve tables from a random seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def one_of(self, *values):
        return self.random.choice(values)

    def some(self, values, max_size: int) -> list:
        return self.random.choices(list(values), k=self.random.randint(0, max_size))

    def all(self) -> dict[str, list[dict]]:
        apps = [f"app_{number}" for number in range(30)]
        tables = {
            "trips": [self.trip() | self.period() for _ in range(1500)],
            "raw_trips_early": self.delivery(range(2019, 2022), self.early_values),
            "raw_trips_late": self.delivery(range(2022, 2026), self.late_values),
            "zones": [
                {"LocationID": zone, "Borough": name}
                for zone, name in enumerate(("a", "A", None, "A "))
            ],
            "zone_lines": self.zone_lines(),
            "runs": [self.run(app) for app in apps[2:]],
            "jobs": [
                self.job(app, job)
                for app in apps[:-2]
                for job in range(self.random.randint(0, 4))
            ],
            "stages": [row for app in apps[:-2] for row in self.stages(app)],
            "tasks": [
                self.task(app, task)
                for app in apps[:-3]
                for task in range(self.one_of(1, 5, 40, 40, 700))
            ],
            "executors": [
                self.executor(app, name)
                for app in apps[:-1]
                for name in sorted(set(self.some("123", 4)))
            ],
            "sql_plans": [row for app in apps[1:-2] for row in self.plans(app)],
            "event_log": self.log(
                ["app_2", "app_3", "app_4", "new_1", "new_2", "new_3", "new_4"]
            ),
        }
        for rows in tables.values():
            self.random.shuffle(rows)
        return tables

    def period(self) -> dict:
        recent = [(2024, month) for month in (3, 9, 10, 11)]
        year, month = self.one_of(
            (2018, 12), (2019, 1), (2022, 6), (2023, 1), *recent, (2025, 1)
        )
        return {"pickup_year": year, "pickup_month": month}

    def trip(self) -> dict:
        return {
            "VendorID": self.one_of(None, 1),
            "tpep_pickup_datetime": self.one_of(*TIMES),
            "tpep_dropoff_datetime": self.one_of(*TIMES[:2]),
            "passenger_count": self.one_of(None, 0, 2),
            "trip_distance": self.one_of(None, 0.0, 0.01, 1.5, 12345678.9),
            "RatecodeID": self.one_of(None, 1, 1, 1, 2, 7, 99),
            "store_and_fwd_flag": self.one_of(None, "", "N"),
            "PULocationID": self.one_of(None, 0, 1, 1, 2, 999),
            "DOLocationID": self.one_of(None, 1, 2, 3, 7),
            "payment_type": self.one_of(None, 1),
            "fare_amount": self.one_of(None, 0.1, -5.0),
            "tip_amount": self.one_of(None, 0.2),
            "total_amount": self.one_of(None, 0.0, 10.1, -10.1),
        }

    def early_values(self) -> dict:
        return {
            "passenger_count": self.one_of(None, 1.0, 2.7, -2.7, float("nan"), 1e12),
            "congestion_surcharge": self.one_of(
                None, "2.5", " 2.50 ", "", "2,5", "n/a", "-.5"
            ),
        }

    def late_values(self) -> dict:
        return {
            "passenger_count": self.one_of(None, 1, 2**31),
            "RateCodeID": self.one_of(None, 1, 2**40),
            "Airport_fee": self.one_of(None, 1.25),
            "dispatch_note": self.one_of(None, 'a "note"\n'),
        }

    def delivery(self, years, make_overrides) -> list[dict]:
        files = [
            f"trips_{year}-{month:02d}.parquet"
            for year in years
            for month in range(1, 13)
        ]
        files += [f"trips_{years[0]}-13.parquet", f"trips_{years[0]}-01.parquet.part"]
        return [
            self.trip() | make_overrides() | {"source_file": name}
            for name in files
            for _ in range(3)
        ]

    def zone_lines(self) -> list[dict]:
        edge_cases = [
            '"1","A",x,y',
            '001,"B, upper","say ""hi""",',
            "2,,N/A",
            '3,"", é ,z,extra',
            "x,A,b,c",
            "2.5,A,b,c",
        ]
        records = edge_cases + [
            f"{zone},Far,Zone {zone},Outer"
            for zone in range(10, 10 + 265 - len(edge_cases))
        ]
        lines = ['"LocationID",Borough,"Zone",service_zone', "", *records]
        return [
            {"line_no": line_no, "line": line}
            for line_no, line in enumerate(lines, start=1)
        ]

    def instant(self) -> int:
        return self.one_of(0, 5000, 9999, 10000, 10001, 20000, 45000, 60000, 130000)

    def run(self, app: str) -> dict:
        entries = [None, {"setting": None, "setting_value": "x"}]
        for name in ("a", "spark.executor.memory"):
            entries += [
                {"setting": name, "setting_value": value}
                for value in (None, "1g", "1G", "")
            ]
        start = self.one_of(0, 5000, 10000)
        return {
            "app_id": app,
            "name": self.one_of("daily", "daily", "daily", "Daily", "daily "),
            "start_ms": start,
            "end_ms": self.one_of(
                None,
                *[
                    start + duration
                    for duration in (0, -1, 10000, 20000, 20000, 40000, 900000)
                ],
            ),
            "exit_code": self.one_of(None, 0, 0, 0, 0, 1),
            "settings": self.one_of(None, self.some(entries, 4), self.some(entries, 4)),
        }

    def job(self, app: str, job: int) -> dict:
        return {
            "app_id": app,
            "job_id": job,
            "description": self.one_of(None, "", "save"),
            "execution_id": self.one_of(None, 0, 0, 1),
            "stage_ids": self.some([None, *range(7)], 5),
            "start_ms": self.instant(),
            "end_ms": self.one_of(None, self.instant(), self.instant()),
            "outcome": self.one_of(None, "JobFailed"),
        }

    def stages(self, app: str) -> list[dict]:
        codegen_scopes = [
            f"WholeStageCodegen ({codegen_id})" for codegen_id in (1, 2, 11)
        ]
        scopes = (None, "Exchange", "WriteFiles", "Scan parquet t", *codegen_scopes)
        attempts = sorted(
            set(
                self.some(
                    [(stage, attempt) for stage in range(8) for attempt in (0, 0, 1)],
                    14,
                )
            )
        )
        return [
            {
                "app_id": app,
                "stage_id": stage,
                "stage_attempt": attempt,
                "name": self.one_of("save", "count"),
                "num_tasks": self.one_of(0, 1, 9),
                "parent_ids": self.some([None, *range(-1, 8)], 5),
                "scopes": self.some(scopes, 4),
                "start_ms": self.one_of(None, 0, 10000, self.instant()),
                "end_ms": self.instant(),
                "failure_reason": self.one_of(None, None, ""),
            }
            for stage, attempt in attempts
        ]

    def task(self, app: str, task: int) -> dict:
        return {
            "app_id": app,
            "task_id": task,
            "stage_id": self.one_of(0, 0, 0, 1, 2, 3, 4, 9),
            "stage_attempt": self.one_of(0, 0, 1),
            "partition_id": self.random.randrange(6),
            "attempt": self.one_of(0, 1),
            "executor_id": self.one_of("1", "2", "3", "01"),
            "failed": self.random.random() < 0.2,
            "end_reason": self.one_of(
                "Success",
                "a",
                "B",
                "\N{GRINNING FACE}",
                "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
            ),
            "launch_ms": self.instant(),
            "duration_ms": self.one_of(0, 0, 1, 50, 50, 500, 500, 5000, 10000, 35000),
            **{
                metric: self.one_of(None, 0, 0, 0, 10, 10, 100, 2**31)
                for metric in TASK_METRICS
            },
            "gc_ms": self.one_of(None, 0, 10, 100),
            "fetch_wait_ms": self.one_of(None, 0, 0, 1000),
        }

    def executor(self, app: str, name: str) -> dict:
        return {
            "app_id": app,
            "executor_id": name,
            "host": self.one_of("h", "H", "g", f"only-{app}"),
            "cores": self.one_of(0, 4, 100),
            "added_ms": self.one_of(0, self.instant()),
            "removed_ms": self.one_of(None, self.instant()),
        }

    def plans(self, app: str) -> list[dict]:
        versions = sorted(
            set(
                self.some(
                    [
                        (execution, version)
                        for execution in (0, 1)
                        for version in (0, 2, 10)
                    ],
                    5,
                )
            )
        )
        return [
            {
                "app_id": app,
                "execution_id": execution,
                "plan_version": version,
                "plan_text": self.plan_text(),
            }
            for execution, version in versions
        ]

    def plan_text(self) -> str:
        tree = ["== Physical Plan =="]
        blocks = []
        indent = 0
        for node in range(1, self.random.randint(1, 16)):
            indent = self.one_of(
                indent + 3, indent + 3, indent, max(indent - 3, 0), max(indent - 7, 0)
            )
            operator = self.one_of(*OPERATORS)
            size = self.one_of(
                "",
                "",
                "",
                "10.0 MiB, rowCount=8.73E+5",
                "10240.0 KiB",
                "10.1 MiB",
                "0.0 B",
                "2.5 TiB",
            )
            statistics = f", Statistics(sizeInBytes={size})" if size else ""
            branch = self.one_of("+- ", ":- ").rjust(indent) if indent else ""
            tree.append(
                f"{branch}{self.one_of('', '* ')}{operator} ({node}){statistics}"
            )
            extra_lines = (
                ["+- == Initial Plan =="],
                ["+- == Final Plan =="],
                ["   +- Exchange"],
                [""],
            )
            tree += self.one_of(*[[]] * 25, *extra_lines)
            codegen_tag = self.one_of("", " [codegen id : 1]", " [codegen id : 2]")
            arguments = self.one_of("", *[f"\nArguments: {text}" for text in ARGUMENTS])
            blocks.append(
                f"({node}) {operator.split('(')[0].split()[0]}{codegen_tag}\nInput [1]: [a#12]{arguments}"
            )
        return "\n".join(tree) + "\n\n\n" + "\n\n".join(blocks)

    def event(self) -> dict:
        stage = {
            "Stage ID": self.one_of(0, 1, 2),
            "Stage Attempt ID": self.one_of(0, 1),
        }
        scopes = [
            {},
            {"Scope": '{"id":"1"}'},
            {"Scope": '{"name":"Exchange"}'},
            {"Scope": '{"name":"é \\"x\\""}'},
        ]
        stage_info = stage | {
            "Stage Name": self.one_of("save", "a\tb"),
            "Number of Tasks": self.one_of(1, 5),
            "Parent IDs": self.some(range(3), 3),
            "RDD Info": self.some(scopes, 3),
            "Submission Time": self.instant(),
            "Completion Time": self.instant(),
            **self.one_of({}, {}, {}, {"Failure Reason": "lost\nagain"}),
        }
        task = stage | {
            "Task Info": {
                "Task ID": self.random.randrange(25),
                "Executor ID": self.one_of("1", "2"),
                "Launch Time": self.instant(),
                "Finish Time": self.instant(),
                "Failed": self.one_of(True, False, False),
            },
            "Task End Reason": {
                "Reason": self.one_of("Success", "Success", "Resubmitted")
            },
            "Task Metrics": {
                "JVM GC Time": 3,
                "Disk Bytes Spilled": 2**33,
                "Shuffle Read Metrics": {
                    "Remote Bytes Read": 1,
                    "Local Bytes Read": 2,
                    "Fetch Wait Time": 7,
                },
            },
        }
        executor = {
            "Executor ID": self.one_of("1", "01", "2"),
            "Timestamp": self.instant(),
        }
        plan = {
            "executionId": self.one_of(0, 1, 2),
            "physicalPlanDescription": f"TaskEnd\n{self.random.random()}",
        }
        properties = {
            "spark.job.description": 'save "é"',
            "spark.sql.execution.id": self.one_of("3", "x"),
        }
        event_type, fields = self.one_of(
            (
                "ApplicationStart",
                {"App Name": self.one_of("daily", "é"), "Timestamp": self.instant()},
            ),
            (
                "ApplicationEnd",
                {"Timestamp": self.instant(), "ExitCode": self.one_of(0, 1)},
            ),
            (
                "EnvironmentUpdate",
                {
                    "Spark Properties": {
                        "spark.sql.shuffle.partitions": self.one_of("8", "auto")
                    }
                },
            ),
            (
                "ExecutorAdded",
                executor
                | {"Executor Info": {"Host": self.one_of("g", "h"), "Total Cores": 4}},
            ),
            ("ExecutorRemoved", executor),
            ("BlockManagerAdded", executor),
            *[
                (
                    "JobStart",
                    {
                        "Job ID": self.random.randrange(6),
                        "Stage IDs": [2, 1, 1],
                        "Properties": properties,
                    },
                )
            ]
            * 2,
            *[
                (
                    "JobEnd",
                    {
                        "Job ID": self.random.randrange(6),
                        "Job Result": {"Result": self.one_of(*RESULTS)},
                    },
                )
            ]
            * 2,
            ("StageSubmitted", {"Stage Info": stage_info}),
            ("StageCompleted", {"Stage Info": stage_info}),
            ("SQLExecutionStart", plan),
            ("SQLAdaptiveExecutionUpdate", plan),
            *[("TaskStart", task), ("TaskEnd", task)] * 6,
        )
        package = (
            "org.apache.spark.sql.execution.ui." if event_type.startswith("SQL") else ""
        )
        return {"Event": f"{package}SparkListener{event_type}"} | self.with_gaps(fields)

    def with_gaps(self, fields: dict) -> dict:
        sampled = {
            key: value for key, value in fields.items() if self.random.random() > 0.08
        }
        return {
            key: self.with_gaps(value) if isinstance(value, dict) else value
            for key, value in sampled.items()
        }

    def log(self, apps: list[str]) -> list[dict]:
        paths = [
            f"eventlog_v2_{app}/events_{file_index}_{app}"
            for app in apps
            for file_index in (1, 9, 10)
        ]
        rows = [
            {"log_path": "eventlog_v2_mute/events_1_mute", "line_no": 1, "line": ""}
        ]
        for path in [*paths, "eventlog_v2_app_2/appstatus_app_2", "notes.txt"]:
            for line_no in range(1, self.one_of(3, 15, 60)):
                text = json.dumps(self.event(), ensure_ascii=self.one_of(True, False))
                # Some lines are corrupted on purpose.
                truncated = text[: self.random.randrange(len(text))]
                line = self.one_of(
                    *[text] * 20, "", truncated, text + text, '{"Event":1}'
                )
                rows += [
                    {"log_path": path, "line_no": line_no, "line": line}
                ] * self.one_of(1, 1, 1, 3)
        return rows
