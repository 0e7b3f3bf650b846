"""Parse log lines into flat, typed events.

A log is a table of ``log_path``, ``line_no`` and ``line``. An event is a line that is one complete JSON
object with a string ``Event`` field; its kind is the text after ``SparkListener`` in that field. Fields of
the wrong type are treated as missing. Logs are ordered by the number in the file name, then by line number.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    map_entries,
    min_by,
    regexp_extract,
    schema_of_variant,
    struct,
    substr,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# Most events have no application ID, so it is extracted from the rolling log's path.
LOG_FOLDER_PREFIX = "eventlog_v2_"
LOG_PATH_PATTERN = rf"\A{LOG_FOLDER_PREFIX}([^/]+)/events_[0-9]+_\1\z"

# Maps each event column to its type and its path in Spark's JSON protocol.
FIELDS = {
    "event": ("string", "Event"),
    "app_name": ("string", "App Name"),
    "timestamp_ms": ("bigint", "Timestamp"),
    "exit_code": ("int", "ExitCode"),
    "settings": ("settings", "Spark Properties"),
    "executor_id": ("string", "Executor ID"),
    "host": ("string", "Executor Info > Host"),
    "cores": ("int", "Executor Info > Total Cores"),
    "job_id": ("bigint", "Job ID"),
    "job_start_ms": ("bigint", "Submission Time"),
    "job_end_ms": ("bigint", "Completion Time"),
    "stage_ids": ("ids", "Stage IDs"),
    "description": ("string", "Properties > spark.job.description"),
    "job_execution_id": ("string", "Properties > spark.sql.execution.id"),
    "outcome": ("string", "Job Result > Result"),
    "stage_id": ("bigint", "Stage Info > Stage ID"),
    "stage_attempt": ("int", "Stage Info > Stage Attempt ID"),
    "stage_name": ("string", "Stage Info > Stage Name"),
    "num_tasks": ("int", "Stage Info > Number of Tasks"),
    "parent_ids": ("ids", "Stage Info > Parent IDs"),
    "scopes": ("scopes", "Stage Info > RDD Info"),
    "stage_start_ms": ("bigint", "Stage Info > Submission Time"),
    "stage_end_ms": ("bigint", "Stage Info > Completion Time"),
    "failure_reason": ("string", "Stage Info > Failure Reason"),
    "execution_id": ("bigint", "executionId"),
    "plan_text": ("string", "physicalPlanDescription"),
    "task_stage_id": ("bigint", "Stage ID"),
    "task_stage_attempt": ("int", "Stage Attempt ID"),
    "task_id": ("bigint", "Task Info > Task ID"),
    "partition_id": ("bigint", "Task Info > Partition ID"),
    "attempt": ("int", "Task Info > Attempt"),
    "task_executor_id": ("string", "Task Info > Executor ID"),
    "launch_ms": ("bigint", "Task Info > Launch Time"),
    "finish_ms": ("bigint", "Task Info > Finish Time"),
    "failed": ("boolean", "Task Info > Failed"),
    "end_reason": ("string", "Task End Reason > Reason"),
    "deserialize_ms": ("bigint", "Task Metrics > Executor Deserialize Time"),
    "run_ms": ("bigint", "Task Metrics > Executor Run Time"),
    "cpu_ns": ("bigint", "Task Metrics > Executor CPU Time"),
    "gc_ms": ("bigint", "Task Metrics > JVM GC Time"),
    "memory_spill_bytes": ("bigint", "Task Metrics > Memory Bytes Spilled"),
    "disk_spill_bytes": ("bigint", "Task Metrics > Disk Bytes Spilled"),
    "remote_read_bytes": (
        "bigint",
        "Task Metrics > Shuffle Read Metrics > Remote Bytes Read",
    ),
    "local_read_bytes": (
        "bigint",
        "Task Metrics > Shuffle Read Metrics > Local Bytes Read",
    ),
    "shuffle_read_rows": (
        "bigint",
        "Task Metrics > Shuffle Read Metrics > Total Records Read",
    ),
    "fetch_wait_ms": (
        "bigint",
        "Task Metrics > Shuffle Read Metrics > Fetch Wait Time",
    ),
    "shuffle_write_bytes": (
        "bigint",
        "Task Metrics > Shuffle Write Metrics > Shuffle Bytes Written",
    ),
    "input_bytes": ("bigint", "Task Metrics > Input Metrics > Bytes Read"),
    "input_rows": ("bigint", "Task Metrics > Input Metrics > Records Read"),
    "output_bytes": ("bigint", "Task Metrics > Output Metrics > Bytes Written"),
    "output_rows": ("bigint", "Task Metrics > Output Metrics > Records Written"),
}

# The JSON reader would coerce any value to a string, so strings and array elements are read as variants
# and type-checked afterwards.
JSON_READ_TYPES = {
    "string": "variant",
    "ids": "array<variant>",
    "scopes": "array<variant>",
    "settings": "map<string, variant>",
}

# Accept only standard JSON, but raise the size limits because large query plans exceed the reader's defaults.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNestingDepth": str(2**31 - 1),
    "columnNameOfCorruptRecord": "flawed",
}


def get_nested_fields(json_object: str) -> tuple[str, ...]:
    """Return the names of the :data:`FIELDS` nested under the given top-level JSON object."""
    return tuple(
        name
        for name, (_, path) in FIELDS.items()
        if path.startswith(f"{json_object} > ")
    )


def log_lines(log: DataFrame) -> DataFrame:
    """Filter to rows with a valid event log path, and extract ``app_id`` and ``file_no`` from it."""
    folder, file_name = (substring_index("log_path", "/", index) for index in (1, -1))
    return log.filter(col("log_path").rlike(LOG_PATH_PATTERN)).withColumns(
        {
            "app_id": substr(folder, lit(len(LOG_FOLDER_PREFIX) + 1)),
            "file_no": substring_index(
                substring_index(file_name, "_", 2), "_", -1
            ).try_cast("bigint"),
        }
    )


def parse_lines(
    log: DataFrame, fields: Iterable[str] = FIELDS, keep_bad_text: bool = False
) -> DataFrame:
    """Parse each log line into its ``kind`` and the requested :data:`FIELDS`; ``kind`` is null for invalid events.

    Each line is parsed once, against a fixed schema of just those fields. With ``keep_bad_text``, the
    raw text of invalid events is kept in ``line``. Supports streaming DataFrames.
    """
    field_names = list(dict.fromkeys(["event", *fields]))
    # The reader stops after one value. To detect trailing content, wrap the line in an array followed by a sentinel:
    # the line's own hash, which it cannot contain. Any trailing content displaces the sentinel from index 1.
    sentinel = xxhash64("line")
    wrapped_json = concat(
        lit('{"items":['), "line", lit(',{"seal":'), sentinel.cast("string"), lit("}]}")
    )
    parsed = from_json(
        wrapped_json,
        f"items array<{_build_json_schema(field_names)}>, flawed string",
        JSON_OPTIONS,
    )
    # The generator blocks predicate pushdown, which would otherwise re-parse the line for each filter.
    lines = (
        log_lines(log)
        .select("*", inline(array(parsed)))
        .withColumn("json", get("items", 0))
    )
    # The reader skips malformed tokens and type mismatches alike. Distinguishing them requires a second,
    # strict parse of the few lines flagged as corrupt.
    is_well_formed = col("flawed").isNull() | try_parse_json("flawed").isNotNull()
    is_valid_json = (get("items", 1)["seal"] == sentinel) & is_well_formed
    event = when(is_valid_json, _extract_field("event"))
    return lines.select(
        "app_id",
        "log_path",
        "file_no",
        "line_no",
        regexp_extract(event, "(?s)SparkListener(.*)", 1).alias("kind"),
        *[_extract_field(name).alias(name) for name in field_names[1:]],
        *([when(event.isNull(), col("line")).alias("line")] if keep_bad_text else []),
    )


def read_events(
    log: DataFrame, kinds: Sequence[str], fields: Iterable[str]
) -> DataFrame:
    """Return events of the given kinds, parsing only lines with a kind name or an escape that could encode one."""
    may_match = reduce(or_, [col("line").contains(text) for text in (*kinds, "\\u00")])
    return parse_lines(log.filter(may_match), fields).filter(is_kind(*kinds))


def is_kind(*kinds: str) -> Column:
    """Check if an event is one of the given kinds."""
    return col("kind").isin(*kinds)


def log_position() -> Column:
    """Return a sort key that puts an application's lines in log order."""
    return struct("file_no", "line_no")


def first_event(kind: str, *columns: Column | str) -> Column:
    """Return an aggregate for the given columns of the first ``kind`` event, as a struct; null if there is none."""
    return min_by(struct(*columns), when(is_kind(kind), log_position()))


def _build_json_schema(field_names: Iterable[str]) -> str:
    schema_tree: dict = {"seal": "bigint"}
    for name in field_names:
        field_type, path = FIELDS[name]
        *parents, leaf = path.split(" > ")
        reduce(lambda node, key: node.setdefault(key, {}), parents, schema_tree)[
            leaf
        ] = JSON_READ_TYPES.get(field_type, field_type)

    def to_ddl(node: Mapping | str) -> str:
        if isinstance(node, str):
            return node
        return (
            "struct<"
            + ", ".join(f"`{key}`: {to_ddl(child)}" for key, child in node.items())
            + ">"
        )

    return to_ddl(schema_tree)


def _extract_field(name: str) -> Column:
    field_type, path = FIELDS[name]
    value = col(".".join(["json", *[f"`{key}`" for key in path.split(" > ")]]))
    if field_type == "string":
        return _cast_variant(value, "string")
    if field_type == "ids":
        return transform(value, lambda item: _cast_variant(item, "bigint"))
    if field_type == "scopes":
        scopes = transform(
            value, lambda rdd: try_parse_json(_get_variant_string(rdd, "Scope"))
        )
        return array_compact(
            transform(scopes, lambda scope: _get_variant_string(scope, "name"))
        )
    if field_type == "settings":
        return transform(
            map_entries(value),
            lambda entry: struct(
                entry["key"].alias("setting"),
                _cast_variant(entry["value"], "string").alias("setting_value"),
            ),
        )
    return value


def _cast_variant(variant: Column, data_type: str) -> Column:
    return when(
        schema_of_variant(variant) == data_type.upper(), variant.cast(data_type)
    )


def _get_variant_string(variant: Column, key: str) -> Column:
    return _cast_variant(try_variant_get(variant, f"$.{key}", "variant"), "string")
