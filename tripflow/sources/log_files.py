"""Reader for Spark event logs, in both single-file and rolling layouts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    monotonically_increasing_id,
    regexp_replace,
    substring_index,
    when,
)

from tripflow.operators.joins import enrich
from tripflow.runtime import materialize
from tripflow.sources.tables import stage

READABLE_SUFFIX = r"\.(zstd|zst|gz|inprogress)$"

# The text reader cannot decode Spark's framing for these codecs, and infers the codec from the last suffix only.
UNREADABLE_SUFFIX = r"\.(lz4|lzf|snappy|(lz4|lzf|snappy|zstd)\.inprogress|compact)$"


def read_log_files(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read all logs under a directory or glob pattern as ``log_path``, ``line_no`` and ``line``.

    Supports uncompressed, Zstandard and gzip files; other codecs raise an error instead of being skipped.
    Line numbers come from a sequential ID plus a per-split offset, which avoids shuffling the text.
    The IDs are staged first because two scans of the same files may produce different splits.
    """
    files = spark.read.load(log_dir, "binaryFile", recursiveFileLookup=True).select(
        "path"
    )
    if unreadable := files.filter(col("path").rlike(UNREADABLE_SUFFIX)).first():
        raise ValueError(
            f"Cannot read {unreadable.path}; decompress it, or leave it out with a glob pattern"
        )

    split_keys = ["file", "split_start"]
    raw_lines = spark.read.text(log_dir, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line"),
    )
    staged_lines = stage(raw_lines, "log-lines")
    splits = staged_lines.groupBy(*split_keys).agg(
        F.min("serial").alias("first_serial"), count("*").alias("lines")
    )
    preceding_line_count = F.sum("lines").over(
        Window.partitionBy("file").orderBy("split_start")
    ) - col("lines")
    offset = preceding_line_count - col("first_serial") + 1
    offsets = splits.select(
        *split_keys, _log_path("file").alias("log_path"), offset.alias("offset")
    )
    lines_with_offsets = enrich(staged_lines, materialize(offsets), split_keys, "inner")
    return lines_with_offsets.select(
        "log_path", (col("serial") + col("offset")).alias("line_no"), "line"
    )


def _log_path(path_column: str) -> Column:
    """Normalize a log path to ``directory/file``, treating a single-file log as the first file of a rolling log."""
    path = regexp_replace(path_column, READABLE_SUFFIX, "")
    file_name, relative_path = (substring_index(path, "/", -depth) for depth in (1, 2))
    rolling_path = format_string("eventlog_v2_%s/events_1_%s", file_name, file_name)
    return when(relative_path.startswith("eventlog_v2_"), relative_path).otherwise(
        rolling_path
    )
