"""Readers and gzip writers for CSV files with headers. Columns are read as strings by default."""

import csv
import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_csv,
    inline,
    lit,
    nullif,
    struct,
    to_csv,
)
from pyspark.sql.types import StructType

from tripflow.operators.layout import repartition_evenly
from tripflow.sources.files import glob_paths, rename, replacing

# Escape quotes inside quoted fields by doubling them, and preserve leading and trailing whitespace.
DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A gzip member ends with its little-endian uncompressed length, so below 16 MiB its last byte is 0.
GZIP_MEMBER_BYTES = 8 * 1024 * 1024


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files that each start with a header. Without a schema, every column is a string."""
    return spark.read.options(header=True, **DIALECT).csv(path, schema)


def parse_csv_lines(lines_df: DataFrame) -> DataFrame:
    """Parse a CSV file with a header, stored as rows of ``line_no`` and ``line``, into string columns.

    Empty lines are skipped; empty or missing fields become null.
    """
    header = lines_df.orderBy("line_no").first()
    if header is None:
        raise ValueError("The CSV file is empty: it has no header")
    column_names = next(csv.reader([header.line.removeprefix("\N{BYTE ORDER MARK}")]))
    schema = ", ".join(f"field_{index} string" for index in range(len(column_names)))
    records_df = lines_df.filter(
        (col("line_no") > header.line_no) & (col("line") != "")
    )
    parsed_df = records_df.select(inline(array(from_csv("line", schema, DIALECT))))
    return parsed_df.select(
        *[nullif(col(field), lit("")) for field in parsed_df.columns]
    ).toDF(*column_names)


def write_csv_parts(df: DataFrame, path: str, num_files: int) -> None:
    """Overwrite a directory with gzip CSV files of roughly equal size, each with its own header."""
    writer = repartition_evenly(df, num_files).write.options(
        header=True, compression="gzip", **DIALECT
    )
    with replacing(df.sparkSession, path) as output_dir:
        writer.csv(output_dir)


def write_csv_file(df: DataFrame, path: str, file_stem: str) -> None:
    """Overwrite a directory with a single gzip CSV file that has one header line.

    A gzip file can consist of multiple members, so tasks format and compress their rows in parallel and
    the single write task only concatenates the members. The write uses Spark's text writer, which commits
    safely on any file system. That writer appends a separator to each record, so each member's trailing
    zero byte is stripped before the shuffle and restored by using NUL as the line separator.
    """
    spark = df.sparkSession

    def compress_member(data: bytes) -> bytes:
        return gzip.compress(data, compresslevel=6, mtime=0)[:-1]

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = b"".join(batch.column(0).to_numpy(zero_copy_only=False))
            members = [
                compress_member(data[start : start + GZIP_MEMBER_BYTES])
                for start in range(0, len(data), GZIP_MEMBER_BYTES)
            ]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})

    header_buffer = io.StringIO()
    csv.writer(header_buffer, lineterminator="\n").writerow(df.columns)
    header_df = spark.range(1, numPartitions=1).select(
        lit(compress_member(header_buffer.getvalue().encode())).alias("member")
    )
    lines_df = df.select(
        concat(to_csv(struct("*"), DIALECT), lit("\n")).cast("binary").alias("line")
    )
    body_df = lines_df.mapInArrow(compress_batches, "member binary")
    members_df = header_df.withColumn("section", lit(0)).union(
        body_df.withColumn("section", lit(1))
    )
    sorted_df = (
        repartition_evenly(members_df, 1)
        .sortWithinPartitions("section")
        .select(col("member").cast("string"))
    )
    with replacing(spark, path) as output_dir:
        sorted_df.write.option("maxRecordsPerFile", 0).text(
            output_dir, "none", lineSep="\0"
        )
        (part_file,) = glob_paths(spark, f"{output_dir}/part-*")
        rename(spark, part_file, f"{output_dir}/{file_stem}.csv.gz")
