"""Utilities for reading, writing and registering tables."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

from tripflow.functions.columns import column
from tripflow.runtime import scratch_path
from tripflow.sources.files import qualify_path, replacing


def read_table(
    spark: SparkSession,
    *paths: str,
    schema: StructType | str | None = None,
    format: str = "parquet",
) -> DataFrame:
    """Read files or directories into a single DataFrame.

    An explicit schema skips inference, allows reading empty tables, preserves partition column types
    and sets the column order. It is ignored for Delta tables, which store their own schema.
    """
    reader = spark.read.format(format)
    if schema is None or format == "delta":
        return reader.load(list(paths))
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = reader.schema(schema).load(list(paths))
    return (
        table
        if table.columns == schema.names
        else table.select(*map(column, schema.names))
    )


def write_table(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    format: str = "parquet",
    **options: object,
) -> None:
    """Overwrite a table's data and schema, leaving the existing table intact if the write fails.

    Delta guarantees this natively. For other formats, see :func:`tripflow.sources.files.replacing`.
    """
    defaults = {
        "parquet": {"compression": "snappy"},
        "delta": {"overwriteSchema": True},
    }.get(format, {})
    writer = (
        frame.write.format(format)
        .partitionBy(*partition_by)
        .options(**defaults | options)
    )
    if format == "delta":
        writer.save(path, mode="overwrite", partitionOverwriteMode="static")
    else:
        with replacing(frame.sparkSession, path) as staging_path:
            writer.save(staging_path)


def publish(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    format: str = "parquet",
    **options: object,
) -> DataFrame:
    """Write a table with :func:`write_table` and read it back."""
    write_table(frame, path, partition_by, format, **options)
    return read_table(frame.sparkSession, path, schema=frame.schema, format=format)


def stage(frame: DataFrame, label: str) -> DataFrame:
    """Materialize a large intermediate result in the shared scratch directory so later scans can be pruned."""
    return publish(frame, scratch_path(frame.sparkSession, label))


def overwrite_staging(
    frame: DataFrame, staging_path: str, **options: object
) -> DataFrame:
    """Materialize like :func:`stage`, but in a job-specific directory overwritten on each batch or retry."""
    frame.write.options(**options).parquet(
        staging_path, "overwrite", compression="snappy"
    )
    return read_table(frame.sparkSession, staging_path, schema=frame.schema)


def overwrite_partitions(
    frame: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``frame``, using dynamic partition overwrite."""
    frame.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", list(partition_by), "snappy"
    )


def append_rows(frame: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a Parquet table without modifying existing files.

    The output committer moves everything in an attempt's staging directory into the table, including files
    left by a killed job. Each append therefore uses a unique attempt ID.
    """
    writer = frame.write.option(
        "mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31
    )
    writer.parquet(path, "append", list(partition_by) or None, "snappy")


def lookup_table(
    spark: SparkSession, rows: Sequence[Sequence[object]], columns: Sequence[str]
) -> DataFrame:
    """Build a small DataFrame from literals embedded in the query plan, so no Python workers are needed."""
    records = [
        struct(*[lit(value).alias(name) for name, value in zip(columns, row)])
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*records)))


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Register a Parquet directory as an external catalog table, replacing any previous registration."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table; replacing it could delete its data"
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
    spark.catalog.createTable(name, qualify_path(spark, path), "parquet")
    if any(field.isPartition for field in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)


def unique_table_name(label: str) -> str:
    """Generate a unique table name prefixed with ``label``."""
    return f"{label}_{uuid.uuid4().hex}"


@contextmanager
def temporary_name(frame: DataFrame, label: str) -> Iterator[str]:
    """Register a DataFrame as a uniquely named temporary view, yield its name, and drop it on exit."""
    view_name = unique_table_name(label)
    frame.createTempView(view_name)
    try:
        yield view_name
    finally:
        frame.sparkSession.catalog.dropTempView(view_name)


def with_settings(frame: DataFrame, settings: Mapping[str, object]) -> DataFrame:
    """Bind a batch or streaming DataFrame to a cloned session, applying config overrides only to the clone."""
    spark = frame.sparkSession
    with temporary_name(frame, "frame") as view_name:
        cloned_session = SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession()
        )
        for key, value in settings.items():
            cloned_session.conf.set(key, str(value))
        return cloned_session.table(view_name)
