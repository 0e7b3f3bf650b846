"""Helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tripflow.operators.hot_keys import MAX_GROUP_ROWS_CONF
from tripflow.operators.joins import MAX_BROADCAST_BYTES_CONF
from tripflow.sources.datasets import SCHEMAS
from tripflow.statements import load_statement

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}

# Force small tables through the code paths for oversized groups and lookups too large to broadcast.
FORCE_LARGE_DATA_CONF = {
    MAX_GROUP_ROWS_CONF: 3,
    MAX_BROADCAST_BYTES_CONF: 0,
    **NO_AUTOMATIC_BROADCAST,
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override Spark settings for actions run inside the block, then restore the original values."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def frame(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def collect_sorted_rows(result) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or list as tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return sorted(map(tuple, result), key=_sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(actual, expected) -> None:
    """Assert that rows match in any order, counting duplicates and comparing floats with a tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(data_dir, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/**/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_reference_sql(df: DataFrame, data_dir, statement_name: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the named SQL statement's result."""
    expected = run_sql(data_dir, load_statement(statement_name))
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schema
    ]
    assert_rows_equal(df, expected)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_data_file_mtimes(directory) -> dict[str, int]:
    """Return the modification time of each data file under ``directory``, keyed by relative path."""
    files = [path for path in Path(directory).rglob("[!._]*") if path.is_file()]
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in files}


def partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
