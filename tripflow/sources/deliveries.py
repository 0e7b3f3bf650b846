"""Readers for raw Parquet deliveries with schema drift between files."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, split_part, when

from tripflow.runtime import run_concurrently
from tripflow.sources.files import glob_paths

SOURCE_FILE_COLUMN = "source_file"


def read_by_schema(spark: SparkSession, sources: Sequence[str]) -> list[DataFrame]:
    """Read the sources into one DataFrame per distinct schema, each with a ``source_file`` column.

    A source is a file, a directory of files sharing a schema, or a glob matching either. A single scan
    cannot read a column that is a double in one file and an integer in another, while one scan per file
    would make the plan grow with the file count, so files are grouped by schema.
    """
    paths = []
    for source in sources:
        matches = glob_paths(spark, source)
        if not matches:
            raise FileNotFoundError(f"Nothing matches {source}")
        paths += matches
    dfs = run_concurrently(spark, [partial(spark.read.parquet, path) for path in paths])
    paths_by_schema = defaultdict(list)
    for path, df in zip(paths, dfs):
        paths_by_schema[df.schema].append(path)
    return [
        with_source_file(spark.read.schema(schema).parquet(*schema_paths))
        for schema, schema_paths in paths_by_schema.items()
    ]


def with_source_file(scan_df: DataFrame) -> DataFrame:
    """Add a ``source_file`` column with each row's input file name, unless the column already exists.

    A delivered file may be a directory of ``part-`` files, in which case the directory name is used.
    """
    if SOURCE_FILE_COLUMN in scan_df.columns:
        return scan_df
    file_name = col("_metadata.file_name")
    dir_name = split_part("_metadata.file_path", lit("/"), lit(-2))
    return scan_df.withColumn(
        SOURCE_FILE_COLUMN,
        when(file_name.startswith("part-"), dir_name).otherwise(file_name),
    )
