"""Data quality checks that fail a job before it overwrites valid data with incomplete data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, when

from tripflow.operators.filters import union_all


class DataCheckError(ValueError):
    """Raised when the input fails a data quality check and must not be written."""


def check_row_count(df: DataFrame, expected_count: int, description: str) -> None:
    """Raise :class:`DataCheckError` unless ``df`` has exactly ``expected_count`` rows."""
    actual_count = df.count()
    if actual_count != expected_count:
        raise DataCheckError(
            f"Expected {expected_count} {description}, found {actual_count}"
        )


def key_completeness(df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Count rows per key and mark each key ``present``, ``missing`` or ``unexpected``.

    The columns of ``expected_df`` define the key, and its rows list the expected key values.
    """
    keys = expected_df.columns
    counts_df = df.groupBy(*keys).agg(count("*").alias("row_count"))
    combined_df = union_all(
        [
            counts_df,
            expected_df.withColumns({"row_count": lit(0), "expected": lit(True)}),
        ]
    )
    row_count = F.sum("row_count")
    status = (
        when(count("expected") == 0, "unexpected")
        .when(row_count > 0, "present")
        .otherwise("missing")
    )
    return combined_df.groupBy(*keys).agg(
        row_count.alias("row_count"), status.alias("status")
    )
