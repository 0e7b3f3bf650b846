"""Row deduplication."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tripflow.functions.columns import column, unique_column_name


def row_sort_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> Column:
    """Build a struct of the non-key columns that sorts by ``order_by``, ascending with nulls last.

    The remaining columns break ties, so a group's minimum never depends on input row order.
    """
    fields = []
    for name in order_by:
        fields += [
            column(name).isNull().alias(unique_column_name(f"{name}_is_null", df)),
            column(name),
        ]
    return struct(
        *fields,
        *[column(name) for name in df.columns if name not in (*keys, *order_by)],
    )


def deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first row per key by ``order_by``, with all its columns. Null keys are treated as equal.

    This uses an aggregation rather than a window, so each task reduces its duplicates to one row before
    the shuffle and a heavily duplicated key cannot overload a task.
    """
    first_row_col = unique_column_name("first_row", df)
    deduplicated = df.groupBy(*map(column, keys)).agg(
        F.min(row_sort_key(df, keys, order_by)).alias(first_row_col)
    )
    return deduplicated.select(
        *[
            column(name) if name in keys else col(first_row_col)[name].alias(name)
            for name in df.columns
        ]
    )


def drop_local_duplicates(df: DataFrame) -> DataFrame:
    """Drop exact duplicates within each Arrow batch, without a shuffle. Duplicates across batches remain.

    On a stream, ``dropDuplicates`` shuffles every duplicate to its key's task. This step provides the
    partial aggregation that it lacks. Nested columns are not supported.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
