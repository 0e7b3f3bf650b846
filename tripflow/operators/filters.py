"""Row filters, projections and unions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def all_not_null(*columns: str) -> Column:
    """Build a predicate that is true where none of the columns is null. Unlike ``dropna``, it accepts NaN."""
    return reduce(and_, [col(name).isNotNull() for name in columns])


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return the rows in which none of the given columns is null."""
    return df.filter(all_not_null(*columns))


def project(df: DataFrame, columns: Mapping[str, Column | str]) -> DataFrame:
    """Select, order and rename columns: each key is an output name, each value its source."""
    sources = [
        col(source) if isinstance(source, str) else source
        for source in columns.values()
    ]
    return df.select(*sources).toDF(*columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    The unions form a balanced tree, which keeps the plan shallow even with many inputs.
    """
    dfs = list(dfs)
    if not dfs:
        raise ValueError("There is nothing to unite")
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(
        union_all(dfs[middle:]), allowMissingColumns=True
    )
