"""Helpers for naming columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression to its key in the mapping."""
    return [expression.alias(name) for name, expression in expressions.items()]


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in the given DataFrames."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate
