"""Sums and ratios that are independent of partitioning and safe from division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, when


def cents(amount_col: str) -> Column:
    """Convert an amount to whole cents.

    Integer-valued doubles sum exactly in any order, as long as the total stays within the exact integer
    range of a double. This gives the accuracy of a decimal sum at floating-point speed.
    """
    return rint(col(amount_col) * 100)


def money_sum(amount_col: str) -> Column:
    """Sum an amount with cent precision, returning null if there are no non-null values."""
    return F.sum(cents(amount_col)) / 100


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    return numerator / when(denominator > 0, denominator)
