"""Handle schema drift by conforming input files to a single target schema."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, raise_error, trim, when
from pyspark.sql.types import (
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tripflow.functions.columns import column

# Stricter than Spark's cast, which also accepts "NaN", "Infinity", "2.5f" and hexadecimal strings.
DECIMAL_NUMBER_PATTERN = r"\A *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


@dataclass(frozen=True)
class ColumnMatch:
    """A target column and the source column of the same name; either may be absent."""

    target: StructField | None
    source: StructField | None

    @property
    def name(self) -> str:
        """The target column name, or the source name if the column is not in the target schema."""
        return (self.target or self.source).name

    @property
    def status(self) -> str:
        """The first applicable status: ``missing``, ``extra``, ``retyped``, ``respelled`` or ``same``."""
        if self.source is None:
            return "missing"
        if self.target is None:
            return "extra"
        if self.source.dataType != self.target.dataType:
            return "retyped"
        return "same" if self.source.name == self.target.name else "respelled"

    def converted(self) -> Column:
        """Cast the source column to the target type, returning null if it is missing or the cast fails."""
        if self.source is None:
            return lit(None).cast(self.target.dataType)
        if self.status != "retyped":
            return column(self.source.name)
        return self._parsed().try_cast(self.target.dataType)

    def problem(self) -> Column:
        """Return ``unconvertible`` or ``truncated`` for failed or lossy casts, and null otherwise."""
        converted = self.converted()
        cast_error = when(
            column(self.source.name).isNotNull() & converted.isNull(), "unconvertible"
        )
        if isinstance(self.target.dataType, IntegralType):
            cast_error = cast_error.when(self._parsed() != converted, "truncated")
        return cast_error

    def _parsed(self) -> Column:
        value = column(self.source.name)
        if isinstance(self.source.dataType, StringType) and isinstance(
            self.target.dataType, NumericType
        ):
            is_integral = isinstance(self.target.dataType, IntegralType)
            numeric_string = when(value.rlike(DECIMAL_NUMBER_PATTERN), trim(value))
            return numeric_string.try_cast(
                "decimal(38,18)" if is_integral else self.target.dataType
            )
        return value


def match_columns(
    source_schema: StructType, target_schema: StructType
) -> list[ColumnMatch]:
    """Match columns by case-insensitive name. Return target columns in order, followed by extra source columns."""
    unmatched: dict[str, StructField] = {}
    for field in source_schema:
        if unmatched.setdefault(field.name.lower(), field) is not field:
            raise ValueError(
                f"Several source columns are called {field.name} if case is ignored"
            )
    matches = [
        ColumnMatch(field, unmatched.pop(field.name.lower(), None))
        for field in target_schema
    ]
    return matches + [ColumnMatch(None, field) for field in unmatched.values()]


def conform_to_schema(
    df: DataFrame,
    target_schema: StructType,
    keep: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Conform ``df`` to the target schema's column names, order and types, then append the ``keep`` columns.

    Missing columns are filled with null and extra columns are dropped. Casts to integer types truncate toward zero.
    Values that cannot be cast become null and their rows are kept; with ``strict``, they fail the job instead.
    """
    select_exprs = []
    for match in match_columns(df.schema, target_schema)[: len(target_schema)]:
        value = match.converted()
        if strict and match.status == "retyped":
            message = concat(
                lit(f"{match.name} cannot hold "),
                column(match.source.name).cast("string"),
            )
            value = when(
                match.problem() == "unconvertible", raise_error(message)
            ).otherwise(value)
        select_exprs.append(value.alias(match.name))
    return df.select(*select_exprs, *keep)


def conversion_problems(
    source_schema: StructType, target_schema: StructType
) -> dict[str, Column]:
    """Map the name of each column whose type changes to its :meth:`ColumnMatch.problem` expression."""
    return {
        match.name: match.problem()
        for match in match_columns(source_schema, target_schema)
        if match.status == "retyped"
    }
