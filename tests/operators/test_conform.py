import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from tests.support import assert_rows_equal, frame
from tripflow.operators.checks import DataCheckError, check_row_count, key_completeness
from tripflow.operators.conform import (
    conform_to_schema,
    conversion_problems,
    match_columns,
)
from tripflow.operators.filters import project, filter_not_null, union_all

NAN = float("nan")


def converted(spark, source_type, target_type, values):
    """Cast values to the target type and return (converted value, conversion problem) pairs."""
    source = frame(spark, f"v {source_type}", zip(values))
    target = StructType.fromDDL(f"v {target_type}")
    checked = source.withColumn(
        "problem", conversion_problems(source.schema, target)["v"]
    )
    return [
        tuple(row)
        for row in conform_to_schema(checked, target, keep=["problem"]).collect()
    ]


def test_conforms_column_order_case_and_types_to_target_schema(spark):
    source = frame(spark, "`an.extra` string, B double, a int", [("x", 2.0, 1)])
    target = StructType.fromDDL("A int, b int, c string")
    result = conform_to_schema(source, target)
    assert result.dtypes == [("A", "int"), ("b", "int"), ("c", "string")]
    assert_rows_equal(result, [(1, 2, None)])
    statuses = [match.status for match in match_columns(source.schema, target)]
    assert statuses == ["respelled", "retyped", "missing", "extra"]


def test_rejects_column_names_differing_only_in_case(spark):
    with pytest.raises(ValueError, match="Several source columns"):
        conform_to_schema(
            spark.sql("SELECT 1 AS fee, 2 AS Fee"), StructType.fromDDL("fee int")
        )


def test_double_to_int_truncates_toward_zero_or_returns_null(spark):
    assert converted(
        spark,
        "double",
        "int",
        [2.0, -2.7, 2147483647.5, 2147483648.0, NAN, float("inf"), None],
    ) == [
        (2, None),
        (-2, "truncated"),
        (2147483647, "truncated"),
        *[(None, "unconvertible")] * 3,
        (None, None),
    ]


def test_string_to_double_accepts_only_decimal_notation(spark):
    assert converted(spark, "string", "double", [" 2.50 ", "-.5", "+3."]) == [
        (2.5, None),
        (-0.5, None),
        (3.0, None),
    ]
    invalid_values = ["", " ", "2,5", "NaN", "Infinity", "2.5f", "0x1p3", "1 2", "2\n"]
    assert converted(spark, "string", "double", invalid_values) == [
        (None, "unconvertible")
    ] * len(invalid_values)


def test_string_to_bigint_preserves_integer_precision(spark):
    assert converted(spark, "string", "bigint", ["9007199254740993", "7.9"]) == [
        (2**53 + 1, None),
        (7, "truncated"),
    ]


def test_strict_mode_raises_on_unconvertible_value(spark):
    target = StructType.fromDDL("v int")
    assert_rows_equal(
        conform_to_schema(
            frame(spark, "v double", [(2.7,), (None,)]), target, strict=True
        ),
        [(2,), (None,)],
    )
    with pytest.raises(PySparkException, match="v cannot hold NaN"):
        conform_to_schema(
            frame(spark, "v double", [(NAN,)]), target, strict=True
        ).collect()


def test_filter_not_null_keeps_nan(spark):
    df = frame(spark, "a double, b int", [(NAN, 1), (None, 1), (1.0, None)])
    assert_rows_equal(filter_not_null(df, "a", "b"), [(NAN, 1)])


def test_projection_and_union_resolve_columns_by_name(spark):
    df = frame(spark, "a int, b int", [(1, 2)])
    union_df = union_all([df, project(df, {"b": "a", "a": "b"}), df.select("b"), df])
    assert_rows_equal(union_df, [(1, 2), (2, 1), (None, 2), (1, 2)])


def test_row_count_and_key_checks(spark):
    df = frame(spark, "k int", [(1,), (1,), (3,)])
    check_row_count(df, 3, "rows")
    with pytest.raises(DataCheckError, match="Expected 4 rows, found 3"):
        check_row_count(df, 4, "rows")
    expected = frame(spark, "k int", [(1,), (2,)])
    assert_rows_equal(
        key_completeness(df, expected),
        [(1, 2, "present"), (2, 0, "missing"), (3, 1, "unexpected")],
    )
