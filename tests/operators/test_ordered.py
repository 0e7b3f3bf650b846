import random

import numpy as np
import pytest
from pyspark.sql.functions import col, count, lit

from tests.support import assert_rows_equal, frame, partition_sizes, session_settings
from tripflow.operators import hot_keys
from tripflow.operators.hot_keys import MAX_GROUP_ROWS_CONF
from tripflow.operators.ordered import with_row_number, with_lag, with_running_sums
from tripflow.operators.quantiles import aggregate_with_quantiles

SCHEMA = "k string, at int, v bigint"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    keys = ["hot"] * 6 + [None, None, "a", "b"]
    random_rows = [
        (rng.choice(keys), pos, rng.choice([None, 0, 0, rng.randint(-99, 2**40)]))
        for pos in range(300)
    ]
    return random_rows + [("single", 1000, 4), ("no values", 1001, None)]


@pytest.mark.parametrize("split", [False, True])
@pytest.mark.parametrize("keys", [["k"], []])
def test_window_columns_match_python_reference(spark, rows, keys, split):
    result_df = with_running_sums(
        frame(spark, SCHEMA, rows[::-1]), keys, ["at"], {"so_far": col("v")}, split
    )
    result_df = with_lag(result_df, keys, ["at"], "previous", col("v"), split)
    result_df = with_row_number(result_df, keys, [-col("at")], "from_end", split)
    expected = []
    for row in rows:
        group = [other for other in rows if not keys or other[0] == row[0]]
        values = [value for _, pos, value in group if pos <= row[1]]
        previous = values[-2] if len(values) > 1 else None
        expected.append(
            (*row, sum(filter(None, values)), previous, len(group) - len(values) + 1)
        )
    assert_rows_equal(result_df, expected)


def test_row_number_distributes_large_group_across_tasks(spark):
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 32},
    ):
        numbered_df = with_row_number(
            spark.range(100_000).withColumn("k", lit(1)), ["k"], ["id"], "n"
        )
        sizes = partition_sizes(numbered_df.filter(col("n") == col("id") + 1))
    assert sum(sizes) == 100_000 and max(sizes) < 25_000


@pytest.mark.parametrize(
    ("group_limit", "slot_bits"), [(1000, 18), (100, 18), (0, 18), (100, 1)]
)
def test_quantiles_are_exact_regardless_of_group_splitting(
    spark, monkeypatch, rows, group_limit, slot_bits
):
    monkeypatch.setattr(hot_keys, "SLOT_BITS", slot_bits)
    probabilities = {"least": 0, "low": 0.25, "middle": 0.5, "high": 0.9, "most": 1}
    quantiles = {"v": probabilities, "at": {"middle_at": 0.5}}
    with session_settings(spark, {MAX_GROUP_ROWS_CONF: group_limit}):
        result_df = aggregate_with_quantiles(
            frame(spark, SCHEMA, rows), ["k"], quantiles, {"n": count("*")}
        )
    expected = []
    for key in {row[0] for row in rows}:
        group = [row for row in rows if row[0] == key]
        values = [value for _, _, value in group if value is not None]
        group_quantiles = (
            np.quantile(values, list(probabilities.values())).tolist()
            if values
            else [None] * len(probabilities)
        )
        expected.append(
            (
                key,
                len(group),
                *group_quantiles,
                float(np.median([pos for _, pos, _ in group])),
            )
        )
    assert_rows_equal(result_df, expected)
