from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, zeroifnull

from tests.support import assert_rows_equal, frame, physical_plan
from tripflow.operators.dedup import deduplicate, drop_local_duplicates
from tripflow.operators.survivors import DedupStateTable

SCHEMA = "k int, rank int, payload int"
small = st.none() | st.integers(0, 3)


def first_per_key(rows):
    def sort_key(row):
        _, rank, payload = row
        return rank is None, rank or 0, payload is not None, payload or 0

    return [
        min((row for row in rows if row[0] == key), key=sort_key)
        for key in {row[0] for row in rows}
    ]


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(small, small, small), max_size=30))
def test_deduplicate_keeps_first_row_per_key(spark, rows):
    assert_rows_equal(
        deduplicate(frame(spark, SCHEMA, rows), ["k"], ["rank"]), first_per_key(rows)
    )


def test_deduplicate_partially_aggregates_before_single_shuffle(spark):
    plan = physical_plan(
        deduplicate(frame(spark, SCHEMA, [(1, 1, 1)] * 9), ["k"], ["rank"])
    )
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_min"
    )


def test_deduplicate_supports_all_columns_as_key(spark):
    assert_rows_equal(
        deduplicate(frame(spark, "k int", [(1,), (1,), (None,)]), ["k"]),
        [(1,), (None,)],
    )


def test_local_dedup_keeps_each_distinct_row_once_per_partition(spark):
    df = spark.range(0, 3000, numPartitions=2).selectExpr(
        "nullifzero(id % 3) AS k", "'é' AS v"
    )
    assert "Exchange" not in physical_plan(drop_local_duplicates(df))
    assert_rows_equal(drop_local_duplicates(df), [(None, "é"), (1, "é"), (2, "é")] * 2)


def test_signed_changes_sum_to_deduplicated_state(spark, tmp_path):
    batches = [
        [(1, 5, 0), (2, None, 0), (None, 1, 0)],
        [(1, 5, 0), (2, 9, 1), (3, 1, 1), (3, 1, 1)],
        [(1, 2, 2), (None, 3, 2), (2, 8, 2)],
    ]
    state = DedupStateTable(
        spark, str(tmp_path), ["k"], ["rank"], zeroifnull("k"), merge_every=2
    )
    net_counts, seen = Counter(), []
    for version, rows in enumerate(batches):
        seen += rows
        changes = state.record(version, frame(spark, SCHEMA, rows)).collect()
        for *row, sign in changes:
            net_counts[tuple(row)] += sign
        assert_rows_equal(net_counts.elements(), first_per_key(seen))
    assert_rows_equal(state.record(2, frame(spark, SCHEMA, batches[2])), changes)
    assert_rows_equal(
        state.survivors(frame(spark, "k int", [(2,)]), through=1), [(2, 9, 1)]
    )


def test_state_scan_size_stays_constant_as_batches_accumulate(spark, tmp_path):
    state = DedupStateTable(spark, str(tmp_path), ["id"], [], col("id"), merge_every=2)
    batches = [
        spark.range(3000 * version, 3000 * (version + 1), numPartitions=1)
        for version in range(4)
    ]
    for version, batch in enumerate(batches):
        state.record(version, batch)
    for num_versions in (1, 2, 4):
        scanned_df = state.nearby(range(num_versions), batches[0])
        assert len({path.rpartition("/")[0] for path in scanned_df.inputFiles()}) == 1
        assert scanned_df.count() == 3000 and "PushedFilters: [Or(" in physical_plan(
            scanned_df
        )
