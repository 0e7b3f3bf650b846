import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import asc, col, desc, lit, when

from tests.support import (
    assert_rows_equal,
    frame,
    partition_sizes,
    physical_plan,
    session_settings,
)
from tripflow.functions.hashing import row_salt
from tripflow.operators import hot_keys, joins
from tripflow.operators.hot_keys import MAX_GROUP_ROWS_CONF, find_oversized_keys
from tripflow.operators.joins import (
    MAX_BROADCAST_BYTES_CONF,
    enrich,
    fits_broadcast,
    prefilter_by_keys,
    replicate,
    salted_join,
)

keyed_rows = st.lists(
    st.tuples(
        st.sampled_from([None, 1, 1, 2]),
        st.sampled_from([None, "a", "a"]),
        st.integers(0, 9),
    )
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    keyed_rows,
    keyed_rows,
    st.sampled_from(["left", "inner"]),
    st.sampled_from([1, 7, 8192]),
)
def test_salted_join_matches_unsalted_rows_and_schema(spark, left, right, how, buckets):
    facts = frame(spark, "k int, j string, salt int", left)
    lookup = frame(spark, "k int, j string, key_rows int", right)
    unsalted = facts.join(lookup, ["k", "j"], how)
    salted = salted_join(facts, lookup, ["k", "j"], how, buckets)
    assert salted.dtypes == unsalted.dtypes
    assert_rows_equal(salted, unsalted)


@pytest.mark.parametrize("hot_key", [7, None])
def test_salted_join_spreads_duplicate_rows_across_partitions(
    spark, no_automatic_broadcast, hot_key
):
    key = when(col("id") % 10 == 0, col("id")).otherwise(hot_key)
    facts = spark.range(0, 64_000, numPartitions=64).select(key.alias("k"))
    lookup = spark.range(64_000).select(col("id").alias("k"), lit("x").alias("label"))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert max(partition_sizes(facts.join(lookup, "k", "left"))) > 0.9 * 64_000
        sizes = partition_sizes(salted_join(facts, lookup, ["k"]))
    assert sum(sizes) == 64_000 and max(sizes) < 0.25 * 64_000


@pytest.mark.parametrize("slot_bits", [hot_keys.SLOT_BITS, 3])
def test_all_oversized_keys_are_salted_at_high_cardinality(
    spark, monkeypatch, slot_bits
):
    def replicate_spy(*args):
        replicated_lookups.append(replicate(*args))
        return replicated_lookups[-1]

    replicated_lookups = []
    monkeypatch.setattr(joins, "replicate", replicate_spy)
    monkeypatch.setattr(hot_keys, "SLOT_BITS", slot_bits)
    facts = spark.range(10_500 * 3).withColumn("k", col("id") % 10_500)
    lookup = spark.range(10_500).select(col("id").cast("int").alias("k"))
    with session_settings(spark, {MAX_GROUP_ROWS_CONF: 2}):
        oversized_keys = find_oversized_keys(facts, ["k"])
        assert (
            salted_join(
                facts, lookup, ["k"], "inner", buckets=4, hot=oversized_keys
            ).count()
            == 10_500 * 3
        )
    assert len(oversized_keys.sizes) <= 2**slot_bits
    assert (
        replicated_lookups[0].groupBy("k").count().filter("count > 1").count() == 10_500
    )


def test_row_salt_is_stable_when_task_retry_reorders_rows(spark):
    df = spark.range(0, 1000, numPartitions=4)
    attempts = [df.sortWithinPartitions(order) for order in (asc("id"), desc("id"))]
    assert_rows_equal(
        *[attempt.withColumn("salt", row_salt(attempt, 32)) for attempt in attempts]
    )


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="left or inner"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize(
    ("strategy", "operator"),
    [
        ("broadcast", "BroadcastHashJoin"),
        ("merge", "SortMergeJoin"),
        ("salted", "SortMergeJoin"),
    ],
)
def test_join_strategy_uses_expected_physical_operator(
    spark, no_automatic_broadcast, strategy, operator
):
    facts = frame(spark, "k int", [(1,), (1,), (2,), (None,)])
    lookup = frame(spark, "k int, v string", [(1, "a")])
    joined = enrich(facts, lookup, ["k"], strategy=strategy)
    assert operator in physical_plan(joined)
    assert_rows_equal(joined, [(1, "a"), (1, "a"), (2, None), (None, None)])


def test_wide_rows_over_byte_limit_are_not_broadcast(spark, no_automatic_broadcast):
    lookup = frame(spark, "k int, v array<string>", [(1, ["x" * 2000])])
    with session_settings(spark, {MAX_BROADCAST_BYTES_CONF: 1000}):
        assert fits_broadcast(lookup.select("k")) and not fits_broadcast(lookup)
        assert "SortMergeJoin" in physical_plan(
            enrich(frame(spark, "k int", [(1,)]), lookup, ["k"])
        )


def test_replicate_adds_replica_index(spark):
    assert_rows_equal(
        replicate(frame(spark, "k int", [(5,)]), 3, "copy"), [(5, 0), (5, 1), (5, 2)]
    )


@pytest.mark.parametrize(
    ("words", "most_kept"), [(joins.FILTER_WORDS, 1010), (2, 100_001)]
)
def test_prefilter_has_no_false_negatives(spark, monkeypatch, words, most_kept):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    null_df = frame(spark, "id bigint", [(None,)])
    df = spark.range(100_000).union(null_df)
    keys_df = spark.range(0, 100_000, 100).union(null_df)
    filtered_df = prefilter_by_keys(df, keys_df, ["id"])
    assert keys_df.exceptAll(filtered_df).isEmpty()
    assert filtered_df.count() <= most_kept
