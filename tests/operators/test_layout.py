import pytest
from pyspark.sql.functions import (
    col,
    count_distinct,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.support import (
    assert_rows_equal,
    frame,
    partition_sizes,
    physical_plan,
    session_settings,
)
from tripflow.operators.hot_keys import find_dominant_keys, find_oversized_keys
from tripflow.operators.layout import (
    INPUT_BYTES_PER_PARTITION_CONF,
    cluster_by,
    repartition_evenly,
    shuffle_partition_count,
    repartition_with_salt,
    ensure_scan_parallelism,
    partition_count_for,
)
from tripflow.operators.profile import partition_load
from tripflow.runtime import materialize


@pytest.fixture
def skewed(spark):
    return spark.range(0, 9000, numPartitions=2).withColumn(
        "k", when(col("id") % 3 > 0, col("id") % 30)
    )


def count_partitions_per_key(df):
    key_partitions_df = df.select("k", spark_partition_id().alias("partition"))
    return dict(
        key_partitions_df.groupBy("k").agg(count_distinct("partition")).collect()
    )


def test_shuffle_partition_count_scales_with_cores_above_minimum(spark):
    cores = spark.sparkContext.defaultParallelism
    assert shuffle_partition_count(spark, floor=256, per_core=4) == max(256, 4 * cores)
    assert shuffle_partition_count(spark, floor=256, per_core=1000) == 1000 * cores


def make_materialized_join(spark, num_rows):
    ids_df = spark.range(num_rows, numPartitions=2)
    return materialize(ids_df.join(ids_df.withColumn("value", xxhash64("id")), "id"))


def test_small_materialized_join_uses_default_partition_count(spark):
    assert partition_count_for(
        make_materialized_join(spark, 20_000)
    ) == shuffle_partition_count(spark)


def test_partition_count_scales_with_materialized_join_size(spark):
    with session_settings(spark, {INPUT_BYTES_PER_PARTITION_CONF: 100}):
        small, large = (
            partition_count_for(make_materialized_join(spark, num_rows))
            for num_rows in (5_000, 50_000)
        )
    assert large == pytest.approx(10 * small, rel=0.1)


def test_repartition_evenly_balances_partition_sizes(skewed):
    sizes = partition_sizes(repartition_evenly(skewed, 9))
    assert len(sizes) == 9 and max(sizes) - min(sizes) <= 2


def test_cluster_by_puts_each_key_in_one_partition(skewed):
    assert set(count_partitions_per_key(cluster_by(skewed, ["k"], 5)).values()) == {1}


def test_salting_splits_only_hot_keys(skewed):
    salted_df = repartition_with_salt(
        skewed, ["k"], col("k").isNull(), buckets=16, partitions=20
    )
    counts = count_partitions_per_key(salted_df)
    assert counts.pop(None) == 16 and set(counts.values()) == {1}
    assert_rows_equal(salted_df, skewed)
    key_kinds_df = salted_df.groupBy(spark_partition_id()).agg(
        count_distinct(col("k").isNull()).alias("kinds")
    )
    assert key_kinds_df.filter("kinds > 1").isEmpty()


def test_scan_with_enough_partitions_is_not_shuffled(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert "Exchange" not in physical_plan(ensure_scan_parallelism(df, ["id"]))


def test_key_exactly_at_share_threshold_is_hot(spark):
    df = frame(
        spark, "k int", [(None,)] * 7 + [(1,)] * 6 + [(key,) for key in range(2, 89)]
    )
    assert_rows_equal(
        find_dominant_keys(df, ["k"], 0.07)
        .with_size(df, "n")
        .filter("n > 0")
        .distinct(),
        [(None, 7)],
    )
    assert not find_dominant_keys(df, ["k"], 0.08)
    assert find_oversized_keys(df, ["k"], limit=6) and not find_oversized_keys(
        df, ["k"], limit=7
    )


def test_predicted_partition_load_matches_actual_shuffle(skewed):
    actual_df = skewed.repartition(64, "k").groupBy(spark_partition_id()).count()
    predicted_df = partition_load(skewed, ["k"], 64)
    assert predicted_df.count() == 64
    assert_rows_equal(
        predicted_df.filter("row_count > 0").select("partition_id", "row_count"),
        actual_df,
    )
