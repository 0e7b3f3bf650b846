import os
from functools import partial

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, nullif, when

from tests.support import (
    assert_rows_equal,
    get_data_file_mtimes,
    frame,
    session_settings,
)
from tripflow.runtime import run_concurrently
from tripflow.sources.arranged import write_balanced, write_clustered
from tripflow.sources.tables import (
    lookup_table,
    publish,
    read_table,
    register_table,
    write_table,
)
from tripflow.sources.versioned import KeyedTable


def test_write_replaces_data_and_schema_despite_dynamic_overwrite_mode(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        write_table(frame(spark, "k int, old int", [(1, 1)]), str(tmp_path), ["k"])
        write_table(frame(spark, "k int, new string", [(2, "x")]), str(tmp_path), ["k"])
    assert [row.asDict() for row in read_table(spark, str(tmp_path)).collect()] == [
        {"k": 2, "new": "x"}
    ]
    assert all(
        name.endswith(".snappy.parquet") for name in get_data_file_mtimes(tmp_path)
    )


@pytest.mark.parametrize("partition_by", [[], ["k"]])
def test_failed_write_preserves_table_and_leaves_no_partial_output(
    spark, tmp_path, partition_by
):
    path = str(tmp_path / "table")
    write_table(frame(spark, "old int, k int", [(1, 1), (2, 2)]), path, partition_by)
    failing_df = spark.range(0, 1000, numPartitions=2).selectExpr(
        "if(id < 999, id, raise_error('no')) AS new", "1 AS k"
    )
    with pytest.raises(SparkRuntimeException):
        write_table(failing_df, path, partition_by)
    assert_rows_equal(read_table(spark, path), [(1, 1), (2, 2)])
    assert os.listdir(tmp_path) == ["table"]


def test_publish_can_overwrite_its_source_and_keeps_backup(spark, tmp_path):
    published_df = publish(spark.range(2), str(tmp_path / "table"))
    assert_rows_equal(
        publish(published_df.selectExpr("id + 5 AS n"), str(tmp_path / "table")),
        [(5,), (6,)],
    )
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert_rows_equal(read_table(spark, str(backup_dir)), [(0,), (1,)])


@pytest.mark.parametrize("format", ["parquet", "orc"])
@pytest.mark.parametrize("rows", [[], [("a:b/c", 1), ("007", 2), (None, 3)]])
def test_partition_values_round_trip(spark, tmp_path, rows, format):
    assert_rows_equal(
        publish(frame(spark, "k string, v int", rows), str(tmp_path), ["k"], format),
        rows,
    )


def test_concurrent_reads_leave_session_config_unchanged(spark, tmp_path):
    write_table(spark.range(1), str(tmp_path))
    original_settings = spark.conf.getAll
    run_concurrently(spark, [partial(read_table, spark, str(tmp_path))] * 24)
    assert spark.conf.getAll == original_settings


def test_reregistering_table_with_relative_path_updates_location_and_schema(
    spark, tmp_path
):
    write_table(frame(spark, "v int", [(1,)]), str(tmp_path / "old"))
    write_table(
        frame(spark, "w string, k int", [("x", 2)]), str(tmp_path / "new"), ["k"]
    )
    for directory in ("old", "new"):
        register_table(spark, "moving_table", os.path.relpath(tmp_path / directory))
    assert_rows_equal(spark.table("moving_table"), [("x", 2)])
    assert get_data_file_mtimes(tmp_path / "old")


def test_register_table_refuses_to_drop_managed_table(spark, tmp_path):
    spark.range(1).write.saveAsTable("managed_table")
    with pytest.raises(ValueError, match="not an external table"):
        register_table(spark, "managed_table", str(tmp_path))
    assert spark.table("managed_table").count() == 1


def test_lookup_table_builds_dataframe_from_literal_rows(spark):
    rows = [("a", 1), ("b", None)]
    assert_rows_equal(lookup_table(spark, rows, ("k", "v")), rows)


def test_write_clustered_puts_each_key_in_one_file(spark, tmp_path):
    df = spark.range(2000).withColumns(
        {"a": nullif(col("id") % 7, lit(0)), "b": col("id") % 3}
    )
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": 10}):
        report = write_clustered(df, str(tmp_path), ["a", "b"], max_files=4).collect()
    assert len(report) == 21 and {row.file_count for row in report} == {1}
    assert {row.file_name for row in report} == set(
        get_data_file_mtimes(tmp_path)
    ) and len(get_data_file_mtimes(tmp_path)) <= 4
    assert_rows_equal(read_table(spark, str(tmp_path)), df)


def test_write_balanced_splits_only_hot_keys_across_files(spark, tmp_path):
    key = (
        when(col("id") < 500, None).when(col("id") < 600, -1).otherwise(col("id") % 20)
    )
    df = spark.range(1000).withColumn("k", key)
    report = {
        row.k: row
        for row in write_balanced(
            df, str(tmp_path), "k", hot_share=0.1, max_files=5
        ).collect()
    }
    assert {key for key, row in report.items() if row.is_hot} == {None, -1}
    assert all(row.file_count == (5 if row.is_hot else 1) for row in report.values())
    assert_rows_equal(read_table(spark, str(tmp_path)), df)


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    table, expected = KeyedTable(spark, str(tmp_path), ["k"], snapshot_every=3), {}
    for changes in (
        {1: "a", None: "b"},
        {1: None, 2: "c"},
        {None: "d"},
        {2: None, 3: "e"},
        {1: "f"},
    ):
        previous_state = dict(expected)
        version = table.next_version()
        table.upsert(
            version,
            frame(spark, "k int, v string", changes.items()),
            remove=col("v").isNull(),
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_rows_equal(table.read(), expected.items())
    assert_rows_equal(table.read(before=version), previous_state.items())
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "version=3",
        "version=4",
    }


def test_keyed_table_ignores_uncommitted_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"])
    table.upsert(0, frame(spark, "k int, v string", [(1, "kept")]))
    table.upsert(1, frame(spark, "k int, v string", [(1, "lost"), (2, "lost")]))
    (tmp_path / "version=1" / "_SUCCESS").unlink()
    assert_rows_equal(table.read(), [(1, "kept")])
    table.upsert(table.next_version(), frame(spark, "k int, v string", [(3, "new")]))
    assert_rows_equal(table.read(), [(1, "kept"), (3, "new")])
