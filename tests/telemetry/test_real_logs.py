"""End-to-end tests that run diagnostics on the event log of a real Spark application."""

import gzip
import subprocess
import sys

import pytest

from tests.support import assert_rows_equal, session_settings
from tripflow.catalog import queries
from tripflow.cli import main
from tripflow.sources.log_files import read_log_files

# A skewed sort-merge join where one hot key accounts for 90% of the rows.
APPLICATION_SCRIPT = """
import sys
from pyspark.sql import SparkSession

settings = {
    "spark.ui.enabled": "false",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.dir": sys.argv[1],
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
spark = SparkSession.builder.master("local[2]").appName("skewed join").config(map=settings).getOrCreate()
facts = spark.range(0, 100000, 1, 4).selectExpr("if(id % 10 = 0, id, 1) AS key", "xxhash64(id) AS payload")
lookup = spark.range(0, 100, 1, 1).toDF("key")
facts.join(lookup.hint("merge"), "key", "left").write.format("noop").mode("append").save()
spark.stop()
"""


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    log_dir = tmp_path_factory.mktemp("logs")
    lake_dir = str(tmp_path_factory.mktemp("lake"))
    subprocess.run(
        [sys.executable, "-c", APPLICATION_SCRIPT, str(log_dir)],
        cwd=log_dir,
        check=True,
        timeout=300,
    )
    main(["load-logs", lake_dir, "--logs", str(log_dir)])
    assert spark.read.parquet(f"{lake_dir}/bad_lines.parquet").isEmpty()
    return lambda name: queries()[name](spark, lake_dir)


def test_loads_run_and_all_tasks(report):
    assert_rows_equal(
        report("run_overview").select("name", "status", "tasks"),
        [("skewed join", "completed", 4 + 1 + 16)],
    )
    assert_rows_equal(
        report("executor_usage").select("cores", "load_share"), [(2, 1.0)]
    )


def test_identifies_hot_partition(spark, report):
    (join_stage,) = report("stage_skew").filter("data_skew").collect()
    assert join_stage.tasks == 16 and join_stage.hot_share > 0.7
    assert (
        join_stage.hot_partition_id == spark.sql("SELECT pmod(hash(1L), 16)").first()[0]
    )


def test_plan_reports_describe_sort_merge_join(report):
    assert_rows_equal(
        report("plan_census").select("exchanges", "sort_merge_joins"), [(2, 1)]
    )
    assert_rows_equal(report("missed_broadcasts").select("small_side"), [("right",)])
    exchanges = report("exchange_inventory").select(
        "scheme", "shuffle_keys", "partition_count"
    )
    assert_rows_equal(exchanges, [("hash", "key", 16)] * 2)
    assert (
        report("stage_plan_operators").filter("operator_name = 'SortMergeJoin'").count()
        == 1
    )


def test_join_stage_is_linked_to_both_shuffle_inputs(report):
    join_stage_id = report("stage_skew").filter("data_skew").first().stage_id
    assert_rows_equal(
        report("stage_shuffle_inputs").select("stage_id", "shuffle_keys"),
        [(join_stage_id, "key")] * 2,
    )


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    (tmp_path / "eventlog_v2_a.b").mkdir()
    paths = [f"eventlog_v2_a.b/events_{number}_a.b" for number in (1, 2)]
    for path in paths:
        (tmp_path / path).write_text(
            "\n".join(f"line {number}" for number in range(1, 501))
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        lines = read_log_files(spark, str(tmp_path))
    assert_rows_equal(
        lines,
        [
            (path, number, f"line {number}")
            for path in paths
            for number in range(1, 501)
        ],
    )


def test_reads_single_file_logs_and_rejects_unsupported_codec(spark, tmp_path):
    (tmp_path / "app-1.gz").write_bytes(gzip.compress(b"first\nsecond\n"))
    (tmp_path / "app-2.inprogress").write_text("only")
    path1, path2 = (
        f"eventlog_v2_{app_id}/events_1_{app_id}" for app_id in ("app-1", "app-2")
    )
    assert_rows_equal(
        read_log_files(spark, str(tmp_path)),
        [(path1, 1, "first"), (path1, 2, "second"), (path2, 1, "only")],
    )
    (tmp_path / "app-3.lz4").write_bytes(b"LZ4Block")
    with pytest.raises(ValueError, match="app-3.lz4"):
        read_log_files(spark, str(tmp_path))
