import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_rows_equal, session_settings
from tripflow.diagnostics.capacity import compute_capacity_usage
from tripflow.operators.hot_keys import MAX_GROUP_ROWS_CONF
from tripflow.operators.layout import shuffle_partition_count

JOB_GROUP = "spark.jobGroup.id"


@pytest.fixture
def widest_stage(spark, request):
    """Yield a function that returns the maximum task count across this test's stages."""
    tracker = spark.sparkContext.statusTracker()
    job_group = request.node.name

    def get_max_task_count() -> int:
        stage_ids = [
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        ]
        return max(
            info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
        )

    spark.sparkContext.setLocalProperty(JOB_GROUP, job_group)
    yield get_max_task_count
    spark.sparkContext.setLocalProperty(JOB_GROUP, None)


def test_long_timeline_is_not_over_partitioned(spark, widest_stage):
    num_runs, start_ms = 2000, 10 * col("id")
    ids_df = spark.range(num_runs, numPartitions=2).withColumn(
        "app_id", col("id").cast("string")
    )
    runs_df = ids_df.withColumns(
        {"name": lit("job"), "start_ms": start_ms, "end_ms": start_ms + 20}
    ).drop("id")
    executors_df = ids_df.withColumns(
        {"cores": lit(4), "added_ms": start_ms, "removed_ms": start_ms + 20}
    ).drop("id")
    overlap_counts = [1, *[2] * (num_runs - 2), 1]
    expected = [
        (str(run_id), overlaps, overlaps, 4.0, 2.0 * overlaps, 8)
        for run_id, overlaps in enumerate(overlap_counts)
    ]
    with session_settings(spark, {MAX_GROUP_ROWS_CONF: 100}):
        assert_rows_equal(compute_capacity_usage(runs_df, executors_df), expected)
    assert widest_stage() == shuffle_partition_count(spark)
