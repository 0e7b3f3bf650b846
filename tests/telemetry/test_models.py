from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import assert_rows_equal, frame, run_sql
from tripflow.diagnostics import queries
from tripflow.diagnostics.models import cluster_stage_shapes, predict_spill_risk
from tripflow.functions.settings import parse_memory_bytes
from tripflow.sources.datasets import TASK_METRICS, load, load_tables
from tripflow.statements import load_statement

SUCCESSFUL_TASKS_SQL = f"({load_statement('good_tasks')})"
HOLDOUT_EXAMPLES_SQL = f"""
    SELECT app_id, stage_id, stage_attempt, bool_or(disk_spill_bytes > 0)
    FROM {SUCCESSFUL_TASKS_SQL} JOIN stages USING (app_id, stage_id, stage_attempt)
    WHERE app_id IN (
        SELECT app_id FROM runs QUALIFY 10 * row_number() OVER (ORDER BY start_ms, app_id) > 7 * count(*) OVER ()
    )
    GROUP BY ALL HAVING sum(shuffle_read_bytes) > 0
"""
SHAPE_FEATURES_SQL = f"""
    SELECT app_id, stage_id, stage_attempt, 1 - avg(duration_ms) / max(duration_ms),
        coalesce(1 - avg(read_bytes) / nullif(max(read_bytes), 0), 0), avg((disk_spill_bytes > 0)::INTEGER),
        sum(gc_ms + fetch_wait_ms) / sum(duration_ms)
    FROM {SUCCESSFUL_TASKS_SQL} GROUP BY ALL HAVING count(*) > 1 AND sum(duration_ms) > 0
"""


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_percentiles_are_within_rank_error_tolerance(spark, folder):
    sql = f"""
        SELECT name, list(duration_ms ORDER BY duration_ms) AS sorted
        FROM {SUCCESSFUL_TASKS_SQL} JOIN runs USING (app_id) GROUP BY name
    """
    durations_by_workload = {
        row["name"]: row["sorted"] for row in run_sql(folder, sql).to_pylist()
    }
    for name, count, *estimates, max_duration in queries.approx_task_percentiles(
        spark, folder
    ).collect():
        durations = durations_by_workload.pop(name)
        assert (count, max_duration) == (
            len(durations),
            durations[-1],
        ) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(durations, estimate) + 1,
                bisect_right(durations, estimate) + 1,
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.001 * count + 1
            )
    assert not durations_by_workload


def test_spill_risk_model_has_high_holdout_auc(spark, data_root):
    scores = queries.spill_risk_model(spark, str(data_root / "sf0.1")).toPandas()
    positives, negatives = (
        scores.spill_probability[scores.spilled == label].to_numpy()
        for label in (True, False)
    )
    assert min(len(positives), len(negatives)) >= 20
    assert (np.sign(positives[:, None] - negatives).mean() + 1) / 2 >= 0.9


def test_spill_risk_scores_ignore_timings_and_holdout_labels(spark, odd_dir):
    runs, stages, tasks = load_tables(spark, odd_dir, "runs", "stages", "tasks")
    scores = predict_spill_risk(runs, stages, tasks).collect()
    assert_rows_equal(
        [row[:4] for row in scores], run_sql(odd_dir, HOLDOUT_EXAMPLES_SQL)
    )
    masked_spill = when(
        ~col("app_id").isin([row.app_id for row in scores]), col("disk_spill_bytes")
    )
    masked_df = tasks.withColumns(
        {"disk_spill_bytes": masked_spill, "duration_ms": lit(1), "gc_ms": lit(1)}
    ).repartition(3)
    expected = [(*row[:3], row.spill_probability) for row in scores]
    assert_rows_equal(
        predict_spill_risk(runs, stages, masked_df).drop("spilled"), expected
    )


@pytest.mark.parametrize("training_percent", [0, 70])
def test_stages_are_scored_without_positive_training_examples(
    spark, odd_dir, training_percent
):
    runs, stages, tasks = load_tables(spark, odd_dir, "runs", "stages", "tasks")
    scores = predict_spill_risk(
        runs, stages, tasks.withColumn("disk_spill_bytes", lit(0)), training_percent
    ).collect()
    assert scores and all(0 < row.spill_probability <= 0.5 for row in scores)


def test_stages_are_assigned_to_nearest_centroid(spark, folder):
    clustered = queries.stage_shape_clusters(spark, folder).collect()
    assert_rows_equal(
        [row[:-1] for row in clustered], run_sql(folder, SHAPE_FEATURES_SQL)
    )
    features = np.array([row[3:-1] for row in clustered])
    labels = np.array([row.cluster_id for row in clustered])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    assert (
        np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).mean() >= 0.99


def test_clustering_handles_fewer_distinct_shapes_than_clusters(spark, odd_dir):
    uniform_tasks = load(spark, odd_dir, "tasks").withColumns(
        dict.fromkeys(("duration_ms", *TASK_METRICS), lit(1))
    )
    assert (
        cluster_stage_shapes(uniform_tasks).select("cluster_id").distinct().count() == 1
    )
    assert cluster_stage_shapes(uniform_tasks.where("task_id < 0")).isEmpty()


def test_parses_memory_settings_to_bytes(spark):
    sizes = {
        "8g": 8.0 * 2**30,
        " 512MB": 2.0**29,
        "300": 300.0 * 2**20,
        "7b": 7.0,
        "lots": None,
        "": None,
        None: None,
    }
    assert_rows_equal(
        frame(spark, "size string", zip(sizes)).select(
            "size", parse_memory_bytes(col("size"))
        ),
        sizes.items(),
    )
