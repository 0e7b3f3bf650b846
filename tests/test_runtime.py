from types import SimpleNamespace

import pytest

from tests.support import physical_plan
from tripflow.runtime import (
    materialize,
    run_concurrently,
    scratch_path,
    get_checkpoint_dir,
)
from tripflow.sources.files import glob_paths
from tripflow.sources.tables import with_settings


def make_fake_session(master, settings):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    assert scratch_path(session, "a") != scratch_path(session, "a")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session("yarn", {}))


def test_local_session_reuses_default_checkpoint_dir():
    session = make_fake_session("local[2]", {})
    assert get_checkpoint_dir(session) == get_checkpoint_dir(session)


def test_materialize_writes_to_checkpoint_dir(spark):
    pattern = (
        f"{spark.sparkContext.getCheckpointDir() or get_checkpoint_dir(spark)}/rdd-*"
    )
    existing_paths = set(glob_paths(spark, pattern))
    materialized_df = materialize(spark.range(5))
    assert set(glob_paths(spark, pattern)) - existing_paths
    assert materialized_df.count() == 5


def test_config_overrides_apply_only_to_returned_dataframe(spark):
    tuned_df = with_settings(
        spark.range(100).selectExpr("id % 7").distinct(),
        {"spark.sql.shuffle.partitions": 3},
    )
    assert (
        ", 3), ENSURE_REQUIREMENTS" in physical_plan(tuned_df) and tuned_df.count() == 7
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_concurrent_actions_preserve_order_and_propagate_exceptions(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
