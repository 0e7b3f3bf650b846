"""Compute critical paths and upstream lineage from each run's stage DAG."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_set, count, explode, flatten, lit

from tripflow.diagnostics.common import (
    STAGE_KEY,
    elapsed_ms,
    left_join_fill_zero,
    totals,
)
from tripflow.functions.numbers import total
from tripflow.operators.dag import ANCESTOR_BLOCK_SIZE, NODE_KEY, PartitionedGraphs
from tripflow.operators.hot_keys import find_oversized_keys
from tripflow.operators.joins import salted_join
from tripflow.runtime import materialize

STAGE_TO_NODE_COLUMNS = dict(zip(STAGE_KEY, NODE_KEY))
NODE_TO_STAGE_COLUMNS = dict(zip(NODE_KEY, STAGE_KEY))


def compute_critical_path(stages: DataFrame) -> DataFrame:
    """Compute the longest dependency path ending at each stage, and flag the stages on the run's critical path."""
    nodes = _build_stage_graph(stages)
    paths = PartitionedGraphs(
        nodes.withColumn("weights", array("wall_ms"))
    ).longest_paths()
    stage_paths = nodes.select(*NODE_KEY, "wall_ms").join(paths, NODE_KEY)
    return stage_paths.withColumnsRenamed(
        {**NODE_TO_STAGE_COLUMNS, "path": "path_ms", "previous": "previous_stage_id"}
    )


def compute_upstream_lineage(stages: DataFrame, tasks: DataFrame) -> DataFrame:
    """Compute each stage's upstream stage count, lineage depth, and total upstream input bytes and task time."""
    nodes = materialize(_build_stage_graph(stages).drop("wall_ms"))
    edges = nodes.select(
        "graph", col("node").alias("child"), explode("parents").alias("node")
    )
    edges = edges.filter(col("node") < col("child"))
    parents = salted_join(
        edges,
        nodes.select(*NODE_KEY),
        NODE_KEY,
        "inner",
        hot=find_oversized_keys(edges, NODE_KEY),
    )
    parents = parents.groupBy("graph", col("child").alias("node")).agg(
        count("*").alias("feeders")
    )
    task_metrics = (
        tasks.groupBy(*STAGE_KEY)
        .agg(*totals("input_bytes", "duration_ms"))
        .withColumnsRenamed(STAGE_TO_NODE_COLUMNS)
    )
    weights = {
        "upstream_stages": lit(1),
        "source_stages": (col("feeders") == 0).cast("int"),
        "upstream_input_bytes": col("input_bytes"),
        "upstream_task_ms": col("duration_ms"),
    }
    weighted_nodes = left_join_fill_zero(
        left_join_fill_zero(nodes, parents, NODE_KEY), task_metrics, NODE_KEY
    ).withColumn("weights", array(*weights.values()))
    graphs = PartitionedGraphs(materialize(weighted_nodes), ANCESTOR_BLOCK_SIZE)
    depths = graphs.longest_paths(mark_critical=False).select(
        *NODE_KEY, (col("path") - 1).cast("int").alias("depth")
    )
    upstream = graphs.ancestor_totals(len(weights)).join(depths, NODE_KEY)
    stage_count, source_count, *metric_totals = (
        col("totals")[index].alias(name) for index, name in enumerate(weights)
    )
    return upstream.select(
        *NODE_KEY, stage_count, source_count, "depth", *metric_totals
    ).withColumnsRenamed(NODE_TO_STAGE_COLUMNS)


def _build_stage_graph(stages: DataFrame) -> DataFrame:
    """Build one node per stage, combining parent IDs and wall time across its attempts."""
    per_stage = stages.groupBy(*STAGE_KEY).agg(
        flatten(collect_set("parent_ids")).alias("parents"),
        total(elapsed_ms()).alias("wall_ms"),
    )
    return per_stage.withColumnsRenamed(STAGE_TO_NODE_COLUMNS)
