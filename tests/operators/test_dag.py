import random

import pytest
from pyspark.sql.functions import array, col, lit

from tests.support import assert_rows_equal, frame
from tripflow.operators.dag import PartitionedGraphs

SCHEMA = "graph string, node bigint, parents array<bigint>, weights array<bigint>"


@pytest.fixture(scope="module")
def nodes():
    rng = random.Random(3)
    rows = [("lonely", 4, None, [1, 1])]
    for graph, size in (("wide", 24), ("narrow", 17), ("small", 5)):
        for node in rng.sample(range(-3, size + 3), size):
            candidates = [None, node, node + 1, node - 1, node - 2]
            parents = [
                rng.choice([*candidates, rng.randint(-3, size)]) for _ in range(4)
            ]
            rows.append(
                (
                    graph,
                    node,
                    parents,
                    [rng.choice([0, 1, 1, 5, -2]), rng.randrange(2**50)],
                )
            )
    return rows


def brute_force(nodes, graph):
    """Recursively compute the expected longest paths and ancestor totals for one graph."""
    weights = {node: values for name, node, _, values in nodes if name == graph}
    raw_parents = {
        node: parents or () for name, node, parents, _ in nodes if name == graph
    }
    parents = {
        node: sorted(
            {
                parent
                for parent in raw_parents[node]
                if parent in weights and parent < node
            }
        )
        for node in raw_parents
    }

    def get_path_weight(node):
        return weights[node][0] + max(map(get_path_weight, parents[node]), default=0)

    def get_predecessor(node):
        return max(parents[node], key=get_path_weight, default=None)

    def get_ancestors(node):
        return set(parents[node]).union(*map(get_ancestors, parents[node]))

    critical_path = [max(sorted(weights), key=get_path_weight)]
    while get_predecessor(critical_path[-1]) is not None:
        critical_path.append(get_predecessor(critical_path[-1]))
    paths = [
        (
            graph,
            node,
            get_path_weight(node),
            get_predecessor(node),
            node in critical_path,
        )
        for node in weights
    ]
    totals = [
        (
            graph,
            node,
            [
                sum(weights[ancestor][i] for ancestor in get_ancestors(node))
                for i in (0, 1)
            ],
        )
        for node in weights
    ]
    return paths, totals


@pytest.mark.parametrize("block_size", [100, 7])
def test_results_are_independent_of_block_size(spark, nodes, block_size):
    graphs = PartitionedGraphs(frame(spark, SCHEMA, nodes), block_size)
    expected = [brute_force(nodes, graph) for graph in {row[0] for row in nodes}]
    assert_rows_equal(
        graphs.longest_paths(), [row for paths, _ in expected for row in paths]
    )
    assert_rows_equal(
        graphs.ancestor_totals(2), [row for _, totals in expected for row in totals]
    )


def test_handles_deep_dag_with_10k_nodes(spark):
    node = col("id")
    nodes_df = spark.range(10_000).select(
        lit("g").alias("graph"),
        node.alias("node"),
        array(node - 1, node - 2).alias("parents"),
        array(lit(1), node).alias("weights"),
    )
    graphs = PartitionedGraphs(nodes_df, block_size=4096)
    assert (
        graphs.longest_paths().filter("is_critical AND path = node + 1").count()
        == 10_000
    )
    assert (
        graphs.ancestor_totals(2)
        .filter("totals = array(node, node * (node - 1) div 2)")
        .count()
        == 10_000
    )


def test_job_count_does_not_scale_with_chain_length(spark):
    def count_jobs(length):
        node, job_group = col("id"), f"chain-{length}"
        chain = spark.range(length).select(
            lit("g"), node, array(node - 1), lit([1]).cast("array<bigint>")
        )
        spark.sparkContext.setJobGroup(job_group, job_group)
        graphs = PartitionedGraphs(
            chain.toDF("graph", "node", "parents", "weights"), block_size=100
        )
        result = graphs.ancestor_totals(1).join(
            graphs.longest_paths(mark_critical=False), ["graph", "node"]
        )
        assert result.filter("totals[0] = node AND path = node + 1").count() == length
        spark.sparkContext.setJobGroup("other", "other")
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(3200) <= 1.2 * count_jobs(400)
