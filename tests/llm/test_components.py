import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, sqrt, when

from tests.llm.samples import reference_components
from tests.support import assert_rows_equal, frame, session_settings
from tripflow.llm.components import connected_components
from tripflow.llm.tiles import map_groups, map_tiles, spanning_links


def get_non_root_members(components):
    return [(node, root) for node, root in components.items() if node != root]


def test_finds_components_in_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    shuffled_ids = rng.sample(range(1000, 1300), 300)
    edges = [
        *zip(range(300), range(1, 300)),
        *zip(shuffled_ids, shuffled_ids[1:]),
        (-5, -5),
        (7, 8),
        (7, 8),
    ]
    edges += [(2999, leaf) for leaf in range(2000, 2200)]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(200)
    ]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert_rows_equal(
        connected_components(frame(spark, "x long, y long", [*edges, (None, 1)])),
        get_non_root_members(expected),
    )


def test_empty_edge_list_returns_no_components(spark):
    assert connected_components(frame(spark, "x long, y long", [])).isEmpty()


def test_groups_are_not_split_at_arrow_batch_boundaries(spark):
    df = spark.range(100).withColumn("key", floor(sqrt("id")))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        sizes_df = map_groups(
            df, ["key"], lambda group: {"rows": np.array([group.num_rows])}, "rows long"
        )
        assert_rows_equal(sizes_df, zip(range(1, 20, 2)))


def test_tile_size_and_replication_are_bounded_for_large_cluster(spark):
    cluster_id = when(col("id") >= 50, lit(7))
    members_df = spark.range(20_000).withColumns(
        {"key": lit(0), "weight": lit(1), "clan": cluster_id}
    )
    tiles_df = map_tiles(
        members_df,
        ["key"],
        100,
        lambda tile: {"rows": np.array([tile.num_rows])},
        "rows long",
    )
    max_tile_rows, total_rows = tiles_df.agg(F.max("rows"), F.sum("rows")).first()
    assert max_tile_rows < 250 and total_rows < 2 * 20_000


@pytest.mark.parametrize("block_weight", [10, 1000])
def test_spanning_links_yield_same_components_as_all_pairs(spark, block_weight):
    rng = random.Random(2)
    rows = [
        (node % 2, node, 1, 500 if node % 3 else rng.randrange(600))
        for node in range(300)
    ]
    members_df = frame(spark, "group long, id long, weight long, payload long", rows)

    def build_matcher(payloads):
        values = payloads.to_numpy()
        return lambda node, candidates: np.abs(values[candidates] - values[node]) <= 9

    def join_payloads(assignments_df):
        return assignments_df.join(members_df.select("id", "payload"), "id")

    pairs = [
        (a[1], b[1])
        for a in rows
        for b in rows
        if a[0] == b[0] and abs(a[3] - b[3]) <= 9
    ]
    edges_df = spanning_links(
        members_df.drop("payload"), join_payloads, build_matcher, block_weight
    )
    assert_rows_equal(
        connected_components(edges_df),
        get_non_root_members(reference_components(range(300), pairs)),
    )
    assert edges_df.count() < len(pairs) / 10
