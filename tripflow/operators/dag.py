"""Longest paths and ancestor totals in many directed acyclic graphs at once.

The input has one row per node: ``graph``, ``node``, its ``parents`` and its ``weights``. Parents have
smaller ids than their children, so sorting by id is a topological order. Parent ids that match no node
are ignored.

Each graph is partitioned into blocks of consecutive nodes, and a task processes a block in one pass. A graph
that fits in one block is solved directly. A larger one is first reduced to a skeleton graph: its boundary nodes
(ports), where paths cross between blocks, and the paths connecting them. The skeleton is solved and its results
are joined back to the blocks. The number of Spark jobs is therefore constant until the skeleton itself exceeds
one block, and then grows by one pass per additional skeleton block. No task holds more than a block, and the
transitive closure is never materialized.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripflow.operators.filters import filter_not_null, union_all
from tripflow.operators.hot_keys import max_group_rows, find_oversized_keys
from tripflow.operators.layout import shuffle_partition_count
from tripflow.operators.ordered import with_row_number
from tripflow.sources.tables import stage

# Ancestor totals take time quadratic in the block size, so they use smaller blocks than longest paths.
ANCESTOR_BLOCK_SIZE = 8192
# Nodes with more incoming paths than this are added to the skeleton, keeping its edge count linear in the graph's.
MAX_SKELETON_PATHS = 4

BLOCK_KEY = ["graph", "block"]
NODE_KEY = ["graph", "node"]


class PartitionedGraphs:
    """Graphs partitioned into blocks of at most ``block_size`` nodes, capped at :func:`max_group_rows`.

    ``whole`` holds the single-block graphs. ``cut`` and ``skeleton`` are ``None`` if there are no larger graphs.
    """

    def __init__(self, nodes: DataFrame, block_size: int | None = None):
        max_rows = max_group_rows(nodes.sparkSession)
        block_size = min(block_size or max_rows, max_rows)
        valid_parents = F.filter(
            array_distinct("parents"), lambda parent: parent < col("node")
        )
        oversized_graphs = find_oversized_keys(nodes, ["graph"], block_size)
        nodes = oversized_graphs.with_size(
            nodes.select(*NODE_KEY, valid_parents.alias("parents"), "weights"), "size"
        )
        is_small = col("size").isNull()
        self.whole = _collect_block_nodes(
            nodes.where(is_small)
            .drop("size")
            .withColumn("block", lit(0).cast("bigint"))
        )
        self.cut = self.skeleton = None
        if oversized_graphs:
            self.cut = _GraphBlocks(nodes.where(~is_small).drop("size"), block_size)
            self.skeleton = _GraphBlocks(
                stage(_build_skeleton(self.cut.with_port_ids()), "skeleton"), block_size
            )

    def longest_paths(self, mark_critical: bool = True) -> DataFrame:
        """Return the length of the longest ``path`` ending at each node, using each node's first weight.

        ``previous`` is the predecessor on that path, or null for a root node. With ``mark_critical``,
        ``is_critical`` flags each graph's critical path, at the cost of one pass per block that the path visits.
        Ties are broken by the lowest node id.
        """
        results = [_longest_paths(self.whole)]
        if self.cut:
            blocks = self.cut.with_inbound_paths(
                self.cut.ports.join(self.skeleton.paths(), NODE_KEY)
            )
            if mark_critical:
                blocks = blocks.join(
                    _critical_path_endpoints(stage(_longest_paths(blocks), "paths")),
                    BLOCK_KEY,
                    "left",
                )
            results.append(_longest_paths(blocks))
        return union_all(results).drop(
            "block", "entry", *([] if mark_critical else ["is_critical"])
        )

    def ancestor_totals(self, num_weights: int) -> DataFrame:
        """Sum each of the ``num_weights`` weights over every node's distinct ancestors, as ``totals``.

        Ancestors are encoded as one bitmask per ``origin`` block, and each origin is propagated independently.
        """
        small_totals = _ancestor_totals(self.whole).drop("block")
        if not self.cut:
            return small_totals
        masks = self.skeleton.spread(
            _ancestor_masks(self.cut.with_port_ids()).drop("block")
        )
        origins = self.cut.blocks.select(*BLOCK_KEY, "nodes.weights").toDF(
            "graph", "origin", "origin_weights"
        )
        downstream = self.cut.receivers(self.cut.handed_on(masks)).join(
            origins, ["graph", "origin"]
        )
        downstream = downstream.repartition(
            shuffle_partition_count(small_totals.sparkSession), *BLOCK_KEY, "origin"
        )
        partial_totals = union_all(
            [_ancestor_totals(self.cut.blocks), _ancestor_totals(downstream)]
        )
        sums = [F.sum(col("totals")[index]) for index in range(num_weights)]
        return small_totals.unionByName(
            partial_totals.groupBy(*NODE_KEY).agg(array(*sums).alias("totals"))
        )


class _GraphBlocks:
    """Graphs stored as ``blocks``, with one row per block holding its sorted ``nodes``.

    ``homes`` maps each node to its block. ``ports`` lists each node that has a child in another block, with the
    node's own block as ``home`` and the child's as ``block``.
    """

    def __init__(self, nodes: DataFrame, block_size: int):
        numbered = with_row_number(nodes, ["graph"], ["node"], "block", split=True)
        assigned_nodes = stage(
            numbered.withColumn("block", floor((col("block") - 1) / block_size)),
            "nodes",
        )
        self.homes = assigned_nodes.select(*NODE_KEY, "block")
        parent_refs = assigned_nodes.select(
            *BLOCK_KEY, explode("parents").alias("node")
        ).distinct()
        dependencies = parent_refs.join(
            self.homes.withColumnRenamed("block", "home"), NODE_KEY
        )
        self.ports = stage(dependencies.where(col("home") != col("block")), "ports")
        self.blocks = stage(_collect_block_nodes(assigned_nodes), "blocks")

    def with_port_ids(self) -> DataFrame:
        """Return the blocks that others depend on, with their own ``ports`` and their upstream ports as ``inlets``."""
        ports = self.ports.groupBy("graph", col("home").alias("block")).agg(
            collect_set("node").alias("ports")
        )
        upstream_ports = self.ports.groupBy(*BLOCK_KEY).agg(
            collect_list("node").alias("inlets")
        )
        return self.blocks.join(ports, BLOCK_KEY).join(
            upstream_ports, BLOCK_KEY, "left"
        )

    def with_inbound_paths(self, ports: DataFrame) -> DataFrame:
        """Return the blocks with the ``path`` lengths of their upstream ports as ``inbound``."""
        inbound = ports.groupBy(*BLOCK_KEY).agg(
            collect_list(struct("node", "path")).alias("inbound")
        )
        return self.blocks.join(inbound, BLOCK_KEY, "left")

    def paths(self) -> DataFrame:
        """Iterate until every port's longest path is resolved, then compute the path lengths of all nodes."""
        inbound = self.ports.withColumn("path", lit(None).cast("bigint"))
        while not (unresolved := inbound.where(col("path").isNull())).isEmpty():
            pending_blocks = unresolved.select("graph", col("home").alias("block"))
            resolved = _longest_paths(
                self.with_inbound_paths(inbound).join(
                    pending_blocks, BLOCK_KEY, "left_semi"
                )
            )
            joined = inbound.join(
                resolved.select(*NODE_KEY, col("path").alias("found")), NODE_KEY, "left"
            )
            inbound = stage(
                joined.withColumn("path", coalesce("path", "found")).drop("found"),
                "ports",
            )
        return _longest_paths(self.with_inbound_paths(inbound)).select(
            *NODE_KEY, "path"
        )

    def spread(self, masks: DataFrame) -> DataFrame:
        """Propagate ancestor masks to all reachable nodes. A node's mask may be split across several rows."""
        results = []
        inbound = masks.join(self.homes, NODE_KEY)
        while not results or not inbound.isEmpty():
            results.append(
                stage(_ancestor_masks(self.receivers(inbound)).drop("block"), "masks")
            )
            inbound = self.handed_on(results[-1])
        return union_all(results)

    def handed_on(self, masks: DataFrame) -> DataFrame:
        """Return each port's masks once per downstream ``block``."""
        return masks.join(self.ports.drop("home"), NODE_KEY)

    def receivers(self, masks: DataFrame) -> DataFrame:
        """Group the masks by block and origin as ``inbound``, and join each group to its block."""
        inbound = masks.groupBy(*BLOCK_KEY, "origin").agg(
            collect_set(struct("node", "mask")).alias("inbound")
        )
        return inbound.join(self.blocks, BLOCK_KEY)


def _critical_path_endpoints(paths: DataFrame) -> DataFrame:
    """Return the last node of each graph's critical path in every block that the path visits."""
    end_node = F.min(struct(-col("path"), "node"))["node"].alias("node")
    endpoints = []
    frontier = paths.groupBy("graph").agg(end_node)
    while not endpoints or not frontier.isEmpty():
        endpoints.append(stage(paths.join(frontier, NODE_KEY, "left_semi"), "tips"))
        frontier = filter_not_null(endpoints[-1], "entry").select(
            "graph", col("entry").alias("node")
        )
    return union_all(endpoints).select(*BLOCK_KEY, col("node").alias("tip"))


def _collect_block_nodes(nodes: DataFrame) -> DataFrame:
    sorted_nodes = sort_array(
        collect_list(struct("node", *nodes.drop(*BLOCK_KEY, "node").columns))
    )
    return nodes.groupBy(*BLOCK_KEY).agg(sorted_nodes.alias("nodes"))


def _map_blocks(
    blocks: DataFrame, solve: Callable[[dict], Iterable[tuple]], output_ddl: str
) -> DataFrame:
    """Apply ``solve`` to each block. It yields rows matching ``output_ddl``, to which the block key is prepended.

    Solvers are nested functions so that they are pickled by value and executors do not need this package installed.
    """
    schema = StructType(
        [
            *blocks.select(*BLOCK_KEY).schema.toNullable(),
            *StructType.fromDDL(output_ddl),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                chunk = batch.slice(start, 64).to_pylist()
                rows = [
                    (block["graph"], block["block"], *row)
                    for block in chunk
                    for row in solve(block)
                ]
                if rows:
                    yield pa.record_batch(
                        [list(values) for values in zip(*rows)], schema=arrow_schema
                    )

    return blocks.mapInArrow(process_batches, schema)


def _build_skeleton(blocks: DataFrame) -> DataFrame:
    """Reduce the blocks to a graph of their ports, whose ``parents`` are the nearest ancestors in the skeleton.

    ``ways`` holds the longest path length from each parent to the node. A null parent represents a path that
    starts inside the block.
    """

    def solve(block: dict) -> Iterator[tuple]:
        ports = set(block["ports"])
        outbound = {port: {port: 0} for port in block["inlets"] or ()}
        for row in block["nodes"]:
            node, lengths = row["node"], {}
            for inbound in [
                outbound[parent]
                for parent in row["parents"] or ()
                if parent in outbound
            ] or [{None: 0}]:
                lengths |= {
                    source: max(length, lengths.get(source, length))
                    for source, length in inbound.items()
                }
            if node in ports or len(lengths) > MAX_SKELETON_PATHS:
                yield node, list(lengths), row["weights"][:1], list(lengths.values())
                outbound[node] = {node: 0}
            else:
                outbound[node] = {
                    source: length + row["weights"][0]
                    for source, length in lengths.items()
                }

    return _map_blocks(
        blocks,
        solve,
        "node bigint, parents array<bigint>, weights array<bigint>, ways array<bigint>",
    )


def _longest_paths(blocks: DataFrame) -> DataFrame:
    """Compute the longest path to each node whose parents' paths are all resolved.

    ``entry`` is the last node on the path before it enters the block. The critical path is traced back from the
    block's ``tip`` or, if that column is absent, from the node with the longest path.
    """

    def solve(block: dict) -> Iterator[tuple]:
        dist = {None: 0} | {
            port["node"]: port["path"] for port in block.get("inbound") or ()
        }
        previous, entry = {}, {}
        for row in block["nodes"]:
            node, edge_weights = row["node"], dict(
                zip(row["parents"] or (), row.get("ways", repeat(0)))
            )
            parents = [parent for parent in edge_weights if parent in dist]
            if any(dist[parent] is None for parent in parents):
                dist[node] = None
                continue
            best = min(
                parents,
                key=lambda parent: (-dist[parent] - edge_weights[parent], parent or 0),
                default=None,
            )
            dist[node] = dist[best] + edge_weights.get(best, 0) + row["weights"][0]
            previous[node], entry[node] = best, entry.get(best, best)
        critical_nodes = set()
        current = (
            block["tip"]
            if "tip" in block
            else min(previous, key=lambda node: (-dist[node], node), default=None)
        )
        while current in previous:
            critical_nodes.add(current)
            current = previous[current]
        return (
            (node, dist[node], previous[node], entry[node], node in critical_nodes)
            for node in previous
        )

    return _map_blocks(
        blocks,
        solve,
        "node bigint, path bigint, previous bigint, entry bigint, is_critical boolean",
    )


def _make_mask_traversal() -> Callable[[dict], Iterator[tuple[int, int, int]]]:
    """Build a function that yields each node of a block with bitmasks of its ancestors in the origin block.

    The first mask excludes the node itself and the second includes it. A block without an ``origin`` is its
    own origin.
    """

    def traverse(block: dict) -> Iterator[tuple[int, int, int]]:
        masks: dict[int, int] = {}
        for port in block.get("inbound") or ():
            masks[port["node"]] = masks.get(port["node"], 0) | int.from_bytes(
                port["mask"], "little"
            )
        for position, row in enumerate(block["nodes"]):
            ancestor_mask = 0
            for parent in row["parents"] or ():
                ancestor_mask |= masks.get(parent, 0)
            node_mask = (
                masks.get(row["node"], 0) if "origin" in block else 1 << position
            )
            masks[row["node"]] = ancestor_mask | node_mask
            yield row["node"], ancestor_mask, ancestor_mask | node_mask

    return traverse


def _ancestor_masks(blocks: DataFrame) -> DataFrame:
    traverse = _make_mask_traversal()

    def solve(block: dict) -> Iterator[tuple]:
        output_nodes = set(
            block.get("ports") or [row["node"] for row in block["nodes"]]
        )
        for node, _, mask in traverse(block):
            if mask and node in output_nodes:
                yield node, block.get("origin", block["block"]), mask.to_bytes(
                    (mask.bit_length() + 7) // 8, "little"
                )

    return _map_blocks(blocks, solve, "node bigint, origin bigint, mask binary")


def _ancestor_totals(blocks: DataFrame) -> DataFrame:
    traverse = _make_mask_traversal()

    def solve(block: dict) -> Iterator[tuple]:
        weights = np.array(
            block.get("origin_weights") or [row["weights"] for row in block["nodes"]],
            dtype=np.int64,
        )
        totals: dict[int, list[int]] = {}
        for node, mask, inclusive_mask in traverse(block):
            if inclusive_mask and mask not in totals:
                packed = np.frombuffer(
                    mask.to_bytes((len(weights) + 7) // 8, "little"), np.uint8
                )
                totals[mask] = (
                    np.unpackbits(packed, count=len(weights), bitorder="little")
                    @ weights
                ).tolist()
            if inclusive_mask:
                yield node, totals[mask]

    return _map_blocks(blocks, solve, "node bigint, totals array<bigint>")
