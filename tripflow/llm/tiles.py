"""Tiled pairwise comparison within groups that may be too large for a single task.

Large groups are hash-partitioned into blocks of bounded weight. Each pair of blocks forms a tile, and a task
processes one tile at a time. Row pairs exist only in a tile's arrays and are never materialized as DataFrame rows.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sign,
    when,
    xxhash64,
)

from tripflow.llm.batches import find_run_starts
from tripflow.llm.components import LinkPredicate, local_components
from tripflow.operators.joins import broadcast_if_small
from tripflow.sources.tables import stage

Columns = dict[str, np.ndarray]
GroupFunction = Callable[[pa.RecordBatch], Columns | None]
AttachFunction = Callable[[DataFrame], DataFrame]

NUM_ANCHORS = 8


def map_groups(
    df: DataFrame, keys: Sequence[str], func: GroupFunction, schema: str
) -> DataFrame:
    """Apply ``func`` to each group, with its rows sorted by ``id``. Groups must be bounded in size.

    Unlike ``applyInArrow``, this sends many groups per batch, which reduces overhead when most have two or three rows.
    """

    def process_groups(groups: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if results := [columns for columns in map(func, groups) if columns]:
            yield pa.record_batch(
                {
                    name: np.concatenate([columns[name] for columns in results])
                    for name in results[0]
                }
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            starts = find_run_starts(batch["group_hash"].to_numpy())
            yield from process_groups(
                [
                    batch.slice(start, length)
                    for start, length in zip(starts, np.diff(starts))
                ]
            )
            pending = [batch.slice(starts[-1])]
        yield from process_groups(pending)

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, "id")
    return sorted_df.withColumn("group_hash", xxhash64(*keys)).mapInArrow(
        process_partition, schema
    )


def map_tiles(
    df: DataFrame,
    keys: Sequence[str],
    block_weight: int,
    func: GroupFunction,
    schema: str,
    attach_payload: AttachFunction = lambda rows: rows,
) -> DataFrame:
    """Apply ``func`` to tiles that cover every pair of rows in a group, except pairs within the same cluster.

    ``df`` must contain the keys, ``id``, ``weight`` and ``clan`` (the id of a known cluster). Rows with the same
    non-null ``clan`` need no comparison, and a group's largest cluster is not tiled against itself, so a large set
    of duplicates takes linear time. ``func`` also receives a ``side`` column: 0 when a block is paired with itself,
    otherwise -1 or 1 to distinguish the two blocks. ``attach_payload`` adds large columns after block assignment.
    """
    clusters = df.groupBy(*keys, "clan").agg(F.sum("weight").alias("weight"))
    oversized_weight = when(
        col("clan").isNotNull() & (col("weight") > block_weight), col("weight")
    )
    resolved_weight = coalesce(F.max(oversized_weight), lit(0))
    split_groups = clusters.groupBy(*keys).agg(
        max_by("clan", oversized_weight).alias("settled_clan"),
        ceil(resolved_weight / block_weight).alias("settled_blocks"),
        ceil((F.sum("weight") - resolved_weight) / block_weight).alias("open_blocks"),
    )
    split_groups = stage(
        split_groups.filter(col("settled_blocks") + col("open_blocks") > 1),
        "divided-groups",
    )

    is_resolved = col("clan") == col("settled_clan")
    pending_blocks = coalesce("open_blocks", lit(1))
    resolved_blocks = coalesce("settled_blocks", lit(0))
    id_hash = xxhash64("id")
    block = when(
        is_resolved, pending_blocks + pmod(id_hash, resolved_blocks)
    ).otherwise(pmod(id_hash, pending_blocks))
    num_tiles = when(is_resolved, pending_blocks).otherwise(
        pending_blocks + resolved_blocks
    )
    assigned_df = df.join(broadcast_if_small(split_groups), list(keys), "left").filter(
        num_tiles > 0
    )
    assigned_df = attach_payload(
        assigned_df.select(
            *df.columns, block.alias("block"), num_tiles.alias("partner")
        )
    )
    replicated_df = assigned_df.withColumn(
        "partner", explode(sequence(lit(0), col("partner") - 1))
    )
    tile_cols = {
        "low": least("block", "partner"),
        "high": greatest("block", "partner"),
        "side": sign(col("block") - col("partner")).cast("byte"),
    }
    return map_groups(
        replicated_df.withColumns(tile_cols).drop("block", "partner"),
        [*keys, "low", "high"],
        func,
        schema,
    )


def spanning_links(
    df: DataFrame,
    attach_payload: AttachFunction,
    make_predicate: Callable[[pa.Array], LinkPredicate],
    block_weight: int,
) -> DataFrame:
    """Return id pairs that yield the same connected components as an all-pairs comparison within each group.

    ``df`` must contain ``group``, ``id`` and ``weight``. ``attach_payload`` adds ``payload``, and ``make_predicate``
    builds a link predicate from an array of payloads. Components are first computed per block, with a few anchor
    rows replicated to every block of their group. Rows connected to the same anchor form a cluster (``clan``).
    The remaining pairs are then compared in tiles.
    """
    group_sizes = df.groupBy("group").agg(
        ceil(F.sum("weight") / block_weight).alias("blocks"),
        ceil(count("*") / NUM_ANCHORS).alias("stride"),
    )
    split_groups = stage(group_sizes.filter(col("blocks") > 1), "divided-groups")
    num_blocks = coalesce("blocks", lit(1))
    is_anchor = (num_blocks > 1) & (pmod(F.hash("id"), col("stride")) == 0)
    blocks = when(is_anchor, sequence(lit(0), num_blocks - 1)).otherwise(
        array(pmod(xxhash64("id"), num_blocks))
    )
    assigned_df = df.join(broadcast_if_small(split_groups), "group", "left").select(
        "group",
        "id",
        "weight",
        (num_blocks > 1).alias("divided"),
        is_anchor.alias("anchor"),
        blocks.alias("block"),
    )

    def find_block_components(block: pa.RecordBatch) -> Columns:
        ids = block["id"].to_numpy()
        roots = local_components(len(ids), make_predicate(block["payload"]))
        is_split = block["divided"].to_numpy(zero_copy_only=False)
        is_anchored = np.zeros(len(ids), bool)
        if is_split[0]:
            for anchor_idx in np.flatnonzero(
                block["anchor"].to_numpy(zero_copy_only=False)
            )[::-1]:
                in_component = roots == roots[anchor_idx]
                roots[in_component], is_anchored[in_component] = anchor_idx, True
        columns = {name: block[name].to_numpy() for name in ("group", "id", "weight")}
        columns |= {"root": ids[roots], "anchored": is_anchored, "divided": is_split}
        output_mask = is_split | (ids != ids[roots])
        return {name: values[output_mask] for name, values in columns.items()}

    def merge_tile_components(tile: pa.RecordBatch) -> Columns:
        old_roots = tile["root"].to_numpy()
        new_roots = old_roots[
            local_components(len(old_roots), make_predicate(tile["payload"]))
        ]
        new_links = np.unique(
            np.stack([old_roots, new_roots])[:, old_roots != new_roots], axis=1
        )
        return {"id": new_links[0], "root": new_links[1]}

    schema = (
        "group long, id long, weight long, root long, anchored boolean, divided boolean"
    )
    exploded_df = attach_payload(assigned_df).withColumn("block", explode("block"))
    block_components = stage(
        map_groups(exploded_df, ["group", "block"], find_block_components, schema),
        "block-links",
    )
    links = block_components.select("id", "root")
    if split_groups.count() == 0:
        return links
    cluster_id = F.min(when(col("anchored"), col("root")))
    split_df = block_components.filter("divided").groupBy("group", "id")
    split_df = split_df.agg(
        F.max("weight").alias("weight"),
        F.min("root").alias("root"),
        cluster_id.alias("clan"),
    )
    return links.union(
        map_tiles(
            split_df,
            ["group"],
            block_weight,
            merge_tile_components,
            "id long, root long",
            attach_payload,
        )
    )
