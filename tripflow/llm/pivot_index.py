"""Near-duplicate vector detection using a pivot-permutation index and exact cosine similarity verification.

Each vector appears in several inverted lists, so the lists store quantized codes of one byte per component. The codes
give an upper bound on each candidate pair's similarity, and a full vector is shuffled only to lists where it may match.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    exists,
    explode,
    forall,
    lit,
    size,
    struct,
    xxhash64,
)

from tripflow.llm.batches import (
    apply_arrow_udf,
    from_binary,
    lengths_to_offsets,
    record,
    to_binary,
)
from tripflow.llm.components import connected_components, local_components
from tripflow.llm.tiles import Columns, GroupFunction, map_tiles
from tripflow.operators.joins import broadcast_if_small, prefilter_by_keys
from tripflow.sources.tables import stage

PIVOT_DTYPE = np.dtype("<u2")
CODE_DTYPE = np.dtype("i1")
MATMUL_BATCH_ROWS = 256
INDEX_SLICE_BYTES = 1 << 17
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PivotSettings:
    """Similarity threshold and index parameters for near-duplicate vector search.

    Each vector is represented by a permutation prefix of its ``described`` nearest pivots, and added to the inverted
    lists of the first ``listed``. Two vectors in a list are verified if their prefixes share at least ``min_shared``
    pivots. Pivots are selected from a sample of ``4 * sqrt(row count)`` vectors, capped at ``max_pivots``.
    ``block_rows`` limits memory per task and does not affect the result.
    """

    threshold: float = 0.93
    described: int = 24
    listed: int = 6
    min_shared: int = 4
    max_pivots: int = 16_384
    block_rows: int = 2048

    def __post_init__(self) -> None:
        if not (
            1 <= self.listed <= self.described < 255 and 1 <= self.max_pivots <= 2**16
        ):
            raise ValueError(
                "Need 1 <= listed <= described < 255, and between 1 and 65,536 pivots"
            )

    def choose_pivots(self, sample: np.ndarray) -> np.ndarray:
        """Select unit-length pivots about twice the threshold angle apart, starting with the densest regions.

        Multiple pivots within a cluster of near duplicates would separate its members and cause missed matches,
        so each cluster gets a single pivot at its centroid.
        """
        batches = np.array_split(sample, math.ceil(len(sample) / MATMUL_BATCH_ROWS))
        density = np.concatenate(
            [(batch @ sample.T >= self.threshold).sum(axis=1) for batch in batches]
        )
        is_eligible = np.ones(len(sample), bool)
        pivots = []
        for seed in np.argsort(-density, kind="stable"):
            if is_eligible[seed]:
                cosines = sample @ sample[seed]
                pivots.append(
                    sample[cosines >= self.threshold - ROUNDING_TOLERANCE].sum(axis=0)
                )
                is_eligible &= cosines < 2 * self.threshold**2 - 1 - ROUNDING_TOLERANCE
        return _normalize_rows(np.array(pivots))

    def describe(self, vectors: pa.Array, pivots: np.ndarray) -> pa.StructArray:
        """Compute each vector's quantized code, permutation prefix, inverted lists and clique id (``clan``).

        The clique id is the nearest pivot if it is within half the threshold angle, and null otherwise. By the
        triangle inequality, every pair in a clique meets the similarity threshold.
        """
        cosines = (
            _to_unit_matrix(vectors, pivots.shape[1])[:, : pivots.shape[1]] @ pivots.T
        )
        k = min(self.described, len(pivots))
        nearest = np.argpartition(cosines, -k, axis=1)[:, -k:]
        nearest = np.take_along_axis(
            nearest, np.argsort(-np.take_along_axis(cosines, nearest, 1), axis=1), 1
        )
        outside_clique = (
            cosines.max(axis=1)
            < math.sqrt((1 + self.threshold) / 2) + ROUNDING_TOLERANCE
        )
        return record(
            code=_quantize_vectors(vectors),
            permutation=to_binary(
                nearest.astype(PIVOT_DTYPE), np.arange(len(vectors) + 1) * k
            ),
            lists=pa.array(nearest[:, : self.listed].tolist(), pa.list_(pa.int32())),
            clan=pa.array(nearest[:, 0], pa.int64(), mask=outside_clique),
        )

    def shortlist_tile(self, tile: pa.RecordBatch) -> Columns | None:
        """Return the rows of an inverted-list tile that may have a match in it, based on their quantized codes.

        The rounding error is at most 0.5 per component, which bounds the angle between a vector and its code.
        """
        if not _has_candidate_pairs(tile):
            return None
        codes = (
            from_binary(tile["code"], CODE_DTYPE)[0]
            .reshape(tile.num_rows, -1)
            .astype(float)
        )
        norms = np.linalg.norm(codes, axis=1)
        angle_errors = np.arcsin(np.minimum(math.sqrt(codes.shape[1]) / 2 / norms, 1))
        max_angles = np.minimum(
            math.acos(self.threshold) + angle_errors + angle_errors.max(), math.pi
        )
        may_match = self._close_candidates(
            tile, codes / norms[:, None], np.cos(max_angles) - ROUNDING_TOLERANCE
        ).any(axis=1)
        return {name: tile[name].to_numpy()[may_match] for name in ("id", "pivot")}

    def link_tile(self, tile: pa.RecordBatch) -> Columns | None:
        """Return the local component root and link count for each matched row of an inverted-list tile."""
        if not _has_candidate_pairs(tile):
            return None
        adjacency = self._close_candidates(
            tile,
            _to_unit_matrix(tile["vector"]),
            np.full(tile.num_rows, self.threshold),
        )
        matched_rows = np.flatnonzero(adjacency.any(axis=1))
        adjacency, ids = (
            adjacency[np.ix_(matched_rows, matched_rows)],
            tile["id"].to_numpy()[matched_rows],
        )
        roots = local_components(
            len(matched_rows), lambda node, candidates: adjacency[node, candidates]
        )
        return {"id": ids, "root": ids[roots], "links": adjacency.sum(axis=1)}

    def _close_candidates(
        self, tile: pa.RecordBatch, unit_vectors: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return the adjacency matrix of pairs that share enough pivots and meet the per-row cosine ``thresholds``."""
        side = tile["side"].to_numpy()
        left = np.flatnonzero(side <= 0)
        right = np.flatnonzero(side >= 0)
        pivots, permutations = np.unique(
            from_binary(tile["permutation"], PIVOT_DTYPE)[0], return_inverse=True
        )
        permutations = permutations.reshape(len(side), -1)
        prefix_len = permutations.shape[1]
        ranks = np.full((len(pivots), len(right)), prefix_len, np.uint8)
        ranks[permutations[right], np.arange(len(right))[:, None]] = np.arange(
            prefix_len
        )
        is_lower_pivot = pivots < tile["pivot"][0].as_py()
        clique_ids = tile["clan"].fill_null(-1).to_numpy()

        adjacency = np.zeros((len(side), len(side)), bool)
        for rows in np.array_split(left, math.ceil(len(left) / MATMUL_BATCH_ROWS)):
            right_ranks = ranks[permutations[rows]]
            candidates = (right_ranks < prefix_len).sum(axis=1, dtype=np.uint8) >= min(
                self.min_shared, prefix_len
            )
            # Deduplicate pairs that appear in several lists by counting them only under the lowest pivot.
            in_both_lists = right_ranks[:, : self.listed] < min(self.listed, prefix_len)
            candidates &= ~(
                in_both_lists & is_lower_pivot[permutations[rows, : self.listed], None]
            ).any(axis=1)
            candidates &= (clique_ids[rows, None] < 0) | (
                clique_ids[rows, None] != clique_ids[right]
            )
            candidates &= (side[rows, None] != 0) | (rows[:, None] < right)
            has_candidate = candidates.any(axis=0)
            is_similar = (
                unit_vectors[rows] @ unit_vectors[right[has_candidate]].T
                >= thresholds[rows, None]
            )
            adjacency[np.ix_(rows, right[has_candidate])] = (
                candidates[:, has_candidate] & is_similar
            )
        return adjacency | adjacency.T


def _has_candidate_pairs(tile: pa.RecordBatch) -> bool:
    side = tile["side"].to_numpy()
    return len(side) > 1 and side.min() <= 0 <= side.max()


def _quantize_vectors(vectors: pa.Array) -> pa.Array:
    """Quantize vectors to int8, scaling each so that its largest absolute component is 127."""
    normalized = _to_unit_matrix(vectors)
    lengths = pc.list_value_length(vectors).to_numpy()
    codes = np.rint(
        normalized
        / np.abs(normalized).max(axis=1, keepdims=True)
        * np.iinfo(CODE_DTYPE).max
    ).astype(CODE_DTYPE)
    return to_binary(
        codes[np.arange(codes.shape[1]) < lengths[:, None]], lengths_to_offsets(lengths)
    )


def _to_unit_matrix(vectors: pa.Array, min_width: int = 1) -> np.ndarray:
    """Convert vectors to a float64 matrix of L2-normalized rows, zero-padding shorter vectors."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return _normalize_rows(matrix)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def near_duplicate_vectors(
    embeddings: DataFrame, settings: PivotSettings = PivotSettings()
) -> DataFrame:
    """Return one row per ``vec_id`` with ``n_links``, ``component_id`` (the component's minimum id) and ``kept``.

    Two ``embedding`` vectors are linked if they are a candidate pair in the index, have the same ``label`` and
    dimension, and their float64 cosine similarity meets the threshold. Rows are never linked if the label is null,
    or the vector is null, empty, all zeros or contains a null or non-finite value. Valid rows are deduplicated by
    id, keeping the minimum by label and vector. Rows with a null id are dropped, and other columns are ignored.
    """
    vectors_df = embeddings.filter(col("vec_id").isNotNull()).select(
        col("vec_id").cast("long").alias("id"),
        "label",
        col("embedding").alias("vector"),
    )
    index = build_index(vectors_df, settings)
    hits = _map_inverted_lists(
        index.drop("vector"),
        settings.block_rows,
        settings.shortlist_tile,
        "id long, pivot int",
    )
    shortlist = stage(
        hits.groupBy("id").agg(collect_set("pivot").alias("lists")), "vector-shortlist"
    )
    candidates = prefilter_by_keys(index.drop("code", "lists"), shortlist, ["id"]).join(
        shortlist.hint("shuffle_hash"), "id"
    )
    verified_df = _map_inverted_lists(
        candidates,
        settings.block_rows,
        settings.link_tile,
        "id long, root long, links long",
    )
    links = stage(verified_df.union(_count_implicit_links(index)), "vector-links")

    zero_links = lit(0).cast("long").alias("links")
    combined_df = (
        links.select("id", col("id").alias("component"), "links")
        .union(
            connected_components(links.select("id", "root")).select(
                "id", "component", zero_links
            )
        )
        .union(vectors_df.select("id", "id", zero_links))
    )
    result = combined_df.groupBy(col("id").alias("vec_id")).agg(
        F.sum("links").alias("n_links"), F.min("component").alias("component_id")
    )
    return result.withColumn("kept", col("vec_id") == col("component_id"))


def build_index(df: DataFrame, settings: PivotSettings) -> DataFrame:
    """Index valid (``id``, ``label``, ``vector``) rows, adding ``code``, ``permutation``, ``lists`` and ``clan``."""
    valid_df = df.filter(col("label").isNotNull() & _is_finite_nonzero(col("vector")))
    sample_size = min(settings.max_pivots, math.ceil(4 * math.sqrt(df.count())))
    sample = (
        valid_df.orderBy(xxhash64("id", "vector"))
        .limit(sample_size)
        .select("vector")
        .toArrow()["vector"]
    )
    pivots = (
        settings.choose_pivots(_to_unit_matrix(sample.combine_chunks()))
        if len(sample)
        else np.ones((1, 1))
    )
    broadcast_pivots = df.sparkSession.sparkContext.broadcast(pivots)
    dup_ids = df.groupBy("id").count().filter(col("count") > 1).select("id")
    dup_ids = broadcast_if_small(stage(dup_ids, "repeated-ids"))
    min_rows = (
        valid_df.join(dup_ids, "id", "left_semi")
        .groupBy("id")
        .agg(F.min(struct("label", "vector")).alias("row"))
    )
    deduped_df = valid_df.join(dup_ids, "id", "left_anti").union(
        min_rows.select("id", "row.*")
    )
    index_entry = apply_arrow_udf(
        lambda vectors: settings.describe(vectors, broadcast_pivots.value),
        "code binary, permutation binary, lists array<int>, clan long",
        col("vector"),
        slice_bytes=INDEX_SLICE_BYTES,
    )
    indexed_df = deduped_df.select(
        "*", size("vector").alias("size"), index_entry.alias("description")
    )
    return stage(
        indexed_df.select("id", "label", "size", "vector", "description.*"),
        "pivot-index",
    )


def _map_inverted_lists(
    index: DataFrame, block_rows: int, func: GroupFunction, schema: str
) -> DataFrame:
    """Explode ``lists`` into postings and apply ``func`` to each tile of every inverted list."""
    postings = (
        index.withColumn("weight", lit(1))
        .withColumn("pivot", explode("lists"))
        .drop("lists")
    )
    return map_tiles(postings, ["label", "size", "pivot"], block_rows, func, schema)


def _is_finite_nonzero(vector: Column) -> Column:
    all_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return all_finite & exists(vector, lambda value: value != 0)


def _count_implicit_links(index: DataFrame) -> DataFrame:
    """Count the links within each clique without enumerating or comparing its pairs."""
    keys = ["label", "size", "clan"]
    members = index.filter(col("clan").isNotNull()).select("id", *keys)
    cliques = members.groupBy(*keys).agg(
        F.min("id").alias("root"), (count("*") - 1).alias("links")
    )
    return members.join(stage(cliques.filter(col("links") > 0), "clans"), keys).select(
        "id", "root", "links"
    )
