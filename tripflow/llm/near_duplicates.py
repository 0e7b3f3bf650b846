"""Near-duplicate document clustering using ProbMinHash sketches, LSH banding and exact verification."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    octet_length,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from tripflow.llm.batches import (
    apply_arrow_udf,
    from_binary,
    iter_slices,
    to_python_strings,
    to_binary,
)
from tripflow.llm.components import LinkPredicate, connected_components
from tripflow.llm.probminhash import (
    TAG_DTYPE,
    probability_jaccard,
    compute_signatures,
    similarity_upper_bounds,
    weighted_shingles,
)
from tripflow.llm.tiles import spanning_links
from tripflow.operators.joins import broadcast_if_small, prefilter_by_keys
from tripflow.sources.tables import stage

# Pairs whose estimated similarity is up to this many standard errors below the threshold are still verified.
ESTIMATE_MARGIN = 4.5
# Fixed overhead added to each text's size in bytes, which caps the number of texts per block.
TEXT_OVERHEAD = 4096
SKETCH_SLICE_BYTES = 1 << 17
SINGLE_PRECISION, DOUBLE_PRECISION = 1e-3, 1e-10


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity criteria and search parameters for near-duplicate detection.

    With the defaults, the false negative rate is about 2 in 100,000 for pairs exactly at the threshold, and far
    lower for more similar pairs. The block sizes limit memory per task and do not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    block_sketches: int = 1024
    block_bytes: int = 4 << 20

    @property
    def registers(self) -> int:
        return self.bands * self.band_rows

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute the ProbMinHash signature of each text."""
        signatures = compute_signatures(
            weighted_shingles(to_python_strings(texts), self.shingle_words),
            self.registers,
        )
        return to_binary(signatures, np.arange(len(texts) + 1) * self.registers)

    def sketch_test(self, sketches: pa.Array) -> LinkPredicate:
        """Build a predicate that checks whether signatures are close enough that their texts may meet the threshold."""
        signatures = from_binary(sketches, TAG_DTYPE)[0].reshape(len(sketches), -1)
        standard_error = math.sqrt(
            self.threshold * (1 - self.threshold) / self.registers
        )
        min_matches = (
            self.threshold - ESTIMATE_MARGIN * standard_error
        ) * self.registers
        return (
            lambda index, candidates: (signatures[candidates] == signatures[index]).sum(
                axis=1
            )
            >= min_matches
        )

    def text_test(self, texts: pa.Array) -> LinkPredicate:
        """Build a predicate that checks whether the exact similarity between texts meets the threshold."""
        chunks = (
            weighted_shingles(to_python_strings(chunk), self.shingle_words)
            for (chunk,) in iter_slices([texts])
        )
        shingles = [text_shingles for chunk in chunks for text_shingles in chunk]
        may_match = (
            similarity_upper_bounds(shingles) >= self.threshold - SINGLE_PRECISION
        )
        min_similarity = self.threshold - DOUBLE_PRECISION

        def is_near_duplicate(index: int, candidates: np.ndarray) -> np.ndarray:
            mask = may_match[index, candidates]
            mask[mask] = [
                probability_jaccard(shingles[index], shingles[candidate])
                >= min_similarity
                for candidate in candidates[mask]
            ]
            return mask

        return is_near_duplicate


def cluster_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``class_id`` (the smallest id in its connected component) and ``kept``.

    Two documents are connected if the probability Jaccard similarity of the weighted shingles of their ``text``
    meets the threshold. Null, empty and blank texts are duplicates of each other. Rows with the same id count as one
    document with the edges of all its texts. Rows with a null id are excluded, and other columns are ignored.
    """
    duplicates = _find_duplicates(documents, settings).toDF("doc_id", "class_id")
    ids = documents.select(col("doc_id").cast("long")).dropna().distinct()
    clusters = ids.join(duplicates, "doc_id", "left").withColumn(
        "class_id", coalesce("class_id", "doc_id")
    )
    return clusters.withColumn("kept", col("doc_id") == col("class_id"))


def drop_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the rows with the smallest ``doc_id`` in each cluster, unchanged. Rows with a null id are also kept."""
    duplicates = stage(
        _find_duplicates(documents, settings).select("id"), "near-duplicates"
    )
    return documents.join(
        broadcast_if_small(duplicates),
        documents["doc_id"] == duplicates["id"],
        "left_anti",
    )


def _find_duplicates(documents: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return ``id`` and ``component`` for every document except the one with the smallest id in each cluster.

    Exact duplicates are separated first. The distinct texts are then assigned to candidate groups by their
    sketches, and only texts in those groups are shuffled for pairwise verification within each group.
    """
    texts = documents.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("id"), coalesce("text", lit("")).alias("text")
    )
    sketches = texts.select(
        "id",
        substring(unhex(sha2("text", 256)), 1, 16).alias("digest"),
        (octet_length("text").cast("long") + TEXT_OVERHEAD).alias("weight"),
        apply_arrow_udf(
            settings.sketch, "binary", col("text"), slice_bytes=SKETCH_SLICE_BYTES
        ).alias("payload"),
    )
    sketches = stage(sketches, "sketches")
    min_aggs = [F.min(name).alias(name) for name in ("id", "weight", "payload")]
    distinct_sketches = stage(
        sketches.groupBy("digest").agg(*min_aggs, count("*").alias("copies")),
        "distinct-sketches",
    )
    canonical_ids = distinct_sketches.filter(col("copies") > 1).select(
        "digest", col("id").alias("root")
    )
    exact_duplicate_edges = (
        sketches.select("id", "digest")
        .join(canonical_ids, "digest")
        .select("id", "root")
    )

    def with_texts(members: DataFrame) -> DataFrame:
        member_texts = (
            prefilter_by_keys(texts, members, ["id"])
            .groupBy("id")
            .agg(collect_set("text").alias("payload"))
        )
        return member_texts.join(members.hint("shuffle_hash"), "id").withColumn(
            "payload", explode("payload")
        )

    candidate_groups = _find_candidate_groups(distinct_sketches, settings)
    verified_edges = spanning_links(
        candidate_groups, with_texts, settings.text_test, settings.block_bytes
    )
    return connected_components(verified_edges.union(exact_duplicate_edges))


def _find_candidate_groups(sketches: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Assign a ``group`` to texts transitively connected by pairs that share an LSH band and have similar sketches."""

    def with_sketches(members: DataFrame) -> DataFrame:
        return sketches.select("id", "payload").join(members.hint("shuffle_hash"), "id")

    buckets = _find_shared_buckets(sketches, settings)
    edges = spanning_links(
        buckets, with_sketches, settings.sketch_test, settings.block_sketches
    )
    members = connected_components(edges).select(
        col("component").alias("group"), explode(array("id", "component")).alias("id")
    )
    return stage(
        members.distinct().join(sketches.select("id", "weight"), "id"),
        "candidate-groups",
    )


def _find_shared_buckets(sketches: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return the members of each LSH bucket with multiple texts, deduplicating buckets with identical members."""
    band_bytes = settings.band_rows * TAG_DTYPE.itemsize
    bucket_keys = [
        xxhash64(lit(band), substring("payload", band * band_bytes + 1, band_bytes))
        for band in range(settings.bands)
    ]
    bands = sketches.select(
        "id",
        xxhash64("digest").alias("mark"),
        explode(array(*bucket_keys)).alias("group"),
    )
    buckets = bands.groupBy("group").agg(
        count("*").alias("size"), bit_xor("mark").alias("membership")
    )
    shared_buckets = (
        buckets.filter(col("size") > 1)
        .groupBy("size", "membership")
        .agg(F.min("group").alias("group"))
    )
    members = bands.join(
        shared_buckets.select("group").hint("shuffle_hash"), "group", "left_semi"
    )
    return stage(
        members.select("group", "id", lit(1).cast("long").alias("weight")), "buckets"
    )
