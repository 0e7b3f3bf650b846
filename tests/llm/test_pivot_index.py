import numpy as np
import pytest

from tests.llm.samples import reference_components
from tests.support import assert_rows_equal, frame, collect_sorted_rows
from tripflow.llm.pivot_index import PivotSettings, near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<double>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    """For each unit vector, generate a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def search(spark, vectors, labels, **options):
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    return sorted(
        collect_sorted_rows(
            near_duplicate_vectors(frame(spark, SCHEMA, rows), PivotSettings(**options))
        )
    )


def brute_force(vectors, labels):
    adjacency = (
        (unit(vectors) @ unit(vectors).T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    roots = reference_components(range(len(labels)), np.argwhere(adjacency).tolist())
    return [
        (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_high_recall_just_above_threshold_and_no_matches_below(spark):
    rng = np.random.default_rng(0)
    originals = unit(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [
            originals,
            make_vectors_at_cosine(originals, 0.9301, rng),
            make_vectors_at_cosine(originals, 0.9299, rng),
        ]
    )
    labels = np.zeros(len(vectors), int)
    actual, expected = (
        np.array(rows)[:, 1]
        for rows in (search(spark, vectors, labels), brute_force(vectors, labels))
    )
    assert (actual <= expected).all()
    assert actual.sum() >= 0.98 * expected.sum() > 0


@pytest.mark.parametrize("block_rows", [40, 2048])
def test_finds_all_pairs_in_large_exact_and_near_duplicate_clusters(spark, block_rows):
    rng = np.random.default_rng(1)
    centres = unit(rng.normal(size=(3, 32)))
    clusters = [
        make_vectors_at_cosine(np.tile(centre, (300, 1)), cosine, rng)
        for centre, cosine in zip(centres, (1, 0.985, 0.96))
    ]
    vectors = np.vstack([*clusters, rng.normal(size=(300, 32))]) * rng.uniform(
        0.1, 9, (1200, 1)
    )
    labels = rng.integers(2, size=1200)
    assert search(spark, vectors, labels, block_rows=block_rows) == brute_force(
        vectors, labels
    )


@pytest.mark.parametrize("width", [3, 64, 700])
def test_quantization_does_not_change_matches_at_threshold(spark, width):
    rng = np.random.default_rng(width)
    originals = unit(rng.standard_cauchy(size=(100, width)))
    vectors = np.vstack(
        [
            originals,
            *[
                make_vectors_at_cosine(originals, 0.93 + delta, rng)
                for delta in (1e-8, -1e-8)
            ],
        ]
    )
    labels = np.tile(np.arange(100), 3)
    assert search(spark, vectors, labels, max_pivots=1) == brute_force(vectors, labels)


def test_duplicate_id_resolves_to_smallest_valid_row(spark):
    rows = [
        (1, [0.0, 1.0], 1),
        (1, [1.0, 0.0], 1),
        (1, None, 0),
        (2, [0.0, 2.0], 1),
        (3, [2.0, 0.0], 1),
    ]
    expected = [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    assert_rows_equal(near_duplicate_vectors(frame(spark, SCHEMA, rows)), expected)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
        (23, [1.0, 1.0, 0.0], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (30, [1.0, 1.0], 1),
        (30, [1.0, 1.0], 1),
        (31, [1e300, 1e300], 1),
        (32, [1e-300, 1e-300], 1),
    ]
    rows += [(None, [1.0, 1.0], 1)]
    expected += [(30, 2, 30, True), (31, 2, 30, False), (32, 2, 30, False)]
    colliding_columns_df = frame(spark, SCHEMA, rows).selectExpr(
        "*", "'x' AS id", "0 AS kept", "0 AS vector"
    )
    assert_rows_equal(near_duplicate_vectors(colliding_columns_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(frame(spark, SCHEMA, [])).isEmpty()
