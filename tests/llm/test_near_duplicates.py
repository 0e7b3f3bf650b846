import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    edited,
    prose,
    reference_components,
)
from tests.support import assert_rows_equal, frame
from tripflow.llm.near_duplicates import (
    MinHashSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tripflow.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    similarity_upper_bounds,
    weighted_shingles,
)


def compute_shingle_weights(text):
    words = (text or "").lower().split()
    shingle_counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in shingle_counts.items()}


def similarity(x, y):
    """Compute probability Jaccard similarity directly from its definition."""
    weight_pair_counts = Counter(
        (x[shingle], y[shingle]) for shingle in x.keys() & y.keys()
    )
    return sum(
        count
        / sum(
            max(x.get(shingle, 0) / x_weight, y.get(shingle, 0) / y_weight)
            for shingle in x.keys() | y.keys()
        )
        for (x_weight, y_weight), count in weight_pair_counts.items()
    )


repetitive_texts = st.lists(st.sampled_from(["a ", "A\n", "b\u00a0"]), max_size=60).map(
    "".join
)


@settings(deadline=None, derandomize=True, database=None)
@given(repetitive_texts, repetitive_texts)
def test_similarity_matches_definition_and_respects_upper_bound(left, right):
    shingles = weighted_shingles([left, right], 5)
    expected = similarity(compute_shingle_weights(left), compute_shingle_weights(right))
    assert probability_jaccard(*shingles) == pytest.approx(expected)
    assert similarity_upper_bounds(shingles)[0, 1] >= expected - 1e-5


@pytest.mark.parametrize(
    ("one", "other"),
    [
        (edited(prose(400, 1), 5, 1), edited(prose(400, 1), 5, 2)),
        (
            "a b c d e " * 200 + " ".join(prose(30, 2)),
            "a b c d e " * 2 + " ".join(prose(30, 2)),
        ),
        ("a b c d e f", "a b c d e g"),
        ("short", "other"),
    ],
    ids=["edited", "weighted", "tiny", "unrelated"],
)
def test_signature_match_rate_approximates_similarity(one, other):
    signatures = compute_signatures(weighted_shingles([one, other], 5), 4096)
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        similarity(compute_shingle_weights(one), compute_shingle_weights(other)),
        abs=0.025,
    )


def test_signatures_are_independent_of_batching():
    texts = ["", " ".join(prose(3000, 1)), "one two", " ".join(prose(40, 2))]
    unbatched_signatures = np.vstack(
        [compute_signatures(weighted_shingles([text], 5), 160) for text in texts]
    )
    assert (
        compute_signatures(weighted_shingles(texts, 5), 160) == unbatched_signatures
    ).all()


@pytest.fixture(scope="module")
def corpus():
    """Return document rows and their expected clusters.

    Covers near duplicates around the threshold, a chain of overlapping texts, a shared passage, exact duplicates
    and unrelated texts.
    """
    texts = [edited(prose(150, 0), 1 + seed % 5, seed) for seed in range(80)]
    texts += [
        " ".join(prose(400, 1)[start : start + 100]) for start in range(0, 300, 8)
    ]
    texts += [
        " ".join(prose(80, 2) + prose(4 + seed, 100 + seed)) for seed in range(30)
    ]
    texts += [texts[3]] * 40 + [" ".join(prose(60, 200 + seed)) for seed in range(20)]
    rows = list(zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts))
    shingle_weights = [(doc_id, compute_shingle_weights(text)) for doc_id, text in rows]
    pairs = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_weights, 2)
        if similarity(x, y) >= 0.8 - 1e-12
    ]
    return rows, reference_components(range(len(rows)), pairs)


@pytest.mark.parametrize(
    "blocks", [{}, {"block_sketches": 8, "block_bytes": 50_000}], ids=["whole", "tiled"]
)
def test_clusters_match_all_pairs_comparison(spark, corpus, blocks):
    rows, expected = corpus
    clusters_df = cluster_near_duplicates(
        frame(spark, DOCUMENTS_SCHEMA, rows), MinHashSettings(**blocks)
    )
    assert_rows_equal(
        clusters_df,
        [(doc_id, root, doc_id == root) for doc_id, root in expected.items()],
    )
    assert 50 < len(set(expected.values())) < 120


def test_handles_edge_case_rows_and_pair_at_threshold(spark):
    rows = [
        (1, None, "kept"),
        (2, "", "gone"),
        (3, " \n", "gone"),
        (4, "Two words", "kept"),
        (4, "Two words", "kept"),
        (5, "two\tWORDS", "gone"),
        (6, "two words more", "kept"),
        (None, "Two words", "kept"),
        (7, LONG_TEXT, "kept"),
        (8, LONG_TEXT + " and a little more", "gone"),
        (9, LONG_TEXT[: len(LONG_TEXT) // 2], "kept"),
        (10, "a b c d e f g h", "kept"),
        (11, "a b c d e f g h i", "gone"),
    ]
    deduped_df = drop_near_duplicates(
        frame(spark, "doc_id long, text string, id string", rows)
    )
    assert_rows_equal(deduped_df, [row for row in rows if row[2] == "kept"])


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(frame(spark, DOCUMENTS_SCHEMA, [])).isEmpty()
