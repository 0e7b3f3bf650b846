"""Weighted word shingles, probability Jaccard similarity, and ProbMinHash signatures for estimating it.

The similarity measure follows Moulton and Jiang (2018), and the sketch follows Ertl (2020). With uniform weights,
the similarity reduces to the standard Jaccard index.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tripflow.llm.words import GOLDEN, MIX_1, TokenizedTexts, is_not_space, mix64

TAG_DTYPE = np.dtype("<u2")
TAG_MASK = np.uint64(0xFFFF)
INFINITY_BITS = np.float64(np.inf).view(np.uint64)
MATMUL_BATCH_SHINGLES = 2048


class Shingles(NamedTuple):
    """The distinct shingles of a text as sorted hashes, with weights normalized to sum to 1."""

    hashes: np.ndarray
    weights: np.ndarray


def weighted_shingles(texts: Sequence[str], shingle_size: int) -> list[Shingles]:
    """Extract lowercase word n-grams from each text. Empty texts and those under ``shingle_size`` words yield one.

    A shingle that occurs ``n`` times has weight ``1 + ln n`` before normalization. This sublinear term frequency
    scaling prevents a heavily repeated line from dominating its text.
    """
    words = TokenizedTexts(texts, is_not_space)
    padded_offsets = words.offsets + shingle_size * np.arange(len(texts) + 1)
    padded_hashes = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded_hashes[np.arange(words.offsets[-1]) + shingle_size * words.rows] = (
        words.hashes()
    )
    shingle_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for i in range(shingle_size):
        shingle_hashes = (
            shingle_hashes * MIX_1 + padded_hashes[i : i + len(shingle_hashes)]
        )
    shingle_hashes = mix64(shingle_hashes)
    results = []
    for start, num_shingles in zip(
        padded_offsets, np.maximum(words.counts - shingle_size + 1, 1)
    ):
        hashes, counts = np.unique(
            shingle_hashes[start : start + num_shingles], return_counts=True
        )
        weights = 1 + np.log(counts)
        results.append(Shingles(hashes, weights / weights.sum()))
    return results


def compute_signatures(docs: Sequence[Shingles], num_registers: int) -> np.ndarray:
    """Compute a ProbMinHash signature for each document, as a row of 16-bit tags.

    The probability that two signatures match in a register equals the documents' similarity. Each shingle seeds a
    Poisson process with its weight as the rate. Each arrival is assigned to a random register, which stores the tag
    of its earliest arrival. A shingle stops once its arrival time exceeds that of every register of its document,
    so a document costs about one arrival per shingle plus ``num_registers * ln(num_registers)``.
    """
    seeds = np.concatenate([doc.hashes for doc in docs])
    rates = np.concatenate([doc.weights for doc in docs])
    rows = np.repeat(np.arange(len(docs)), [len(doc.hashes) for doc in docs])
    last_times = np.zeros(len(seeds))
    # Positive doubles sort like their bit patterns, so pack time and tag into one word and take a single minimum.
    registers = np.full(len(docs) * num_registers, INFINITY_BITS)
    num_draws = 0
    while len(seeds):
        arrivals = (
            np.arange(num_draws, num_draws + 1 + num_draws // 2, dtype=np.uint64) + 1
        )
        random_bits = mix64(seeds + (arrivals * GOLDEN)[:, None])
        intervals = -np.log(((random_bits >> 32).astype(np.uint32) + 0.5) / 2**32)
        times = last_times + np.cumsum(intervals, axis=0) / rates
        register_idx = rows * num_registers + (
            (((random_bits >> 16) & TAG_MASK) * num_registers) >> 16
        ).view(np.int64)
        tagged_times = (times.view(np.uint64) & ~TAG_MASK) | (random_bits & TAG_MASK)
        np.minimum.at(registers, register_idx.ravel(), tagged_times.ravel())
        is_active = (
            tagged_times[-1] < registers.reshape(-1, num_registers).max(axis=1)[rows]
        )
        seeds = seeds[is_active]
        rates = rates[is_active]
        rows = rows[is_active]
        last_times = times[-1][is_active]
        num_draws += len(arrivals)
    return registers.astype(TAG_DTYPE).reshape(-1, num_registers)


def probability_jaccard(left: Shingles, right: Shingles) -> float:
    """Compute the exact similarity: the sum of ``1 / sum_j max(x_j / x_i, y_j / y_i)`` over shared shingles ``i``."""
    right_idx = np.minimum(
        np.searchsorted(right.hashes, left.hashes), len(right.hashes) - 1
    )
    is_shared = right.hashes[right_idx] == left.hashes
    x = left.weights[is_shared]
    y = right.weights[right_idx[is_shared]]
    # When sorted by x / y, the larger term comes from the right text up to shingle i, and from the left after it.
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(
        np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
    )


def similarity_upper_bounds(docs: Sequence[Shingles]) -> np.ndarray:
    """Return a float32 matrix of upper bounds on pairwise document similarity.

    If shared shingles account for fractions ``a`` and ``b`` of two documents' weight, the similarity is at most
    ``ab / (a + b - ab)``. The bound is exact when no shingle repeats.
    """
    rows = np.repeat(np.arange(len(docs)), [len(doc.hashes) for doc in docs])
    weights = np.concatenate([doc.weights for doc in docs], dtype=np.float32)
    hashes = np.concatenate([doc.hashes for doc in docs])
    order = np.argsort(hashes)
    is_duplicate = np.diff(hashes[order]) == 0
    equals_prev = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    order = order[equals_prev | equals_next]
    columns = np.cumsum(~equals_prev[equals_prev | equals_next]) - 1
    overlap = np.zeros((len(docs), len(docs)), np.float32)
    for start in range(0, columns.max(initial=-1) + 1, MATMUL_BATCH_SHINGLES):
        batch = slice(*np.searchsorted(columns, [start, start + MATMUL_BATCH_SHINGLES]))
        weight_matrix = np.zeros(
            (len(docs), columns[batch][-1] - start + 1), np.float32
        )
        weight_matrix[rows[order[batch]], columns[batch] - start] = weights[
            order[batch]
        ]
        overlap += weight_matrix @ np.sign(weight_matrix).T
    product = overlap * overlap.T
    return product / np.maximum(
        overlap + overlap.T - product, np.finfo(np.float32).tiny
    )
