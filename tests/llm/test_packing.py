import math
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import DOCUMENTS_SCHEMA, LONG_TEXT, EDGE_CASE_TEXTS, as_bytes
from tests.support import assert_rows_equal, frame
from tripflow.llm.packing import (
    assemble_sequences,
    best_two_fit,
    chunk_documents,
    pack_pieces,
)
from tripflow.llm.queries import WORD_TOKENIZER_FILE, packed_documents
from tripflow.llm.tokenizer import vocabulary_file

PIECES_SCHEMA = "doc_id long, piece int, length long"


def reference_best_two_fit(lengths, capacity):
    """Run best-two-fit bin packing on a plain list, yielding the sorted lengths in each bin."""
    unpacked = sorted(lengths, reverse=True)
    while unpacked:
        current_bin = []
        for length in list(unpacked):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                unpacked.remove(length)
        available_capacity = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(unpacked, 2)
            if current_bin[-1] < sum(pair) <= available_capacity
        ]
        if pairs and len(current_bin) > 1:
            unpacked = sorted([*unpacked, current_bin.pop()], reverse=True)
            for length in max(pairs, key=lambda pair: (sum(pair), pair[1])):
                current_bin.append(length)
                unpacked.remove(length)
        yield sorted(current_bin)


def pack_by_histogram(lengths, capacity):
    patterns = best_two_fit(np.bincount(np.array(lengths, int), minlength=capacity + 1))
    return [
        sorted(length_counts.elements())
        for length_counts, repeats in patterns
        for _ in range(repeats)
    ]


def get_validated_sequences(rows, capacity):
    """Return the chunk lengths in each sequence, asserting that it has no gaps and fits within ``capacity``."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert (
            row["offset"]
            == sum(sequences[row["sequence_id"]])
            <= capacity - row["length"]
        )
        sequences[row["sequence_id"]].append(row["length"])
    return [sorted(sequences[sequence_id]) for sequence_id in range(len(sequences))]


def test_replacing_smallest_chunk_with_pair_reduces_sequence_count():
    assert pack_by_histogram([5, 4, 4, 3, 2, 2], 10) == [[2, 3, 5], [2, 4, 4]]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 25), max_size=8))
def test_histogram_packing_matches_reference(counts):
    lengths = [length for length, count in counts.items() for _ in range(count)]
    assert pack_by_histogram(lengths, 24) == list(reference_best_two_fit(lengths, 24))


def test_packing_plan_size_is_bounded_for_large_corpus():
    histogram = np.append(0, np.random.default_rng(0).integers(1, 10**10, 256))
    assert len(list(best_two_fit(histogram))) < 4 * 256


def test_handles_skewed_lengths_duplicates_and_column_name_collisions(spark):
    rows = [(None, 0, 7)] * 150 + [
        (doc_id, 0, 1 + doc_id * 7 % 20) for doc_id in range(150)
    ]
    chunks_df = (
        frame(spark, PIECES_SCHEMA, rows)
        .repartition(5)
        .selectExpr("*", "'a' AS slot", "'b' AS position", "'' AS offset")
    )
    packed_df = pack_pieces(chunks_df, capacity=20)
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), [(*row, "a", "b") for row in rows]
    )
    assert get_validated_sequences(packed_df.collect(), 20) == list(
        reference_best_two_fit([row[2] for row in rows], 20)
    )


@pytest.mark.parametrize("length", [None, 0, 21])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 20"):
        pack_pieces(frame(spark, PIECES_SCHEMA, [(1, 0, length)]), capacity=20)


def test_edge_case_texts_round_trip_and_split_only_above_capacity(spark, library_ids):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, LONG_TEXT, "a " * 2047, "a " * 2048]),
        (None, "no id"),
        (0, None),
    ]
    chunks_df = chunk_documents(
        frame(spark, DOCUMENTS_SCHEMA, rows),
        vocabulary_file(WORD_TOKENIZER_FILE),
        end_id=0,
    )
    expected = []
    for doc_id, text in rows:
        ids = [*library_ids(text), 0]
        expected += [
            (doc_id, as_bytes(ids[start : start + 2048]))
            for start in range(0, len(ids), 2048)
        ]
    actual = [
        (doc_id, row["ids"][4 * start : 4 * stop])
        for row in assemble_sequences(pack_pieces(chunks_df)).collect()
        for doc_id, start, stop in zip(
            row["doc_ids"], row["offsets"], [*row["offsets"][1:], 2048]
        )
    ]
    assert_rows_equal(actual, expected)


def test_empty_input_returns_no_chunks(spark):
    assert (
        pack_pieces(
            chunk_documents(
                frame(spark, DOCUMENTS_SCHEMA, []),
                vocabulary_file(WORD_TOKENIZER_FILE),
                0,
            )
        ).collect()
        == []
    )


def test_packed_documents_assigns_every_chunk_with_minimal_padding(
    spark, data_dir, stored_ids
):
    rows = packed_documents(spark, data_dir).collect()
    expected = []
    for doc_id, ids in stored_ids.items():
        for chunk_index, start in enumerate(range(0, len(ids) + 1, 2048)):
            chunk = [*ids, 0][start : start + 2048]
            expected.append(
                (doc_id, chunk_index, start, len(chunk), zlib.crc32(as_bytes(chunk)))
            )
    assert_rows_equal([row[:5] for row in rows], expected)
    assert (
        len(get_validated_sequences(rows, 2048))
        <= math.ceil(sum(row["length"] for row in rows) / 2048) + 1
    )
