from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.samples import LONG_TEXT, EDGE_CASE_TEXTS
from tests.support import assert_rows_equal, frame
from tripflow.llm.fingerprints import (
    BASES,
    MODULI,
    PrefixHashes,
    common_extension,
    compare_texts,
    fingerprint,
    spans_equal,
)

texts = st.text("ab\x00😀", max_size=12)


def reference_fingerprint(text):
    parts = [len(text)]
    for base, modulus in zip(BASES, MODULI):
        value = 0
        for character in reversed(text):
            value = (value * base + ord(character) + 1) % modulus
        parts.append(value)
    return "".join(f"{part:08x}" for part in parts)


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(texts, texts, texts, texts, texts), min_size=1, max_size=4))
def test_extensions_and_span_hashes_match_string_comparison(cases):
    left = PrefixHashes([a + shared + b for a, b, shared, _, _ in cases])
    right = PrefixHashes([c + shared + d for _, _, shared, c, d in cases])
    i, n, j = (np.array([len(case[part]) for case in cases]) for part in (0, 2, 3))
    assert (left.spans(i, n) == right.spans(j, n)).all()
    assert left.extensions(i, right, j).tolist() == [
        len(s + commonprefix([b, d])) for _, b, s, _, d in cases
    ]
    backward_lengths = left.extensions(i, right, j, backwards=True)
    assert backward_lengths.tolist() == [
        len(commonprefix([a[::-1], c[::-1]])) for a, _, _, c, _ in cases
    ]


def test_edge_case_fingerprints_match_reference_polynomial_hash(spark):
    rows = list(enumerate([*EDGE_CASE_TEXTS, LONG_TEXT]))
    result_df = frame(spark, "n int, fingerprint string", rows).select(
        "n", fingerprint(col("fingerprint"))
    )
    assert_rows_equal(
        result_df, [(n, reference_fingerprint(text or "")) for n, text in rows]
    )
    assert (
        frame(spark, "text string", []).select(fingerprint(col("text"))).collect() == []
    )


def test_distinguishes_texts_that_collide_under_power_of_two_modulus():
    thue_morse = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    assert (
        len(
            set(
                PrefixHashes(
                    [thue_morse, thue_morse.translate({97: 98, 98: 97})]
                ).fingerprints()
            )
        )
        == 2
    )


def test_similarity_is_fraction_covered_by_common_prefix_and_suffix(spark):
    size = len(LONG_TEXT)
    rows = [
        ("abcd", "abcd", 4, 4, 1.0),
        ("ab😀d", "abxd", 2, 1, 0.75),
        ("aaaa", "aa", 2, 2, 0.5),
        ("abc", "xyz", 0, 0, 0.0),
        (None, "", 0, 0, 1.0),
        ("a", None, 0, 0, 0.0),
        (LONG_TEXT, LONG_TEXT[:-1] + "!", size - 1, 0, (size - 1) / size),
    ]
    pairs_df = frame(
        spark,
        "n int, a string, b string",
        [(n, *row[:2]) for n, row in enumerate(rows)],
    )
    compared_df = pairs_df.select(
        "n", compare_texts(col("a"), other=col("b")).alias("c")
    )
    fingerprints_match = col("c.fingerprint") == col("c.other.fingerprint")
    result_df = compared_df.select(
        "n", "c.other.prefix", "c.other.suffix", "c.other.likeness", fingerprints_match
    )
    assert_rows_equal(
        result_df, [(n, *row[2:], row[4] == 1) for n, row in enumerate(rows)]
    )


def test_out_of_bounds_spans_return_null(spark):
    rows = [
        (1, 3, 3, True, 3),
        (1, 3, 4, False, 3),
        (0, 0, 0, True, 0),
        (6, 0, 1, None, 0),
        (7, 0, 0, None, None),
    ]
    rows += [(-1, 0, 1, None, None), (None, 0, 1, None, None)]
    spans_df = frame(spark, "i int, j int, n int", [row[:3] for row in rows])
    span_args = lit("banana"), col("i"), lit("cabanas"), col("j")
    assert_rows_equal(
        spans_df.select(
            "*", spans_equal(*span_args, col("n")), common_extension(*span_args)
        ),
        rows,
    )
