import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import DOCUMENTS_SCHEMA, LONG_TEXT, EDGE_CASE_TEXTS, as_bytes
from tests.support import assert_rows_equal, frame, session_settings
from tripflow.llm.queries import WORD_TOKENIZER_FILE, token_file_round_trip
from tripflow.llm.simple8b import COUNTS, ESCAPE, WIDTHS, decode, encode
from tripflow.llm.token_files import (
    TokenFile,
    read_tokens,
    write_documents,
    write_tokens,
)
from tripflow.llm.tokenizer import vocabulary_file

TOKENS_SCHEMA = "doc_id long, ids binary"

edges = st.sampled_from(
    [0, 1, 2**15 - 1, 2**15, 2**30, ESCAPE - 1, ESCAPE, 2**63 - 1, -1, -(2**63)]
)
runs = st.lists(
    st.tuples(edges | st.integers(0, 70_000), st.sampled_from([1, 1, 2, 7, 61, 250])),
    max_size=12,
)


def reference_simple8b(values):
    """Yield the Simple-8b words for a list of integers, using greedy packing."""
    values = [value if 0 <= value < ESCAPE else ESCAPE for value in values]
    while values:
        for selector, (count, width) in enumerate(
            zip(COUNTS.tolist(), WIDTHS.tolist())
        ):
            if count <= len(values) and max(values[:count]) < 2**width:
                yield selector << 60 | sum(
                    value << slot * width for slot, value in enumerate(values[:count])
                )
                values = values[count:]
                break


@settings(deadline=None, derandomize=True, database=None)
@given(runs, st.sampled_from([5, 300, 1024]))
def test_blocks_are_packed_greedily_and_decode_independently(runs, block_size):
    values = [value for value, count in runs for _ in range(count)]
    packed = encode(np.array(values, np.int64), block_size)
    assert decode(packed.words, packed.escapes).tolist() == values
    for starts, ends in pairwise(packed.offsets):
        block, words, escapes = (
            part[a:b]
            for part, a, b in zip((values, packed.words, packed.escapes), starts, ends)
        )
        assert words.tolist() == list(reference_simple8b(block))
        assert decode(words, escapes).tolist() == block


def make_rows_with_offsets(documents):
    starts = accumulate([len(ids) for _, ids in documents], initial=0)
    return [
        (doc_id, start, len(ids), as_bytes(ids))
        for (doc_id, ids), start in zip(documents, starts)
    ]


def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path):
    documents = [
        (None, [5]),
        (-4, [-100, 7, -100]),
        (0, []),
        (3, [1]),
        (3, [1]),
        (3, [2]),
        (4, [0] * 2000),
    ]
    documents += [(doc_id, list(range(doc_id))) for doc_id in range(10, 200)] + [
        (2**62, [2**31 - 1])
    ]
    rows = [(doc_id, as_bytes(ids) or None) for doc_id, ids in reversed(documents)]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        write_tokens(
            frame(spark, TOKENS_SCHEMA, rows).selectExpr("*", "1 AS content"),
            f"{tmp_path}/a b",
            file_tokens=1500,
        )
    assert_rows_equal(
        read_tokens(spark, f"{tmp_path}/a b"), make_rows_with_offsets(documents)
    )
    assert any(tmp_path.glob("a b/part-*-00001.s8b"))


def test_edge_case_texts_are_fully_tokenized_and_support_range_reads(
    spark, library_ids, tmp_path
):
    rows = list(enumerate([*EDGE_CASE_TEXTS, LONG_TEXT]))
    write_documents(
        frame(spark, DOCUMENTS_SCHEMA, rows),
        str(tmp_path),
        vocabulary_file(WORD_TOKENIZER_FILE),
        end_id=2,
    )
    documents = [(doc_id, [*library_ids(text), 2]) for doc_id, text in rows]
    assert_rows_equal(
        read_tokens(spark, str(tmp_path)), make_rows_with_offsets(documents)
    )

    content = max(tmp_path.glob("*.s8b")).read_bytes()
    last_file = TokenFile(pa.BufferReader(content))
    ids = documents[-1][1]
    for start, stop in [(0, 0), (1000, 1030), (5000, 9000), (len(ids) - 1, len(ids))]:
        assert (
            last_file.ids(
                last_file.offsets[-2] + start, last_file.offsets[-2] + stop
            ).tolist()
            == ids[start:stop]
        )
    assert len(content) < 2 * len(ids)
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(content[:-1]))


def test_empty_table_round_trips_and_overwrite_is_rejected(spark, tmp_path):
    write_tokens(frame(spark, TOKENS_SCHEMA, []), str(tmp_path))
    assert read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_tokens(frame(spark, TOKENS_SCHEMA, []), str(tmp_path))


def test_round_trip_job_matches_reference_tokenizer(spark, data_dir, stored_ids):
    expected = make_rows_with_offsets(
        [(doc_id, [*ids, 2]) for doc_id, ids in stored_ids.items()]
    )
    assert_rows_equal(
        token_file_round_trip(spark, data_dir),
        [(*metadata, zlib.crc32(ids)) for *metadata, ids in expected],
    )
