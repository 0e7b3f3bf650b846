import random

import numpy as np
import pytest

from tests.llm.samples import DOCUMENTS_SCHEMA, LONG_TEXT
from tests.support import assert_rows_equal, frame, run_sql
from tripflow.llm.cuckoo import CuckooFilter, FilterFullError
from tripflow.llm.line_dedup import LineIndex, deduplicate_lines
from tripflow.llm.queries import REPEATED_LINES_SQL, repeated_lines


def brute_force(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    first_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for line in text.split("\n"):
            first_doc_ids.setdefault(normalize(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained = [
            line
            for line in lines
            if doc_id is None
            or len(normalize(line)) < 10
            or first_doc_ids[normalize(line)] == doc_id
        ]
        yield doc_id, text and "\n".join(retained), len(lines), len(lines) - len(
            retained
        )


def hashes(count, seed):
    return np.random.default_rng(seed).integers(2**64, size=count, dtype=np.uint64)


def test_cuckoo_filter_counts_and_deletes_with_low_false_positive_rate():
    unique_keys = hashes(20_000, 0)
    duplicate_keys = hashes(5000, 1)
    cuckoo = CuckooFilter(
        CuckooFilter.holding(
            np.concatenate([unique_keys, duplicate_keys, duplicate_keys])
        ).to_bytes()
    )
    assert (
        cuckoo.count(unique_keys).min() == 1 and cuckoo.count(duplicate_keys).min() == 2
    )
    assert np.mean(cuckoo.count(hashes(100_000, 2)) > 0) < 0.0005
    cuckoo.delete(np.concatenate([unique_keys, duplicate_keys]))
    assert cuckoo.count(duplicate_keys).min() == 1
    cuckoo.delete(duplicate_keys)
    assert not any(cuckoo.to_bytes())
    with pytest.raises(KeyError):
        cuckoo.delete(unique_keys[:1])


def test_cuckoo_filter_reaches_90_percent_load_and_raises_when_full():
    cuckoo = CuckooFilter(bytes(2 * 4096))
    cuckoo.insert(hashes(3686, 0))
    assert cuckoo.count(hashes(3686, 0)).all()
    with pytest.raises(FilterFullError):
        cuckoo.insert(hashes(500, 1))


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (
            5,
            "  A Shared Line\r\nnine char\nÉLAN VITAL\nnew in five\nnew in five\na shared line\n",
        ),
        (
            2,
            "a shared line\x0b\nnine char\nélan vital\na shared line\n😀😀😀😀😀😀😀😀😀\nten chars!",
        ),
        (9, "a shared line"),
        (9, "a shared line"),
        (10, "\u00a0a shared line\n😀😀😀😀😀😀😀😀😀\nTEN CHARS!"),
        (None, "a shared line"),
        (3, None),
        (4, ""),
        (6, "only in one repeated row"),
        (6, "only in one repeated row"),
        (7, LONG_TEXT),
        (8, f"{LONG_TEXT}\nits own last line"),
    ]
    docs_df = frame(spark, DOCUMENTS_SCHEMA, rows).selectExpr(
        "*", "1 AS id", "2 AS lines", "3 AS version", "'x' AS n_lines"
    )
    result_df = deduplicate_lines(docs_df)
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_lines", "n_dropped"), brute_force(rows)
    )
    assert_rows_equal(
        result_df.select("id", "lines", "version").distinct(), [(1, 2, 3)]
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(frame(spark, DOCUMENTS_SCHEMA, [])).isEmpty()


def test_incremental_updates_match_full_recompute(spark, tmp_path):
    rng = random.Random(0)

    def make_docs(ids):
        return {
            doc_id: "\n".join(f"line number {rng.randrange(900)}" for _ in range(6))
            for doc_id in ids
        }

    def assert_matches_brute_force(index, corpus):
        assert_rows_equal(
            index.deduplicate(frame(spark, DOCUMENTS_SCHEMA, corpus.items())),
            brute_force(list(corpus.items())),
        )

    initial_docs = make_docs(range(200, 204))
    new_docs = make_docs(range(200))
    upserted_docs = make_docs([0, 1, 150])
    initial_index = LineIndex.empty(spark, shards=3).insert(
        frame(spark, DOCUMENTS_SCHEMA, initial_docs.items())
    )
    index_after_insert = initial_index.insert(
        frame(spark, DOCUMENTS_SCHEMA, new_docs.items())
    )
    assert_matches_brute_force(index_after_insert, initial_docs | new_docs)
    remaining_docs = {
        doc_id: text
        for doc_id, text in (initial_docs | new_docs).items()
        if doc_id >= 100
    }
    index_after_delete = index_after_insert.delete(
        frame(spark, "doc_id long", zip([*range(100), 999, None]))
    )
    assert_matches_brute_force(index_after_delete, remaining_docs)
    index_after_delete.save(str(tmp_path / "index"))
    reloaded_index = LineIndex.load(spark, str(tmp_path / "index")).insert(
        frame(spark, DOCUMENTS_SCHEMA, upserted_docs.items())
    )
    assert_matches_brute_force(reloaded_index, remaining_docs | upserted_docs)
    assert_matches_brute_force(initial_index, initial_docs)

    empty_index = reloaded_index.delete(spark.range(300).toDF("doc_id"))
    assert empty_index.counts.isEmpty() and empty_index.references.isEmpty()
    assert not any(
        any(row["table"]) or row["load"] for row in empty_index.filters.collect()
    )


def test_skips_text_modified_after_indexing(spark):
    index = LineIndex.empty(spark, 2).insert(
        frame(spark, DOCUMENTS_SCHEMA, [(1, "a shared line"), (2, "a shared line")])
    )
    assert_rows_equal(
        index.deduplicate(frame(spark, DOCUMENTS_SCHEMA, [(2, "something else")])),
        [(2, "something else", 1, 0)],
    )


def test_repeated_lines_matches_reference_sql(spark, data_dir):
    assert_rows_equal(
        repeated_lines(spark, data_dir), run_sql(data_dir, REPEATED_LINES_SQL)
    )
