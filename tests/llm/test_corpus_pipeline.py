import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, repeat, zeroifnull

from corpus_pipeline import STAGES, run
from tests.llm.samples import LONG_TEXT, edited, prose
from tests.support import assert_rows_equal, frame, session_settings
from tripflow.llm.batches import MAX_BATCH_BYTES, set_default_batch_limit
from tripflow.llm.queries import load_corpus_table
from tripflow.sources.tables import stage

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_lines string, row string"


def test_each_stage_processes_previous_stage_output(spark, data_dir, library_ids):
    base_text = " ".join(prose(200, 0))
    other_text = " ".join(prose(50, 1))
    texts = {
        # Synthetic toxic example.
        1: "you stupid worthless idiot and moron\na line that travels",
        2: f"{base_text}\na line that travels",
        3: f"A line that travels\n{other_text}",
        4: edited(prose(200, 0), 1, 0),
        5: None,
        6: "",
        7: base_text,
        8: LONG_TEXT,
    }

    def to_rows(texts_by_id):
        return [
            (key, text, None, "s", None if text is None else len(text), "x", "y")
            for key, text in texts_by_id.items()
        ]

    non_toxic = {doc_id: text for doc_id, text in texts.items() if doc_id != 1}
    line_deduped = non_toxic | {3: other_text, 7: ""}
    near_deduped = {doc_id: line_deduped[doc_id] for doc_id in (2, 3, 5, 8)}
    docs_df = input_df = frame(spark, SCHEMA, to_rows(texts))
    for (name, transform), expected in zip(
        STAGES, (non_toxic, line_deduped, near_deduped)
    ):
        docs_df = stage(transform(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == input_df.dtypes
        assert_rows_equal(docs_df, to_rows(expected))
    token_counts_df = (
        STAGES[-1][1](spark, docs_df, data_dir).groupBy("doc_id").sum("length")
    )
    assert_rows_equal(
        token_counts_df,
        [(doc_id, len(library_ids(text)) + 1) for doc_id, text in near_deduped.items()],
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(None,) * 7, *[(1, "a repeated row", None, None, 14, None, None)] * 2]],
)
def test_stages_preserve_row_count_for_empty_null_and_duplicate_input(
    spark, data_dir, rows
):
    docs_df = frame(spark, SCHEMA, rows)
    for name, transform in STAGES:
        docs_df = stage(transform(spark, docs_df, data_dir), name)
        assert docs_df.count() == len(rows)


def test_default_batch_byte_limit_applies_only_when_unset(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(200, numPartitions=1).select(repeat(lit("x"), 100_000))
    with session_settings(spark, {MAX_BATCH_BYTES: "40m"}):
        set_default_batch_limit(spark)
        assert (
            texts_df.mapInArrow(get_batch_sizes, "bytes long")
            .agg(F.max("bytes"))
            .first()[0]
            >= 20_000_000
        )
        spark.conf.unset(MAX_BATCH_BYTES)
        set_default_batch_limit(spark)
        assert (
            texts_df.mapInArrow(get_batch_sizes, "bytes long")
            .agg(F.max("bytes"))
            .first()[0]
            < 8_000_000
        )


def test_pipeline_drops_most_toxic_documents_and_keeps_most_others(spark, data_dir):
    retained_df = run(spark, data_dir).select("doc_id", lit(1).alias("kept")).distinct()
    labelled_df = load_corpus_table(spark, data_dir, "labels").join(
        retained_df, "doc_id", "left"
    )
    retention_rates = dict(
        labelled_df.groupBy("toxic").agg(avg(zeroifnull("kept"))).collect()
    )
    assert retention_rates[1] < 0.15 and retention_rates[0] > 0.85
