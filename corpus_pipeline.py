"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All but the last preserve the
``documents`` schema. Stages can run independently, so each sets a small default batch size to save executor memory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from tripflow.llm.batches import set_default_batch_limit
from tripflow.llm.line_dedup import deduplicate_lines
from tripflow.llm.near_duplicates import drop_near_duplicates
from tripflow.llm.queries import (
    load_corpus_table,
    build_packing_plan,
    train_toxicity_model,
)
from tripflow.llm.toxicity import drop_toxic
from tripflow.sources.tables import stage


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    set_default_batch_limit(spark)
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each duplicate line only in its first document and recompute ``n_chars``. Rows left empty are kept."""
    set_default_batch_limit(spark)
    metadata = struct("*").withField("text", lit(""))
    deduped_df = deduplicate_lines(docs.select("doc_id", "text", metadata.alias("row")))
    row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    return deduped_df.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Null and empty texts form a single cluster."""
    set_default_batch_limit(spark)
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. A null or empty text yields one chunk with only the EOS token."""
    set_default_batch_limit(spark)
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage and reading it back."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
