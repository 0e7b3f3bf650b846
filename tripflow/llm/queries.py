"""Predefined jobs over the corpus tables in a data directory, with reference SQL for some of them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from tripflow.llm.byte_bpe import ByteBpe
from tripflow.llm.html_text import extract_main_text
from tripflow.llm.line_dedup import deduplicate_lines
from tripflow.llm.near_duplicates import cluster_near_duplicates
from tripflow.llm.packing import chunk_documents, pack_pieces
from tripflow.llm.pivot_index import near_duplicate_vectors
from tripflow.llm.token_files import read_tokens, write_documents
from tripflow.llm.tokenizer import vocabulary_file
from tripflow.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tripflow.runtime import scratch_path
from tripflow.sources.datasets import table_path

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def load_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``pages``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return a predicate that is true for documents in the 20% holdout set used for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labels outside the holdout set."""
    train_labels = load_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(load_corpus_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity score, prediction and holdout flag for each document."""
    scored_df = score_toxicity(
        load_corpus_table(spark, data_dir, "documents"),
        train_toxicity_model(spark, data_dir),
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents, returning line counts and a hash of each document's remaining text."""
    deduped_df = deduplicate_lines(load_corpus_table(spark, data_dir, "documents"))
    digest = sha2(coalesce("text", lit("")), 256)
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


REPEATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
),
judged AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep per cluster."""
    return cluster_near_duplicates(load_corpus_table(spark, data_dir, "documents"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of its token ids and decoded bytes."""
    bpe = ByteBpe(spark, vocabulary_file(BYTE_RANKS_FILE))
    encoded_df = load_corpus_table(spark, data_dir, "documents").select(
        "doc_id", bpe.encode(col("text")).alias("ids")
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(bpe.decode(col("ids")), 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    pages = extract_main_text(load_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's count of same-label near duplicates, its connected component and its ``kept`` flag."""
    return near_duplicate_vectors(load_corpus_table(spark, data_dir, "embeddings"))


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence, with a checksum of its token ids."""
    chunks_df = chunk_documents(
        documents, vocabulary_file(WORD_TOKENIZER_FILE), end_id=0
    )
    return pack_pieces(chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the packing plan for the full corpus."""
    return build_packing_plan(load_corpus_table(spark, data_dir, "documents"))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files and read back each document's offset, token count and token id checksum."""
    output_dir = scratch_path(spark, "tokens")
    write_documents(
        load_corpus_table(spark, data_dir, "documents"),
        output_dir,
        vocabulary_file(WORD_TOKENIZER_FILE),
        end_id=2,
    )
    return read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
