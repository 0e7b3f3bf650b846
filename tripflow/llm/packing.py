"""Pack documents into training sequences using best-two-fit bin packing (Friesen and Langston, 1991).

Chunks of equal length are interchangeable, so the packing plan is computed from a length histogram whose size is
independent of the corpus size. Spark numbers the chunks of each length and joins them to their assigned slots.
The result matches a single global packing pass, with no capacity wasted at shard boundaries.
"""

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from tripflow.functions.columns import unique_column_name
from tripflow.llm.batches import apply_arrow_udf
from tripflow.llm.tokenizer import TOKEN_DTYPE, TOKENIZE_SLICE_BYTES, make_text_encoder
from tripflow.operators.joins import broadcast_if_small
from tripflow.operators.ordered import with_row_number
from tripflow.sources.tables import stage

SEQUENCE_TOKENS = 2048
SLOT_FIELDS = ("length", "first", "count", "per_sequence", "sequence_id", "offset")


def chunk_documents(
    documents: DataFrame,
    tokenizer: str | Path,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split documents longer than ``capacity`` into chunks.

    Returns ``doc_id``, ``piece`` (the zero-based chunk index), ``start``, ``length`` and ``ids`` (little-endian
    32-bit integers). Null or empty text yields one chunk containing only the end id. Every row is treated as a
    document, including duplicates and rows with a null id. Other columns are dropped.
    """
    encode = make_text_encoder(documents.sparkSession, tokenizer, end_id)
    ids = apply_arrow_udf(
        encode, "binary", col("text"), slice_bytes=TOKENIZE_SLICE_BYTES
    )
    chunk_bytes = capacity * TOKEN_DTYPE.itemsize
    chunk_starts = sequence(lit(1), F.length("whole"), lit(chunk_bytes))
    chunks = transform(
        chunk_starts, lambda pos: substring("whole", pos, lit(chunk_bytes))
    )
    chunks_df = documents.select("doc_id", ids.alias("whole")).select(
        "doc_id", posexplode(chunks).alias("piece", "ids")
    )
    start = col("piece").cast("long") * capacity
    length = (F.length("ids") / TOKEN_DTYPE.itemsize).cast("long")
    return chunks_df.select(
        "doc_id", "piece", start.alias("start"), length.alias("length"), "ids"
    )


def pack_pieces(chunks_df: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, filling every sequence contiguously from offset 0.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length raises ``ValueError``.
    Equal-length chunks are assigned in ``doc_id``, ``piece`` order, and duplicate rows each get their own position.
    All other columns are passed through, so drop any large, unneeded columns first.
    """
    chunks_df = stage(chunks_df, "pieces")
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in chunks_df.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}"
        )

    row_num_col = unique_column_name("position", chunks_df)
    slot_col = unique_column_name("slot", chunks_df)
    slots = pa.array(
        _assign_slots(histogram),
        pa.struct([(field, pa.int64()) for field in SLOT_FIELDS]),
    )
    slots = chunks_df.sparkSession.createDataFrame(pa.table({slot_col: slots}))
    numbered_df = with_row_number(
        chunks_df, ["length"], ["doc_id", "piece"], row_num_col, split=True
    )
    slot = col(slot_col)
    index_in_slot = col(row_num_col) - slot["first"]
    join_condition = (
        (col("length") == slot["length"])
        & (index_in_slot >= 0)
        & (index_in_slot < slot["count"])
    )
    location_cols = {
        "sequence_id": slot["sequence_id"]
        + floor(index_in_slot / slot["per_sequence"]),
        "offset": slot["offset"]
        + index_in_slot % slot["per_sequence"] * slot["length"],
    }
    return (
        numbered_df.join(broadcast_if_small(slots), join_condition)
        .withColumns(location_cols)
        .drop(row_num_col, slot_col)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus chunk ``doc_ids`` and ``offsets`` for masking."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select("sequence_id", ids, "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def best_two_fit(histogram: np.ndarray) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (chunk counts by length) in order, with the number of consecutive sequences using it.

    ``histogram[n]`` is the number of chunks of length ``n``, up to the capacity. Each sequence is filled greedily
    with the longest chunk that fits. If it holds multiple chunks, the shortest is then replaced by the best-fitting
    pair of remaining chunks, provided that leaves less free space.
    """
    remaining = histogram.copy()
    while len(lengths := np.flatnonzero(remaining)):
        pattern, free_space = Counter(), len(remaining) - 1
        while len(lengths := lengths[lengths <= free_space]):
            shortest, lengths = int(lengths[-1]), lengths[:-1]
            pattern[shortest] = int(min(remaining[shortest], free_space // shortest))
            free_space -= shortest * pattern[shortest]
        required = pattern.copy()
        if free_space and pattern.total() > 1:
            available = remaining.copy()
            available[list(pattern)] -= list(pattern.values())
            if (
                sum(pair := _find_best_fit_pair(available, free_space + shortest))
                > shortest
            ):
                required = pattern + Counter(pair)
                pattern = required - Counter([shortest])
        # The pattern repeats while every chunk used to build it, including any swapped out, is still available.
        repeats = 1 + int(
            min(
                (remaining[length] - required[length]) // count
                for length, count in pattern.items()
            )
        )
        remaining[list(pattern)] -= [repeats * count for count in pattern.values()]
        yield pattern, repeats


def _find_best_fit_pair(histogram: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two lengths with the largest sum that fits, or ``()`` if none. Ties go to the most balanced pair."""
    lengths = np.flatnonzero(histogram[:free_space])
    shorter = lengths[2 * lengths <= free_space]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, side="right") - 1]
    sums = np.where((longer > shorter) | (histogram[shorter] > 1), shorter + longer, 0)
    if not sums.any():
        return ()
    best_idx = np.flatnonzero(sums == sums.max())[-1]
    return int(longer[best_idx]), int(shorter[best_idx])


def _assign_slots(histogram: np.ndarray) -> list[tuple[int, ...]]:
    """Map ranges of equal-length chunks to sequence positions, as rows of :data:`SLOT_FIELDS`."""
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern, repeats in best_two_fit(histogram):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            slots.append(
                (
                    length,
                    assigned_counts[length] + 1,
                    count * repeats,
                    count,
                    sequence_id,
                    offset,
                )
            )
            assigned_counts[length] += count * repeats
            offset += count * length
        sequence_id += repeats
    return slots
