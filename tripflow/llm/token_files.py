"""Read and write a tokenized corpus as Simple-8b files, sorted by ascending ``doc_id``.

A corpus directory contains ``part-*.s8b`` files and a ``manifest`` Parquet table, which is written last and records
each file's global token offset. Each file is a sequence of little-endian 64-bit integers in five sections:

- words: the packed token IDs of all documents in the file.
- escapes: values that did not fit in the packed words.
- offsets: the token, word and escape offsets of each block, plus a final row with the end offsets.
- documents: the ID and token count of each document.
- footer: the counts of words, escapes, offset rows, documents and leading documents with a null ID, followed by the
  eight magic bytes ``SIMPLE8B``.
"""

import uuid
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripflow.llm.batches import (
    from_binary,
    lengths_to_offsets,
    find_run_starts,
    iter_slices,
    to_binary,
)
from tripflow.llm.simple8b import decode, encode
from tripflow.llm.tokenizer import TOKEN_DTYPE, TOKENIZE_SLICE_BYTES, make_text_encoder
from tripflow.operators.layout import partition_count_for
from tripflow.operators.ordered import with_running_sums
from tripflow.sources.files import qualify_path, glob_paths
from tripflow.sources.tables import read_table, stage

MAGIC = b"SIMPLE8B"
WORD_DTYPE = np.dtype("<i8")
FOOTER_BYTES = 5 * WORD_DTYPE.itemsize + len(MAGIC)
FILE_TOKENS = 1 << 26
READ_TOKENS = 1 << 19


def write_documents(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    end_id: int,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token IDs as in :func:`write_tokens`.

    Null or empty text produces only ``end_id``. Documents are sorted before tokenization, so each is tokenized
    once, by the task that writes it.
    """
    tokenize = make_text_encoder(documents.sparkSession, tokenizer_path, end_id)
    _write_token_files(
        documents.select("doc_id", "text"), folder, tokenize, file_tokens
    )


def write_tokens(
    tokens_df: DataFrame, folder: str, file_tokens: int = FILE_TOKENS
) -> None:
    """Write ``doc_id`` and ``ids`` (little-endian 32-bit integers) to a new or empty directory.

    No rows are dropped. Null document IDs sort first, duplicate IDs are ordered by content, null ``ids`` are treated
    as empty, and other columns are ignored. Empty input produces only a manifest. Each task rolls over to a new file
    after reaching ``file_tokens``. The directory can be on any filesystem accessible to both Spark and PyArrow.
    """
    _write_token_files(
        tokens_df.select("doc_id", "ids"), folder, lambda ids: ids, file_tokens
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a corpus as ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``."""
    uri = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{entry['file']}") as source:
                yield from TokenFile(source).documents(entry["start"])

    manifest = read_table(spark, f"{uri}/manifest").select("file", "start")
    partitioned_manifest = manifest.repartition(max(1, manifest.count()))
    return partitioned_manifest.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Reader for an open token file, usable from both Spark tasks and training data loaders."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer = source.read_at(FOOTER_BYTES, max(0, source.size() - FOOTER_BYTES))
        if len(footer) < FOOTER_BYTES or not footer.endswith(MAGIC):
            raise ValueError("This is not a complete Simple-8b token file")
        n_words, n_escapes, n_offsets, n_docs, n_null_ids = np.frombuffer(
            footer, WORD_DTYPE, 5
        ).tolist()
        self._escapes_at = n_words
        self._blocks = self._read(n_words + n_escapes, 3 * n_offsets).reshape(-1, 3)
        doc_index = self._read(n_words + n_escapes + 3 * n_offsets, 2 * n_docs).reshape(
            -1, 2
        )
        self.doc_ids = pa.array(doc_index[:, 0], mask=np.arange(n_docs) < n_null_ids)
        self.offsets = lengths_to_offsets(doc_index[:, 1])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs at positions ``[start, stop)``, reading only the overlapping blocks."""
        base = self._blocks[
            np.searchsorted(self._blocks[:, 0], start, side="right") - 1
        ]
        _, n_words, n_escapes = (
            self._blocks[np.searchsorted(self._blocks[:, 0], stop)] - base
        )
        values = decode(
            self._read(base[1], n_words).view("<u8"),
            self._read(self._escapes_at + base[2], n_escapes),
        )
        return values[start - base[0] : stop - base[0]].astype(TOKEN_DTYPE)

    def documents(self, start: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents in size-bounded batches. ``start`` is the file's global token offset."""
        batch_starts = find_run_starts(self.offsets[:-1] // READ_TOKENS)
        for batch_start, batch_end in zip(
            batch_starts, [*batch_starts[1:], len(self.doc_ids)]
        ):
            offsets = self.offsets[batch_start : batch_end + 1]
            ids = to_binary(self.ids(offsets[0], offsets[-1]), offsets - offsets[0])
            columns = [
                self.doc_ids[batch_start:batch_end],
                start + offsets[:-1],
                np.diff(offsets),
                ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    def _read(self, offset: int, count: int) -> np.ndarray:
        return np.frombuffer(
            self._source.read_at(
                int(count) * WORD_DTYPE.itemsize, int(offset) * WORD_DTYPE.itemsize
            ),
            WORD_DTYPE,
        )


def _write_token_files(
    df: DataFrame, folder: str, to_ids: Callable[[pa.Array], pa.Array], file_tokens: int
) -> None:
    """Write one ``doc_id`` range per task. Files are committed atomically under names that are stable on retry."""
    uri = qualify_path(df.sparkSession, folder)
    if glob_paths(df.sparkSession, f"{uri}/*"):
        raise FileExistsError(f"{folder} is not empty")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(uri)
        fs.create_dir(path)
        chunks = (
            chunk
            for batch in batches
            for chunk in iter_slices(batch.columns, TOKENIZE_SLICE_BYTES)
        )
        encoded = ((doc_ids, to_ids(content)) for doc_ids, content in chunks)
        for file_index, first_chunk in enumerate(encoded):
            filename = (
                f"part-{TaskContext.get().partitionId():07d}-{file_index:05d}.s8b"
            )
            temp_path = f"{path}/.{filename}.{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as sink:
                n_docs, n_tokens = _write_file(
                    sink, chain([first_chunk], encoded), file_tokens
                )
            fs.move(temp_path, f"{path}/{filename}")
            yield pa.record_batch(
                {"file": [filename], "documents": [n_docs], "tokens": [n_tokens]}
            )

    df = df.toDF("doc_id", "content").withColumn("doc_id", col("doc_id").cast("long"))
    sorted_df = df.repartitionByRange(
        partition_count_for(df), "doc_id"
    ).sortWithinPartitions("doc_id", "content")
    files_df = stage(
        sorted_df.mapInArrow(
            write_partition, "file string, documents long, tokens long"
        ),
        "token-files",
    )
    end_offsets_df = with_running_sums(files_df, [], ["file"], {"start": col("tokens")})
    end_offsets_df.withColumn("start", col("start") - col("tokens")).write.parquet(
        f"{uri}/manifest"
    )


def _write_file(
    sink: pa.NativeFile, chunks: Iterator[tuple[pa.Array, pa.Array]], file_tokens: int
) -> tuple[int, int]:
    """Write chunks until they run out or ``file_tokens`` is reached. Return the document and token counts."""
    escapes = []
    offsets = []
    doc_index = []
    n_null_ids = 0
    totals = np.zeros(3, np.int64)
    for doc_ids, ids in chunks:
        values, doc_offsets = from_binary(ids, TOKEN_DTYPE)
        packed = encode(values)
        sink.write(packed.words.tobytes())
        escapes.append(packed.escapes)
        offsets.append(totals + packed.offsets[:-1])
        doc_index.append(
            np.column_stack([doc_ids.fill_null(0).to_numpy(), np.diff(doc_offsets)])
        )
        totals = totals + packed.offsets[-1]
        n_null_ids = n_null_ids + doc_ids.null_count
        if totals[0] >= file_tokens:
            break
    sections = [
        np.concatenate(escapes),
        np.vstack([*offsets, totals]),
        np.vstack(doc_index),
    ]
    footer = np.array([totals[1], *map(len, sections), n_null_ids])
    sink.write(
        b"".join(
            section.astype(WORD_DTYPE).tobytes() for section in [*sections, footer]
        )
        + MAGIC
    )
    return len(sections[-1]), int(totals[0])


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path."""
    return FileSystem.from_uri(uri.removeprefix("file:").replace("s3a://", "s3://", 1))
