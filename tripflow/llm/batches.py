"""Helpers for running vectorized Python UDFs on size-bounded slices of Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 19
ROW_BYTES = 64
MAX_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_batch_limit(spark: SparkSession, size: str = "7m") -> None:
    """Set the session's Arrow batch size limit unless one is already configured. This does not affect results.

    Each running task holds several off-heap copies of its batch. Operators do not set this limit themselves;
    that is left to the calling application.
    """
    if spark.conf.get(MAX_BATCH_BYTES, None) is None:
        spark.conf.set(MAX_BATCH_BYTES, size)


def iter_slices(
    columns: Sequence[pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Yield consecutive slices of the columns, each about ``slice_bytes`` in size. Rows are never split."""
    row_sizes = sum(map(_value_bytes, columns), np.full(len(columns[0]), ROW_BYTES))
    starts = find_run_starts((np.cumsum(row_sizes) - row_sizes) // slice_bytes)
    for start, length in zip(starts, np.diff(starts, append=len(row_sizes))):
        yield [values.slice(start, length) for values in columns]


def _value_bytes(values: pa.Array) -> np.ndarray | int:
    if values.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        return pc.binary_length(values).fill_null(0).to_numpy()
    if pa.types.is_list(values.type):
        return 8 * pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
    return 0


def apply_arrow_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` to the columns as an Arrow UDF. It must return an array of the same length as its inputs.

    Spark sizes batches by row count. Each batch is sliced by byte size before ``func`` is called, so its working
    memory scales with the slice size or the largest single value, whichever is greater.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for args in iter_slices(
                batch if isinstance(batch, tuple) else (batch,), slice_bytes
            ):
                yield func(*args)
            # Workers are reused, so memory retained by Arrow's pool would add to the next task's peak usage.
            pa.default_memory_pool().release_unused()

    return arrow_udf(apply, return_type)(*columns)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[bytes], Any], payload: bytes
) -> Callable[[], Any]:
    """Broadcast a payload, such as a vocabulary, and return a getter that builds it once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"definition": payload})

    def get_or_create() -> Any:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["definition"])
        return cache["built"]

    return get_or_create


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow array to Python strings, replacing nulls with empty strings."""
    return texts.fill_null("").to_pylist()


def record(**fields: Any) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.RecordBatch.from_pydict(fields).to_struct_array()


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate(([True], values[1:] != values[:-1]))[: len(values)]
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose row ``i`` contains the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(column: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Invert :func:`to_binary`, returning the flattened values and their offsets. Null rows are treated as empty."""
    rows = column.fill_null(b"").to_pylist()
    return (
        np.frombuffer(b"".join(rows), dtype),
        lengths_to_offsets([len(row) for row in rows]) // dtype.itemsize,
    )
