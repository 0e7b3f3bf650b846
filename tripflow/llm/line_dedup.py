"""Cross-document line deduplication using an index that supports incremental inserts and deletes."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    least,
    lit,
    pmod,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from tripflow.functions.columns import unique_column_name
from tripflow.llm.batches import iter_slices
from tripflow.llm.cuckoo import CuckooFilter, FilterFullError
from tripflow.operators.joins import broadcast_if_small
from tripflow.operators.layout import partition_count_for
from tripflow.sources.tables import lookup_table, read_table, stage

MIN_KEY_CHARS = 10
# Filters store a key once per reference, capped at this count, to distinguish unseen, unique and duplicate keys.
MIN_DUPLICATE_COUNT = 2
SHARDS_PER_PARTITION = 4
MAX_PROBES_PER_GROUP = 250_000

TABLE_SCHEMAS = {
    "references": "key binary, doc_id long, version long, lines array<int>",
    "counts": "key binary, holders long, owner long",
    "filters": "shard int, load long, table binary",
}


def deduplicate_lines(
    documents: DataFrame, min_chars: int = MIN_KEY_CHARS
) -> DataFrame:
    """Index a corpus and remove its duplicate lines in a single call; see :meth:`LineIndex.deduplicate`."""
    index = LineIndex.empty(
        documents.sparkSession,
        SHARDS_PER_PARTITION * partition_count_for(documents),
        min_chars,
    )
    return index.insert(documents).deduplicate(documents)


@dataclass(frozen=True)
class LineIndex:
    """An inverted index from lines to the documents that contain them.

    A line is normalized into a key by trimming ASCII whitespace and lowercasing A-Z. Keys of at least
    ``min_chars`` code points are indexed by 128 bits of their SHA-256 digest, in three tables:

    - ``references``: the line numbers of each key in each document.
    - ``counts``: each key's exact reference count and its owner, the smallest ``doc_id`` that contains it.
    - ``filters``: one cuckoo filter per key shard. Only keys that pass a filter are looked up in ``counts``,
      which in turn determines what can be deleted from a filter and is used to rebuild a full one.

    Each update writes its own rows and the filters to the shared folder and returns a new index; the old one stays
    valid. Stored texts are never modified, so deleting a document restores its lines in their next owner.
    """

    shards: int
    min_chars: int
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def empty(
        cls, spark: SparkSession, shards: int, min_chars: int = MIN_KEY_CHARS
    ) -> "LineIndex":
        """Create an empty index. Use about one shard per million expected distinct lines."""
        return cls(
            shards,
            min_chars,
            *[
                spark.createDataFrame([], schema).limit(0)
                for schema in TABLE_SCHEMAS.values()
            ],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        """Load an index written by :meth:`save`."""
        tables = [
            read_table(spark, f"{path}/{name}", schema=schema)
            for name, schema in TABLE_SCHEMAS.items()
        ]
        return cls(*read_table(spark, f"{path}/settings").first(), *tables)

    def save(self, path: str) -> "LineIndex":
        """Write the index, with all updates merged, to a new directory and return the reloaded index."""
        spark = self.filters.sparkSession
        for name in TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = lookup_table(
            spark, [(self.shards, self.min_chars)], ["shards", "min_chars"]
        )
        settings.write.parquet(f"{path}/settings")
        return self.load(spark, path)

    def insert(self, documents: DataFrame) -> "LineIndex":
        """Upsert rows of ``doc_id`` and ``text``. Existing ids are replaced, so retries are idempotent."""
        index = self.delete(documents)
        new_references = stage(
            _build_references(documents, self.min_chars), "line-references"
        )
        batch_counts = _count_references(new_references)
        candidate_keys = stage(
            index._screen(batch_counts.select("key"), at_least=1), "known-lines"
        )
        existing_counts = index.counts.join(
            broadcast_if_small(candidate_keys), "key", "left_semi"
        ).toDF("key", "before", "first")
        old_count = coalesce("before", lit(0))
        changes = batch_counts.join(
            broadcast_if_small(existing_counts), "key", "left"
        ).select(
            "key",
            (old_count + col("holders")).alias("holders"),
            least("owner", "first").alias("owner"),
            old_count.alias("before"),
        )
        return index._changed(index.references.union(new_references), changes)

    def delete(self, documents: DataFrame) -> "LineIndex":
        """Remove documents from the index by ``doc_id``. Their text is not required, and unknown ids are ignored."""
        if self.references.isEmpty():
            return self
        ids = documents.select(col("doc_id").cast("long")).distinct()
        ids = broadcast_if_small(stage(ids, "deleted-documents"))
        deleted_counts = stage(
            _count_references(self.references.join(ids, "doc_id", "left_semi")),
            "deleted-lines",
        )
        if deleted_counts.isEmpty():
            return self
        references = self.references.join(ids, "doc_id", "left_anti").select(
            *self.references.columns
        )
        decrements = deleted_counts.select("key", col("holders").alias("lost"))
        remaining_counts = _count_references(
            references.join(broadcast_if_small(decrements), "key", "left_semi")
        )
        new_count = coalesce("holders", lit(0))
        changes = decrements.join(remaining_counts, "key", "left").select(
            "key",
            new_count.alias("holders"),
            "owner",
            (new_count + col("lost")).alias("before"),
        )
        return self._changed(references, changes)

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Remove lines from ``text`` whose key is owned by another document, and set ``n_lines`` and ``n_dropped``.

        Lines are split on ``\\n``, and null or empty text counts as one empty line. An owner keeps every occurrence
        of its lines. All rows, including duplicates, and all other columns are preserved. Text is left unchanged if
        the row has a null id or the text differs from the indexed version.
        """
        candidates = self._screen(self.references, at_least=MIN_DUPLICATE_COUNT)
        owners = self.counts.filter(col("holders") >= MIN_DUPLICATE_COUNT).select(
            "key", "owner"
        )
        duplicates = candidates.join(owners.hint("shuffle_hash"), "key").filter(
            col("doc_id") != col("owner")
        )
        id_col, version_col, dropped_col, lines_col = (
            unique_column_name(name, documents)
            for name in ("id", "version", "gone", "lines")
        )
        lines_to_drop = duplicates.groupBy("doc_id", "version").agg(
            flatten(collect_set("lines"))
        )
        join_condition = (col("doc_id") == col(id_col)) & (
            xxhash64("text") == col(version_col)
        )
        joined = documents.join(
            lines_to_drop.toDF(id_col, version_col, dropped_col).hint("shuffle_hash"),
            join_condition,
            "left",
        )
        retained_indices = array_except(
            sequence(lit(0), size(lines_col) - 1), dropped_col
        )
        deduplicated_text = array_join(
            transform(retained_indices, lambda i: col(lines_col)[i]), "\n"
        )
        output_columns = {
            "text": when(col(dropped_col).isNull(), col("text")).otherwise(
                deduplicated_text
            ),
            "n_lines": size(lines_col).cast("long"),
            "n_dropped": coalesce(array_size(dropped_col), lit(0)).cast("long"),
        }
        joined = joined.withColumn(lines_col, split(coalesce("text", lit("")), "\n"))
        return joined.withColumns(output_columns).drop(
            id_col, version_col, dropped_col, lines_col
        )

    def _shard(self) -> Column:
        return pmod(F.hash("key"), lit(self.shards)).alias("shard")

    def _screen(self, df: DataFrame, at_least: int) -> DataFrame:
        """Prefilter to rows whose key may have ``at_least`` references.

        There are no false negatives, and the false positive rate is about 1 in 10,000. Shards skewed by a hot key
        are salted on ``lane``, with the filter replicated for each salt value.
        """
        total_load = self.filters.agg(F.sum("load")).first()[0]
        if not total_load:
            return df.limit(0)
        probes_per_group = min(MAX_PROBES_PER_GROUP, 2 * total_load / self.shards + 1)
        filters = self.filters.filter(col("load") > 0).withColumn(
            "lanes", ceil(col("load") / probes_per_group)
        )
        columns = df.columns
        skewed_shards = broadcast_if_small(
            filters.filter(col("lanes") > 1).select("shard", "lanes")
        )
        salt = pmod(xxhash64(*columns), coalesce("lanes", lit(1))).alias("lane")
        probes = (
            df.select("*", self._shard())
            .join(skewed_shards, "shard", "left")
            .select(*columns, "shard", salt)
        )
        replicated_filters = filters.select(
            "shard", explode(sequence(lit(0), col("lanes") - 1)).alias("lane"), "table"
        )

        def probe_filter(probe_rows: pa.Table, filter_rows: pa.Table) -> pa.Table:
            if not filter_rows.num_rows:
                return probe_rows.select(columns).slice(0, 0)
            approx_counts = CuckooFilter(filter_rows["table"][0].as_py()).count(
                _keys_to_hashes(probe_rows["key"])
            )
            return probe_rows.select(columns).filter(
                pa.array(approx_counts >= at_least)
            )

        cogrouped = probes.groupBy("shard", "lane").cogroup(
            replicated_filters.groupBy("shard", "lane")
        )
        return cogrouped.applyInArrow(probe_filter, df.schema)

    def _changed(self, references: DataFrame, changes: DataFrame) -> "LineIndex":
        """Return a new index with each changed key's reference count updated from ``before`` to ``holders``."""
        changes = stage(changes, "line-counts")
        stale_keys = broadcast_if_small(changes.filter(col("before") > 0).select("key"))
        new_counts = changes.filter(col("holders") > 0).drop("before")
        counts = self.counts.join(stale_keys, "key", "left_anti").union(new_counts)
        filters = self._updated_filters(self.filters, changes)
        full_shards = filters.filter(col("table").isNull()).select("shard")
        if full_shards.count():
            keys = counts.select("*", self._shard(), lit(0).alias("before")).join(
                broadcast_if_small(full_shards), "shard"
            )
            filters = filters.filter(col("table").isNotNull()).union(
                self._updated_filters(filters.limit(0), keys)
            )
        return replace(self, references=references, counts=counts, filters=filters)

    def _updated_filters(self, filters: DataFrame, changes: DataFrame) -> DataFrame:
        changes_by_shard = changes.select(
            self._shard(), "key", "before", "holders"
        ).groupBy("shard")
        updated = changes_by_shard.cogroup(filters.groupBy("shard")).applyInArrow(
            _update_filter, TABLE_SCHEMAS["filters"]
        )
        return stage(updated, "line-filters")


def _build_references(documents: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per document and key, with the line numbers where the key occurs."""

    def extract_references(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ids, versions, texts in (
            chunk for batch in batches for chunk in iter_slices(batch.columns)
        ):
            lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
            keys = pc.ascii_trim_whitespace(lines.flatten())
            row_indices = lines.value_parent_indices().to_numpy()
            line_numbers = np.arange(len(row_indices)) - np.searchsorted(
                row_indices, row_indices
            )
            is_indexable = pc.utf8_length(keys).to_numpy() >= min_chars
            digests = [
                hashlib.sha256(key).digest()[:16]
                for key in keys.filter(is_indexable).cast(pa.binary()).to_pylist()
            ]
            occurrences: dict[tuple[int, bytes], list[int]] = {}
            for row_index, digest, line_number in zip(
                row_indices[is_indexable].tolist(),
                digests,
                line_numbers[is_indexable].tolist(),
            ):
                occurrences.setdefault((row_index, digest), []).append(line_number)
            if occurrences:
                ref_rows, ref_keys = map(pa.array, zip(*occurrences))
                ref_lines = pa.array(occurrences.values(), pa.list_(pa.int32()))
                columns = {
                    "key": ref_keys,
                    "doc_id": ids.take(ref_rows),
                    "version": versions.take(ref_rows),
                    "lines": ref_lines,
                }
                yield pa.record_batch(columns)

    texts = documents.select(col("doc_id").cast("long"), "text").dropna()
    return texts.select("doc_id", xxhash64("text").alias("version"), "text").mapInArrow(
        extract_references, TABLE_SCHEMAS["references"]
    )


def _count_references(references: DataFrame) -> DataFrame:
    return references.groupBy("key").agg(
        count("*").alias("holders"), F.min("doc_id").alias("owner")
    )


def _keys_to_hashes(keys: pa.ChunkedArray) -> np.ndarray:
    """Return the first 64 bits of each key."""
    return np.frombuffer(b"".join(keys.to_numpy()), "<u8")[::2].copy()


def _update_filter(
    shard: tuple[pa.Scalar], changes: pa.Table, stored: pa.Table
) -> pa.Table:
    """Apply reference count changes to one shard's filter. The returned ``table`` is null if the filter overflows."""
    old_counts = changes["before"].to_numpy()
    new_counts = changes["holders"].to_numpy()
    deltas = np.minimum(new_counts, MIN_DUPLICATE_COUNT) - np.minimum(
        old_counts, MIN_DUPLICATE_COUNT
    )
    hashes = _keys_to_hashes(changes["key"])
    to_insert = np.repeat(hashes, np.maximum(deltas, 0))
    to_delete = np.repeat(hashes, np.maximum(-deltas, 0))
    if not stored.num_rows:
        filter_bytes = CuckooFilter.holding(to_insert).to_bytes()
    else:
        cuckoo_filter = CuckooFilter(stored["table"][0].as_py())
        cuckoo_filter.delete(to_delete)
        try:
            cuckoo_filter.insert(to_insert)
            filter_bytes = cuckoo_filter.to_bytes()
        except FilterFullError:
            filter_bytes = None
    load = sum(stored["load"].to_pylist()) + int((new_counts - old_counts).sum())
    return pa.table(
        {
            "shard": pa.array(shard, pa.int32()),
            "load": [load],
            "table": pa.array([filter_bytes], pa.binary()),
        }
    )
