"""Utilities for configuring and running streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tripflow.operators.layout import shuffle_partition_count
from tripflow.runtime import SHUFFLE_PARTITIONS_CONF
from tripflow.sources.files import is_file
from tripflow.sources.tables import with_settings

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"

# Late rows must not be dropped, so state is never evicted and has to be stored off-heap.
ROCKSDB_SETTINGS = {
    STATE_STORE_CONF: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BATCH_BYTES_PER_CORE = 256 * 1024 * 1024

# By default, Spark ignores newly arrived files whose modification time is more than a week old.
MAX_FILE_AGE = "36500d"


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Read Parquet files as a stream. The default micro-batch size scales with cluster parallelism."""
    batch_bytes = (
        batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    if is_file(spark, path):
        # The file source requires a directory or glob, so build a glob that matches only this file.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=MAX_FILE_AGE
    )
    return reader.schema(schema).parquet(path)


def stream_writer(
    stream: DataFrame, checkpoint_path: str, every: str | None = None
) -> DataStreamWriter:
    """Build a writer that starts a streaming query or resumes it from its checkpoint.

    ``every`` sets a trigger interval, such as ``"1 minute"``. If omitted, the query processes all available
    data and stops. The number of state partitions is fixed on the first run.
    """
    spark = stream.sparkSession
    trigger = {"processingTime": every} if every else {"availableNow": True}
    state_store_conf = (
        {} if spark.conf.get(STATE_STORE_CONF, None) else ROCKSDB_SETTINGS
    )
    configured = with_settings(
        stream,
        {SHUFFLE_PARTITIONS_CONF: shuffle_partition_count(spark), **state_store_conf},
    )
    return configured.writeStream.option("checkpointLocation", checkpoint_path).trigger(
        **trigger
    )


def await_stream(query: StreamingQuery, max_batches: int | None = None) -> None:
    """Wait for a query to terminate, or stop it after ``max_batches`` micro-batches. Query failures propagate."""
    try:
        while not query.awaitTermination(0.1):
            if max_batches is not None and len(query.recentProgress) >= max_batches:
                break
    finally:
        query.stop()
