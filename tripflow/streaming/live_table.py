"""Base class for tables maintained by a streaming query."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripflow.sources.versioned import SNAPSHOT_INTERVAL, KeyedTable
from tripflow.streaming.runner import await_stream, stream_writer


class LiveTable(ABC):
    """A streaming result table with one row per key, stored with its checkpoint and state under ``root``.

    Each micro-batch is versioned by its batch ID. A batch replayed after a restart overwrites its own
    version, so no data is lost or double-counted.
    """

    keys: Sequence[str]
    snapshot_every = SNAPSHOT_INTERVAL

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.table = KeyedTable(spark, f"{root}/table", self.keys, self.snapshot_every)

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Define the streaming transformation. Each micro-batch of updated rows is passed to :meth:`apply`."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch into the table."""
        self.table.upsert(batch_id, batch)

    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""
        return self.table.read()

    def follow(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query; see :func:`tripflow.streaming.runner.stream_writer` for ``every``."""
        writer = stream_writer(self.transform(stream), f"{self.root}/checkpoint", every)
        return writer.outputMode("update").foreachBatch(self.apply).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the updated table."""
        await_stream(self.follow(stream))
        return self.read()
