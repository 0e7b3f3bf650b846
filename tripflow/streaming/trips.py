"""Streaming trip ingestion and aggregation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripflow.functions.columns import alias_columns
from tripflow.functions.numbers import cents, safe_divide, total
from tripflow.operators.filters import union_all
from tripflow.operators.survivors import SIGN_COLUMN
from tripflow.sources.deliveries import with_source_file
from tripflow.streaming.live_table import LiveTable
from tripflow.streaming.runner import read_stream, stream_writer
from tripflow.trips.flows import BOROUGHS, borough_flows
from tripflow.trips.ingest import FILE_PREFIX, conform_delivery
from tripflow.trips.model import PERIOD, ROUTE, is_in_periods, collect_periods
from tripflow.trips.routes import select_route_stats_input, trip_dedup_state


def start_trip_ingest(
    spark: SparkSession,
    schemas_by_path: Mapping[str, StructType],
    output_path: str,
    checkpoint_path: str,
    every: str | None = None,
    file_prefix: str = FILE_PREFIX,
    batch_bytes: int | None = None,
) -> StreamingQuery:
    """Append incoming trip files to a table partitioned by period, with exactly-once semantics.

    ``schemas_by_path`` maps each source path to its file schema. Spark's file sink maintains a commit
    log, so readers never see files from an incomplete micro-batch.
    """
    streams = [
        with_source_file(read_stream(spark, path, schema, batch_bytes))
        for path, schema in schemas_by_path.items()
    ]
    writer = stream_writer(
        conform_delivery(streams, file_prefix), checkpoint_path, every
    )
    return writer.format("parquet").partitionBy(*PERIOD).start(output_path)


class LiveBoroughFlows(LiveTable):
    """Aggregates a trip stream into borough flows, with one state row per borough pair."""

    keys = BOROUGHS

    def __init__(self, spark: SparkSession, root: str, zones: DataFrame):
        super().__init__(spark, root)
        self.zones = zones

    def transform(self, stream: DataFrame) -> DataFrame:
        return borough_flows(stream, self.zones)


class LiveRouteStats(LiveTable):
    """Maintains route statistics over deduplicated trips, independent of arrival order.

    A late duplicate may supersede the record already counted, and may belong to a different month.
    The table therefore stores running sums from which superseded records can be retracted. Each
    micro-batch reads only the deduplication state for its own dates and the sums for affected periods.
    """

    keys = (*PERIOD, *ROUTE)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.counted = trip_dedup_state(spark, f"{root}/counted")

    def transform(self, stream: DataFrame) -> DataFrame:
        return select_route_stats_input(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Use decimals so retractions are exact. Distances that cannot be cast, such as NaN, are summed separately.
        miles = col("trip_distance").try_cast("decimal(26,12)")
        non_decimal_miles = when(miles.isNull(), col("trip_distance"))
        metrics = {
            "trips": lit(1),
            "amounts": col("total_amount").isNotNull().cast("int"),
            "cents": cents("total_amount"),
            "distances": col("trip_distance").isNotNull().cast("int"),
            "miles": miles,
            "odd_distances": non_decimal_miles.isNotNull().cast("int"),
            "odd_miles": non_decimal_miles,
        }
        deltas = {
            name: when(col(SIGN_COLUMN) > 0, metric).otherwise(-metric)
            for name, metric in metrics.items()
        }
        changes = self.counted.record(batch_id, batch)
        frames = [
            changes.select(
                *self.keys, *alias_columns(deltas), lit(True).alias("touched")
            )
        ]
        if batch_id > 0:
            frames.append(
                self.table.read(before=batch_id).filter(
                    is_in_periods(collect_periods(changes))
                )
            )
        aggregations = [total(name).alias(name) for name in metrics]
        sums = (
            union_all(frames)
            .groupBy(*self.keys)
            .agg(*aggregations, F.max("touched").alias("touched"))
        )
        normalized_columns = {
            "miles": col("miles").cast("decimal(38,12)"),
            "odd_miles": when(col("odd_distances") > 0, col("odd_miles")).otherwise(0),
        }
        updates = sums.filter("touched").drop("touched").withColumns(normalized_columns)
        self.table.upsert(batch_id, updates, remove=col("trips") == 0)

    def read(self) -> DataFrame:
        return self.table.read().select(
            *self.keys,
            "trips",
            when(col("amounts") > 0, col("cents") / 100).alias("revenue"),
            safe_divide(
                col("miles").cast("double") + col("odd_miles"), col("distances")
            ).alias("average_distance"),
        )
