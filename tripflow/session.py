"""SparkSession factory with defaults tuned for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tripflow.operators.layout import shuffle_partition_count
from tripflow.runtime import SHUFFLE_PARTITIONS_CONF

LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Job results do not depend on these defaults."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULTS, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # By default, partition discovery runs one task per directory, which costs more than the listing itself.
    parallelism_defaults = {
        SHUFFLE_PARTITIONS_CONF: shuffle_partition_count(spark, per_core=4),
        LISTING_PARALLELISM_CONF: shuffle_partition_count(spark, per_core=2),
    }
    for key, value in parallelism_defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
