"""SparkSession setup for the jobs. Results don't depend on these settings, so any session works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use RocksDB so that open-window state for a large backlog doesn't have to fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A monthly run or a micro-batch uses more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression slows each micro-batch down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tripflow", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Set the master and resources through ``spark-submit`` or ``options``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULTS | dict(options or {}))
        .getOrCreate()
    )


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader in a cloned session, so its options don't leak into other queries.

    Raises ``maxFileAge`` because by default Spark skips files over a week older than the newest.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    return cloned_session.readStream.option("maxFileAge", "3650000d")
