"""Streaming query lifecycle and exactly-once micro-batch commits."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripflow.filesystem import Location
from tripflow.sinks.store import Store, Transaction
from tripflow.workspace import passing_tables, get_task_slots

BatchWriter = Callable[[DataFrame, int], None]

# By default Spark filters late data using the previous batch's watermark, to support chained
# stateful operators. No stream here chains them, so a window closes as soon as the watermark passes
# it, and the next batch evicts its state without a no-data batch in between.
_STREAM_OPTIONS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
# On a mounted file system the default checkpoint file manager spawns a process for every state file rename.
_MOUNTED_CHECKPOINT_OPTIONS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Stream:
    """A streaming job that resumes from its ``checkpoint`` whenever it is started.

    ``sink`` is either a callback that receives each batch's new and updated rows, or a Parquet
    directory to append to.
    """

    rows: DataFrame
    sink: BatchWriter | str
    checkpoint: str

    def start(self, **trigger) -> StreamingQuery:
        """Start the query in the background. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = self.rows.writeStream.option("checkpointLocation", self.checkpoint)
        if isinstance(self.sink, str):
            writer = writer.format("parquet").option("path", self.sink)
        else:
            writer = writer.outputMode("update").foreachBatch(self.sink)
        with _START_LOCK, _override_session_options(
            self.rows.sparkSession, self._options()
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    @contextmanager
    def running(self, **trigger) -> Iterator[StreamingQuery]:
        query = self.start(**trigger)
        try:
            yield query
        finally:
            query.stop()

    def drain(self) -> None:
        """Process all available data, then stop."""
        with self.running(availableNow=True) as query:
            query.awaitTermination()

    def _options(self) -> dict[str, str]:
        """Return the session options to override for this stream.

        Shuffle partitions are capped at the number of task slots, since each commits a state file per batch.
        """
        spark = self.rows.sparkSession
        shuffle_options = {
            _SHUFFLE_PARTITIONS_KEY: str(
                min(int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), get_task_slots(spark))
            )
        }
        is_mounted = Location(spark, self.checkpoint).qualified().startswith("file:")
        return (
            _STREAM_OPTIONS
            | shuffle_options
            | (_MOUNTED_CHECKPOINT_OPTIONS if is_mounted else {})
        )


def get_stream_id(batch_df: DataFrame) -> str:
    """Return the running query's ID from within a sink. The ID is stable for the lifetime of the checkpoint."""
    return (
        batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        or "batch"
    )


def make_idempotent_sink(
    store: Store, process_batch: Callable[[Transaction, DataFrame], None]
) -> BatchWriter:
    """Return a sink that commits each batch's changes atomically with its ID and skips already committed batches."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_key = f"last_batch:{get_stream_id(batch_df)}"
        if batch_id <= store.snapshot().marks.get(last_batch_key, -1):
            return
        with passing_tables() as cleanup_except, store.transaction() as txn:
            process_batch(txn, batch_df)
            txn.marks[last_batch_key] = batch_id
            cleanup_except()

    return write_batch


@contextmanager
def _override_session_options(
    spark: SparkSession, options: dict[str, str]
) -> Iterator[None]:
    """Temporarily override session options. A stream copies them at startup, so they can be restored afterwards."""
    previous = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
