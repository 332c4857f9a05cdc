"""Replay retained messages in their original arrival order and simulate crashes."""

from collections.abc import Iterator
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.filesystem import Location, OwnFolder
from tripflow.functions.clock import HOUR_SECONDS
from tripflow.sources.topic import FolderTopic
from tripflow.streaming.runner import Stream


class RehearsedCrash(Exception):
    """Raised by ``crash_after_first_write`` to inject a failure."""


def publish_deliveries(
    messages: DataFrame, topic: FolderTopic, delivery_col: Column | None = None
) -> Iterator[int]:
    """Publish one delivery per iteration and yield its ID. Defaults to one delivery per UTC arrival hour.

    A retained topic is stored in arrival order, so it is partitioned in a single pass without a shuffle.
    Publishing each delivery then only takes a rename.
    """
    spark = messages.sparkSession
    if delivery_col is None:
        delivery_col = F.floor(F.unix_seconds("published_at") / HOUR_SECONDS)
    staging_dir = OwnFolder(spark, topic.folder, "_waiting")
    messages.withColumn("delivery", delivery_col).write.mode("append").partitionBy(
        "delivery"
    ).parquet(staging_dir.path)
    delivery_ids = (
        name.removeprefix("delivery=")
        for name in staging_dir.children()
        if name.startswith("delivery=")
    )
    for delivery_id in sorted(map(int, delivery_ids)):
        topic.deliver(
            Location(spark, f"{staging_dir.path}/delivery={delivery_id}"),
            f"{delivery_id}{staging_dir.name}",
        )
        yield delivery_id


def replay(stream: Stream, deliveries: Iterator[int]) -> None:
    """Run a stream over deliveries from ``publish_deliveries``, fully processing each before the next."""
    with stream.running() as query:
        for _ in deliveries:
            query.processAllAvailable()


def crash_after_first_write(stream: Stream) -> None:
    """Run until one batch is written, then fail before it is committed to the checkpoint.

    This is the worst case for recovery: the same batch is written again on restart.
    """

    def write_then_fail(batch_df: DataFrame, batch_id: int) -> None:
        stream.sink(batch_df, batch_id)
        raise RehearsedCrash(f"stopping after batch {batch_id}")

    try:
        replace(stream, sink=write_then_fail).drain()
    except StreamingQueryException as error:
        if RehearsedCrash.__name__ not in str(error):
            raise
