"""The station-status topic, backed by Kafka or by a folder when no broker is available.

Both implementations are read as a stream of ``schemas.MESSAGE``. Both publish DataFrames with ``msg_key``,
``msg_value``, ``published_at`` and ``sequence`` columns; the last two define the message order per key.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tripflow.filesystem import Location, OwnFolder, escape_glob
from tripflow.schemas import MESSAGE
from tripflow.session import create_stream_reader
from tripflow.sources.parquet import stream_pattern

_MESSAGE_ORDER_COLUMNS = ("msg_key", "published_at", "sequence")
# File systems with atomic folder renames. Object stores copy a folder file by file.
_ATOMIC_SCHEMES = ("file", "hdfs", "viewfs", "webhdfs", "abfs", "abfss")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires the ``spark-sql-kafka`` package on the classpath."""

    servers: str
    name: str

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._load(spark, create_stream_reader(spark))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages that the topic still retains."""
        return self._load(spark, spark.read)

    def publish(self, messages: DataFrame, publisher: str, batch_id: int) -> None:
        """Publish with at-least-once delivery: a batch retried after a failure is sent again."""
        writer = (
            to_kafka_records(messages).write.format("kafka").option("topic", self.name)
        )
        writer.option("kafka.bootstrap.servers", self.servers).save()

    def _load(
        self, spark: SparkSession, reader: DataFrameReader | DataStreamReader
    ) -> DataFrame:
        """Load the topic. ``minPartitions`` splits a large topic partition into offset ranges across tasks."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": spark.sparkContext.defaultParallelism,
        }
        return from_kafka_records(reader.format("kafka").options(**options).load())


@dataclass(frozen=True)
class FolderTopic:
    """A folder-backed topic with one subfolder of Parquet files per published batch."""

    folder: str

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_pattern(spark, self._all_batches(spark), MESSAGE)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE).parquet(self._all_batches(spark))

    def publish(self, messages: DataFrame, publisher: str, batch_id: int) -> None:
        """Publish exactly once. Each batch is its own topic partition, and offsets preserve per-key order."""
        spark = messages.sparkSession
        batch_name = f"{batch_id:012d}-{publisher}"
        if Location(spark, self._batch_path(batch_name)).exists():
            return
        batch_count = sum(
            child.startswith("batch-")
            for child in Location(spark, self.folder).children()
        )
        position_columns = {
            "topic_partition": F.lit(batch_count).cast("long"),
            "topic_offset": F.monotonically_increasing_id(),
        }
        staging_folder = OwnFolder(spark, self.folder, "_draft")
        messages.orderBy(*_MESSAGE_ORDER_COLUMNS).withColumns(position_columns).select(
            MESSAGE.names
        ).write.mode("append").parquet(staging_folder.path)
        self.deliver(staging_folder, batch_name)

    def deliver(self, staging_folder: Location, batch_name: str) -> None:
        """Atomically move a folder of messages into the topic, so readers never see a partial batch."""
        if staging_folder.qualified().partition(":")[0] not in _ATOMIC_SCHEMES:
            raise ValueError(
                f"a crash could leave half a batch in {self.folder}; use a broker with this lake"
            )
        staging_folder.move_to(self._batch_path(batch_name))

    def _all_batches(self, spark: SparkSession) -> str:
        """Return a glob for all batches. Creates an empty batch because Spark rejects a glob with no matches."""
        Location(spark, self._batch_path("empty")).create_folder()
        return escape_glob(self._batch_path("")) + "*"

    def _batch_path(self, batch_name: str) -> str:
        return f"{self.folder}/batch-{batch_name}"


Topic = KafkaTopic | FolderTopic


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "key as msg_key",
        "value as msg_value",
        "bigint(partition) as topic_partition",
        "offset as topic_offset",
        "timestamp as published_at",
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert a batch to sorted Kafka records. Kafka preserves order only per producer, so each key goes to one task."""
    ordered = messages.repartition("msg_key").sortWithinPartitions(
        *_MESSAGE_ORDER_COLUMNS
    )
    return ordered.selectExpr("msg_key as key", "msg_value as value")
