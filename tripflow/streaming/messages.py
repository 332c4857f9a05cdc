"""Message-level streams: all readings, dead letters, and the latest status per station."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.lake import ServingStore
from tripflow.plans.live_store import filter_valid_readings
from tripflow.schemas import TIMESTAMP, INT, TEXT, struct
from tripflow.sinks.store import Table
from tripflow.sources.feeds import ARRIVAL_ORDER_COLUMNS, parse_messages, readings
from tripflow.streaming.runner import Stream

_STATUS_SCHEMA = struct(
    num_bikes_available=INT, num_docks_available=INT, is_renting=INT
)
LATEST_STATUS = Table(
    "latest_status",
    struct(struct(station_id=TEXT, event_time=TIMESTAMP), _STATUS_SCHEMA),
    keys=("station_id",),
)


def readings_stream(messages: DataFrame, folder: str, checkpoint: str) -> Stream:
    """Append every message to a Parquet directory as a typed reading, exactly once."""
    return Stream(readings(messages), folder, checkpoint)


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return messages unusable for availability, with their full payload and the first failed check as ``reason``."""
    reason = (
        F.when(F.col("msg_value").isNull(), "no_value")
        .when(~F.col("well_formed"), "malformed")
        .when(F.col("station_id").isNull(), "no_station")
        .when(F.col("event_time").isNull(), "no_event_time")
        .when(F.col("num_bikes_available").isNull(), "no_bike_count")
    )
    return (
        parse_messages(messages)
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .withColumns(
            {name: F.col(name).cast("string") for name in ("msg_key", "msg_value")}
        )
        .select("topic_partition", "topic_offset", "reason", "msg_key", "msg_value")
    )


def dead_letter_stream(messages: DataFrame, folder: str, checkpoint: str) -> Stream:
    """Append the dead letters to a Parquet directory, exactly once."""
    return Stream(dead_letters(messages), folder, checkpoint)


def latest_status_stream(
    messages: DataFrame, store: ServingStore, checkpoint: str
) -> Stream:
    """Upsert each station's latest reading by event time, then arrival order. State is one row per station."""
    latest_reading = F.max(
        F.struct("event_time", *ARRIVAL_ORDER_COLUMNS, *_STATUS_SCHEMA.names)
    ).alias("newest")
    latest_df = (
        filter_valid_readings(readings(messages))
        .groupBy("station_id")
        .agg(latest_reading)
        .select("station_id", "newest.*")
    )
    return Stream(
        latest_df, lambda batch_df, _: store.upsert(LATEST_STATUS, batch_df), checkpoint
    )


def enrich_status_with_names(status_df: DataFrame, bridge_df: DataFrame) -> DataFrame:
    """Join short codes and names at read time, so renaming a station does not require a stream restart."""
    station_names = bridge_df.selectExpr(
        "gbfs_station_id as station_id", "short_name", "station_name"
    )
    return status_df.join(station_names, "station_id", "left")
