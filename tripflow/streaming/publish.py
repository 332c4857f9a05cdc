"""Publish status feed polls as one keyed JSON message per station."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.clock import DAY_SECONDS
from tripflow.schemas import STATUS_POLL, TEXT, struct
from tripflow.sinks.store import Store, Table
from tripflow.sources.feeds import STATUS_NUMERIC_FIELDS, parse_messages, parse_polls
from tripflow.sources.topic import Topic
from tripflow.streaming.runner import Stream, get_stream_id
from tripflow.workspace import cached, run_concurrently

SKIPPED_POLLS = Table(
    "skipped_polls",
    struct(STATUS_POLL, reason=TEXT),
    keys=("poll_id",),
    partition=f"floor(unix_seconds(polled_at) / {DAY_SECONDS})",
)


def polls_to_messages(parsed_polls: DataFrame) -> DataFrame:
    """Build one message per entry with a station ID in the valid polls. Missing numeric fields are kept as null."""
    entries = parsed_polls.filter("reason is null").selectExpr(
        "*", "posexplode(entries) as (entry_no, entry)"
    )
    payload = F.col("entry").withField("fetched_at", F.col("last_updated"))
    return entries.filter("entry.station_id is not null").select(
        F.col("entry.station_id").cast("binary").alias("msg_key"),
        F.to_json(payload, {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("msg_value"),
        F.col("polled_at").alias("published_at"),
        F.struct("poll_id", "entry_no").alias("sequence"),
    )


def get_skipped_records(parsed_polls: DataFrame) -> DataFrame:
    """Return invalid polls in full and, for valid polls, any entries missing a station ID."""
    entries_without_id = F.filter("entries", lambda entry: entry["station_id"].isNull())
    is_valid = F.col("reason").isNull()
    return (
        parsed_polls.withColumn("nameless", entries_without_id)
        .filter(~is_valid | (F.size("nameless") > 0))
        .select(
            "poll_id",
            "polled_at",
            F.when(is_valid, F.to_json("nameless"))
            .otherwise(F.col("payload"))
            .alias("payload"),
            F.coalesce("reason", F.lit("entries_without_id")).alias("reason"),
        )
    )


def publish_stream(
    polls: DataFrame, topic: Topic, quarantine: Store, checkpoint: str
) -> Stream:
    """Publish a stream of polls. Skipped records are quarantined without blocking the stream."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_polls(batch_df)) as parsed_polls:
            run_concurrently(
                batch_df.sparkSession,
                lambda: quarantine.upsert(
                    SKIPPED_POLLS, get_skipped_records(parsed_polls)
                ),
                lambda: topic.publish(
                    polls_to_messages(parsed_polls), get_stream_id(batch_df), batch_id
                ),
            )

    return Stream(polls, write_batch, checkpoint)


def decode_published_messages(messages: DataFrame) -> DataFrame:
    """Decode published messages as a consumer would, into a string key and the six value fields."""
    fields = ("station_id", *STATUS_NUMERIC_FIELDS, "fetched_at")
    return parse_messages(messages).selectExpr("string(msg_key) as msg_key", *fields)
