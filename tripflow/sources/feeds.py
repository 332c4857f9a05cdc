"""Read and parse the live feed's JSON: topic messages, status polls and station information."""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tripflow.functions.clock import from_epoch_seconds
from tripflow.functions.json_text import (
    try_parse_object,
    parsed_object,
    extract_string_or_number,
    quote_numeric_fields,
)
from tripflow.operators.projection import with_column_once
from tripflow.schemas import INFORMATION_SNAPSHOT, STATUS_POLL
from tripflow.session import create_stream_reader

ARRIVAL_ORDER_COLUMNS = ("published_at", "topic_partition", "topic_offset")
STATUS_NUMERIC_FIELDS = (
    "num_bikes_available",
    "num_docks_available",
    "is_renting",
    "last_reported",
)

_TEXT_FIELDS = ("station_id", "short_name", "name")
_NUMERIC_FIELDS_SCHEMA = "num_bikes_available int, num_docks_available int, is_renting int, last_reported bigint"
_MESSAGE_SCHEMA = f"station_id string, {_NUMERIC_FIELDS_SCHEMA}, fetched_at bigint"
_STATUS_ENTRY_SCHEMA = f"station_id variant, {_NUMERIC_FIELDS_SCHEMA}"
_STATUS_SCHEMA = (
    f"last_updated bigint, data struct<stations array<struct<{_STATUS_ENTRY_SCHEMA}>>>"
)
_STATUS_RAW_ENTRIES_SCHEMA = "last_updated bigint, data struct<stations array<string>>"
_INFORMATION_ENTRY_SCHEMA = (
    "station_id string, short_name string, name string, lat double, lon double"
)
_INFORMATION_SCHEMA = (
    f"data struct<stations array<struct<{_INFORMATION_ENTRY_SCHEMA}>>>"
)


def stream_saved_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a folder of saved status responses, one JSON file per poll, as ``schemas.STATUS_POLL``."""
    return _read_saved_responses(create_stream_reader(spark), folder).toDF(
        *STATUS_POLL.names
    )


def read_saved_information(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of saved station-information responses as ``schemas.INFORMATION_SNAPSHOT``."""
    return _read_saved_responses(spark.read, folder).toDF(*INFORMATION_SNAPSHOT.names)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add each message's six parsed fields, its ``event_time`` and a ``well_formed`` flag."""
    payload = F.expr("string(msg_value)")
    station_id_variant = F.try_variant_get(
        F.try_parse_json(payload), "$.station_id", "variant"
    )
    return _with_parsed_body(messages, payload, _MESSAGE_SCHEMA).select(
        *messages.columns,
        extract_string_or_number(F.col("body.station_id"), station_id_variant).alias(
            "station_id"
        ),
        *(f"body.{name}" for name in (*STATUS_NUMERIC_FIELDS, "fetched_at")),
        from_epoch_seconds(F.col("body.last_reported")).alias("event_time"),
        F.expr("body is not null as well_formed"),
    )


def readings(messages: DataFrame) -> DataFrame:
    """Return one typed reading per message, including malformed ones. Unparseable fields are null."""
    fields = ("station_id", *STATUS_NUMERIC_FIELDS, "fetched_at", "event_time")
    return parse_messages(messages).selectExpr(
        "topic_partition", "topic_offset", "published_at", *fields
    )


def parse_polls(polls: DataFrame) -> DataFrame:
    """Add each status poll's ``last_updated``, its ``entries`` and any rejection ``reason``."""
    typed_polls = _with_parsed_body(
        polls, F.col("payload"), _STATUS_SCHEMA
    ).withColumnRenamed("body", "typed")
    # A single non-object entry makes the whole typed array null. Only those polls are parsed entry by entry.
    fallback_payload = F.expr("if(typed.data.stations is null, payload, null)")
    parse_results = F.transform(
        "body.data.stations",
        lambda entry: try_parse_object(entry, _STATUS_ENTRY_SCHEMA),
    )
    entries = F.coalesce(
        "typed.data.stations", F.transform(parse_results, parsed_object)
    )
    parsed = with_column_once(
        _with_parsed_body(typed_polls, fallback_payload, _STATUS_RAW_ENTRIES_SCHEMA),
        "entries",
        F.transform(entries, _normalize_station_id),
    ).withColumn("last_updated", F.coalesce("typed.last_updated", "body.last_updated"))
    reason_expr = """case
        when payload is null then 'no_payload'
        when typed is null and body is null then 'malformed'
        when last_updated is null then 'no_last_updated'
        when entries is null then 'no_station_list'
    end"""
    return _with_rejection_reason(parsed, reason_expr).selectExpr(
        *polls.columns, "last_updated", "entries", "reason"
    )


def parse_information(snapshots: DataFrame) -> DataFrame:
    """Add each information snapshot's ``entries`` and any ``reason`` for rejecting the entire snapshot."""
    parsed = _with_parsed_body(
        snapshots, F.col("payload"), _INFORMATION_SCHEMA
    ).selectExpr("*", "body.data.stations as entries")
    reason_expr = """case
        when payload is null then 'no_payload'
        when body is null then 'malformed'
        when entries is null then 'no_station_list'
        when size(array_compact(entries.station_id)) < size(entries) then 'entry_without_id'
        when size(array_distinct(entries.station_id)) < size(entries) then 'repeated_id'
    end"""
    return _with_rejection_reason(parsed, reason_expr).drop("body")


def explode_information_entries(parsed: DataFrame) -> DataFrame:
    """Return one row per station for each accepted snapshot from ``parse_information``."""
    entries = parsed.filter("reason is null").selectExpr(
        "snapshot_id", "fetched_at", "inline(entries)"
    )
    return entries.withColumnsRenamed(
        {"station_id": "gbfs_station_id", "name": "station_name", "lon": "lng"}
    )


def _read_saved_responses(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read one response per file, using the path's hash as its ID and the modification time as its fetch time."""
    files = reader.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    return files.selectExpr(
        "xxhash64(_metadata.file_path)", "_metadata.file_modification_time", "value"
    )


def _with_parsed_body(df: DataFrame, payload: Column, schema_ddl: str) -> DataFrame:
    parsed = df.withColumn(
        "body",
        try_parse_object(quote_numeric_fields(payload, _TEXT_FIELDS), schema_ddl),
    )
    return with_column_once(parsed, "body", parsed_object(F.col("body")))


def _normalize_station_id(entry: Column) -> Column:
    return entry.withField(
        "station_id",
        extract_string_or_number(
            entry["station_id"].cast("string"), entry["station_id"]
        ),
    )


def _with_rejection_reason(parsed: DataFrame, reason_expr: str) -> DataFrame:
    """Add the rejection ``reason`` column. Only rejected rows keep their payload, so it can be quarantined."""
    return parsed.withColumn("reason", F.expr(reason_expr)).withColumn(
        "payload", F.expr("nvl2(reason, payload, null)")
    )
