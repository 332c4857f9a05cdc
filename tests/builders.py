"""Helpers for building test rows and DataFrames and collecting results as Python values. All data is synthetic."""

import io
import json
import warnings
import zipfile
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripflow.schemas import BRONZE_TRIP, MESSAGE, TRIP

CSV_HEADER = ",".join(TRIP.names)
# Midnight UTC on 3 November 2026, in epoch seconds. Live feed timestamps are given as offsets in seconds from it.
BASE_EPOCH_SECONDS = 1_793_664_000


def parse_local_time(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_timestamp(offset_seconds: float) -> datetime:
    return datetime.fromtimestamp(0, UTC) + timedelta(
        seconds=BASE_EPOCH_SECONDS + offset_seconds
    )


def table(schema: StructType, records: Iterable[dict | tuple]) -> pa.Table:
    row_dicts = [
        record if isinstance(record, dict) else dict(zip(schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, records: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(table(schema, records), schema)


def sort_nulls_last(records: Iterable[tuple]) -> list[tuple]:
    """Sort records in ascending order with nulls last."""
    return sorted(
        records, key=lambda record: [(value is None, value) for value in record]
    )


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_nulls_last(
        zip(
            *(
                arrow_table[name].to_pylist()
                for name in columns or arrow_table.column_names
            )
        )
    )


def values(result: DataFrame | pa.Table, column: str) -> list:
    return [value for (value,) in rows(result, column)]


def trip(
    ride_id: str | None, start: str = "2026-05-04 10:00", minutes: float = 10, **changes
) -> dict:
    """Build a bronze trip row from station A to station B. ``source_month`` defaults to the start month."""
    month = changes.get("source_month", start[:4] + start[5:7])
    times = (
        parse_local_time(start),
        parse_local_time(start) + timedelta(minutes=minutes),
    )
    station_fields = ("Ash St", "A", "Birch St", "B", 40.7, -74.0, 40.71, -74.01)
    fields = (
        ride_id,
        "classic_bike",
        *times,
        *station_fields,
        "member",
        f"trips/{month}.csv",
        month,
    )
    return dict(zip(BRONZE_TRIP.names, fields)) | changes


def bronze(spark: SparkSession, *trips: dict) -> DataFrame:
    return make_df(spark, BRONZE_TRIP, trips)


def csv_line(
    record: dict, columns: Iterable[str] = tuple(TRIP.names), quote_all: bool = False
) -> str:
    fields = ("" if record.get(name) is None else str(record[name]) for name in columns)
    return ",".join(
        (
            '"' + field.replace('"', '""') + '"'
            if quote_all or {*field} & {*',"'}
            else field
        )
        for field in fields
    )


def make_csv_text(*trips: dict) -> str:
    return "\n".join([CSV_HEADER, *map(csv_line, trips)]) + "\n"


def make_zip(
    members: Iterable[tuple[str, str | bytes]], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a zip archive in memory. Duplicate member names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, data in members:
            archive.writestr(name, data)
    return buffer.getvalue()


def make_status(
    station_id: str | None, bikes: int | None, offset_seconds: int, **changes
) -> dict:
    """Build a station status message. ``last_reported`` and ``fetched_at`` default to the same timestamp."""
    counts = {"num_bikes_available": bikes, "num_docks_available": 10, "is_renting": 1}
    return {
        "station_id": station_id,
        **counts,
        "last_reported": BASE_EPOCH_SECONDS + offset_seconds,
        "fetched_at": BASE_EPOCH_SECONDS + offset_seconds,
    } | changes


def make_messages_df(
    spark: SparkSession, payloads: Iterable[dict | str | None], first_offset: int = 0
) -> DataFrame:
    """Build topic records timestamped one second apart. Dicts are serialized as JSON; strings are used as is."""
    serialized = (
        json.dumps(payload) if isinstance(payload, dict) else payload
        for payload in payloads
    )
    records = [
        (
            b"key",
            None if text is None else text.encode(),
            0,
            offset,
            make_timestamp(offset),
        )
        for offset, text in enumerate(serialized, first_offset)
    ]
    return make_df(spark, MESSAGE, records)


def make_window_row(
    station_id: str, window_index: int, avg_bikes: float | None
) -> tuple:
    """Build the row for the window starting ``window_index`` five-minute intervals after ``BASE_EPOCH_SECONDS``."""
    return (
        station_id,
        make_timestamp(300 * window_index),
        make_timestamp(300 * window_index + 300),
        avg_bikes,
    )


def make_feed_payload(*entries: object, **fields) -> str:
    """Build a JSON response body for either station feed."""
    return json.dumps({**fields, "data": {"stations": entries}})
