"""Explicit schemas. Nothing is inferred, so station ids such as ``2041.10`` always remain strings.

Trip timestamps are local wall-clock times without a time zone; all live feed timestamps are UTC.
"""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
BYTES = BinaryType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
TIMESTAMP = TimestampType()


def struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by the keyword fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


TRIP = struct(
    ride_id=TEXT,
    rideable_type=TEXT,
    started_at=TIMESTAMP_NTZ,
    ended_at=TIMESTAMP_NTZ,
    start_station_name=TEXT,
    start_station_id=TEXT,
    end_station_name=TEXT,
    end_station_id=TEXT,
    start_lat=DOUBLE,
    start_lng=DOUBLE,
    end_lat=DOUBLE,
    end_lng=DOUBLE,
    member_casual=TEXT,
)
BRONZE_TRIP = struct(TRIP, source_file=TEXT, source_month=TEXT)
SILVER_TRIP = struct(TRIP, region=TEXT, trip_month=TEXT, source_month=TEXT)
FACT_TRIP = struct(
    ride_id=TEXT,
    start_date_key=DATE,
    end_date_key=DATE,
    started_at=TIMESTAMP_NTZ,
    ended_at=TIMESTAMP_NTZ,
    start_station_id=TEXT,
    end_station_id=TEXT,
    rideable_type=TEXT,
    member_casual=TEXT,
    region=TEXT,
    trip_month=TEXT,
    duration_minutes=LONG,
)
STATION = struct(station_id=TEXT, station_name=TEXT, lat=DOUBLE, lng=DOUBLE)

CSV_LINE = struct(file_path=TEXT, line_no=LONG, source_month=TEXT, line_text=TEXT)
ARCHIVE = struct(archive_path=TEXT, source_month=TEXT, zip_bytes=BYTES)

STATUS_POLL = struct(poll_id=LONG, polled_at=TIMESTAMP, payload=TEXT)
INFORMATION_SNAPSHOT = struct(snapshot_id=LONG, fetched_at=TIMESTAMP, payload=TEXT)
MESSAGE = struct(
    msg_key=BYTES,
    msg_value=BYTES,
    topic_partition=LONG,
    topic_offset=LONG,
    published_at=TIMESTAMP,
)
AVAILABILITY_WINDOW = struct(
    station_id=TEXT,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    avg_bikes_available=DOUBLE,
)
TRUCK_STOP = struct(
    stop_id=LONG,
    station_id=TEXT,
    arrived_at=TIMESTAMP,
    left_at=TIMESTAMP,
    bikes_moved=LONG,
)
