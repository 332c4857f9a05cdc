"""Five-minute availability per station, updated incrementally from the status topic.

Each batch emits the windows it updated, including open ones, and upserts them by key, so writes
are idempotent. Late readings for a window that the watermark has passed are dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.clock import HOUR_SECONDS
from tripflow.lake import ServingStore
from tripflow.plans.live_store import (
    AVAILABILITY,
    WINDOW_KEY,
    WINDOW_SECONDS,
    mean_bikes,
    aggregate_by_window,
    window_table,
)
from tripflow.schemas import DOUBLE, TIMESTAMP, LONG, TEXT, struct
from tripflow.sinks.store import Table
from tripflow.sources.feeds import readings
from tripflow.streaming.runner import Stream

COUNTED_AVAILABILITY = window_table("counted_availability", readings=LONG)
REPORTED_AVAILABILITY = window_table("reported_availability", report_count=LONG)
SLIDING_AVAILABILITY = window_table(
    "sliding_availability",
    avg_docks_available=DOUBLE,
    renting_share=DOUBLE,
    readings=LONG,
)
AVAILABILITY_CHANGES = Table(
    "availability_changes",
    struct(
        delivery_hour=TIMESTAMP,
        station_id=TEXT,
        window_start=TIMESTAMP,
        avg_bikes_available=DOUBLE,
        readings=LONG,
    ),
    keys=("delivery_hour", *WINDOW_KEY),
    partition=f"floor(unix_seconds(delivery_hour) / {HOUR_SECONDS})",
)


def availability_stream(
    messages: DataFrame, store: ServingStore, checkpoint: str
) -> Stream:
    """Build the live store's stream. Every poll is included, so bike counts are weighted by duration."""
    return _build_upsert_stream(
        aggregate_by_window(readings(messages), mean_bikes()),
        store,
        AVAILABILITY,
        checkpoint,
    )


def counted_availability_stream(
    messages: DataFrame, store: ServingStore, checkpoint: str
) -> Stream:
    """Compute mean availability with a ``readings`` count per window, which reveals dropped late data."""
    windows = aggregate_by_window(
        readings(messages), mean_bikes(), F.count("*").alias("readings")
    )
    return _build_upsert_stream(windows, store, COUNTED_AVAILABILITY, checkpoint)


def change_log_stream(
    messages: DataFrame, store: ServingStore, checkpoint: str
) -> Stream:
    """Log the windows updated in each UTC arrival hour, with their running means."""
    hour = F.timestamp_seconds(
        F.floor(F.unix_seconds(F.max("published_at")) / HOUR_SECONDS) * HOUR_SECONDS
    )
    windows = aggregate_by_window(
        readings(messages),
        mean_bikes(),
        F.count("*").alias("readings"),
        hour.alias("delivery_hour"),
    )
    return _build_upsert_stream(windows, store, AVAILABILITY_CHANGES, checkpoint)


def distinct_reports_stream(
    messages: DataFrame, store: ServingStore, checkpoint: str
) -> Stream:
    """Compute mean availability over reports deduplicated by station, report time and bike count.

    Each window stores its reports as a set of packed integers, at most 300 per distinct bike count. Unlike
    ``dropDuplicates``, sets are merged before the shuffle, so heavy duplication cannot overload one task.
    """
    packed_report = (
        F.col("num_bikes_available").cast("long") * WINDOW_SECONDS
        + F.col("last_reported") % WINDOW_SECONDS
    )
    readings_with_counts = readings(messages).filter(
        F.col("num_bikes_available").isNotNull()
    )
    bike_sum = F.aggregate(
        "reports",
        F.expr("0L"),
        lambda acc, packed: acc + F.floor(packed / WINDOW_SECONDS),
    )
    windows = aggregate_by_window(
        readings_with_counts, F.collect_set(packed_report).alias("reports")
    ).withColumns(
        {
            "avg_bikes_available": bike_sum / F.size("reports"),
            "report_count": F.size("reports").cast("long"),
        }
    )
    return _build_upsert_stream(windows, store, REPORTED_AVAILABILITY, checkpoint)


def sliding_stream(
    messages: DataFrame, store: ServingStore, checkpoint: str, slide_seconds: int = 60
) -> Stream:
    """Compute mean bikes, mean free docks and renting share over five-minute windows sliding by ``slide_seconds``."""
    windows = aggregate_by_window(
        readings(messages),
        mean_bikes(),
        F.avg("num_docks_available").alias("avg_docks_available"),
        F.avg((F.col("is_renting") == 1).cast("int")).alias("renting_share"),
        F.count("*").alias("readings"),
        slide_seconds=slide_seconds,
    )
    return _build_upsert_stream(windows, store, SLIDING_AVAILABILITY, checkpoint)


def _build_upsert_stream(
    windows: DataFrame, store: ServingStore, table: Table, checkpoint: str
) -> Stream:
    return Stream(
        windows, lambda batch_df, _: store.upsert(table, batch_df), checkpoint
    )
