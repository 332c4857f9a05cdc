"""Streaming queries, each run until all available input is processed."""

from collections.abc import Callable
from datetime import UTC, datetime
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.lake import Lake
from tripflow.plans.live_store import AVAILABILITY, read_latest_day
from tripflow.plans.panels import LiveDashboard
from tripflow.plans.station_reference import (
    STATION_REFERENCE,
    refresh_station_reference,
    build_station_directory,
)
from tripflow.queries.inputs import Inputs
from tripflow.reports.availability import current_availability
from tripflow.sinks.store import Store
from tripflow.sources.parquet import read_parquet
from tripflow.streaming import (
    alerts,
    availability,
    messages,
    publish,
    ridership,
    totals,
)
from tripflow.streaming.jobs import live_stream
from tripflow.streaming.replay import (
    crash_after_first_write,
    publish_deliveries,
    replay,
)
from tripflow.streaming.runner import Stream
from tripflow.workspace import run_concurrently

RESTART_AT = datetime(2026, 11, 3, tzinfo=UTC)


def status_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a keyed JSON message per station and poll, and return the messages read back from the topic."""
    lake = _create_lake_with_published_polls(Inputs(spark, data_dir))
    return publish.decode_published_messages(lake.topic.read(spark))


def status_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the topic into typed readings, including invalid messages."""
    return _run_append_stream(messages.readings_stream, Inputs(spark, data_dir))


def status_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages that can't contribute to availability to a dead-letter output, with a rejection reason."""
    return _run_append_stream(messages.dead_letter_stream, Inputs(spark, data_dir))


def rolling_availability_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the topic into five-minute averages per station and return the availability table."""
    return _drain_stream_to_store(
        availability.availability_stream, Inputs(spark, data_dir)
    ).read(AVAILABILITY)


def distinct_readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute averages after deduplicating reports repeated across polls."""
    store = _drain_stream_to_store(
        availability.distinct_reports_stream, Inputs(spark, data_dir)
    )
    return store.read(availability.REPORTED_AVAILABILITY)


def bike_dock_sliding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average available bikes and docks over five-minute windows that slide every minute."""
    return _drain_stream_to_store(
        availability.sliding_stream, Inputs(spark, data_dir)
    ).read(availability.SLIDING_AVAILABILITY)


def rolling_availability_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in hourly batches so that late readings for closed windows are dropped."""
    store = _replay_stream_to_store(
        availability.counted_availability_stream, Inputs(spark, data_dir)
    )
    return store.read(availability.COUNTED_AVAILABILITY)


def rolling_availability_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in hourly batches and return a change log of the windows each batch updates."""
    return _replay_stream_to_store(
        availability.change_log_stream, Inputs(spark, data_dir)
    ).read(availability.AVAILABILITY_CHANGES)


def rolling_availability_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream on a pre-populated store through a crash, then a graceful stop and restart."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.lake_with_history()
    stream = live_stream(lake)
    after_restart = (F.col("published_at") >= RESTART_AT).cast("int")
    for run_index, _ in enumerate(
        publish_deliveries(
            inputs.payloads("status_messages"), lake.topic, after_restart
        )
    ):
        if run_index == 0:
            crash_after_first_write(stream)
        stream.drain()
    return lake.live.read(AVAILABILITY)


def exactly_once_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit windows with their source offsets, recover from a crash and return the ledger totals."""
    lake = Lake.scratch(spark)
    store = lake.store("ledger")
    stream = totals.ledger_stream(
        Inputs(spark, data_dir).stream("status_messages"),
        store,
        lake.checkpoint("ledger"),
    )
    crash_after_first_write(stream)
    stream.drain()
    return totals.aggregate_ledger(store.read(totals.LEDGER))


def chronic_shortage_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of empty windows per station, seeded from historical windows."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    store = lake.store("shortage")
    totals.seed_shortage_totals(store, inputs.windows())
    totals.shortage_stream(
        inputs.stream("status_messages"), store, lake.checkpoint("shortage")
    ).drain()
    return totals.shortage_totals(store)


def latest_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each station, enriched with its short code and name."""
    inputs = Inputs(spark, data_dir)
    latest_status = _drain_stream_to_store(messages.latest_status_stream, inputs).read(
        messages.LATEST_STATUS
    )
    return messages.enrich_status_with_names(latest_status, inputs.bridge())


def rebalancing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when the bike count jumps by five or more between consecutive accepted polls."""
    return _drain_stream_to_store(
        alerts.truck_alert_stream, Inputs(spark, data_dir)
    ).read(alerts.TRUCK_ALERTS)


def empty_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open an alert when a station runs out of bikes and close it when bikes are available again."""
    return _drain_stream_to_store(
        alerts.empty_alert_stream, Inputs(spark, data_dir)
    ).read(alerts.EMPTY_ALERTS)


def trip_files_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest trip files as a stream and return cleaned trip totals per region and day."""
    return ridership.get_daily_ridership(
        _drain_stream_to_store(
            ridership.ridership_stream, Inputs(spark, data_dir), "trips_bronze"
        )
    )


def live_feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live pipeline end to end: publish polls, store averages and return the latest window with station names."""
    inputs = Inputs(spark, data_dir)
    lake = _create_lake_with_published_polls(inputs)
    snapshots = inputs.payloads("station_info_snapshots")
    run_concurrently(
        spark,
        live_stream(lake).drain,
        lambda: refresh_station_reference(lake, snapshots),
    )
    directory = build_station_directory(
        lake.stations.read(STATION_REFERENCE), inputs.stations()
    )
    return current_availability(
        read_latest_day(lake.live.snapshot()), directory
    ).selectExpr(
        "station_id as gbfs_station_id",
        "short_name",
        "display_name",
        "window_start",
        "avg_bikes_available",
    )


def dashboard_while_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the live panels periodically while the stream upserts, and return the final refresh.

    The topic is replayed in hourly batches. The refresh interval is independent of batch duration.
    """
    inputs = Inputs(spark, data_dir)
    lake = inputs.lake_with_live_tables()
    dashboard = LiveDashboard(lake)
    replay_done = Event()

    def run_replay() -> None:
        try:
            replay(
                live_stream(lake),
                publish_deliveries(inputs.payloads("status_messages"), lake.topic),
            )
        finally:
            replay_done.set()

    run_concurrently(spark, run_replay, lambda: list(dashboard.refreshes(replay_done)))
    return dashboard.refresh()


def _create_lake_with_published_polls(inputs: Inputs) -> Lake:
    lake = Lake.scratch(inputs.spark)
    polls = inputs.stream("status_snapshots")
    publish.publish_stream(
        polls, lake.topic, lake.store("skipped_polls"), lake.checkpoint("publish")
    ).drain()
    return lake


def _run_append_stream(
    stream_factory: Callable[..., Stream], inputs: Inputs
) -> DataFrame:
    lake = Lake.scratch(inputs.spark)
    stream = stream_factory(
        inputs.stream("status_messages"), lake.path("output"), lake.checkpoint("stream")
    )
    stream.drain()
    return read_parquet(inputs.spark, lake.path("output"), stream.rows.schema)


def _drain_stream_to_store(
    stream_factory: Callable[..., Stream],
    inputs: Inputs,
    table: str = "status_messages",
) -> Store:
    lake = Lake.scratch(inputs.spark)
    store = lake.store("output")
    stream_factory(inputs.stream(table), store, lake.checkpoint("stream")).drain()
    return store


def _replay_stream_to_store(
    stream_factory: Callable[..., Stream], inputs: Inputs
) -> Store:
    lake = Lake.scratch(inputs.spark)
    store = lake.store("output")
    stream = stream_factory(
        lake.topic.stream(inputs.spark), store, lake.checkpoint("stream")
    )
    replay(stream, publish_deliveries(inputs.payloads("status_messages"), lake.topic))
    return store
