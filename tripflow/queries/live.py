"""Station availability reports and batch maintenance jobs for the live store."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.plans import lake_reports, live_store
from tripflow.plans.silver import RIDE_KEY
from tripflow.queries.inputs import Inputs
from tripflow.reports import availability, bridge, dashboard, feed, shortage_map
from tripflow.workspace import materialize


def dashboard_live_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four live panels, all as of the same latest window."""
    inputs = Inputs(spark, data_dir)
    overview = dashboard.station_overview(inputs.windows(), inputs.directory())
    return dashboard.live_panels(materialize(overview, "overview"))


def stations_empty_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations with no bikes in the latest window."""
    return availability.count_empty_stations(
        availability.filter_latest_window(Inputs(spark, data_dir).windows())
    )


def lowest_availability_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stations with the fewest bikes in the latest window."""
    return availability.rank_by_bikes(
        _load_current_availability(Inputs(spark, data_dir)), most_first=False
    )


def highest_availability_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stations with the most bikes in the latest window."""
    return availability.rank_by_bikes(
        _load_current_availability(Inputs(spark, data_dir)), most_first=True
    )


def chronic_shortage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stations by total hours without bikes."""
    inputs = Inputs(spark, data_dir)
    return availability.chronic_shortage(inputs.windows(), inputs.directory())


def empty_stations_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the empty stations in each window."""
    return availability.empty_timeline(Inputs(spark, data_dir).windows())


def empty_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous period in which a station had no bikes, with the reason it ended."""
    return availability.empty_spells(Inputs(spark, data_dir).windows())


def refill_time_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute station refill times, grouped by the local hour in which the station became empty."""
    return availability.refill_times(
        availability.empty_spells(Inputs(spark, data_dir).windows())
    )


def empty_station_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty-station windows per grid cell, over the full history and for the latest window."""
    inputs = Inputs(spark, data_dir)
    return shortage_map.empty_grid(inputs.windows(), inputs.directory())


def nearest_stocked_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest station with spare bikes for each currently empty station."""
    inputs = Inputs(spark, data_dir)
    return shortage_map.find_nearest_stocked(inputs.windows(), inputs.directory())


def empty_station_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the currently empty stations into geographic clusters."""
    inputs = Inputs(spark, data_dir)
    return shortage_map.cluster_empty_stations(inputs.windows(), inputs.directory())


def trips_on_utc_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert trip timestamps to UTC to match the live data, correcting durations across DST transitions."""
    return bridge.convert_trip_times_to_utc(
        Inputs(spark, data_dir).silver(*RIDE_KEY, "started_at", "ended_at")
    )


def availability_vs_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's availability with its departures in the same local hour."""
    inputs = Inputs(spark, data_dir)
    fact = inputs.fact("start_station_id", "started_at")
    return bridge.availability_vs_demand(inputs.windows(), inputs.bridge(), fact)


def trip_start_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the last known availability at each trip's start station as of its start time."""
    inputs = Inputs(spark, data_dir)
    silver = inputs.silver(*RIDE_KEY, "start_station_id", "started_at")
    return bridge.availability_at_start(silver, inputs.windows(), inputs.bridge())


def rebalancing_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes of five or more bikes between consecutive polls."""
    return feed.detect_truck_moves(feed.poll_steps(Inputs(spark, data_dir).readings()))


def organic_flow_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly pickups and returns per station, reporting likely truck rebalancing separately."""
    return feed.hourly_flow(feed.poll_steps(Inputs(spark, data_dir).readings()))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the freshness and completeness of each station's readings."""
    return feed.feed_health(Inputs(spark, data_dir).readings())


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of readings that would be dropped at each allowed-lateness threshold."""
    return feed.lateness_profile(Inputs(spark, data_dir).readings())


def live_store_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the serving store twice to simulate a retry, then join it to the lake's station dimension.

    A scratch store is used to avoid accidental writes to a configured database. The
    ``live-stations`` job runs the same join on the configured lake.
    """
    inputs = Inputs(spark, data_dir)
    lake = inputs.lake_with_live_tables()
    inputs.load_live_tables(lake)
    return lake_reports.live_station_summaries(lake)


def availability_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute windows from the topic's retained messages, upsert them and report the changes."""
    inputs = Inputs(spark, data_dir)
    return live_store.backfill(inputs.lake_with_history().live, inputs.readings())


def availability_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up windows older than two days into daily summaries; return the summaries."""
    store = Inputs(spark, data_dir).lake_with_history().live
    live_store.roll_up(store)
    return store.read(live_store.DAILY_AVAILABILITY)


def chronic_shortage_after_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up old windows, then rank stations by chronic shortage using the summaries and remaining windows."""
    lake = Inputs(spark, data_dir).lake_with_live_tables()
    live_store.roll_up(lake.live)
    return lake_reports.all_time_shortage(lake)


def truck_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often a logged truck stop ends each station's empty periods, and the response time in minutes."""
    inputs = Inputs(spark, data_dir)
    return availability.truck_responses(
        availability.empty_spells(inputs.windows()), inputs.table("truck_stops")
    )


def _load_current_availability(inputs: Inputs) -> DataFrame:
    return availability.current_availability(inputs.windows(), inputs.directory())
