"""Reports on historical trip data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripflow.lake import Lake
from tripflow.plans.dimensions import OBSERVATION_COLUMNS, build_dim_date, dim_station
from tripflow.plans.fact import build_fact_rows
from tripflow.plans.gold import build_gold
from tripflow.plans.panels import refresh_history
from tripflow.queries.inputs import Inputs
from tripflow.reports import dips, fleet, ridership, routes
from tripflow.schemas import SILVER_TRIP

# The date range of the source data, and the low-ridership dates analysed by two reports.
SEASON = (date(2026, 5, 1), date(2026, 11, 30))
MAY_DIP_DAYS = (date(2026, 5, 23), date(2026, 5, 24), date(2026, 5, 25))
MAY_DIP_RANGE = (date(2026, 5, 23), date(2026, 5, 27))


def dashboard_history_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold, then refresh and persist the four historical panels from that same commit."""
    lake = Inputs(spark, data_dir).lake_with_silver()
    build_gold(lake)
    return refresh_history(lake)


def trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per calendar day."""
    return ridership.trips_per_day(
        Inputs(spark, data_dir).fact("ride_id", "start_date_key"), build_dim_date(spark)
    )


def busiest_start_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten station names by number of departures."""
    silver = Inputs(spark, data_dir).silver("ride_id", *OBSERVATION_COLUMNS)
    return ridership.busiest_start_stations(silver, dim_station(silver))


def member_casual_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of trips for members and casual riders."""
    return ridership.member_casual_split(
        Inputs(spark, data_dir).fact("ride_id", "member_casual")
    )


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips lasting 1 to 80 minutes in two-minute bins."""
    return ridership.duration_histogram(
        Inputs(spark, data_dir).fact("duration_minutes")
    )


def demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by start hour of day."""
    return ridership.demand_by_hour(Inputs(spark, data_dir).fact("started_at"))


def commute_leisure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly usage of members and casual riders on weekdays and weekends."""
    fact = Inputs(spark, data_dir).fact(
        "member_casual", "start_date_key", "started_at", "duration_minutes"
    )
    return ridership.commute_leisure_profile(fact, build_dim_date(spark))


def duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of duration per region, month and rider type."""
    fact = Inputs(spark, data_dir).fact(
        "region", "trip_month", "member_casual", "duration_minutes"
    )
    return ridership.duration_quantiles(fact)


def trip_distance_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute straight-line distances and speeds by region, bike type and rider type."""
    return ridership.distance_and_speed(
        Inputs(spark, data_dir).silver(*SILVER_TRIP.names)
    )


def hour_day_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot hourly trip counts by day for the three days of the May ridership dip."""
    fact = Inputs(spark, data_dir).fact(
        "start_date_key", "started_at", through=MAY_DIP_DAYS[-1]
    )
    return dips.hour_day_pivot(fact, MAY_DIP_DAYS)


def day_region_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per day and region around the May ridership dip."""
    fact = Inputs(spark, data_dir).fact(
        "start_date_key", "region", through=MAY_DIP_RANGE[-1]
    )
    return dips.day_region_split(fact, *MAY_DIP_RANGE)


def missing_hours_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours with no trips for each region and day of the season."""
    return dips.missing_hours(
        Inputs(spark, data_dir).fact("region", "start_date_key", "started_at"), *SEASON
    )


def ridership_dip_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's daily ridership with a baseline of the same weekday in nearby weeks."""
    return dips.dip_days(
        Inputs(spark, data_dir).fact("region", "start_date_key", "started_at"), *SEASON
    )


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by trip count for each region and month."""
    silver = Inputs(spark, data_dir).silver(*SILVER_TRIP.names)
    return routes.top_routes(build_fact_rows(silver), dim_station(silver))


def distinct_routes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a route sketch per region and month, and estimate distinct route counts from the sketches."""
    store = Lake.scratch(spark).gold
    fact = Inputs(spark, data_dir).fact("region", "trip_month", *routes.ROUTE_KEY)
    store.upsert(routes.ROUTE_SKETCHES, routes.build_route_sketches(fact))
    return routes.estimate_distinct_routes(store.read(routes.ROUTE_SKETCHES))


def station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily departures, arrivals and required start-of-day bike inventory."""
    return fleet.station_net_flow(
        Inputs(spark, data_dir).fact("started_at", "ended_at", *routes.ROUTE_KEY)
    )


def bikes_in_use_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per region and day."""
    return fleet.bikes_in_use_peak(
        Inputs(spark, data_dir).fact("region", "started_at", "ended_at")
    )
