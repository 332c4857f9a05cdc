"""Ridership reports by rider type, time, start station and duration.

Trips are aggregated before any dimension is joined, so joins process one row per day or station.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.clock import HOUR_SECONDS, hour_of_day, seconds_between
from tripflow.functions.geo import distance_m, is_valid_position
from tripflow.operators.quantiles import exact_median_per_key
from tripflow.operators.ranking import top_n

# The length of the station ranking, and the range and bin width of the duration histogram.
TOP_N = 10
MAX_CHART_MINUTES = 80
BIN_MINUTES = 2

POSITION_COLUMNS = ("start_lat", "start_lng", "end_lat", "end_lng")


def trips_per_day(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count trips with a ride id per start date, for dates in the calendar dimension."""
    daily_counts = _count_trips_with_id(fact, "start_date_key").withColumnRenamed(
        "start_date_key", "trip_date"
    )
    return daily_counts.join(
        calendar, F.col("trip_date") == F.col("date_key"), "left_semi"
    ).orderBy("trip_date")


def busiest_start_stations(
    fact: DataFrame, stations: DataFrame, limit: int = TOP_N
) -> DataFrame:
    """Return the top station names by departures. Stations that share a name are counted together."""
    counts_by_id = _count_trips_with_id(fact, "start_station_id").withColumnRenamed(
        "start_station_id", "station_id"
    )
    counts_by_name = (
        counts_by_id.join(stations, "station_id")
        .groupBy("station_name")
        .agg(F.sum("trip_count").alias("trip_count"))
    )
    return top_n(
        counts_by_name, [F.desc("trip_count"), F.asc_nulls_last("station_name")], limit
    )


def member_casual_split(fact: DataFrame) -> DataFrame:
    """Compute the count and share of trips with a ride id for each rider type."""
    counts = _count_trips_with_id(
        fact.filter(F.col("member_casual").isNotNull()), "member_casual"
    )
    return counts.withColumn(
        "share", F.try_divide("trip_count", counts.agg(F.sum("trip_count")).scalar())
    )


def duration_histogram(
    fact: DataFrame, max_minutes: int = MAX_CHART_MINUTES, bin_width: int = BIN_MINUTES
) -> DataFrame:
    """Count trips of 1 to ``max_minutes`` minutes in bins of ``bin_width`` minutes, including empty bins."""
    minutes = F.col("duration_minutes")
    trips = fact.filter(minutes.between(1, max_minutes)).select(
        (minutes - (minutes - 1) % bin_width).alias("from_minutes"),
        F.lit(1).alias("trips"),
    )
    bins = fact.sparkSession.range(1, max_minutes + 1, bin_width, 1).selectExpr(
        "id as from_minutes", "0 as trips"
    )
    counts = (
        trips.unionByName(bins)
        .groupBy("from_minutes")
        .agg(F.sum("trips").alias("trip_count"))
    )
    return counts.selectExpr(
        "from_minutes", f"from_minutes + {bin_width - 1} as to_minutes", "trip_count"
    )


def demand_by_hour(fact: DataFrame) -> DataFrame:
    """Count trips by local start hour."""
    return fact.groupBy(hour_of_day(F.col("started_at")).alias("start_hour")).agg(
        F.count("*").alias("trip_count")
    )


def commute_leisure_profile(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute hourly trip count, share and median duration per rider type, for weekdays and weekends."""
    days = calendar.selectExpr("date_key as start_date_key", "is_weekend")
    trips = fact.filter(F.col("member_casual").isNotNull()).join(days, "start_date_key")
    keys = ["member_casual", "is_weekend", "start_hour"]
    hourly_stats = exact_median_per_key(
        trips.withColumn("start_hour", hour_of_day(F.col("started_at"))),
        keys,
        "duration_minutes",
    )
    share = F.col("size") / F.sum("size").over(
        Window.partitionBy("member_casual", "is_weekend")
    )
    stats_with_share = hourly_stats.withColumn("share", share)
    return stats_with_share.selectExpr(
        *keys, "size as trip_count", "share", "median as median_minutes"
    )


def duration_quantiles(fact: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50, p90 and p99 trip durations using mergeable sketches of bounded size."""
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "duration_minutes", [p / 100 for p in percentiles], int(1 / rank_error)
    )
    return fact.groupBy("region", "trip_month", "member_casual").agg(
        F.count("*").alias("trip_count"),
        *(
            estimates[index].alias(f"p{p}_minutes")
            for index, p in enumerate(percentiles)
        ),
    )


def with_distance_km(silver: DataFrame) -> DataFrame:
    """Keep trips with valid start and end coordinates and add the straight-line distance as ``km``."""
    valid_trips = silver.filter(
        is_valid_position("start_lat", "start_lng")
        & is_valid_position("end_lat", "end_lng")
    )
    return valid_trips.withColumn("km", distance_m(*POSITION_COLUMNS) / 1000)


def distance_and_speed(silver: DataFrame) -> DataFrame:
    """Aggregate straight-line distance and speed by region, bike type and rider type."""
    total_hours = (
        F.sum(seconds_between(F.col("started_at"), F.col("ended_at"))) / HOUR_SECONDS
    )
    return (
        with_distance_km(silver)
        .groupBy("region", "rideable_type", "member_casual")
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("km").alias("total_km"),
            F.avg("km").alias("mean_km"),
            (F.sum("km") / total_hours).alias("speed_kmh"),
        )
    )


def _count_trips_with_id(fact: DataFrame, key: str) -> DataFrame:
    return fact.groupBy(key).agg(F.count("ride_id").alias("trip_count"))
