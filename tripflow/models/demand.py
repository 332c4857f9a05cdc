"""Forecast daily departures per station as total network trips times the station's share.

Daily counts for a single station are mostly noise, while weather and holidays affect all stations together.
Using shares cancels out these common effects, and medians keep them out of the network's weekly seasonality.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.clock import day_of_week, is_weekend
from tripflow.workspace import materialize

PATTERN_HALF_LIFE_DAYS = 21
SLOW_HALF_LIFE_DAYS = 60
FAST_HALF_LIFE_DAYS = 7
# Prior strength: the trip count at which a station's weekday/weekend split is weighted equally with the network's.
PRIOR_TRIPS = 40
# The squared z-score at which the recent share is weighted equally with the long-run share.
SHIFT_EVIDENCE = 16


def forecast_departures(
    fact_df: DataFrame, last_training_day: date, horizon_days: int = 14
) -> DataFrame:
    """Return ``predicted_trips`` and ``actual_trips`` for each known station and day in the forecast horizon."""
    departures_df = fact_df.filter(F.col("start_station_id").isNotNull())
    daily_counts = departures_df.groupBy(
        F.col("start_station_id").alias("station_id"),
        F.col("start_date_key").alias("day"),
    )
    daily_counts = materialize(
        daily_counts.agg(F.count("*").alias("trips")), "departures"
    )
    history_df = daily_counts.withColumn(
        "age", F.datediff(F.lit(last_training_day), "day")
    ).filter("age >= 0")

    forecast_dates = F.lit(
        [
            last_training_day + timedelta(days=days)
            for days in range(1, horizon_days + 1)
        ]
    )
    share = F.when(is_weekend(F.col("day")), F.col("weekend_share")).otherwise(
        F.col("weekday_share")
    )
    baseline_df = _compute_weekday_baseline(history_df)
    network_trips = F.coalesce(
        "network_trips", baseline_df.agg(F.avg("network_trips")).scalar()
    )
    return (
        _compute_station_shares(history_df)
        .withColumn("day", F.explode(forecast_dates))
        .withColumn("weekday", day_of_week(F.col("day")))
        .join(baseline_df, "weekday", "left")
        .join(
            daily_counts.filter(F.col("day") > last_training_day),
            ["station_id", "day"],
            "left",
        )
        .select(
            "station_id",
            F.col("day").alias("forecast_date"),
            F.coalesce("trips", F.lit(0)).alias("actual_trips"),
            F.coalesce(share * network_trips, F.lit(0.0)).alias("predicted_trips"),
        )
    )


def _compute_weekday_baseline(history_df: DataFrame) -> DataFrame:
    """Return the weighted median of network trips per day of week, downweighting older and low-volume days."""
    daily_totals_df = history_df.groupBy(
        day_of_week(F.col("day")).alias("weekday"), "age"
    ).agg(F.sum("trips").alias("trips"))
    weight_sum = F.sum(
        F.sqrt("trips") * F.pow(0.5, F.col("age") / PATTERN_HALF_LIFE_DAYS)
    )
    window = Window.partitionBy("weekday")
    flagged_df = daily_totals_df.withColumn(
        "upper",
        2 * weight_sum.over(window.orderBy("trips", "age")) >= weight_sum.over(window),
    )
    return (
        flagged_df.filter("upper")
        .groupBy("weekday")
        .agg(F.min("trips").alias("network_trips"))
    )


def _compute_station_shares(history_df: DataFrame) -> DataFrame:
    """Estimate each station's weekday and weekend share of network trips.

    Blends the long-run and recent shares, favouring the recent one when a station has opened, closed or changed.
    """

    def decay_trips(half_life: int) -> Column:
        return F.col("trips") * F.pow(0.5, F.col("age") / half_life)

    station_totals_df = history_df.groupBy("station_id").agg(
        F.sum(decay_trips(SLOW_HALF_LIFE_DAYS)).alias("slow"),
        F.sum(decay_trips(FAST_HALF_LIFE_DAYS)).alias("fast"),
        F.sum(
            F.when(
                is_weekend(F.col("day")), decay_trips(SLOW_HALF_LIFE_DAYS)
            ).otherwise(0)
        ).alias("weekend"),
    )
    network_totals = station_totals_df.agg(
        F.struct(*(F.sum(name).alias(name) for name in ("slow", "fast", "weekend")))
    ).scalar()
    long_run_share, recent_share = (
        F.try_divide(name, f"network.{name}") for name in ("slow", "fast")
    )
    expected_trips = long_run_share * F.col("network.fast")
    # The variance of an exponentially decayed Poisson count is about half its mean.
    z_squared = F.pow(F.col("fast") - expected_trips, 2) / (expected_trips / 2 + 1)
    share = long_run_share + F.zeroifnull(recent_share - long_run_share) * z_squared / (
        z_squared + SHIFT_EVIDENCE
    )

    def compute_seasonal_factor(station_trips: Column, network_trips: Column) -> Column:
        return (station_trips + PRIOR_TRIPS) / (
            long_run_share * network_trips + PRIOR_TRIPS
        )

    return station_totals_df.withColumn("network", network_totals).select(
        "station_id",
        (
            share * compute_seasonal_factor(F.col("weekend"), F.col("network.weekend"))
        ).alias("weekend_share"),
        (
            share
            * compute_seasonal_factor(
                F.expr("slow - weekend"), F.expr("network.slow - network.weekend")
            )
        ).alias("weekday_share"),
    )
