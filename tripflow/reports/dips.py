"""Reports on low-ridership days, to distinguish holidays or storms from truncated or missing files."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.clock import hour_of_day
from tripflow.plans.dimensions import build_dim_date
from tripflow.plans.silver import REGIONS


def hour_day_pivot(fact: DataFrame, days: Sequence[date]) -> DataFrame:
    """Pivot hourly trip counts into one column per day, such as ``trips_2026_05_23``; null means no trips."""
    trip_date = F.col("start_date_key")
    count_exprs = [
        F.sum(F.when(trip_date == day, 1)).alias(f"trips_{day:%Y_%m_%d}")
        for day in days
    ]
    by_hour = fact.filter(trip_date.isin(*days)).groupBy(
        hour_of_day(F.col("started_at")).alias("start_hour")
    )
    return by_hour.agg(*count_exprs).orderBy("start_hour")


def day_region_split(fact: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count trips per day and region from ``start_date`` to ``end_date``, inclusive."""
    by_day_region = fact.filter(
        F.col("start_date_key").between(start_date, end_date)
    ).groupBy("start_date_key", "region")
    return by_day_region.agg(F.count("*").alias("trip_count")).orderBy(
        "start_date_key", "region"
    )


def missing_hours(fact: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count the hours with no departures and find the longest gap, per region and day."""
    hour_bits = F.reverse(F.lpad(F.bin("busy_hours"), 24, "0"))
    longest_gap = F.array_max(F.split(hour_bits, "1"))
    return _build_region_day_grid(fact, start_date, end_date).select(
        "region",
        "trip_date",
        "trip_count",
        (24 - F.bit_count("busy_hours")).cast("long").alias("missing_hours"),
        F.length(longest_gap).cast("long").alias("longest_gap_hours"),
        F.when(longest_gap != "", F.position(longest_gap, hour_bits) - 1)
        .cast("long")
        .alias("gap_start_hour"),
    )


def dip_days(
    fact: DataFrame, start_date: date, end_date: date, weeks: int = 4
) -> DataFrame:
    """Flag days below half the median trip count for the same weekday in the preceding and following ``weeks``."""
    weekday_spec = Window.partitionBy("region", F.dayofweek("trip_date")).orderBy(
        "trip_date"
    )
    baseline_counts = [
        F.lag("trip_count", offset).over(weekday_spec)
        for offset in range(-weeks, weeks + 1)
        if offset
    ]
    median_expr = "(get(nearby, int((size(nearby) - 1) / 2)) + get(nearby, int(size(nearby) / 2))) / 2"
    return (
        _build_region_day_grid(fact, start_date, end_date)
        .withColumn("nearby", F.sort_array(F.array_compact(F.array(baseline_counts))))
        .selectExpr(
            "region", "trip_date", "trip_count", f"{median_expr} as usual_count"
        )
        .withColumn("is_dip", F.expr("(trip_count < usual_count / 2) is true"))
        .withColumn(
            "both_regions", F.bool_and("is_dip").over(Window.partitionBy("trip_date"))
        )
    )


def _build_region_day_grid(
    fact: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return a row for every region and day, with its trip count and a ``busy_hours`` bitmask of hours with trips."""
    trips = fact.filter(
        F.col("start_date_key").between(start_date, end_date)
    ).selectExpr(
        "region",
        "start_date_key as trip_date",
        "1 as trips",
        "shiftleft(1, hour(started_at)) as hour_bit",
    )
    date_spine = build_dim_date(fact.sparkSession, start_date, end_date).withColumn(
        "region", F.explode(F.lit(list(REGIONS)))
    )
    return (
        trips.unionByName(
            date_spine.selectExpr(
                "region", "date_key as trip_date", "0 as trips", "0 as hour_bit"
            )
        )
        .groupBy("region", "trip_date")
        .agg(
            F.sum("trips").alias("trip_count"), F.bit_or("hour_bit").alias("busy_hours")
        )
    )
