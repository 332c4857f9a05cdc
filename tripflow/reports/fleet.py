"""Fleet sizing reports: starting inventory per station and peak concurrent trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.sequences import hourly_balance


def station_net_flow(fact: DataFrame) -> DataFrame:
    """Compute each station's daily departures, arrivals and the starting inventory needed to avoid a stockout."""
    unpivot_expr = "stack(2, start_station_id, started_at, -1, end_station_id, ended_at, 1) as (station_id, at, change)"
    events = fact.selectExpr(unpivot_expr).filter(F.col("station_id").isNotNull())
    return (
        hourly_balance(
            events.withColumn("day", F.col("at").cast("date")), ["station_id", "day"]
        )
        .groupBy("station_id", F.col("day").alias("flow_date"))
        .agg(
            F.sum("falls").alias("departures"),
            F.sum("rises").alias("arrivals"),
            F.expr("sum(rises - falls)").alias("net_flow"),
            F.expr("greatest(-min(lowest), 0)").alias("bikes_needed"),
        )
    )


def bikes_in_use_peak(fact: DataFrame) -> DataFrame:
    """Compute peak concurrent trips per region and day, and when the peak was first reached.

    A peak either occurs at an event or carries over at midnight, including on days with no events.
    """
    events = fact.selectExpr(
        "region", "stack(2, started_at, 1, ended_at, -1) as (at, change)"
    )
    next_event_at = F.lead("first_at").over(
        Window.partitionBy("region").orderBy("first_at")
    )
    gap_end = F.coalesce(next_event_at - F.expr("interval 1 microsecond"), "last_at")
    day_offsets = F.expr(
        "array_remove(sequence(0, datediff(date(quiet_until), day)), 0)"
    )
    midnights = F.transform(
        day_offsets, lambda offset: F.date_add("day", offset).cast("timestamp_ntz")
    )
    carryovers = F.transform(
        midnights, lambda ts: F.struct(F.col("closing").alias("trips"), ts.alias("at"))
    )
    hourly_peak = F.array(
        F.struct(F.col("highest").alias("trips"), F.col("highest_at").alias("at"))
    )
    return (
        hourly_balance(events, ["region"])
        .withColumn("quiet_until", gap_end)
        .select("region", F.inline(F.concat(hourly_peak, carryovers)))
        .filter(F.col("trips") > 0)
        .groupBy("region", F.col("at").cast("date").alias("usage_date"))
        .agg(
            F.max("trips").alias("peak_trips"),
            F.expr("min_by(at, struct(-trips, at))").alias("peak_at"),
        )
    )
