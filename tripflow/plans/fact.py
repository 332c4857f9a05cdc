"""The trip fact table, partitioned by trip month and loaded by full refresh, incremental load or merge."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.clock import minute_boundaries_between
from tripflow.operators.ranking import first_per_key
from tripflow.schemas import FACT_TRIP, SILVER_TRIP
from tripflow.sinks.store import Table, Transaction
from tripflow.workspace import run_concurrently

FACT_TRIPS = Table(
    "fact_trips",
    FACT_TRIP,
    ("ride_id",),
    "trip_month",
    keys_move=True,
    keys_repeat=True,
    arrives_grouped=True,
)
TRIPS_WITHOUT_ID = Table(
    "trips_without_id",
    SILVER_TRIP,
    keys=("source_month",),
    partition="source_month",
    arrives_grouped=True,
)

_DERIVED_FROM = {
    "start_date_key": ["started_at"],
    "end_date_key": ["ended_at"],
    "duration_minutes": ["started_at", "ended_at"],
}


def build_fact_rows(
    silver: DataFrame, columns: Sequence[str] = tuple(FACT_TRIP.names)
) -> DataFrame:
    """Build one fact row per silver row, with date keys and the duration as minute boundaries crossed."""
    start = F.col("started_at")
    end = F.col("ended_at")
    derived = {
        "start_date_key": start.cast("date"),
        "end_date_key": end.cast("date"),
        "duration_minutes": minute_boundaries_between(start, end),
    }
    return silver.select(
        [derived[name].alias(name) if name in derived else name for name in columns]
    )


def required_silver_columns(columns: Sequence[str]) -> list[str]:
    """Return the silver columns that ``build_fact_rows`` needs for the given fact columns."""
    return list(
        dict.fromkeys(
            source for name in columns for source in _DERIVED_FROM.get(name, [name])
        )
    )


def load_fact(gold: Transaction, silver: DataFrame, full_refresh: bool = False) -> None:
    """Upsert trips by ride id for months after the fact table's latest partition.

    The initial load and a full refresh read all of silver. Incremental loads are cheap because the
    month filter skips old files using their statistics. However, they miss late-arriving rows for a
    loaded month, and one future-dated trip causes the rest of its month to be skipped.
    ``merge_delivery`` has neither limitation.
    """
    loaded_months = gold.partitions(FACT_TRIPS)
    if full_refresh or not loaded_months:
        gold.replace(FACT_TRIPS, build_fact_rows(silver))
    else:
        gold.upsert(
            FACT_TRIPS,
            build_fact_rows(silver.filter(F.col("trip_month") > loaded_months[-1])),
        )


def merge_delivery(gold: Transaction, silver: DataFrame, month: str) -> None:
    """Upsert one delivery by ride id, regardless of trip month. Trips with no id go to ``TRIPS_WITHOUT_ID``."""
    delivery = silver.filter(F.col("source_month") == month)
    run_concurrently(
        silver.sparkSession,
        lambda: gold.upsert(
            FACT_TRIPS, build_fact_rows(delivery.filter("ride_id is not null"))
        ),
        lambda: gold.replace(
            TRIPS_WITHOUT_ID, delivery.filter("ride_id is null"), partitions=[month]
        ),
    )


def simulate_incremental_loads(silver: DataFrame) -> DataFrame:
    """Return the silver rows that one ``load_fact`` per delivery would retain, without running the loads.

    Each load's high-water mark is the latest trip month across all earlier deliveries. There is one
    per delivery month, which bounds the broadcast size.
    """
    preceding_window = Window.orderBy("source_month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    high_water_marks = (
        silver.select("source_month", "trip_month")
        .distinct()
        .groupBy("source_month")
        .agg(F.max("trip_month").alias("latest"))
        .select(
            "source_month", F.max("latest").over(preceding_window).alias("threshold")
        )
    )
    loaded_trips = (
        silver.join(F.broadcast(high_water_marks), "source_month", "left")
        .filter("threshold is null or trip_month > threshold")
        .withColumn(
            "unmatched", F.when(F.col("ride_id").isNull(), F.col("source_month"))
        )
    )
    return first_per_key(
        loaded_trips, ["ride_id", "unmatched"], [F.desc("source_month")]
    ).select(silver.columns)
