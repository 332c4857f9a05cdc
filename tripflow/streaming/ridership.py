"""Daily ridership, updated incrementally as trip deliveries arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.clock import minute_boundaries_between
from tripflow.plans.silver import RIDE_KEY, clean_trips, region_from_path
from tripflow.schemas import BRONZE_TRIP, DATE, LONG, TEXT, struct
from tripflow.sinks.store import Store, Table, Transaction
from tripflow.streaming.runner import Stream, make_idempotent_sink

# Trips deduplicated within each batch. Only a ride's top-ranked record across batches is counted.
SEEN_TRIPS = Table("seen_trips", BRONZE_TRIP, keys=RIDE_KEY, partition="source_month")
DAILY_TOTALS = Table(
    "daily_totals",
    struct(region=TEXT, trip_date=DATE, trip_count=LONG, total_minutes=LONG),
    ("region", "trip_date"),
)


def ridership_stream(bronze: DataFrame, store: Store, checkpoint: str) -> Stream:
    """Clean incoming trips and maintain totals per region and day.

    Lateness is unbounded, and a later duplicate may supersede a record that was already counted, so
    seen trips are stored in a table rather than in Spark's state store. Each batch appends its trips,
    looks up existing records for the same rides, and applies the delta to the totals. Reprocessing a
    file leaves the totals unchanged.
    """

    def clean_bronze_trips(trips: DataFrame) -> DataFrame:
        return clean_trips(trips, BRONZE_TRIP.names)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        incoming = txn.append(SEEN_TRIPS, clean_bronze_trips(batch_df))
        existing_df = store.snapshot().lookup(incoming)
        additions = _compute_trip_deltas(
            clean_bronze_trips(existing_df.unionByName(incoming.rows)), sign=1
        )
        retractions = _compute_trip_deltas(clean_bronze_trips(existing_df), sign=-1)
        txn.fold(DAILY_TOTALS, additions.unionByName(retractions), _sum_daily_totals)

    return Stream(bronze, make_idempotent_sink(store, process_batch), checkpoint)


def get_daily_ridership(store: Store) -> DataFrame:
    """Return trip counts and minutes per region and day across all processed deliveries."""
    return store.read(DAILY_TOTALS)


def _compute_trip_deltas(trips: DataFrame, sign: int) -> DataFrame:
    start = F.col("started_at")
    end = F.col("ended_at")
    return trips.select(
        region_from_path(F.col("source_file")).alias("region"),
        start.cast("date").alias("trip_date"),
        F.lit(sign).alias("trip_count"),
        (sign * minute_boundaries_between(start, end)).alias("total_minutes"),
    )


def _sum_daily_totals(totals: DataFrame) -> DataFrame:
    grouped = totals.groupBy(*DAILY_TOTALS.keys)
    return grouped.agg(
        *(F.sum(name).alias(name) for name in ("trip_count", "total_minutes"))
    ).filter("trip_count > 0")
