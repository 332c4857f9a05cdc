"""Reports on individual status readings: bike flows and feed health."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.clock import HOUR_SECONDS
from tripflow.operators.ranking import first_per_key
from tripflow.operators.sequences import (
    longest_gaps,
    with_preceding_max,
    with_lag_within_gap,
)
from tripflow.plans.live_store import (
    ALLOWED_LATENESS_SECONDS,
    WINDOW_SECONDS,
    filter_valid_readings,
)
from tripflow.sources.feeds import ARRIVAL_ORDER_COLUMNS
from tripflow.workspace import materialize

# Maximum gap for two polls to count as consecutive, and minimum change attributed to a truck.
MAX_POLL_GAP_SECONDS = 60
MIN_TRUCK_BIKES = 5

_MAX_INSTANT_SECONDS = 9_000_000_000_000


def filter_polls_with_counts(readings: DataFrame) -> DataFrame:
    """Return readings with a non-null station id, poll time and bike count."""
    valid_readings = readings.filter(
        "station_id is not null and fetched_at is not null and num_bikes_available is not null"
    )
    return valid_readings.select(
        "station_id", "fetched_at", "num_bikes_available", *ARRIVAL_ORDER_COLUMNS
    )


def diff_consecutive_polls(polls: DataFrame) -> DataFrame:
    """Compute bike count deltas between consecutive polls. Expects one row per station and poll."""
    lagged_polls = with_lag_within_gap(
        polls,
        "station_id",
        "fetched_at",
        MAX_POLL_GAP_SECONDS,
        value="num_bikes_available",
        name="bikes_before",
    )
    return lagged_polls.selectExpr(
        "station_id",
        "fetched_at",
        "bikes_before",
        "num_bikes_available as bikes_after",
        "bigint(num_bikes_available) - bikes_before as bike_change",
    )


def poll_steps(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by station and poll, keeping the first to arrive, then compute deltas."""
    return diff_consecutive_polls(
        first_per_key(
            filter_polls_with_counts(readings),
            ["fetched_at", "station_id"],
            ARRIVAL_ORDER_COLUMNS,
        )
    )


def detect_truck_moves(
    steps: DataFrame, min_truck_bikes: int = MIN_TRUCK_BIKES
) -> DataFrame:
    """Return deltas too large to attribute to riders. This is a heuristic, as the feed doesn't flag rebalancing."""
    return steps.filter(F.abs("bike_change") >= min_truck_bikes)


def hourly_flow(steps: DataFrame, min_truck_bikes: int = MIN_TRUCK_BIKES) -> DataFrame:
    """Sum the bikes removed and added by riders and by trucks, per station and UTC hour."""
    change = F.col("bike_change")
    fetched_at = F.col("fetched_at")
    in_timestamp_range = fetched_at.between(-_MAX_INSTANT_SECONDS, _MAX_INSTANT_SECONDS)
    hour = F.timestamp_seconds(
        F.when(in_timestamp_range, fetched_at - F.pmod(fetched_at, HOUR_SECONDS))
    )
    flow_conditions = {
        "pickups": change.between(1 - min_truck_bikes, -1),
        "dropoffs": change.between(1, min_truck_bikes - 1),
        "truck_removed": change <= -min_truck_bikes,
        "truck_added": change >= min_truck_bikes,
    }
    return steps.groupBy("station_id", hour.alias("hour_start")).agg(
        F.count("*").alias("step_count"),
        *(
            F.sum(F.when(condition, F.abs(change)).otherwise(0)).alias(name)
            for name, condition in flow_conditions.items()
        ),
    )


def feed_health(readings: DataFrame) -> DataFrame:
    """Summarize duplicates, stale reports and the longest gap between polls for each station."""
    age = F.try_subtract("fetched_at", "last_reported")
    valid_readings = readings.filter(
        "station_id is not null and last_reported is not null and fetched_at is not null"
    )
    message_counts = valid_readings.groupBy(
        "station_id", "fetched_at", "last_reported"
    ).count()
    report_stats = message_counts.groupBy("station_id").agg(
        F.sum("count").alias("message_count"),
        F.count_distinct("last_reported").alias("report_count"),
        F.max(age).alias("max_age_seconds"),
        F.sum(
            F.when(age > ALLOWED_LATENESS_SECONDS, F.col("count")).otherwise(0)
        ).alias("stale_messages"),
    )
    # Referencing the count here too lets both branches reuse one shuffle, so messages are parsed once.
    poll_stats = longest_gaps(
        message_counts.filter("count > 0"), "station_id", "fetched_at"
    )
    return report_stats.join(poll_stats, "station_id").selectExpr(
        "station_id",
        "message_count",
        "moments as poll_count",
        "report_count",
        "max_age_seconds",
        "stale_messages",
        "longest_gap as longest_gap_seconds",
    )


def lateness_profile(
    readings: DataFrame,
    allowed_minutes: Sequence[int] = (0, 5, 10, 15, 30, 60),
    trigger_seconds: int = 30,
) -> DataFrame:
    """Count the readings the availability stream would drop for each candidate watermark delay.

    Assumes one micro-batch per ``trigger_seconds`` of arrival time. A reading is dropped if the
    maximum event time of earlier batches is at least the allowed minutes past its window's end.
    """
    arrival_time = F.unix_seconds("published_at")
    event_time = F.unix_seconds("event_time")
    batch = (arrival_time - F.pmod(arrival_time, trigger_seconds)).alias("batch")
    window_end = (event_time - event_time % WINDOW_SECONDS + WINDOW_SECONDS).alias(
        "window_end"
    )
    batch_windows = filter_valid_readings(readings).groupBy(batch, window_end)
    batch_windows = materialize(
        batch_windows.agg(
            F.count("*").alias("size"), F.max(event_time).alias("newest")
        ),
        "slices",
    )
    batches = (
        batch_windows.groupBy("batch")
        .agg(F.max("newest").alias("newest"))
        .withColumn("stream", F.lit(0))
    )
    progress = with_preceding_max(
        batches, "stream", "batch", F.col("newest"), "reached"
    ).select("batch", "reached")
    dropped_count = F.expr(
        "sum(if(window_end <= reached - 60 * allowed_minutes, size, 0))"
    )
    return (
        batch_windows.join(progress, "batch")
        .withColumn(
            "allowed_minutes",
            F.explode(F.lit(list(allowed_minutes)).cast("array<long>")),
        )
        .groupBy("allowed_minutes")
        .agg(F.sum("size").alias("readings"), dropped_count.alias("dropped_readings"))
        .withColumn("dropped_share", F.expr("dropped_readings / readings"))
    )
