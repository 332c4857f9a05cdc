"""The live store of five-minute availability windows, and the batch jobs that maintain it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tripflow.functions.clock import DAY_SECONDS, HOUR_SECONDS, to_utc_ntz
from tripflow.schemas import AVAILABILITY_WINDOW, DATE, DOUBLE, LONG, TEXT, struct
from tripflow.sinks.store import Snapshot, Store, Table

# Window duration, watermark delay for late readings, and the number of past days to retain.
WINDOW_SECONDS = 300
ALLOWED_LATENESS_SECONDS = 600
RETENTION_DAYS = 2

WINDOW_KEY = ("station_id", "window_start")


def window_table(name: str, **measures: DataType) -> Table:
    """Define a window table partitioned by UTC epoch day. A micro-batch rewrites only the latest hours."""
    day, hour = (
        f"floor(unix_seconds(window_start) / {seconds})"
        for seconds in (DAY_SECONDS, HOUR_SECONDS)
    )
    return Table(
        name,
        struct(AVAILABILITY_WINDOW, **measures),
        WINDOW_KEY,
        partition=day,
        period=hour,
    )


AVAILABILITY = window_table("station_availability")
DAILY_AVAILABILITY = Table(
    "daily_availability",
    struct(
        station_id=TEXT,
        utc_date=DATE,
        window_count=LONG,
        measured_windows=LONG,
        empty_windows=LONG,
        mean_bikes=DOUBLE,
        min_bikes=DOUBLE,
        max_bikes=DOUBLE,
    ),
    keys=("station_id", "utc_date"),
    partition="utc_date",
)


def is_empty() -> Column:
    """Check whether a window's mean bike count is exactly 0. Null and near-zero means do not count."""
    return F.col("avg_bikes_available") == 0


def windows_to_hours(window_count: Column) -> Column:
    """Convert a window count to hours, rounded half-even to one decimal place."""
    return F.bround(window_count * WINDOW_SECONDS / HOUR_SECONDS, 1)


def mean_bikes() -> Column:
    return F.avg("num_bikes_available").alias("avg_bikes_available")


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null ``station_id`` and ``event_time``."""
    return readings.filter("station_id is not null and event_time is not null")


def aggregate_by_window(
    readings: DataFrame, *measures: Column, slide_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Aggregate batch or streaming readings by station and five-minute event-time window.

    In streaming, the watermark retains a window's state until event time is ten minutes past its end.
    """
    window = F.window(
        "event_time", f"{WINDOW_SECONDS} seconds", f"{slide_seconds} seconds"
    )
    watermarked = filter_valid_readings(readings).withWatermark(
        "event_time", f"{ALLOWED_LATENESS_SECONDS} seconds"
    )
    windows = watermarked.groupBy("station_id", window).agg(*measures)
    return windows.selectExpr(
        "station_id",
        "window.start as window_start",
        "window.end as window_end",
        *windows.columns[2:],
    )


def read_latest_day(live: Snapshot) -> DataFrame:
    """Read the latest day's partition, identified from commit metadata without scanning any data."""
    return live.read(AVAILABILITY, sorted(live.partitions(AVAILABILITY), key=int)[-1:])


def backfill(store: Store, readings: DataFrame) -> DataFrame:
    """Recompute and upsert the windows for ``readings``. No readings are dropped as late.

    Returns all stored windows with each row's ``outcome`` and the ``previous_avg`` of replaced rows.
    Only the day partitions changed by the backfill are compared.
    """
    before = store.snapshot()
    with store.transaction() as txn:
        recomputed = txn.upsert(
            AVAILABILITY, aggregate_by_window(readings, mean_bikes())
        ).rows
    changed_partitions = txn.changed_since(before, AVAILABILITY)
    previous = before.read(AVAILABILITY, changed_partitions).selectExpr(
        *WINDOW_KEY, "window_end as previous_end", "avg_bikes_available as previous_avg"
    )
    compared = recomputed.join(previous, list(WINDOW_KEY), "full").selectExpr(
        *WINDOW_KEY,
        "coalesce(window_end, previous_end) as window_end",
        "nvl2(window_end, avg_bikes_available, previous_avg) as avg_bikes_available",
        "nvl2(window_end, nvl2(previous_end, 'replaced', 'inserted'), 'kept') as outcome",
        "nvl2(window_end, previous_avg, null) as previous_avg",
    )
    unchanged = txn.read(
        AVAILABILITY, set(txn.partitions(AVAILABILITY)) - changed_partitions
    )
    return compared.unionByName(
        unchanged.withColumn("outcome", F.lit("kept")), allowMissingColumns=True
    )


def roll_up(store: Store, retention_days: int = RETENTION_DAYS) -> None:
    """Roll up expired windows into daily summaries, keeping the latest UTC day and ``retention_days`` before it.

    Summaries are merged and expired partitions are dropped in one atomic commit.
    """
    with store.transaction() as txn:
        days = txn.partitions(AVAILABILITY)
        cutoff = max(map(int, days), default=0) - retention_days
        if expired_days := [day for day in days if int(day) < cutoff]:
            txn.merge(
                DAILY_AVAILABILITY,
                build_daily_summaries(txn.read(AVAILABILITY, expired_days)),
                _merge_summaries,
            )
            txn.drop(AVAILABILITY, expired_days)


def build_daily_summaries(windows: DataFrame) -> DataFrame:
    day = to_utc_ntz(F.col("window_start")).cast("date").alias("utc_date")
    return windows.groupBy("station_id", day).agg(
        F.count("*").alias("window_count"),
        F.count("avg_bikes_available").alias("measured_windows"),
        F.count_if(is_empty()).alias("empty_windows"),
        F.avg("avg_bikes_available").alias("mean_bikes"),
        F.min("avg_bikes_available").alias("min_bikes"),
        F.max("avg_bikes_available").alias("max_bikes"),
    )


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy(*DAILY_AVAILABILITY.keys).agg(
        *(
            F.sum(name).alias(name)
            for name in ("window_count", "measured_windows", "empty_windows")
        ),
        F.expr(
            "try_divide(sum(mean_bikes * measured_windows), sum(measured_windows))"
        ).alias("mean_bikes"),
        F.min("min_bikes").alias("min_bikes"),
        F.max("max_bikes").alias("max_bikes"),
    )
