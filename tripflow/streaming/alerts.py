"""Alert streams that evaluate each station's readings in arrival order.

A reading is accepted only if it is newer than every earlier arrival for its station. That rule looks
sequential, but it is equivalent to "no newer reading arrived earlier", which can be evaluated in
parallel over time buckets. A backlog is therefore never processed row by row, even if it is skewed
toward one station. Each station's last accepted reading is stored in the same commit as the alerts.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.clock import DAY_SECONDS
from tripflow.operators.ranking import first_per_key
from tripflow.operators.sequences import with_preceding_max, with_following_min
from tripflow.plans.live_store import filter_valid_readings
from tripflow.reports.feed import (
    filter_polls_with_counts,
    diff_consecutive_polls,
    detect_truck_moves,
)
from tripflow.schemas import TIMESTAMP, INT, LONG, TEXT, struct
from tripflow.sinks.store import Store, Table, Transaction
from tripflow.sources.feeds import ARRIVAL_ORDER_COLUMNS, readings
from tripflow.streaming.runner import Stream, make_idempotent_sink
from tripflow.workspace import cached, run_concurrently

TRUCK_ALERTS = Table(
    "truck_alerts",
    struct(
        station_id=TEXT,
        fetched_at=LONG,
        bikes_before=INT,
        bikes_after=INT,
        bike_change=LONG,
    ),
    keys=("station_id", "fetched_at"),
    partition=f"fetched_at div {DAY_SECONDS}",
)
LAST_POLLS = Table(
    "last_polls",
    struct(station_id=TEXT, fetched_at=LONG, num_bikes_available=INT),
    keys=("station_id",),
)

# Open alerts (at most one per station) have their own partition, so closed-alert partitions are append-only.
_OPEN_PARTITION = "open"
EMPTY_ALERTS = Table(
    "empty_alerts",
    struct(
        station_id=TEXT, opened_at=TIMESTAMP, closed_at=TIMESTAMP, bikes_at_close=INT
    ),
    keys=("station_id", "opened_at"),
    partition=f"nvl(string(unix_seconds(closed_at) div {DAY_SECONDS}), '{_OPEN_PARTITION}')",
)
LAST_REPORTS = Table(
    "last_reports",
    struct(
        station_id=TEXT,
        last_reported=LONG,
        num_bikes_available=INT,
        empty_since=TIMESTAMP,
    ),
    keys=("station_id",),
)


def truck_alert_stream(messages: DataFrame, store: Store, checkpoint: str) -> Stream:
    """Record an alert when the bike count changes by a truckload between consecutive accepted polls."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        with _cache_accepted_readings(
            batch_df, txn.read(LAST_POLLS), "fetched_at"
        ) as polls:
            run_concurrently(
                batch_df.sparkSession,
                lambda: txn.append(
                    TRUCK_ALERTS, detect_truck_moves(diff_consecutive_polls(polls))
                ),
                lambda: txn.replace(
                    LAST_POLLS,
                    first_per_key(polls, ["station_id"], [F.desc("fetched_at")]),
                ),
            )

    return Stream(
        filter_polls_with_counts(readings(messages)),
        make_idempotent_sink(store, process_batch),
        checkpoint,
    )


def empty_alert_stream(messages: DataFrame, store: Store, checkpoint: str) -> Stream:
    """Open an alert when a station reports no bikes, and close it when bikes are available again."""
    reports = filter_valid_readings(readings(messages)).filter(
        "num_bikes_available >= 0"
    )
    empty_since = "if(num_bikes_available = 0, event_time, null) as empty_since"
    reports = reports.selectExpr(
        "station_id",
        "last_reported",
        "num_bikes_available",
        empty_since,
        *ARRIVAL_ORDER_COLUMNS,
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        with (
            _cache_accepted_readings(
                batch_df, txn.read(LAST_REPORTS), "last_reported"
            ) as accepted_df,
            cached(_sessionize_reports(accepted_df)) as sessions,
        ):
            txn.drop(EMPTY_ALERTS, [_OPEN_PARTITION])
            run_concurrently(
                batch_df.sparkSession,
                lambda: txn.append(EMPTY_ALERTS, _build_empty_alerts(sessions)),
                lambda: txn.replace(LAST_REPORTS, _get_latest_reports(sessions)),
            )

    return Stream(reports, make_idempotent_sink(store, process_batch), checkpoint)


@contextmanager
def _cache_accepted_readings(
    batch_df: DataFrame, state_df: DataFrame, time_col: str
) -> Iterator[DataFrame]:
    """Cache and yield the readings in ``state_df`` plus the batch readings that advance their station's ``time_col``.

    Rows from ``state_df`` have null arrival columns, so they sort before all batch rows.
    """
    arrival_order = F.struct(*ARRIVAL_ORDER_COLUMNS)
    combined_df = batch_df.unionByName(state_df, allowMissingColumns=True)
    with cached(
        first_per_key(combined_df, [time_col, "station_id"], ARRIVAL_ORDER_COLUMNS)
    ) as deduplicated_df:
        lookahead_df = with_following_min(
            deduplicated_df, "station_id", time_col, arrival_order, "newer_arrival"
        )
        in_order_df = lookahead_df.filter(
            F.col("newer_arrival").isNull() | (arrival_order < F.col("newer_arrival"))
        )
        with cached(in_order_df.select(state_df.columns)) as accepted_df:
            yield accepted_df


def _build_empty_alerts(sessions: DataFrame) -> DataFrame:
    return sessions.filter("empty_since is not null").selectExpr(
        "station_id",
        "empty_since as opened_at",
        "if(num_bikes_available > 0, timestamp_seconds(last_reported), null) as closed_at",
        "nullif(num_bikes_available, 0) as bikes_at_close",
    )


def _get_latest_reports(sessions: DataFrame) -> DataFrame:
    """Return each station's latest report, with the start time of its open alert, if any."""
    latest_df = first_per_key(sessions, ["station_id"], [F.desc("last_reported")])
    return latest_df.withColumn(
        "empty_since", F.expr("if(num_bikes_available = 0, empty_since, null)")
    )


def _sessionize_reports(reports: DataFrame) -> DataFrame:
    """Split each station's reports into sessions and return the last report of each session.

    Every report with bikes available ends a session. A session is an alert if it contains a report
    with no bikes; ``empty_since`` is the time of the first such report.
    """
    stocked_at = F.when(F.col("num_bikes_available") > 0, F.col("last_reported"))
    return (
        with_preceding_max(reports, "station_id", "last_reported", stocked_at, "after")
        .groupBy("station_id", "after")
        .agg(
            F.min("empty_since").alias("empty_since"),
            *(
                F.max(name).alias(name)
                for name in ("last_reported", "num_bikes_available")
            ),
        )
    )
