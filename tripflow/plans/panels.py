"""Dashboard refresh jobs. Each group of panels is computed from one snapshot of the tables and
written in one commit, so readers always get a consistent view.
"""

import hashlib
import time
from collections.abc import Iterator
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.lake import Lake
from tripflow.plans.dimensions import DIM_STATION
from tripflow.plans.fact import FACT_TRIPS
from tripflow.plans.live_store import (
    AVAILABILITY,
    DAILY_AVAILABILITY,
    is_empty,
    read_latest_day,
)
from tripflow.plans.station_reference import STATION_REFERENCE, build_station_directory
from tripflow.reports.dashboard import history_panels, live_panels, station_overview
from tripflow.schemas import DOUBLE, TIMESTAMP, LONG, TEXT, struct
from tripflow.sinks.database import Database
from tripflow.sinks.store import Snapshot, Table, Transaction
from tripflow.workspace import cached, materialize, passing_tables

REFRESH_SECONDS = 30

HISTORY_PANELS = Table(
    "history_panels",
    struct(panel=TEXT, label=TEXT, trip_count=LONG),
    keys=("panel", "label"),
)
LIVE_PANELS = Table(
    "live_panels",
    struct(
        panel=TEXT,
        place=LONG,
        display_name=TEXT,
        short_name=TEXT,
        amount=DOUBLE,
        window_label=TEXT,
    ),
    keys=("panel", "place"),
)
EMPTY_TOTALS = Table(
    "empty_totals", struct(station_id=TEXT, empty_windows=LONG), keys=("station_id",)
)
# The contribution of each live store day partition (``origin``) to the empty-window totals.
EMPTY_COUNTS_BY_ORIGIN = Table(
    "empty_tallies",
    struct(EMPTY_TOTALS.schema, origin=TEXT),
    ("station_id", "origin"),
    "origin",
)

_STATE = struct(EMPTY_TOTALS.schema, window_start=TIMESTAMP, avg_bikes_available=DOUBLE)
_STATE_SQL = """
    SELECT past.{station_id}, past.empty_windows, newest.{window_start}, newest.{avg_bikes_available}
    FROM (
        SELECT {station_id}, COUNT(CASE WHEN {avg_bikes_available} = 0 THEN 1 END) AS empty_windows
        FROM {table} GROUP BY {station_id}
    ) past
    LEFT JOIN (SELECT * FROM {table} WHERE {window_start} = (SELECT MAX({window_start}) FROM {table})) newest
    ON past.{station_id} = newest.{station_id}
"""


def refresh_history(lake: Lake) -> DataFrame:
    """Return the history panels for the latest gold commit, computing them only once per commit."""
    gold = lake.gold.snapshot()
    panel_store = lake.store("history_panels")
    if panel_store.snapshot().marks.get("gold_version") != gold.version:
        with panel_store.transaction() as txn:
            txn.replace(
                HISTORY_PANELS,
                history_panels(gold.read(FACT_TRIPS), gold.read(DIM_STATION)),
            )
            txn.marks["gold_version"] = gold.version
    return panel_store.read(HISTORY_PANELS)


def read_station_directory(lake: Lake) -> DataFrame:
    """Read live station names and positions from the bridge table and the gold station dimension."""
    return build_station_directory(
        lake.stations.read(STATION_REFERENCE), lake.gold.read(DIM_STATION)
    )


class LiveDashboard:
    """Refreshes the live panels every ``interval_seconds``, independently of streaming writes."""

    def __init__(self, lake: Lake, interval_seconds: float = REFRESH_SECONDS):
        self._lake = lake
        self._panels = lake.store("live_panels")
        self._interval_seconds = interval_seconds
        self._due_at = time.monotonic()

    def seconds_until_due(self) -> float:
        return max(0.0, self._due_at - time.monotonic())

    def refreshes(self, stop_event: Event) -> Iterator[DataFrame]:
        """Yield refreshed panels at each interval until ``stop_event`` is set."""
        while not stop_event.wait(self.seconds_until_due()):
            yield self.refresh()

    def refresh(self) -> DataFrame:
        """Write and return the panels for the live store's latest commit.

        For a file-backed store, only the latest day and the days changed since the last refresh are read.
        A database is queried with a single statement.
        """
        self._due_at = time.monotonic() + self._interval_seconds
        live = self._lake.live.snapshot()
        with passing_tables() as keep_only, self._panels.transaction() as txn:
            if isinstance(live, Database):
                windows = totals = materialize(
                    live.ask(AVAILABILITY, _STATE_SQL, _STATE), "live-state"
                )
            else:
                windows, totals = read_latest_day(live), _update_empty_totals(txn, live)
            with cached(
                station_overview(windows, read_station_directory(self._lake), totals)
            ) as overview:
                txn.replace(LIVE_PANELS, live_panels(overview))
            keep_only()
        return txn.read(LIVE_PANELS)


def _update_empty_totals(txn: Transaction, live: Snapshot) -> DataFrame:
    """Update the empty-window totals, recounting only window and summary partitions whose folders changed."""
    previous_hashes, current_hashes, counts = txn.marks.get("counted", {}), {}, []
    for table, empty_count in (
        (AVAILABILITY, is_empty().cast("long")),
        (DAILY_AVAILABILITY, F.col("empty_windows")),
    ):
        partitions = live.tables.get(table.name, {})
        origins = {day: f"{table.name}-{day}" for day in partitions}
        current_hashes |= {
            origins[day]: hashlib.sha256(repr(folders).encode()).hexdigest()
            for day, folders in partitions.items()
        }
        changed = live.read(
            table,
            [
                day
                for day, origin in origins.items()
                if current_hashes[origin] != previous_hashes.get(origin)
            ],
        )
        origin = F.expr(f"'{table.name}-' || string({table.partition}) as origin")
        counts.append(
            changed.filter(empty_count > 0)
            .groupBy("station_id", origin)
            .agg(F.sum(empty_count).alias("empty_windows"))
        )

    if stale_origins := {
        origin for origin, _ in current_hashes.items() ^ previous_hashes.items()
    }:
        retractions = txn.read(EMPTY_COUNTS_BY_ORIGIN, stale_origins).selectExpr(
            "station_id", "-empty_windows as empty_windows"
        )
        txn.replace(EMPTY_COUNTS_BY_ORIGIN, DataFrame.union(*counts), stale_origins)
        txn.fold(
            EMPTY_TOTALS,
            txn.read(EMPTY_COUNTS_BY_ORIGIN, stale_origins)
            .drop("origin")
            .union(retractions),
            _sum_empty_counts,
        )
        txn.marks["counted"] = current_hashes
    return txn.read(EMPTY_TOTALS)


def _sum_empty_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("station_id").agg(
        F.sum("empty_windows").alias("empty_windows")
    )
