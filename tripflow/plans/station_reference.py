"""Bridge table that maps each live feed (GBFS) station id to the short code used in trip data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.clock import DAY_SECONDS
from tripflow.lake import Lake
from tripflow.operators.ranking import first_per_key
from tripflow.operators.versions import extend_scd2_versions
from tripflow.schemas import DOUBLE, INFORMATION_SNAPSHOT, TIMESTAMP, LONG, TEXT, struct
from tripflow.sinks.store import Store, Table
from tripflow.sources.feeds import explode_information_entries, parse_information
from tripflow.workspace import cached, run_concurrently

STATION_REFERENCE = Table(
    "station_reference",
    struct(
        gbfs_station_id=TEXT,
        short_name=TEXT,
        station_name=TEXT,
        last_refreshed=TIMESTAMP,
    ),
    keys=("gbfs_station_id",),
)
REJECTED_SNAPSHOTS = Table(
    "rejected_snapshots",
    struct(INFORMATION_SNAPSHOT, reason=TEXT),
    keys=("snapshot_id",),
)
# Tracks each station's source snapshot. Stored separately because other applications may share the bridge table.
APPLIED_SNAPSHOTS = Table(
    "applied_snapshots",
    struct(gbfs_station_id=TEXT, last_refreshed=TIMESTAMP, snapshot_id=LONG),
    ("gbfs_station_id",),
)

_STATE = struct(short_name=TEXT, station_name=TEXT, lat=DOUBLE, lng=DOUBLE)
LIVE_STATION_VERSIONS = Table(
    "station_reference_history",
    struct(
        struct(gbfs_station_id=TEXT, version_no=LONG),
        _STATE,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
    ),
    keys=("gbfs_station_id", "version_no"),
)
_DAY = f"floor(unix_seconds(valid_from) / {DAY_SECONDS})"
OBSERVATIONS = Table(
    "station_observations",
    struct(
        struct(gbfs_station_id=TEXT, valid_from=TIMESTAMP, snapshot_id=LONG), _STATE
    ),
    keys=("gbfs_station_id", "valid_from"),
    partition=f"floor({_DAY} / 100)",
    period=_DAY,
)


def get_latest_feed_stations(snapshots: DataFrame) -> DataFrame:
    """Return each station's entry, including coordinates, from the latest valid snapshot that lists it."""
    return _get_latest_entries(parse_information(snapshots))


def build_station_reference(snapshots: DataFrame) -> DataFrame:
    """Build the table that ``refresh_station_reference`` would write for these snapshots."""
    return get_latest_feed_stations(snapshots).select(STATION_REFERENCE.schema.names)


def refresh_station_reference(lake: Lake, snapshots: DataFrame) -> None:
    """Upsert valid snapshots as if applied sequentially, and quarantine invalid ones.

    Stations removed from the feed are not deleted. An entry never overwrites a newer one (by fetch
    time, then snapshot id), so the result doesn't depend on how snapshots are batched across calls.
    """
    log = lake.store(REJECTED_SNAPSHOTS.name)
    applied = log.read(APPLIED_SNAPSHOTS).unionByName(
        lake.stations.read(STATION_REFERENCE), allowMissingColumns=True
    )
    stored_versions = applied.selectExpr(
        "gbfs_station_id as id", "(last_refreshed, snapshot_id) as stored"
    )
    is_stale = F.expr("gbfs_station_id = id and (last_refreshed, snapshot_id) < stored")
    with cached(
        parse_information(snapshots)
    ) as parsed_snapshots, log.transaction() as txn:
        updates = _get_latest_entries(parsed_snapshots).join(
            stored_versions, is_stale, "left_anti"
        )
        run_concurrently(
            lake.spark,
            lambda: lake.stations.upsert(STATION_REFERENCE, updates),
            lambda: txn.upsert(APPLIED_SNAPSHOTS, updates),
            lambda: txn.upsert(
                REJECTED_SNAPSHOTS, parsed_snapshots.filter("reason is not null")
            ),
        )


def extend_station_history(store: Store, snapshots: DataFrame) -> None:
    """Apply new snapshots to the SCD Type 2 history of each station's short code, name and coordinates.

    Entries are persisted as observations, and versions are rebuilt from the day of the earliest new
    entry. Late-arriving snapshots and timestamp ties are therefore ordered correctly, while an in-order
    snapshot reprocesses only its own day.
    """

    def deduplicate_entries(entries: DataFrame) -> DataFrame:
        return first_per_key(entries, OBSERVATIONS.keys, [F.desc("snapshot_id")])

    entries = explode_information_entries(
        parse_information(snapshots)
    ).withColumnRenamed("fetched_at", "valid_from")
    with store.transaction() as txn:
        if changed_since := txn.merge(
            OBSERVATIONS, deduplicate_entries(entries), deduplicate_entries
        ).since:
            needs_rebuild = F.expr(_DAY) >= min(changed_since.values())
            partitions = [
                name
                for name in txn.partitions(OBSERVATIONS)
                if int(name) >= min(map(int, changed_since))
            ]
            history = txn.read(LIVE_STATION_VERSIONS).filter(~needs_rebuild)
            updates = txn.read(OBSERVATIONS, partitions).filter(needs_rebuild)
            txn.replace(
                LIVE_STATION_VERSIONS,
                extend_scd2_versions(history, updates, "gbfs_station_id", _STATE.names),
            )


def build_station_directory(bridge: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each feed station id with its ``short_name``, ``display_name`` and coordinates from trip data.

    ``display_name`` uses the name from trip data, falling back to the name in the feed.
    """
    trip_stations = stations.selectExpr(
        "station_id as short_name", "station_name as trip_name", "lat", "lng"
    )
    return bridge.join(trip_stations, "short_name", "left").selectExpr(
        "gbfs_station_id as station_id",
        "short_name",
        "coalesce(trip_name, station_name) as display_name",
        "lat",
        "lng",
    )


def _get_latest_entries(parsed_snapshots: DataFrame) -> DataFrame:
    entries = explode_information_entries(parsed_snapshots).withColumnRenamed(
        "fetched_at", "last_refreshed"
    )
    return first_per_key(
        entries, ["gbfs_station_id"], [F.desc("last_refreshed"), F.desc("snapshot_id")]
    )
