from pathlib import Path
from urllib.parse import unquote

import pytest

from tests.builders import (
    make_df,
    make_timestamp,
    make_messages_df,
    make_feed_payload,
    rows,
    make_status,
    make_window_row,
)
from tripflow.plans.live_store import (
    AVAILABILITY,
    DAILY_AVAILABILITY,
    backfill,
    roll_up,
)
from tripflow.plans.panels import LiveDashboard
from tripflow.plans.station_reference import (
    LIVE_STATION_VERSIONS,
    REJECTED_SNAPSHOTS,
    STATION_REFERENCE,
    extend_station_history,
    refresh_station_reference,
)
from tripflow.schemas import AVAILABILITY_WINDOW, INFORMATION_SNAPSHOT
from tripflow.sources.feeds import readings

HOUR, DAY = 12, 288


def windows(spark, *window_specs: tuple):
    return make_df(
        spark,
        AVAILABILITY_WINDOW,
        [make_window_row(*fields) for fields in window_specs],
    )


def make_information_snapshots_df(
    spark, names_by_second: dict[int, dict[str | None, str | None]]
):
    def make_payload(names: dict) -> str:
        return make_feed_payload(
            *(
                {"station_id": station_id, "name": name}
                for station_id, name in names.items()
            )
        )

    snapshot_rows = [
        (second, make_timestamp(second), make_payload(names))
        for second, names in names_by_second.items()
    ]
    return make_df(spark, INFORMATION_SNAPSHOT, snapshot_rows)


def test_station_refresh_upserts_only_newer_entries_and_never_deletes(spark, lake):
    refresh_station_reference(
        lake,
        make_information_snapshots_df(
            spark, {10: {"left": "Left", "renamed": "Old", "current": "Current"}}
        ),
    )
    second_batch = {
        5: {"current": "Stale"},
        20: {"renamed": None},
        30: {"left": "Rejected", None: "No id"},
    }
    refresh_station_reference(lake, make_information_snapshots_df(spark, second_batch))
    assert rows(
        lake.stations.read(STATION_REFERENCE),
        "gbfs_station_id",
        "station_name",
        "last_refreshed",
    ) == [
        ("current", "Current", make_timestamp(10)),
        ("left", "Left", make_timestamp(10)),
        ("renamed", None, make_timestamp(20)),
    ]
    rejected_df = lake.store(REJECTED_SNAPSHOTS.name).read(REJECTED_SNAPSHOTS)
    assert rows(rejected_df, "snapshot_id", "reason") == [(30, "entry_without_id")]


def test_later_snapshots_extend_station_history(spark, store):
    for names in ({1: "Ash", 2: "Elm"}, {3: "Elm", 4: "Ash"}, {3: "Elm", 4: "Ash"}):
        extend_station_history(
            store,
            make_information_snapshots_df(
                spark, {second: {"a": name} for second, name in names.items()}
            ),
        )
    assert rows(
        store.read(LIVE_STATION_VERSIONS),
        "version_no",
        "station_name",
        "valid_from",
        "valid_to",
    ) == [
        (1, "Ash", make_timestamp(1), make_timestamp(2)),
        (2, "Elm", make_timestamp(2), make_timestamp(4)),
        (3, "Ash", make_timestamp(4), None),
    ]


@pytest.mark.parametrize(
    "calls", [[[0, 1, 2, 3]], [[0, 3], [2], [1]], [[2], [3], [1, 0]]]
)
def test_tied_and_late_snapshots_produce_same_tables_regardless_of_batching(
    spark, lake, store, calls
):
    snapshot_specs = [
        (1, 0, "A"),
        (2, 10**7, "B"),
        (3, 2 * 10**7, "Outvoted"),
        (4, 2 * 10**7, "A"),
    ]
    snapshot_rows = [
        (
            snapshot_id,
            make_timestamp(fetched_at),
            make_feed_payload({"station_id": "a", "name": name}),
        )
        for snapshot_id, fetched_at, name in snapshot_specs
    ]
    for batch_indexes in calls:
        snapshots_df = make_df(
            spark,
            INFORMATION_SNAPSHOT,
            [snapshot_rows[index] for index in batch_indexes],
        )
        refresh_station_reference(lake, snapshots_df)
        extend_station_history(store, snapshots_df)
    assert rows(lake.stations.read(STATION_REFERENCE)) == [
        ("a", None, "A", make_timestamp(2 * 10**7))
    ]
    assert rows(store.read(LIVE_STATION_VERSIONS), "version_no", "station_name") == [
        (1, "A"),
        (2, "B"),
        (3, "A"),
    ]


def test_upsert_rewrites_only_recent_hours_and_can_still_update_old_windows(
    spark, store
):
    expected = dict.fromkeys(range(200), 1.0)
    store.upsert(
        AVAILABILITY,
        windows(spark, *(("a", index, mean) for index, mean in expected.items())),
    )

    def upsert_and_count_written_rows(updates: dict[int, float]) -> int:
        expected.update(updates)
        files_before = set(store.read(AVAILABILITY).inputFiles())
        store.upsert(
            AVAILABILITY,
            windows(spark, *(("a", index, mean) for index, mean in updates.items())),
        )
        assert rows(store.read(AVAILABILITY)) == [
            make_window_row("a", *fields) for fields in sorted(expected.items())
        ]
        return spark.read.parquet(
            *map(unquote, set(store.read(AVAILABILITY).inputFiles()) - files_before)
        ).count()

    written_row_counts = [
        upsert_and_count_written_rows(dict.fromkeys(range(start - 2, start + 6), start))
        for start in range(200, 230, 6)
    ]
    assert written_row_counts[0] == 206
    assert max(written_row_counts[1:]) <= 2 * HOUR + 6
    for old_index in (216, 215, 192, 191, 0):
        upsert_and_count_written_rows({old_index: -1.0})


def test_backfill_reports_stored_rows_and_is_idempotent(spark, store):
    store.upsert(
        AVAILABILITY, windows(spark, ("a", -DAY, 1.0), ("a", 0, 2.0), ("a", 1, 3.0))
    )
    readings_df = readings(
        make_messages_df(spark, [make_status("a", None, 0), make_status("a", 4, 600)])
    )
    report = backfill(store, readings_df).toArrow()
    assert rows(report) == [
        (*make_window_row("a", -DAY, 1.0), "kept", None),
        (*make_window_row("a", 0, None), "replaced", 2.0),
        (*make_window_row("a", 1, 3.0), "kept", None),
        (*make_window_row("a", 2, 4.0), "inserted", None),
    ]
    backfill(store, readings_df)
    assert rows(store.read(AVAILABILITY)) == rows(report, *AVAILABILITY_WINDOW.names)


def test_rollup_moves_old_windows_into_daily_summaries_and_merges_late_arrivals(
    spark, store
):
    old_windows = [
        ("a", -2 * DAY - 1, 0.0),
        ("a", -2 * DAY - 2, None),
        ("a", -3 * DAY, 3.0),
    ]
    store.upsert(
        AVAILABILITY,
        windows(spark, *old_windows, ("a", -2 * DAY, 1.0), ("a", DAY - 1, 1.0)),
    )
    roll_up(store)
    roll_up(store)
    assert rows(store.read(AVAILABILITY)) == [
        make_window_row("a", -2 * DAY, 1.0),
        make_window_row("a", DAY - 1, 1.0),
    ]
    assert [summary[2:] for summary in rows(store.read(DAILY_AVAILABILITY))] == [
        (3, 2, 1, 1.5, 0.0, 3.0)
    ]

    store.upsert(AVAILABILITY, windows(spark, ("a", -2 * DAY - 9, 6.0)))
    roll_up(store)
    assert [summary[2:] for summary in rows(store.read(DAILY_AVAILABILITY))] == [
        (4, 3, 1, 3.0, 0.0, 6.0)
    ]


def test_live_panels_are_unaffected_by_rollup_and_uncommitted_writes(spark, lake):
    refresh_station_reference(
        lake, make_information_snapshots_df(spark, {0: {"a": "Ash"}})
    )
    lake.live.upsert(
        AVAILABILITY, windows(spark, *(("a", -days * DAY, 0.0) for days in range(6)))
    )
    dashboard = LiveDashboard(lake)
    initial_rows = rows(dashboard.refresh())
    assert (
        "chronic_shortage",
        1,
        "Ash",
        None,
        0.5,
        "2026-11-02 07:00:00 PM EST",
    ) in initial_rows

    roll_up(lake.live)
    with lake.live.transaction() as transaction:
        transaction.upsert(AVAILABILITY, windows(spark, ("a", 1, 9.0)))
        assert rows(dashboard.refresh()) == initial_rows
    assert (
        "highest_availability_now",
        1,
        "Ash",
        None,
        9.0,
        "2026-11-02 07:05:00 PM EST",
    ) in rows(dashboard.refresh())


def test_dashboard_refresh_reads_only_latest_and_changed_partitions(spark, lake):
    def get_hours_empty() -> float:
        return (
            LiveDashboard(lake)
            .refresh()
            .filter("panel = 'chronic_shortage'")
            .first()
            .amount
        )

    refresh_station_reference(
        lake, make_information_snapshots_df(spark, {0: {"a": "Ash"}})
    )
    empty_station_windows = (
        ("a", -day * DAY + index, 0.0) for day in range(3) for index in range(HOUR)
    )
    lake.live.upsert(AVAILABILITY, windows(spark, *empty_station_windows))
    assert get_hours_empty() == 3
    # Corrupt the oldest day's partition so that any attempt to read it fails.
    oldest_partition = lake.live.snapshot().partitions(AVAILABILITY)[0]
    assert [
        file.write_text("x" * 99)
        for file in Path(lake.live.data_folder).glob(
            f"*/part={oldest_partition}/*.parquet"
        )
    ]
    lake.live.upsert(
        AVAILABILITY,
        windows(spark, *(("a", -DAY + index, 2.0) for index in range(HOUR // 2))),
    )
    assert get_hours_empty() == 2.5
