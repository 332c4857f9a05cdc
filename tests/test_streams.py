"""Streams across batches, restarts and crashes. Their results on one backlog are in ``test_queries``."""

import json
import os
import time
from dataclasses import replace
from functools import partial
from itertools import islice
from pathlib import Path
from threading import Event
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    BASE_EPOCH_SECONDS,
    bronze,
    make_df,
    make_timestamp,
    make_messages_df,
    make_feed_payload,
    rows,
    make_status,
    trip,
    values,
    parse_local_time,
    make_window_row,
)
from tests.comparing import assert_matches_sql
from tripflow.filesystem import Location
from tripflow.lake import Lake
from tripflow.plans.live_store import AVAILABILITY
from tripflow.plans.panels import LiveDashboard
from tripflow.queries.crosscheck import load_sql
from tripflow.queries.inputs import Inputs
from tripflow.schemas import AVAILABILITY_WINDOW, BRONZE_TRIP, MESSAGE, STATUS_POLL
from tripflow.sources.feeds import parse_polls, readings, stream_saved_polls
from tripflow.sources.parquet import stream_parquet
from tripflow.sources.topic import FolderTopic, from_kafka_records, to_kafka_records
from tripflow.streaming import alerts, publish, ridership, totals
from tripflow.streaming.jobs import TOPIC_STREAMS
from tripflow.streaming.messages import LATEST_STATUS
from tripflow.streaming.replay import crash_after_first_write, publish_deliveries
from tripflow.workspace import run_concurrently


def publish_messages(lake, first_offset: int, *bodies: dict | str) -> None:
    draft = lake.path("drafts", str(first_offset))
    make_messages_df(lake.spark, bodies, first_offset).write.parquet(draft)
    lake.topic.deliver(Location(lake.spark, draft), str(first_offset))


def test_an_open_window_is_revised_and_a_closed_one_is_final_and_forgotten(lake):
    with TOPIC_STREAMS["availability"](lake).running() as query:
        batches = [
            (
                [
                    make_status("a", 4, 0),
                    make_status("a", 2, 10),
                    make_status("b", 1, 899),
                ],
                3.0,
            ),
            ([make_status("a", 0, 299), make_status("b", 1, 900)], 2.0),
            ([make_status("a", 100, 30), make_status("b", 1, 901)], 2.0),
        ]
        for number, (bodies, mean) in enumerate(batches):
            publish_messages(lake, 10 * number, *bodies)
            query.processAllAvailable()
            assert rows(lake.live.read(AVAILABILITY).filter("station_id = 'a'")) == [
                make_window_row("a", 0, mean)
            ]
        with_input = [
            progress for progress in query.recentProgress if progress.numInputRows
        ]
        assert [progress.stateOperators[0].numRowsTotal for progress in with_input] == [
            2,
            3,
            2,
        ]


@pytest.mark.parametrize(
    ("name", "place", "table"),
    [("availability", "live", AVAILABILITY), ("ledger", "ledger", totals.WINDOW_SUMS)],
)
def test_a_restart_recovers_position_watermark_and_open_windows(
    lake, name, place, table
):
    publish_messages(lake, 0, make_status("a", 1, 0), make_status("a", 4, 900))
    TOPIC_STREAMS[name](lake).drain()
    publish_messages(lake, 10, make_status("a", 100, 1), make_status("a", 2, 901))
    crash_after_first_write(TOPIC_STREAMS[name](lake))
    for _ in range(2):
        TOPIC_STREAMS[name](lake).drain()
        stored = lake.store(place).read(table)
        assert rows(stored, *AVAILABILITY_WINDOW.names) == [
            make_window_row("a", 0, 1.0),
            make_window_row("a", 3, 3.0),
        ]


@pytest.mark.parametrize(
    ("name", "result", "sql"),
    [
        (
            "truck_alerts",
            lambda store: store.read(alerts.TRUCK_ALERTS),
            "rebalancing_stream",
        ),
        (
            "empty_alerts",
            lambda store: store.read(alerts.EMPTY_ALERTS),
            "empty_alerts_stream",
        ),
        (
            "ledger",
            lambda store: totals.aggregate_ledger(store.read(totals.LEDGER)),
            "exactly_once_ledger",
        ),
        ("shortage", totals.shortage_totals, "chronic_shortage_stream"),
        ("latest", lambda store: store.read(LATEST_STATUS), "latest_status_stream"),
    ],
)
def test_batch_boundaries_restarts_and_repeated_batches_change_nothing(
    spark, lake, folders, name, result, sql
):
    inputs = Inputs(spark, folders["odd"])
    lake.live.upsert(AVAILABILITY, inputs.windows())
    third = (
        F.when(F.col("published_at") < make_timestamp(-600), 0)
        .when(F.col("published_at") < make_timestamp(30), 1)
        .otherwise(2)
    )
    for number in publish_deliveries(
        inputs.table("status_messages"), lake.topic, third
    ):
        if number == 1:
            crash_after_first_write(TOPIC_STREAMS[name](lake))
        TOPIC_STREAMS[name](lake).drain()
    stored = result(lake.store(name))
    assert_matches_sql(
        stored,
        folders["odd"],
        f"select {', '.join(stored.columns)} from ({load_sql(sql)})",
    )


def test_a_reader_beside_the_running_stream_sees_only_whole_batches(lake):
    stations = [f"s{number}" for number in range(40)]
    seen = set()
    with TOPIC_STREAMS["availability"](lake).running() as query:
        for batch in range(3):
            publish_messages(
                lake,
                100 * batch,
                *(make_status(station, 2 * batch, batch) for station in stations),
            )
            deadline = time.monotonic() + 120
            while (
                (batch,) * 40 not in seen
                and query.isActive
                and time.monotonic() < deadline
            ):
                seen.add(
                    tuple(values(lake.live.read(AVAILABILITY), "avg_bikes_available"))
                )
    assert seen - {()} == {(mean,) * 40 for mean in range(3)}


def test_the_stream_and_the_dashboard_also_work_on_a_database(spark, lake):
    lake = Lake(
        spark, replace(lake.settings, database_url="jdbc:derby:memory:live;create=true")
    )
    for offset, bikes in enumerate([3, 1]):
        publish_messages(
            lake,
            10 * offset,
            make_status("a", bikes, offset),
            make_status("b", 0, offset),
        )
        TOPIC_STREAMS["availability"](lake).drain()
    assert rows(lake.live.read(AVAILABILITY)) == [
        make_window_row("a", 0, 2.0),
        make_window_row("b", 0, 0.0),
    ]
    assert rows(LiveDashboard(lake).refresh(), "panel", "amount") == [
        ("stations_empty_now", 1.0)
    ]


def test_a_window_that_a_later_reading_fills_no_longer_counts_as_empty(lake):
    for offset, (bikes, empty_windows) in enumerate([(0, 1), (2, 0)]):
        publish_messages(lake, offset, make_status("a", bikes, offset))
        TOPIC_STREAMS["shortage"](lake).drain()
        assert rows(lake.store("shortage").read(totals.SHORTAGE_TOTALS)) == [
            ("a", 1, empty_windows)
        ]


def test_a_restart_adds_no_dead_letter_twice(spark, lake):
    for offset in (0, 10):
        publish_messages(lake, offset, "made up, and not JSON", make_status("a", 1, 0))
        TOPIC_STREAMS["dead_letters"](lake).drain()
    assert values(spark.read.parquet(lake.path("dead_letters")), "topic_offset") == [
        0,
        10,
    ]


def test_a_copy_in_a_later_file_displaces_the_trip_counted_before(spark, lake, store):
    def arrive(*trips: dict) -> list[tuple]:
        bronze(spark, *trips).write.mode("append").parquet(lake.path("inbox"))
        stream = ridership.ridership_stream(
            stream_parquet(spark, lake.path("inbox"), BRONZE_TRIP), store, checkpoint
        )
        crash_after_first_write(stream)
        stream.drain()
        return rows(ridership.get_daily_ridership(store))

    checkpoint = lake.checkpoint("ridership")
    assert arrive(trip("R", "2026-05-04 10:00")) == [
        ("nyc", parse_local_time("2026-05-04").date(), 1, 10)
    ]
    assert arrive(trip("R", "2026-05-03 10:00", 7, source_file="JC.csv")) == [
        ("jc", parse_local_time("2026-05-03").date(), 1, 7)
    ]


def test_publishing_keeps_order_quarantines_the_rest_and_survives_a_crash(
    spark, lake, store
):
    def poll(second: int, *others: dict) -> tuple:
        return (
            100 - second,
            make_timestamp(second),
            make_feed_payload(
                make_status("a", second, 0),
                *others,
                last_updated=BASE_EPOCH_SECONDS + second,
            ),
        )

    for polls in (
        [
            poll(2),
            poll(1, {"name": "no id"}),
            (7, make_timestamp(0), "made-up error page"),
        ],
        [poll(4), poll(3)],
    ):
        make_df(spark, STATUS_POLL, polls).write.mode("append").parquet(
            lake.path("polls")
        )
        arriving = stream_parquet(spark, lake.path("polls"), STATUS_POLL)
        stream = publish.publish_stream(
            arriving, lake.topic, store, lake.checkpoint("publish")
        )
        crash_after_first_write(stream)
        stream.drain()
    published = rows(
        readings(lake.topic.read(spark)),
        "topic_partition",
        "topic_offset",
        "num_bikes_available",
    )
    assert [bikes for _, _, bikes in published] == [1, 2, 3, 4]
    skipped = store.read(publish.SKIPPED_POLLS)
    assert rows(skipped, "poll_id", "reason") == [
        (7, "malformed"),
        (99, "entries_without_id"),
    ]


def test_a_broker_gets_the_id_as_key_and_exactly_six_fields_as_value(spark):
    answer = make_feed_payload(
        {"station_id": "ü", "num_bikes_available": 2, "is_renting": True, "other": 1},
        last_updated=5,
    )
    records = to_kafka_records(
        publish.polls_to_messages(
            parse_polls(make_df(spark, STATUS_POLL, [(1, make_timestamp(0), answer)]))
        )
    )
    ((key, value),) = rows(records, "key", "value")
    absent = dict.fromkeys(["num_docks_available", "is_renting", "last_reported"])
    assert key == "ü".encode()
    assert json.loads(value) == {
        "station_id": "ü",
        "num_bikes_available": 2,
        **absent,
        "fetched_at": 5,
    }

    received = records.selectExpr(
        "*", "'topic' as topic", "0 as partition", "0L as offset", "now() as timestamp"
    )
    assert from_kafka_records(received).dtypes == make_df(spark, MESSAGE, []).dtypes


def test_a_stream_has_a_session_of_its_own_with_the_same_options(
    spark, lake, configure
):
    configure("spark.sql.files.maxPartitionBytes", "77m")
    before = spark.conf.getAll
    stream = TOPIC_STREAMS["availability"](lake)
    assert (
        stream.rows.sparkSession is not spark
        and stream.rows.sparkSession.conf.getAll == before
    )
    stream.drain()
    assert spark.conf.getAll == before


def test_a_file_dated_a_month_back_is_still_read(spark, lake, store, tmp_path):
    trips = tmp_path / "trips"
    polls = tmp_path / "polls"
    trips.mkdir(), polls.mkdir()
    for number, days_back in enumerate([0, 30, 0]):
        pq.write_table(
            bronze(spark, trip(str(number))).toArrow(), trips / f"{number}.parquet"
        )
        (polls / f"{number}.json").write_text(
            make_feed_payload(
                make_status("a", number, 0), last_updated=BASE_EPOCH_SECONDS
            )
        )
        for file in tmp_path.glob(f"*/{number}.*"):
            os.utime(file, (time.time() - days_back * 86_400,) * 2)
        arriving = stream_parquet(spark, str(trips), BRONZE_TRIP)
        ridership.ridership_stream(arriving, store, lake.checkpoint("trips")).drain()
        saved = stream_saved_polls(spark, str(polls))
        publish.publish_stream(
            saved, lake.topic, lake.store("skipped"), lake.checkpoint("polls")
        ).drain()
    assert values(ridership.get_daily_ridership(store), "trip_count") == [3]
    assert values(readings(lake.topic.read(spark)), "num_bikes_available") == [0, 1, 2]


@pytest.mark.parametrize("job", [totals.ledger_stream, totals.shortage_stream])
def test_a_new_checkpoint_counts_only_what_is_not_covered_yet(lake, store, job):
    for run, offsets in enumerate([[0, 70, 3], [2, 69, 71]]):
        for offset in offsets:
            publish_messages(lake, offset, make_status("a", offset, 0))
        job(lake.topic.stream(lake.spark), store, lake.checkpoint(f"run {run}")).drain()
    assert rows(store.read(totals.WINDOW_SUMS), "usable_count", "bike_sum") == [
        (6, 215)
    ]
    summaries = rows(totals.aggregate_ledger(store.read(totals.LEDGER))) + rows(
        store.read(totals.SHORTAGE_TOTALS)
    )
    assert summaries in ([(0, 0, 71, 6, 6, 215)], [("a", 1, 0)])


def test_a_batch_writes_no_more_rows_as_the_day_and_the_month_fill_up(spark, lake):
    def readings_of(batch: int):
        counts = enumerate([9, 0, 9, 0])
        bodies = [
            make_status(station, bikes, 3600 * batch + 30 * poll)
            for poll, bikes in counts
            for station in "ab"
        ]
        return make_messages_df(spark, bodies, 3600 * batch)

    def trips_of(batch: int):
        return bronze(
            spark, trip("again"), *(trip(f"{batch}-{number}") for number in range(5))
        )

    def rows_written(job, batch_of) -> list[int]:
        store, written = lake.store(job.__name__), []
        for batch in range(20):
            stream = job(batch_of(batch).coalesce(1), store, "unused")
            before = set(Path(store.root).rglob("*.parquet"))
            stream.sink(stream.rows, batch)
            added = set(Path(store.root).rglob("*.parquet")) - before
            written.append(sum(pq.read_metadata(file).num_rows for file in added))
        return written

    jobs = dict.fromkeys(
        [totals.shortage_stream, alerts.truck_alert_stream, alerts.empty_alert_stream],
        readings_of,
    )
    steps = (
        partial(rows_written, *case)
        for case in (jobs | {ridership.ridership_stream: trips_of}).items()
    )
    for written in run_concurrently(spark, *steps):
        assert 0 < max(written[10:]) <= max(written[:3])


def test_the_panels_refresh_several_times_during_one_slow_batch(lake):
    def slowly(batch, _) -> None:
        with lake.live.transaction() as change:
            change.upsert(AVAILABILITY, batch)
            written.set()
            released.wait(300)

    written = Event()
    released = Event()
    dashboard = LiveDashboard(lake, interval_seconds=0.1)
    lake.live.upsert(
        AVAILABILITY,
        make_df(lake.spark, AVAILABILITY_WINDOW, [make_window_row("a", 0, 0.0)]),
    )
    publish_messages(lake, 0, *(make_status(station, 0, 300) for station in "abc"))
    with replace(TOPIC_STREAMS["availability"](lake), sink=slowly).running() as query:
        assert written.wait(300)
        during = [
            values(panels, "amount")
            for panels in islice(dashboard.refreshes(released), 3)
        ]
        released.set()
        query.processAllAvailable()
    assert during == [[1.0]] * 3 and values(dashboard.refresh(), "amount") == [3.0]


def test_a_folder_topic_refuses_an_object_store():
    with pytest.raises(ValueError, match="half a batch"):
        FolderTopic("s3a://example/topic").deliver(
            Mock(qualified=lambda: "s3a://example/draft"), "1"
        )
