"""End-to-end CLI tests of the batch and streaming pipelines, run as a scheduler would run them."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    BASE_EPOCH_SECONDS,
    make_csv_text,
    make_feed_payload,
    rows,
    make_status,
    table,
    trip,
    values,
    make_window_row,
    make_zip,
)
from tripflow.cli import main
from tripflow.plans.fact import FACT_TRIPS
from tripflow.plans.live_store import AVAILABILITY, DAILY_AVAILABILITY
from tripflow.schemas import BRONZE_TRIP
from tripflow.streaming.ridership import get_daily_ridership


@pytest.fixture
def run(spark, lake, monkeypatch, capsys):
    monkeypatch.setenv("TRIPFLOW_LAKE_ROOT", lake.settings.lake_root)
    monkeypatch.setattr("tripflow.cli.build_session", lambda **_: spark)

    def run_command(*args: object, exit_status: int = 0) -> str:
        assert main([str(arg) for arg in args]) == exit_status
        return capsys.readouterr().out

    return run_command


def make_dir_with_file(folder: Path, name: str, content: str | bytes) -> Path:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(
        content if isinstance(content, bytes) else content.encode()
    )
    return folder


def test_batch_pipeline_from_downloads_to_history_panels(run, lake, tmp_path):
    raw_dir = make_dir_with_file(
        Path(lake.path("raw")),
        "202605-rides.zip",
        make_zip([("may.csv", make_csv_text(trip("a")))]),
    )
    make_dir_with_file(
        raw_dir,
        "202606-rides.zip",
        make_zip(
            [("june.csv", make_csv_text(trip("late"), trip(None, "2026-06-02 10:00")))]
        ),
    )
    run("run-month", "--month", "202605")
    run("run-month", "--interval-start", "2026-06-01", exit_status=1)
    assert "|nyc|202605|1|2|1|" in run("check-coverage").replace(" ", "")
    run("merge-month", "202606")
    assert values(lake.gold.read(FACT_TRIPS), "ride_id") == ["a", "late", None]
    assert run("build-gold", "--full-refresh", exit_status=1).count("FAILED") == 1
    assert "Ash St" in run("history-panels")
    assert (
        "|202605|2|" in (report := run("audit", "2026-05-04").replace(" ", ""))
        and "|batch|A|" in report
    )
    assert "/gold/data/fact_trips-" in run("list-unused")
    run("export-sample", tmp_path / "sample.parquet")
    assert "timestamp_ntz" in run("describe", tmp_path / "sample.parquet")
    assert "202605-rides/may.csv" in run(
        "extract-archives", raw_dir, tmp_path / "extracted"
    )


def test_streaming_pipeline_from_saved_payloads_to_live_panels(run, lake, tmp_path):
    status_payload = make_feed_payload(
        make_status("live-a", 0, 0),
        make_status("live-b", 7, -5 * 86_400),
        last_updated=BASE_EPOCH_SECONDS,
    )
    run(
        "publish-status",
        make_dir_with_file(tmp_path / "polls", "1.json", status_payload),
        "--once",
    )
    run("stream", "availability", "--once")
    run("backfill")
    run("roll-up")
    assert rows(lake.live.read(AVAILABILITY)) == [make_window_row("live-a", 0, 0.0)]
    assert rows(lake.live.read(DAILY_AVAILABILITY), "station_id", "window_count") == [
        ("live-b", 1)
    ]
    information_payload = make_feed_payload(
        {"station_id": "live-a", "short_name": "A", "name": "Ash Street"}
    )
    run(
        "refresh-stations",
        make_dir_with_file(tmp_path / "information", "1.json", information_payload),
    )
    assert run("live-panels", "--once").count("Ash Street") == 3
    assert "|1|AshStreet|A|0|1|1|0.1|" in run("chronic-shortage").replace(" ", "")


def test_live_join_and_audits_use_configured_database(run, monkeypatch, lake, tmp_path):
    monkeypatch.setenv(
        "TRIPFLOW_DATABASE_URL", "jdbc:derby:memory:configured;create=true"
    )
    payload = make_feed_payload(
        make_status("live-a", 4, 0, name="Ash Street"), last_updated=BASE_EPOCH_SECONDS
    )
    run(
        "publish-status",
        make_dir_with_file(tmp_path / "answers", "1.json", payload),
        "--once",
    )
    run("stream", "availability", "--once")
    run("refresh-stations", tmp_path / "answers")
    assert "|live-a|NULL|AshStreet|1|" in run("live-stations").replace(" ", "")
    assert "|live|live-a|" in run("audit", "2026-05-04").replace(" ", "")
    assert not Path(lake.path("live")).exists()


def test_month_without_input_fails_and_archive_without_month_is_reported(run, lake):
    raw_dir = make_dir_with_file(
        Path(lake.path("raw")),
        "202605-rides.zip",
        make_zip([("may.csv", make_csv_text(trip("a")))]),
    )
    make_dir_with_file(raw_dir, "rides.zip", make_zip([]))
    report = run("run-month", "--month", "202606", exit_status=1)
    assert "202606 has no trip file" in report and "rides.zip is set aside" in report
    assert "202606 has no readable nyc archive" in run(
        "check-delivery", "202606", exit_status=1
    )
    assert "202605 has no readable jc archive" in run(
        "check-delivery", "202605", exit_status=1
    )
    make_dir_with_file(raw_dir, "JC-202605-rides.zip", make_zip([]))
    assert "202605 is ready" in run("check-delivery", "202605")


def test_query_output_is_not_truncated(run, folders):
    assert len(run("query", "status_readings", folders["odd"]).splitlines()) == 1 + 1500


def test_bronze_trips_in_parquet_can_be_loaded_or_streamed(run, lake, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        table(BRONZE_TRIP, [trip("a"), trip("a"), trip("b")]),
        tmp_path / "inbox" / "1.parquet",
    )
    assert "|nyc|202605|2|" in run("load-silver", tmp_path / "inbox").replace(" ", "")
    run("stream-trips", tmp_path / "inbox", "--once")
    assert values(get_daily_ridership(lake.store("ridership")), "trip_count") == [2]


def test_named_query_writes_all_rows(run, folders, tmp_path):
    run("query", "duration_histogram", folders["odd"], "--output", tmp_path / "result")
    assert pq.read_table(tmp_path / "result").num_rows == 40
