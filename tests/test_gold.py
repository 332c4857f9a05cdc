from datetime import date

import pytest

from tests.builders import (
    bronze,
    make_csv_text,
    make_df,
    rows,
    trip,
    values,
    parse_local_time,
    make_zip,
)
from tripflow.plans import monthly
from tripflow.plans.bronze import save_archives
from tripflow.plans.dimensions import DIM_STATION, dim_station, build_station_versions
from tripflow.plans.fact import FACT_TRIPS, TRIPS_WITHOUT_ID
from tripflow.plans.gold import build_gold, merge_month
from tripflow.plans.panels import refresh_history
from tripflow.plans.quality import DataTest, build_report
from tripflow.plans.silver import clean_trips, load_silver
from tripflow.schemas import ARCHIVE, STATION

JUNE = "2026-06-02 10:00"
JULY = "2026-07-02 10:00"


def deliver(lake, *trips: dict) -> list[tuple]:
    """Load a batch of trips into silver and gold; return the fact table's (ride_id, trip_month) rows."""
    load_silver(lake, bronze(lake.spark, *trips))
    return rows(build_gold(lake)["fact_trips"], "ride_id", "trip_month")


def test_incremental_load_upserts_by_ride_id_and_skips_late_rows_until_full_refresh(
    lake,
):
    deliver(lake, trip("stays"), trip("moves"))
    fact_rows = deliver(lake, trip("moves", JUNE), trip("late", source_month="202606"))
    assert fact_rows == [("moves", "202606"), ("stays", "202605")]
    assert rows(build_gold(lake)["fact_trips"], "ride_id", "trip_month") == fact_rows
    assert values(build_gold(lake, full_refresh=True)["fact_trips"], "ride_id") == [
        "late",
        "moves",
        "moves",
        "stays",
    ]


def test_future_dated_trip_makes_incremental_load_skip_the_rest_of_its_month(lake):
    deliver(lake, trip("ahead", JUNE, source_month="202605"))
    assert deliver(lake, trip("shut out", JUNE), trip("july", JULY)) == [
        ("ahead", "202606"),
        ("july", "202607"),
    ]


def test_models_can_be_queried_by_name(spark, lake):
    deliver(lake, trip("R"))
    star_join_sql = """select station_name, is_weekend from stg_trips join fact_trips using (ride_id, start_station_id)
        join dim_station on station_id = start_station_id join dim_date on date_key = start_date_key"""
    assert rows(spark.sql(star_join_sql)) == [("Ash St", False)]


def test_merge_applies_late_rows_and_corrections_but_keeps_latest_station_name(
    spark, lake
):
    late_trip = trip(
        "late", "2026-04-01 10:00", source_month="202606", start_station_name="Old name"
    )
    corrected_trip = trip("corrected", JUNE, start_station_id=None)
    load_silver(
        lake, bronze(spark, trip("corrected"), trip(None), corrected_trip, late_trip)
    )
    for month in ("202605", "202606", "202606"):
        merge_month(lake, month)
    assert rows(lake.gold.read(FACT_TRIPS), "ride_id", "trip_month") == [
        ("corrected", "202606"),
        ("late", "202604"),
    ]
    assert values(lake.gold.read(TRIPS_WITHOUT_ID), "source_month") == ["202605"]
    assert rows(lake.gold.read(DIM_STATION), "station_name", "first_seen") == [
        ("Ash St", parse_local_time("2026-04-01 10:00")),
        ("Birch St", parse_local_time("2026-04-01 10:10")),
    ]


def test_dim_station_uses_latest_non_null_value_per_attribute(spark):
    latest_fields = {"start": JULY, "start_station_name": None, "start_lng": None}
    trips = [
        trip("a"),
        trip("b", JUNE, start_station_name="Renamed"),
        trip("c", start_lat=0.0, **latest_fields),
    ]
    stations_df = dim_station(
        clean_trips(bronze(spark, *trips, trip("d", start_lat=-1.0, **latest_fields)))
    )
    assert rows(stations_df, *STATION.names) == [
        ("A", "Renamed", 0.0, -74.0),
        ("B", "Birch St", 40.71, -74.01),
    ]


def test_station_versions_ignore_minority_spellings_but_track_reverted_names(spark):
    names_by_day = {1: ["Ash"], 2: ["Ash", "Ash", "ash"], 5: ["Elm"], 9: ["Ash"]}
    trips = [
        trip(
            f"{day}-{index}",
            f"2026-05-0{day} 10:00",
            start_station_name=name,
            end_station_id=None,
        )
        for day, spellings in names_by_day.items()
        for index, name in enumerate(spellings)
    ]
    versions_df = build_station_versions(clean_trips(bronze(spark, *trips)))
    assert rows(
        versions_df, "version_no", "station_name", "valid_from", "valid_to"
    ) == [
        (1, "Ash", date(2026, 5, 1), date(2026, 5, 5)),
        (2, "Elm", date(2026, 5, 5), date(2026, 5, 9)),
        (3, "Ash", date(2026, 5, 9), None),
    ]


def test_report_counts_failures_for_each_data_test_type(spark):
    models = {
        "child": make_df(
            spark, "id string", [("a",)] * 2 + [("b",)] * 3 + [(None,)] * 4
        ),
        "parent": make_df(spark, "id string", [("a",), (None,)]),
    }
    tests = [
        DataTest("unique", "child", "id"),
        DataTest("unique", "parent", "id"),
        DataTest("not_null", "child", "id"),
        DataTest("relationships", "child", "id", parent=("parent", "id")),
    ]
    assert rows(build_report(tests, models)) == [
        ("child", "model", 9, True),
        ("not_null_child_id", "test", 4, False),
        ("parent", "model", 2, True),
        ("relationships_child_id", "test", 3, False),
        ("unique_child_id", "test", 2, False),
        ("unique_parent_id", "test", 0, True),
    ]


@pytest.mark.parametrize("kind", ["sorted", "relationships"])
def test_rejects_unknown_or_incomplete_data_test(kind):
    with pytest.raises(ValueError):
        DataTest(kind, "child", "id")


def test_history_panels_are_recomputed_only_when_gold_changes(lake):
    deliver(lake, trip("a"))
    initial_panels_df = refresh_history(lake)
    assert refresh_history(lake).inputFiles() == initial_panels_df.inputFiles()
    deliver(lake, trip("b", JUNE))
    assert ("member_casual_split", "member", 1) in rows(initial_panels_df)
    assert ("member_casual_split", "member", 2) in rows(refresh_history(lake))


def test_interrupted_monthly_run_resumes_on_rerun(spark, lake, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    content = make_zip(
        [("rides.csv", make_csv_text(trip("a"), trip("a"), trip(None)) + "rejected\n")]
    )
    archives_df = save_archives(
        make_df(spark, ARCHIVE, [("may.zip", "202605", content)]), lake.path("raw")
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("tripflow.plans.gold.rebuild_stations", raise_interrupted)
        monthly.run_month(lake, archives_df, "202605")
    assert rows(lake.gold.read(FACT_TRIPS)) == rows(monthly.read_run_log(lake)) == []
    for _ in range(2):
        monthly.run_month(lake, archives_df, interval_start=date(2026, 5, 1))
        assert rows(monthly.read_run_log(lake)) == [("202605", 1, 3, 2, 2, 2, 1)]
