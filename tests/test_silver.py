from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import bronze, rows, trip, values, parse_local_time
from tripflow.lake import Lake
from tripflow.plans.gold import build_gold
from tripflow.plans.silver import (
    clean_trips,
    export_sample,
    load_silver,
    count_trips_by_partition,
    read_silver,
    list_silver_months,
)
from tripflow.queries.inputs import Inputs
from tripflow.schemas import SILVER_TRIP


def read_partition_bytes(lake, partition: str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes()
        for path in Path(lake.silver, partition).glob("*.parquet")
    }


def test_clean_trips_keeps_only_positive_durations(spark):
    invalid_trips = [
        trip("a", started_at=None),
        trip("b", ended_at=None),
        trip("c", minutes=-1),
        trip("d", minutes=0),
    ]
    assert values(
        clean_trips(bronze(spark, *invalid_trips, trip("kept", minutes=0.01))),
        "ride_id",
    ) == ["kept"]


def test_deduplication_keeps_earliest_valid_record_per_ride_and_source_month(spark):
    duplicates = [
        trip("R", "2026-05-04 10:15"),
        trip("R", "2026-05-04 10:00"),
        trip("R", "2026-05-04 09:00", minutes=0),
    ]
    other_trips = [
        trip("R", "2026-05-04 11:00", source_month="202606"),
        trip(None),
        trip(None, "2026-05-09 08:00"),
    ]
    assert rows(
        clean_trips(bronze(spark, *duplicates, *other_trips)),
        "ride_id",
        "source_month",
        "started_at",
    ) == [
        ("R", "202605", parse_local_time("2026-05-04 10:00")),
        ("R", "202606", parse_local_time("2026-05-04 11:00")),
        (None, "202605", parse_local_time("2026-05-04 10:00")),
    ]


def test_region_uses_case_sensitive_match_anywhere_in_source_path(spark):
    regions = {
        "JC-202605.csv": "jc",
        "JC/rides.csv": "jc",
        "jc-202605.csv": "nyc",
        "rides.csv": "nyc",
    }
    trips_df = bronze(spark, *(trip(path, source_file=path) for path in regions))
    assert dict(rows(clean_trips(trips_df), "ride_id", "region")) == regions


def test_clean_trips_single_column_projection_matches_full_result(spark, folders):
    trips_df = Inputs(spark, folders["odd"]).table("trips_bronze")
    full_result = clean_trips(trips_df).toArrow()
    for name in SILVER_TRIP.names:
        assert rows(clean_trips(trips_df, [name])) == rows(full_result, name), name


def test_late_arriving_trips_do_not_overwrite_previous_month_partition(spark, lake):
    trips_df = bronze(
        spark,
        trip("may"),
        trip("leaked", source_month="202606"),
        trip("june", "2026-06-02 10:00"),
    )
    load_silver(lake, trips_df, "202605")
    may_files = read_partition_bytes(lake, "region=nyc/source_month=202605")
    for _ in range(2):
        load_silver(lake, trips_df, "202606")
    assert (
        may_files
        and read_partition_bytes(lake, "region=nyc/source_month=202605") == may_files
    )
    assert rows(read_silver(lake)) == rows(clean_trips(trips_df))
    assert list_silver_months(lake) == ["202605", "202606"]


def test_rerun_overwrites_only_partitions_present_in_input(spark, lake):
    load_silver(
        lake, bronze(spark, trip("stale"), trip("over the river", source_file="JC.csv"))
    )
    jc_files = read_partition_bytes(lake, "region=jc/source_month=202605")
    load_silver(lake, bronze(spark, trip("corrected")), "202605")
    assert values(read_silver(lake), "ride_id") == ["corrected", "over the river"]
    assert read_partition_bytes(lake, "region=jc/source_month=202605") == jc_files


def test_load_silver_rejects_malformed_month(spark, lake):
    with pytest.raises(ValueError, match="YYYYMM"):
        load_silver(lake, bronze(spark, trip("R")), "May")


def test_export_sample_writes_single_file_usable_as_gold_input(spark, lake, tmp_path):
    load_silver(
        lake, bronze(spark, *map(trip, "abcde"), trip("f", source_file="JC.csv"))
    )
    path = str(tmp_path / "sample.parquet")
    sample_df = export_sample(lake, path, rows_each=3)
    assert rows(count_trips_by_partition(sample_df)) == [
        ("jc", "202605", 1),
        ("nyc", "202605", 3),
    ]
    assert pq.ParquetFile(path).schema.names == SILVER_TRIP.names

    ci_lake = Lake(
        spark, replace(lake.settings, lake_root=str(tmp_path / "ci"), trips_sample=path)
    )
    assert values(build_gold(ci_lake)["fact_trips"], "ride_id") == values(
        sample_df, "ride_id"
    )
    assert export_sample(lake, path).count() == 6
