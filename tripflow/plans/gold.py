"""Gold layer: the star schema built from silver, and its data quality tests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.lake import Lake
from tripflow.plans.dimensions import (
    DIM_STATION,
    build_dim_date,
    merge_stations,
    rebuild_stations,
)
from tripflow.plans.fact import FACT_TRIPS, load_fact, merge_delivery
from tripflow.plans.quality import DataTest, Models, build_report
from tripflow.plans.silver import read_silver, list_silver_months
from tripflow.schemas import SILVER_TRIP, STATION
from tripflow.sources.parquet import read_parquet
from tripflow.workspace import run_concurrently

GOLD_TESTS = (
    DataTest("unique", "dim_station", "station_id"),
    DataTest("not_null", "dim_station", "station_id"),
    DataTest("unique", "fact_trips", "ride_id"),
    DataTest("not_null", "fact_trips", "ride_id"),
    DataTest(
        "relationships",
        "fact_trips",
        "start_station_id",
        parent=("dim_station", "station_id"),
    ),
    DataTest(
        "relationships",
        "fact_trips",
        "end_station_id",
        parent=("dim_station", "station_id"),
    ),
)

# Repeat the fact table tests against a parent table that isn't derived from the trips themselves.
_FEED_STATIONS = ("station_reference", "short_name")
FEED_TESTS = (
    DataTest("unique", "fact_trips", "ride_id", label="unique_ride_id"),
    DataTest("not_null", "fact_trips", "ride_id", label="not_null_ride_id"),
    DataTest(
        "relationships",
        "fact_trips",
        "start_station_id",
        _FEED_STATIONS,
        label="known_start_station",
    ),
    DataTest(
        "relationships",
        "fact_trips",
        "end_station_id",
        _FEED_STATIONS,
        label="known_end_station",
    ),
)


def read_staged_trips(lake: Lake) -> DataFrame:
    """Read the input trips for gold: the sample file if one is configured, otherwise silver."""
    sample_path = lake.settings.trips_sample
    return (
        read_parquet(lake.spark, sample_path, SILVER_TRIP)
        if sample_path
        else read_silver(lake)
    )


def build_gold(lake: Lake, full_refresh: bool = False) -> Models:
    """Load the fact table and rebuild the station dimension in one commit; register all four models as views."""
    trips = read_staged_trips(lake)
    with lake.gold.transaction() as gold:
        run_concurrently(
            lake.spark,
            lambda: load_fact(gold, trips, full_refresh),
            lambda: rebuild_stations(gold, trips),
        )
    models = {
        "stg_trips": trips,
        "fact_trips": gold.read(FACT_TRIPS),
        "dim_station": gold.read(DIM_STATION).select(STATION.names),
        "dim_date": build_dim_date(lake.spark),
    }
    for name, df in models.items():
        df.createOrReplaceTempView(name)
    return models


def load_each_delivery(lake: Lake) -> None:
    """Replay silver's deliveries in order, running one incremental fact load per delivery."""
    silver = read_silver(lake)
    for month in list_silver_months(lake):
        with lake.gold.transaction() as gold:
            load_fact(gold, silver.filter(F.col("source_month") <= month))


def merge_month(lake: Lake, month: str) -> None:
    """Merge one delivery, including late rows and corrections, into the fact and station tables in one commit."""
    trips = read_silver(lake, month)
    with lake.gold.transaction() as gold:
        run_concurrently(
            lake.spark,
            lambda: merge_delivery(gold, trips, month),
            lambda: merge_stations(gold, trips),
        )


def build_and_test(lake: Lake, full_refresh: bool = False) -> DataFrame:
    """Build gold and report model row counts and test failures. Failed tests do not roll back the build."""
    return build_report(GOLD_TESTS, build_gold(lake, full_refresh))
