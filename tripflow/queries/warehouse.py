"""Queries that build and maintain the star schema and station bridge tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.lake import Lake
from tripflow.plans import dimensions, fact, gold, station_reference
from tripflow.plans.silver import (
    RIDE_KEY,
    export_sample,
    read_silver,
    list_silver_months,
)
from tripflow.queries.inputs import Inputs
from tripflow.schemas import STATION


def fact_trips_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the entire trip fact table from silver."""
    lake = Inputs(spark, data_dir).lake_with_silver()
    with lake.gold.transaction() as txn:
        fact.load_fact(txn, read_silver(lake), full_refresh=True)
    return lake.gold.read(fact.FACT_TRIPS)


def fact_trips_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table incrementally per delivery, taking only months after the latest one loaded."""
    lake = Inputs(spark, data_dir).lake_with_silver()
    gold.load_each_delivery(lake)
    return lake.gold.read(fact.FACT_TRIPS)


def fact_trips_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each delivery into the fact table by ride id to capture late-arriving rows and corrections."""
    lake = Inputs(spark, data_dir).lake_with_silver()
    silver = read_silver(lake)
    for month in list_silver_months(lake):
        with lake.gold.transaction() as txn:
            fact.merge_delivery(txn, silver, month)
    return lake.gold.read(fact.FACT_TRIPS)


def gold_build_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four gold models from scratch and run their six data tests."""
    return gold.build_and_test(
        Inputs(spark, data_dir).lake_with_silver(), full_refresh=True
    )


def gold_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the silver sample, then build and test gold from that file alone, as CI would."""
    lake = Inputs(spark, data_dir).lake_with_silver()
    sample_path = lake.path("samples", "trips.parquet")
    export_sample(lake, sample_path)
    return gold.build_and_test(Lake.scratch(spark, trips_sample=sample_path))


def dim_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest known name and position."""
    return Inputs(spark, data_dir).stations()


def dim_station_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the station dimension incrementally by merging one delivery at a time."""
    lake = Inputs(spark, data_dir).lake_with_silver()
    silver = read_silver(lake)
    for month in list_silver_months(lake):
        with lake.gold.transaction() as txn:
            dimensions.merge_stations(
                txn, silver.filter(F.col("source_month") == month)
            )
    return lake.gold.read(dimensions.DIM_STATION).select(
        *STATION.names, "first_seen", "last_seen"
    )


def dim_station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the version history of each station's name and position, derived from trips."""
    store = Lake.scratch(spark).gold
    silver = Inputs(spark, data_dir).silver(*dimensions.OBSERVATION_COLUMNS)
    store.replace(
        dimensions.STATION_VERSIONS, dimensions.build_station_versions(silver)
    )
    return store.read(dimensions.STATION_VERSIONS)


def trips_station_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip with the point-in-time version and name of its start and end stations."""
    silver = Inputs(spark, data_dir).silver(*RIDE_KEY, *dimensions.OBSERVATION_COLUMNS)
    trips = dimensions.with_station_versions(silver)
    return trips.select(
        "source_month",
        "ride_id",
        "start_version_no",
        "start_name",
        "end_version_no",
        "end_name",
    )


def station_reference_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert station information snapshots into the bridge table that maps live ids to short codes."""
    lake = Lake.scratch(spark)
    station_reference.refresh_station_reference(
        lake, Inputs(spark, data_dir).payloads("station_info_snapshots")
    )
    return lake.stations.read(station_reference.STATION_REFERENCE)


def station_reference_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the version history of each live station's short code, name and position."""
    store = Lake.scratch(spark).store("station_history")
    station_reference.extend_station_history(
        store, Inputs(spark, data_dir).payloads("station_info_snapshots")
    )
    return store.read(station_reference.LIVE_STATION_VERSIONS)
