"""Audits of the trip data and of the bridge table between trips and the live feed."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.plans.dimensions import (
    DIM_STATION,
    OBSERVATION_COLUMNS,
    build_station_states,
)
from tripflow.plans.fact import simulate_incremental_loads
from tripflow.plans.gold import FEED_TESTS, load_each_delivery
from tripflow.plans.lake_reports import audit_lake, summarize_audits
from tripflow.plans.quality import find_failing_values
from tripflow.plans.silver import RIDE_KEY, read_silver
from tripflow.plans.station_reference import get_latest_feed_stations
from tripflow.queries.history import MAY_DIP_RANGE, MAY_DIP_DAYS
from tripflow.queries.inputs import Inputs
from tripflow.reports import audits, bridge
from tripflow.workspace import materialize, run_concurrently


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type, nulls and distinct values of every bronze column, per region."""
    return audits.profile_columns(Inputs(spark, data_dir).table("trips_bronze"))


def cleaning_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source file's row counts: rows retained in silver and rows dropped, by reason."""
    return audits.cleaning_reconciliation(Inputs(spark, data_dir).table("trips_bronze"))


def misfiled_region_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the region derived from each file's name against the start stations of its trips."""
    return audits.misfiled_regions(Inputs(spark, data_dir).table("trips_bronze"))


def silver_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which calendar months are present in the stored silver table."""
    return audits.silver_coverage(
        read_silver(Inputs(spark, data_dir).lake_with_silver())
    )


def gold_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips per month that are present in or missing from the incrementally loaded fact table."""
    silver = materialize(
        Inputs(spark, data_dir).silver(*RIDE_KEY, "region", "trip_month"), "rides"
    )
    return audits.gold_coverage(silver, simulate_incremental_loads(silver))


def data_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that fail the fact table's data tests, using the feed stations as the parent table."""
    inputs = Inputs(spark, data_dir)
    fact = inputs.fact("ride_id", "start_station_id", "end_station_id")
    return find_failing_values(
        FEED_TESTS, {"fact_trips": fact, "station_reference": inputs.bridge()}
    )


def station_position_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far trip coordinates deviate from each station's latest position."""
    return audits.position_jitter(Inputs(spark, data_dir).silver(*OBSERVATION_COLUMNS))


def station_id_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ten station ids each from the live feed and the trip data to compare their formats."""
    inputs = Inputs(spark, data_dir)
    return bridge.sample_station_ids(inputs.windows(), inputs.station_ids())


def bridge_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many trip stations match the live feed, directly by id and through short codes."""
    inputs = Inputs(spark, data_dir)
    return bridge.match_rate(inputs.station_ids(), inputs.windows(), inputs.bridge())


def unbridged_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stations that can't be matched through the bridge table, with the type of mismatch."""
    inputs = Inputs(spark, data_dir)
    return bridge.find_unmatched_stations(
        inputs.stations(), inputs.windows(), inputs.bridge()
    )


def bridge_repair_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most likely feed station for each trip station with no match in the bridge table."""
    inputs = Inputs(spark, data_dir)
    return bridge.find_repair_candidates(
        inputs.stations(),
        get_latest_feed_stations(inputs.payloads("station_info_snapshots")),
    )


def lake_audit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a complete lake, audit it using only its stored tables, and return the metrics of all six audits."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.lake_with_silver()
    lake.gold.replace(DIM_STATION, build_station_states(read_silver(lake)))
    run_concurrently(
        spark, lambda: load_each_delivery(lake), lambda: inputs.load_live_tables(lake)
    )
    return summarize_audits(audit_lake(lake, MAY_DIP_DAYS, MAY_DIP_RANGE))
