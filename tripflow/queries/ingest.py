"""Ingestion jobs that load downloaded archives and CSV files into bronze and silver."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.lake import Lake
from tripflow.plans import bronze, delivery, monthly, silver
from tripflow.plans.months import list_source_months
from tripflow.queries.inputs import Inputs
from tripflow.reports import audits
from tripflow.schemas import TRIP
from tripflow.sources.csv_files import (
    ParsedCsv,
    csv_files_from_table,
    restore_csv_files,
)
from tripflow.workspace import run_concurrently


def monthly_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline for each month, from archive ingestion to gold and the data tests; return the run log."""
    lake = Lake.scratch(spark)
    archives = _save_input_archives(lake, data_dir)
    for month in list_source_months(archives):
        monthly.run_month(lake, archives, month)
    return monthly.read_run_log(lake)


def monthly_delivery_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the archives and trip files received per month and region, and whether the month is ready to load."""
    lake = Lake.scratch(spark)
    return delivery.check_deliveries(lake, _save_input_archives(lake, data_dir))


def archive_ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the archives' CSV files into their month's bronze directory; return a file manifest."""
    lake = Lake.scratch(spark)
    return bronze.land_trip_files(lake, _save_input_archives(lake, data_dir))


def archive_extract_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every zip under the raw directory into its own directory; return a file manifest."""
    lake = Lake.scratch(spark)
    _save_input_archives(lake, data_dir)
    return bronze.extract_tree(lake, lake.path("raw"), lake.path("extracted"))


def csv_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read trip files with reordered, missing or extra columns into one typed table."""
    lake = Lake.scratch(spark)
    parsed = _parse_input_csv_files(lake, data_dir)
    bronze.quarantine_rejected_lines(lake, parsed)
    return parsed.accepted


def csv_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trip files, clean them and return the written silver table."""
    lake = Lake.scratch(spark)
    parsed = _parse_input_csv_files(lake, data_dir)
    run_concurrently(
        spark,
        lambda: bronze.quarantine_rejected_lines(lake, parsed),
        lambda: silver.load_silver(lake, parsed.accepted),
    )
    return silver.read_silver(lake)


def csv_schema_inspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each trip file's schema and report drift from the expected trip schema."""
    return audits.inspect_csv_schemas(
        csv_files_from_table(Inputs(spark, data_dir).payloads("trip_csv_lines"))
    )


def silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the bronze trips; return the written silver table."""
    return silver.read_silver(Inputs(spark, data_dir).lake_with_silver())


def fixture_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a stratified sample of silver as one file, from which gold can be built."""
    lake = Inputs(spark, data_dir).lake_with_silver()
    return silver.export_sample(lake, lake.path("samples", "trips.parquet"))


def _save_input_archives(lake: Lake, data_dir: str) -> DataFrame:
    return bronze.save_archives(
        Inputs(lake.spark, data_dir).table("trip_archives"), lake.path("raw")
    )


def _parse_input_csv_files(lake: Lake, data_dir: str) -> ParsedCsv:
    return restore_csv_files(
        Inputs(lake.spark, data_dir).table("trip_csv_lines"), lake.path("restored")
    ).parse(TRIP)
