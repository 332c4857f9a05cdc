"""Monthly batch pipeline: load archives into bronze, silver and gold, then run the data quality tests."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.lake import Lake
from tripflow.plans.bronze import (
    land_trip_files,
    list_landed_files,
    quarantine_rejected_lines,
)
from tripflow.plans.gold import GOLD_TESTS, build_gold
from tripflow.plans.months import resolve_month
from tripflow.plans.quality import build_report
from tripflow.plans.silver import load_silver, read_silver
from tripflow.schemas import LONG, TEXT, TRIP, struct
from tripflow.sinks.store import Table
from tripflow.workspace import run_concurrently

MONTHLY_RUNS = Table(
    "monthly_runs",
    struct(
        source_month=TEXT,
        files_landed=LONG,
        rows_read=LONG,
        silver_rows=LONG,
        fact_rows=LONG,
        station_rows=LONG,
        failed_tests=LONG,
    ),
    keys=("source_month",),
    partition="source_month",
)


def run_month(
    lake: Lake,
    archives: DataFrame,
    month: str | None = None,
    interval_start: date | None = None,
) -> DataFrame:
    """Process one month of ``archives``, defaulting to the scheduled interval's month, and log the run.

    Each step replaces its own output, so an interrupted run can safely be rerun from the start.
    Returns the month's row of the run log.
    """
    month = resolve_month(month, interval_start)
    landed_files = land_trip_files(
        lake, archives.filter(F.col("source_month") == month)
    )
    parsed = list_landed_files(lake, month).parse(TRIP)
    run_concurrently(
        lake.spark,
        lambda: quarantine_rejected_lines(lake, parsed),
        lambda: load_silver(lake, parsed.accepted, month),
    )
    models = build_gold(lake)

    report_models = {
        "landed": landed_files,
        "delivery": read_silver(lake, month),
        "fact_trips": models["fact_trips"],
        "dim_station": models["dim_station"],
    }
    summary = build_report(GOLD_TESTS, report_models).select(
        F.lit(month).alias("source_month"),
        _model_row_count("landed").alias("files_landed"),
        F.lit(parsed.accepted_count).cast("long").alias("rows_read"),
        _model_row_count("delivery").alias("silver_rows"),
        _model_row_count("fact_trips").alias("fact_rows"),
        _model_row_count("dim_station").alias("station_rows"),
        F.count_if(~F.col("passed")).alias("failed_tests"),
    )
    run_log = lake.store("runs")
    run_log.replace(MONTHLY_RUNS, summary, partitions=[month])
    return run_log.snapshot().read(MONTHLY_RUNS, [month])


def read_run_log(lake: Lake) -> DataFrame:
    """Return the latest run summary for each month."""
    return lake.store("runs").read(MONTHLY_RUNS)


def _model_row_count(model: str) -> Column:
    return F.max(F.when(F.col("node_name") == model, F.col("row_count")))
