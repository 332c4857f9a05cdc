"""Read-only reports over a lake's file-backed or database-backed tables. No raw input is required."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from tripflow.lake import Lake
from tripflow.plans.dimensions import DIM_STATION
from tripflow.plans.fact import FACT_TRIPS
from tripflow.plans.live_store import AVAILABILITY, DAILY_AVAILABILITY
from tripflow.plans.panels import read_station_directory
from tripflow.plans.silver import read_silver
from tripflow.plans.station_reference import STATION_REFERENCE
from tripflow.reports import audits, availability, bridge, dips


def live_station_summaries(lake: Lake) -> DataFrame:
    """Return window counts and mean bikes per live station, with names from the bridge and station dimension."""
    return availability.station_summaries(
        lake.live.read(AVAILABILITY), read_station_directory(lake)
    )


def all_time_shortage(lake: Lake) -> DataFrame:
    """Rank stations by time without bikes. Summaries and windows share one snapshot to avoid double counting."""
    live = lake.live.snapshot()
    directory = read_station_directory(lake)
    return availability.shortage_with_summaries(
        live.read(AVAILABILITY), live.read(DAILY_AVAILABILITY), directory
    )


def audit_lake(
    lake: Lake, pivot_days: Sequence[date], split_days: Sequence[date]
) -> dict[str, DataFrame]:
    """Return six audits by name. The hourly pivot covers ``pivot_days``; the region split spans ``split_days``."""
    gold = lake.gold.snapshot()
    silver = read_silver(lake)
    windows = lake.live.read(AVAILABILITY)
    fact = gold.read(FACT_TRIPS)
    stations = gold.read(DIM_STATION)
    return {
        "hour_day_pivot": dips.hour_day_pivot(fact, pivot_days),
        "day_region_split": dips.day_region_split(
            fact, min(split_days), max(split_days)
        ),
        "silver_month_coverage": audits.silver_coverage(silver),
        "gold_month_coverage": audits.gold_coverage(silver, fact),
        "station_id_samples": bridge.sample_station_ids(windows, stations),
        "bridge_match_rate": bridge.match_rate(
            stations, windows, lake.stations.read(STATION_REFERENCE)
        ),
    }


def summarize_audits(results: dict[str, DataFrame]) -> DataFrame:
    """Combine the ``audit_lake`` metrics into one table of ``audit``, ``subject``, ``detail`` and ``amount``."""
    hourly_pivot, region_split, silver_coverage, gold_coverage, samples, match_stats = (
        results.values()
    )
    hourly_counts = hourly_pivot.unpivot("start_hour", None, "day", "trips").filter(
        "trips is not null"
    )
    sample_counts = samples.selectExpr(
        "count_if(side = 'live') as live", "count_if(side = 'batch') as batch"
    )
    metrics = (
        hourly_counts.selectExpr(
            "replace(right(day, 10), '_', '-')",
            "lpad(string(start_hour), 2, '0')",
            "trips",
        ),
        region_split.selectExpr("string(start_date_key)", "region", "trip_count"),
        silver_coverage.select("trip_month", "region", "trip_count"),
        gold_coverage.select("year_month", "region", "trip_count"),
        sample_counts.unpivot([], None, "side", "ids").selectExpr(
            "side", "'sampled_ids'", "ids"
        ),
        match_stats.drop("match_rate")
        .unpivot([], None, "measure", "stations")
        .selectExpr("'batch'", "*"),
    )
    labelled = (df.selectExpr(f"'{name}'", "*") for name, df in zip(results, metrics))
    return reduce(DataFrame.union, labelled).toDF(
        "audit", "subject", "detail", "amount"
    )
