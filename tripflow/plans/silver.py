"""Silver layer: cleaned trips, partitioned by region and source month.

Every monthly delivery contains a few trips from other months. Partitioning by trip month would let
those rows overwrite an entire earlier partition, so ``source_month`` scopes writes and ``trip_month``
is used only for analysis.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.filesystem import Location
from tripflow.functions.clock import year_month
from tripflow.lake import Lake
from tripflow.operators.ranking import first_per_key, stratified_sample
from tripflow.plans.months import checked_month
from tripflow.schemas import BRONZE_TRIP, SILVER_TRIP
from tripflow.sinks.files import (
    rebalance_for_write,
    replace_partitions,
    write_single_parquet,
)
from tripflow.sources.parquet import read_parquet
from tripflow.workspace import create_empty_df

logger = logging.getLogger(__name__)

REGIONS = ("jc", "nyc")
PARTITION_BY = ("region", "source_month")
RIDE_KEY = ("ride_id", "source_month")
SAMPLE_ROWS_PER_PARTITION = 150

_TIEBREAK_COLUMNS = (
    "started_at",
    *(name for name in BRONZE_TRIP.names if name not in (*RIDE_KEY, "started_at")),
)
_DERIVED_FROM = {"region": "source_file", "trip_month": "started_at"}


def region_from_path(source_file: Column) -> Column:
    """Return ``jc`` if the file path contains ``JC`` anywhere (case-sensitive), otherwise ``nyc``."""
    return F.when(source_file.contains("JC"), "jc").otherwise("nyc")


def has_positive_duration() -> Column:
    """Return whether the trip ends after it starts, or null if either timestamp is null."""
    return F.col("ended_at") > F.col("started_at")


def clean_trips(
    bronze: DataFrame, columns: Sequence[str] = tuple(SILVER_TRIP.names)
) -> DataFrame:
    """Filter to trips with a positive duration and deduplicate, keeping the earliest per ride and source month.

    Ties are broken by the remaining columns in schema order, ascending with nulls last. Tie-breakers
    after the last one needed for ``columns`` can't change the result, so they are neither read nor
    shuffled: requesting fewer columns is cheaper than selecting them afterwards.
    """
    required_columns = {
        "started_at",
        *(_DERIVED_FROM.get(name, name) for name in columns),
    }
    order_by = _TIEBREAK_COLUMNS[
        : 1
        + max(i for i, name in enumerate(_TIEBREAK_COLUMNS) if name in required_columns)
    ]
    valid_trips = bronze.filter(has_positive_duration()).selectExpr(
        *RIDE_KEY, *order_by
    )
    if order_by == ("started_at",):
        deduplicated = valid_trips.groupBy(*RIDE_KEY).agg(
            F.min("started_at").alias("started_at")
        )
    else:
        deduplicated = first_per_key(
            valid_trips, RIDE_KEY, [F.asc_nulls_last(name) for name in order_by]
        )
    derived = {
        "region": region_from_path(F.col("source_file")),
        "trip_month": year_month(F.col("started_at")),
    }
    return deduplicated.select(
        [derived[name].alias(name) if name in derived else name for name in columns]
    )


def load_silver(lake: Lake, bronze: DataFrame, month: str | None = None) -> None:
    """Clean one or all source months of ``bronze``, overwriting only the silver partitions that receive rows.

    A single month is written without repartitioning, so it needs only one shuffle. A full load is
    rebalanced first; otherwise each task would write a small file to every partition.
    """
    if month is None:
        trips = rebalance_for_write(clean_trips(bronze), *PARTITION_BY)
    else:
        trips = clean_trips(
            bronze.filter(F.col("source_month") == checked_month(month))
        )
    replace_partitions(trips, lake.silver, PARTITION_BY)


def read_silver(lake: Lake, month: str | None = None) -> DataFrame:
    """Read the silver table, optionally for one source month. The result is empty before the first load."""
    if not Location(lake.spark, lake.silver).exists():
        return create_empty_df(lake.spark, SILVER_TRIP)
    silver = read_parquet(lake.spark, lake.silver, SILVER_TRIP)
    return (
        silver
        if month is None
        else silver.filter(F.col("source_month") == checked_month(month))
    )


def list_silver_months(lake: Lake) -> list[str]:
    """List the source months in silver in ascending order, based on the partition directory names."""
    region_dirs = (
        Location(lake.spark, f"{lake.silver}/region={region}") for region in REGIONS
    )
    names = {
        name
        for region_dir in region_dirs
        for name in region_dir.children()
        if name.startswith("source_month=")
    }
    return sorted(name.removeprefix("source_month=") for name in names)


def export_sample(
    lake: Lake, path: str, rows_each: int = SAMPLE_ROWS_PER_PARTITION
) -> DataFrame:
    """Write a sample stratified by partition to a single Parquet file, then read it back and return it.

    Gold can be built from that file alone (``Settings.trips_sample``), for instance in CI.
    """
    write_single_parquet(
        stratified_sample(read_silver(lake), PARTITION_BY, "ride_id", rows_each), path
    )
    sample = read_parquet(lake.spark, path, SILVER_TRIP)
    for region, month, trip_count in sorted(count_trips_by_partition(sample).collect()):
        logger.info(
            "the sample holds %d trips of %s delivered in %s", trip_count, region, month
        )
    return sample


def count_trips_by_partition(silver: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``trip_count`` grouped by region, source month and ``extra_columns``."""
    return silver.groupBy(*PARTITION_BY, *extra_columns).agg(
        F.count("*").alias("trip_count")
    )
