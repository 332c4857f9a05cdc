"""Date and station dimensions. Stations are derived from the start and end of every trip."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.clock import day_of_week, is_weekend
from tripflow.operators.ranking import first_per_key
from tripflow.operators.versions import build_scd2_versions, get_effective_versions
from tripflow.schemas import DATE, LONG, STATION, TEXT, TIMESTAMP_NTZ, struct
from tripflow.sinks.store import Table, Transaction

# Inclusive bounds of the date dimension. Reports that join to it exclude trips outside this range.
CALENDAR_START = date(2025, 1, 1)
CALENDAR_END = date(2030, 12, 31)

STATION_ATTRIBUTES = ("station_name", "lat", "lng")
OBSERVATION_COLUMNS = (
    *("start_station_id", "start_station_name", "start_lat", "start_lng", "started_at"),
    *("end_station_id", "end_station_name", "end_lat", "end_lng", "ended_at"),
)

DIM_STATION = Table(
    "dim_station",
    struct(
        STATION,
        first_seen=TIMESTAMP_NTZ,
        last_seen=TIMESTAMP_NTZ,
        **{f"{name}_at": TIMESTAMP_NTZ for name in STATION_ATTRIBUTES},
    ),
    keys=("station_id",),
)
STATION_VERSIONS = Table(
    "dim_station_history",
    struct(
        struct(station_id=TEXT, version_no=LONG),
        STATION[1:],
        valid_from=DATE,
        valid_to=DATE,
    ),
    keys=("station_id", "version_no"),
)

_IS_COMPLETE = " and ".join(f"{name} is not null" for name in STATION_ATTRIBUTES)


def build_dim_date(
    spark: SparkSession,
    start_date: date = CALENDAR_START,
    end_date: date = CALENDAR_END,
) -> DataFrame:
    """Build the date dimension with one row per day, bounds inclusive. ``day_of_week`` is 0 for Sunday."""
    days = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    day = F.date_add(F.lit(start_date), F.col("id").cast("int"))
    return days.select(
        day.alias("date_key"),
        F.year(day).cast("long").alias("year"),
        F.month(day).cast("long").alias("month"),
        F.dayofmonth(day).cast("long").alias("day"),
        day_of_week(day).alias("day_of_week"),
        is_weekend(day).alias("is_weekend"),
    )


def extract_station_observations(silver: DataFrame) -> DataFrame:
    """Unpivot each trip into start and end station observations, timestamped by ``seen_at``, in one pass."""
    stack_expr = f"stack(2, {', '.join(OBSERVATION_COLUMNS)}) as (station_id, {', '.join(STATION_ATTRIBUTES)}, seen_at)"
    return silver.selectExpr(stack_expr).filter(F.col("station_id").isNotNull())


def dim_station(silver: DataFrame) -> DataFrame:
    """Return each station's latest non-null name, latitude and longitude, breaking ties by greatest value."""
    return build_station_states(silver).select(STATION.names)


def station_ids(trips: DataFrame) -> DataFrame:
    """Return the same station ids as ``dim_station`` without reading names, positions or timestamps."""
    return (
        trips.selectExpr("stack(2, start_station_id, end_station_id) as station_id")
        .dropna()
        .distinct()
    )


def build_station_states(silver: DataFrame) -> DataFrame:
    """Build the station dimension with a timestamp per attribute, so batches can be merged in any order."""
    return reduce_variants_to_states(aggregate_station_variants(silver))


def aggregate_station_variants(silver: DataFrame) -> DataFrame:
    """Return the observation count and time range for each combination of station, name and position.

    Observations repeat the same few values, so this hash aggregation reduces them before a slower,
    sort-based aggregation selects the latest values.
    """
    agg_exprs = (
        "count(*) as sightings",
        "min(seen_at) as first_seen",
        "max(seen_at) as last_seen",
    )
    return (
        extract_station_observations(silver)
        .groupBy("station_id", *STATION_ATTRIBUTES)
        .agg(*map(F.expr, agg_exprs))
    )


def reduce_variants_to_states(variants: DataFrame) -> DataFrame:
    """Reduce the output of ``aggregate_station_variants`` to the latest state per station."""
    return _merge_latest_states(
        variants.withColumns(
            {f"{name}_at": F.col("last_seen") for name in STATION_ATTRIBUTES}
        )
    )


def rebuild_stations(gold: Transaction, silver: DataFrame) -> None:
    """Overwrite the station dimension with one built from the given trips."""
    gold.replace(DIM_STATION, build_station_states(silver))


def merge_stations(gold: Transaction, delivery: DataFrame) -> None:
    """Merge one delivery's trips into the station dimension without rereading other deliveries."""
    gold.fold(DIM_STATION, build_station_states(delivery), _merge_latest_states)


def build_station_versions(silver: DataFrame) -> DataFrame:
    """Build an SCD2 version for each change in a station's most frequent daily name and position.

    Using the daily mode prevents a single GPS outlier or misspelling from creating a version.
    """
    return build_scd2_versions(
        _get_daily_modal_states(
            extract_station_observations(silver).filter(_IS_COMPLETE)
        ),
        "station_id",
        STATION_ATTRIBUTES,
    )


def with_station_versions(silver: DataFrame) -> DataFrame:
    """Add the station version number and name in effect on each trip's start and end dates."""
    daily_versions = get_effective_versions(
        _get_daily_modal_states(extract_station_observations(silver)),
        "station_id",
        STATION_ATTRIBUTES,
        F.expr(_IS_COMPLETE),
    )
    lookup = daily_versions.select(
        "station_id", "valid_from", "version_no", "station_name"
    )
    trips = silver
    for prefix, timestamp_col in (("start", "started_at"), ("end", "ended_at")):
        prefixed_lookup = lookup.toDF(
            f"{prefix}_station_id", "day", f"{prefix}_version_no", f"{prefix}_name"
        )
        trips = trips.withColumn("day", F.col(timestamp_col).cast("date")).join(
            prefixed_lookup, prefixed_lookup.columns[:2], "left"
        )
    return trips.drop("day")


def _get_daily_modal_states(observations: DataFrame) -> DataFrame:
    """Return the most frequent state per station and day (``valid_from``), preferring complete states."""
    counts = observations.groupBy(
        "station_id",
        F.col("seen_at").cast("date").alias("valid_from"),
        *STATION_ATTRIBUTES,
    ).count()
    order = [F.desc(name) for name in ("is_complete", "count", *STATION_ATTRIBUTES)]
    return first_per_key(
        counts.withColumn("is_complete", F.expr(_IS_COMPLETE)),
        ["station_id", "valid_from"],
        order,
    )


def _merge_latest_states(states: DataFrame) -> DataFrame:
    attribute_aggs = []
    for name in STATION_ATTRIBUTES:
        latest = F.expr(
            f"max(struct({name}_at, {name})) filter (where {name} is not null)"
        )
        attribute_aggs += [
            latest[name].alias(name),
            latest[f"{name}_at"].alias(f"{name}_at"),
        ]
    time_range_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    return states.groupBy("station_id").agg(*attribute_aggs, *time_range_aggs)
