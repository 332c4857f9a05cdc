"""Reports that combine trip and live data, which use different station ids and time zones."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.clock import (
    hour_of_day,
    is_dst_gap_or_overlap,
    to_local_ntz,
    to_instant,
)
from tripflow.functions.geo import is_valid_position
from tripflow.operators.asof import asof_join
from tripflow.operators.joins import join_lookup
from tripflow.operators.spatial import join_nearest_within_radius
from tripflow.plans.live_store import is_empty
from tripflow.workspace import materialize, run_concurrently


def sample_station_ids(
    windows: DataFrame, stations: DataFrame, sample_size: int = 10
) -> DataFrame:
    """Return a deterministic, hash-based sample of live and batch station ids."""

    def sample_ids(df: DataFrame, side: str) -> DataFrame:
        ids = (
            df.select("station_id")
            .distinct()
            .orderBy(F.xxhash64("station_id"))
            .limit(sample_size)
        )
        return ids.select(F.lit(side).alias("side"), "station_id")

    return sample_ids(windows, "live").unionByName(sample_ids(stations, "batch"))


def match_rate(stations: DataFrame, windows: DataFrame, bridge: DataFrame) -> DataFrame:
    """Return one row counting the trip stations that match live data by id and those that match by short code."""
    live_ids = windows.selectExpr("station_id", "true as direct").distinct()
    short_codes = bridge.selectExpr(
        "short_name as station_id", "true as bridged"
    ).distinct()
    return (
        stations.join(live_ids, "station_id", "left")
        .join(short_codes, "station_id", "left")
        .selectExpr(
            "count(*) as batch_stations",
            "count(direct) as direct_matches",
            "count(bridged) as bridged_matches",
            "try_divide(count(bridged), count(*)) as match_rate",
        )
    )


def find_unmatched_stations(
    stations: DataFrame, windows: DataFrame, bridge: DataFrame
) -> DataFrame:
    """Return trip and live stations that have no match through the bridge table, with the reason in ``gap``."""
    stations, bridge = run_concurrently(
        windows.sparkSession,
        partial(materialize, stations, "stations"),
        partial(materialize, bridge, "bridge"),
    )
    code_matches = F.expr("station_id = short_name")
    live_id_matches = F.expr("station_id = gbfs_station_id")
    only_in_trips = stations.join(bridge, code_matches, "left_anti")
    only_in_feed = bridge.join(stations, code_matches, "left_anti").withColumnRenamed(
        "gbfs_station_id", "station_id"
    )
    only_in_windows = (
        windows.select("station_id")
        .distinct()
        .join(bridge, live_id_matches, "left_anti")
    )
    return (
        only_in_trips.selectExpr("'not_in_feed' as gap", "station_id", "station_name")
        .union(
            only_in_feed.selectExpr(
                "nvl2(short_name, 'no_trips', 'no_short_name')",
                "station_id",
                "station_name",
            )
        )
        .union(only_in_windows.selectExpr("'no_reference'", "station_id", "null"))
    )


def find_repair_candidates(
    stations: DataFrame, feed: DataFrame, radius_m: float = 50
) -> DataFrame:
    """Find the most likely live station, if any, for each trip station missing from the feed.

    ``evidence`` is ``same_number`` if the codes differ only in trailing zeros, which are lost when
    a tool parses them as numbers, or else ``same_place`` for the nearest station within ``radius_m``.
    """
    station_struct = F.struct("gbfs_station_id", "short_name").alias("site")
    live_stations = materialize(
        feed.filter("short_name is not null").select(station_struct, "lat", "lng"),
        "sites",
    )
    unmatched = materialize(
        stations.join(
            live_stations, F.expr("station_id = site.short_name"), "left_anti"
        ),
        "unlisted",
    )
    code_lookup = live_stations.groupBy(
        _normalize_numeric_code("site.short_name").alias("number")
    ).agg(F.min("site").alias("twin"))
    spatial_matches = join_nearest_within_radius(
        unmatched.filter(is_valid_position()),
        live_stations.filter(is_valid_position()),
        radius_m,
    )
    return (
        unmatched.join(
            code_lookup,
            _normalize_numeric_code("station_id") == F.col("number"),
            "left",
        )
        .join(spatial_matches.select("station_id", "site"), "station_id", "left")
        .withColumn(
            "evidence",
            F.expr("nvl2(twin, 'same_number', nvl2(site, 'same_place', null))"),
        )
        .withColumn("site", F.coalesce("twin", "site"))
        .select("station_id", "station_name", "evidence", "site.*")
    )


def convert_trip_times_to_utc(silver: DataFrame) -> DataFrame:
    """Convert trip times to UTC, compute elapsed time and flag times in a DST gap or overlap."""
    start = F.col("started_at")
    end = F.col("ended_at")
    return silver.select(
        "source_month",
        "ride_id",
        to_instant(start).alias("started_utc"),
        to_instant(end).alias("ended_utc"),
        (is_dst_gap_or_overlap(start) | is_dst_gap_or_overlap(end)).alias(
            "clock_doubtful"
        ),
    ).withColumn(
        "elapsed_seconds",
        F.expr("(unix_micros(ended_utc) - unix_micros(started_utc)) / 1e6"),
    )


def availability_vs_demand(
    windows: DataFrame, bridge: DataFrame, fact: DataFrame
) -> DataFrame:
    """Compare live availability with historical departures, per short code and local hour of day."""
    local_hour = hour_of_day(to_local_ntz(F.col("window_start"))).alias("local_hour")
    supply = (
        _get_measured_windows(windows)
        .groupBy("gbfs_station_id", local_hour)
        .agg(
            F.count("*").alias("windows"),
            F.sum("avg_bikes_available").alias("bikes"),
            F.count_if(is_empty()).alias("empty"),
        )
        .join(bridge.filter(F.col("short_name").isNotNull()), "gbfs_station_id")
        .groupBy("short_name", "local_hour")
        .agg(
            F.sum("windows").alias("window_count"),
            (F.sum("bikes") / F.sum("windows")).alias("mean_bikes"),
            (F.sum("empty") / F.sum("windows")).alias("empty_share"),
        )
    )
    start_hour = hour_of_day(F.col("started_at")).alias("local_hour")
    by_station_hour = fact.groupBy(
        F.col("start_station_id").alias("short_name"), start_hour
    )
    demand = by_station_hour.agg(F.count("*").alias("departures"))
    return supply.join(demand, ["short_name", "local_hour"], "left").fillna(
        0, "departures"
    )


def availability_at_start(
    silver: DataFrame,
    windows: DataFrame,
    bridge: DataFrame,
    max_age_seconds: int = 1800,
) -> DataFrame:
    """As-of join each trip to its start station's latest completed window, within ``max_age_seconds`` of departure."""
    id_mapping = bridge.selectExpr("gbfs_station_id", "short_name as start_station_id")
    trips = silver.withColumn("started_utc", to_instant(F.col("started_at")))
    match_cols = ("gbfs_station_id", "window_start", "avg_bikes_available")
    matched = asof_join(
        rows=trips,
        asked_at="started_utc",
        candidates=join_lookup(
            _get_measured_windows(windows), id_mapping, "gbfs_station_id"
        ),
        known_at="window_end",
        key="start_station_id",
        tolerance_seconds=max_age_seconds,
        match=F.struct((-F.unix_micros("window_start")).alias("age"), *match_cols),
    )
    return matched.select(
        "source_month",
        "ride_id",
        "started_utc",
        *(f"match.{name}" for name in match_cols),
    )


def _normalize_numeric_code(code_col: str) -> Column:
    """Strip trailing decimal zeros from a code: ``2041.10`` becomes ``2041.1`` and ``7.00`` becomes ``7``."""
    return F.when(
        F.col(code_col).contains("."), F.regexp_replace(code_col, r"\.?0+\z", "")
    ).otherwise(F.col(code_col))


def _get_measured_windows(windows: DataFrame) -> DataFrame:
    return windows.filter(F.col("avg_bikes_available").isNotNull()).withColumnRenamed(
        "station_id", "gbfs_station_id"
    )
