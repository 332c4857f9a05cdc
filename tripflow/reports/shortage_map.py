"""Spatial reports on empty stations and their nearest stocked neighbors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.geo import is_valid_position
from tripflow.operators.graph import label_groups_by_min_member
from tripflow.operators.spatial import cluster_within_radius, join_nearest_within_radius
from tripflow.plans.live_store import is_empty
from tripflow.reports.availability import filter_latest_window
from tripflow.workspace import materialize


def empty_grid(
    windows: DataFrame, directory: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Count empty-station windows per grid cell, over all history and in the latest window."""
    is_empty_now = F.col("last_empty") == windows.agg(F.max("window_start")).scalar()
    station_stats = (
        windows.filter(F.col("avg_bikes_available").isNotNull())
        .groupBy("station_id")
        .agg(
            F.count("*").alias("window_count"),
            F.count_if(is_empty()).alias("empty_windows"),
            F.max(F.when(is_empty(), F.col("window_start"))).alias("last_empty"),
        )
        .withColumn("empty_now", is_empty_now)
    )
    cell_keys = [
        F.floor(F.col(axis) * cells_per_degree).alias(f"cell_{axis}")
        for axis in ("lat", "lng")
    ]
    return (
        _join_coordinates(station_stats, directory)
        .groupBy(*cell_keys)
        .agg(
            F.count("*").alias("stations"),
            F.sum("window_count").alias("window_count"),
            F.sum("empty_windows").alias("empty_windows"),
            (F.sum("empty_windows") / F.sum("window_count")).alias("empty_share"),
            F.count_if("empty_now").alias("empty_now"),
        )
    )


def find_nearest_stocked(
    windows: DataFrame,
    directory: DataFrame,
    min_bikes: float = 5,
    radius_m: float = 1000,
) -> DataFrame:
    """For each currently empty station, find the nearest one within the radius with at least ``min_bikes``."""
    current = materialize(
        _join_coordinates(filter_latest_window(windows), directory), "current"
    )
    stocked = current.filter(F.col("avg_bikes_available") >= min_bikes)
    candidates = stocked.select(
        "lat", "lng", F.struct("station_id", "avg_bikes_available").alias("site")
    )
    return join_nearest_within_radius(
        current.filter(is_empty()), candidates, radius_m
    ).selectExpr(
        "station_id",
        "site.station_id as stocked_station_id",
        "site.avg_bikes_available as stocked_bikes",
        "distance_m",
    )


def cluster_empty_stations(
    windows: DataFrame, directory: DataFrame, radius_m: float = 500
) -> DataFrame:
    """Cluster currently empty stations into connected components, linking those within the radius."""
    empty_stations = _join_coordinates(
        filter_latest_window(windows).filter(is_empty()).select("station_id"), directory
    )
    components = cluster_within_radius(
        materialize(empty_stations, "empty"), radius_m
    ).select("station_id", "component")
    return label_groups_by_min_member(
        components, "station_id", "component", name="cluster_id", size="cluster_size"
    )


def _join_coordinates(df: DataFrame, directory: DataFrame) -> DataFrame:
    return df.join(
        directory.filter(is_valid_position()).select("station_id", "lat", "lng"),
        "station_id",
    )
