"""Exact spatial neighbour searches that scale linearly even in dense areas.

Points are deduplicated by position and indexed in cubic cells of an Earth-centred grid. Each query
starts with the few cells within its radius. While any cell is too dense, all cells are subdivided
and each query prunes the subcells that cannot contain its nearest neighbour. Exact distances are
computed only in the final, sparse cells.
"""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.geo import to_cartesian, distance_m
from tripflow.operators.graph import connected_components
from tripflow.operators.ranking import first_per_key
from tripflow.workspace import materialize

MAX_POINTS_PER_CELL = 64

_AXES = ("x", "y", "z")
_SPLIT_FACTOR = 4
_MAX_SPLITS = 12
_ROUNDING_TOLERANCE_M = 1e-6


def join_nearest_within_radius(
    origins: DataFrame, sites: DataFrame, radius_m: float
) -> DataFrame:
    """Add the nearest ``site`` and its ``distance_m`` to each origin, or nulls if none is within the radius.

    Both DataFrames need ``lat`` and ``lng`` and are read more than once. ``sites`` also needs a
    ``site`` column of any orderable type; ties are broken by its smallest value.
    """
    cell_size = 2 * radius_m
    unique_sites = (
        sites.groupBy("lat", "lng")
        .agg(F.min("site").alias("site"))
        .withColumns(to_cartesian())
    )
    min_corner_cell = _grid_cell(cell_size, shift=-radius_m)
    queries = (
        origins.select("lat", "lng")
        .distinct()
        .withColumns(to_cartesian())
        .withColumn("cube", min_corner_cell)
        .transform(_explode_neighbour_cells, "cube", steps=(0, 1))
    )
    candidate_pairs = _find_candidate_pairs(
        queries, ["lat", "lng"], unique_sites, cell_size, radius_m
    )
    nearest = first_per_key(candidate_pairs, ["lat", "lng"], ["distance_m", "site"])
    return origins.join(
        nearest.select("lat", "lng", "site", "distance_m"), ["lat", "lng"], "left"
    )


def cluster_within_radius(points: DataFrame, radius_m: float) -> DataFrame:
    """Add a ``component`` label shared by points (``lat``, ``lng``) connected by hops of at most ``radius_m``.

    Cells are small enough that all points in a cell are connected. The graph therefore has one node
    per cell, with an edge between two cells if any pair of their points is within the radius.
    """
    cell_size = 0.999 * radius_m / math.sqrt(3)
    indexed_points = points.withColumns(to_cartesian()).withColumn(
        "home", _grid_cell(cell_size)
    )
    unique_points = materialize(
        indexed_points.select("lat", "lng", *_AXES, "home").distinct(), "places"
    )
    occupied_cells = unique_points.select("home").distinct()
    neighbours = (
        _explode_neighbour_cells(occupied_cells, "home", steps=range(-2, 3))
        .filter("cube > home")
        .join(occupied_cells.withColumnRenamed("home", "cube"), "cube", "left_semi")
    )
    queries = unique_points.join(neighbours, "home").withColumn("away", F.col("cube"))
    candidate_pairs = _find_candidate_pairs(
        queries, ["lat", "lng", "away"], unique_points.drop("home"), cell_size, radius_m
    )
    edges = candidate_pairs.select(
        F.col("home").alias("src"), F.col("away").alias("dst")
    )
    return connected_components(indexed_points, "home", edges).select(
        *points.columns, "component"
    )


def _find_candidate_pairs(
    queries: DataFrame,
    keys: Sequence[str],
    points: DataFrame,
    cell_size: float,
    radius_m: float,
) -> DataFrame:
    """Pair each query with candidate points in its cells and within the radius, always including the nearest."""
    for _ in range(_compute_split_depth(points, cell_size)):
        queries = _refine_search_cells(queries, keys, points, cell_size, radius_m)
        cell_size /= _SPLIT_FACTOR
    indexed_points = points.withColumn("cube", _grid_cell(cell_size)).drop(*_AXES)
    return (
        queries.join(
            indexed_points.withColumnsRenamed({"lat": "found_lat", "lng": "found_lng"}),
            "cube",
        )
        .withColumn("distance_m", distance_m("lat", "lng", "found_lat", "found_lng"))
        .filter(F.col("distance_m") <= radius_m)
    )


def _compute_split_depth(points: DataFrame, cell_size: float) -> int:
    for depth in range(_MAX_SPLITS):
        cell_counts = points.groupBy(
            _grid_cell(cell_size / _SPLIT_FACTOR**depth)
        ).count()
        if cell_counts.filter(F.col("count") > MAX_POINTS_PER_CELL).isEmpty():
            return depth
    return _MAX_SPLITS


def _refine_search_cells(
    queries: DataFrame,
    keys: Sequence[str],
    points: DataFrame,
    cell_size: float,
    radius_m: float,
) -> DataFrame:
    """Subdivide each query's cells and prune subcells whose distance bounds rule out the nearest point."""
    centre = [
        ((F.min(axis) + F.max(axis)) / 2).alias(f"centre_{axis}") for axis in _AXES
    ]
    extent = (
        _euclidean_norm([(F.max(axis) - F.min(axis)) / 2 for axis in _AXES])
        + _ROUNDING_TOLERANCE_M
    )
    subcells = points.groupBy(
        _grid_cell(cell_size).alias("cube"),
        _grid_cell(cell_size / _SPLIT_FACTOR).alias("part"),
    ).agg(*centre, extent.alias("extent"))
    centre_distance = _euclidean_norm(
        [F.col(axis) - F.col(f"centre_{axis}") for axis in _AXES]
    )
    return (
        queries.join(subcells, "cube")
        .withColumns(
            {
                "at_least": centre_distance - F.col("extent"),
                "at_most": centre_distance + F.col("extent"),
            }
        )
        .filter(F.col("at_least") <= radius_m)
        .withColumn("at_most", F.min("at_most").over(Window.partitionBy(*keys)))
        .filter("at_least <= at_most")
        .withColumn("cube", F.col("part"))
        .select(queries.columns)
    )


def _grid_cell(cell_size: float, shift: float = 0.0) -> Column:
    return F.struct(
        *(F.floor((F.col(axis) + shift) / cell_size).alias(axis) for axis in _AXES)
    )


def _explode_neighbour_cells(
    rows: DataFrame, origin: str, steps: Sequence[int]
) -> DataFrame:
    """Return one row per cell (``cube``) offset from ``origin`` by any of ``steps`` along each axis."""
    offsets = ", ".join(
        f"array{offset}" for offset in itertools.product(steps, repeat=3)
    )
    neighbour_coords = [
        (F.col(origin)[axis] + F.col("_offset")[index]).alias(axis)
        for index, axis in enumerate(_AXES)
    ]
    exploded = rows.withColumn("_offset", F.expr(f"explode(array({offsets}))"))
    return exploded.withColumn("cube", F.struct(*neighbour_coords)).drop("_offset")


def _euclidean_norm(components: Sequence[Column]) -> Column:
    x, y, z = components
    return F.sqrt(x * x + y * y + z * z)
