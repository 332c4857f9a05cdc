"""Geospatial expressions for coordinates in degrees, assuming a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def is_valid_position(lat: str = "lat", lng: str = "lng") -> Column:
    """Check that both coordinates are non-null, in range and nonzero (devices without a GPS fix report 0)."""
    in_range = (F.abs(lat) <= 90) & (F.abs(lng) <= 180)
    return in_range & (F.col(lat) != 0) & (F.col(lng) != 0)


def distance_m(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine distance in metres between two valid positions; exactly 0 if they are equal."""
    sin_half_dlat = F.sin(F.radians(F.col(lat_b) - F.col(lat_a)) / 2)
    sin_half_dlng = F.sin(F.radians(F.col(lng_b) - F.col(lng_a)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * sin_half_dlng
        * sin_half_dlng
    )
    return F.asin(F.sqrt(F.least(haversine, F.lit(1.0)))) * (2 * EARTH_RADIUS_M)


def to_cartesian(lat: str = "lat", lng: str = "lng") -> dict[str, Column]:
    """Convert to Earth-centred x, y and z in metres, avoiding edge cases at the poles and the antimeridian."""
    xy_radius = F.cos(F.radians(lat)) * EARTH_RADIUS_M
    return {
        "x": xy_radius * F.cos(F.radians(lng)),
        "y": xy_radius * F.sin(F.radians(lng)),
        "z": F.sin(F.radians(lat)) * EARTH_RADIUS_M,
    }
