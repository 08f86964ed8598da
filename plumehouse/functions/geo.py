"""Coordinate and distance expressions using a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, expr, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def has_usable_position() -> Column:
    """Check that `latitude` and `longitude` are both in range and nonzero. The feeds use 0 for "unknown"."""
    return expr(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND latitude != 0 AND longitude != 0"
    )


def distance_km(
    latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column
) -> Column:
    """Compute the great-circle distance with the haversine formula, which stays accurate for nearby points."""

    def haversine(start: Column, end: Column) -> Column:
        return sin(radians(end.cast("double") - start.cast("double")) / 2) ** 2

    cos_lat_product = cos(radians(latitude_a)) * cos(radians(latitude_b))
    hav_angle = haversine(latitude_a, latitude_b) + cos_lat_product * haversine(
        longitude_a, longitude_b
    )
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(hav_angle > 1, 1.0).otherwise(hav_angle)))
    )


def cartesian_km(
    latitude: Column | str, longitude: Column | str
) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred x, y and z. A grid on these needs no special cases for the poles or antimeridian."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    axis_distance = EARTH_RADIUS_KM * cos(lat_rad)
    return (
        axis_distance * cos(lon_rad),
        axis_distance * sin(lon_rad),
        EARTH_RADIUS_KM * sin(lat_rad),
    )


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )
