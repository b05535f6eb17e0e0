"""Coordinates and distances on a spherical Earth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt, struct

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def to_cartesian(latitude: Column, longitude: Column) -> Column:
    """Convert to an (x, y, z) struct in km, avoiding special cases at the date line and poles."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    xy_radius = cos(lat_rad) * EARTH_RADIUS_KM
    return struct(
        (xy_radius * cos(lon_rad)).alias("x"),
        (xy_radius * sin(lon_rad)).alias("y"),
        (sin(lat_rad) * EARTH_RADIUS_KM).alias("z"),
    )


def great_circle_km(a: Column, b: Column) -> Column:
    """Compute the great-circle distance from the chord between two ``to_cartesian`` points."""
    dx, dy, dz = (a[axis] - b[axis] for axis in AXES)
    diameter = 2 * EARTH_RADIUS_KM
    return (
        asin(least(sqrt(dx * dx + dy * dy + dz * dz) / diameter, lit(1.0))) * diameter
    )
