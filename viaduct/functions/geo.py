"""Distances on the globe."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from viaduct.functions.text import col_of

EARTH_RADIUS_KM = 6371.0088


def great_circle_km(latitude, longitude, to_latitude, to_longitude) -> Column:
    """Shortest way over the earth's surface between two points in degrees (haversine formula); NULL if any part is."""
    a, b = F.radians(col_of(latitude)), F.radians(col_of(to_latitude))
    half_north, half_east = (b - a) / 2, F.radians(col_of(to_longitude) - col_of(longitude)) / 2
    h = F.pow(F.sin(half_north), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(half_east), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))
