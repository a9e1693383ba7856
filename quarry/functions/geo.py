"""Coordinate predicates and great-circle distance as JVM column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for haversine legs, in kilometres.
EARTH_RADIUS_KM = 6371.0


def has_coordinates(lat: Column, lon: Column) -> Column:
    """Both coordinates present and numeric (neither NULL nor NaN)."""
    return (lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon))


def valid_coordinates(lat: Column, lon: Column) -> Column:
    """Latitude in [-90, 90], longitude in [-180, 180], not both exactly zero.

    NULL or NaN in either drops the row; `(0, x)` with x != 0 and points on a bound are kept.
    The expression is never NULL, so it can be used directly in `where` and `count_if`.
    """
    return (has_coordinates(lat, lon)
            & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
            & ~((lat == 0.0) & (lon == 0.0)))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between two points in degrees, radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
