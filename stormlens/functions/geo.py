"""Map-facing column builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def geo_point(lon: Column | str, lat: Column | str) -> Column:
    """GeoJSON point geometry, longitude first; NULL without both values."""
    lon, lat = _col(lon), _col(lat)
    point = F.struct(
        F.lit("Point").alias("type"),
        F.array(lon.cast("double"), lat.cast("double")).alias("coordinates"),
    )
    return F.when(lon.isNotNull() & lat.isNotNull(), point)


def grid_cell(c: Column | str, size_degrees: float = 1.0) -> Column:
    """Index of the map cell holding a coordinate: floor(value / size) as int."""
    c = _col(c)
    if size_degrees == 1.0:
        return F.floor(c).cast("int")
    return F.floor(c / F.lit(size_degrees)).cast("int")


#: Mean radius of the Earth, taken as a sphere.
EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat: Column | str, lon: Column | str, other_lat: Column | str, other_lon: Column | str) -> Column:
    """Distance along the surface between two points in degrees; exactly 0 for equal points."""
    lat, lon, other_lat, other_lon = (F.radians(_col(c)) for c in (lat, lon, other_lat, other_lon))
    north, east = F.sin((other_lat - lat) / 2), F.sin((other_lon - lon) / 2)
    half = north * north + F.cos(lat) * F.cos(other_lat) * east * east
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def unit_vector(lat: Column | str, lon: Column | str) -> tuple[Column, Column, Column]:
    """The point on a sphere of radius 1; near points are near in space, at the poles and the date line too."""
    lat, lon = F.radians(_col(lat)), F.radians(_col(lon))
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
