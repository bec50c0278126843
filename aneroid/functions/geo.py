"""Geospatial functions on a spherical Earth model. Angles are in degrees."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    atan2,
    cos,
    degrees,
    hypot,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
AXES = ("x", "y", "z")


def is_valid_position(lat: Column, lon: Column) -> Column:
    """Return whether the coordinates are valid. Station lists use (0, 0) as a placeholder for unknown positions."""
    return lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))


def distance_km(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    sin_dlat = sin(radians(other_lat - lat) / 2)
    sin_dlon = sin(radians(other_lon - lon) / 2)
    haversine = (
        sin_dlat * sin_dlat
        + cos(radians(lat)) * cos(radians(other_lat)) * sin_dlon * sin_dlon
    )
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def cartesian_km(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred x, y and z coordinates.

    Euclidean distance in these coordinates ranks points the same way as great-circle distance, and a grid over them
    has no discontinuity at the date line or the poles.
    """
    axis_distance = EARTH_RADIUS_KM * cos(radians(lat))
    return {
        "x": axis_distance * cos(radians(lon)),
        "y": axis_distance * sin(radians(lon)),
        "z": EARTH_RADIUS_KM * sin(radians(lat)),
    }


def cartesian_to_lat_lon(x: Column, y: Column, z: Column) -> dict[str, Column]:
    """Convert a point from `cartesian_km`, or any positively weighted sum of such points, to lat and lon."""
    return {"lat": degrees(atan2(z, hypot(x, y))), "lon": degrees(atan2(y, x))}


def east_north_components(
    vector: Sequence[Column], lat: Column, lon: Column
) -> tuple[Column, Column]:
    """Project an (x, y, z) vector onto the local east and north axes at a position."""
    x, y, z = vector
    lat, lon = radians(lat), radians(lon)
    radial_xy = x * cos(lon) + y * sin(lon)
    return y * cos(lon) - x * sin(lon), z * cos(lat) - radial_xy * sin(lat)
