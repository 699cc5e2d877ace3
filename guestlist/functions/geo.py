"""Coordinates and distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lon: str, lat: str) -> Column:
    """Check that the coordinate columns are in range, not NaN and not the placeholder (0, 0)."""
    return (
        (F.abs(lon) <= 180) & (F.abs(lat) <= 90) & ((F.abs(lon) > 0) | (F.abs(lat) > 0))
    )


def event_location() -> list[Column]:
    """Return the venue coordinates as ``event_lon`` and ``event_lat``. Adding zero normalizes -0.0 to 0.0."""
    return [
        (F.col("venue_lon") + 0.0).alias("event_lon"),
        (F.col("venue_lat") + 0.0).alias("event_lat"),
    ]


def haversine_km(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Return the great-circle distance in km between two points given in degrees."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = (
        F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
        * F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
    )
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(lat_term + lon_term, F.lit(1.0))))
    )


def to_cartesian(lon: str, lat: str) -> dict[str, Column]:
    """Convert a point to Earth-centred ``x``, ``y`` and ``z`` in km, avoiding antimeridian and pole edge cases."""
    parallel_radius = EARTH_RADIUS_KM * F.cos(F.radians(lat))
    return {
        "x": parallel_radius * F.cos(F.radians(lon)),
        "y": parallel_radius * F.sin(F.radians(lon)),
        "z": EARTH_RADIUS_KM * F.sin(F.radians(lat)),
    }


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to a straight-line (chord) distance, in km."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def chord_to_arc_km(chord_km: Column) -> Column:
    """Convert a straight-line (chord) distance to a great-circle distance, in km."""
    return 2 * EARTH_RADIUS_KM * F.asin(chord_km / (2 * EARTH_RADIUS_KM))
