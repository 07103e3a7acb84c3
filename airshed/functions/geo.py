"""Geospatial distance expressions.

Spatial searches use 3D Cartesian coordinates to avoid special cases at the poles and the antimeridian.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

# Allows for floating-point error in the Euclidean distances used to prune candidates.
DISTANCE_TOLERANCE_KM = 1e-6


def great_circle_km(a: str, b: str) -> Column:
    """Return the haversine distance between two structs or table aliases with ``latitude`` and ``longitude``."""

    def haversine(coordinate: str) -> Column:
        return (
            F.sin(
                F.radians(F.col(f"{b}.{coordinate}") - F.col(f"{a}.{coordinate}")) / 2
            )
            ** 2
        )

    cos_lat_product = F.cos(F.radians(f"{a}.latitude")) * F.cos(
        F.radians(f"{b}.latitude")
    )
    hav_central_angle = haversine("latitude") + cos_lat_product * haversine("longitude")
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.least(F.abs(hav_central_angle), F.lit(1.0))))
    )


def cartesian_coordinates() -> dict[str, Column]:
    """Convert ``latitude`` and ``longitude`` to Earth-centred Cartesian coordinates in kilometres."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    xy_radius = EARTH_RADIUS_KM * F.cos(latitude)
    return {
        "x": xy_radius * F.cos(longitude),
        "y": xy_radius * F.sin(longitude),
        "z": EARTH_RADIUS_KM * F.sin(latitude),
    }


def has_valid_coordinates() -> Column:
    """Return whether both coordinates are finite numbers."""
    return F.coalesce(F.abs("latitude") + F.abs("longitude") < math.inf, F.lit(False))


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def bounding_box() -> list[Column]:
    """Return aggregate expressions for the minimum and maximum on each axis."""
    return [
        agg(axis).alias(f"{axis}_{suffix}")
        for axis in AXES
        for suffix, agg in (("low", F.min), ("high", F.max))
    ]


def min_distance_to_box_km() -> Column:
    """Return the minimum Euclidean distance from a point to a :func:`bounding_box`."""
    return F.sqrt(
        F.expr(
            " + ".join(
                f"pow(greatest({a}_low - {a}, {a} - {a}_high, 0D), 2)" for a in AXES
            )
        )
    )


def max_distance_to_box_km() -> Column:
    """Return the Euclidean distance from a point to the furthest corner of a :func:`bounding_box`."""
    return F.sqrt(
        F.expr(
            " + ".join(f"pow(greatest({a} - {a}_low, {a}_high - {a}), 2)" for a in AXES)
        )
    )
