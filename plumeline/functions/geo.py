"""Great-circle distance calculations.

Locations are 3D Cartesian points: structs of `x`, `y` and `z` in metres. Unlike latitude and
longitude, these have no discontinuity at the antimeridian and no distortion at the poles.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumeline.functions.ratings import is_plausible

EARTH_RADIUS_M = 6_371_000

AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Return whether a row's `lat` and `lon` are within their valid ranges."""
    return is_plausible("lat") & is_plausible("lon")


def to_cartesian_point() -> Column:
    """Convert a row's `lat` and `lon` to a Cartesian point."""
    lat, lon = F.radians("lat"), F.radians("lon")
    xy_radius = F.cos(lat) * EARTH_RADIUS_M
    return F.struct(
        (xy_radius * F.cos(lon)).alias("x"),
        (xy_radius * F.sin(lon)).alias("y"),
        (F.sin(lat) * EARTH_RADIUS_M).alias("z"),
    )


def distance_m(point_a: Column, point_b: Column) -> Column:
    """Return the great-circle distance between two points, in metres."""
    return _arc_length_m([point_a[axis] - point_b[axis] for axis in AXES])


def min_box_distance_m(
    low: Column, high: Column, other_low: Column, other_high: Column
) -> Column:
    """Return a lower bound on `distance_m` between two bounding boxes, given their corners."""
    zero = F.lit(0.0)
    return _arc_length_m(
        [F.greatest(low[a] - other_high[a], other_low[a] - high[a], zero) for a in AXES]
    )


def cell_aggregates(id_column: str) -> list[Column]:
    """Return aggregates for a grid cell: point count, bounding box, and lowest ID with its point."""
    return [
        F.count("*").alias("members"),
        F.struct(*[F.min(f"point.{axis}").alias(axis) for axis in AXES]).alias("low"),
        F.struct(*[F.max(f"point.{axis}").alias(axis) for axis in AXES]).alias("high"),
        F.min(id_column).alias("first_id"),
        F.min_by("point", id_column).alias("first_point"),
    ]


def _arc_length_m(deltas: list[Column]) -> Column:
    chord = F.sqrt(sum(F.pow(delta, 2) for delta in deltas))
    return F.asin(F.least(chord / (2 * EARTH_RADIUS_M), F.lit(1.0))) * (
        2 * EARTH_RADIUS_M
    )
