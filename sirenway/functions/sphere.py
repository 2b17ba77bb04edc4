"""Earth-centred Cartesian coordinates, as `struct(x, y, z)` in metres, for proximity searches.

A 3D grid has no discontinuity at the antimeridian and no singularity at the poles, and chord distance
gives exactly the same ordering as great-circle distance.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import cos, floor, greatest, lit, radians, sin, struct

from sirenway.functions.geometry import EARTH_RADIUS_M
from sirenway.functions.numeric import ColumnLike, as_column

AXES = ("x", "y", "z")


def chord_m(great_circle_m: float) -> float:
    """Convert a great-circle distance to the corresponding straight-line chord length."""
    return 2 * EARTH_RADIUS_M * math.sin(great_circle_m / (2 * EARTH_RADIUS_M))


def to_cartesian(
    latitude: ColumnLike = "latitude", longitude: ColumnLike = "longitude"
) -> Column:
    lat = radians(latitude)
    lon = radians(longitude)
    return struct(
        (EARTH_RADIUS_M * cos(lat) * cos(lon)).alias("x"),
        (EARTH_RADIUS_M * cos(lat) * sin(lon)).alias("y"),
        (EARTH_RADIUS_M * sin(lat)).alias("z"),
    )


def grid_cell(point: ColumnLike, cell_size_m: float) -> Column:
    """Return the index of the 3D grid cell containing the point."""
    return struct(
        *[floor(as_column(point)[axis] / cell_size_m).alias(axis) for axis in AXES]
    )


def bounding_box(point: ColumnLike) -> Column:
    """Aggregate points into an axis-aligned bounding box with opposite corners `struct(low, high)`."""
    point = as_column(point)
    return struct(
        struct(*[F.min(point[axis]).alias(axis) for axis in AXES]).alias("low"),
        struct(*[F.max(point[axis]).alias(axis) for axis in AXES]).alias("high"),
    )


def point_box(point: ColumnLike) -> Column:
    return struct(as_column(point).alias("low"), as_column(point).alias("high"))


def points_within(a: ColumnLike, b: ColumnLike, max_chord_m: float) -> Column:
    a, b = as_column(a), as_column(b)
    return _norm_at_most([a[axis] - b[axis] for axis in AXES], max_chord_m)


def boxes_partly_within(a: ColumnLike, b: ColumnLike, max_chord_m: float) -> Column:
    """Check that the minimum distance between two bounding boxes is at most `max_chord_m`."""
    a, b = as_column(a), as_column(b)
    gaps = [
        greatest(
            a["low"][axis] - b["high"][axis], b["low"][axis] - a["high"][axis], lit(0.0)
        )
        for axis in AXES
    ]
    return _norm_at_most(gaps, max_chord_m)


def boxes_wholly_within(a: ColumnLike, b: ColumnLike, max_chord_m: float) -> Column:
    """Check that the maximum distance between two bounding boxes is at most `max_chord_m`."""
    a, b = as_column(a), as_column(b)
    spans = [
        greatest(a["high"][axis] - b["low"][axis], b["high"][axis] - a["low"][axis])
        for axis in AXES
    ]
    return _norm_at_most(spans, max_chord_m)


def _norm_at_most(vector: list[Column], max_norm: float) -> Column:
    x, y, z = vector
    return x * x + y * y + z * z <= max_norm * max_norm
