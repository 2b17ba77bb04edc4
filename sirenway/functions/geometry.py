"""Expressions for coordinates and road geometries. A geometry is a GeoJSON `struct(type, coordinates)` in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    arrays_zip,
    atan2,
    coalesce,
    cos,
    floor,
    greatest,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
)

from sirenway.functions.numeric import ColumnLike, as_column

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = 111_195.0


def has_valid_coordinates(
    latitude: ColumnLike = "latitude", longitude: ColumnLike = "longitude"
) -> Column:
    """Check that the coordinates are in range and not (0, 0), which devices report when they have no GPS fix."""
    latitude = as_column(latitude)
    longitude = as_column(longitude)
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def line_positions(geometry: ColumnLike = "geometry") -> Column:
    """Return the coordinates of a LineString, or null for any other geometry."""
    geometry = as_column(geometry)
    return when(geometry["type"] == "LineString", geometry["coordinates"])


def vertex_count(geometry: ColumnLike = "geometry") -> Column:
    """Return the number of vertices in a LineString, or 0 for any other geometry."""
    return coalesce(array_size(line_positions(geometry)), lit(0))


def as_point(position: Column) -> Column:
    """Convert a GeoJSON position to `struct(lon, lat)`, dropping any elevation."""
    return struct(position[0].alias("lon"), position[1].alias("lat"))


def line_to_points(geometry: ColumnLike = "geometry") -> Column:
    """Return a LineString's vertices as an array of `struct(lon, lat)`, preserving order and duplicates."""
    return transform(line_positions(geometry), as_point)


def line_start(geometry: ColumnLike = "geometry") -> Column:
    """Return a LineString's first vertex, with null fields if there is none."""
    return as_point(try_element_at(line_positions(geometry), lit(1)))


def line_end(geometry: ColumnLike = "geometry") -> Column:
    """Return a LineString's last vertex, with null fields if there is none."""
    return as_point(try_element_at(line_positions(geometry), lit(-1)))


def line_segments(geometry: ColumnLike = "geometry") -> Column:
    """Return the endpoints of each line segment in a LineString as an array of `struct(head, tail)`."""
    positions = line_positions(geometry)
    num_segments = greatest(vertex_count(geometry) - 1, lit(0))
    return arrays_zip(
        F.slice(positions, 1, num_segments).alias("head"),
        F.slice(positions, 2, num_segments).alias("tail"),
    )


def great_circle_m(
    lat_a: ColumnLike, lon_a: ColumnLike, lat_b: ColumnLike, lon_b: ColumnLike
) -> Column:
    """Return the haversine distance in metres, or null if any coordinate is null."""
    lat_a, lon_a, lat_b, lon_b = map(as_column, (lat_a, lon_a, lat_b, lon_b))
    lat_term = sin(radians(lat_b - lat_a) / 2)
    lon_term = sin(radians(lon_b - lon_a) / 2)
    haversine = (
        lat_term * lat_term
        + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term * lon_term
    )
    # For antipodal points, floating-point error can push the haversine slightly above 1.
    return 2 * EARTH_RADIUS_M * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))


def line_length_m(geometry: ColumnLike = "geometry") -> Column:
    """Return the great-circle length of a LineString, or 0 for any other geometry."""

    def add_segment_length(acc: Column, segment: Column) -> Column:
        start, end = segment["head"], segment["tail"]
        return acc + great_circle_m(start[1], start[0], end[1], end[0])

    return coalesce(
        aggregate(line_segments(geometry), lit(0.0), add_segment_length), lit(0.0)
    )


def grid_index(degrees: ColumnLike, cells_per_degree: Column | int) -> Column:
    return floor(as_column(degrees) * cells_per_degree)
