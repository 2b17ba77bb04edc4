"""Snap incidents to the nearest road by their coordinates."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count,
    explode,
    floor,
    greatest,
    hypot,
    inline,
    least,
    lit,
    radians,
    sequence,
    struct,
    try_divide,
    zeroifnull,
)

from sirenway.functions.geometry import (
    METRES_PER_DEGREE,
    has_valid_coordinates,
    line_segments,
)
from sirenway.functions.numeric import ColumnLike, clamp
from sirenway.operators.lookup import lookup_join
from sirenway.storage.scratch import materialize

# Distances within this tolerance are ties. It absorbs rounding error when roads meet at the nearest point.
TIE_TOLERANCE_M = 0.001

# Subdivide a cell if joining its positions and edges would produce more than this many pairs per input row.
MAX_PAIRS_PER_ROW = 100

_POSITION_COLUMNS = ["latitude", "longitude"]
_EDGE_COLUMNS = ["xdsegid", "x0", "y0", "x1", "y1"]
_CELL_COLUMNS = ["cell_x", "cell_y"]


def snap_incidents_to_roads(
    incidents: DataFrame,
    roads: DataFrame,
    max_distance_m: float = 100.0,
    max_pairs_per_row: int = MAX_PAIRS_PER_ROW,
) -> DataFrame:
    """Find each incident's nearest road within `max_distance_m` and flag whether it matches the recorded road.

    Incidents without valid coordinates are dropped. Each road edge is indexed by the grid cells in range of it,
    so each distinct position joins on its own cell only. Ties are broken by the smallest road id.
    """
    valid_incidents = incidents.filter(has_valid_coordinates())
    distance = col("distance_m")
    nearest_roads = (
        _find_candidate_edges(
            valid_incidents.select(*_POSITION_COLUMNS).distinct(),
            _distinct_edges(roads),
            max_distance_m,
            max_pairs_per_row,
        )
        .select(
            *_POSITION_COLUMNS,
            "xdsegid",
            _distance_to_edge(_longitude_scale("latitude")).alias("distance_m"),
        )
        .filter(distance <= max_distance_m)
        .groupBy(*_POSITION_COLUMNS, "xdsegid")
        .agg(F.min(distance).alias("distance_m"))
        .withColumn(
            "least_m", F.min(distance).over(Window.partitionBy(*_POSITION_COLUMNS))
        )
        .filter(distance <= col("least_m") + TIE_TOLERANCE_M)
        .groupBy(*_POSITION_COLUMNS)
        .agg(
            F.min("xdsegid").alias("nearest_xdsegid"),
            F.round(F.min(distance), 2).alias("distance_m"),
        )
    )
    matches_recorded_road = col("nearest_xdsegid") == col("xdsegid")
    return lookup_join(
        valid_incidents, nearest_roads, _POSITION_COLUMNS, "left"
    ).select(
        "incident_id",
        "nearest_xdsegid",
        "distance_m",
        matches_recorded_road.alias("agrees"),
    )


def _distinct_edges(roads: DataFrame) -> DataFrame:
    """Return distinct edges from `(x0, y0)` to `(x1, y1)` in degrees, keeping the smallest road id for each."""
    head, tail = col("head"), col("tail")
    return (
        roads.select("xdsegid", inline(line_segments()))
        .groupBy(
            head[0].alias("x0"),
            head[1].alias("y0"),
            tail[0].alias("x1"),
            tail[1].alias("y1"),
        )
        .agg(F.min("xdsegid").alias("xdsegid"))
    )


def _find_candidate_edges(
    positions: DataFrame, edges: DataFrame, radius_m: float, max_pairs_per_row: int
) -> DataFrame:
    """Join each position to its candidate nearest edges, subdividing dense cells before joining them."""
    cell_degrees = 2 * (radius_m + TIE_TOLERANCE_M) / METRES_PER_DEGREE
    grid_y = col("latitude") / cell_degrees
    grid_x = col("longitude") / _cell_width(floor(grid_y), cell_degrees)
    positions = positions.withColumns(
        {"cell_x": floor(grid_x), "cell_y": floor(grid_y)}
    )
    edges = _index_edges_by_cell(edges, cell_degrees)
    candidates_by_level = []
    while True:
        dense_cells = materialize(
            _find_dense_cells(positions, edges, max_pairs_per_row)
        )
        candidates = lookup_join(
            positions, dense_cells, _CELL_COLUMNS, "left_anti"
        ).join(edges.hint("merge"), _CELL_COLUMNS)
        candidates_by_level.append(
            candidates.select(*_POSITION_COLUMNS, *_EDGE_COLUMNS)
        )
        if dense_cells.isEmpty():
            return reduce(DataFrame.union, candidates_by_level)

        scale = 4 ** len(candidates_by_level)
        child_cell_columns = {
            "parent": struct(*_CELL_COLUMNS),
            "cell_x": floor(grid_x * scale),
            "cell_y": floor(grid_y * scale),
        }
        positions = materialize(
            lookup_join(positions, dense_cells, _CELL_COLUMNS).withColumns(
                child_cell_columns
            )
        )
        edges = materialize(_assign_edges_to_child_cells(edges, positions))


def _index_edges_by_cell(edges: DataFrame, cell_degrees: float) -> DataFrame:
    """Replicate each edge to every grid cell within half a cell of it. Long edges are indexed piecewise."""
    x0, y0, x1, y1, piece_index, num_pieces = map(
        col, ("x0", "y0", "x1", "y1", "piece", "pieces")
    )
    extent = greatest(
        F.abs(x1 - x0) * greatest(_longitude_scale(y0), _longitude_scale(y1)),
        F.abs(y1 - y0),
    )

    def explode_cell_range(start: Column, end: Column, width: Column | float) -> Column:
        endpoints = [
            (start + (end - start) * (piece_index + offset) / num_pieces) / width
            for offset in (0, 1)
        ]
        return explode(
            sequence(floor(least(*endpoints) - 0.5), floor(greatest(*endpoints) + 0.5))
        )

    return (
        edges.withColumn("pieces", floor(extent / (2 * cell_degrees)) + 1)
        .withColumn("piece", explode(sequence(lit(0), num_pieces - 1)))
        .withColumn("cell_y", explode_cell_range(y0, y1, cell_degrees))
        .withColumn(
            "cell_x",
            explode_cell_range(x0, x1, _cell_width(col("cell_y"), cell_degrees)),
        )
        .select(*_CELL_COLUMNS, *_EDGE_COLUMNS)
    )


def _find_dense_cells(
    positions: DataFrame, edges: DataFrame, max_pairs_per_row: int
) -> DataFrame:
    """Return cells whose join fan-out exceeds the limit and whose positions span more than the tie tolerance."""
    num_positions = count("latitude")
    num_edges = count("xdsegid")
    return (
        positions.unionByName(edges, allowMissingColumns=True)
        .groupBy(*_CELL_COLUMNS)
        .agg(
            (
                (
                    num_positions / (num_positions + num_edges) * num_edges
                    > max_pairs_per_row
                )
                & (_diagonal_m() > TIE_TOLERANCE_M)
            ).alias("crowded")
        )
        .filter("crowded")
        .select(*_CELL_COLUMNS)
    )


def _assign_edges_to_child_cells(edges: DataFrame, positions: DataFrame) -> DataFrame:
    """Assign each `parent` cell's edges to the child cells in which they could be the nearest edge.

    Every position is within half a diagonal of the centre of the bounding box of its cell's positions. An edge
    can therefore be pruned if another edge is closer to that centre by more than the diagonal.
    """
    child_cells = positions.groupBy("parent", *_CELL_COLUMNS).agg(
        *[((F.min(axis) + F.max(axis)) / 2).alias(axis) for axis in _POSITION_COLUMNS],
        F.min(_longitude_scale("latitude")).alias("least_east"),
        F.max(_longitude_scale("latitude")).alias("most_east"),
        _diagonal_m().alias("diagonal_m"),
    )
    candidates = lookup_join(
        edges.select(struct(*_CELL_COLUMNS).alias("parent"), *_EDGE_COLUMNS),
        child_cells,
        ["parent"],
    )
    upper_bound = (
        _distance_to_edge(col("most_east")) + col("diagonal_m") + 2 * TIE_TOLERANCE_M
    )
    with_bounds = lookup_join(
        candidates,
        candidates.groupBy(*_CELL_COLUMNS).agg(F.min(upper_bound).alias("limit_m")),
        _CELL_COLUMNS,
    )
    return with_bounds.filter(
        _distance_to_edge(col("least_east")) <= col("limit_m")
    ).select(*_CELL_COLUMNS, *_EDGE_COLUMNS)


def _cell_width(grid_row: Column, cell_degrees: float) -> Column:
    """Return a grid row's cell width in degrees of longitude, such that cells are never narrower than they are tall."""
    poleward_latitude = least(
        greatest(F.abs(grid_row), F.abs(grid_row + 1)) * cell_degrees, lit(90.0)
    )
    return cell_degrees / _longitude_scale(poleward_latitude)


def _diagonal_m() -> Column:
    """Aggregate positions to their bounding-box diagonal, an upper bound on the distance between any two."""
    latitude_span, longitude_span = (
        F.max(axis) - F.min(axis) for axis in _POSITION_COLUMNS
    )
    return METRES_PER_DEGREE * hypot(
        latitude_span, longitude_span * F.max(_longitude_scale("latitude"))
    )


def _longitude_scale(latitude: ColumnLike) -> Column:
    """Return the length of a degree of longitude relative to a degree of latitude."""
    return cos(radians(latitude))


def _distance_to_edge(longitude_scale: Column) -> Column:
    """Return the planar distance in metres from the position to the edge, scaling longitude by `longitude_scale`."""
    x = (col("x0") - col("longitude")) * longitude_scale
    y = col("y0") - col("latitude")
    dx = (col("x1") - col("x0")) * longitude_scale
    dy = col("y1") - col("y0")
    edge_fraction = clamp(
        zeroifnull(try_divide(-(x * dx + y * dy), dx * dx + dy * dy)), 0.0, 1.0
    )
    return METRES_PER_DEGREE * hypot(x + edge_fraction * dx, y + edge_fraction * dy)
