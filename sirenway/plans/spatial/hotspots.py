"""Detect hotspots of arbitrary shape using exact, grid-based DBSCAN clustering."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from sirenway.functions.geometry import has_valid_coordinates
from sirenway.functions.sphere import chord_m, grid_cell, to_cartesian
from sirenway.operators.components import connected_components
from sirenway.operators.lookup import lookup_join
from sirenway.operators.proximity import (
    DENSE_CELL_THRESHOLD,
    join_nearby,
    find_adjacent_groups,
)
from sirenway.storage.scratch import materialize

_POSITION_COLUMNS = ["latitude", "longitude"]


def incident_hotspots(
    incidents: DataFrame,
    radius_m: float = 50.0,
    min_incidents: int = 10,
    crowd_size: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Return the DBSCAN `kind` and `hotspot_id` of each incident with valid coordinates.

    An incident is 'core' if at least `min_incidents`, including itself, lie within `radius_m`, 'border' if it
    neighbours a core incident, and 'noise' otherwise. Connected core incidents form a hotspot identified by
    their smallest id. A border incident takes the smallest neighbouring hotspot id.

    Incidents with identical coordinates are aggregated into one location. Grid cells are small enough that
    all locations in a cell are neighbours, so a cell with at least `min_incidents` is core without any distance
    checks, and connected components are computed over cells rather than incidents.
    """
    chord = chord_m(radius_m)
    valid_incidents = incidents.filter(has_valid_coordinates())
    locations = _flag_core_locations(
        _assign_locations_to_cells(valid_incidents, chord), chord, min_incidents
    )
    core_locations = locations.filter("core")
    is_dense = col("cell_spots") > max(crowd_size, min_incidents)

    # The source of an edge to a core cell is either another core cell or a single non-core location.
    source_id = when(col("core"), col("cell_id")).otherwise(col("spot_id"))
    sparse_locations = locations.filter(~is_dense).select(
        source_id.alias("reacher"), "core", "point"
    )
    edges = materialize(
        join_nearby(sparse_locations, core_locations.select("cell_id", "point"), chord)
        .select("reacher", "core", "other.cell_id")
        .distinct()
    )
    core_edges = (
        edges.filter("core")
        .select("reacher", "cell_id")
        .union(find_adjacent_groups(locations.filter(is_dense), "cell_id", chord))
    )
    hotspot_cells = _assign_hotspot_ids(core_locations, core_edges)

    core_labels = hotspot_cells.select(
        col("cell_id").alias("reacher"), lit(True).alias("core"), "hotspot_id"
    )
    border_labels = (
        lookup_join(edges.filter(~col("core")), hotspot_cells, ["cell_id"])
        .groupBy("reacher", "core")
        .agg(F.min("hotspot_id").alias("hotspot_id"))
    )
    labelled = lookup_join(
        locations.withColumn("reacher", source_id),
        core_labels.union(border_labels),
        ["reacher", "core"],
        "left",
    )
    kind = (
        when(col("core"), "core")
        .when(isnotnull("hotspot_id"), "border")
        .otherwise("noise")
    )
    location_labels = labelled.select(
        *_POSITION_COLUMNS, kind.alias("kind"), "hotspot_id"
    )
    return lookup_join(valid_incidents, location_labels, _POSITION_COLUMNS).select(
        "incident_id", "kind", "hotspot_id"
    )


def _assign_locations_to_cells(incidents: DataFrame, chord: float) -> DataFrame:
    locations = (
        incidents.groupBy(*_POSITION_COLUMNS)
        .agg(count("*").alias("calls"), F.min("incident_id").alias("spot_id"))
        .withColumn("point", to_cartesian())
        .withColumn("cell", grid_cell("point", 0.999 * chord / math.sqrt(3)))
    )
    cell_stats = locations.groupBy("cell").agg(
        F.min("spot_id").alias("cell_id"),
        count("*").alias("cell_spots"),
        F.sum("calls").alias("cell_calls"),
    )
    return materialize(lookup_join(locations, cell_stats, ["cell"]).drop("cell"))


def _flag_core_locations(
    locations: DataFrame, chord: float, min_incidents: int
) -> DataFrame:
    locations_to_check = locations.filter(col("cell_calls") < min_incidents).select(
        "spot_id", "point"
    )
    neighbour_counts = (
        join_nearby(locations_to_check, locations.select("calls", "point"), chord)
        .groupBy("spot_id")
        .agg(F.sum("other.calls").alias("near_calls"))
    )
    is_core = coalesce("near_calls", "cell_calls") >= min_incidents
    return materialize(
        locations.join(neighbour_counts, "spot_id", "left").withColumn("core", is_core)
    )


def _assign_hotspot_ids(core_locations: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each core cell a `hotspot_id`: the smallest core incident id in its connected component."""
    cells = core_locations.groupBy("cell_id").agg(F.min("spot_id").alias("first_call"))
    memberships = edges.toDF("node", "cell_id").union(
        cells.select("cell_id", "cell_id")
    )
    components = connected_components(memberships, ["cell_id"]).withColumnRenamed(
        "node", "cell_id"
    )
    hotspot_ids = (
        components.join(cells, "cell_id")
        .groupBy("component")
        .agg(F.min("first_call").alias("hotspot_id"))
    )
    return lookup_join(components, hotspot_ids, ["component"]).drop("component")
