"""Road network analysis: connected components, distance to interstates and response time smoothing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide, xxhash64, zeroifnull

from sirenway.functions.geometry import grid_index, line_length_m
from sirenway.functions.numeric import is_above, nan_to_null
from sirenway.operators.components import connected_components
from sirenway.operators.lookup import lookup_join
from sirenway.operators.network import (
    MAX_ROADS_PER_BLOCK,
    smooth_with_neighbours,
    explode_endpoints,
    distance_to_sources,
    build_road_links,
)

INTERSTATE_CLASS = 1


def road_components(roads: DataFrame) -> DataFrame:
    """Return the component id (its smallest segment id) and component size for each segment with line geometry."""
    tile = xxhash64(grid_index("a_lon", 4), grid_index("a_lat", 4))
    endpoints = build_road_links(roads).select(
        col("xdsegid").alias("node"), tile.alias("tile"), explode_endpoints()
    )
    components = connected_components(endpoints, ["lon", "lat"], area="tile")
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("component_id"), count("*").alias("component_size")
    )
    return lookup_join(components, component_stats, ["component"]).select(
        col("node").alias("xdsegid"), "component_id", "component_size"
    )


def distance_to_interstate(
    roads: DataFrame, incidents: DataFrame, block_roads: int = MAX_ROADS_PER_BLOCK
) -> DataFrame:
    """Return the distance to the nearest interstate and mean response time for each segment with line geometry.

    Distance is in metres along the network and counts only the segments in between.
    """
    links = build_road_links(roads).withColumns(
        {
            "length_m": line_length_m(),
            "is_source": col("frc").eqNullSafe(INTERSTATE_CLASS),
        }
    )
    avg_responses = incidents.groupBy("xdsegid").agg(
        avg(nan_to_null("response_time_sec")).alias("avg_response_time_sec")
    )
    return distance_to_sources(links, block_roads).join(
        avg_responses, "xdsegid", "left"
    )


def smooth_response_over_network(
    roads: DataFrame,
    incidents: DataFrame,
    global_weight: float = 1.0,
    neighbour_weight: float = 3.0,
    block_roads: int = MAX_ROADS_PER_BLOCK,
) -> DataFrame:
    """Estimate a response time for every segment with line geometry, including those with few or no incidents.

    `smoothed_sec` is the weighted mean of the segment's own positive response times (weight 1 each), the global
    mean (`global_weight`) and the mean estimate of adjacent segments (`neighbour_weight`).
    """
    segment_totals = (
        incidents.filter(is_above("response_time_sec", 0))
        .groupBy("xdsegid")
        .agg(
            count("*").alias("incidents"), F.sum("response_time_sec").alias("total_sec")
        )
    )
    links = (
        build_road_links(roads)
        .join(segment_totals, "xdsegid", "left")
        .fillna({"incidents": 0, "total_sec": 0.0})
    )
    global_mean = links.agg(try_divide(F.sum("total_sec"), F.sum("incidents"))).first()[
        0
    ]

    # Solve in multiples of the global mean so the solver still runs and counts neighbours when that mean is null.
    total_weight = col("incidents") + global_weight + neighbour_weight
    terms = {
        "base": (col("total_sec") / (global_mean or 1.0) + global_weight)
        / total_weight,
        "pull": neighbour_weight / total_weight,
        "fallback": lit(1.0),
    }
    smoothed = smooth_with_neighbours(links.withColumns(terms), block_roads=block_roads)
    return smoothed.join(segment_totals, "xdsegid", "left").select(
        "xdsegid",
        zeroifnull("incidents").alias("incidents"),
        "neighbours",
        (col("value") * lit(global_mean)).alias("smoothed_sec"),
    )
