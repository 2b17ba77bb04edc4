"""Spatiotemporal clustering of traffic jams across adjacent road segments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from sirenway.defaults import HEAVY_CONGESTION
from sirenway.functions.geometry import grid_index
from sirenway.functions.numeric import floor_div, is_at_least
from sirenway.functions.temporal import DAY_SEC, slot_start, time_slot
from sirenway.operators.components import connected_components
from sirenway.operators.filters import rename_segment_key
from sirenway.operators.lookup import lookup_join, filter_not_null
from sirenway.operators.network import ENDPOINT_COLUMNS, build_road_links
from sirenway.storage.scratch import materialize


def jam_clusters(
    traffic: DataFrame,
    roads: DataFrame,
    level: float = HEAVY_CONGESTION,
    slot_sec: int = 300,
) -> DataFrame:
    """Return one row per jam with its start and end times, first segment, size and peak congestion.

    A cell is a (segment, time slot) pair in which any congestion reading reached `level`. A jam is a connected
    component of cells, linking adjacent segments in the same slot and consecutive slots on the same segment.
    """
    congested = (
        rename_segment_key(filter_not_null(traffic, "measurement_tstamp"))
        .filter(is_at_least("congestion", level))
        .groupBy("xdsegid", time_slot("measurement_tstamp", slot_sec).alias("slot"))
        .agg(F.max("congestion").alias("congestion"))
    )
    # Materialize the generated ids so they stay stable in all downstream steps.
    with_endpoints = lookup_join(
        congested,
        build_road_links(roads).select("xdsegid", *ENDPOINT_COLUMNS),
        ["xdsegid"],
    )
    cells = materialize(
        with_endpoints.withColumn("node", monotonically_increasing_id())
    )

    slot = col("slot")
    adjacency_keys = array(
        _adjacency_key(slot, lon="a_lon", lat="a_lat"),
        _adjacency_key(slot, lon="b_lon", lat="b_lat"),
        _adjacency_key(slot, road="xdsegid"),
        _adjacency_key(slot + 1, road="xdsegid"),
    )
    area = xxhash64(
        floor_div(slot * slot_sec, DAY_SEC),
        grid_index("a_lon", 4),
        grid_index("a_lat", 4),
    )
    memberships = cells.select("node", area.alias("area"), inline(adjacency_keys))
    components = connected_components(
        memberships, ["slot", "lon", "lat", "road"], area="area"
    )

    segment_stats = (
        cells.join(components, "node")
        .groupBy("component", "xdsegid")
        .agg(
            F.min(slot).alias("first_slot"),
            F.max(slot).alias("last_slot"),
            count("*").alias("cells"),
            F.max("congestion").alias("congestion"),
        )
    )
    return (
        segment_stats.groupBy("component")
        .agg(
            slot_start(F.min("first_slot"), slot_sec).alias("start_time"),
            F.min(struct("first_slot", "xdsegid"))["xdsegid"].alias("first_xdsegid"),
            slot_start(F.max("last_slot") + 1, slot_sec).alias("end_time"),
            count("*").alias("segments"),
            F.sum("cells").alias("cells"),
            F.max("congestion").alias("peak_congestion"),
        )
        .drop("component")
    )


def _adjacency_key(slot: Column, **location_cols: str) -> Column:
    """Build a key shared by adjacent cells: a junction during a slot, or a segment at the start of a slot."""
    fields = [
        col(location_cols[name]) if name in location_cols else lit(None)
        for name in ("lon", "lat", "road")
    ]
    return struct(slot, *fields).cast(
        "struct<slot: long, lon: double, lat: double, road: long>"
    )
