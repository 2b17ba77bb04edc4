"""Detect secondary incidents, which may have been caused by an earlier incident nearby."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, unix_micros, unix_seconds

from sirenway.functions.geometry import great_circle_m, has_valid_coordinates
from sirenway.functions.sphere import chord_m, to_cartesian
from sirenway.operators.lookup import lookup_join, filter_not_null
from sirenway.operators.proximity import (
    DENSE_CELL_THRESHOLD,
    aggregate_recent_neighbours,
)
from sirenway.operators.timeline import min_aggregate, total
from sirenway.storage.scratch import materialize


def secondary_incidents(
    incidents: DataFrame,
    radius_m: float = 300.0,
    min_gap_sec: int = 120,
    max_gap_sec: int = 3600,
    crowd_size: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Return incidents that have at least one candidate primary incident.

    `candidates` counts incidents within `radius_m` that occurred more than `min_gap_sec` and at most
    `max_gap_sec` earlier. `primary_id` is the latest candidate, with ties broken by smallest id. Incidents with
    the same coordinates in the same second share a result, so they are grouped before the neighbour search.
    """
    point_keys = ["latitude", "longitude", "tick"]
    valid_incidents = (
        filter_not_null(incidents, "time_utc")
        .filter(has_valid_coordinates())
        .withColumn("tick", unix_seconds("time_utc"))
    )
    latest_first = struct(
        (-unix_micros("time_utc")).alias("age"), "incident_id", *point_keys
    )
    points = materialize(
        valid_incidents.groupBy(*point_keys)
        .agg(count("*").alias("calls"), F.min(latest_first).alias("latest"))
        .withColumns({"spot_id": col("latest.incident_id"), "point": to_cartesian()})
    )
    aggregates = {"candidates": total("calls"), "primary": min_aggregate("latest")}
    neighbour_stats = aggregate_recent_neighbours(
        points,
        "spot_id",
        chord_m(radius_m),
        (min_gap_sec, max_gap_sec),
        aggregates,
        crowd_size,
    )
    return lookup_join(
        valid_incidents,
        neighbour_stats.join(points.select("spot_id", *point_keys), "spot_id"),
        point_keys,
    ).select(
        "incident_id",
        "candidates",
        col("primary.incident_id").alias("primary_id"),
        (col("tick") - col("primary.tick")).alias("gap_sec"),
        great_circle_m(
            "latitude", "longitude", "primary.latitude", "primary.longitude"
        ).alias("distance_m"),
    )
