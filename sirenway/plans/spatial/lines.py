"""Measuring and simplifying road lines."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from sirenway.functions.geometry import (
    METRES_PER_DEGREE,
    line_length_m,
    line_positions,
    vertex_count,
)
from sirenway.kernels.lines import simplify_batches
from sirenway.operators.lookup import lookup_join


def incident_rate_per_km(incidents: DataFrame, roads: DataFrame) -> DataFrame:
    """Return each segment's length and incidents per kilometre, plus the rate for its road class.

    Class rates include only segments with a positive length.
    """
    segment_rates = (
        roads.select("xdsegid", "frc", line_length_m().alias("length_m"))
        .join(
            incidents.groupBy("xdsegid").agg(count("*").alias("incidents")),
            "xdsegid",
            "left",
        )
        .fillna({"incidents": 0})
        .withColumn("incidents_per_km", try_divide("incidents", col("length_m") / 1000))
    )
    incident_count = F.sum(when(col("length_m") > 0, col("incidents")))
    class_rates = segment_rates.groupBy("frc").agg(
        try_divide(incident_count, F.sum("length_m") / 1000).alias("class_per_km")
    )
    return lookup_join(segment_rates, class_rates, ["frc"], match_nulls=True)


def simplify_road_lines(roads: DataFrame, tolerance_m: float = 5.0) -> DataFrame:
    """Return the vertices kept by Douglas-Peucker. Dropped vertices lie within `tolerance_m` of the simplified line."""
    lines = roads.filter(vertex_count() >= 2).select(
        "xdsegid", line_positions().alias("positions")
    )
    simplify = partial(
        simplify_batches, tolerance_m=tolerance_m, metres_per_degree=METRES_PER_DEGREE
    )
    return lines.mapInArrow(
        simplify, "xdsegid long, vertex_idx int, lon double, lat double"
    )
