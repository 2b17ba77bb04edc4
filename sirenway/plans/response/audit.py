"""Data quality audit of incidents that are missing or incomplete on the maps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from sirenway.defaults import COUNTY, STATIONS
from sirenway.functions.geometry import vertex_count
from sirenway.functions.numeric import is_number
from sirenway.functions.temporal import event_date
from sirenway.operators.roads import with_road_columns
from sirenway.operators.weather import hourly_labels, join_hourly


def map_loss_audit(
    incidents: DataFrame,
    weather: DataFrame,
    roads: DataFrame,
    stations: Sequence[str] = STATIONS,
    county: str = COUNTY,
) -> DataFrame:
    """Count incidents by date and first failed map coverage check, or 'complete' if all checks pass."""
    labelled_hours = (
        hourly_labels(weather, stations)
        .groupBy("clock_hour")
        .agg(lit(True).alias("labelled"))
    )
    with_roads = with_road_columns(
        incidents, roads.withColumn("vertices", vertex_count()), "county", "vertices"
    )
    reason = (
        when(isnull("xdsegid"), "no_segment")
        .when(isnull("vertices"), "unknown_segment")
        .when(~col("county").eqNullSafe(county), "other_county")
        .when(col("vertices") == 0, "no_vertices")
        .when(isnull("time_utc"), "no_time")
        .when(~is_number("response_time_sec"), "no_response")
        .when(isnull("labelled"), "no_weather")
        .otherwise("complete")
    )
    return (
        join_hourly(with_roads, labelled_hours, "left")
        .groupBy(event_date("time_utc").alias("date"), reason.alias("reason"))
        .agg(count("*").alias("incidents"))
        .withColumn(
            "day_share",
            col("incidents") / F.sum("incidents").over(Window.partitionBy("date")),
        )
    )
