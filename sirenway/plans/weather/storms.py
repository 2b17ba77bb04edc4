"""Incidents during and after each period of continuous precipitation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    sequence,
    session_window,
    try_divide,
    when,
    zeroifnull,
)

from sirenway.defaults import STATIONS
from sirenway.functions.numeric import is_above, nan_to_null
from sirenway.functions.temporal import HOUR_SEC, clock_hour, slot_start
from sirenway.operators.weather import station_reports


def find_storms(weather: DataFrame, stations: Sequence[str] = STATIONS) -> DataFrame:
    """Group consecutive hours with precipitation into storms with `start_time`, `end_time` and `peak_precip_mm`.

    Sessionization runs on one row per hour with precipitation, so at most 8,784 rows per year.
    """
    hourly_precip = (
        station_reports(weather, stations)
        .filter(is_above("precip_mm", 0))
        .groupBy("clock_hour")
        .agg(F.max("precip_mm").alias("precip_mm"))
    )
    # A 90-minute session gap merges consecutive hours only.
    storm_window = session_window(slot_start("clock_hour", HOUR_SEC), "90 minutes")
    return (
        hourly_precip.groupBy(storm_window)
        .agg(
            slot_start(F.min("clock_hour"), HOUR_SEC).alias("start_time"),
            slot_start(F.max("clock_hour") + 1, HOUR_SEC).alias("end_time"),
            F.max("precip_mm").alias("peak_precip_mm"),
        )
        .drop("session_window")
    )


def storm_response(
    incidents: DataFrame,
    weather: DataFrame,
    hours_after: int = 6,
    stations: Sequence[str] = STATIONS,
) -> DataFrame:
    """Return the incident count and mean response time during each storm and in the following `hours_after` hours."""
    response_time = nan_to_null("response_time_sec")
    hourly_incidents = incidents.groupBy(
        clock_hour("time_utc").alias("clock_hour")
    ).agg(
        count("*").alias("calls"),
        count(response_time).alias("timed"),
        F.sum(response_time).alias("total_sec"),
    )

    def build_aggregates(
        condition: Column, count_alias: str, mean_alias: str
    ) -> list[Column]:
        num_incidents, num_responses, total_sec = (
            F.sum(when(condition, col(name)))
            for name in ("calls", "timed", "total_sec")
        )
        return [
            zeroifnull(num_incidents).alias(count_alias),
            try_divide(total_sec, num_responses).alias(mean_alias),
        ]

    storms = find_storms(weather, stations)
    hour_range = sequence(
        clock_hour("start_time"), clock_hour("end_time") + hours_after - 1
    )
    is_during_storm = col("clock_hour") < clock_hour("end_time")
    return (
        storms.withColumn("clock_hour", explode(hour_range))
        .join(hourly_incidents, "clock_hour", "left")
        .groupBy(*storms.columns)
        .agg(
            *build_aggregates(is_during_storm, "incidents", "avg_response_time_sec"),
            *build_aggregates(~is_during_storm, "incidents_after", "avg_after_sec"),
        )
    )
