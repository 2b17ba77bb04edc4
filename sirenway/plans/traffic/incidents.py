"""Traffic conditions immediately before and after incidents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from sirenway.defaults import HEAVY_CONGESTION, STATIONS
from sirenway.functions.numeric import is_number
from sirenway.operators.timeline import highest, min_aggregate, aggregate_around, total
from sirenway.operators.traffic import to_timeline_inputs
from sirenway.operators.weather import responses_by_label

LIGHT_CONGESTION = 0.25


def speed_around_incidents(
    incidents: DataFrame, traffic: DataFrame, window_sec: int = 1800
) -> DataFrame:
    """Return mean segment speed in the `window_sec` before and after each incident, and the time to minimum speed."""
    speed_stats = aggregate_around(
        *to_timeline_inputs(incidents, traffic),
        key="xdsegid",
        reach=window_sec,
        before={"readings_before": total(lit(1)), "sum_before": total("speed")},
        after={
            "readings_after": total(lit(1)),
            "sum_after": total("speed"),
            "slowest": min_aggregate(struct("speed", "tick")),
        },
    )
    speed_before = col("sum_before") / col("readings_before")
    speed_after = col("sum_after") / col("readings_after")
    return speed_stats.select(
        "incident_id",
        zeroifnull("readings_before").alias("readings_before"),
        zeroifnull("readings_after").alias("readings_after"),
        speed_before.alias("speed_before"),
        speed_after.alias("speed_after"),
        (speed_after / speed_before).alias("speed_ratio"),
        (col("slowest.tick") - col("tick")).alias("slowest_dt"),
    )


def response_by_congestion_and_weather(
    incidents: DataFrame,
    weather: DataFrame,
    traffic: DataFrame,
    window_sec: int = 300,
    stations: Sequence[str] = STATIONS,
) -> DataFrame:
    """Return mean response time by weather label and band of peak congestion within `window_sec` of the incident."""
    with_congestion = aggregate_around(
        *to_timeline_inputs(incidents.filter(is_number("response_time_sec")), traffic),
        key="xdsegid",
        reach=window_sec,
        before={"worst_before": highest("congestion")},
        after={"worst_after": highest("congestion")},
    )
    peak_congestion = greatest("worst_before", "worst_after")
    band = (
        when(peak_congestion.isNull(), "unknown")
        .when(peak_congestion < LIGHT_CONGESTION, "free")
        .when(peak_congestion < HEAVY_CONGESTION, "slow")
        .otherwise("jammed")
    )
    return (
        responses_by_label(with_congestion, weather, stations)
        .groupBy("description", band.alias("band"))
        .agg(
            count("*").alias("incidents"),
            avg("response_time_sec").alias("avg_response_time_sec"),
        )
    )
