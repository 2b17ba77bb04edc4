"""Speed and congestion statistics by hour and by weather label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, try_divide, when

from sirenway.defaults import LOCAL_ZONE, STATIONS
from sirenway.functions.numeric import nan_to_null
from sirenway.functions.temporal import is_weekend, local_hour
from sirenway.operators.filters import moving_readings, with_date_hour
from sirenway.operators.percentiles import compute_percentiles
from sirenway.operators.traffic import select_segment_readings
from sirenway.operators.weather import weight_by_label


def avg_congestion_by_hour(traffic: DataFrame) -> DataFrame:
    """Return the network-wide row count and mean congestion per UTC date and hour, without filtering on speed."""
    return (
        with_date_hour(traffic, "measurement_tstamp")
        .groupBy("date", "hour")
        .agg(
            count("*").alias("readings"),
            avg(nan_to_null("congestion")).alias("avg_congestion"),
        )
    )


def traffic_speed_profile(traffic: DataFrame, time_zone: str = LOCAL_ZONE) -> DataFrame:
    """Return the harmonic mean and percentiles of speed per segment and local hour, for weekdays and weekends."""
    readings = moving_readings(traffic).withColumns(
        {
            "weekend": is_weekend("measurement_tstamp", time_zone),
            "local_hour": local_hour("measurement_tstamp", time_zone),
        }
    )
    return compute_percentiles(
        readings,
        ["xd_id", "weekend", "local_hour"],
        "speed",
        {"p15_speed": 0.15, "median_speed": 0.5, "p85_speed": 0.85},
        F.sum("ties").alias("readings"),
        (F.sum("ties") / F.sum(col("ties") / col("speed"))).alias("harmonic_speed"),
    )


def traffic_speed_by_weather(
    traffic: DataFrame,
    weather: DataFrame,
    roads: DataFrame,
    stations: Sequence[str] = STATIONS,
) -> DataFrame:
    """Return mean speed, speed relative to the segment mean, and congestion per road class and weather label.

    The feed is scanned once and pre-aggregated by segment and label. Dividing each sum by the segment mean is
    equivalent to normalizing the individual readings.
    """
    partial_sums = (
        weight_by_label(
            select_segment_readings(traffic),
            weather,
            stations,
            time="measurement_tstamp",
        )
        .groupBy("xdsegid", "description")
        .agg(
            count("*").alias("readings"),
            F.sum("speed").alias("speed"),
            count("congestion").alias("congestion_readings"),
            F.sum("congestion").alias("congestion"),
            count_if("first_label").alias("readings_once"),
            F.sum(when(col("first_label"), col("speed"))).alias("speed_once"),
        )
    )
    segment_window = Window.partitionBy("xdsegid")
    segment_mean = F.sum("speed_once").over(segment_window) / F.sum(
        "readings_once"
    ).over(segment_window)
    return (
        partial_sums.withColumn("relative_speed", col("speed") / segment_mean)
        .filter(isnotnull("description"))
        .join(roads.select("xdsegid", "frc"), "xdsegid")
        .groupBy("frc", "description")
        .agg(
            F.sum("readings").alias("readings"),
            (F.sum("speed") / F.sum("readings")).alias("avg_speed"),
            (F.sum("relative_speed") / F.sum("readings")).alias("avg_relative_speed"),
            try_divide(F.sum("congestion"), F.sum("congestion_readings")).alias(
                "avg_congestion"
            ),
        )
    )
