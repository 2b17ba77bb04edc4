"""Incident counts and response times by weather label."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    grouping,
    grouping_id,
    row_number,
    sqrt,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from sirenway.defaults import CLEAR_SKY, COUNTY, STATIONS, WEATHER_LABELS
from sirenway.functions.temporal import clock_hour
from sirenway.operators.filters import filter_county, filter_stations, filter_weather
from sirenway.operators.lookup import as_scalar_subquery, filter_not_null
from sirenway.operators.percentiles import compute_percentiles
from sirenway.operators.roads import with_road_columns
from sirenway.operators.weather import (
    first_label_per_station,
    hourly_labels,
    mean_from_sums,
    weighted_mean_response,
    responses_by_label,
    weighted_response_sums,
    weight_by_label,
)
from sirenway.storage.scratch import materialize


def response_by_weather(
    incidents: DataFrame,
    weather: DataFrame,
    stations: Sequence[str] = STATIONS,
    baseline: str = CLEAR_SKY,
) -> DataFrame:
    """Return response time statistics per weather label, with Welch's t-statistic against `baseline`."""
    mean = col("avg_response_time_sec")
    responses = responses_by_label(incidents, weather, stations)
    moments = responses.groupBy("description").agg(
        count("*").alias("incidents"),
        avg("response_time_sec").alias("avg_response_time_sec"),
        stddev_samp("response_time_sec").alias("stddev_sec"),
    )
    percentiles = compute_percentiles(
        responses,
        ["description"],
        "response_time_sec",
        {"median_sec": 0.5, "p90_sec": 0.9},
    )
    label_stats = materialize(moments.join(percentiles, "description"))
    variance_of_mean = F.pow("stddev_sec", 2) / col("incidents")
    baseline_stats = as_scalar_subquery(
        filter_weather(label_stats, baseline).select(
            mean.alias("mean"), variance_of_mean.alias("variance")
        )
    )
    welch_t = try_divide(
        mean - col("clear.mean"), sqrt(variance_of_mean + col("clear.variance"))
    )
    return label_stats.withColumn("clear", baseline_stats).select(
        *label_stats.columns,
        try_divide(mean, "clear.mean").alias("ratio_to_clear"),
        when(col("description") != baseline, welch_t).alias("welch_t"),
    )


def incident_rate_by_weather(
    incidents: DataFrame,
    weather: DataFrame,
    stations: Sequence[str] = STATIONS,
    baseline: str = CLEAR_SKY,
) -> DataFrame:
    """Return the hourly incident rate per weather label, including hours with no incidents."""
    rates = (
        hourly_labels(weather, stations)
        .join(_calls_per_hour(incidents), "clock_hour", "left")
        .groupBy("description")
        .agg(
            count("*").alias("weather_hours"),
            F.sum(zeroifnull("incidents")).alias("incidents"),
        )
        .withColumn("incidents_per_hour", col("incidents") / col("weather_hours"))
    )
    baseline_rate = (
        filter_weather(rates, baseline).select("incidents_per_hour").scalar()
    )
    return rates.withColumn(
        "ratio_to_clear", try_divide("incidents_per_hour", baseline_rate)
    )


def response_cube(
    incidents: DataFrame,
    weather: DataFrame,
    roads: DataFrame,
    stations: Sequence[str] = STATIONS,
) -> DataFrame:
    """Return mean response time by county, road class and weather label, with all subtotals.

    `total_level` is a bitmask of the rolled-up dimensions (county 4, class 2, label 1), which distinguishes
    subtotals from null keys. The cube runs on pre-aggregated groups rather than on individual incidents.
    """
    dimensions = "county", "frc", "description"
    base_aggregates = (
        weight_by_label(
            with_road_columns(incidents, roads, "county", "frc"), weather, stations
        )
        .groupBy(*dimensions)
        .agg(
            *weighted_response_sums(),
            count("*").alias("under_label"),
            count_if("first_label").alias("once"),
        )
    )
    distinct_incident_count = when(
        grouping("description") == 1, F.sum("once")
    ).otherwise(F.sum("under_label"))
    return (
        base_aggregates.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("total_level"),
            distinct_incident_count.alias("incidents"),
            *[
                F.sum(name).alias(name)
                for name in ("pairs", "timed_pairs", "total_sec")
            ],
        )
        .select("total_level", *dimensions, "pairs", "incidents", mean_from_sums())
    )


def segment_weather_pivot(
    incidents: DataFrame,
    weather: DataFrame,
    stations: Sequence[str] = STATIONS,
    labels: Sequence[str] = WEATHER_LABELS,
) -> DataFrame:
    """Pivot mean response time to one row per segment with incidents and one column per label, e.g. `mix_snow_rain`."""
    weighted_incidents = weight_by_label(
        filter_not_null(incidents, "xdsegid"), weather, stations
    )
    pivoted = (
        weighted_incidents.groupBy("xdsegid")
        .pivot("description", list(labels))
        .agg(weighted_mean_response())
    )
    return pivoted.toDF(
        "xdsegid", *[re.sub(r"\W+", "_", label.lower()) for label in labels]
    )


def slowest_segments_by_weather(
    incidents: DataFrame,
    weather: DataFrame,
    roads: DataFrame,
    top_n: int = 10,
    min_incidents: int = 3,
    stations: Sequence[str] = STATIONS,
    county: str = COUNTY,
) -> DataFrame:
    """Return the county's `top_n` segments by mean response time per label, among those with at least `min_incidents`.

    Spark applies the limit on `place` in each task before the shuffle, so no single task has to sort all of a
    label's segments.
    """
    segment_means = (
        responses_by_label(incidents, weather, stations)
        .groupBy("description", "xdsegid")
        .agg(
            count("*").alias("incidents"),
            avg("response_time_sec").alias("avg_response_time_sec"),
        )
        .filter(col("incidents") >= min_incidents)
    )
    rank_window = Window.partitionBy("description").orderBy(
        desc("avg_response_time_sec"), "xdsegid"
    )
    return (
        segment_means.join(
            filter_county(roads, county).select("xdsegid", "road_name"), "xdsegid"
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "description",
            "place",
            "xdsegid",
            "road_name",
            "incidents",
            "avg_response_time_sec",
        )
    )


def station_agreement(
    incidents: DataFrame, weather: DataFrame, stations: Sequence[str] = STATIONS
) -> DataFrame:
    """Count hours and incidents per combination of station labels (e.g. `kbna_label`); null means none reported."""
    label_columns = [f"{station.lower()}_label" for station in stations]
    station_labels = (
        first_label_per_station(filter_stations(weather, stations))
        .groupBy("clock_hour")
        .pivot("station_id", list(stations))
        .agg(F.max("description"))
        .toDF("clock_hour", *label_columns)
    )
    return (
        station_labels.join(_calls_per_hour(incidents), "clock_hour", "full")
        .groupBy(*label_columns)
        .agg(
            count("*").alias("hour_count"),
            F.sum(zeroifnull("incidents")).alias("incidents"),
        )
    )


def _calls_per_hour(incidents: DataFrame) -> DataFrame:
    valid_incidents = filter_not_null(incidents, "time_utc")
    return valid_incidents.groupBy(clock_hour("time_utc").alias("clock_hour")).agg(
        count("*").alias("incidents")
    )
