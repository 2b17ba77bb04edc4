"""Joins between timestamped rows and weather reports from the same hour.

The maps pair an incident with every report from the selected stations in its UTC date and hour, so its weight
is its report count, or 1 if there are no reports. Only `join_weather` returns the individual pairs. The other
operators pre-aggregate the weather to hourly counts and use them as a weight column named `pairs`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    explode,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    unix_micros,
    when,
)

from sirenway.defaults import STATIONS
from sirenway.functions.numeric import floor_div, is_number, nan_to_null, weighted_mean
from sirenway.functions.temporal import HOUR_SEC, MICROS_PER_SEC, clock_hour
from sirenway.operators.filters import filter_stations
from sirenway.operators.lookup import lookup_join, filter_not_null
from sirenway.sources.schemas import WEATHER_MEASURES

# Output columns of `weighted_response_sums`.
PAIR_SUMS = ("pairs", "timed_pairs", "total_sec")


def station_reports(
    weather: DataFrame, stations: Sequence[str] = STATIONS
) -> DataFrame:
    """Return the given stations' reports that have a timestamp, adding `clock_hour`."""
    reports = filter_not_null(filter_stations(weather, stations), "timestamp_utc")
    return reports.withColumn("clock_hour", clock_hour("timestamp_utc"))


def hourly_labels(weather: DataFrame, stations: Sequence[str] = STATIONS) -> DataFrame:
    """Return the distinct pairs of `clock_hour` and non-null `description`."""
    labelled = filter_not_null(station_reports(weather, stations), "description")
    return labelled.select("clock_hour", "description").distinct()


def first_label_per_station(weather: DataFrame) -> DataFrame:
    """Return the earliest non-null `description` per `clock_hour` and station, breaking ties by smallest value."""
    return (
        filter_not_null(weather, "station_id", "timestamp_utc", "description")
        .groupBy(clock_hour("timestamp_utc").alias("clock_hour"), "station_id")
        .agg(
            F.min(struct("timestamp_utc", "description"))["description"].alias(
                "description"
            )
        )
    )


def hourly_measures(
    weather: DataFrame, stations: Sequence[str] = STATIONS
) -> DataFrame:
    """Compute mean temperature, precipitation, wind and visibility per `clock_hour`."""
    means = [avg(nan_to_null(name)).alias(name) for name in WEATHER_MEASURES]
    return station_reports(weather, stations).groupBy("clock_hour").agg(*means)


def join_hourly(
    df: DataFrame, hourly_df: DataFrame, how: str = "inner", time: str = "time_utc"
) -> DataFrame:
    """Derive `clock_hour` from the `time` column and join `hourly_df` on it."""
    return lookup_join(
        df.withColumn("clock_hour", clock_hour(time)), hourly_df, ["clock_hour"], how
    )


def join_weather(
    incidents: DataFrame, weather: DataFrame, stations: Sequence[str] = STATIONS
) -> DataFrame:
    """Left join each incident to every weather report in the same hour.

    Weather columns that collide with an incident column, such as `received_at`, are prefixed with `weather_`.
    """
    renames = {
        name: f"weather_{name}" for name in weather.columns if name in incidents.columns
    }
    reports = station_reports(weather, stations).withColumnsRenamed(renames)
    return join_hourly(incidents, reports, "left").drop("clock_hour")


def weight_by_reports(
    incidents: DataFrame, weather: DataFrame, stations: Sequence[str] = STATIONS
) -> DataFrame:
    """Add the weight `pairs` to each incident: the number of reports in its hour, or 1 if there are none."""
    report_counts = (
        station_reports(weather, stations)
        .groupBy("clock_hour")
        .agg(count("*").alias("pairs"))
    )
    return join_hourly(incidents, report_counts, "left").fillna({"pairs": 1})


def weight_by_label(
    df: DataFrame,
    weather: DataFrame,
    stations: Sequence[str] = STATIONS,
    time: str = "time_utc",
) -> DataFrame:
    """Join each row to every distinct `description` in its hour, with that label's report count as `pairs`.

    A row without reports appears once, with a null description. `first_label` flags exactly one output row per
    input row, so totals across labels can count it once without a distinct count.
    """
    labels = (
        station_reports(weather, stations)
        .groupBy("clock_hour", "description")
        .agg(count("*").alias("pairs"))
        .withColumn(
            "first_label",
            row_number().over(Window.partitionBy("clock_hour").orderBy("description"))
            == 1,
        )
    )
    return join_hourly(df, labels, "left", time).fillna(
        {"pairs": 1, "first_label": True}
    )


def responses_by_label(
    incidents: DataFrame, weather: DataFrame, stations: Sequence[str] = STATIONS
) -> DataFrame:
    """Join incidents that have a response time to each distinct non-null weather label in their hour."""
    return join_hourly(
        incidents.filter(is_number("response_time_sec")),
        hourly_labels(weather, stations),
    )


def weighted_mean_response() -> Column:
    """Return an aggregate expression for the mean response time weighted by `pairs`, as shown on the maps."""
    return weighted_mean("response_time_sec", "pairs").alias("avg_response_time_sec")


def weighted_response_sums() -> list[Column]:
    """Return sums that can be stored and updated incrementally: `pairs`, `timed_pairs` and `total_sec`."""
    timed_pairs = when(is_number("response_time_sec"), col("pairs")).otherwise(0)
    weighted_sec = coalesce(nan_to_null("response_time_sec"), lit(0.0)) * col("pairs")
    return [
        F.sum("pairs").alias("pairs"),
        F.sum(timed_pairs).alias("timed_pairs"),
        F.sum(weighted_sec).alias("total_sec"),
    ]


def mean_from_sums() -> Column:
    """Compute the mean response time from the `weighted_response_sums` columns."""
    return try_divide("total_sec", "timed_pairs").alias("avg_response_time_sec")


def join_latest_report(
    incidents: DataFrame,
    weather: DataFrame,
    stations: Sequence[str] = STATIONS,
    max_age_sec: int = 7200,
    columns: Sequence[str] = ("description",),
) -> DataFrame:
    """Add `weather_time` and `columns` from the latest labelled report at most `max_age_sec` before each incident.

    Ties are broken by order in `stations`, then by smallest description. Each report is converted to a validity
    interval, so an incident matches at most one row and incidents never need to be sorted.
    """
    station_priority = array_position(lit(list(stations)), col("station_id"))
    sortable_report = struct(
        station_priority,
        "description",
        *[name for name in columns if name != "description"],
    )
    hour_us = HOUR_SEC * MICROS_PER_SEC
    valid_from = col("valid_from")
    expiry = valid_from + max_age_sec * MICROS_PER_SEC
    next_valid_from = lead(valid_from).over(
        Window.partitionBy("valid_hour").orderBy(valid_from)
    )
    intervals = (
        filter_not_null(station_reports(weather, stations), "description")
        .groupBy(col("timestamp_utc").alias("weather_time"))
        .agg(F.min(sortable_report).alias("report"))
        .withColumn("valid_from", unix_micros("weather_time"))
        .withColumn(
            "valid_hour",
            explode(
                sequence(floor_div(valid_from, hour_us), floor_div(expiry, hour_us))
            ),
        )
        .withColumn("valid_to", least(next_valid_from - 1, expiry))
    )
    anchors = incidents.withColumn("valid_hour", clock_hour("time_utc"))
    in_interval = unix_micros("time_utc").between(valid_from, col("valid_to"))
    matched = lookup_join(
        anchors, intervals, ["valid_hour"], "left", condition=in_interval
    )
    return matched.select(
        *incidents.columns,
        "weather_time",
        *[col("report")[c].alias(c) for c in columns],
    )
