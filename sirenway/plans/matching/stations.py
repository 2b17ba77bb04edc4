"""Nearest-station weather lookup for incidents in any county."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, collect_list, struct, transform, when

from sirenway.functions.geometry import great_circle_m, has_valid_coordinates
from sirenway.operators.weather import first_label_per_station, join_hourly
from sirenway.storage.scratch import materialize


def nearest_station_weather(
    incidents: DataFrame, weather: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return the nearest station with a weather label in each incident's hour, plus its distance and first label.

    Stations are collected into one array per hour, bounded by the number of stations, so each incident
    joins a single row and selects the nearest station without exploding the array.
    """
    station_locations = stations.filter(has_valid_coordinates()).select(
        "station_id", "latitude", "longitude"
    )
    stations_by_hour = materialize(
        first_label_per_station(weather)
        .join(station_locations, "station_id")
        .groupBy("clock_hour")
        .agg(
            collect_list(struct(*station_locations.columns, "description")).alias(
                "reporting"
            )
        )
    )
    station_distances = transform(
        "reporting",
        lambda station: struct(
            great_circle_m(
                "latitude", "longitude", station["latitude"], station["longitude"]
            ).alias("distance_m"),
            station["station_id"].alias("station_id"),
            station["description"].alias("description"),
        ),
    )
    return (
        join_hourly(incidents, stations_by_hour, "left")
        .select(
            "incident_id",
            when(has_valid_coordinates(), array_min(station_distances)).alias(
                "nearest"
            ),
        )
        .select(
            "incident_id",
            "nearest.station_id",
            "nearest.distance_m",
            "nearest.description",
        )
    )
