"""Entry points for the weather reports with default settings."""

from pyspark.sql import DataFrame, SparkSession

from sirenway.plans.weather import correlations, labels, storms
from sirenway.sources.schemas import WEATHER_MEASURES
from sirenway.sources.tables import Tables


def response_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare response times for each weather label with the clear-sky baseline, using Welch's t-statistic."""
    tables = Tables(spark, data_dir)
    return labels.response_by_weather(tables.incidents(), tables.weather())


def incident_rate_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly incident rate per weather label."""
    tables = Tables(spark, data_dir)
    return labels.incident_rate_by_weather(tables.incidents(), tables.weather())


def response_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean response time by county, road class and weather label, with all subtotals."""
    tables = Tables(spark, data_dir)
    return labels.response_cube(tables.incidents(), tables.weather(), tables.roads())


def segment_weather_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean response time to one row per segment and one column per predefined weather label."""
    tables = Tables(spark, data_dir)
    return labels.segment_weather_pivot(tables.incidents(), tables.weather())


def slowest_segments_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the county's ten segments with the highest mean response time per weather label."""
    tables = Tables(spark, data_dir)
    return labels.slowest_segments_by_weather(
        tables.incidents(), tables.weather(), tables.roads()
    )


def station_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours and incidents for which the two stations' labels match, differ or are missing."""
    tables = Tables(spark, data_dir)
    return labels.station_agreement(tables.incidents(), tables.weather())


def weather_measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson and Spearman correlations of response time with each weather measure."""
    tables = Tables(spark, data_dir)
    return correlations.weather_measure_correlations(
        tables.incidents(), tables.weather(*WEATHER_MEASURES)
    )


def storm_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident counts and mean response times during each storm and in the six hours after it."""
    tables = Tables(spark, data_dir)
    return storms.storm_response(tables.incidents(), tables.weather("precip_mm"))
