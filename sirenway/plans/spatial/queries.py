"""Entry points for the spatial jobs with default settings."""

from pyspark.sql import DataFrame, SparkSession

from sirenway.plans.spatial import grid, hotspots, lines, secondary, snapping
from sirenway.sources.tables import Tables


def response_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incident counts and response times into heat-map cells at three zoom levels."""
    return grid.response_grid(_read_incidents_with_coordinates(spark, data_dir))


def sample_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted random sample of incidents, stratified by grid cell to keep sparse areas visible."""
    return grid.sample_map_points(_read_incidents_with_coordinates(spark, data_dir))


def incident_rate_per_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incidents per kilometre for each segment and its road class."""
    tables = Tables(spark, data_dir)
    return lines.incident_rate_per_km(tables.incidents(), tables.roads())


def simplify_road_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify road lines with a five-metre tolerance and return the remaining vertices."""
    return lines.simplify_road_lines(Tables(spark, data_dir).roads())


def snap_incidents_to_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the segment nearest to each incident and flag whether it matches the recorded segment."""
    return snapping.snap_incidents_to_roads(
        _read_incidents_with_coordinates(spark, data_dir),
        Tables(spark, data_dir).roads(),
    )


def secondary_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents that occurred within an hour after another nearby incident."""
    return secondary.secondary_incidents(
        _read_incidents_with_coordinates(spark, data_dir)
    )


def incident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect incident hotspots of arbitrary shape using density-based clustering."""
    return hotspots.incident_hotspots(_read_incidents_with_coordinates(spark, data_dir))


def _read_incidents_with_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).incidents("latitude", "longitude")
