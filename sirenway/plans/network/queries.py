"""Entry points for the network jobs with default settings."""

from pyspark.sql import DataFrame, SparkSession

from sirenway.plans.network import jams, roads
from sirenway.sources.tables import Tables


def road_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the road network to reveal isolated roads and gaps in the map."""
    return roads.road_components(Tables(spark, data_dir).roads())


def distance_to_interstate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's network distance to the nearest interstate and its mean response time."""
    tables = Tables(spark, data_dir)
    return roads.distance_to_interstate(tables.roads(), tables.incidents())


def smooth_response_over_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each segment's response time from its own incidents and adjacent segments."""
    tables = Tables(spark, data_dir)
    return roads.smooth_response_over_network(tables.roads(), tables.incidents())


def jam_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster congestion into traffic jams across adjacent segments and consecutive time slots."""
    tables = Tables(spark, data_dir)
    return jams.jam_clusters(tables.traffic(), tables.roads())
