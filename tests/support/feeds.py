"""A synthetic traffic feed of configurable size for scalability tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, timestamp_seconds

from tests.support.tables import utc_timestamp

START = utc_timestamp("2017-01-02")

# Disable automatic broadcast joins so Spark plans joins as it would for large tables.
WITHOUT_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_regular_traffic_feed(
    spark: SparkSession, segments: int, slots: int
) -> DataFrame:
    """Generate one reading per segment every five minutes from `START`. All speeds are unique."""
    timestamp = timestamp_seconds(
        floor(col("id") / segments) * 300 + int(START.timestamp())
    )
    return spark.range(segments * slots, numPartitions=2).select(
        (col("id") % segments).alias("xd_id"),
        timestamp.alias("measurement_tstamp"),
        (50 + col("id") / (segments * slots)).alias("speed"),
        lit(0.25).alias("congestion"),
        timestamp.alias("received_at"),
    )
