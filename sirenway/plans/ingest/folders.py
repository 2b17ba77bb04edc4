"""Read feeds delivered as directories of Parquet files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from sirenway.defaults import STATIONS
from sirenway.functions.numeric import nan_to_null
from sirenway.operators.filters import filter_stations, with_date_hour
from sirenway.sources.parquet import scan_parquet_parts, scan_prefix
from sirenway.sources.schemas import TRAFFIC, WEATHER


def read_station_report_parts(
    spark: SparkSession, folder: str, stations: Sequence[str] = STATIONS
) -> DataFrame:
    """Read the given stations' reports from a weather folder's part files, adding the UTC date and hour."""
    return with_date_hour(
        filter_stations(scan_parquet_parts(spark, folder, WEATHER), stations),
        "timestamp_utc",
    )


def segment_totals_under_prefix(spark: SparkSession, prefix: str) -> DataFrame:
    """Return row count, time range and mean speed per segment (including null) for traffic files under `prefix`."""
    return (
        scan_prefix(spark, prefix, TRAFFIC)
        .groupBy("xd_id")
        .agg(
            count("*").alias("readings"),
            F.min("measurement_tstamp").alias("first_time"),
            F.max("measurement_tstamp").alias("last_time"),
            avg(nan_to_null("speed")).alias("avg_speed"),
        )
    )
