"""Store the traffic feed, either raw or deduplicated to the latest reading per segment and timestamp."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, lit, unix_micros

from sirenway.functions.numeric import is_above
from sirenway.functions.temporal import event_date
from sirenway.operators.filters import (
    filter_dates,
    filter_valid_key_readings,
    rename_segment_key,
    filter_missing_key_readings,
    with_date_hour,
    replace_nan_with_null,
)
from sirenway.operators.traffic import sortable_reading
from sirenway.storage.table import StoredTable


def load_traffic(
    traffic: DataFrame, path: str, dates: Collection[date] = ()
) -> StoredTable:
    """Write all rows partitioned by date, overwriting only the partitions being loaded.

    If `dates` is given, load only those dates and clear any of them that no longer have rows in the feed.
    """
    if dates:
        traffic = filter_dates(traffic, "measurement_tstamp", dates)
    readings = with_date_hour(rename_segment_key(traffic), "measurement_tstamp")
    table = StoredTable(traffic.sparkSession, path, split_by="date")
    table.replace_splits(readings, dates)
    return table


def daily_totals(readings: DataFrame) -> DataFrame:
    """Return daily counts and time ranges for the rows written by `load_traffic`."""
    return readings.groupBy("date").agg(
        count("*").alias("readings"),
        count_distinct("xdsegid").alias("segments"),
        count_if(is_above("speed", 0)).alias("moving"),
        F.min("measurement_tstamp").alias("first_time"),
        F.max("measurement_tstamp").alias("last_time"),
    )


def merge_corrections(
    batch: DataFrame, delivery_id: int, path: str, quarantine_path: str
) -> StoredTable:
    """Upsert a batch into the current readings table, rewriting only the affected date partitions.

    Rows missing a segment ID or timestamp are quarantined under `delivery_id`. Deduplication depends only on
    row values, so batches can be applied in any order and safely replayed.
    """
    spark = batch.sparkSession
    rejected = filter_missing_key_readings(batch).withColumn(
        "delivery_id", lit(delivery_id).cast("long")
    )
    StoredTable(spark, quarantine_path, split_by="delivery_id").replace_splits(
        rejected, [delivery_id]
    )

    versions = replace_nan_with_null(filter_valid_key_readings(batch), "speed").select(
        "xd_id",
        "measurement_tstamp",
        "speed",
        "congestion",
        "received_at",
        event_date("measurement_tstamp").alias("date"),
    )
    table = StoredTable(spark, path, split_by="date")
    table.upsert(versions, current_versions)
    return table


def current_versions(versions: DataFrame) -> DataFrame:
    """Keep the last received version per segment and timestamp, breaking ties by lowest speed, then congestion."""
    return (
        versions.groupBy("xd_id", "measurement_tstamp", "date")
        .agg(
            F.min(sortable_reading(-unix_micros("received_at"))).alias("current"),
            F.max("received_at").alias("received_at"),
        )
        .select(
            "xd_id",
            "measurement_tstamp",
            "current.speed",
            "current.congestion",
            "received_at",
            "date",
        )
    )
