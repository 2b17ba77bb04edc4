"""Ingest jobs with default settings. Output tables are written to scratch space and queried for the results."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from sirenway.operators.lookup import lookup_join
from sirenway.operators.weather import mean_from_sums
from sirenway.plans.ingest import averages, incidents, lateness, roads, traffic
from sirenway.sources import geojson
from sirenway.sources.tables import Tables
from sirenway.storage.quarantine import quarantine_rows
from sirenway.storage.scratch import create_scratch_folder
from sirenway.storage.table import StoredTable

# Incremental jobs first load rows received before this cutoff, then load the rest in a second batch.
INITIAL_LOAD_END = datetime(2017, 1, 15, tzinfo=UTC)


def load_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incidents and return both stored and quarantined rows with their date, hour and status."""
    folder = create_scratch_folder(spark, "incidents")
    path = f"{folder}/table"
    quarantine_path = f"{folder}/quarantine"
    incidents.load_incidents(Tables(spark, data_dir).incidents(), path, quarantine_path)
    loaded = (
        StoredTable(spark, path)
        .read()
        .unionByName(StoredTable(spark, quarantine_path).read())
    )
    return loaded.select(
        "incident_id",
        "xdsegid",
        "time_utc",
        "response_time_sec",
        "date",
        "hour",
        "status",
    )


def load_traffic_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the traffic feed into a date-partitioned table and return its daily totals."""
    table = traffic.load_traffic(
        Tables(spark, data_dir).traffic(), create_scratch_folder(spark, "traffic")
    )
    return traffic.daily_totals(table.read())


def scan_road_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per feature in the map supplier's GeoJSON, quarantining malformed documents."""
    documents = Tables(spark, data_dir).road_files().select("file_id", "body")
    features, malformed = geojson.parse_features_and_rejects(documents)
    quarantine_rows(
        malformed,
        create_scratch_folder(spark, "unreadable-documents"),
        "unreadable road documents",
    )
    return roads.describe_features(features)


def upsert_road_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the supplier's road files into the base map and return each road with its merge outcome."""
    tables = Tables(spark, data_dir)
    folder = create_scratch_folder(spark, "roads")
    roads.store_base_map(tables.roads(), f"{folder}/table")
    merged = roads.merge_road_files(
        tables.road_files(), f"{folder}/table", f"{folder}/quarantine"
    )
    return roads.merge_outcomes(merged.read())


def upsert_traffic_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading per segment and timestamp after an initial load and an upsert of all later rows."""
    feed = Tables(spark, data_dir).traffic("received_at")
    folder = create_scratch_folder(spark, "current-readings")
    paths = f"{folder}/table", f"{folder}/quarantine"
    is_initial_load = col("received_at") < INITIAL_LOAD_END
    traffic.merge_corrections(feed.filter(is_initial_load), 1, *paths)
    return (
        traffic.merge_corrections(feed.filter(~is_initial_load), 2, *paths)
        .read()
        .drop("date")
    )


def refresh_weather_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return refreshed averages per segment and weather label, with each group's pair count before the refresh."""
    tables = Tables(spark, data_dir)
    path = create_scratch_folder(spark, "weather-averages")
    feeds = tables.incidents("received_at"), tables.weather("received_at")
    before = averages.refresh_weather_averages(*feeds, path, INITIAL_LOAD_END).read()
    after = averages.refresh_weather_averages(*feeds, path).read()
    join_keys = ["xdsegid", "description"]
    previous_counts = before.select(*join_keys, col("pairs").alias("pairs_before"))
    return lookup_join(
        after, previous_counts, join_keys, "left", match_nulls=True
    ).select(
        *join_keys,
        "pairs",
        zeroifnull("pairs_before").alias("pairs_before"),
        mean_from_sums(),
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingestion delay statistics and the last arrival time per feed and event date."""
    tables = Tables(spark, data_dir)
    return lateness.feed_lateness(
        {
            "incidents": (tables.incidents("received_at"), "time_utc"),
            "weather": (tables.weather("received_at"), "timestamp_utc"),
            "traffic": (tables.traffic("received_at"), "measurement_tstamp"),
        }
    )
