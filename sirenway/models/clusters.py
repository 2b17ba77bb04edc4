"""K-means clustering of segments by daily congestion profile, and of incidents into crew staging sites."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, when

from sirenway.defaults import COUNTY
from sirenway.functions.geometry import has_valid_coordinates
from sirenway.functions.temporal import event_hour
from sirenway.models.kmeans import find_centres, nearest_centre
from sirenway.operators.filters import filter_county, filter_valid_key_readings
from sirenway.operators.lookup import filter_not_null
from sirenway.operators.roads import with_road_columns
from sirenway.storage.scratch import materialize
from sirenway.storage.table import StoredTable

BLOCK_HOURS = 3

# Length of a degree of longitude relative to a degree of latitude in the study county.
LONGITUDE_SCALE = 0.81


def cluster_segments_by_traffic(
    traffic: DataFrame,
    profiles_path: str,
    num_clusters: int = 4,
    min_readings: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Assign a `cluster_id` to each segment with enough readings and write mean cluster profiles to `profiles_path`.

    A profile is the mean congestion in each three-hour block of the UTC day. Blocks without readings are
    imputed with the segment's overall mean.
    """
    hour = event_hour("measurement_tstamp")
    blocks = {
        f"from_{start:02d}h": hour.between(start, start + BLOCK_HOURS - 1)
        for start in range(0, 24, BLOCK_HOURS)
    }
    block_means = [
        coalesce(avg(when(in_block, col("congestion"))), avg("congestion")).alias(name)
        for name, in_block in blocks.items()
    ]
    profiles = materialize(
        filter_not_null(filter_valid_key_readings(traffic), "congestion")
        .groupBy("xd_id")
        .agg(count("*").alias("readings"), *block_means)
        .filter(col("readings") >= min_readings)
    )
    feature_cols = list(blocks)
    centres = find_centres(profiles, feature_cols, num_clusters, seed)
    assignments = profiles.withColumn(
        "cluster_id", nearest_centre(feature_cols, centres)["number"]
    )
    mean_profiles = assignments.groupBy("cluster_id").agg(
        count("*").alias("segments"), *[avg(name).alias(name) for name in feature_cols]
    )
    StoredTable(traffic.sparkSession, profiles_path).replace(mean_profiles)
    return assignments.select("xd_id", "readings", "cluster_id")


def staging_sites(
    incidents: DataFrame,
    roads: DataFrame,
    sites_path: str,
    num_sites: int = 8,
    county: str = COUNTY,
    longitude_scale: float = LONGITUDE_SCALE,
    seed: int = 0,
) -> DataFrame:
    """Assign the county's calls to their nearest k-means site and write per-site call counts to `sites_path`."""
    calls = materialize(
        filter_county(
            with_road_columns(
                incidents.filter(has_valid_coordinates()), roads, "county"
            ),
            county,
        ).select(
            "incident_id",
            col("latitude").alias("north"),
            (col("longitude") * longitude_scale).alias("east"),
        )
    )
    feature_cols = ["north", "east"]
    site = col("site")
    assignments = calls.withColumn(
        "site",
        nearest_centre(
            feature_cols, find_centres(calls, feature_cols, num_sites, seed)
        ),
    ).select(
        "incident_id",
        site["number"].alias("site_id"),
        site["centre"][0].alias("site_lat"),
        (site["centre"][1] / longitude_scale).alias("site_lon"),
    )
    site_counts = assignments.groupBy("site_id", "site_lat", "site_lon").agg(
        count("*").alias("incidents")
    )
    StoredTable(incidents.sparkSession, sites_path).replace(site_counts)
    return assignments
