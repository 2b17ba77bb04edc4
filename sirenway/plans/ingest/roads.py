"""Upsert the map supplier's GeoJSON files into the road table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, isnotnull, isnull, lit, when

from sirenway.functions.geometry import (
    line_end,
    line_positions,
    line_start,
    vertex_count,
)
from sirenway.functions.numeric import hash_bucket
from sirenway.operators.lookup import lookup_join
from sirenway.sources import geojson
from sirenway.storage.table import MergeSpec, StoredTable

_ROAD_ATTRIBUTES = ("county", "frc", "road_name", "geometry")

# Identify a record's source, in order of merge precedence. All are null for base map records.
_LINEAGE_COLUMNS = {"received_at": "timestamp", "file_id": "long", "feature_idx": "int"}

_ROAD_MERGE_SPEC = MergeSpec(
    ["xdsegid", "bucket"], highest=["in_base_map"], order=list(_LINEAGE_COLUMNS)
)

DEFAULT_BUCKETS = 8


def describe_features(features: DataFrame) -> DataFrame:
    """Replace `geometry` with its type and, for lines, the vertex count and endpoint coordinates."""
    start, end = line_start(), line_end()
    return features.withColumns(
        {
            "geometry_type": col("geometry.type"),
            "vertices": array_size(line_positions()),
            "start_lon": start["lon"],
            "start_lat": start["lat"],
            "end_lon": end["lon"],
            "end_lat": end["lat"],
        }
    ).drop("geometry")


def store_base_map(
    roads: DataFrame, path: str, num_buckets: int = DEFAULT_BUCKETS
) -> None:
    """Initialise the road table from the base map. Choose `num_buckets` so each bucket is cheap to compact."""
    base_roads = roads.select(
        "xdsegid",
        *_ROAD_ATTRIBUTES,
        *[
            lit(None).cast(data_type).alias(name)
            for name, data_type in _LINEAGE_COLUMNS.items()
        ],
        lit(True).alias("in_base_map"),
        hash_bucket("xdsegid", num_buckets).alias("bucket"),
    )
    StoredTable(
        roads.sparkSession, path, split_by="bucket", merge=_ROAD_MERGE_SPEC
    ).replace(base_roads, buckets=num_buckets)


def merge_road_files(
    road_files: DataFrame, path: str, quarantine_path: str
) -> StoredTable:
    """Upsert the latest valid feature for each segment into the road table.

    Updates are appended and merged on read, so existing files are not rewritten. Each record carries lineage
    columns, so replaying a file has no effect and an older version never overrides a newer one.
    """
    table = StoredTable(road_files.sparkSession, path)
    if not table.exists:
        raise FileNotFoundError(f"No base map has been stored at {path}")
    features, malformed = geojson.parse_features_and_rejects(
        road_files.select("file_id", "received_at", "body")
    )
    reason = when(isnull("xdsegid"), "no_segment").when(
        vertex_count() < 2, "not_a_line"
    )
    features = features.withColumn("reason", reason)
    malformed = malformed.withColumn("reason", lit("unreadable"))

    rejected = features.filter(isnotnull("reason")).unionByName(
        malformed, allowMissingColumns=True
    )
    quarantine = StoredTable(table.spark, quarantine_path)
    quarantined_files = quarantine.read(like=rejected).select("file_id").distinct()
    quarantine.append(
        lookup_join(rejected, quarantined_files, ["file_id"], "left_anti")
    )

    updates = features.filter(isnull("reason")).select(
        "xdsegid",
        *_ROAD_ATTRIBUTES,
        *_LINEAGE_COLUMNS,
        lit(False).alias("in_base_map"),
        hash_bucket("xdsegid", table.progress["buckets"]).alias("bucket"),
    )
    table.append(_ROAD_MERGE_SPEC.apply(updates))
    return table


def merge_outcomes(roads: DataFrame) -> DataFrame:
    """Return each road's merge outcome: 'inserted', 'replaced' or 'kept' (unchanged from the base map)."""
    outcome = (
        when(isnull("file_id"), "kept")
        .when(col("in_base_map"), "replaced")
        .otherwise("inserted")
    )
    vertices = vertex_count().alias("vertices")
    return roads.select(
        "xdsegid",
        "county",
        "frc",
        "road_name",
        vertices,
        "file_id",
        outcome.alias("outcome"),
    )
