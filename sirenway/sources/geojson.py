"""Parse GeoJSON FeatureCollections of road segments with Spark's JSON reader.

Each document is first exploded into one JSON string per feature. The features are repartitioned and parsed
individually, so a large file does not bottleneck a single task and a malformed feature cannot affect the others.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_replace,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from sirenway.sources.parquet import log_hidden_data
from sirenway.sources.schemas import POSITIONS
from sirenway.storage.quarantine import quarantine_rows
from sirenway.storage.scratch import materialize

# Feature properties as named by the map provider, and their mapping to road columns.
ROAD_PROPERTIES = (
    StructType()
    .add("XDSegID", LongType())
    .add("County", StringType())
    .add("FRC", IntegerType())
    .add("RoadName", StringType())
)
ROAD_COLUMNS = {
    "XDSegID": "xdsegid",
    "County": "county",
    "FRC": "frc",
    "RoadName": "road_name",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def is_geojson(spark: SparkSession, path: str) -> bool:
    """Return whether any file at or under `path` has a GeoJSON or JSON extension and none has a Parquet one."""
    extensions = {
        name.rpartition(".")[2].lower()
        for name in _scan_files(spark, path).inputFiles()
    }
    return "parquet" not in extensions and not extensions.isdisjoint(
        {"geojson", "json"}
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file under `path`, with its URI in `file` and its full text in `body`."""

    def normalize_uri(col_name: str) -> Column:
        return regexp_replace(col_name, "^([^:/]+):///", "$1:/").alias("file")

    log_hidden_data(spark, path)
    text_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    files_df = _scan_files(spark, path)
    # Spark lists zero-byte files but returns no rows for them.
    listed_df = spark.createDataFrame(
        pa.table({"file": pa.array(files_df.inputFiles(), pa.string())})
    )
    empty_files_df = listed_df.select(normalize_uri("file")).join(
        files_df.select(normalize_uri("_metadata.file_path")), "file", "left_anti"
    )
    non_empty_files_df = text_df.select(
        normalize_uri("_metadata.file_path"), col("value").alias("body")
    )
    return non_empty_files_df.unionByName(empty_files_df.withColumn("body", lit("")))


def scan_geojson(
    spark: SparkSession,
    path: str,
    properties_schema: StructType = ROAD_PROPERTIES,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read the GeoJSON files under `path` into one row per feature.

    Empty, truncated or otherwise malformed files raise an error, or are recorded at `quarantine_path` if it is set.
    """
    features_df, rejected_df = parse_features_and_rejects(
        read_documents(spark, path), properties_schema
    )
    if quarantine_path:
        quarantine_rows(
            rejected_df.select("file"), quarantine_path, "unreadable road files"
        )
    elif examples := rejected_df.select("file").take(5):
        raise ValueError(
            f"Not a well-formed GeoJSON FeatureCollection: {', '.join(row.file for row in examples)}"
        )
    return features_df


def parse_features_and_rejects(
    documents_df: DataFrame, properties_schema: StructType = ROAD_PROPERTIES
) -> tuple[DataFrame, DataFrame]:
    """Parse documents in a single pass, returning the features and the documents that are not valid FeatureCollections.

    Each feature row has its document's columns except `body`, plus `feature_idx`, the declared properties and
    `geometry`. Coordinates are fully preserved when they are a list of positions, as in a LineString.
    """
    parsed_df = materialize(_parse_documents(documents_df, properties_schema))
    features_df = parsed_df.filter(isnotnull("feature_idx")).drop("unreadable", "body")
    return features_df, parsed_df.filter("unreadable").select(*documents_df.columns)


def _scan_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per non-empty file. Selecting only the path does not open the file."""
    return spark.read.load(path, format="binaryFile", recursiveFileLookup=True)


def _parse_documents(
    documents_df: DataFrame, properties_schema: StructType
) -> DataFrame:
    """Return one row per feature, or a single row for a document with none. Only `unreadable` rows retain `body`."""
    id_cols = [name for name in documents_df.columns if name != "body"]
    passthrough_cols = [*id_cols, "unreadable", "body", "feature_idx"]
    parsed_df = (
        documents_df.withColumn("texts", _extract_feature_json())
        .withColumns(
            {"unreadable": isnull("texts"), "body": when(isnull("texts"), col("body"))}
        )
        .select(
            *id_cols,
            "unreadable",
            "body",
            posexplode_outer("texts").alias("feature_idx", "feature"),
        )
        .repartition(*id_cols, "feature_idx")
        .withColumn(
            "members", from_json("feature", "properties string, geometry string")
        )
        .withColumn("properties", from_json("members.properties", properties_schema))
        .withColumn(
            "shape", from_json("members.geometry", "type string, coordinates string")
        )
    )
    geometry = struct(
        "shape.type", from_json("shape.coordinates", POSITIONS).alias("coordinates")
    )
    return parsed_df.select(
        *passthrough_cols,
        *[
            col("properties")[name].alias(ROAD_COLUMNS.get(name, name))
            for name in properties_schema.names
        ],
        when(isnotnull("shape.type"), geometry).alias("geometry"),
    )


def _extract_feature_json() -> Column:
    """Return the JSON string of each feature in `body`, or null if the body is malformed.

    Spark stops parsing after the first JSON value and ignores trailing content. To detect it, the body is
    wrapped in an array with a sentinel as the second element, and is valid only if the parser reaches the sentinel.
    """
    sentinel = xxhash64("body").cast("string")
    wrapped_json = concat(
        lit('{"items":['), "body", lit(',{"type":"'), sentinel, lit('"}]}')
    )
    schema = "items array<struct<type: string, features: array<string>>>, damage string"

    def get_features_if_valid(parsed: Column) -> Column:
        document = get(parsed["items"], 0)
        sentinel_item = get(parsed["items"], 1)
        is_well_formed = parsed["damage"].isNull() & (sentinel_item["type"] == sentinel)
        return when(
            is_well_formed & (document["type"] == "FeatureCollection"),
            document["features"],
        )

    # Binding the parsed document to a lambda argument evaluates it once, however often it is referenced.
    return transform(
        array(from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)),
        get_features_if_valid,
    )[0]
