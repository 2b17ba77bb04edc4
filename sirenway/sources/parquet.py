"""Read Parquet inputs in place from any Hadoop-compatible file system.

Spark ignores files and folders whose names start with `_` or `.`. The raw file readers log those starting with `_`.
"""

import logging
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sirenway.sources.schemas import InputSchema
from sirenway.storage.location import Location
from sirenway.storage.table import StoredTable, is_stored_table

log = logging.getLogger(__name__)


def scan_parquet(spark: SparkSession, path: str, schema: InputSchema) -> DataFrame:
    """Read a Parquet file, a Parquet folder, or the latest version of a stored table.

    Hive-style partition folders such as `date=2017-01-01` become a column.
    """
    is_table = is_stored_table(spark, path)
    return schema.conform(
        StoredTable(spark, path).read() if is_table else spark.read.parquet(path)
    )


def list_part_files(spark: SparkSession, folder: str) -> list[Location]:
    """List the non-empty files directly in `folder` whose names contain `part-` and `.parquet`, in either order."""
    location = Location(spark, folder)
    files = location.data_files() if location.is_folder() else []
    return [file for file in files if "part-" in file.name and ".parquet" in file.name]


def scan_parquet_parts(
    spark: SparkSession, folder: str, schema: InputSchema
) -> DataFrame:
    """Read only the files that `list_part_files` returns for the folder."""
    part_files = list_part_files(spark, folder)
    if not part_files:
        raise FileNotFoundError(f"{schema.name}: no Parquet part files in {folder}")
    log_hidden_data(spark, folder, recursive=False)
    return schema.conform(
        spark.read.parquet(*[file.glob_pattern for file in part_files])
    )


def scan_prefix(spark: SparkSession, prefix: str, schema: InputSchema) -> DataFrame:
    """Recursively read all data files under a prefix, or the latest version of the table stored there.

    Files are identified by full path, so files with the same name in different folders are all read.
    """
    if is_stored_table(spark, prefix):
        return scan_parquet(spark, prefix, schema)
    log_hidden_data(spark, prefix)
    reader = spark.read.schema(infer_schema_under_prefix(spark, prefix, schema)).option(
        "recursiveFileLookup", True
    )
    return schema.conform(reader.parquet(prefix))


def infer_schema_under_prefix(
    spark: SparkSession, prefix: str, schema: InputSchema
) -> StructType:
    """Infer the schema from a non-empty file under the prefix, or return the declared schema if there is none.

    Spark skips marker files and zero-byte files when reading, but not during schema inference.
    """
    files_df = spark.read.load(prefix, format="binaryFile", recursiveFileLookup=True)
    sample = files_df.select("_metadata.file_path").first()
    if sample is None:
        return schema.struct
    return spark.read.parquet(Location(spark, unquote(sample[0])).glob_pattern).schema


def log_hidden_data(spark: SparkSession, folder: str, recursive: bool = True) -> None:
    if hidden := Location(spark, folder).hidden_data(recursive):
        log.warning(
            "Passing over %d names that begin with '_': %s",
            len(hidden),
            ", ".join(sorted(hidden)[:10]),
        )
