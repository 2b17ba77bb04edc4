"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from sirenway.storage.location import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Context manager that tracks the scratch tables of one job step and deletes them on exit."""

    def __init__(self) -> None:
        self._folders: list[Location] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.clear()

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write `df` to a scratch table and read it back, truncating its lineage and giving Spark size statistics."""
        spark = df.sparkSession
        path = create_scratch_folder(spark, "step")
        self._folders.append(Location(spark, path))
        # The shuffle files are not reused after the write, so Spark can clean them up immediately.
        previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        try:
            df.write.mode("append").parquet(path)
        finally:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
        return spark.read.schema(df.schema).parquet(path)

    def clear(self, keep_last: int = 0) -> None:
        """Delete all but the `keep_last` most recent scratch tables."""
        while len(self._folders) > keep_last:
            self._folders.pop(0).remove()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared folder that is deleted when the application exits."""
    folder = (
        Location(spark, get_checkpoint_root(spark))
        / f"sirenway-{purpose}-{uuid.uuid4().hex}"
    )
    folder.create_temporary_folder()
    return folder.uri


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` to a scratch table that is deleted when the application exits."""
    return Scratch().materialize(df)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sirenway-"))
    return sc.getCheckpointDir()
