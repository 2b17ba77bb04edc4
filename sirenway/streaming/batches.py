"""Read a folder as a stream and apply each micro-batch to stored tables exactly once."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, sequence, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from sirenway.functions.numeric import floor_div
from sirenway.functions.temporal import HOUR_SEC
from sirenway.sources.parquet import infer_schema_under_prefix, log_hidden_data
from sirenway.sources.schemas import InputSchema
from sirenway.storage.table import MergeSpec, StoredTable, is_stored_table

# A job retains its own superseded files for this many commits before deleting them, so readers can finish.
GRACE_COMMITS = 10


def read_stream(
    spark: SparkSession, folder: str, schema: InputSchema, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the declared columns of the Parquet files arriving under a folder, recursively and oldest first.

    If a file already exists, its schema is validated and conformed as in a batch read, and later files must
    have the same schema. Missing optional columns are filled with nulls.
    """
    if is_stored_table(spark, folder):
        raise ValueError(
            f"{folder} is a stored table, not a folder into which files arrive"
        )
    log_hidden_data(spark, folder)
    reader = spark.readStream.schema(
        infer_schema_under_prefix(spark, folder, schema)
    ).option("maxFilesPerTrigger", files_per_batch)
    df = schema.conform(reader.parquet(folder, recursiveFileLookup=True))
    missing_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in schema.columns.items()
        if name not in df.columns
    }
    return df.withColumns(missing_cols).select(*schema.columns)


def read_nearby_history(
    history: StoredTable,
    like: DataFrame,
    df: DataFrame,
    time_col: str,
    tolerance_sec: int = 0,
) -> DataFrame:
    """Read history for the clock hours within `tolerance_sec` of the timestamps in `df`, pruning other dates."""
    epoch_sec = unix_seconds(time_col)
    hour_range = sequence(
        floor_div(epoch_sec - tolerance_sec, HOUR_SEC),
        floor_div(epoch_sec + tolerance_sec, HOUR_SEC),
    )
    hours = [row[0] for row in df.select(explode(hour_range)).distinct().collect()]
    history_df = history.read(
        {date(1970, 1, 1) + timedelta(hour // 24) for hour in hours}, like=like
    )
    return (
        history_df.filter(f"clock_hour IN ({', '.join(map(str, hours))})")
        if hours
        else history_df
    )


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and its job's tables. Writes are idempotent: a table that already has this batch is skipped."""

    rows: DataFrame
    number: int
    spark: SparkSession
    output: str
    tables: dict[str, StoredTable] = field(default_factory=dict)

    def table(
        self,
        name: str,
        split_by: str | None = "date",
        merge: MergeSpec | None = None,
        sort_by: str | None = None,
    ) -> StoredTable:
        if name not in self.tables:
            self.tables[name] = StoredTable(
                self.spark, f"{self.output}/{name}", split_by, merge, sort_by
            )
        return self.tables[name]

    def history(self, name: str) -> StoredTable:
        """Return a table for use with `read_nearby_history`. Its rows must have `date` and `clock_hour` columns."""
        return self.table(name, sort_by="clock_hour")

    def append(self, table: StoredTable, df: DataFrame) -> None:
        if self._is_new_to(table):
            table.append(df, batch=self.number)

    def upsert(
        self,
        table: StoredTable,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        if self._is_new_to(table):
            table.upsert(df, merge_fn, batch=self.number)

    def replace_splits(
        self, table: StoredTable, df: DataFrame, partitions: Iterable, **progress
    ) -> None:
        if self._is_new_to(table):
            table.replace_splits(df, partitions, batch=self.number, **progress)

    def _is_new_to(self, table: StoredTable) -> bool:
        last_batch_id = table.progress.get("batch", -1)
        if last_batch_id > self.number:
            raise RuntimeError(
                f"{table.path} is at batch {last_batch_id}, ahead of its checkpoint at batch {self.number}"
            )
        return last_batch_id < self.number


def for_each_batch(
    stream_df: DataFrame,
    output: str,
    process_batch: Callable[[MicroBatch], None],
    reads_once: bool = False,
) -> DataStreamWriter:
    """Build a writer that stores its tables and checkpoint under `output`. The caller sets a trigger and starts it.

    Each batch is cached during processing, unless `reads_once` indicates that `process_batch` reads it only once.
    """
    spark, tables = stream_df.sparkSession, {}

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            process_batch(
                MicroBatch(
                    batch_df if reads_once else batch_df.persist(),
                    batch_id,
                    spark,
                    output,
                    tables,
                )
            )
        finally:
            batch_df.unpersist()
        for table in tables.values():
            table.remove_own_replaced_writes(GRACE_COMMITS)

    return stream_df.writeStream.foreachBatch(run_batch).option(
        "checkpointLocation", f"{output}/_checkpoint"
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data in as many micro-batches as needed, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
