"""Parquet tables whose partitions ("splits" in this API) can be overwritten, appended to and read individually."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from sirenway.storage.location import Location
from sirenway.storage.versions import VersionLog

# Spark's folder name for a null partition value. Unpartitioned tables track all their rows under this name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

MOST_FOLDERS_PER_SPLIT = 100
MOST_FOLDERS_TO_MERGE = 10


class MergeSpec(NamedTuple):
    """Merge-on-read rules for rows with the same `keys`, so changes can be appended without rewriting a partition.

    `summed` columns are summed, and a merged row is dropped if the first of them totals 0. `highest` columns take
    their maximum. All other columns come from the last row when sorted by `order`.
    """

    keys: Sequence[str]
    summed: Sequence[str] = ()
    highest: Sequence[str] = ()
    order: Sequence[str] = ()

    def apply(self, df: DataFrame) -> DataFrame:
        aggs = [F.sum(name).alias(name) for name in self.summed] + [
            F.max(name).alias(name) for name in self.highest
        ]
        other_cols = [
            name
            for name in df.columns
            if name not in (*self.keys, *self.summed, *self.highest)
        ]
        if other_cols:
            aggs.append(max_by(struct(*other_cols), struct(*self.order)).alias("_last"))
        merged_df = df.groupBy(*self.keys).agg(*aggs)
        merged_df = merged_df.select(
            *[f"_last.{name}" if name in other_cols else name for name in df.columns]
        )
        return merged_df.filter(col(self.summed[0]) != 0) if self.summed else merged_df


class StoredTable:
    """A table, optionally partitioned by one low-cardinality column such as a date or a bucket.

    Every change is an atomic commit (see `versions`) and can record job progress: a write's keyword arguments
    are saved with the commit and exposed as `progress`. `split_by` and `merge` are stored in the table metadata,
    so readers need not specify them. Files are sorted by `sort_by` to enable data skipping on that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        split_by: str | None = None,
        merge: MergeSpec | None = None,
        sort_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self._versions = VersionLog(spark, path)
        self.split_by = self._record.get("split_by", split_by)
        self._merge = (
            MergeSpec(*self._record["merge"]) if self._record.get("merge") else merge
        )
        self._sort_by = sort_by
        # Maps each folder written by this instance to the number of commits for which it has been unreferenced.
        self._own_writes: dict[str, int] = {}

    @property
    def exists(self) -> bool:
        return bool(self._record)

    @property
    def progress(self) -> dict:
        return self._record.get("progress", {})

    @property
    def splits(self) -> list[str | None]:
        """The values of the non-empty partitions, as strings."""
        return [
            None if name == NULL_PARTITION else name for name in sorted(self._folders)
        ]

    def splits_of(self, df: DataFrame) -> list:
        """Return the distinct partition values in `df`."""
        return [row[0] for row in df.select(self.split_by).distinct().collect()]

    def read(
        self, partitions: Iterable | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the current version of the table, optionally limited to the given partitions.

        If the table does not exist yet and `like` is given, return an empty DataFrame with the schema of `like`.
        """
        if not self.exists:
            if like is None:
                raise FileNotFoundError(f"No table has been written at {self.path}")
            return self._empty(like.schema)
        schema = StructType.fromJson(self._record["schema"])
        partition_names = (
            self._folders
            if partitions is None
            else {_partition_name(value) for value in partitions}
        )
        root = self._versions.writes
        paths = [
            (root / folder).glob_pattern
            for name in partition_names
            for folder in self._folders.get(name, [])
        ]
        if not paths:
            return self._empty(schema)
        reader = self.spark.read.schema(schema).option("basePath", root.uri)
        df = reader.parquet(*paths).select(*[f"`{name}`" for name in schema.names])
        return self._merge.apply(df) if self._merge else df

    def replace(self, df: DataFrame, **progress) -> None:
        """Overwrite the entire table with `df`."""
        self._commit(df, self._write(df), progress)

    def replace_splits(
        self, df: DataFrame, partitions: Iterable = (), **progress
    ) -> None:
        """Overwrite the partitions present in `df`, and clear any others listed in `partitions`."""
        cleared_names = {_partition_name(value) for value in partitions}
        retained_folders = {
            name: folders
            for name, folders in self._folders.items()
            if name not in cleared_names
        }
        self._commit(df, retained_folders | self._write(df), progress)

    def append(self, df: DataFrame, **progress) -> None:
        updated_folders = {
            name: self._folders.get(name, []) + added
            for name, added in self._write(df).items()
        }
        self._commit(df, self._folders | updated_folders, progress)
        self.compact(MOST_FOLDERS_TO_MERGE if self._merge else MOST_FOLDERS_PER_SPLIT)

    def upsert(
        self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame], **progress
    ) -> None:
        """Upsert `df` into the affected partitions; `merge_fn` reduces existing and new rows to the final rows.

        A partitioned table evaluates `df` twice, so materialize it first if it is expensive to compute.
        """
        existing_df = self.read(self.splits_of(df) if self.split_by else None, like=df)
        self.replace_splits(merge_fn(existing_df.unionByName(df)), **progress)

    def compact(self, max_folders: int = 1) -> None:
        """Rewrite partitions that appends have fragmented across more than `max_folders` folders."""
        fragmented_partitions = [
            name
            for name, folders in self._folders.items()
            if len(folders) > max_folders
        ]
        if fragmented_partitions:
            self.replace_splits(self.read(fragmented_partitions), fragmented_partitions)

    def remove_own_replaced_writes(self, grace_commits: int) -> None:
        """Delete folders written by this instance that have been unreferenced for over `grace_commits` commits."""
        for name in [
            name
            for name, idle_commits in self._own_writes.items()
            if idle_commits > grace_commits
        ]:
            (self._versions.writes / name).remove()
            del self._own_writes[name]

    def unused_folders(self) -> list[str]:
        """List the folders of superseded or uncommitted writes. They can be vacuumed once no job is using the table."""
        active_folders = {
            folder for folders in self._folders.values() for folder in folders
        }
        active_writes = {folder.partition("/")[0] for folder in active_folders}
        unused = []
        for write in self._versions.folders():
            if write.name not in active_writes:
                unused.append(write.uri)
            else:
                unused += [
                    (write / name).uri
                    for name in self._splits_in(write)
                    if f"{write.name}/{name}" not in active_folders
                ]
        return sorted(unused)

    @property
    def _record(self) -> dict:
        return self._versions.latest or {}

    @property
    def _folders(self) -> dict[str, list[str]]:
        return self._record.get("folders", {})

    def _empty(self, schema: StructType) -> DataFrame:
        return (
            self.spark.range(0)
            .limit(0)
            .select(*[lit(None).cast(f.dataType).alias(f.name) for f in schema])
        )

    def _write(self, df: DataFrame) -> dict[str, list[str]]:
        folder = self._versions.new_folder()
        self._own_writes[folder.name] = 0
        if self.split_by is None:
            df.write.parquet(folder.uri)
            return {NULL_PARTITION: [folder.name]}
        # Rebalancing writes one file per small partition and spreads a large one over as many tasks as needed.
        df = df.hint("rebalance", self.split_by)
        if self._sort_by:
            df = df.sortWithinPartitions(self.split_by, self._sort_by)
        df.write.partitionBy(self.split_by).parquet(folder.uri)
        return {
            name.partition("=")[2]: [f"{folder.name}/{name}"]
            for name in self._splits_in(folder)
        }

    def _splits_in(self, folder: Location) -> list[str]:
        return [name for name in folder.names() if name.startswith(f"{self.split_by}=")]

    def _commit(
        self, df: DataFrame, folders: dict[str, list[str]], progress: dict
    ) -> None:
        self._versions.commit(
            {
                "schema": df.schema.jsonValue(),
                "split_by": self.split_by,
                "merge": self._merge,
                "folders": folders,
                "progress": self.progress | progress,
            }
        )
        active_writes = {
            path.partition("/")[0] for paths in folders.values() for path in paths
        }
        self._own_writes = {
            name: 0 if name in active_writes else idle_commits + 1
            for name, idle_commits in self._own_writes.items()
        }


def is_stored_table(spark: SparkSession, path: str) -> bool:
    location = Location(spark, path)
    return location.is_folder() and (location / "_versions").exists()


def _partition_name(value: object) -> str:
    return NULL_PARTITION if value is None else str(value)
