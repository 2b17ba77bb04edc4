"""Versioned outputs with atomic commits.

Files are never overwritten. Each write goes to a new folder and becomes visible through a small numbered
commit record, so a failed job leaves the previous version intact and in-flight readers are unaffected.
Each output supports one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from sirenway.storage.location import Location

# Uses Hive-style partition naming so that Spark reads partitions from multiple writes as one table.
FOLDER_PREFIX = "write=w"

# Hidden from Parquet readers, so that a reader that bypasses the commit log fails instead of mixing versions.
WRITES_FOLDER = "_writes"


class VersionLog:
    """The commit log of one output. `latest` is the most recent commit record, or None before the first commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Location(spark, path)
        self.writes = self.root / WRITES_FOLDER
        self._count = self._count_records()
        self.latest = (
            json.loads(self._record(self._count - 1).read_text())
            if self._count
            else None
        )

    def new_folder(self) -> Location:
        return self.writes / f"{FOLDER_PREFIX}{uuid.uuid4().hex}"

    def folders(self) -> list[Location]:
        """List all write folders, whether or not they were committed."""
        return [
            self.writes / name
            for name in self.writes.names()
            if name.startswith(FOLDER_PREFIX)
        ]

    def commit(self, record: dict) -> None:
        self._record(self._count).create_text(json.dumps(record))
        self._count += 1
        self.latest = record

    def _record(self, version: int) -> Location:
        return self.root / "_versions" / f"{version:010d}.json"

    def _count_records(self) -> int:
        """Find the first unused version by binary search; a long-running stream leaves too many records to list."""
        upper_bound = 0
        while self._record(upper_bound).exists():
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound),
            True,
            key=lambda version: not self._record(version).exists(),
        )


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new output folder, and commit it as the latest version at `path` if the block succeeds."""
    version_log = VersionLog(spark, path)
    folder = version_log.new_folder()
    yield folder.uri
    version_log.commit({"folder": folder.name})


def get_published_folder(spark: SparkSession, path: str) -> str:
    """Return the folder most recently published at `path`."""
    version_log = VersionLog(spark, path)
    if version_log.latest is None:
        raise FileNotFoundError(f"Nothing has been published at {path}")
    return (version_log.writes / version_log.latest["folder"]).uri
