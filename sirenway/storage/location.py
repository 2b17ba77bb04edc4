"""Basic file operations on any Hadoop-compatible file system, resolved from the URI."""

import re
import uuid

from pyspark.sql import SparkSession

# Name prefixes that writers use for marker files, metadata and uncommitted output.
_MARKER_NAMES = (
    "_SUCCESS",
    "_metadata",
    "_common_metadata",
    "_spark_metadata",
    "_temporary",
)


class Location:
    """A file or folder, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri.rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def glob_pattern(self) -> str:
        """The URI with glob characters escaped, since Spark's readers treat paths as glob patterns."""
        return re.sub(r"([\\{}\[\]*?])", r"\\\1", self.uri)

    def names(self) -> list[str]:
        """Return the names of the folder's children, or an empty list if it does not exist."""
        return [status.getPath().getName() for status in self._children()]

    def data_files(self) -> list["Location"]:
        """List the non-empty files directly in the folder, excluding hidden files such as checksums and markers."""
        names = [
            status.getPath().getName()
            for status in self._children()
            if status.isFile() and status.getLen() > 0
        ]
        return [
            self / name for name in sorted(names) if not name.startswith((".", "_"))
        ]

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self._resolve()
        return fs.isDirectory(path)

    def hidden_data(self, recursive: bool) -> list[str]:
        """List files and folders that may contain data but that Spark skips because their names start with `_`."""
        fs, pattern = Location(self.spark, self.glob_pattern)._resolve()
        hidden = []
        while True:
            hidden += [
                status.getPath().toString()
                for status in fs.globStatus(pattern.suffix("/_*")) or []
            ]
            pattern = pattern.suffix("/*")
            if not recursive or not fs.globStatus(pattern):
                return [
                    uri
                    for uri in hidden
                    if not uri.rpartition("/")[2].startswith(_MARKER_NAMES)
                ]

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically by renaming a temporary file. The target must not already exist."""
        fs, path = self._resolve()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(f"{self.uri} was written by another job")

    def create_temporary_folder(self) -> None:
        """Create a new folder that is deleted when the application exits."""
        fs, path = self._resolve()
        if fs.exists(path):
            raise FileExistsError(self.uri)
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders that the caller created during this run."""
        fs, path = self._resolve()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)

    def _children(self) -> list:
        fs, path = self._resolve()
        return list(fs.listStatus(path)) if fs.exists(path) else []

    def _resolve(self) -> tuple:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
