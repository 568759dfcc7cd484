"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import contextlib
import posixpath
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class SharedPath:
    """A path on a Hadoop-compatible file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, *parts: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(posixpath.join(*parts))
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified URI of the path."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path)

    def touch(self) -> None:
        """Create an empty file if it does not already exist."""
        self._system.createNewFile(self._path)

    def find(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, relative to this directory."""
        matches = self._system.globStatus(self._hadoop_path(self._path, pattern)) or ()
        depth = pattern.count("/") + 1
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def move_to(self, target: "SharedPath") -> None:
        """Rename the file or directory to `target`, which must not exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri()} to {target.uri()}")

    def discard(self) -> None:
        """Recursively delete the directory if it exists. Use only on one the caller just created."""
        self._system.delete(self._path, True)

    def create_temporary_folder(self) -> None:
        """Create a directory that is deleted on application exit. Fail if it already exists."""
        if self.exists():
            raise FileExistsError(self.uri())
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)


@contextlib.contextmanager
def draft_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary path hidden from readers of `parent`, and delete any leftovers on exit."""
    temp_dir = posixpath.join(parent, f"_draft-{uuid.uuid4().hex}")
    try:
        yield temp_dir
    finally:
        SharedPath(spark, temp_dir).discard()
