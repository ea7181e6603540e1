"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this folder's immediate children."""
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def entries(self) -> list[tuple[str, bool]]:
        """Return `(full_path, is_folder)` for each entry in this folder."""
        return _to_path_entries(self._fs.listStatus(self._path))

    def matches(self) -> list[tuple[str, bool]]:
        """Expand this path as a glob and return `(full_path, is_folder)` for each match."""
        return _to_path_entries(self._fs.globStatus(self._path) or [])

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: str) -> None:
        """Rename this file or folder; `target` must not exist."""
        destination = Location(self.spark, target)
        if destination.exists() or not self._fs.rename(self._path, destination._path):
            raise FileExistsError(f"cannot move {self.path} to {target}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create this file with `text`; it must not already exist."""
        temp_file = Location(self.spark, f"{self.path}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self.path)


class OutputFolder(Location):
    """A folder written by Spark during the current run. Only output and temporary folders are ever deleted."""

    def remove(self) -> int:
        """Delete Spark's output files, then the folder if it is empty; return the bytes freed."""
        bytes_freed = 0
        for name in self.names() if self.exists() else []:
            entry = OutputFolder(self.spark, f"{self.path}/{name}")
            if name.startswith("slice="):
                bytes_freed += entry.remove()
            elif re.fullmatch(r"part-\d+-[-0-9a-f]{36}.*|_SUCCESS|_temporary", name):
                bytes_freed += entry.size()
                self._fs.delete(entry._path, True)
        if self.exists() and not self.names():
            self._fs.delete(self._path, False)
        return bytes_freed


class TemporaryFolder(Location):
    """A new folder under `parent` that is deleted when the Spark application exits, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/tillhouse-{uuid4().hex}")
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


def _to_path_entries(statuses: list) -> list[tuple[str, bool]]:
    return [(status.getPath().toString(), status.isDirectory()) for status in statuses]
