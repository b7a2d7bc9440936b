"""File system operations that DataFrame writers do not provide.

They use the session's Hadoop configuration, so paths resolve the same way as in Spark's
readers, whether on local disk, HDFS or an object store.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        entries = (
            self._system.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a file atomically via a temp file. Raise FileExistsError if `path` exists."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            self.move(temp_path, path)
        except FileExistsError:
            self._system.delete(self._path(temp_path), False)
            raise

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory without overwriting an existing target."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")


class ManagedFolder(FileSystem):
    """A uniquely named directory under `parent`. Only managed directories are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, parent)
        self.path = f"{parent}/{label}-{uuid4().hex}"

    def remove(self) -> None:
        self._system.delete(self._path(self.path), True)

    def remove_at_exit(self) -> None:
        self.make_folder(self.path)
        self._system.deleteOnExit(self._path(self.path))
