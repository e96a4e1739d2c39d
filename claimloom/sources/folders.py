"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._to_path = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self._files.exists(self._path):
            return []
        entry_names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in entry_names if not name.startswith("."))

    def has(self, name: str) -> bool:
        """Return whether the named entry exists."""
        return self._files.exists(self._to_path(self._path, name))

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of session configuration."""
        return self._files.makeQualified(self._path).toString()

    def touch(self, name: str) -> None:
        """Create an empty file if it does not exist."""
        self._files.createNewFile(self._to_path(self._path, name))

    def read_text(self, name: str) -> str:
        """Return the contents of a UTF-8 file."""
        stream = self._files.open(self._to_path(self._path, name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._to_path(self._path, f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._to_path(self._path, name)):
            raise OSError(f"could not create {name} in {self._path.toString()}")


class ScratchFolder(Folder):
    """A uniquely named temporary directory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/claimloom-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
        self.path = self._path.toString()

    def new_subfolder(self) -> tuple[str, Callable[[], object]]:
        """Return a unique subdirectory path and a cleanup callback that deletes it."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        return path, lambda: self._files.delete(self._to_path(path), True)
