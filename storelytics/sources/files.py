"""Basic file operations on any file system accessible to the Spark session."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or a mounted disk."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.location}/{name}")

    @property
    def name(self) -> str:
        return self._files.makeQualified(self._path).getName()

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location on executors."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    @property
    def parent(self) -> SharedPath:
        return SharedPath(
            self.spark, self._files.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def is_empty(self) -> bool:
        return not self._files.listStatusIterator(self._path).hasNext()

    def children(self) -> list[SharedPath]:
        return [
            self / status.getPath().getName()
            for status in self._files.listStatus(self._path)
        ]

    def move_to(self, target: SharedPath) -> None:
        """Move the file or directory to `target`, which must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"{self.location} could not be moved to {target.location}")

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, text: str) -> None:
        """Write `text` to the file atomically. The file must not already exist."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"{self.location} was written by another job")

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories created by this run."""
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Delete the directory on application exit. Use only on directories created by this run."""
        self._files.deleteOnExit(self._path)
