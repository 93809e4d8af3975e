"""File operations on any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or directory at any path Spark supports, such as ``hdfs://...`` or a local path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def uri(self) -> str:
        """The fully qualified URI, for libraries unaware of Spark's default file system."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def sibling(self, name: str) -> Location:
        parent = self._system.makeQualified(self._path).getParent().toString()
        return Location(self._spark, f"{parent}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def file_sizes(self) -> dict[str, int]:
        """List files recursively and return their sizes in bytes, keyed by relative path."""
        root = self._system.makeQualified(self._path).toString()
        sizes = {}
        files = self._system.listFiles(self._path, True)
        while files.hasNext():
            file_status = files.next()
            sizes[file_status.getPath().toString().removeprefix(root)] = (
                file_status.getLen()
            )
        return sizes

    def set_modified(self, epoch_ms: int) -> None:
        self._system.setTimes(self._path, epoch_ms, -1)

    def read_bytes(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file, failing if the file already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, target: Location) -> None:
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot rename {self} to {target}")


class TempLocation(Location):
    """A location with a unique random name, and the only location type that can be deleted.

    The random name ensures that it only contains data written by this run.
    """

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent._spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def rename(self, target: Location) -> None:
        super().rename(target)
        self._path = target._path

    def discard(self) -> None:
        self._system.delete(self._path, True)


@contextmanager
def draft_beside(target: Location) -> Iterator[TempLocation]:
    """Yield a staging location next to ``target`` that is hidden from readers.

    The caller writes to it and renames it to ``target``. It is deleted if the block raises.
    """
    staging_location = TempLocation(target.sibling("."), "_draft")
    try:
        yield staging_location
    except BaseException:
        staging_location.discard()
        raise


def write_once(target: Location, content: bytes) -> None:
    """Atomically write a small file, unless it already exists."""
    if not target.exists():
        with draft_beside(target) as staging_file:
            staging_file.write_bytes(content)
            staging_file.rename(target)
