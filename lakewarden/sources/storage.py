"""File utilities built on Hadoop's FileSystem API, so they accept any path that Spark can read.

Like Spark's own checkpoints, these require a file system with atomic renames. None of the
operations delete or overwrite files.
"""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or directory on a file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def has_data(self) -> bool:
        """Return whether this directory has any entries that Spark does not treat as hidden."""
        return self.last_name("[^_.]*") is not None

    def parent(self) -> Location:
        return Location(
            self.spark, self._files.makeQualified(self._path).getParent().toString()
        )

    def uri(self) -> str:
        """Return the fully qualified, URL-encoded path as it appears in ``_metadata.file_path``."""
        qualified = Location(
            self.spark, self._files.makeQualified(self._path).toString()
        )
        return qualified._path.toUri().toString()

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return [status.getPath().getName() for status in entries]

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match ``pattern``, relative to this directory."""
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._matches(pattern))
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name that matches ``pattern``, if any."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str | None:
        """Return the file's contents, or None if it does not exist."""
        if not self.exists():
            return None
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Create the file atomically by writing a temporary file and renaming it."""
        temp_file = self.parent() / f".{uuid.uuid4().hex}"
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``. Raises ``FileExistsError`` if ``target`` exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def _matches(self, pattern: str) -> list[JavaObject]:
        return self._files.globStatus((self / pattern)._path) or []
