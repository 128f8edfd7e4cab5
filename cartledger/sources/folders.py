"""Small-file I/O and directory listings on any file system available to the Spark session."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through Hadoop's FileSystem API, using Spark's URI schemes and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._files.makeQualified(self._path(path)).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._path(self / name))

    def children(self, name: str) -> list[str]:
        """Return the sorted entry names in subfolder `name`, or an empty list if it is missing."""
        if name not in self:
            return []
        entries = self._files.listStatus(self._path(self / name))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._path(self / name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically. Raise `FileExistsError` rather than overwrite an existing one."""
        temp_path = self._path(f"{self / name}.{uuid.uuid4().hex}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if name in self or not self._files.rename(temp_path, self._path(self / name)):
            raise FileExistsError(self / name)
