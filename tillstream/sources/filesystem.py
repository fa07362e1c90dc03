"""Basic path and directory operations for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class StoragePath:
    """A path on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path.rstrip("/")

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _files(self) -> JavaObject:
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._text}/{name}")

    def absolute(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def depth(self) -> int:
        """Return the number of components in the absolute path, including the scheme and host."""
        return len(re.split("/+", self.absolute()))

    def as_sql(self) -> str:
        """Return the absolute path as a SQL string literal."""
        return "'" + self.absolute().replace("\\", "\\\\").replace("'", "\\'") + "'"

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_local(self) -> bool:
        return self.absolute().startswith("file:")

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def entries(self) -> list[str]:
        """List entry names, skipping those Spark treats as hidden. A missing directory gives an empty list."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        if not self._files.mkdirs(self._path):
            raise OSError(f"cannot create {self}")

    def touch(self) -> None:
        self._files.create(self._path, True).close()

    def move_to(self, target: StoragePath) -> None:
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")


class ManagedFolder(StoragePath):
    """A new, uniquely named directory. This is the only type of path that the library deletes."""

    def __init__(self, parent: StoragePath, label: str):
        super().__init__(parent._spark, f"{parent}/{label}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_entry(self, name: str) -> None:
        self._files.delete((self / name)._path, True)

    def remove_at_exit(self) -> None:
        self.make_folder()
        self._files.deleteOnExit(self._path)
