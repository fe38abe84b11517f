"""File and directory paths on any Hadoop file system available to the Spark session."""

import re
from functools import cached_property

from pyspark.sql import SparkSession


def escape_glob(text: str) -> str:
    """Escape Hadoop glob metacharacters so that the text matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", text)


class Location:
    """A path with the file system metadata operations that jobs need alongside Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def resolve(self, path: str) -> "Location":
        """Resolve a relative path against this directory. URIs and absolute paths are used as is."""
        return (
            Location(self.spark, path)
            if path.startswith("/") or ":" in path
            else self / path
        )

    @property
    def literal_glob(self) -> str:
        """The glob-escaped path for Spark's readers, which would otherwise expand brackets and wildcards."""
        return escape_glob(self.path)

    @cached_property
    def qualified(self) -> str:
        """The fully qualified path, including its scheme, which resolves identically in every session."""
        return self._file_system.makeQualified(self._path).toString()

    @cached_property
    def uri(self) -> str:
        """The percent-encoded qualified path, in the format of Spark's ``_metadata.file_path``."""
        return self._hadoop_path(self.qualified).toUri().toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def modified_at(self) -> int:
        return self._file_system.getFileStatus(self._path).getModificationTime()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of entries matching a glob, or an empty list if the directory is missing."""
        statuses = self._file_system.globStatus(
            self._hadoop_path(f"{self.literal_glob}/{pattern}")
        )
        return sorted(status.getPath().getName() for status in statuses or ())

    def make_folder(self) -> "Location":
        if not self._file_system.mkdirs(self._path):
            raise OSError(f"could not create {self.path}")
        return self

    def rename(self, target: "Location") -> None:
        self._file_system.mkdirs(target._path.getParent())
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def _hadoop_path(self, path: str):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(path)

    @cached_property
    def _path(self):
        return self._hadoop_path(self.path)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnFolder(Location):
    """A directory created by the current run, and therefore the only kind of location it may delete."""

    def __init__(self, parent: Location, name: str):
        super().__init__(parent.spark, f"{parent.path}/{name}")
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)
