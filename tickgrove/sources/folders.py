"""File system operations that Spark's readers and writers don't provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession

# By default, a file stream ignores files over a week older than the newest one seen, which can drop late arrivals.
NO_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def generate_temp_name() -> str:
    """Return a unique temporary name that Spark's readers treat as hidden."""
    return f".{uuid.uuid4().hex}.unfinished"


def get_arrow_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a `Folder.uri`, for use on executors."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), os.path.normpath(uri.removeprefix("file:"))
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class Folder:
    """A path on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def has(self, name: str) -> bool:
        return self._system.exists(self._new_path(self._path, name))

    def names(self) -> list[str]:
        """List the entry names, or return an empty list if the folder is missing. Other errors propagate."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def names_like(self, pattern: str) -> list[str]:
        """List the entry names matching a glob pattern, for folders too large to list in full through Python."""
        entries = self._system.globStatus(self._new_path(self._path, pattern)) or []
        return [entry.getPath().getName() for entry in entries]

    def has_like(self, pattern: str) -> bool:
        """Return whether any entry matches a glob pattern, without fetching the names from the JVM."""
        return bool(self._system.globStatus(self._new_path(self._path, pattern)))

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Write a small file atomically. Fails if it already exists, even if created by a writer that started later."""
        temp_path = self._new_path(self._path, generate_temp_name())
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name):
            raise FileExistsError(f"Another writer has just made {self.uri()}/{name}.")
        self._rename(temp_path, self._new_path(self._path, name), "NONE")

    def move(self, pattern: str, target: Folder, name: str) -> None:
        """Move the single file matching a glob pattern to ``name`` in ``target``, overwriting any existing file."""
        (source,) = self._system.globStatus(self._new_path(self._path, pattern))
        self._rename(source.getPath(), self._new_path(target._path, name), "OVERWRITE")

    @contextmanager
    def made_unless_failed(self) -> Iterator[None]:
        """Delete this folder if the block that creates it raises an exception. The folder must not already exist."""
        if self.exists():
            raise FileExistsError(self.uri())
        try:
            yield
        except Exception:
            self._system.delete(self._path, True)
            raise

    @contextmanager
    def temporary_subfolder(self) -> Iterator[Folder]:
        """Yield a uniquely named subfolder and delete it on exit."""
        subfolder = Folder(self._spark, f"{self.uri()}/{generate_temp_name()}")
        try:
            yield subfolder
        finally:
            self._system.delete(subfolder._path, True)

    def _rename(self, source: JavaObject, target: JavaObject, option: str) -> None:
        rename_enum = getattr(self._spark._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = getattr(rename_enum, option)
        getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").rename(
            self._system, source, target, options
        )
