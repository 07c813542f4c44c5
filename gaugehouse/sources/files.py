"""Path utilities for any file system that Spark can access (local, HDFS, object stores)."""

from __future__ import annotations

import re
import uuid
from functools import cached_property

import pyarrow.fs
from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# By default, the file stream source ignores new files whose modification time is over a week old.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def resolve_arrow_file_system(qualified_path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to a PyArrow file system and path for use on executors."""
    scheme, path = qualified_path.split(":", 1)
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), path
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{path}"
    )


class StoragePath:
    """A Hadoop path wrapper for listings and small metadata files. Use Spark's readers for data."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        self.spark = spark
        self._path = str(path)

    def __str__(self) -> str:
        return self._path

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self._path.rstrip('/')}/{name}")

    @cached_property
    def hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._path)

    @cached_property
    def file_system(self) -> JavaObject:
        fs = self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        # Bypass Hadoop's LocalFileSystem, which hides some files and leaves checksum files behind.
        return fs.getRawFileSystem() if fs.getScheme() == "file" else fs

    @property
    def qualified(self) -> str:
        """The absolute path with its scheme, such as ``hdfs://host/data``."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    @property
    def pattern(self) -> str:
        """The glob-escaped path to pass to Spark's readers."""
        return escape_glob(self._path)

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def size(self) -> int:
        return self.file_system.getFileStatus(self.hadoop_path).getLen()

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def names(self, name_pattern: str = "*") -> list[str]:
        """List the names matching a glob pattern in a folder of metadata files."""
        if not self.exists():
            return []
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            name_pattern
        )
        entries = self.file_system.listStatus(self.hadoop_path, glob_filter)
        return [entry.getPath().getName() for entry in entries]

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self.file_system.create(self.hadoop_path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Atomically create a file in this folder by writing a temporary file and renaming it."""
        temp_path = self / f"draft-{uuid.uuid4().hex}"
        target = self / name
        temp_path.write_text(text)
        if target.exists() or not self.file_system.rename(
            temp_path.hadoop_path, target.hadoop_path
        ):
            raise FileExistsError(f"{target} was written by someone else")
