"""Path utilities for any file system that Spark supports: local, HDFS or an object store."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

_TIMESTAMP_TYPE = "spark.sql.parquet.outputTimestampType"
# Spark and other Parquet readers ignore names with these prefixes.
_HIDDEN_PREFIXES = ("_", ".")


def generate_unique_name(prefix: str) -> str:
    """Generate a file name that is unique across runs and attempts."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def save(rows: DataFrame, path: str, **options: Any) -> None:
    """Write a DataFrame, passing ``options`` to ``DataFrameWriter.save``. The format defaults to Parquet.

    Timestamps are written as microseconds. Spark's default, INT96, is slower and has no statistics,
    which prevents file skipping on time filters. This can only be configured on the session, so it is
    set once, unless the user has already set it, and never restored, to avoid races between writers.
    """
    if rows.sparkSession.conf.get(_TIMESTAMP_TYPE, None) is None:
        rows.sparkSession.conf.set(_TIMESTAMP_TYPE, "TIMESTAMP_MICROS")
    rows.write.save(path, **{"format": "parquet", **options})


def _resolve_path(base_dir: str, name: str) -> str:
    """Resolve ``name`` against ``base_dir``, unless it is already a fully qualified path."""
    return name if re.match(r"[A-Za-z][\w+.-]*:/", name) else f"{base_dir}/{name}"


class Location:
    """A file or directory on a Hadoop file system. Handles only paths and small metadata files; Spark moves the data."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, _resolve_path(self.path, name))

    def qualified(self) -> str:
        """Return the absolute path including its scheme, for use by other processes."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names in this directory that start with ``prefix``."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def visible_names(self) -> list[str]:
        """Return the sorted names in this directory, excluding hidden entries."""
        return [name for name in self.names() if not name.startswith(_HIDDEN_PREFIXES)]

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory to ``target``, which must not exist yet."""
        target._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"{target.path} was written by someone else")

    def read_json(self) -> Any:
        stream = self._files.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        stream = self._files.create(self._path, False)
        try:
            stream.write(json.dumps(value, indent=1).encode())
        finally:
            stream.close()

    def add_json(self, name: str, value: Any) -> None:
        """Atomically add a JSON file to this directory."""
        (temp_file := self / generate_unique_name("_draft")).write_json(value)
        temp_file.move_to(self / name)

    def new_folder(self, prefix: str) -> "OwnFolder":
        """Return a unique subdirectory path for data that this run may later delete."""
        return OwnFolder(self._spark, f"{self.path}/{generate_unique_name(prefix)}")

    @contextmanager
    def draft(self) -> Iterator["OwnFolder"]:
        """Yield a hidden staging directory that is deleted if the block raises."""
        staging_dir = self.new_folder("_draft")
        try:
            yield staging_dir
        except Exception:
            staging_dir.remove()
            raise


class OwnFolder(Location):
    """A directory created by this run. This is the only kind of path that the library ever deletes."""

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)


class ArrowLocation:
    """A fully qualified path read with PyArrow, since Python workers cannot access Spark's Hadoop file systems."""

    def __init__(
        self, path: str, fs_cache: dict[str, tuple[fs.FileSystem, str]] | None = None
    ):
        self.path = path
        self._systems = {} if fs_cache is None else fs_cache

    def __truediv__(self, name: str) -> "ArrowLocation":
        return ArrowLocation(_resolve_path(self.path, name), self._systems)

    def _split(self) -> tuple[fs.FileSystem, str]:
        scheme, authority = urlsplit(self.path)[:2]
        uri_path = self.path.removeprefix(f"{scheme}:").removeprefix(f"//{authority}")
        if (
            root_uri := f"{re.sub('^s3[an]$', 's3', scheme)}://{authority}/"
        ) not in self._systems:
            self._systems[root_uri] = fs.FileSystem.from_uri(root_uri)
        filesystem, bucket = self._systems[root_uri]
        return filesystem, bucket.rstrip("/") + uri_path

    def _info(self) -> fs.FileInfo:
        filesystem, fs_path = self._split()
        return filesystem.get_file_info(fs_path)

    def exists(self) -> bool:
        return self._info().type != fs.FileType.NotFound

    def modified_at(self) -> datetime:
        return self._info().mtime

    def file_sizes(self) -> dict[str, int]:
        """Return the sizes of the non-hidden files at or below this path, keyed by their path suffix relative to it."""
        if (info := self._info()).is_file:
            return {"": info.size}
        filesystem, fs_path = self._split()
        entries = filesystem.get_file_info(fs.FileSelector(fs_path, recursive=True))
        sizes = sorted(
            (info.path.removeprefix(fs_path), info.size)
            for info in entries
            if info.is_file
        )
        return {
            suffix: size
            for suffix, size in sizes
            if not any(
                segment.startswith(_HIDDEN_PREFIXES) for segment in suffix.split("/")
            )
        }

    def open(self) -> pa.NativeFile:
        filesystem, fs_path = self._split()
        return filesystem.open_input_file(fs_path)

    def open_decompressed(self) -> pa.NativeFile:
        filesystem, fs_path = self._split()
        return filesystem.open_input_stream(fs_path)

    def read_json(self) -> Any:
        with self.open() as file:
            return json.loads(file.read())
