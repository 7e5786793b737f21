"""Versioned Parquet tables with atomic updates, so readers never see missing rows.

Spark's overwrite mode deletes before it writes. Here every change is written to a new folder
and committed by adding a journal entry that lists the folders of each partition. A job that
fails partway leaves the previous version intact. The entry also stores the writer's progress
markers (``marks``), so data and progress are always committed together. A table supports one
writer at a time.
"""

import time
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.sources.appends import NULL_PARTITION_VALUE, create_empty_df
from tickloom.sources.files import Location, OwnFolder, save
from tickloom.sources.journal import Journal, Note
from tickloom.sources.scratch import materialize

# Prefix of partitions that hold writer state. They are committed with the data, but only read when requested by name.
STATE = "state_"
# How long a replaced folder is retained for readers that started before it was replaced.
RETENTION_SECONDS = 3600
# Partitions with this many folders are compacted into one folder before an append.
MAX_FOLDERS = 32

_PART = "part"
ProgressMarkers = Mapping[str, Any]


def _partition_name(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(NULL_PARTITION_VALUE))


class VersionedTable:
    """A versioned table at ``path``. Writers provide the schema and the partition expression.

    Rebalancing coalesces small partitions into few files and splits oversized ones. It costs a
    shuffle, which can be skipped if the input is already roughly clustered by partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partition_by: Column | None = None,
        file_format: str = "parquet",
        rebalance: bool = True,
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._format = file_format
        self._rebalance = rebalance
        self._partition = _partition_name(
            F.lit(None) if partition_by is None else partition_by
        )
        self._is_partitioned = partition_by is not None
        self._written: dict[str, OwnFolder] = {}
        self._unused_since: dict[str, float] = {}

        self._journal = Journal(self._root)
        last_commit = self._journal.last()
        if not last_commit.number and (self._root / "_versions").exists():
            raise ValueError(
                f"{path} was written by tickloom 0.1; build it again at a new location"
            )
        if not last_commit.number and schema is None:
            raise FileNotFoundError(f"there is no table at {path}")
        self.version = last_commit.number
        self.marks: dict[str, Any] = last_commit.state.get("marks", {})
        self._partitions: dict[str, dict] = last_commit.state.get("partitions", {})
        if schema is None:
            self.schema = StructType.fromJson(last_commit.state["schema"])
        else:
            self.schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )

    @property
    def partitions(self) -> list[str]:
        """The names of the partitions that have files, excluding writer state partitions."""
        return sorted(
            name
            for name, entry in self._partitions.items()
            if entry["folders"] and not name.startswith(STATE)
        )

    def partitions_named(self, values_df: DataFrame) -> list[str]:
        """Return the existing partitions that match the values of a single-column DataFrame."""
        if not self.partitions:
            return []
        names_df = values_df.toDF(_PART).select(
            _partition_name(F.col(_PART)).alias(_PART)
        )
        return [
            name
            for (name,) in names_df.where(F.col(_PART).isin(self.partitions))
            .distinct()
            .collect()
        ]

    def partitions_from(self, first_day: str | None) -> list[str]:
        """Return the existing partitions on or after the ISO date ``first_day``, or an empty list if it is None."""
        return [name for name in self.partitions if first_day and name >= first_day]

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the current data folders of the given partitions (default: all)."""
        names = (
            self.partitions
            if partitions is None
            else set(partitions) & set(self._partitions)
        )
        return [
            f"{self._root.path}/{folder}"
            for name in sorted(names)
            for folder in self._partitions[name]["folders"]
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current rows of the given partitions (default: all). No other files are accessed."""
        return self._read_folders(self.folders(partitions))

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read the existing partitions that ``rows`` would be written to."""
        return self.read(self.partitions_named(rows.select(self._partition)))

    def overwrite(
        self,
        rows: DataFrame,
        marks: ProgressMarkers | None = None,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the whole table. ``validate`` receives the written rows before the commit and may raise to abort it."""
        folders = self._write(rows)
        if validate:
            validate(
                self._read_folders(
                    [f"{self._root.path}/{name}" for name in folders.values()]
                )
            )
        self._commit(self.partitions, folders, marks)

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[str] = (),
        marks: ProgressMarkers | None = None,
    ) -> None:
        """Overwrite the partitions present in ``rows``, and clear any others listed in ``partitions``."""
        folders = self._write(rows)
        self._commit({*partitions, *folders}, folders, marks)

    def append(
        self,
        rows: DataFrame,
        marks: ProgressMarkers | None = None,
        replacing: Iterable[str] = (),
    ) -> None:
        """Append rows. Existing rows are kept, except in the partitions listed in ``replacing``."""
        partitions_to_compact = [
            name
            for name in self.partitions
            if len(self._partitions[name]["folders"]) >= MAX_FOLDERS
        ]
        if partitions_to_compact:
            self.replace(self.read(partitions_to_compact), partitions_to_compact)
        self._commit(replacing, self._write(rows), marks)

    def merge(
        self,
        rows: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
        marks: ProgressMarkers | None = None,
    ) -> None:
        """Merge new rows with the existing rows of their partitions.

        ``aggregate`` must keep rows in their partitions and support being reapplied to its own
        output.
        """
        merged = aggregate(rows).select(*self.schema.names)
        if self.partitions:
            merged = materialize(merged)
            merged = aggregate(self.read_around(merged).unionByName(merged))
        self.replace(merged, marks=marks)

    def derive(
        self, source: "VersionedTable", transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Recompute the partitions that changed in ``source`` since the last refresh. Both tables must be partitioned identically."""
        processed_version = self.marks.get("source_version", 0)
        entries = source._partitions.items()
        changed = [
            name
            for name, entry in entries
            if entry["version"] > processed_version and not name.startswith(STATE)
        ]
        if changed or not self.version:
            self.replace(
                transform(source.read(changed)),
                changed,
                {"source_version": source.version},
            )

    def seed(self, source: "VersionedTable", rows: DataFrame) -> None:
        """Overwrite the table with precomputed ``rows``, which must equal what ``derive`` would compute from all of ``source``."""
        self.overwrite(rows, {"source_version": source.version})

    def unused_folders(self) -> list[str]:
        """Return the data folders that the current version doesn't reference, for a retention policy to expire."""
        ref_counts = self._use_counts()
        return [
            f"{self._root.path}/{name}"
            for name in self._root.names("data")
            if not ref_counts[name]
        ]

    def _read_folders(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self._spark, self.schema)
        return self._spark.read.schema(self.schema).format(self._format).load(folders)

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write rows to a new folder and return the subfolder of each partition."""
        folder = self._root.new_folder("data")
        name = folder.name
        self._written[name] = folder
        if not self._is_partitioned:
            save(rows.select(*self.schema.names), folder.path, format=self._format)
            return {NULL_PARTITION_VALUE: name}
        output_df = rows.select(*self.schema.names, self._partition.alias(_PART))
        if self._rebalance:
            output_df = output_df.hint("rebalance", _PART)
        save(output_df, folder.path, format=self._format, partitionBy=_PART)
        return {
            subfolder.partition("=")[2]: f"{name}/{subfolder}"
            for subfolder in folder.names(f"{_PART}=")
        }

    def _commit(
        self,
        cleared_partitions: Iterable[str],
        added_folders: dict[str, str],
        marks: ProgressMarkers | None,
    ) -> None:
        version = self.version + 1
        partitions = self._partitions | {
            name: {"version": version, "folders": []} for name in cleared_partitions
        }
        for name, folder in added_folders.items():
            existing_folders = partitions[name]["folders"] if name in partitions else []
            partitions[name] = {
                "version": version,
                "folders": [*existing_folders, folder],
            }
        state = {
            "marks": self.marks | dict(marks or {}),
            "schema": self.schema.jsonValue(),
            "partitions": partitions,
        }
        self._journal.add(Note(number=self.version), Note(state=state))
        self.version, self.marks, self._partitions = version, state["marks"], partitions
        self._remove_expired()

    def _use_counts(self) -> Counter:
        folders = (
            folder for entry in self._partitions.values() for folder in entry["folders"]
        )
        return Counter(folder.partition("/")[0] for folder in folders)

    def _remove_expired(self) -> None:
        """Delete folders created by this writer that have been unreferenced for at least ``RETENTION_SECONDS``."""
        ref_counts = self._use_counts()
        now = time.monotonic()
        for name in [name for name in self._written if not ref_counts[name]]:
            if now - self._unused_since.setdefault(name, now) >= RETENTION_SECONDS:
                self._written.pop(name).remove()
                del self._unused_since[name]


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return its new contents."""
    table = VersionedTable(rows.sparkSession, path, rows.schema)
    table.overwrite(rows)
    return table.read()


def read_table(
    spark: SparkSession, path: str, partitions: Iterable[str] | None = None
) -> DataFrame:
    """Read the current version of a table maintained by one of the jobs, optionally only the given partitions."""
    return VersionedTable(spark, path).read(partitions)
