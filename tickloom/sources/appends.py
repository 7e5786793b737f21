"""Append-only Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom import settings
from tickloom.sources.files import save
from tickloom.sources.following import stream_appended_rows, parquet_rows
from tickloom.sources.pieces import PREFIX, REWRITTEN, Pieces

NULL_PARTITION_VALUE = "none"


def stream_options(spark: SparkSession) -> dict[str, object]:
    """Return the reader options for Spark's streaming file source."""
    return {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": settings.max_batch_bytes(spark),
    }


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that it can eliminate joins against it."""
    return spark.createDataFrame([], schema).limit(0)


def write_partitioned_by_date(df: DataFrame, path: str, date: Column) -> None:
    """Write large files partitioned by date, with nulls in ``date=none``. Skewed dates are split across tasks."""
    dated_df = df.withColumn(
        "date", F.coalesce(date.cast("string"), F.lit(NULL_PARTITION_VALUE))
    )
    save(dated_df.hint("rebalance", "date"), path, partitionBy="date")


class ParquetTable:
    """An append-only table readable by any Parquet reader. If ``date`` is given, each append is partitioned by it."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, date: Column | None = None
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self._date = date
        self.pieces = Pieces(spark, path)

    def create_if_absent(self) -> None:
        """Initialize the table with a schema-only file. Existing rows are preserved."""
        if not (
            self.pieces.journal.settle().number or self.pieces.home.visible_names()
        ):
            self.append_once(create_empty_df(self.spark, self.schema), "schema")

    def append_once(self, df: DataFrame, label: str) -> None:
        """Append rows atomically. A previously committed label is skipped, even if its rows have since been moved."""
        if self._date is None:
            self.pieces.append_once(label, lambda staging_path: save(df, staging_path))
        else:
            self.pieces.append_once(
                label,
                lambda staging_path: write_partitioned_by_date(
                    df, staging_path, self._date
                ),
            )

    def labels(self) -> list[str]:
        return self.pieces.labels()

    def read(self, label: str | None = None) -> DataFrame:
        """Read the rows appended under ``label``, or by default all rows, including those from external writers."""
        if label is not None:
            return self.read_paths([self.pieces.path_of(label)])
        return (
            self.pieces.read(self.read_paths)
            if self.pieces.home.is_folder()
            else self.read_paths([self.path])
        )

    def select(self, *columns: str) -> DataFrame:
        """Read the given columns of all rows."""
        return self.read().select(*columns)

    def history(self, *columns: str) -> DataFrame:
        """Read the given columns of all rows ever appended, including archived rows."""
        return self.pieces.read_history(self.read_paths).select(*columns)

    def read_paths(self, paths: list[str]) -> DataFrame:
        """Read the given files or directories. A missing file is an error, regardless of the session configuration."""
        reader = self.spark.read.schema(self.schema).options(
            recursiveFileLookup=True, ignoreMissingFiles=False
        )
        return reader.parquet(*paths)

    def has_journal(self) -> bool:
        """Return False if the table is a single file or a directory containing only externally written data."""
        table_root = self.pieces.home
        if not table_root.is_folder():
            return not table_root.exists()
        return self.pieces.journal.last().number > 0 or not table_root.visible_names()

    def stream(self) -> DataFrame:
        """Read the table as a stream. Rows rewritten by compaction or archiving are not treated as new."""
        if self.has_journal():
            return stream_appended_rows(self.pieces, self.schema, parquet_rows)
        return self.file_stream().where(
            ~F.col("_metadata.file_path").contains(f"/{PREFIX}{REWRITTEN}-")
        )

    def file_stream(self) -> DataFrame:
        """Stream the table with Spark's file source, which lists the directory on every micro-batch."""
        root = self.pieces.home
        reader = self.spark.readStream.schema(self.schema).options(
            **stream_options(self.spark)
        )
        if root.exists() and not root.is_folder():
            # The streaming file source accepts a single file only as a glob pattern.
            return reader.parquet(f"{self.path[:-1]}[{self.path[-1]}]")
        return reader.parquet(self.path)
