"""Partitioning by trading day and symbol hash bucket, so that updating one symbol leaves most files untouched."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import settings
from tickloom.sources.files import Location
from tickloom.sources.versioned import NULL_PARTITION_VALUE, VersionedTable

_METADATA_FILE = "_buckets.json"


class SymbolBuckets:
    """Symbol bucketing for the tables under ``path``. The bucket count is read from the settings once and persisted."""

    def __init__(self, spark: SparkSession, path: str):
        root = Location(spark, path)
        if not (root / _METADATA_FILE).exists():
            root.add_json(_METADATA_FILE, settings.symbol_buckets(spark))
        self.bucket = F.pmod(
            F.hash("symbol"), F.lit((root / _METADATA_FILE).read_json())
        ).cast("string")

    def partition(self, date_col: Column) -> Column:
        """Return an expression for a row's partition name, such as ``2024-03-11_5``."""
        return F.concat_ws(
            "_",
            F.coalesce(date_col.cast("string"), F.lit(NULL_PARTITION_VALUE)),
            self.bucket,
        )

    def first_days(self, df: DataFrame, date_col: Column) -> dict[str, str]:
        """Map each symbol bucket present in ``df`` to its earliest date."""
        return dict(
            df.groupBy(self.bucket)
            .agg(F.coalesce(F.min(date_col).cast("string"), F.lit("")))
            .collect()
        )


def list_bucket_partitions(
    table: VersionedTable, start_dates: Mapping[str, str], whole_history: bool = False
) -> list[str]:
    """List the given buckets' partitions from each bucket's start date onward, or all of them if ``whole_history``."""
    name_parts = (name.partition("_") for name in table.partitions)
    return [
        f"{day}_{bucket}"
        for day, _, bucket in name_parts
        if bucket in start_dates and (whole_history or day >= start_dates[bucket])
    ]
