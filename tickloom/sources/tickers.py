"""Ticker files: plain text with one symbol per line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.universe import parse_listed_symbols
from tickloom.sources.appends import create_empty_df
from tickloom.sources.files import save
from tickloom.sources.published import PublishedFolder

_LISTS_SCHEMA = "url string, page_id bigint, tickers array<string>"


def read_symbols(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return ``list_name`` and ``symbol`` for each non-blank line, including duplicates. Raises if a path is missing."""
    if not paths:
        raise ValueError("no ticker file was given")
    lines = spark.read.options(lineSep="\n", recursiveFileLookup="true").text(
        list(paths)
    )
    return parse_listed_symbols(
        lines.select(
            F.col("_metadata.file_path").alias("list_name"),
            F.col("value").alias("line_text"),
        )
    )


def read_ticker_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Like ``read_symbols``, but add the line number within the file as ``line_id``. Each file is read whole."""
    files = spark.read.option("recursiveFileLookup", "true").text(
        list(paths), wholetext=True
    )
    files = files.select(F.col("_metadata.file_path").alias("list_name"), "value")
    lines = files.select(
        "list_name", F.posexplode(F.split("value", "\n")).alias("line_id", "line_text")
    )
    return parse_listed_symbols(
        lines.withColumn("line_id", F.col("line_id").cast("bigint") + 1)
    )


def _list_key(url: Column) -> Column:
    """Build a readable partition key from a URL. The hash suffix prevents collisions between similar URLs."""
    slug = F.right(F.regexp_replace(url, "[^A-Za-z0-9]+", "_"), F.lit(60))
    return F.concat_ws("-", slug, F.left(F.sha2(url, 256), F.lit(16)))


class TickerLists:
    """Ticker lists, stored as one text file per URL at ``current/files/list=<name>`` and as the table ``current/lists``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = PublishedFolder(spark, path)
        self.files = f"{self._folder.path}/files"

    def write_symbols(self, lists: DataFrame) -> None:
        """Upsert the non-empty ``tickers`` lists by URL. The lists of other URLs are unchanged."""
        self._folder.complete()
        updated_lists = lists.where(F.size("tickers") > 0).select(
            "url", "page_id", "tickers"
        )
        unchanged_lists = self._lists().join(updated_lists, "url", "left_anti")

        def write(staging_path: str) -> None:
            save(updated_lists.unionByName(unchanged_lists), f"{staging_path}/lists")
            file_contents = self._spark.read.schema(_LISTS_SCHEMA).parquet(
                f"{staging_path}/lists"
            )
            file_contents = file_contents.select(
                _list_key(F.col("url")).alias("list"), F.array_join("tickers", "\n")
            )
            save(
                file_contents,
                f"{staging_path}/files",
                format="text",
                partitionBy="list",
            )

        self._folder.replace(write)

    def read(self) -> DataFrame:
        """Return ``url``, ``line_no``, ``symbol`` and ``page_id`` for each line of the current files."""
        lines = read_ticker_lines(self._spark, [self.files])
        keyed_lines = lines.withColumn(
            "key", F.regexp_extract("list_name", "=([^/]+)/[^/]+$", 1)
        )
        list_metadata = self._lists().select(
            "url", "page_id", _list_key(F.col("url")).alias("key")
        )
        line_no = F.col("line_id").cast("int").alias("line_no")
        return keyed_lines.join(list_metadata, "key").select(
            "url", line_no, "symbol", "page_id"
        )

    def _lists(self) -> DataFrame:
        if not self._folder.exists():
            return create_empty_df(self._spark, _LISTS_SCHEMA)
        return self._spark.read.schema(_LISTS_SCHEMA).parquet(
            f"{self._folder.path}/lists"
        )
