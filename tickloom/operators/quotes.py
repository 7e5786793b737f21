"""Raw quote operators: type casting, validation, deduplication, and input series for indicators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.prices import cast_close, cast_volume, is_valid_price
from tickloom.functions.symbols import normalize_symbol, strip_symbol
from tickloom.functions.times import parse_event_time
from tickloom.operators.evaluation import with_column_evaluated_once
from tickloom.operators.series import Series
from tickloom.schemas import BAR_VALUE_COLUMNS, PRICE_COLUMNS

# Rows that tie on all of these columns are interchangeable, so results do not depend on input order.
QUOTE_ORDER = ("event_time", "ingest_at", "close_price", "volume")
# Raw table columns required to compute indicators.
INDICATOR_INPUT_COLUMNS = (
    "symbol",
    "record_time",
    "close_price",
    "volume",
    "ingest_at",
)
BAR_KEY = ("symbol", "event_time")
# Deduplication keeps the version of each bar that sorts last by these columns.
VERSION_ORDER = (
    "ingest_at",
    "close_price",
    "volume",
    "open_price",
    "high_price",
    "low_price",
)


def count_rows_per_symbol(df: DataFrame) -> DataFrame:
    """Count rows per symbol for the ``sizes`` of ``Series.of``; on a stored table this scans one column."""
    return df.groupBy("symbol").count()


def with_event_time(raw: DataFrame) -> DataFrame:
    """Add ``event_time``, which is null where ``record_time`` cannot be parsed."""
    return with_column_evaluated_once(
        raw, "event_time", parse_event_time(F.col("record_time"))
    )


def ordered_quotes(raw: DataFrame) -> DataFrame:
    """Select the symbol and the typed ``QUOTE_ORDER`` columns from every raw row."""
    casts = {
        "close_price": cast_close(F.col("close_price")),
        "volume": cast_volume(F.col("volume")),
    }
    return with_event_time(raw).withColumns(casts).select("symbol", *QUOTE_ORDER)


def filter_timestamped_quotes(raw: DataFrame) -> DataFrame:
    """Return the raw rows that have a symbol and a parseable timestamp."""
    return with_event_time(raw.where(F.col("symbol").isNotNull())).where(
        F.col("event_time").isNotNull()
    )


def filter_priced_quotes(raw: DataFrame) -> DataFrame:
    """Return the raw rows that have a symbol, a parseable timestamp and a finite positive close."""
    priced_quotes = filter_timestamped_quotes(raw.where(is_valid_price("close_price")))
    return priced_quotes.select(*BAR_KEY, "ingest_at", "close_price")


def deduplicate_closes(priced_quotes: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the last ingested close per symbol and time, plus any ``aggregates``. Ties keep the highest close."""
    latest = F.max(F.struct("ingest_at", "close_price"))
    return priced_quotes.groupBy(*BAR_KEY).agg(
        latest["close_price"].alias("close_price"), *aggregates
    )


def build_quote_series(raw: DataFrame) -> Series:
    """Build a per-symbol series in ``QUOTE_ORDER``, including duplicates and unparseable timestamps."""
    return Series.of(
        ordered_quotes(raw), ["symbol"], QUOTE_ORDER, sizes=count_rows_per_symbol(raw)
    )


def build_close_series(raw: DataFrame, *aggregates: Column) -> Series:
    """Build a time-ordered series of valid closes per symbol, deduplicated with ``deduplicate_closes``."""

    def deduplicate(priced_quotes: DataFrame) -> DataFrame:
        return deduplicate_closes(priced_quotes, *aggregates)

    return Series.of(
        filter_priced_quotes(raw),
        ["symbol"],
        ["event_time"],
        sizes=count_rows_per_symbol(raw),
        dedupe=deduplicate,
    )


def select_latest_versions(quotes: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest version of each bar according to ``VERSION_ORDER``, plus any ``aggregates``."""
    # This is a sort-based aggregation. Timestamps are far more selective than symbols, so group by them first.
    bars = quotes.groupBy("event_time", "symbol").agg(
        F.max(F.struct(*VERSION_ORDER)).alias("_winner"), *aggregates
    )
    latest_columns = (
        F.col("_winner")[name].alias(name) for name in (*BAR_VALUE_COLUMNS, "ingest_at")
    )
    return bars.select(*BAR_KEY, *latest_columns, *bars.columns[len(BAR_KEY) + 1 :])


def latest_bar_versions(raw: DataFrame) -> DataFrame:
    """Return the latest version of each bar and the number of ``versions`` ingested."""
    return select_latest_versions(
        filter_timestamped_quotes(raw), F.count("*").alias("versions")
    )


def validate_quotes(raw: DataFrame) -> DataFrame:
    """Add ``clean_symbol``, ``event_time`` and ``reason``, the first failed check (null for valid rows)."""
    low = F.col("low_price")
    high = F.col("high_price")
    in_range = F.col("open_price").between(low, high) & F.col("close_price").between(
        low, high
    )
    rejection_reason = (
        F.when(F.coalesce("clean_symbol", F.lit("")) == "", "no_symbol")
        .when(F.col("event_time").isNull(), "bad_time")
        .when(~is_valid_price(*PRICE_COLUMNS).eqNullSafe(True), "bad_price")
        .when(~in_range, "bad_range")
        .when(F.col("volume").isNull() | (F.col("volume") < 0), "bad_volume")
    )
    normalized = with_event_time(raw).withColumn(
        "clean_symbol", normalize_symbol(strip_symbol("symbol"))
    )
    return normalized.withColumn("reason", rejection_reason)
