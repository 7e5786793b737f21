"""Filter, resample, adjust and downsample the provider's bars.

Bars with the same symbol and time are duplicates; every operator counts them once.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.prices import is_valid_price
from tickloom.functions.times import (
    HOUR,
    MINUTE,
    SESSION_CLOSE_MINUTE,
    SESSION_OPEN_MINUTE,
    add_seconds,
    floor_div,
    period_start,
    session_date,
    session_minute,
    session_time,
)
from tickloom.operators.quotes import count_rows_per_symbol
from tickloom.operators.series import Series, running_product
from tickloom.operators.skew import attach, fan_out_join
from tickloom.schemas import BAR_VALUE_COLUMNS, PRICE_COLUMNS

BAR_COLUMNS = ("symbol", "bar_time", *BAR_VALUE_COLUMNS)
GRID_MINUTES = 15
# New York adopted standard time on this date. Before that, local midnight was not aligned to a UTC hour.
_STANDARD_TIME_FROM = date(1883, 11, 18)


def distinct_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate bars by symbol and time. Duplicates within a task are dropped map-side, before any shuffle."""
    return bars.dropDuplicates(["symbol", "bar_time"])


def filter_priced_bars(bars: DataFrame) -> DataFrame:
    """Return the symbol, time and close of bars with a finite positive close, without deduplicating."""
    return bars.where(is_valid_price("close_price")).select(
        "symbol", "bar_time", "close_price"
    )


def build_bar_series(
    bars: DataFrame,
    condition: Column | None = None,
    value_cols: Sequence[str] = ("close_price",),
) -> Series:
    """Build a deduplicated time series per symbol, by default from the bars with a finite positive close."""
    filtered = bars.where(
        is_valid_price("close_price") if condition is None else condition
    )
    rows = filtered.select("symbol", "bar_time", *value_cols)
    row_counts = count_rows_per_symbol(bars)
    return Series.of(
        rows, ["symbol"], ["bar_time"], sizes=row_counts, dedupe=distinct_bars
    )


def _latest_bar_aggregates() -> list[Column]:
    latest_values = (
        F.max_by(name, "bar_time").alias(name) for name in BAR_VALUE_COLUMNS
    )
    return [F.max("bar_time").alias("bar_time"), *latest_values]


def latest_bar(bars: DataFrame) -> DataFrame:
    """Return the latest bar for each symbol. On a stream this keeps one row of state per symbol."""
    return bars.groupBy("symbol").agg(*_latest_bar_aggregates())


def latest_session(bars: DataFrame) -> DataFrame:
    """Return the bars from each symbol's own latest trading day."""
    latest_dates = bars.groupBy("symbol").agg(
        session_date(F.max("bar_time")).alias("session_date")
    )
    day_starts = latest_dates.withColumn("day_start", session_time("session_date", 0))
    latest = attach(bars.select(*BAR_COLUMNS), day_starts, ["symbol"]).where(
        "bar_time >= day_start"
    )
    return latest.select(
        "symbol", "bar_time", "session_date", *BAR_VALUE_COLUMNS
    ).distinct()


def bars_for_universe(symbols: DataFrame, bars: DataFrame) -> DataFrame:
    """Join each listing of a symbol to all of that symbol's deduplicated bars."""
    return fan_out_join(
        distinct_bars(bars.select(*BAR_COLUMNS)), symbols, "symbol", salt_by="bar_time"
    )


def symbols_without_bars(symbols: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the listed symbols that have no bars, with the number of lines each appears on."""
    line_counts = symbols.groupBy("symbol").agg(F.count("*").alias("line_count"))
    return line_counts.join(bars.select("symbol").distinct(), "symbol", "left_anti")


def get_trading_dates(bars: DataFrame) -> list[date]:
    """Return the sorted dates that have at least one bar."""
    return sorted(
        day for (day,) in bars.select(session_date("bar_time")).distinct().collect()
    )


def simulate_closing_polls(bars: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Simulate a poll at market close on each date, returning each symbol's latest bar before that time."""
    is_after_hours = session_minute("bar_time") >= SESSION_CLOSE_MINUTE
    first_date = F.date_add(session_date("bar_time"), is_after_hours.cast("int")).alias(
        "first_date"
    )
    latest = (
        bars.groupBy("symbol", first_date)
        .agg(*_latest_bar_aggregates())
        .where(F.col("first_date") <= max(dates))
    )
    superseded_on = F.lead("first_date").over(
        Window.partitionBy("symbol").orderBy("first_date")
    )
    intervals = latest.withColumn(
        "last_date", F.coalesce(F.date_sub(superseded_on, 1), F.lit(max(dates)))
    )
    epoch_days = F.sequence(F.unix_date("first_date"), F.unix_date("last_date"))
    polls = intervals.withColumn("day", F.explode(epoch_days)).withColumn(
        "poll_date", F.date_from_unix_date("day")
    )
    return polls.where(F.col("poll_date").isin(list(dates))).select(
        "poll_date", *BAR_COLUMNS
    )


def resample_bars(bars: DataFrame) -> DataFrame:
    """Resample bars with valid OHLC prices to five-minute, hourly and daily intervals."""
    valid_bars = distinct_bars(bars.where(is_valid_price(*PRICE_COLUMNS)))
    # No period crosses a day boundary, so one shuffle by symbol and day serves all three intervals.
    day = F.greatest(session_date("bar_time"), F.lit(_STANDARD_TIME_FROM))
    by_day = valid_bars.withColumn("day", day).repartition("symbol", "day")
    period_starts = {
        "5m": period_start("bar_time", 5 * MINUTE),
        "1h": period_start("bar_time", HOUR),
        "1d": session_time(session_date("bar_time"), 0),
    }
    periods = F.stack(
        F.lit(len(period_starts)),
        *(col for pair in period_starts.items() for col in map(F.lit, pair))
    )
    stacked = by_day.select("*", periods.alias("bar_length", "period_start"))
    resampled = stacked.groupBy("symbol", "day", "bar_length", "period_start").agg(
        F.min_by("open_price", "bar_time").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "bar_time").alias("close_price"),
        F.sum(F.greatest("volume", F.lit(0))).alias("volume"),
        F.count("*").alias("bar_count"),
    )
    return resampled.select(
        "bar_length", "symbol", "period_start", *BAR_VALUE_COLUMNS, "bar_count"
    )


def fill_bar_grid(bars: DataFrame) -> DataFrame:
    """Forward-fill the last close before each 15-minute grid point of the session, on the days a symbol traded."""
    num_points = (SESSION_CLOSE_MINUTE - SESSION_OPEN_MINUTE) // GRID_MINUTES
    # A bar's slot is the first grid point after it; one extra slot holds the after-hours bars.
    slot = floor_div(session_minute("bar_time") - SESSION_OPEN_MINUTE, GRID_MINUTES)
    slot = (
        F.least(F.greatest(slot, F.lit(0)), F.lit(num_points)).cast("int").alias("slot")
    )
    slot_bars = (
        filter_priced_bars(bars)
        .groupBy("symbol", session_date("bar_time").alias("day"), slot)
        .agg(
            F.struct(
                F.max("bar_time").alias("time"),
                F.max_by("close_price", "bar_time").alias("close"),
            ).alias("bar")
        )
    )
    daily = (
        slot_bars.repartition("symbol")
        .groupBy("symbol", "day")
        .agg(F.map_from_entries(F.collect_list(F.struct("slot", "bar"))).alias("bars"))
    )
    grid = daily.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.lit(num_points)))
    ).select(
        "symbol", "day", "slot", F.try_element_at("bars", F.col("slot")).alias("bar")
    )
    fill_window = (
        Window.partitionBy("symbol")
        .orderBy("day", "slot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = grid.withColumn(
        "bar", F.last("bar", ignorenulls=True).over(fill_window)
    ).where(F.col("slot") < num_points)
    grid_time = session_time(
        "day", SESSION_OPEN_MINUTE + (F.col("slot") + 1) * GRID_MINUTES
    )
    is_fresh = F.col("bar.time") >= add_seconds(grid_time, -GRID_MINUTES * MINUTE)
    return filled.select(
        "symbol",
        grid_time.alias("grid_time"),
        F.col("bar.time").alias("source_time"),
        F.col("bar.close").alias("close_price"),
        (~is_fresh.eqNullSafe(True)).alias("carried"),
    )


def split_adjusted_closes(bars: DataFrame) -> DataFrame:
    """Adjust closes and volumes to the current share basis using the product of all later splits."""
    split = (
        F.when(is_valid_price("stock_splits"), F.col("stock_splits"))
        .otherwise(1.0)
        .alias("split")
    )
    rows = bars.select(
        "symbol",
        (-F.unix_micros("bar_time")).alias("age"),
        "close_price",
        "volume",
        split,
    )
    newest_first = Series.of(
        rows,
        ["symbol"],
        ["age"],
        sizes=count_rows_per_symbol(bars),
        dedupe=lambda df: df.dropDuplicates(["symbol", "age"]),
    )
    shifted = newest_first.with_frames(
        lambda window: {"next_split": F.lag("split", 1, 1.0).over(window)}, before=1
    )
    factors = shifted.with_running(split_factor=running_product(F.col("next_split")))
    return factors.rows().select(
        "symbol",
        F.timestamp_micros(-F.col("age")).alias("bar_time"),
        "split_factor",
        F.try_divide("close_price", "split_factor").alias("adjusted_close"),
        (F.col("volume") * F.col("split_factor")).alias("adjusted_volume"),
    )


def chart_downsample(bars: DataFrame, num_buckets: int = 50) -> DataFrame:
    """Downsample to the first, last, lowest and highest close in each of ``num_buckets`` equal time intervals.

    A line chart of these points looks like a chart of all bars. See Jugel et al., "M4: A
    Visualization-Oriented Time Series Data Aggregation" (2014).
    """
    closes = filter_priced_bars(bars).withColumn("at", F.unix_micros("bar_time"))
    ts, close = F.col("at"), F.col("close_price")
    time_ranges = closes.groupBy("symbol").agg(
        F.min(ts).alias("first"), F.max(ts).alias("last")
    )
    bucket = floor_div(
        (ts - F.col("first")) * num_buckets, F.col("last") - F.col("first") + 1
    )
    point = F.struct("bar_time", "close_price")
    extrema = (
        F.min_by(point, sort_key)
        for sort_key in (ts, -ts, F.struct(close, ts), F.struct(-close, ts))
    )
    sampled = (
        attach(closes, time_ranges, ["symbol"])
        .groupBy("symbol", bucket.cast("int").alias("bucket"))
        .agg(F.array_distinct(F.array(*extrema)).alias("points"))
    )
    return sampled.select("symbol", "bucket", F.inline("points")).select(
        "symbol", "bar_time", "bucket", "close_price"
    )
