"""Technical indicators computed over each symbol's time series."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.frames import (
    LONG_WINDOW_ROWS,
    SHORT_WINDOW_ROWS,
    trailing_window,
    sma_20,
    standard_indicators,
    volatility,
)
from tickloom.functions.prices import is_finite, is_valid_price, simple_return
from tickloom.functions.times import session_date
from tickloom.operators.bars import build_bar_series
from tickloom.operators.quotes import (
    build_close_series,
    deduplicate_closes,
    ordered_quotes,
    filter_priced_quotes,
    build_quote_series,
)
from tickloom.operators.recurrence import LinearRecurrence
from tickloom.operators.series import Series

INDICATOR_COLUMNS = (
    "symbol",
    "event_time",
    "close_price",
    "volume",
    "sma_5",
    "sma_20",
    "volatility",
)
WILDER_PERIOD = 14
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9


def with_indicators(series: Series) -> Series:
    """Add ``sma_5``, ``sma_20`` and ``volatility``."""
    return series.with_frames(standard_indicators, before=LONG_WINDOW_ROWS - 1)


def quote_indicators(raw: DataFrame) -> DataFrame:
    """Compute two moving averages and the rolling volatility for every raw row."""
    return with_indicators(build_quote_series(raw)).rows().select(*INDICATOR_COLUMNS)


def with_processed_time(indicators: DataFrame, now: datetime) -> DataFrame:
    """Add the run timestamp as a constant ``processed_at`` column."""
    return indicators.withColumn("processed_at", F.lit(now))


def select_processed_columns(df: DataFrame) -> DataFrame:
    """Select the eight columns of the processed table in schema order."""
    return df.select(*INDICATOR_COLUMNS, "processed_at")


def wilder_average(
    value: Column, count: Column, period: int = WILDER_PERIOD
) -> LinearRecurrence:
    """Build the recurrence for Wilder's smoothing.

    It equals the simple mean when ``count`` reaches ``period``, then weights each new value by 1/period.
    See Wilder, *New Concepts in Technical Trading Systems* (1978).
    """
    return LinearRecurrence(
        F.when(count <= period, 1.0).otherwise((period - 1) / period), value / period
    )


def close_change(window: WindowSpec) -> Column:
    """Return the change from the previous close, or 0 for the first row of a series."""
    return F.coalesce(
        F.col("close_price") - F.lag("close_price").over(window), F.lit(0.0)
    )


def gain_loss_recurrences(
    change: Column, position: Column, period: int = WILDER_PERIOD
) -> dict[str, LinearRecurrence]:
    """Build the smoothed ``gain`` and ``loss`` recurrences for the relative strength index (RSI)."""
    return {
        "gain": wilder_average(F.greatest(change, F.lit(0.0)), position - 1, period),
        "loss": wilder_average(F.greatest(-change, F.lit(0.0)), position - 1, period),
    }


def relative_strength_index(position: Column, period: int = WILDER_PERIOD) -> Column:
    """Compute RSI from ``gain`` and ``loss``: 50 if both are zero, null until there are ``period`` changes."""
    gain_ratio = F.try_divide("gain", F.col("gain") + F.col("loss"))
    return F.when(position > period, 100 * F.coalesce(gain_ratio, F.lit(0.5)))


def with_rsi(
    series: Series, period: int = WILDER_PERIOD, and_standard: bool = False
) -> Series:
    """Add ``rsi`` to a series of finite closes, optionally with the standard indicators in the same pass."""
    position = F.col("position")

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        columns = {
            "change": close_change(window),
            "position": F.row_number().over(window),
        }
        return columns | (standard_indicators(window) if and_standard else {})

    return (
        series.with_frames(
            build_window_columns, before=max(period + 1, LONG_WINDOW_ROWS - 1)
        )
        .with_recurrences(**gain_loss_recurrences(F.col("change"), position, period))
        .with_columns(rsi=relative_strength_index(position, period))
    )


def rsi(raw: DataFrame, period: int = WILDER_PERIOD) -> DataFrame:
    """Compute RSI for every raw row. Rows without a finite close don't contribute and get a null ``rsi``."""
    columns = ("symbol", "event_time", "close_price")
    has_finite_close = is_finite("close_price").eqNullSafe(True)
    rsi_df = (
        with_rsi(build_quote_series(raw.where(has_finite_close)), period)
        .rows()
        .select(*columns, "rsi")
    )
    return rsi_df.unionByName(
        ordered_quotes(raw.where(~has_finite_close)).select(*columns),
        allowMissingColumns=True,
    )


def clean_indicators(raw: DataFrame) -> DataFrame:
    """Compute moving averages, volatility and RSI over each bar's final close, with its ``versions`` count."""
    indicators = with_rsi(
        build_close_series(raw, F.count("*").alias("versions")), and_standard=True
    ).rows()
    return indicators.select(
        "symbol",
        "event_time",
        "close_price",
        "sma_5",
        "sma_20",
        "volatility",
        "rsi",
        "versions",
    )


def bollinger_bands(raw: DataFrame, num_stddevs: float = 2.0) -> DataFrame:
    """Compute bands ``num_stddevs`` standard deviations around the 20-row mean, and the close's z-score."""
    rolling_stats = build_close_series(raw).with_frames(
        lambda window: {
            "sma_20": sma_20(window),
            "spread": volatility(window, LONG_WINDOW_ROWS),
        },
        before=LONG_WINDOW_ROWS - 1,
    )
    mean, stddev = F.col("sma_20"), F.col("spread")
    return rolling_stats.rows().select(
        "symbol",
        "event_time",
        "close_price",
        "sma_20",
        (mean + num_stddevs * stddev).alias("upper_band"),
        (mean - num_stddevs * stddev).alias("lower_band"),
        F.try_divide(F.col("close_price") - mean, stddev).alias("z_score"),
    )


def ema_macd(raw: DataFrame) -> DataFrame:
    """Compute the 12- and 26-period EMAs, their difference (MACD) and its 9-period signal line."""
    alphas = {
        period: 2 / (period + 1) for period in (MACD_FAST, MACD_SLOW, MACD_SIGNAL)
    }
    close = F.col("close_price")
    ema_recurrences = {
        f"ema_{period}": LinearRecurrence(
            F.lit(1 - alpha), F.when(F.col("is_first"), close).otherwise(alpha * close)
        )
        for period, alpha in alphas.items()
    }

    def compute_signal_term(period: int) -> Column:
        # An EMA of an EMA is a fixed linear combination of the two single EMAs, which avoids a second pass.
        inner_alpha = alphas[period]
        outer_alpha = alphas[MACD_SIGNAL]
        coefficient = outer_alpha * (1 - inner_alpha) / (outer_alpha - inner_alpha)
        return coefficient * (F.col(f"ema_{period}") - F.col(f"ema_{MACD_SIGNAL}"))

    series = build_close_series(raw).with_frames(
        lambda window: {"is_first": F.row_number().over(window) == 1}, before=1
    )
    fast = F.col(f"ema_{MACD_FAST}")
    slow = F.col(f"ema_{MACD_SLOW}")
    signal = compute_signal_term(MACD_FAST) - compute_signal_term(MACD_SLOW)
    smoothed = series.with_recurrences(**ema_recurrences).rows()
    return smoothed.select(
        "symbol",
        "event_time",
        fast,
        slow,
        (fast - slow).alias("macd"),
        signal.alias("macd_signal"),
    )


def average_true_range(bars: DataFrame, period: int = WILDER_PERIOD) -> DataFrame:
    """Compute each bar's true range, including any gap from the previous close, and its smoothed average (ATR)."""
    high = F.col("high_price")
    low = F.col("low_price")
    position = F.col("position")
    price_columns = ("high_price", "low_price", "close_price")

    def build_true_range_columns(window: WindowSpec) -> dict[str, Column]:
        previous_close = F.lag("close_price").over(window)
        true_range = F.greatest(
            high - low, F.abs(high - previous_close), F.abs(low - previous_close)
        )
        return {"true_range": true_range, "position": F.row_number().over(window)}

    smoothed = (
        build_bar_series(
            bars, is_valid_price(*price_columns) & (high >= low), price_columns
        )
        .with_frames(build_true_range_columns, before=period)
        .keep("true_range", "position")
        .with_recurrences(
            smoothed=wilder_average(F.col("true_range"), position, period)
        )
    )
    atr = F.when(position >= period, F.col("smoothed")).alias("atr")
    return smoothed.rows().select("symbol", "bar_time", "true_range", atr)


def late_rows(raw: DataFrame, published_before: datetime) -> DataFrame:
    """Return rows ingested before ``published_before`` whose ``sma_20`` is restated by late-arriving rows."""
    is_new = F.col("ingest_at") >= published_before

    def build_restated_columns(window: WindowSpec) -> dict[str, Column]:
        new_row_count = F.count_if(is_new).over(
            trailing_window(window, LONG_WINDOW_ROWS)
        )
        return {"new_rows": new_row_count, "sma_20_after": sma_20(window)}

    comparison = (
        build_quote_series(raw)
        .with_frames(build_restated_columns, before=LONG_WINDOW_ROWS - 1)
        .where(~is_new)
        .with_frames(
            lambda window: {"sma_20_before": sma_20(window)},
            before=LONG_WINDOW_ROWS - 1,
        )
    )
    restated = comparison.rows().where(F.col("new_rows") > 0)
    return restated.select(
        "symbol",
        "event_time",
        "close_price",
        "new_rows",
        "sma_20_before",
        "sma_20_after",
    )


def latest_indicator_board(raw: DataFrame) -> DataFrame:
    """Return each symbol's latest close, its indicators and its change since the previous trading day.

    Only the latest rows are needed, and Spark applies a window's rank limit before the shuffle.
    """
    closes = deduplicate_closes(filter_priced_quotes(raw))
    close = F.col("close_price")
    recency_rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("event_time"))
    )
    recent_closes = closes.withColumn("age", recency_rank).where(
        F.col("age") <= LONG_WINDOW_ROWS
    )
    short_window_close = F.when(F.col("age") <= SHORT_WINDOW_ROWS, close)
    latest = recent_closes.groupBy("symbol").agg(
        F.max("event_time").alias("event_time"),
        F.max_by(close, "event_time").alias("close_price"),
        F.avg(short_window_close).alias("sma_5"),
        F.avg(close).alias("sma_20"),
        F.stddev_samp(short_window_close).alias("volatility"),
    )
    session_closes = closes.groupBy("symbol", session_date("event_time")).agg(
        F.max("event_time").alias("event_time"),
        F.max_by(close, "event_time").alias("previous_close"),
    )
    previous_closes = (
        session_closes.withColumn("age", recency_rank)
        .where(F.col("age") == 2)
        .select("symbol", "previous_close")
    )
    snapshot = latest.join(previous_closes, "symbol", "left")
    return snapshot.withColumn(
        "day_change", simple_return(close, F.col("previous_close"))
    )
