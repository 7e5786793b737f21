"""Daily and bar-to-bar returns, and the volatility measures derived from them."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.frames import standard_indicators
from tickloom.functions.prices import log_return, simple_return
from tickloom.functions.times import session_date
from tickloom.operators.bars import build_bar_series, filter_priced_bars

# Minimum number of daily returns needed for a meaningful correlation with other symbols.
MIN_RETURN_DAYS = 20
TAIL_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# The quantile sketch's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def trading_day_window() -> WindowSpec:
    """Return a per-symbol window in date order. One row per day bounds its size, even for hot symbols."""
    return Window.partitionBy("symbol").orderBy("session_date")


def daily_closes(bars: DataFrame) -> DataFrame:
    """Return the last valid close per symbol and trading day, with the previous close and daily return."""
    closes = (
        filter_priced_bars(bars)
        .groupBy("symbol", session_date("bar_time").alias("session_date"))
        .agg(F.max_by("close_price", "bar_time").alias("close_price"))
    )
    lagged = closes.withColumn(
        "previous_close", F.lag("close_price").over(trading_day_window())
    )
    return lagged.withColumn(
        "daily_return", simple_return(F.col("close_price"), F.col("previous_close"))
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Return the ``daily_closes`` rows with a non-null return, which excludes each symbol's first day."""
    return (
        daily_closes(bars)
        .where(F.col("daily_return").isNotNull())
        .drop("previous_close")
    )


def build_return_histories(bars: DataFrame) -> DataFrame:
    """Collect ``days`` (since the epoch) and ``returns`` arrays per symbol with at least ``MIN_RETURN_DAYS`` returns."""
    observation = F.struct(
        F.unix_date("session_date").alias("days"),
        F.col("daily_return").alias("returns"),
    )
    histories = (
        daily_returns(bars)
        .groupBy("symbol")
        .agg(F.collect_list(observation).alias("points"))
    )
    eligible_histories = histories.where(F.size("points") >= MIN_RETURN_DAYS)
    return eligible_histories.select("symbol", "points.days", "points.returns")


def daily_indicators(bars: DataFrame) -> DataFrame:
    """Compute daily closes and returns, with 5-day and 20-day moving averages and 5-day volatility."""
    return (
        daily_closes(bars)
        .drop("previous_close")
        .withColumns(standard_indicators(trading_day_window()))
    )


def with_previous_intraday_close(bars: DataFrame) -> DataFrame:
    """Return valid bars with the ``previous_close`` from the same trading day, null for the day's first bar."""

    def lag_close(window: WindowSpec) -> dict[str, Column]:
        is_same_day = F.lag("session_date").over(window) == F.col("session_date")
        return {
            "previous_close": F.when(is_same_day, F.lag("close_price").over(window))
        }

    series = build_bar_series(bars).with_columns(session_date=session_date("bar_time"))
    return series.with_frames(lag_close, before=1).rows()


def _step_log_return() -> Column:
    return log_return(F.col("close_price"), F.col("previous_close"))


def intraday_returns(bars: DataFrame) -> DataFrame:
    """Compute the ``log_return`` between consecutive bars of a trading day, excluding overnight returns."""
    lagged = with_previous_intraday_close(bars).where(
        F.col("previous_close").isNotNull()
    )
    return lagged.select(
        "symbol", "bar_time", "session_date", _step_log_return().alias("log_return")
    )


def realized_volatility(bars: DataFrame) -> DataFrame:
    """Compute the root sum of squared log returns and the largest absolute log return per symbol and day."""
    bar_return = F.col("move")
    return (
        with_previous_intraday_close(bars)
        .withColumn("move", _step_log_return())
        .groupBy("symbol", "session_date")
        .agg(
            F.count(bar_return).alias("return_count"),
            F.sqrt(F.sum(bar_return * bar_return)).alias("realized_volatility"),
            F.max(F.abs(bar_return)).alias("largest_move"),
        )
    )


def approx_return_quantiles(bars: DataFrame) -> DataFrame:
    """Estimate tail percentiles of each symbol's bar-to-bar returns using a mergeable sketch."""
    lagged = with_previous_intraday_close(bars).where(
        F.col("previous_close").isNotNull()
    )
    bar_return = simple_return(F.col("close_price"), F.col("previous_close"))
    quantiles = lagged.groupBy("symbol").agg(
        F.count("*").alias("return_count"),
        F.percentile_approx(
            bar_return, list(TAIL_QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("all"),
    )
    quantile_columns = (
        F.col("all")[index].alias(name) for index, name in enumerate(TAIL_QUANTILES)
    )
    return quantiles.select("symbol", "return_count", *quantile_columns)
