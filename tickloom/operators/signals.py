"""Trading signals and backtests."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.frames import (
    LONG_WINDOW_ROWS,
    moving_average,
    standard_indicators,
)
from tickloom.functions.prices import log_return
from tickloom.functions.times import format_hours_minutes, session_date, session_minute
from tickloom.operators.bars import build_bar_series, distinct_bars, filter_priced_bars
from tickloom.operators.quotes import build_close_series
from tickloom.operators.series import Series, running_last, running_max
from tickloom.operators.skew import attach
from tickloom.sources.scratch import materialize

# Tolerance ratios for comparing moving averages, so that rounding errors cannot trigger a crossover.
CLEARLY_ABOVE, CLEARLY_BELOW = 1.000001, 0.999999
WINDOW_PAIRS = ((5, 20), (10, 50), (20, 100))


def sma_crossovers(raw: DataFrame) -> DataFrame:
    """Return the closes at which the 5-row SMA crosses the 20-row SMA."""
    crossovers = with_crossovers(build_close_series(raw)).where(
        F.col("crossover").isNotNull()
    )
    return crossovers.select(
        "symbol", "event_time", "direction", "close_price", "sma_5", "sma_20"
    )


def with_crossovers(closes: Series) -> DataFrame:
    """Add the standard indicators, ``direction``, and ``crossover``, which holds the new direction when it changes."""
    short_sma = F.col("sma_5")
    long_sma = F.col("sma_20")
    direction = F.col("direction")

    def build_directions(window: WindowSpec) -> dict[str, Column]:
        trend = F.when(short_sma > CLEARLY_ABOVE * long_sma, "up").when(
            short_sma < CLEARLY_BELOW * long_sma, "down"
        )
        trend_after_warmup = F.when(F.col("position") >= LONG_WINDOW_ROWS, trend)
        return {
            "direction": trend_after_warmup,
            "previous": F.lag(trend_after_warmup).over(window),
        }

    def build_indicators(window: WindowSpec) -> dict[str, Column]:
        return standard_indicators(window) | {"position": F.row_number().over(window)}

    series = closes.with_frames(
        build_indicators, build_directions, before=LONG_WINDOW_ROWS
    )
    df = series.with_running(last_side=running_last(F.col("previous"))).rows()
    return df.withColumn(
        "crossover", F.when(direction != F.col("last_side"), direction)
    )


def crossover_backtest(
    bars: DataFrame, window_pairs: Sequence[tuple[int, int]] = WINDOW_PAIRS
) -> DataFrame:
    """Compute the log return of holding while the short SMA is above the long SMA, per symbol and window pair."""
    lengths = sorted({length for pair in window_pairs for length in pair})
    block_size = math.gcd(*lengths)
    close = F.col("close_price")

    # Spark recomputes a sliding frame for every row, so long SMAs are built from the means of short blocks.
    def build_block_means(window: WindowSpec) -> dict[str, Column]:
        is_full = F.row_number().over(window) >= block_size
        return {"block_mean": F.when(is_full, moving_average(window, block_size))}

    def build_lagged_blocks(window: WindowSpec) -> dict[str, Column]:
        lagged_means = {
            f"block_{offset}": F.lag("block_mean", offset).over(window)
            for offset in range(0, lengths[-1], block_size)
        }
        return lagged_means | {"next_close": F.lead(close).over(window)}

    def sma(length: int) -> Column:
        """Return the simple moving average, which is null until ``length`` rows are available."""
        return (
            sum(F.col(f"block_{offset}") for offset in range(0, length, block_size))
            * block_size
            / length
        )

    def build_positions(window: WindowSpec) -> dict[str, Column]:
        columns = {}
        for short_rows, long_rows in window_pairs:
            in_position = (sma(short_rows) > CLEARLY_ABOVE * sma(long_rows)).eqNullSafe(
                True
            )
            columns[f"held_{short_rows}_{long_rows}"] = in_position
            columns[f"entry_{short_rows}_{long_rows}"] = in_position & ~F.lag(
                in_position, 1, False
            ).over(window)
        return columns

    def summarize_strategy(short_rows: int, long_rows: int) -> Column:
        in_position = F.col(f"held_{short_rows}_{long_rows}")
        strategy_return = F.sum(
            F.when(in_position, log_return(F.col("next_close"), close))
        )
        return F.struct(
            F.lit(short_rows).alias("short_rows"),
            F.lit(long_rows).alias("long_rows"),
            F.count_if(in_position).alias("held_bars"),
            F.count_if(f"entry_{short_rows}_{long_rows}").alias("entries"),
            F.coalesce(strategy_return, F.lit(0.0)).alias("rule_return"),
        )

    positions = (
        build_bar_series(bars)
        .with_frames(
            build_block_means,
            build_lagged_blocks,
            build_positions,
            before=lengths[-1],
            after=1,
        )
        .rows()
    )
    totals = positions.groupBy("symbol").agg(
        F.array(*(summarize_strategy(*pair) for pair in window_pairs)).alias(
            "outcomes"
        ),
        log_return(F.max_by(close, "bar_time"), F.min_by(close, "bar_time")).alias(
            "hold_return"
        ),
    )
    return totals.select("symbol", F.inline("outcomes"), "hold_return")


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown and its peak, trough and recovery times."""
    close = F.col("close_price")
    bar_time = F.col("bar_time")
    peak = F.col("peak")
    peaks = build_bar_series(bars).with_running(peak=running_max(close)).rows()
    drawdown = F.struct(
        (close / peak - 1).alias("change"), bar_time.alias("trough_time"), peak
    )
    max_drawdowns = materialize(
        peaks.groupBy("symbol")
        .agg(F.min(drawdown).alias("fall"))
        .select("symbol", "fall.*")
    )

    has_drawdown = F.col("change") < 0
    trough_time = F.col("trough_time")
    return (
        attach(filter_priced_bars(bars), max_drawdowns, ["symbol"], stored=True)
        .groupBy("symbol")
        .agg(
            F.abs(F.min("change")).alias("max_drawdown"),
            F.min(F.when(has_drawdown & (close == peak), bar_time)).alias("peak_time"),
            F.min(F.when(has_drawdown, trough_time)).alias("trough_time"),
            F.min(
                F.when(
                    has_drawdown & (close >= peak) & (bar_time > trough_time), bar_time
                )
            ).alias("recovery_time"),
        )
    )


def relative_volume(
    bars: DataFrame, slot_minutes: int = 30, lookback_days: int = 10
) -> DataFrame:
    """Divide each symbol's volume per time slot by its mean over that slot's previous ``lookback_days`` occurrences."""
    minute = session_minute("bar_time")
    slot_volumes = (
        distinct_bars(bars.where(F.col("volume") >= 0))
        .groupBy(
            "symbol",
            session_date("bar_time").alias("session_date"),
            (minute - minute % slot_minutes).alias("slot"),
        )
        .agg(F.sum("volume").alias("volume"))
    )
    # Each window partition has at most one row per day, which bounds its size.
    lookback_window = (
        Window.partitionBy("symbol", "slot")
        .orderBy("session_date")
        .rowsBetween(-lookback_days, -1)
    )
    return slot_volumes.withColumn(
        "usual_volume", F.avg("volume").over(lookback_window)
    ).select(
        "symbol",
        "session_date",
        format_hours_minutes(F.col("slot")).alias("slot_start"),
        "volume",
        "usual_volume",
        F.try_divide("volume", "usual_volume").alias("relative_volume"),
    )
