"""Cross-sectional market statistics by trading day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.percentiles import exact_percentiles
from tickloom.operators.returns import (
    MIN_RETURN_DAYS,
    trading_day_window,
    daily_closes,
    daily_returns,
)
from tickloom.operators.skew import attach, fan_out_join
from tickloom.sources.scratch import materialize

HIGH_LOW_DAYS = 20
INDEX_BASE = 100


def top_movers(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers and losers. Each task shuffles only its local top candidates."""
    daily_return = F.col("daily_return")
    movers = (
        daily_returns(bars)
        .where(daily_return != 0)
        .withColumn("side", F.when(daily_return > 0, "gainer").otherwise("loser"))
    )
    rank_window = Window.partitionBy("session_date", "side").orderBy(
        F.abs(daily_return).desc(), "symbol"
    )
    ranked = movers.withColumn("place", F.row_number().over(rank_window)).where(
        F.col("place") <= top_n
    )
    return ranked.select(
        "session_date", "side", "place", "symbol", "close_price", "daily_return"
    )


def market_breadth(bars: DataFrame) -> DataFrame:
    """Compute daily counts of advancers, decliners and 20-day highs and lows, and the advance-decline line."""
    close = F.col("close_price")
    previous_close = F.col("previous_close")
    lookback_window = trading_day_window().rowsBetween(-HIGH_LOW_DAYS, -1)
    has_full_lookback = F.count(close).over(lookback_window) == HIGH_LOW_DAYS
    flagged = daily_closes(bars).withColumns(
        {
            "is_high": has_full_lookback & (close > F.max(close).over(lookback_window)),
            "is_low": has_full_lookback & (close < F.min(close).over(lookback_window)),
        }
    )
    daily_counts = flagged.groupBy("session_date").agg(
        F.count("*").alias("symbols"),
        F.count_if(close > previous_close).alias("advancers"),
        F.count_if(close < previous_close).alias("decliners"),
        F.count_if(close == previous_close).alias("unchanged"),
        F.count_if("is_high").alias("new_highs"),
        F.count_if("is_low").alias("new_lows"),
    )
    # An unpartitioned window is safe here because there is only one row per day.
    advance_decline_line = F.sum(F.col("advancers") - F.col("decliners")).over(
        Window.orderBy("session_date")
    )
    return daily_counts.withColumn("advance_decline_line", advance_decline_line)


def sector_returns(sectors: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute the count, mean and median of daily returns per sector and day."""
    group_keys = ["sector", "session_date"]
    returns = materialize(
        daily_returns(bars).join(sectors, "symbol").select(*group_keys, "daily_return")
    )
    means = returns.groupBy(*group_keys).agg(
        F.count("*").alias("symbols"), F.avg("daily_return").alias("mean_return")
    )
    return means.join(
        exact_percentiles(returns, group_keys, "daily_return", {"median_return": 0.5}),
        group_keys,
    )


def list_index_levels(members: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute an equal-weighted index for each ticker list, rebalanced daily from a base of 100."""
    returns = fan_out_join(
        daily_returns(bars), members, "symbol", salt_by="session_date"
    )
    index_returns = returns.groupBy("list_name", "session_date").agg(
        F.count("*").alias("members"), F.avg("daily_return").alias("index_return")
    )
    cumulative_growth = F.product(1 + F.col("index_return")).over(
        Window.partitionBy("list_name").orderBy("session_date")
    )
    return index_returns.withColumn("index_level", INDEX_BASE * cumulative_growth)


def market_beta(bars: DataFrame) -> DataFrame:
    """Regress each symbol's daily returns on the median return of all symbols, using least squares."""
    returns = materialize(daily_returns(bars).drop("close_price"))
    market_returns = exact_percentiles(
        returns, ["session_date"], "daily_return", {"market_return": 0.5}
    )
    symbol_return = F.col("daily_return")
    market_return = F.col("market_return")
    moments = (
        attach(returns, market_returns, ["session_date"])
        .groupBy("symbol")
        .agg(
            F.count("*").alias("day_count"),
            F.avg(symbol_return).alias("own_mean"),
            F.avg(market_return).alias("market_mean"),
            F.covar_pop(symbol_return, market_return).alias("covariance"),
            F.when(
                F.min(symbol_return) < F.max(symbol_return), F.var_pop(symbol_return)
            ).alias("own_variance"),
            F.when(
                F.min(market_return) < F.max(market_return), F.var_pop(market_return)
            ).alias("market_variance"),
        )
    )
    beta = F.try_divide("covariance", "market_variance")
    return moments.where(F.col("day_count") >= MIN_RETURN_DAYS).select(
        "symbol",
        "day_count",
        (F.col("own_mean") - beta * F.col("market_mean")).alias("alpha"),
        beta.alias("beta"),
        (beta * F.try_divide("covariance", "own_variance")).alias("r_squared"),
    )
