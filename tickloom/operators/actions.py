"""Indicators and returns adjusted for corporate actions (splits and dividends)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.prices import is_valid_price
from tickloom.functions.times import session_date
from tickloom.operators.bars import distinct_bars, filter_priced_bars
from tickloom.operators.quotes import deduplicate_closes, filter_priced_quotes
from tickloom.operators.returns import trading_day_window
from tickloom.operators.series import Series, running_last, running_product, running_sum
from tickloom.operators.signals import with_crossovers
from tickloom.sources.scratch import materialize


def split_adjusted_indicators(raw_quotes: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute moving averages, volatility and crossovers on deduplicated closes adjusted for all later splits."""
    closes = deduplicate_closes(filter_priced_quotes(raw_quotes)).withColumn(
        "is_quote", F.lit(True)
    )
    factors = _compute_split_factors(bars).withColumn("is_quote", F.lit(False))
    combined = materialize(closes.unionByName(factors, allowMissingColumns=True))
    filled = Series.of(combined, ["symbol"], ["event_time", "is_quote"]).with_running(
        latest=running_last(F.col("factor"))
    )
    factor = F.coalesce("latest", F.lit(1.0))
    quotes = filled.where(F.col("is_quote"))
    adjusted = quotes.with_columns(
        split_factor=factor, close_price=F.col("close_price") / factor
    )
    return with_crossovers(adjusted).select(
        "symbol",
        "event_time",
        "split_factor",
        F.col("close_price").alias("adjusted_close"),
        "sma_5",
        "sma_20",
        "volatility",
        "crossover",
    )


def _compute_split_factors(bars: DataFrame) -> DataFrame:
    """Return the product of a symbol's later splits, effective from each ``event_time`` (null: start of history)."""
    splits = distinct_bars(
        bars.where(is_valid_price("stock_splits")).select(
            "symbol", "bar_time", "stock_splits"
        )
    )
    newest_first = Series.of(
        materialize(splits.withColumn("age", -F.unix_micros("bar_time"))),
        ["symbol"],
        ["age"],
    )
    intervals = newest_first.with_frames(
        lambda window: {"event_time": F.lead("bar_time").over(window)},
        before=0,
        after=1,
    )
    pre_split = intervals.with_running(
        factor=running_product(F.col("stock_splits"))
    ).rows()
    current = (
        splits.groupBy("symbol")
        .agg(F.max("bar_time").alias("event_time"))
        .withColumn("factor", F.lit(1.0))
    )
    return pre_split.select("symbol", "event_time", "factor").union(current)


def total_returns(bars: DataFrame) -> DataFrame:
    """Compute the daily close-to-close total return per share, including splits and cash dividends."""
    has_split = is_valid_price("stock_splits")
    has_dividend = is_valid_price("dividends")
    actions = distinct_bars(bars.where(has_split | has_dividend)).select(
        "symbol",
        "bar_time",
        F.when(has_split, F.col("stock_splits")).alias("split"),
        F.when(has_dividend, F.col("dividends")).alias("dividend"),
        F.lit(0).alias("closes"),
    )
    by_day = filter_priced_bars(bars).groupBy(
        "symbol", session_date("bar_time").alias("session_date")
    )
    closes = by_day.agg(
        F.max("bar_time").alias("bar_time"),
        F.max_by("close_price", "bar_time").alias("close_price"),
    )
    events = materialize(
        actions.unionByName(
            closes.withColumn("closes", F.lit(1)), allowMissingColumns=True
        )
    )

    # A holding period ends with a close, which sorts after any corporate actions on the same bar.
    order_by = ["bar_time", "closes"]
    counted = (
        Series.of(events, ["symbol"], order_by)
        .with_running(so_far=running_sum(F.col("closes")))
        .rows()
    )
    periods = Series.of(
        counted.withColumn("period", F.col("so_far") - F.col("closes")),
        ["symbol", "period"],
        order_by,
    )
    positions = periods.with_running(
        shares=running_product(F.coalesce("split", F.lit(1.0)))
    ).rows()
    daily = positions.groupBy("symbol", "period").agg(
        F.max("session_date").alias("session_date"),
        F.max("close_price").alias("close_price"),
        F.max(F.col("shares") * F.col("close_price")).alias("worth"),
        F.coalesce(F.sum(F.col("shares") * F.col("dividend")), F.lit(0.0)).alias(
            "cash"
        ),
    )
    gross_return = (F.col("worth") + F.col("cash")) / F.lag("close_price").over(
        trading_day_window()
    )
    running_window = trading_day_window().rowsBetween(Window.unboundedPreceding, 0)
    return (
        daily.dropna(subset="session_date")
        .withColumn("gross", gross_return)
        .select(
            "symbol",
            "session_date",
            "close_price",
            F.when(F.col("period") > 0, F.col("cash")).alias("dividend_cash"),
            (F.col("gross") - 1).alias("total_return"),
            F.coalesce(F.product("gross").over(running_window), F.lit(1.0)).alias(
                "growth"
            ),
        )
    )
