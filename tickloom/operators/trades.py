"""Trade operators: OHLCV bars, running VWAP, price alerts and joins to bars.

A redelivered trade is an exact duplicate row; every operator counts it once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.frames import LONG_WINDOW_ROWS, sma_20
from tickloom.functions.prices import is_valid_price
from tickloom.functions.times import MINUTE, add_seconds, period_start, session_date
from tickloom.operators.bars import build_bar_series, distinct_bars
from tickloom.operators.quotes import count_rows_per_symbol
from tickloom.operators.series import Series, running_last, running_sum
from tickloom.operators.skew import attach, find_hot_keys, salted_join
from tickloom.schemas import BAR_VALUE_COLUMNS
from tickloom.sources.scratch import materialize

TRADE_ORDER = ("trade_time", "trade_id")
DAY_KEY = ("symbol", "session_date")
# Tolerance multipliers on a bar's low and high when checking whether a trade is within its range.
BELOW_RANGE, ABOVE_RANGE = 0.999, 1.001
# Alert thresholds, as multiples of the day's opening price.
UP_ALERT, DOWN_ALERT = 1.02, 0.98


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Return trades with a symbol, a timestamp, a finite positive price and a positive size. Keeps duplicates."""
    has_required_fields = F.col("symbol").isNotNull() & F.col("trade_time").isNotNull()
    valid_trades = trades.where(
        has_required_fields & is_valid_price("price") & (F.col("trade_size") > 0)
    )
    return valid_trades.select(
        "trade_id", "symbol", "trade_time", "price", "trade_size"
    )


def with_bar_time(trades: DataFrame, bar_seconds: int = MINUTE) -> DataFrame:
    """Add ``bar_time``, the start of the bar interval that contains each trade."""
    return trades.withColumn("bar_time", period_start("trade_time", bar_seconds))


def build_ohlcv_bars(trades: DataFrame, bar_seconds: int = MINUTE) -> DataFrame:
    """Aggregate trades into open, high, low, close, volume and trade count per symbol and bar interval."""
    sort_key = F.struct(*TRADE_ORDER)
    deduped_trades = with_bar_time(filter_valid_trades(trades).distinct(), bar_seconds)
    bars = deduped_trades.groupBy("bar_time", "symbol").agg(
        F.min_by("price", sort_key).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", sort_key).alias("close_price"),
        F.sum("trade_size").alias("volume"),
        F.count("*").alias("trade_count"),
    )
    return bars.select("symbol", "bar_time", *BAR_VALUE_COLUMNS, "trade_count")


def session_vwap(trades: DataFrame) -> DataFrame:
    """Compute the running volume and volume-weighted average price at each trade, per symbol and day."""
    session_trades = filter_valid_trades(trades).withColumn(
        "session_date", session_date("trade_time")
    )
    running_totals = Series.of(
        session_trades, DAY_KEY, TRADE_ORDER, dedupe=lambda df: df.distinct()
    ).with_running(
        running_size=running_sum(F.col("trade_size")),
        turnover=running_sum(F.col("price") * F.col("trade_size")),
    )
    vwap = (F.col("turnover") / F.col("running_size")).alias("vwap")
    return running_totals.rows().select("trade_id", *DAY_KEY, "running_size", vwap)


def trades_asof_indicators(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """As-of join each trade to the close and ``sma_20`` of its symbol's latest completed bar.

    Bars and trades are unioned into one series, so no trade is ever paired with more than one bar.
    """
    sma_series = build_bar_series(bars).with_frames(
        lambda window: {"sma_20": sma_20(window)}, before=LONG_WINDOW_ROWS - 1
    )
    bar_events = sma_series.rows().select(
        "symbol", add_seconds("bar_time", MINUTE).alias("at"), "close_price", "sma_20"
    )
    sizes = count_rows_per_symbol(bars.select("symbol").union(trades.select("symbol")))
    if find_hot_keys(sizes, ["symbol"]) is not None:
        # Materialize because the merged series reads the bars twice: once for small symbols and once for hot ones.
        bar_events = materialize(bar_events)
    trade_events = filter_valid_trades(trades).select(
        "symbol", F.col("trade_time").alias("at"), "trade_id", "price"
    )
    # A bar has a null trade_id, so it sorts before any trades at its exact end time.
    merged = Series.of(
        bar_events.unionByName(trade_events, allowMissingColumns=True),
        ["symbol"],
        ["at", "trade_id"],
        sizes=sizes,
        dedupe=lambda df: df.distinct(),
    )
    bar = F.struct(
        add_seconds("at", -MINUTE).alias("bar_time"), "close_price", "sma_20"
    )
    forward_filled = merged.with_running(
        last_bar=running_last(F.when(F.col("close_price").isNotNull(), bar))
    ).rows()
    return forward_filled.where(F.col("trade_id").isNotNull()).select(
        "trade_id", "symbol", "price", "last_bar.*"
    )


def filter_valid_range_bars(bars: DataFrame) -> DataFrame:
    """Return the symbol, time, low and high of bars with a valid low and high. Keeps duplicates."""
    valid_bars = bars.where(is_valid_price("low_price", "high_price"))
    return valid_bars.select("symbol", "bar_time", "low_price", "high_price")


def join_trades_to_bars(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Left join each trade to its minute bar, adding a ``verdict`` on whether its price is within the bar's range."""
    bucketed_trades = with_bar_time(filter_valid_trades(trades))
    join_keys = ["bar_time", "symbol"]
    hot_keys = find_hot_keys(bucketed_trades.groupBy(join_keys).count(), join_keys)
    bar_ranges = distinct_bars(filter_valid_range_bars(bars))
    joined = salted_join(
        bucketed_trades.distinct(),
        bar_ranges,
        join_keys,
        "left",
        hot_keys,
        salt=F.hash("trade_id"),
    )
    price = F.col("price")
    low = F.col("low_price")
    high = F.col("high_price")
    range_status = (
        F.when(low.isNull(), "no_bar")
        .when(price < BELOW_RANGE * low, "below")
        .when(price > ABOVE_RANGE * high, "above")
        .otherwise("inside")
    )
    return joined.select(
        "trade_id",
        "symbol",
        "trade_time",
        "price",
        F.when(low.isNotNull(), F.col("bar_time")).alias("bar_time"),
        "low_price",
        "high_price",
        range_status.alias("verdict"),
    )


def first_trades_by_price(trades: DataFrame) -> DataFrame:
    """Return the first trade per symbol, day and price; only these can trigger an alert.

    The output contains all required input columns, so the function can be reapplied to its own result.
    """
    first_trades = trades.groupBy(
        "symbol", session_date("trade_time").alias("session_date"), "price"
    ).agg(F.min(F.struct(*TRADE_ORDER)).alias("first"))
    return first_trades.select(*DAY_KEY, "price", "first.*")


def price_alerts(first_trades: DataFrame) -> DataFrame:
    """Return the first trade at least 2% above and the first at least 2% below the opening price, per symbol and day."""
    sort_key = F.struct(*TRADE_ORDER)
    price = F.col("price")
    opening_prices = first_trades.groupBy(*DAY_KEY).agg(
        F.min_by(price, sort_key).alias("first_price")
    )
    opening_price = F.col("first_price")
    direction = F.when(price >= UP_ALERT * opening_price, "up").when(
        price <= DOWN_ALERT * opening_price, "down"
    )
    price_moves = attach(first_trades, opening_prices, DAY_KEY).withColumn(
        "direction", direction
    )
    alerts = (
        price_moves.where(F.col("direction").isNotNull())
        .groupBy(*DAY_KEY, "direction")
        .agg(
            F.min_by(
                F.struct("trade_id", "trade_time", "price", "first_price"), sort_key
            ).alias("trade")
        )
    )
    return alerts.select(*DAY_KEY, "direction", "trade.*")
