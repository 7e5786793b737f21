"""Indicators over time-based sliding windows, with a per-row cost independent of the window size.

Spark recomputes a sliding window aggregate for every row, which is quadratic for a symbol quoted
many times a second. Here time is split into blocks of the window length. A row's window is then the
head (prefix) of its own block plus the tail (suffix) of the previous one, and both are running
aggregates. To make the tail available, every close is replicated with a delay of one window length.

The delayed copies are created after the shuffle, which partitions closes into spans of several blocks.
Only closes in a span's last block are shuffled twice, because their copies fall into the next span.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom import settings
from tickloom.functions.times import MICROS_PER_SECOND, MINUTE, floor_div
from tickloom.operators.quotes import deduplicate_closes, filter_priced_quotes

# The long window must be a multiple of the short one, so that blocks nest.
SHORT_WINDOW_MINUTES = 5
LONG_WINDOW_MINUTES = 20
# Long blocks per span. Higher values shuffle fewer closes twice, but spread a hot symbol over fewer tasks.
BLOCKS_PER_SPAN = 6


def time_window_indicators(raw_quotes: DataFrame) -> DataFrame:
    """Compute trailing 5- and 20-minute row counts and mean closes, and 5-minute volatility, for each close."""
    closes = _assign_spans(deduplicate_closes(filter_priced_quotes(raw_quotes)))
    head_stats = _with_running_stats(
        _with_delayed_position(closes, delay=F.lit(0)),
        "head",
        long_delay=0,
        short_delay=0,
    )
    replicated = _with_delayed_position(
        head_stats,
        delay=F.explode(F.lit([0, SHORT_WINDOW_MINUTES, LONG_WINDOW_MINUTES])),
    )
    in_span = replicated.where(
        floor_div(F.col("long_block"), BLOCKS_PER_SPAN) == F.col("span")
    )
    descending = in_span.withColumns(
        {name: -F.col(name) for name in ("short_block", "place")}
    )
    stats = _with_running_stats(
        descending,
        "tail",
        long_delay=LONG_WINDOW_MINUTES,
        short_delay=SHORT_WINDOW_MINUTES,
    )

    def total(stat: str) -> Column:
        return F.col(f"head_{stat}") + F.coalesce(f"tail_{stat}", F.lit(0))

    return stats.where(F.col("delay") == 0).select(
        "symbol",
        "event_time",
        "close_price",
        total("rows").alias("rows_5m"),
        total("long_rows").alias("rows_20m"),
        (total("sum") / total("rows")).alias("mean_5m"),
        (total("long_sum") / total("long_rows")).alias("mean_20m"),
        F.sqrt(F.try_divide(_merge_squared_deviations(), total("rows") - 1)).alias(
            "volatility_5m"
        ),
    )


def _assign_spans(closes: DataFrame) -> DataFrame:
    """Partition closes by symbol and ``span``, replicating a close to the next span if its delayed copy falls there."""
    block = floor_div(
        F.unix_micros("event_time"), LONG_WINDOW_MINUTES * MINUTE * MICROS_PER_SECOND
    )
    spans = F.sequence(
        floor_div(block, BLOCKS_PER_SPAN), floor_div(block + 1, BLOCKS_PER_SPAN)
    )
    # Without an explicit count, AQE would coalesce partitions by pre-explode size, giving a task too many rows to sort.
    num_partitions = settings.shuffle_partitions(closes.sparkSession)
    return closes.withColumn("span", F.explode(spans)).repartition(
        num_partitions, "symbol", "span"
    )


def _with_delayed_position(closes: DataFrame, delay: Column) -> DataFrame:
    """Add the block IDs and sort key (``place``) of each close after shifting it forward by ``delay`` minutes."""
    shifted_micros = F.unix_micros("event_time") + F.col("delay").cast("bigint") * (
        MINUTE * MICROS_PER_SECOND
    )
    return closes.withColumn("delay", delay).withColumns(
        {
            "long_block": floor_div(
                shifted_micros, LONG_WINDOW_MINUTES * MINUTE * MICROS_PER_SECOND
            ),
            "short_block": floor_div(
                shifted_micros, SHORT_WINDOW_MINUTES * MINUTE * MICROS_PER_SECOND
            ),
            # A delayed copy sorts just before a close with the same timestamp, so it is outside that close's window.
            "place": 2 * shifted_micros + (F.col("delay") == 0).cast("int"),
        }
    )


def _with_running_stats(
    df: DataFrame, side: str, long_delay: int, short_delay: int
) -> DataFrame:
    """Add running aggregates of the closes with the given delays; both windows share one sort."""
    running_window = Window.rowsBetween(Window.unboundedPreceding, 0)
    long_window = running_window.partitionBy("symbol", "span", "long_block").orderBy(
        "short_block", "place"
    )
    short_window = running_window.partitionBy(
        "symbol", "span", "long_block", "short_block"
    ).orderBy("place")
    long_close, short_close = (
        F.when(F.col("delay") == d, F.col("close_price"))
        for d in (long_delay, short_delay)
    )
    return df.withColumns(
        {
            f"{side}_long_rows": F.count(long_close).over(long_window),
            f"{side}_long_sum": F.sum(long_close).over(long_window),
            f"{side}_rows": F.count(short_close).over(short_window),
            f"{side}_sum": F.sum(short_close).over(short_window),
            f"{side}_max": F.max(short_close).over(short_window),
            f"{side}_variance": F.var_pop(short_close).over(short_window),
        }
    )


def _merge_squared_deviations() -> Column:
    """Merge the head and tail statistics into the short window's sum of squared deviations (M2).

    See Chan, Golub and LeVeque, "Algorithms for Computing the Sample Variance" (1983).
    """

    def get_moments(side: str) -> tuple[Column, Column, Column]:
        count = F.col(f"{side}_rows")
        variance = F.col(f"{side}_variance")
        # If all closes are equal, use that value as the mean; sum / count could introduce rounding error.
        mean = F.when(variance == 0, F.col(f"{side}_max")).otherwise(
            F.try_divide(f"{side}_sum", count)
        )
        return count, mean, variance * count

    (head_count, head_mean, head_m2), (tail_count, tail_mean, tail_m2) = get_moments(
        "head"
    ), get_moments("tail")
    correction = (
        (head_mean - tail_mean) ** 2
        * head_count
        * tail_count
        / (head_count + tail_count)
    )
    return head_m2 + F.coalesce(tail_m2 + correction, F.lit(0.0))
