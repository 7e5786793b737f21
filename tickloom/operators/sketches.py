"""Approximate feed statistics from mergeable sketches, which need one scan and minimal shuffling."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.quality import load_date

# 2**14 hashes give a standard error of 0.8%, and exact counts below that many bars.
SKETCH_BITS = 14
# This many counters keep the estimation error below 0.1% of the day's rows.
TRACKED_SYMBOLS = 4000


def build_daily_bar_sketches(raw: DataFrame) -> DataFrame:
    """Compute the row count and a theta sketch of distinct (``symbol``, ``record_time``) pairs per load date.

    A theta sketch retains the smallest hashes, so it is unaffected by row order and duplicates.
    """
    has_bar_key = F.col("symbol").isNotNull() & F.col("record_time").isNotNull()
    bar_hash = F.when(has_bar_key, F.xxhash64("symbol", "record_time"))
    return raw.groupBy(load_date()).agg(
        F.count("*").alias("row_count"),
        F.theta_sketch_agg(bar_hash, SKETCH_BITS).alias("sketch"),
    )


def estimate_distinct_bars_by_day(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct bar counts. This reads only one row per day."""
    cumulative_sketch = F.theta_union_agg("sketch", SKETCH_BITS).over(
        Window.orderBy("load_date")
    )
    return sketches.select(
        "load_date",
        "row_count",
        F.theta_sketch_estimate("sketch").alias("bars_on_day"),
        F.theta_sketch_estimate(cumulative_sketch).alias("bars_to_date"),
    )


def estimate_distinct_bars_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate the number of distinct bars ingested from ``start_date`` to ``end_date``, inclusive."""
    sketches_in_range = sketches.where(F.col("load_date").between(start_date, end_date))
    return sketches_in_range.select(
        F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS))
    ).first()[0]


def approx_heavy_symbols(raw: DataFrame, share: float = 0.015) -> DataFrame:
    """Find the symbols with approximately ``share`` or more of a day's rows, using a frequent-items sketch."""
    top_symbols = F.call_function(
        "approx_top_k",
        F.col("symbol"),
        F.lit(int(1 / share) + 1),
        F.lit(TRACKED_SYMBOLS),
    )
    daily_stats = (
        raw.where(F.col("symbol").isNotNull())
        .groupBy(load_date())
        .agg(F.count("*").alias("day_rows"), top_symbols.alias("frequent"))
    )
    candidates = daily_stats.select(
        "load_date", "day_rows", F.inline("frequent").alias("symbol", "estimated_rows")
    )
    return candidates.where(
        F.col("estimated_rows") >= share * F.col("day_rows")
    ).select("load_date", "symbol", "day_rows", "estimated_rows")
