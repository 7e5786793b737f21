"""Feed outage detection, using the provider's bars as the trading calendar to exclude market closures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import (
    MINUTE,
    SESSION_CLOSE_MINUTE,
    SESSION_OPEN_MINUTE,
    period_start,
    session_minute,
)
from tickloom.operators.quotes import filter_timestamped_quotes
from tickloom.operators.series import Series, running_last, running_sum
from tickloom.operators.skew import attach
from tickloom.sources.scratch import materialize


def feed_outages(raw: DataFrame, bars: DataFrame, min_minutes: int = 5) -> DataFrame:
    """Return one row per maximal run of at least ``min_minutes`` trading minutes with no ingested rows.

    A trading minute falls within regular hours and has a bar for any symbol; nights and holidays
    neither count toward a run nor end it. ``resumed_at`` is the next ingest time, if any. ``missing_bars``
    counts those of the run's ``bar_count`` bars with no quote for their symbol and minute, even a late one.
    """
    regular_bars = bars.where(
        session_minute("bar_time").between(
            SESSION_OPEN_MINUTE, SESSION_CLOSE_MINUTE - 1
        )
    )
    regular_bars = regular_bars.select(
        "symbol", "bar_time", period_start("bar_time", MINUTE).alias("minute")
    )
    outage_minutes = materialize(_find_outage_minutes(raw, regular_bars))

    quote_minutes = filter_timestamped_quotes(raw).select(
        "symbol", period_start("event_time", MINUTE).alias("minute")
    )
    combined = attach(
        regular_bars.unionByName(quote_minutes, allowMissingColumns=True),
        outage_minutes,
        ["minute"],
        "left_semi",
        stored=True,
    )
    # Quote rows have a null bar_time. Aggregating instead of joining deduplicates before the shuffle.
    per_symbol = combined.distinct().groupBy("minute", "symbol")
    per_symbol = per_symbol.agg(
        F.count("bar_time").alias("bars"), F.count("*").alias("rows")
    )
    missing_count = F.when(F.col("rows") == F.col("bars"), F.col("bars")).otherwise(0)
    per_minute = per_symbol.groupBy("minute").agg(
        F.sum("bars").alias("bars"), F.sum(missing_count).alias("missing")
    )
    outages = (
        outage_minutes.join(per_minute, "minute")
        .groupBy("outage")
        .agg(
            F.min("minute").alias("first_minute"),
            F.max("minute").alias("last_minute"),
            F.count("*").alias("silent_minutes"),
            F.max_by("next_landing", "minute").alias("resumed_at"),
            F.sum("bars").alias("bar_count"),
            F.sum("missing").alias("missing_bars"),
        )
    )
    return outages.where(F.col("silent_minutes") >= min_minutes).drop("outage")


def _find_outage_minutes(raw: DataFrame, regular_bars: DataFrame) -> DataFrame:
    """Return the trading minutes with no ingested rows, each with the next ingest time as ``next_landing``.

    The ``outage`` ID is the number of later trading minutes with ingested rows, which is constant within an outage.
    """
    ingest_times = raw.select(
        period_start("ingest_at", MINUTE).alias("minute"), "ingest_at"
    )
    events = regular_bars.select("minute", "bar_time").unionByName(
        ingest_times, allowMissingColumns=True
    )
    per_minute = events.groupBy("minute").agg(
        F.count("bar_time").alias("bars"), F.min("ingest_at").alias("landing")
    )
    with_reverse_sort_key = materialize(
        per_minute.withColumns({"all": F.lit(0), "age": -F.unix_micros("minute")})
    )
    is_active_minute = (F.col("bars") > 0) & F.col("landing").isNotNull()
    runs = Series.of(with_reverse_sort_key, ["all"], ["age"]).with_running(
        outage=running_sum(is_active_minute.cast("bigint")),
        next_landing=running_last(F.col("landing")),
    )
    return (
        runs.rows()
        .where(F.col("landing").isNull())
        .select("minute", "outage", "next_landing")
    )
