"""Data quality checks on ingested rows: counts, lag, gaps, stale quotes, spikes and missing rows."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.frames import array_median, neighbor_values
from tickloom.functions.prices import is_finite
from tickloom.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    SESSION_CLOSE_MINUTE,
    SESSION_OPEN_MINUTE,
    format_bar_time,
    parse_event_time,
    period_start,
    session_date,
    session_minute,
    utc_date,
)
from tickloom.operators.bars import distinct_bars, filter_priced_bars
from tickloom.operators.percentiles import exact_percentiles
from tickloom.operators.quotes import (
    build_close_series,
    filter_priced_quotes,
    count_rows_per_symbol,
    filter_timestamped_quotes,
)
from tickloom.operators.series import Series, running_count, running_max, running_sum
from tickloom.operators.skew import attach
from tickloom.schemas import BAR_VALUE_COLUMNS, QUOTE_COLUMNS, RAW_COLUMNS

LAG_QUANTILES = {"lag_p50": 0.5, "lag_p95": 0.95, "lag_p99": 0.99}


def load_date() -> Column:
    """Return the UTC date on which a raw row was ingested."""
    return utc_date("ingest_at").alias("load_date")


def row_counts(raw: DataFrame) -> DataFrame:
    """Count rows, flushes, symbols, invalid values and exact duplicates per load date."""
    occurrences = F.col("count")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, occurrences).otherwise(0))

    counters = {
        "null_symbols": count_rows_where(F.col("symbol").isNull()),
        "unreadable_times": count_rows_where(
            parse_event_time(F.col("record_time")).isNull()
        ),
        "null_closes": count_rows_where(F.col("close_price").isNull()),
        "nan_closes": count_rows_where(F.isnan("close_price")),
        "repeated_rows": F.sum(occurrences - 1),
    }
    flush_counts = (
        raw.groupBy(*RAW_COLUMNS)
        .count()
        .groupBy("ingest_at")
        .agg(
            F.sum(occurrences).alias("rows"),
            *(count.alias(name) for name, count in counters.items()),
        )
    )
    daily_counts = flush_counts.groupBy(load_date()).agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("flushes"),
        F.max("rows").alias("largest_flush"),
        *(F.sum(name).alias(name) for name in counters),
    )
    symbol_counts = raw.groupBy(load_date()).agg(
        F.count_distinct("symbol").alias("symbols")
    )
    return daily_counts.join(symbol_counts, "load_date").select(
        "load_date", "row_count", "flushes", "largest_flush", "symbols", *counters
    )


def ingest_lag_report(raw: DataFrame) -> DataFrame:
    """Compute exact ingest lag percentiles and the number of out-of-order rows per load date."""
    lag_seconds = (
        F.unix_micros("ingest_at") - F.unix_micros("event_time")
    ) / MICROS_PER_SECOND
    quotes = filter_timestamped_quotes(raw).select("symbol", "ingest_at", "event_time")
    # Rows within a flush are sorted by event time, so only an earlier flush can make a row out of order.
    arrivals = Series.of(
        quotes,
        ["symbol"],
        ["ingest_at", "event_time"],
        sizes=count_rows_per_symbol(raw),
    )
    with_max_event_time = arrivals.with_running(
        newest_seen=running_max(F.col("event_time"))
    ).rows()
    daily_stats = with_max_event_time.groupBy(load_date()).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("newest_seen") > F.col("event_time")).alias(
            "out_of_order_rows"
        ),
        F.max(lag_seconds).alias("lag_max"),
    )
    lags = quotes.select(load_date(), lag_seconds.alias("lag"))
    percentiles = exact_percentiles(
        lags, ["load_date"], "lag", LAG_QUANTILES, raw.groupBy(load_date()).count()
    )
    return daily_stats.join(percentiles, "load_date").select(
        "load_date", "row_count", "out_of_order_rows", *LAG_QUANTILES, "lag_max"
    )


def stale_quote_runs(raw: DataFrame, min_rows: int = 5) -> DataFrame:
    """Find runs of at least ``min_rows`` consecutive rows of a symbol with the same finite close."""
    sort_keys = ["event_time", "ingest_at", "close_price"]
    close = F.col("close_price")
    event_time = F.col("event_time")

    def flag_boundaries(window: WindowSpec) -> dict[str, Column]:
        continues_run = (
            is_finite("close_price") & (close == F.lag(close).over(window))
        ).eqNullSafe(True)
        return {
            "opens_run": ~continues_run,
            "opens_bar": ~continues_run
            | (event_time != F.lag(event_time).over(window)),
        }

    numbered = (
        Series.of(
            filter_timestamped_quotes(raw).select("symbol", *sort_keys),
            ["symbol"],
            sort_keys,
            sizes=count_rows_per_symbol(raw),
        )
        .with_frames(flag_boundaries, before=1)
        .with_running(
            position=running_count(), run_no=running_sum(F.col("opens_run").cast("int"))
        )
    )
    runs = (
        numbered.rows()
        .where(is_finite("close_price"))
        .groupBy("symbol", "run_no")
        .agg(
            F.min("position").alias("start_row"),
            F.min(close).alias("close_price"),
            F.count("*").alias("row_count"),
            F.count_if("opens_bar").alias("bar_count"),
            F.min(event_time).alias("first_event_time"),
            F.max(event_time).alias("last_event_time"),
        )
    )
    return runs.where(F.col("row_count") >= min_rows).drop("run_no")


def session_gaps(raw: DataFrame) -> DataFrame:
    """Compute the number of quoted minutes, the gap count and the longest gap per symbol and session."""
    quote_minutes = filter_timestamped_quotes(raw).select(
        "symbol",
        session_date("event_time").alias("session_date"),
        session_minute("event_time").alias("minute"),
    )
    in_session = quote_minutes.where(
        F.col("minute").between(SESSION_OPEN_MINUTE, SESSION_CLOSE_MINUTE - 1)
    )
    # A session has 390 minutes, which bounds the size of each collected set.
    sessions = in_session.groupBy("symbol", "session_date").agg(
        F.sort_array(F.collect_set("minute")).alias("recorded")
    )
    gap_lengths = F.zip_with(
        F.array_prepend("recorded", F.lit(SESSION_OPEN_MINUTE - 1).cast("bigint")),
        F.array_append("recorded", F.lit(SESSION_CLOSE_MINUTE).cast("bigint")),
        lambda previous_minute, next_minute: next_minute - previous_minute - 1,
    )
    return sessions.withColumn("holes", gap_lengths).select(
        "symbol",
        "session_date",
        F.size("recorded").cast("bigint").alias("recorded_minutes"),
        F.size(F.array_remove("holes", 0)).cast("bigint").alias("gap_count"),
        F.array_max("holes").alias("longest_gap"),
    )


def price_spikes(raw: DataFrame, radius: int = 5, factor: float = 2.0) -> DataFrame:
    """Find closes more than ``factor`` times above or below the median of the ``radius`` rows on each side."""
    close = F.col("close_price")
    median = F.col("local_median")
    with_neighbors = build_close_series(raw).with_frames(
        lambda window: {"nearby": neighbor_values(window, close, radius, radius)},
        before=radius,
        after=radius,
    )
    # The median requires a sort, so prefilter to closes that are far from at least one neighbour.
    candidates = with_neighbors.rows().where(
        (close > factor * F.array_min("nearby"))
        | (close < F.array_max("nearby") / factor)
    )
    direction = F.when(close > factor * median, "high").when(
        close < median / factor, "low"
    )
    classified = candidates.withColumn(
        "local_median", array_median(F.col("nearby"))
    ).withColumn("direction", direction)
    return classified.where(F.col("direction").isNotNull()).drop("nearby")


def reconcile_raw_with_provider(raw: DataFrame, bars: DataFrame) -> DataFrame:
    """Compare each minute's last polled close with the provider's, and summarize per symbol and day."""
    polled_quotes = filter_priced_quotes(raw).select(
        "symbol",
        period_start("event_time", MINUTE).alias("minute"),
        F.struct("event_time", "ingest_at", "close_price").alias("polled"),
    )
    provider_bars = filter_priced_bars(bars).select(
        "symbol",
        period_start("bar_time", MINUTE).alias("minute"),
        F.struct("bar_time", "close_price").alias("finished"),
    )
    minute_closes = (
        polled_quotes.unionByName(provider_bars, allowMissingColumns=True)
        .groupBy("minute", "symbol")
        .agg(
            *(
                F.max(source)["close_price"].alias(source)
                for source in ("polled", "finished")
            )
        )
    )
    polled_close = F.col("polled")
    provider_close = F.col("finished")
    return minute_closes.groupBy(
        "symbol", session_date("minute").alias("session_date")
    ).agg(
        F.count_if(polled_close == provider_close).alias("equal_minutes"),
        F.count_if(polled_close != provider_close).alias("differing_minutes"),
        F.count_if(provider_close.isNull()).alias("raw_only"),
        F.count_if(polled_close.isNull()).alias("provider_only"),
        F.max(F.abs(polled_close - provider_close)).alias("max_difference"),
    )


def missing_bars(raw: DataFrame, bars: DataFrame) -> DataFrame:
    """Return provider bars, formatted as quotes, for minutes in which a symbol in ``raw`` has no quote."""
    quoted_symbol_bars = attach(
        bars.where(F.col("volume").isNotNull()),
        raw.select("symbol").distinct(),
        ["symbol"],
        "left_semi",
    )
    expected_bars = distinct_bars(quoted_symbol_bars).withColumn(
        "minute", period_start("bar_time", MINUTE)
    )
    quote_minutes = (
        filter_timestamped_quotes(raw)
        .select("symbol", period_start("event_time", MINUTE).alias("minute"))
        .distinct()
    )
    return expected_bars.join(quote_minutes, ["symbol", "minute"], "left_anti").select(
        "symbol",
        "bar_time",
        format_bar_time("bar_time").alias("record_time"),
        *BAR_VALUE_COLUMNS,
    )


def find_missing_quotes(messages: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the distinct quotes in valid messages that match no raw row, each with its lowest message ID.

    Aggregating the union of both sides instead of anti-joining deduplicates rows before the
    shuffle and makes the comparison null-safe.
    """
    sent_quotes = messages.select(
        *QUOTE_COLUMNS, "message_id", F.lit(False).alias("landed")
    )
    combined = sent_quotes.unionByName(
        raw.select(*QUOTE_COLUMNS, F.lit(True).alias("landed")),
        allowMissingColumns=True,
    )
    quotes = combined.groupBy(*QUOTE_COLUMNS).agg(
        F.min("message_id").alias("message_id"), F.max("landed").alias("landed")
    )
    return quotes.where(~F.col("landed")).select("message_id", *QUOTE_COLUMNS)
