"""Feed traffic and session metrics, computed as partial aggregates that can be merged in any order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, MINUTE, add_seconds, period_start

WINDOW_SECONDS = HOUR
SLIDE_SECONDS = 15 * MINUTE
SESSION_GAP_SECONDS = 30 * MINUTE
TRAFFIC_COUNT_COLUMNS = ("message_count", "invalid_count", "payload_bytes")


def count_traffic_by_window(decoded: DataFrame) -> DataFrame:
    """Compute partial counts per sliding window and symbol. Invalid messages count under a null symbol."""
    is_valid = F.col("reason").isNull()
    slide_start = period_start("sent_at", SLIDE_SECONDS)
    symbol = F.when(is_valid, F.col("symbol"))
    slide_counts = decoded.groupBy(
        slide_start.alias("slide"), symbol.alias("symbol")
    ).agg(
        F.count("*").alias("message_count"),
        F.count_if(~is_valid).alias("invalid_count"),
        F.sum(F.coalesce(F.octet_length("payload"), F.lit(0))).alias("payload_bytes"),
    )
    window_starts = F.array(
        *(
            add_seconds("slide", -offset)
            for offset in range(0, WINDOW_SECONDS, SLIDE_SECONDS)
        )
    )
    return slide_counts.select(
        F.explode(window_starts).alias("window_start"), "symbol", *TRAFFIC_COUNT_COLUMNS
    )


def merge_traffic(traffic: DataFrame) -> DataFrame:
    """Sum partial counts into one row per window and symbol."""
    return traffic.groupBy("window_start", "symbol").agg(
        *(F.sum(name).alias(name) for name in TRAFFIC_COUNT_COLUMNS)
    )


def feed_health(traffic: DataFrame) -> DataFrame:
    """Count messages, invalid messages, bytes and active symbols per window. Expects merged traffic."""
    totals = (F.sum(name).alias(name) for name in TRAFFIC_COUNT_COLUMNS)
    return traffic.groupBy("window_start").agg(
        *totals, F.count("symbol").alias("symbols")
    )


def build_partial_sessions(raw: DataFrame) -> DataFrame:
    """Aggregate each symbol's rows into 30-minute ingest buckets, which are too short to contain a session gap."""
    bucket = period_start("ingest_at", SESSION_GAP_SECONDS).alias("slot")
    partial_sessions = (
        raw.where(F.col("symbol").isNotNull())
        .groupBy("symbol", bucket)
        .agg(
            F.min("ingest_at").alias("session_start"),
            F.max("ingest_at").alias("session_end"),
            F.count("*").alias("row_count"),
        )
    )
    return partial_sessions.drop("slot")


def merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge partial or full sessions that overlap or fall within the gap. A symbol has at most 96 per day."""
    window = Window.partitionBy("symbol").orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = (
        F.col("session_start") <= add_seconds(max_previous_end, SESSION_GAP_SECONDS)
    ).eqNullSafe(True)
    numbered = partial_sessions.withColumn("opens", ~continues_session).withColumn(
        "session_no", F.count_if("opens").over(window)
    )
    sessions = numbered.groupBy("symbol", "session_no").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("row_count").alias("row_count"),
    )
    return sessions.drop("session_no")
