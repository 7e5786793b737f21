"""End-to-end pipeline from ticker lists to indicators, with one poll at the close of each trading day."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickloom import schemas
from tickloom.operators.bars import simulate_closing_polls, get_trading_dates
from tickloom.operators.skew import fan_out_join
from tickloom.plans.checks import require_equal
from tickloom.plans.indicators import compute_indicators
from tickloom.sources.appends import ParquetTable
from tickloom.sources.tables import (
    open_processed_table,
    open_raw_table,
    read_latest_run,
    list_run_times,
)
from tickloom.sources.topic import MessageFolder, publish_quotes
from tickloom.streaming.ingest import ingest_quotes

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PipelineReport:
    sent: int
    landed: int
    rejected: int
    processed: int


def run_quote_pipeline(
    symbols: DataFrame, bars: DataFrame, folder: str
) -> PipelineReport:
    """Publish, ingest and process quotes into the subfolders ``messages``, ``raw``, ``rejects`` and ``processed``.

    Each stage derives its remaining work from its own output, so rerunning the same call resumes
    after an interruption or picks up bars for new days.
    """
    spark = bars.sparkSession
    topic = MessageFolder(spark, f"{folder}/messages")
    raw = open_raw_table(spark, f"{folder}/raw")
    processed = open_processed_table(spark, f"{folder}/processed")
    rejects = ParquetTable(spark, f"{folder}/rejects", schemas.REJECTS)

    last_polled_date = topic.pieces.state()["label"] or ""
    if pending_dates := [
        day for day in get_trading_dates(bars) if day.isoformat() > last_polled_date
    ]:
        polls = fan_out_join(
            simulate_closing_polls(bars, pending_dates),
            symbols.select("symbol"),
            "symbol",
            salt_by="poll_date",
        )
        publish_quotes(polls, topic, label=pending_dates[-1].isoformat())

    ingest_quotes(topic.stream(), raw, rejects, f"{folder}/progress").awaitTermination()
    sent_count = topic.count()
    ingested_count = raw.read().count()
    rejected_count = rejects.read().count()
    require_equal(
        "landed plus rejected messages", sent_count, ingested_count + rejected_count
    )

    if (
        not list_run_times(processed)
        or (processed_count := read_latest_run(processed).count()) != ingested_count
    ):
        compute_indicators(raw.read(), processed)
        processed_count = read_latest_run(processed).count()
    report = PipelineReport(sent_count, ingested_count, rejected_count, processed_count)
    require_equal("processed rows", ingested_count, report.processed)
    log.info("%s", report)
    return report
