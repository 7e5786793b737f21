"""Jobs that fetch bars for the listed symbols and publish them as quote messages."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import current_time
from tickloom.operators.bars import distinct_bars, latest_bar
from tickloom.operators.skew import attach
from tickloom.plans.checks import counts_by
from tickloom.sources.provider import (
    Provider,
    drop_failed_fetches,
    get_failed_fetches,
    fetch_bars,
)
from tickloom.sources.scratch import materialize, scratch_scope
from tickloom.sources.tickers import read_symbols
from tickloom.sources.topic import Topic, publish_quotes
from tickloom.sources.versioned import replace_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SnapshotReport:
    symbols_loaded: int
    messages_sent: int
    without_data: int
    failed: int


def fetch_and_store_responses(
    symbols: DataFrame, provider: Provider, output_path: str, max_requests: int = 8
) -> DataFrame:
    """Fetch bars for each symbol, write the responses to ``output_path/answers`` and return the stored table.

    Symbols that returned no bars are also written to ``output_path/failures``, with the error.
    """
    responses = replace_table(
        fetch_bars(symbols, provider, max_requests), f"{output_path}/answers"
    )
    failures = replace_table(get_failed_fetches(responses), f"{output_path}/failures")
    log.info("symbols without bars: %s", counts_by(failures, "status"))
    return responses


def snapshot_quotes(
    ticker_files: Sequence[str],
    source: DataFrame | Provider,
    topic: Topic,
    skipped_table: str | None = None,
    max_requests: int = 8,
) -> SnapshotReport:
    """Run one polling cycle, publishing the latest bar for the symbol on each line of the ticker files.

    ``source`` is a provider or a DataFrame of bars. A line is skipped as ``no_data`` if there
    is no bar, and as ``failed`` if the request failed or the latest bar has a null volume. Skipped
    lines are written to ``skipped_table``.
    """
    symbols = read_symbols(topic.spark, ticker_files)
    with scratch_scope():
        latest_bars = _fetch_latest_bars(symbols, source, max_requests)
        outcome = (
            F.when(F.col("volume").isNotNull(), "sent")
            .when(F.col("bar_time").isNotNull() | F.col("error").isNotNull(), "failed")
            .otherwise("no_data")
        )
        results = materialize(
            attach(symbols, latest_bars, ["symbol"], "left").withColumn(
                "outcome", outcome
            )
        )
        publish_quotes(results, topic, f"poll-{current_time():%Y%m%dT%H%M%S.%f}")
        if skipped_table:
            skipped = results.where(F.col("outcome") != "sent").select(
                "list_name", "symbol", "outcome", "error"
            )
            replace_table(skipped, skipped_table)
        counts = counts_by(results, "outcome")
    report = SnapshotReport(
        sum(counts.values()),
        *(counts.get(name, 0) for name in ("sent", "no_data", "failed")),
    )
    log.info("%s", report)
    return report


def _fetch_latest_bars(
    symbols: DataFrame, source: DataFrame | Provider, max_requests: int
) -> DataFrame:
    """Return one row per symbol with its latest bar or its ``error``."""
    if isinstance(source, DataFrame):
        return latest_bar(source).withColumn("error", F.lit(None).cast("string"))
    responses = materialize(fetch_bars(symbols, source, max_requests))
    failures = get_failed_fetches(responses).drop("status")
    return latest_bar(drop_failed_fetches(responses)).unionByName(
        failures, allowMissingColumns=True
    )


def publish_bar_history(bars: DataFrame, topic: Topic, label: str = "history") -> int:
    """Publish deduplicated bars so that history can be backfilled through the same pipeline as live quotes.

    Return the number of bars skipped because their volume is null.
    """
    publish_quotes(distinct_bars(bars), topic, label)
    skipped_count = distinct_bars(bars.where(F.col("volume").isNull())).count()
    log.info("published the history; skipped %d bars without a volume", skipped_count)
    return skipped_count
