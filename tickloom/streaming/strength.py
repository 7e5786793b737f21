"""Maintain the current relative strength index (RSI) of every symbol from a stream of bars.

RSI depends on a symbol's full history, but that history reduces to a small, fixed-size state. Each
batch resumes a symbol from its latest state. End-of-day states are also stored, so a late bar only
requires replaying its own symbol from that trading day onward, within that symbol's bucket.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.prices import is_finite
from tickloom.functions.times import session_date
from tickloom.operators.bars import distinct_bars
from tickloom.operators.indicators import (
    close_change,
    gain_loss_recurrences,
    relative_strength_index,
)
from tickloom.operators.recurrence import LinearRecurrence
from tickloom.operators.series import Series, running_sum
from tickloom.operators.skew import attach
from tickloom.sources.appends import ParquetTable
from tickloom.sources.buckets import SymbolBuckets, list_bucket_partitions
from tickloom.sources.scratch import materialize
from tickloom.sources.versioned import VersionedTable
from tickloom.streaming.batches import MicroBatch, start_foreach_batch

_CLOSES_SCHEMA = "symbol string, bar_time timestamp, close_price double"
_STATE_SCHEMA = f"{_CLOSES_SCHEMA}, bar_count bigint, gain double, loss double"
_STATE_COLUMNS = ("bar_time", "close_price", "bar_count", "gain", "loss")
_CURRENT_RSI_SCHEMA = "symbol string, bar_count bigint, bar_time timestamp, close_price double, rsi double"


def _get_latest_states(states: DataFrame, *keys: Column) -> DataFrame:
    return states.groupBy("symbol", *keys).agg(
        *(F.max_by(name, "bar_time").alias(name) for name in _STATE_COLUMNS)
    )


def _compute_rsi(states: DataFrame) -> DataFrame:
    rsi = relative_strength_index(F.col("bar_count")).alias("rsi")
    return states.select("symbol", "bar_count", "bar_time", "close_price", rsi)


def read_current_rsi(spark: SparkSession, path: str) -> DataFrame:
    """Return each symbol's bar count, latest bar and RSI as of the last batch processed by ``stream_rsi``."""
    return _compute_rsi(VersionedTable(spark, f"{path}/latest", _STATE_SCHEMA).read())


def stream_rsi(
    bars: DataFrame, path: str, every_seconds: int | None = None
) -> StreamingQuery:
    """Maintain the state read by ``read_current_rsi`` and append each batch's changed symbols to ``path/updates``."""
    spark = bars.sparkSession
    bar_date = session_date("bar_time")
    buckets = SymbolBuckets(spark, path)
    closes_table = VersionedTable(
        spark,
        f"{path}/closes",
        _CLOSES_SCHEMA,
        buckets.partition(bar_date),
        rebalance=False,
    )
    daily_states_table = VersionedTable(
        spark, f"{path}/day_ends", _STATE_SCHEMA, buckets.partition(bar_date)
    )
    latest_states_table = VersionedTable(
        spark, f"{path}/latest", _STATE_SCHEMA, buckets.bucket
    )
    updates_table = ParquetTable(spark, f"{path}/updates", _CURRENT_RSI_SCHEMA)

    def load_resume_inputs(closes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the seed states for a batch's symbols and the stored closes to replay for those with late bars."""
        if not latest_states_table.partitions:
            return latest_states_table.read(), closes_table.read([])
        first_bar_times = closes.groupBy("symbol").agg(
            F.min("bar_time").alias("first_time")
        )
        current_states = materialize(
            latest_states_table.read_around(closes).join(first_bar_times, "symbol")
        )
        is_late = F.col("first_time") <= F.col("bar_time")
        late_symbols = current_states.where(is_late).select(
            "symbol", session_date("first_time").alias("first_day")
        )
        first_days = buckets.first_days(late_symbols, F.col("first_day"))
        needs_replay = bar_date >= F.col("first_day")

        def read_late_symbol_rows(
            table: VersionedTable, full_history: bool
        ) -> DataFrame:
            return attach(
                table.read(list_bucket_partitions(table, first_days, full_history)),
                late_symbols,
                ["symbol"],
                stored=True,
            )

        replay_seeds = _get_latest_states(
            read_late_symbol_rows(daily_states_table, full_history=True).where(
                ~needs_replay
            )
        )
        replay_closes = (
            read_late_symbol_rows(closes_table, full_history=False)
            .where(needs_replay)
            .drop("first_day")
        )
        return (
            current_states.where(~is_late).drop("first_time").unionByName(replay_seeds),
            replay_closes,
        )

    def upsert_states(
        table: VersionedTable, new_states: DataFrame, key: Column
    ) -> None:
        existing, incoming = (
            df.withColumn("key", key)
            for df in (table.read_around(new_states), new_states)
        )
        table.replace(
            new_states.unionByName(
                existing.join(incoming, ["symbol", "key"], "anti").drop("key")
            )
        )

    # If the query stops between these writes, the retry treats the symbols as late and replays them to the same states.
    def process_batch(batch: MicroBatch) -> None:
        if batch.is_in(closes_table):
            return
        seed_states, replay_closes = load_resume_inputs(batch.rows)
        new_states = materialize(
            _compute_daily_states(seed_states, batch.rows.unionByName(replay_closes))
        )
        updates_table.append_once(
            _compute_rsi(_get_latest_states(new_states)), batch.label
        )
        upsert_states(daily_states_table, new_states, bar_date)
        upsert_states(
            latest_states_table, _get_latest_states(new_states), buckets.bucket
        )
        closes_table.append(batch.rows, batch.marks)

    closes = bars.where(is_finite("close_price")).select(
        "symbol", "bar_time", "close_price"
    )
    return start_foreach_batch(closes, process_batch, f"{path}/progress", every_seconds)


def _compute_daily_states(seed_states: DataFrame, closes: DataFrame) -> DataFrame:
    """Compute the end-of-day state for each symbol and day in ``closes``, resuming from a seed state if present."""
    prefixed_seeds = seed_states.withColumnsRenamed(
        {name: f"seed_{name}" for name in ("bar_count", "gain", "loss")}
    )
    seeded_closes = closes.unionByName(prefixed_seeds, allowMissingColumns=True)
    averages = {
        name: LinearRecurrence(decay, F.coalesce(f"seed_{name}", input_term))
        for name, (decay, input_term) in gain_loss_recurrences(
            F.col("change"), F.col("bar_count")
        ).items()
    }
    states = (
        Series.of(seeded_closes, ["symbol"], ["bar_time"], dedupe=distinct_bars)
        .with_frames(lambda window: {"change": close_change(window)}, before=1)
        .with_running(bar_count=running_sum(F.coalesce("seed_bar_count", F.lit(1))))
        .with_recurrences(**averages)
    )
    new_states = states.rows().where(F.col("seed_bar_count").isNull())
    return _get_latest_states(new_states, session_date("bar_time").alias("day")).drop(
        "day"
    )
