"""Streaming queries over individual trades: live bars, price alerts and joins to the provider's bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.functions.times import MINUTE, period_start, session_date
from tickloom.operators import trades as operators
from tickloom.operators.skew import attach
from tickloom.sources.scratch import materialize
from tickloom.sources.versioned import VersionedTable
from tickloom.streaming.batches import MicroBatch, start_foreach_batch

_BAR_KEY = ["symbol", "bar_time"]
_PRICE_RANGES_SCHEMA = (
    "symbol string, bar_time timestamp, low_price double, high_price double"
)


class _AffectedPeriods:
    """The (symbol, period) keys in a batch, used to split stored rows into affected and unaffected ones."""

    def __init__(
        self, keyed_df: DataFrame, bar_seconds: int, output_table: VersionedTable
    ):
        self._bar_seconds = bar_seconds
        self._keys = (
            materialize(keyed_df.select(*_BAR_KEY).distinct())
            if output_table.version
            else None
        )

    def rows_in(self, table: VersionedTable, time_column: str) -> DataFrame:
        """Return the stored rows in the affected periods."""
        return self._match(table, time_column, "left_semi")

    def rows_beside(self, table: VersionedTable, time_column: str) -> DataFrame:
        """Return the unaffected rows in the same date partitions."""
        return self._match(table, time_column, "left_anti")

    def _match(self, table: VersionedTable, time_column: str, how: str) -> DataFrame:
        if self._keys is None:
            return table.read([])
        partitions = table.partitions_named(self._keys.select(session_date("bar_time")))
        stored_rows = table.read(partitions).withColumn(
            "period", period_start(time_column, self._bar_seconds)
        )
        keys = self._keys.withColumnRenamed("bar_time", "period")
        return attach(stored_rows, keys, ["symbol", "period"], how, stored=True).drop(
            "period"
        )


def _open_trade_log_table(
    spark: SparkSession, path: str, bar_seconds: int
) -> VersionedTable:
    partition_date = session_date(period_start("trade_time", bar_seconds))
    return VersionedTable(
        spark, f"{path}/trades", schemas.TRADES, partition_date, rebalance=False
    )


def open_live_bars_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the output table of ``stream_ohlcv_bars``."""
    return VersionedTable(
        spark,
        f"{path}/bars",
        f"{schemas.BARS}, trade_count bigint",
        session_date("bar_time"),
    )


def stream_ohlcv_bars(
    trades: DataFrame,
    path: str,
    every_seconds: int | None = None,
    bar_seconds: int = MINUTE,
) -> StreamingQuery:
    """Maintain a table of OHLCV bars, rebuilding each bar affected by a batch from all of its trades."""
    bars_table = open_live_bars_table(trades.sparkSession, path)
    trade_log = _open_trade_log_table(trades.sparkSession, path, bar_seconds)

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_in(trade_log):
            return
        affected = _AffectedPeriods(
            operators.with_bar_time(batch.rows, bar_seconds), bar_seconds, bars_table
        )
        rebuilt_bars = operators.build_ohlcv_bars(
            batch.rows.unionByName(affected.rows_in(trade_log, "trade_time")),
            bar_seconds,
        )
        bars_table.replace(
            rebuilt_bars.unionByName(affected.rows_beside(bars_table, "bar_time"))
        )
        trade_log.append(batch.rows, batch.marks)

    return start_foreach_batch(
        operators.filter_valid_trades(trades),
        process_batch,
        f"{path}/progress",
        every_seconds,
    )


def open_trade_matches_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the output table of ``stream_trades_with_bars``."""
    schema = (
        "trade_id bigint, symbol string, trade_time timestamp, price double, "
        "bar_time timestamp, low_price double, high_price double, verdict string"
    )
    return VersionedTable(spark, f"{path}/matches", schema, session_date("trade_time"))


def stream_trades_with_bars(
    trades: DataFrame, bars: DataFrame, path: str, every_seconds: int | None = None
) -> StreamingQuery:
    """Join trades to bars and maintain each trade's ``verdict``, which is ``no_bar`` until its bar arrives.

    Both streams feed one query, so a single checkpoint tracks the offsets of both.
    """
    spark = trades.sparkSession
    matches_table = open_trade_matches_table(spark, path)
    trade_log = _open_trade_log_table(spark, path, MINUTE)
    bar_log = VersionedTable(
        spark,
        f"{path}/bars",
        _PRICE_RANGES_SCHEMA,
        session_date("bar_time"),
        rebalance=False,
    )

    def process_batch(batch: MicroBatch) -> None:
        is_trade = F.col("trade_id").isNotNull()
        new_trades = batch.rows.where(is_trade).select(*trade_log.schema.names)
        new_bars = batch.rows.where(~is_trade).select(*bar_log.schema.names)
        if not batch.is_in(matches_table):
            affected = _AffectedPeriods(
                batch.rows.withColumn("bar_time", period_start("bar_time", MINUTE)),
                MINUTE,
                matches_table,
            )
            joined_trades = operators.join_trades_to_bars(
                new_trades.unionByName(affected.rows_in(trade_log, "trade_time")),
                new_bars.unionByName(affected.rows_in(bar_log, "bar_time")),
            )
            matches_table.replace(
                joined_trades.unionByName(
                    affected.rows_beside(matches_table, "trade_time")
                ),
                marks=batch.marks,
            )
        for table, rows in ((trade_log, new_trades), (bar_log, new_bars)):
            if not batch.is_in(table):
                table.append(rows, batch.marks)

    keyed_trades = operators.with_bar_time(operators.filter_valid_trades(trades))
    trades_and_bars = keyed_trades.unionByName(
        operators.filter_valid_range_bars(bars), allowMissingColumns=True
    )
    return start_foreach_batch(
        trades_and_bars, process_batch, f"{path}/progress", every_seconds
    )


def open_price_alerts_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the output table of ``stream_price_alerts``, which has one row per symbol, day and direction."""
    schema = (
        "symbol string, session_date date, direction string, trade_id bigint, "
        "trade_time timestamp, price double, first_price double"
    )
    return VersionedTable(spark, f"{path}/alerts", schema, F.col("session_date"))


def stream_price_alerts(
    trades: DataFrame, path: str, every_seconds: int | None = None
) -> StreamingQuery:
    """Maintain active price alerts. A late trade can change a day's first price, updating or retracting an alert."""
    spark = trades.sparkSession
    schema = "symbol string, session_date date, price double, trade_time timestamp, trade_id bigint"
    first_trades_table = VersionedTable(
        spark, f"{path}/first_trades", schema, F.col("session_date")
    )
    alerts_table = open_price_alerts_table(spark, path)

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_in(first_trades_table):
            first_trades_table.merge(
                batch.rows, operators.first_trades_by_price, batch.marks
            )
        alerts_table.derive(first_trades_table, operators.price_alerts)

    return start_foreach_batch(
        operators.filter_valid_trades(trades),
        process_batch,
        f"{path}/progress",
        every_seconds,
    )
