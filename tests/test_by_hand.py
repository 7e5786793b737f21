"""Boundary cases for each query, using small synthetic inputs and hand-computed expected results.

New York is UTC-5 until 10 March 2024 and UTC-4 from then on.
"""

from collections.abc import Callable
from datetime import date, timedelta
from math import inf, log, nan, sqrt

import pytest

from tests import invented
from tests.comparing import assert_same_rows, at, collect_rows, shuffle_row_counts
from tickloom.cli import find_queries
from tickloom.operators.bars import resample_bars
from tickloom.schemas import PROVIDER_BARS

QUERIES = find_queries()
MARKET_OPEN = at("2024-03-11 13:30")
MARCH_DATES = {day: date(2024, 3, day) for day in range(1, 32)}


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., list[tuple]]:
    def run_query(name: str, *, bars=(), raw=(), trades=(), lines=()) -> list[tuple]:
        lines = [(line_number, *line) for line_number, line in enumerate(lines)]
        tables = {
            "provider_bars": bars,
            "raw_stock_data": raw,
            "trade_ticks": trades,
            "symbol_lines": lines,
        }
        return collect_rows(QUERIES[name](spark, invented.write(tables, tmp_path)))

    return run_query


def minute(offset: float):
    return MARKET_OPEN + timedelta(minutes=offset)


def bar(symbol, time, close, volume=1, dividend=0.0, split=0.0) -> tuple:
    return (
        symbol,
        at(time) if isinstance(time, str) else time,
        close,
        close,
        close,
        close,
        volume,
        dividend,
        split,
    )


def make_minute_bars(symbol, closes) -> list[tuple]:
    return [bar(symbol, minute(offset), close) for offset, close in enumerate(closes)]


def by_day(symbol, closes) -> list[tuple]:
    """Build one bar per day, starting on 1 March."""
    return [
        bar(symbol, at("2024-03-01 15:00") + timedelta(days=day), close)
        for day, close in enumerate(closes)
    ]


def make_quote(symbol, time, close, landed="2024-03-12") -> tuple:
    return (
        symbol,
        None if time is None else str(time),
        close,
        close,
        close,
        close,
        1,
        at(landed),
    )


def quotes(symbol, closes) -> list[tuple]:
    return [
        make_quote(symbol, minute(offset), close) for offset, close in enumerate(closes)
    ]


def test_top_movers_breaks_ties_by_symbol_and_limits_to_ten(run):
    bars = [row for symbol in "aKJIHGFEDCB" for row in by_day(symbol, [4.0, 5.0])]
    bars += [
        *by_day("FLAT", [1.0, 1.0]),
        *by_day("NEW", [nan, 3.0]),
        *by_day("DOWN", [4.0, 2.0]),
    ]
    gainers = [
        (MARCH_DATES[2], "gainer", rank, symbol, 5.0, 0.25)
        for rank, symbol in enumerate("BCDEFGHIJK", 1)
    ]
    assert_same_rows(
        run("top_movers", bars=bars),
        [*gainers, (MARCH_DATES[2], "loser", 1, "DOWN", 2.0, -0.5)],
    )


def test_market_breadth_requires_twenty_prior_closes_and_strict_high(run):
    bars = [
        *by_day("UP", [1.0] * 19 + [2.0, 3.0, 3.0]),
        *by_day("DOWN", [5.0] * 20 + [None, 4.0]),
    ]
    breadth_by_date = {row[0]: row[1:] for row in run("market_breadth", bars=bars)}
    assert [breadth_by_date[MARCH_DATES[day]] for day in (1, 20, 21, 22)] == [
        (2, 0, 0, 0, 0, 0, 0),
        (2, 1, 0, 1, 0, 0, 1),
        (1, 1, 0, 0, 1, 0, 2),
        (2, 0, 1, 1, 0, 1, 1),
    ]


def test_list_index_levels_deduplicates_symbol_lines(run):
    bars = [*by_day("A", [10.0, 11.0, 22.0]), *by_day("B", [10.0, 13.0])]
    actual = run(
        "list_index_levels",
        bars=bars,
        lines=[("L", "A"), ("L", " A\t"), ("L", "B"), ("L", "b"), ("M", "Z")],
    )
    assert_same_rows(
        actual,
        [("L", MARCH_DATES[2], 2, 0.2, 120.0), ("L", MARCH_DATES[3], 1, 1.0, 240.0)],
    )


def test_market_beta_uses_median_return_as_benchmark(run):
    # Returns alternate: +100% and -50% for A, +300% and -75% for B, and 0 for FLAT. A is the median.
    bars = [
        *by_day("A", [1.0, 2.0] * 10 + [1.0]),
        *by_day("B", [1.0, 4.0] * 10 + [1.0]),
        *by_day("FLAT", [7.0] * 21),
    ]
    expected = [
        ("A", 20, 0.0, 1.0, 1.0),
        ("B", 20, 0.5, 2.5, 1.0),
        ("FLAT", 20, 0.0, 0.0, None),
    ]
    assert_same_rows(run("market_beta", bars=bars), expected)


def test_max_drawdown_uses_earliest_peak_and_trough(run):
    bars = [
        *make_minute_bars("A", [8.0, 8.0, 4.0, nan, 8.0, 4.0]),
        *make_minute_bars("B", [1.0, 2.0]),
        *make_minute_bars("C", [4.0, 3.0]),
    ]
    assert_same_rows(
        run("max_drawdown", bars=bars),
        [
            ("A", 0.5, minute(0), minute(2), minute(4)),
            ("B", 0.0, None, None, None),
            ("C", 0.25, MARKET_OPEN, minute(1), None),
        ],
    )


def test_sma_crossovers_ignores_initial_direction_and_ties(run):
    actual = run(
        "sma_crossovers", raw=quotes("A", [10.0] * 19 + [20.0, 0.0, 5.0, 5.0, 1.0])
    )
    assert_same_rows(actual, [("A", minute(23), "down", 1.0, 8.2, 9.55)])


def test_backtest_enters_on_twentieth_bar_and_has_no_return_on_last_bar(run):
    actual = run(
        "crossover_backtest",
        bars=make_minute_bars("A", [1.0] * 18 + [2.0, 2.0, 4.0, 8.0]),
    )
    no_trade_rows = [
        ("A", short, long, 0, 0, 0.0, log(8)) for short, long in ((10, 50), (20, 100))
    ]
    assert_same_rows(actual, [("A", 5, 20, 3, 1, log(4), log(8)), *no_trade_rows])


def test_relative_volume_aligns_slots_across_dst_change(run):
    bars = [
        bar("A", "2024-03-07 14:30", nan, 0),
        bar("A", "2024-03-08 14:59", 1.0, 30),
        bar("A", MARKET_OPEN, 1.0, 45),
    ]
    bars += [bars[2], bar("A", minute(1), 1.0, -5), bar("A", minute(30), 1.0, 7)]
    assert_same_rows(
        run("relative_volume", bars=bars),
        [
            ("A", MARCH_DATES[7], "09:30", 0, None, None),
            ("A", MARCH_DATES[8], "09:30", 30, 0.0, None),
            ("A", MARCH_DATES[11], "09:30", 45, 15.0, 3.0),
            ("A", MARCH_DATES[11], "10:00", 7, None, None),
        ],
    )


def test_realized_volatility_includes_after_hours_but_excludes_overnight_returns(run):
    bars = [
        *make_minute_bars("A", [1.0, inf, 2.0]),
        bar("A", "2024-03-12 03:59", 0.5),
        bar("A", "2024-03-12 04:00", 9.0),
    ]
    expected = [
        ("A", MARCH_DATES[11], 2, sqrt(5) * log(2), log(4)),
        ("A", MARCH_DATES[12], 0, None, None),
    ]
    assert_same_rows(run("realized_volatility", bars=bars), expected)


def test_daily_indicators_skips_days_without_valid_close(run):
    actual = run(
        "daily_indicators",
        bars=[*by_day("A", [2.0, -1.0, 4.0]), bar("A", "2024-03-03 16:00", nan)],
    )
    assert_same_rows(
        actual,
        [
            ("A", MARCH_DATES[1], 2.0, None, 2.0, 2.0, None),
            ("A", MARCH_DATES[3], 4.0, 1.0, 3.0, 3.0, sqrt(2)),
        ],
    )


def test_session_gaps_includes_leading_and_trailing_gaps_and_excludes_market_close(run):
    raw = [
        make_quote("A", minute(offset), None)
        for offset in (-0.01, 0, 0.5, 10, 389.9, 390)
    ]
    raw.append(make_quote("A", "2024-03-08 14:35:00", 1.0))
    assert_same_rows(
        run("session_gaps", raw=raw),
        [("A", MARCH_DATES[11], 3, 2, 378), ("A", MARCH_DATES[8], 1, 2, 384)],
    )


def test_price_spikes_excludes_exactly_double_or_half(run):
    actual = run(
        "price_spikes",
        raw=quotes("A", [10.0, 10.0, 20.0, 5.0, 10.0, 20.5, 4.5, 10.0, 10.0, 10.0]),
    )
    assert_same_rows(
        actual,
        [("A", minute(5), 20.5, 10.0, "high"), ("A", minute(6), 4.5, 10.0, "low")],
    )


def test_stale_quote_run_requires_five_rows_and_ends_at_nan(run):
    raw = [
        *quotes("A", [1.0] * 4 + [nan] * 5 + [1.0, 1.0]),
        *[make_quote("A", minute(10), 1.0)] * 3,
    ]
    assert_same_rows(
        run("stale_quote_runs", raw=raw), [("A", 10, 1.0, 5, 2, minute(9), minute(10))]
    )


def test_rows_with_same_ingest_time_are_not_out_of_order(run):
    arrivals = [(1, "13:30:00"), (0, "13:30:00"), (0, "13:30:40"), (1, "13:32:40")]
    raw = [
        make_quote("A", minute(offset), 1.0, f"2024-03-11 {ingest_time}")
        for offset, ingest_time in arrivals
    ]
    # The lags are -60, 0, 40 and 100 seconds.
    actual = run(
        "ingest_lag_report",
        raw=[*raw, make_quote("A", "soon", 1.0), make_quote(None, MARKET_OPEN, 1.0)],
    )
    assert_same_rows(actual, [(MARCH_DATES[11], 4, 1, 20.0, 91.0, 98.2, 100.0)])


def test_reconciliation_uses_last_close_per_minute(run):
    raw = [
        make_quote("A", minute(0), 9.0),
        make_quote("A", minute(0.5), 1.0),
        *quotes("A", [nan, 2.25, nan, 4.0]),
    ]
    actual = run(
        "reconcile_raw_with_provider",
        raw=raw,
        bars=[*make_minute_bars("A", [1.0, 2.0, 3.0]), bar("a", MARKET_OPEN, 1.0)],
    )
    assert_same_rows(
        actual,
        [
            ("A", MARCH_DATES[11], 1, 1, 1, 1, 0.25),
            ("a", MARCH_DATES[11], 0, 0, 0, 1, None),
        ],
    )


def test_fill_bar_grid_uses_only_strictly_earlier_bars(run):
    bars = [bar("A", "2024-03-08 14:45", 1.0), bar("A", minute(15), 2.0)]
    grid = {row[1]: row[2:] for row in run("fill_bar_grid", bars=bars)}
    assert len(grid) == 52 and grid[at("2024-03-08 14:45")] == (None, None, True)
    assert [grid[minute(offset)] for offset in (15, 30, 45)] == [
        (at("2024-03-08 14:45"), 1.0, True),
        (minute(15), 2.0, False),
        (minute(15), 2.0, True),
    ]


def test_resampled_daily_bars_start_at_new_york_midnight(run):
    bars = [
        bar("A", "2024-03-10 14:04", 3.0, None),
        bar("A", "2024-03-10 14:05", 1.0, 5),
    ]
    assert_same_rows(
        run(
            "resample_bars", bars=[*bars, bars[1], bar("A", "2024-03-10 14:06", 0.0, 9)]
        ),
        [
            ("5m", "A", at("2024-03-10 14:00"), 3.0, 3.0, 3.0, 3.0, 0, 1),
            ("5m", "A", at("2024-03-10 14:05"), 1.0, 1.0, 1.0, 1.0, 5, 1),
            ("1h", "A", at("2024-03-10 14:00"), 3.0, 3.0, 1.0, 1.0, 5, 2),
            ("1d", "A", at("2024-03-10 05:00"), 3.0, 3.0, 1.0, 1.0, 5, 2),
        ],
    )


def test_resampling_shares_shuffles_across_all_three_intervals(spark):
    bars = [bar(symbol, minute(61 * i), 1.0) for symbol in "AB" for i in range(50)]
    day_shuffle_rows, dedup_shuffle_rows = shuffle_row_counts(
        resample_bars(invented.make_df(spark, bars + bars[:1] * 1000, PROVIDER_BARS))
    )
    assert day_shuffle_rows == len(bars) and dedup_shuffle_rows < len(bars) + 10


def test_resampling_keeps_bars_with_null_symbol_or_time(run):
    bars = [
        bar(None, MARKET_OPEN, 2.0, -3),
        bar(None, minute(1), 4.0, 7),
        bar("A", None, 5.0),
        bar("A", MARKET_OPEN, nan),
    ]
    bucket_starts = {
        "5m": MARKET_OPEN,
        "1h": at("2024-03-11 13:00"),
        "1d": at("2024-03-11 04:00"),
    }
    assert_same_rows(
        run("resample_bars", bars=bars * 2),
        [
            (interval, None, start, 2.0, 4.0, 2.0, 4.0, 7, 2)
            for interval, start in bucket_starts.items()
        ]
        + [
            (interval, "A", None, None, 5.0, 5.0, None, 1, 1)
            for interval in bucket_starts
        ],
    )


@pytest.mark.parametrize(
    "eve, hours", [("2024-03-11 03:55", 2), ("1880-03-11 04:53", 1)]
)
def test_resampling_does_not_split_hourly_bars_at_midnight(spark, eve, hours):
    bars_df = invented.make_df(
        spark,
        [bar("A", eve, 1.0), bar("A", at(eve) + timedelta(minutes=5), 1.0)],
        PROVIDER_BARS,
    )
    assert dict(resample_bars(bars_df).groupBy("bar_length").count().collect()) == {
        "5m": 2,
        "1h": hours,
        "1d": 2,
    }
    assert resample_bars(bars_df.limit(0)).isEmpty()


def test_split_adjustment_treats_split_bar_as_post_split(run):
    bars = [
        bar("A", MARKET_OPEN, 12.0, 3),
        bar("A", minute(1), nan, None, split=2.0),
        bar("A", minute(2), 2.0, split=3.0),
    ]
    actual = run(
        "split_adjusted_closes",
        bars=[*bars, bars[2], bar("A", minute(3), 2.0, split=nan)],
    )
    post_split_rows = [("A", minute(offset), 1.0, 2.0, 1.0) for offset in (2, 3)]
    assert_same_rows(
        actual,
        [
            ("A", MARKET_OPEN, 6.0, 2.0, 18.0),
            ("A", minute(1), 3.0, nan, None),
            *post_split_rows,
        ],
    )


def test_stock_split_does_not_trigger_crossover(run):
    raw = quotes("A", [float(close) for close in [*range(100, 124), 62]])
    bars = [bar("A", minute(24), None, split=2.0)]
    actual = sorted(run("split_adjusted_indicators", raw=raw, bars=bars * 2))
    assert {row[-1] for row in actual} == {None} and actual[0] == (
        "A",
        MARKET_OPEN,
        2.0,
        50.0,
        50.0,
        50.0,
        None,
        None,
    )
    assert_same_rows(
        actual[-1:], [("A", minute(24), 1.0, 62.0, 61.0, 57.25, sqrt(2.5) / 2, None)]
    )


def test_total_returns_applies_split_before_dividend_and_defers_post_close_events(run):
    bars = [
        bar("A", "2024-03-01 15:00", 10.0, dividend=7.0),
        bar("A", "2024-03-01 16:00", nan, dividend=1.0),
    ]
    bars += [bar("A", "2024-03-04 15:00", 4.0, dividend=0.5, split=2.0)] * 2
    bars += [
        bar("A", "2024-03-05 15:00", 6.0),
        bar("A", "2024-03-06 15:00", None, split=5.0),
    ]
    assert_same_rows(
        run("total_returns", bars=bars),
        [
            ("A", MARCH_DATES[1], 10.0, None, None, 1.0),
            ("A", MARCH_DATES[4], 4.0, 2.0, 0.0, 1.0),
            ("A", MARCH_DATES[5], 6.0, 0.0, 0.5, 1.5),
        ],
    )


def test_chart_downsample_keeps_earliest_of_tied_extremes(run):
    actual = run(
        "chart_downsample",
        bars=[
            *make_minute_bars("A", [5.0, 9.0, 9.0, 1.0, 1.0, 5.0]),
            bar("A", minute(500), 2.0),
        ],
    )
    first_bucket_rows = [
        ("A", minute(offset), 0, close)
        for offset, close in ((0, 5.0), (1, 9.0), (3, 1.0), (5, 5.0))
    ]
    assert_same_rows(actual, [*first_bucket_rows, ("A", minute(500), 49, 2.0)])


def test_vwap_breaks_timestamp_ties_by_id_and_resets_daily(run):
    trades = [
        (2, "A", MARKET_OPEN, 4.0, 3),
        (1, "A", MARKET_OPEN, 8.0, 1),
        (3, "A", minute(1), 9.0, 0),
    ]
    trades.append((4, "A", minute(1440), 2.0, 5))
    expected = [
        (1, "A", MARCH_DATES[11], 1, 8.0),
        (2, "A", MARCH_DATES[11], 4, 5.0),
        (4, "A", MARCH_DATES[12], 5, 2.0),
    ]
    assert_same_rows(run("session_vwap", trades=[*trades, trades[0]]), expected)


def test_asof_join_matches_trades_only_to_completed_bars(run):
    trades = [
        (trade_id, "A", minute(offset), 7.0, 1)
        for trade_id, offset in enumerate([0.999, 1, 9000])
    ]
    assert_same_rows(
        run(
            "trades_asof_indicators",
            trades=trades,
            bars=make_minute_bars("A", [2.0, 4.0, nan]),
        ),
        [
            (0, "A", 7.0, None, None, None),
            (1, "A", 7.0, MARKET_OPEN, 2.0, 2.0),
            (2, "A", 7.0, minute(1), 4.0, 3.0),
        ],
    )


def test_bollinger_z_score_is_null_for_constant_closes(run):
    raw = [
        *quotes("A", [0.1, 0.1, 3.1]),
        make_quote("A", minute(2), 99.0, landed="2024-03-11"),
    ]
    assert_same_rows(
        run("bollinger_bands", raw=raw),
        [
            ("A", MARKET_OPEN, 0.1, 0.1, None, None, None),
            ("A", minute(1), 0.1, 0.1, 0.1, 0.1, None),
            (
                "A",
                minute(2),
                3.1,
                1.1,
                1.1 + 2 * sqrt(3),
                1.1 - 2 * sqrt(3),
                2 / sqrt(3),
            ),
        ],
    )


def test_late_row_restates_next_nineteen_rows(run):
    late_row = make_quote("A", minute(0.5), 21.0, landed="2024-03-13 20:00")
    actual = run("late_rows", raw=[*quotes("A", [1.0] * 22), late_row])
    assert_same_rows(
        actual,
        [
            ("A", minute(offset), 1.0, 1, 1.0, 1 + 20 / min(offset + 2, 20))
            for offset in range(1, 20)
        ],
    )


def test_latest_indicator_board_compares_with_previous_new_york_date(run):
    raw = [
        make_quote("A", "2024-03-08", 2.0),
        make_quote("A", MARKET_OPEN, 4.0),
        make_quote("A", "2024-03-12T01:00:00Z", 6.0),
    ]
    assert_same_rows(
        run(
            "latest_indicator_board",
            raw=[
                *raw,
                make_quote("B", MARKET_OPEN, 1.0),
                make_quote("B", minute(1), nan),
            ],
        ),
        [
            ("A", at("2024-03-12 01:00"), 6.0, 4.0, 4.0, 2.0, 2.0, 2.0),
            ("B", MARKET_OPEN, 1.0, 1.0, 1.0, None, None, None),
        ],
    )


def test_universe_coverage_trims_symbol_lines_but_not_quote_symbols(run):
    lines = [("L", "A "), ("L", "A"), ("M", "A"), ("M", "B"), ("M", " ")]
    quote_symbols = ["A", "A", "B ", None]
    assert_same_rows(
        run(
            "universe_coverage",
            lines=lines,
            raw=[make_quote(symbol, None, None) for symbol in quote_symbols],
        ),
        [
            ("A", 3, 2, 2, at("2024-03-12"), "covered"),
            ("B", 1, 1, 0, None, "no_quotes"),
            ("B ", 0, 0, 1, at("2024-03-12"), "not_listed"),
        ],
    )


def test_latest_session_is_computed_per_symbol(run):
    bars = [
        bar("A", "2024-03-11 03:59", 1.0),
        bar("A", "2024-03-11 04:00", None),
        bar("A", "2024-03-12 03:59", 3.0),
    ]
    actual = run(
        "latest_session", bars=[*bars, bars[2], bar("B", "2024-03-09 04:59", 4.0)]
    )
    expected = [
        ("A", MARCH_DATES[11], None),
        ("A", MARCH_DATES[11], 3.0),
        ("B", MARCH_DATES[8], 4.0),
    ]
    assert_same_rows([(row[0], row[2], row[6]) for row in actual], expected)


def test_symbol_lines_join_bars_on_exact_symbol(run):
    lines = [("L", "A-B"), ("L", "A-B\r"), ("L", "A.B"), ("M", "A.B"), ("M", None)]
    bars = [bar("A-B", MARKET_OPEN, 2.0)] * 2
    expected = [
        (line_number, MARKET_OPEN, "L", "A-B", 2.0, 2.0, 2.0, 2.0, 1)
        for line_number in (0, 1)
    ]
    assert_same_rows(run("bars_for_universe", lines=lines, bars=bars), expected)
    assert_same_rows(run("symbols_without_bars", lines=lines, bars=bars), [("A.B", 2)])


def test_row_counts_uses_null_safe_and_nan_safe_equality(run):
    raw = [make_quote("A", MARKET_OPEN, nan)] * 2 + [make_quote(None, None, None)] * 2
    raw.append(make_quote("", "2024-02-30", 1.0, "2024-03-12 23:59"))
    actual = run(
        "row_counts", raw=[*raw, make_quote("A", MARKET_OPEN, nan, "2024-03-13")]
    )
    assert_same_rows(
        actual,
        [
            (MARCH_DATES[12], 5, 2, 4, 2, 2, 3, 2, 2, 2),
            (MARCH_DATES[13], 1, 1, 1, 1, 0, 0, 0, 1, 0),
        ],
    )


def landing(symbol, time, landed, close=1.0, volume=1) -> tuple:
    return symbol, str(time), 1.0, 1.0, 1.0, close, volume, landed


def test_feed_outage_spans_overnight_and_ends_only_on_ingest_in_trading_minute(run):
    bars = [
        bar("A", minute(offset), None)
        for offset in (-1, 0, 1, 2, 3, 4, 387, 388, 389, 390, 1440, 1442, 1443)
    ]
    bars += [bar("B", minute(388), 1.0)] * 2 + [
        bar("B", minute(1444 + offset), 1.0) for offset in range(5)
    ]
    raw = [landing(None, "", minute(4.5)), landing("A", minute(388.5), minute(390))]
    raw += [
        landing("B", minute(387), minute(1441)),
        landing("A", minute(388), minute(1443.25)),
    ]
    actual = run("feed_outages", bars=bars, raw=raw)
    expected = [
        (minute(387), minute(1442), 5, minute(1443.25), 6, 5),
        (minute(1444), minute(1448), 5, None, 5, 5),
    ]
    assert_same_rows(actual, expected)


def test_latest_bar_versions_prefers_latest_ingest_then_highest_close(run):
    versions = [
        landing("A", MARKET_OPEN, minute(ingest_offset), *values)
        for ingest_offset, *values in ((1, 9.0), (2, 3.0, 7), (2, 2.0, 8))
    ]
    actual = run(
        "latest_bar_versions",
        raw=[
            *versions,
            landing("A", "never", MARKET_OPEN),
            landing(None, MARKET_OPEN, MARKET_OPEN),
        ],
    )
    assert_same_rows(actual, [("A", MARKET_OPEN, 1.0, 1.0, 1.0, 3.0, 7, minute(2), 3)])


def test_second_run_includes_late_row_and_leaves_first_run_unchanged(run):
    first_batch = [
        landing("A", minute(1), MARKET_OPEN, 2.0),
        landing("A", minute(2), MARKET_OPEN, 4.0),
    ]
    second_batch = [
        landing("A", minute(0), at("2024-03-14"), 12.0),
        landing("B", "never", at("2024-03-14"), nan),
    ]
    expected = [
        (1, "A", 2, minute(2), 2.0, 3.0),
        (2, "A", 3, minute(2), 6.0, 12.0),
        (2, "B", 1, None, None, None),
    ]
    assert_same_rows(
        run("processed_run_history", raw=first_batch + second_batch), expected
    )
