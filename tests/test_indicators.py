import math
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests import brute_force, invented
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    at,
    collect_rows,
    shuffle_row_counts,
)
from tests.invented import NEW_YORK, make_df, make_raw_row
from tickloom import schemas
from tickloom.functions.times import format_bar_time, parse_event_time, session_date
from tickloom.operators import clock_frames, indicators
from tickloom.queries import indicators as queries
from tickloom.queries import signals
from tickloom.sources.datasets import load

NAN = math.nan


def make_raw_series(symbol: str, closes: list) -> list[tuple]:
    return [make_raw_row(symbol, minute, close) for minute, close in enumerate(closes)]


def test_rolling_windows_handle_warm_up_and_edge_case_closes(spark):
    rows = [
        *make_raw_series("ramp", [float(n) for n in range(1, 26)]),
        *make_raw_series("resent", [10.0, 12.0]),
        *[make_raw_row("resent", 2, 14.0, landed=n) for n in range(5)],
        *[
            make_raw_row("tie", 0, 10.0),
            make_raw_row("tie", 1, 13.0, landed=2),
            make_raw_row("tie", 1, 11.0, landed=1),
        ],
        *make_raw_series("null", [10.0, None, 14.0]),
        *make_raw_series("nan", [10.0, NAN, 1.0, 1.0, 1.0, 1.0, 1.0]),
        *make_raw_series("untimed", [10.0, 20.0]),
        make_raw_row("untimed", None, 100.0, landed=9),
    ]
    expected = {
        ("ramp", 1): (1.0, 1.0, None),
        ("ramp", 2): (1.5, 1.5, 0.707107),
        ("ramp", 6): (4.0, 3.5, 1.581139),
        ("ramp", 21): (19.0, 11.5, 1.581139),
        ("resent", 3): (12.0, 12.0, 2.0),
        ("resent", 7): (14.0, 13.142857, 0.0),
        ("tie", 2): (10.5, 10.5, 0.707107),
        ("null", 2): (10.0, 10.0, None),
        ("null", 3): (12.0, 12.0, 2.828427),
        ("nan", 6): (NAN, NAN, NAN),
        ("nan", 7): (1.0, NAN, 0.0),
        ("untimed", 2): (55.0, 55.0, 63.63961),
    }
    result_df = indicators.with_indicators(
        indicators.build_quote_series(make_df(spark, rows[::-1], schemas.RAW))
    ).rows()
    sorted_df = result_df.orderBy("event_time", "ingest_at").select(
        "symbol", "sma_5", "sma_20", "volatility"
    )
    rows_by_symbol = brute_force.group_rows(collect_rows(sorted_df))
    actual = [
        (symbol, row_number, *rows_by_symbol[symbol][row_number - 1][1:])
        for symbol, row_number in expected
    ]
    assert_same_rows(
        actual, [(*key, *values) for key, values in expected.items()], tolerance=1e-6
    )


def test_timestamps_are_parsed_strictly_and_formatted_with_utc_offset(spark):
    valid_cases = {
        "2024-03-08 09:30:00-05:00": (
            "2024-03-08 14:30:00",
            "2024-03-08 09:30:00-05:00",
        ),
        "2024-03-11T13:30:00.75Z": (
            "2024-03-11 13:30:00.75",
            "2024-03-11 09:30:00-04:00",
        ),
        "2024-03-12 05:23:00+05:30": (
            "2024-03-11 23:53:00",
            "2024-03-11 19:53:00-04:00",
        ),
        "2024-11-03 06:30:00": ("2024-11-03 06:30:00", "2024-11-03 01:30:00-05:00"),
        "1970-01-01": ("1970-01-01 00:00:00", "1969-12-31 19:00:00-05:00"),
    }
    invalid_inputs = [
        None,
        "",
        "oops",
        "2024",
        "2024-3-8",
        "09:30:00",
        "2024-02-30",
        " 2024-03-08",
        "2024-03-08\n",
        "epoch",
    ]
    input_df = make_df(
        spark, [(text,) for text in (*valid_cases, *invalid_inputs)], "text string"
    )
    event_time = parse_event_time(F.col("text"))
    assert_same_rows(
        input_df.select(
            "text",
            event_time,
            format_bar_time(event_time),
            session_date(event_time).cast("string"),
        ),
        [
            (text, at(utc), local, local[:10])
            for text, (utc, local) in valid_cases.items()
        ]
        + [(text, None, None, None) for text in invalid_inputs],
    )


def test_compute_indicators_outputs_every_raw_row_with_same_processed_at(
    spark, sample_dir
):
    processed_df = queries.compute_indicators(spark, sample_dir)
    assert processed_df.dtypes == list(schemas.column_types(schemas.PROCESSED).items())
    assert processed_df.select("processed_at").distinct().count() == 1
    assert_matches_sql(
        processed_df.drop("processed_at"), queries.QUOTE_INDICATORS_SQL, sample_dir
    )


def test_quote_indicators_plan_has_one_shuffle_and_one_window_over_five_columns(
    spark, sample_dir, capsys
):
    indicators.quote_indicators(load(spark, sample_dir, "raw_stock_data")).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert (plan.count(") Exchange"), plan.count(") Window")) == (1, 1)
    assert "Python" not in plan and "Arrow" not in plan
    assert (
        "struct<symbol:string,record_time:string,close_price:double,volume:bigint,ingest_at:timestamp>"
        in plan
    )


def test_rsi_matches_known_values(spark):
    closes = [100.0 + n // 2 + 2 * (n % 2) for n in range(17)]
    result_df = indicators.rsi(
        make_df(
            spark,
            make_raw_series("A", closes) + make_raw_series("flat", [5.0] * 15),
            schemas.RAW,
        )
    )
    rsi_df = result_df.dropna(subset="rsi").select("symbol", "rsi")
    assert_same_rows(
        rsi_df,
        [("A", 66.666667), ("A", 69.767442), ("A", 66.439523), ("flat", 50.0)],
        tolerance=1e-6,
    )


def test_rsi_matches_reference_for_every_raw_row(spark, odd_dir, tight_limits):
    expected = []
    for symbol, rows in brute_force.group_rows(
        brute_force.table(odd_dir, "raw_stock_data")
    ).items():
        parsed_rows = [
            (brute_force.event_time(row[1]), row[7], row[5], row[6]) for row in rows
        ]
        sorted_rows = sorted(
            parsed_rows, key=lambda row: brute_force.nulls_first_key(*row)
        )
        rsi_values = iter(
            brute_force.rsi(
                [
                    close
                    for _, _, close, _ in sorted_rows
                    if brute_force.is_finite(close)
                ]
            )
        )
        expected += [
            (
                symbol,
                row[0],
                row[2],
                next(rsi_values) if brute_force.is_finite(row[2]) else None,
            )
            for row in sorted_rows
        ]
    assert_same_rows(queries.rsi(spark, odd_dir), expected)


def test_clean_indicators(spark, odd_dir, tight_limits):
    expected = []
    for symbol, points in brute_force.latest_closes_by_symbol(
        brute_force.table(odd_dir, "raw_stock_data")
    ).items():
        closes = [close for _, close in points]
        for index, (point, rsi) in enumerate(
            zip(points, brute_force.rsi(closes), strict=True)
        ):
            expected.append(
                (symbol, *point, *brute_force.standard_indicators(closes, index), rsi)
            )
    assert_same_rows(queries.clean_indicators(spark, odd_dir), expected)


def test_ema_macd(spark, odd_dir, tight_limits):
    expected = []
    for symbol, points in brute_force.latest_closes_by_symbol(
        brute_force.table(odd_dir, "raw_stock_data")
    ).items():
        times, closes = map(list, zip(*points, strict=True))
        fast_ema, slow_ema = brute_force.ema(closes, 12), brute_force.ema(closes, 26)
        macd = [fast - slow for fast, slow in zip(fast_ema, slow_ema, strict=True)]
        expected += [
            (symbol, *row)
            for row in zip(
                times, fast_ema, slow_ema, macd, brute_force.ema(macd, 9), strict=True
            )
        ]
    assert_same_rows(queries.ema_macd(spark, odd_dir), expected)


def test_average_true_range(spark, odd_dir, tight_limits):
    expected = []
    for symbol, bars in brute_force.deduplicate_bars(
        brute_force.table(odd_dir, "provider_bars")
    ).items():
        valid_bars = [
            bar
            for bar in bars
            if all(map(brute_force.is_price, bar[3:6])) and bar[3] >= bar[4]
        ]
        true_ranges = [
            max(
                [
                    high - low,
                    *(
                        abs(price - valid_bars[index - 1][5])
                        for price in (high, low)
                        if index
                    ),
                ]
            )
            for index, (_, _, _, high, low, *_) in enumerate(valid_bars)
        ]
        expected += [
            (symbol, bar[1], *row)
            for bar, *row in zip(
                valid_bars,
                true_ranges,
                brute_force.wilder_averages(true_ranges),
                strict=True,
            )
        ]
    assert_same_rows(queries.average_true_range(spark, odd_dir), expected)


@pytest.mark.parametrize("close", [0.1, 12.3])
def test_constant_closes_have_zero_volatility_across_block_boundary(spark, close):
    result_df = clock_frames.time_window_indicators(
        make_df(spark, make_raw_series("A", [close] * 12), schemas.RAW)
    )
    actual_df = result_df.orderBy("event_time").select("rows_5m", "volatility_5m")
    assert (
        collect_rows(actual_df)
        == [(1, None), (2, 0.0), (3, 0.0), (4, 0.0)] + [(5, 0.0)] * 8
    )


def test_time_windows_minimize_shuffled_overlap_and_duplicate_rows(spark):
    rows = make_raw_series("A", [1.0] * 240) + [make_raw_row("A", 7, 1.0)] * 1000
    result_df = clock_frames.time_window_indicators(make_df(spark, rows, schemas.RAW))
    span_shuffle_rows, dedup_shuffle_rows = shuffle_row_counts(result_df)
    assert span_shuffle_rows == 240 + 2 * clock_frames.LONG_WINDOW_MINUTES
    assert dedup_shuffle_rows < 250


@pytest.mark.parametrize("boundary", ["2024-03-04 16:00", "1970-01-01 00:00"])
def test_time_windows_cross_span_boundaries_with_microsecond_precision(
    spark, tmp_path, boundary
):
    offsets = [
        timedelta(minutes=minute, microseconds=micros)
        for minute in range(-130, 30, 5)
        for micros in (-1, 0, 1)
    ]
    times = [(at(boundary) + offset).isoformat() for offset in offsets]
    rows = [
        ("A", time, *make_raw_row("A", 0, 1.0 + index % 7)[2:])
        for index, time in enumerate(times)
    ]
    revised_rows = [
        (*row[:2], *make_raw_row("A", 0, close, landed=1)[2:])
        for row in rows[::4]
        for close in (9.0, None, NAN)
    ]
    edge_case_rows = [
        (None, *rows[0][1:]),
        ("A", None, *rows[0][2:]),
        make_raw_row("A", None, 2.0),
        make_raw_row("ALONE", 25, 3.0),
    ]
    data_dir = invented.write(
        {"raw_stock_data": rows * 2 + revised_rows + edge_case_rows}, tmp_path
    )
    assert_matches_sql(
        queries.time_window_indicators(spark, data_dir),
        queries.TIME_WINDOW_INDICATORS_SQL,
        data_dir,
    )
    assert clock_frames.time_window_indicators(
        make_df(spark, [], schemas.RAW)
    ).isEmpty()


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_total_returns_matches_single_share_simulation(
    spark, request, tight_limits, folder
):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for symbol, bars in brute_force.deduplicate_bars(
        brute_force.table(data_dir, "provider_bars")
    ).items():
        close_time_by_date = {
            bar[1].astimezone(NEW_YORK).date(): bar[1]
            for bar in bars
            if brute_force.is_price(bar[5])
        }
        date_by_close_time = {time: day for day, time in close_time_by_date.items()}
        shares = 1.0
        cash = 0.0
        prev_close = None
        growth = 1.0
        for _, time, *_, close, _, dividend, split in bars:
            shares *= split if brute_force.is_price(split) else 1
            cash += shares * dividend if brute_force.is_price(dividend) else 0
            if time in date_by_close_time:
                daily_return = prev_close and (shares * close + cash) / prev_close - 1
                growth *= 1 + (daily_return or 0)
                expected.append(
                    (
                        symbol,
                        date_by_close_time[time],
                        close,
                        prev_close and cash,
                        daily_return,
                        growth,
                    )
                )
                shares, cash, prev_close = 1.0, 0.0, close
    assert_same_rows(signals.total_returns(spark, data_dir), expected)
