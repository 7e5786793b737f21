"""Tests that sketches stay within their error bounds and sigma clipping matches a reference implementation."""

import math
import statistics
from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows
from tests.invented import bars_from_closes, make_df
from tickloom import schemas
from tickloom.operators import sketches
from tickloom.operators.clipping import clipped_return_stats
from tickloom.operators.returns import TAIL_QUANTILES
from tickloom.queries import quality, signals
from tickloom.sources.datasets import load


@pytest.fixture(scope="module")
def days(large_sample_dir) -> dict:
    raw_rows = brute_force.table(large_sample_dir, "raw_stock_data")
    return dict(
        sorted(brute_force.group_rows(raw_rows, key=lambda row: row[7].date()).items())
    )


def test_approx_distinct_bars_is_within_five_percent_and_ignores_duplicates(
    spark, large_sample_dir, days
):
    actual = sorted(collect_rows(quality.approx_distinct_bars(spark, large_sample_dir)))
    cumulative_keys = set()
    for (day, rows), estimate in zip(days.items(), actual, strict=True):
        bar_keys = {row[:2] for row in rows if None not in row[:2]}
        cumulative_keys |= bar_keys
        assert estimate == (
            day,
            len(rows),
            pytest.approx(len(bar_keys), rel=0.05),
            pytest.approx(len(cumulative_keys), rel=0.05),
        )

    raw_df = load(spark, large_sample_dir, "raw_stock_data")
    doubled_estimates_df = sketches.estimate_distinct_bars_by_day(
        sketches.build_daily_bar_sketches(raw_df.union(raw_df).repartition(3))
    )
    assert_same_rows(
        doubled_estimates_df,
        [(day, 2 * count, *estimates) for day, count, *estimates in actual],
    )


@pytest.mark.parametrize("counters", [sketches.TRACKED_SYMBOLS, 200])
def test_approx_heavy_symbols_finds_heavy_hitters_and_excludes_rare_symbols(
    spark, large_sample_dir, days, monkeypatch, counters
):
    monkeypatch.setattr(sketches, "TRACKED_SYMBOLS", counters)
    actual_by_day = brute_force.group_rows(
        collect_rows(quality.approx_heavy_symbols(spark, large_sample_dir))
    )
    for day, rows in days.items():
        counts = Counter(row[0] for row in rows if row[0] is not None)
        total = counts.total()
        assert {
            symbol for symbol, count in counts.items() if count >= 0.02 * total
        } <= {row[1] for row in actual_by_day[day]}
        for _, symbol, day_rows, estimate in actual_by_day[day]:
            assert (
                day_rows == total
                and counts[symbol] >= 0.01 * total
                and abs(estimate - counts[symbol]) <= 0.01 * total
            )


def test_approx_return_quantiles_rank_error_is_within_half_a_percent(
    spark, large_sample_dir
):
    ratios_by_symbol = brute_force.intraday_close_ratios(
        brute_force.table(large_sample_dir, "provider_bars")
    )
    actual = collect_rows(signals.approx_return_quantiles(spark, large_sample_dir))
    assert {row[:2] for row in actual} == {
        (symbol, len(ratios)) for symbol, ratios in ratios_by_symbol.items()
    }
    for symbol, count, *estimates in actual:
        sorted_returns = sorted(ratio - 1 for ratio in ratios_by_symbol[symbol])
        for quantile, estimate in zip(TAIL_QUANTILES.values(), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert (
                sorted_returns[min_rank - 1] <= estimate <= sorted_returns[max_rank - 1]
            )


def test_sigma_clipping_matches_reference_within_and_across_tasks(
    spark, odd_dir, tight_limits
):
    heavy_tailed = np.exp(
        np.random.default_rng(1).standard_cauchy((2, 200)).cumsum(axis=1) / 1e4
    )
    closes = {
        "LARGE": heavy_tailed,
        "SMALL": heavy_tailed[:1],
        "EVEN": 2.0 ** np.arange(300)[None],
    }
    bars = brute_force.table(odd_dir, "provider_bars") + bars_from_closes(closes)
    expected = []
    for symbol, ratios in brute_force.intraday_close_ratios(bars).items():
        log_returns, iterations = [math.log(ratio) for ratio in ratios], 0
        while len(log_returns) > 1:
            mean, threshold = statistics.mean(log_returns), 4 * statistics.stdev(
                log_returns
            )
            if len(
                inliers := [
                    value for value in log_returns if abs(value - mean) <= threshold
                ]
            ) == len(log_returns):
                break
            log_returns, iterations = inliers, iterations + 1
        stddev = statistics.stdev(log_returns) if len(log_returns) > 1 else None
        expected.append(
            (
                symbol,
                len(ratios),
                len(log_returns),
                iterations,
                statistics.mean(log_returns),
                stddev,
            )
        )
    assert all(row[3] > 2 for row in expected if row[0] in ("LARGE", "SMALL"))
    assert_same_rows(
        clipped_return_stats(make_df(spark, bars, schemas.PROVIDER_BARS)),
        expected,
        tolerance=1e-12,
    )
