"""Test models against brute-force references, holdout data, and patterns injected into synthetic prices."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force, invented
from tests.comparing import assert_matches_sql, assert_same_rows, at, collect_rows
from tests.invented import bars_from_closes, make_df, make_raw_row
from tickloom import schemas
from tickloom.functions.times import parse_event_time
from tickloom.models import (
    ConvergenceError,
    anomalies,
    clusters,
    factors,
    forecast,
    garch,
    neighbours,
    next_move,
    regimes,
    risk,
)
from tickloom.operators import correlation
from tickloom.operators.universe import get_list_members
from tickloom.queries import market, models
from tickloom.sources.datasets import load
from tickloom.sources.versioned import read_table


def return_matrix(
    bars: list[tuple], moving_only: bool = True
) -> tuple[list[str], np.ndarray]:
    returns = {
        symbol: by_day
        for symbol, by_day in brute_force.daily_returns(bars).items()
        if len(by_day) >= 20 and (any(by_day.values()) or not moving_only)
    }
    dates = sorted(set().union(*returns.values()))
    return list(returns), np.clip(
        [[by_day.get(day, 0.0) for day in dates] for by_day in returns.values()],
        -0.2,
        0.2,
    )


def directions(bars: list[tuple]) -> tuple[list[str], np.ndarray]:
    symbols, matrix = return_matrix(bars)
    return symbols, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def sample_directions(large_sample_dir) -> tuple[list[str], np.ndarray]:
    return directions(brute_force.table(large_sample_dir, "provider_bars"))


def test_factors_match_singular_vectors(spark, odd_dir, tmp_path):
    symbols, matrix = return_matrix(
        brute_force.table(odd_dir, "provider_bars"), moving_only=False
    )
    _, singular_values, components = np.linalg.svd(matrix)
    components = [
        component * np.sign(max(component, key=abs)) for component in components[:3]
    ]
    expected = [
        (
            symbol,
            i + 1,
            float(row @ component),
            float(singular_values[i] ** 2 / (matrix**2).sum()),
        )
        for symbol, row in zip(symbols, matrix, strict=True)
        for i, component in enumerate(components)
    ]
    assert_same_rows(
        factors.fit_market_factors(
            load(spark, odd_dir, "provider_bars"), str(tmp_path)
        ),
        expected,
    )
    stored = (
        read_table(spark, str(tmp_path)).orderBy("factor_no", "session_date").collect()
    )
    assert [row.value for row in stored] == pytest.approx(np.ravel(components))


@pytest.fixture(scope="module")
def wide_market() -> list[tuple]:
    """Return bars for 6,000 symbols, each weakly correlated with one of twelve sectors."""
    rng = np.random.default_rng(4)
    log_returns = rng.normal(0, 0.01, (12, 22, 1))[
        rng.integers(12, size=6000)
    ] + rng.normal(0, 0.015, (6000, 22, 1))
    return bars_from_closes(
        {
            f"S{i:04d}": np.exp(series.cumsum(axis=0))
            for i, series in enumerate(log_returns)
        }
    )


def test_clusters_on_sample_data(spark, large_sample_dir, sample_directions):
    assert_good_clusters(
        collect_rows(models.symbol_clusters(spark, large_sample_dir)),
        *sample_directions,
    )


def test_clusters_and_neighbours_with_many_symbols(spark, wide_market, tmp_path):
    bars_df = make_df(spark, wide_market, schemas.PROVIDER_BARS)
    expected = directions(wide_market)
    assert_good_clusters(
        collect_rows(clusters.cluster_symbols(bars_df, str(tmp_path))), *expected
    )
    assert_good_peers(
        collect_rows(neighbours.approx_similar_symbols(bars_df)), *expected
    )
    with pytest.raises(ConvergenceError):
        clusters.cluster_symbols(bars_df, str(tmp_path), starts=1, max_steps=2)


def assert_good_clusters(
    rows: list[tuple], symbols: list[str], points: np.ndarray
) -> None:
    """Assert that the clusters have converged, with inertia within 5% of the best of ten reference k-means runs."""
    actual = {row[0]: row[1:] for row in rows}
    assert sorted(actual) == symbols

    def squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = [
            points[labels == i].mean(axis=0) if i in labels else points[0] + 9
            for i in range(8)
        ]
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    labels = np.array([actual[symbol][0] for symbol in symbols])
    assigned_distances = squared_distances(labels)[np.arange(len(points)), labels]
    assert [actual[symbol][1] for symbol in symbols] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert (squared_distances(labels).argmin(axis=1) == labels).mean() >= 0.95
    for seed in range(10):
        reference_labels = (
            points @ np.random.default_rng(seed).choice(points, 8, replace=False).T
        ).argmax(axis=1)
        while not np.array_equal(
            reference_labels,
            new_labels := squared_distances(reference_labels).argmin(axis=1),
        ):
            reference_labels = new_labels
        assert (
            assigned_distances.sum()
            <= 1.05 * squared_distances(reference_labels).min(axis=1).sum()
        )


def assert_good_peers(
    actual: list[tuple], symbols: list[str], points: np.ndarray
) -> None:
    symbol_index = {symbol: i for i, symbol in enumerate(symbols)}
    similarity = points @ points.T
    np.fill_diagonal(similarity, -9)
    peers = brute_force.group_rows(sorted(actual))
    hits = 0
    assert list(peers) == symbols
    for symbol, rows in peers.items():
        scores = similarity[symbol_index[symbol]]
        assert [row[1] for row in rows] == [1, 2, 3, 4, 5] and len(
            {row[2] for row in rows}
        ) == 5
        assert rows == sorted(rows, key=lambda row: (-row[3], row[2]))
        assert [row[3] for row in rows] == pytest.approx(
            [scores[symbol_index[row[2]]] for row in rows], abs=1e-9
        )
        hits += sum(row[3] >= np.sort(scores)[-5] - 1e-9 for row in rows)
    assert hits >= 0.85 * len(actual)


def test_similar_symbols_on_sample_data(spark, large_sample_dir, sample_directions):
    assert_good_peers(
        collect_rows(models.approx_similar_symbols(spark, large_sample_dir)),
        *sample_directions,
    )


def test_similar_symbols_with_duplicate_series_and_split_cells(spark):
    log_returns = np.random.default_rng(2).normal(0, 0.02, (900, 25, 1))
    log_returns[:300] = log_returns[0]
    bars = bars_from_closes(
        {
            f"S{i:03d}": np.exp(series.cumsum(axis=0))
            for i, series in enumerate(log_returns)
        }
    )
    actual_df = neighbours.approx_similar_symbols(
        make_df(spark, bars, schemas.PROVIDER_BARS), tile_symbols=40
    )
    assert_good_peers(collect_rows(actual_df), *directions(bars))


def test_correlations_are_independent_of_block_size(spark, odd_dir):
    members_df = get_list_members(load(spark, odd_dir, "symbol_lines"))
    bars_df = load(spark, odd_dir, "provider_bars")
    assert_matches_sql(
        correlation.return_correlations(members_df, bars_df, block_symbols=2),
        market.RETURN_CORRELATIONS_SQL,
        odd_dir,
    )


def test_comovement_groups_are_transitive_across_lists(spark, tmp_path):
    angles = np.arange(12)[:, None] * 0.5
    waves = np.cos(angles) * np.sin(np.arange(30)) + np.sin(angles) * np.cos(
        np.arange(30)
    )
    names = random.Random(4).sample([f"S{i:02d}" for i in range(12)], 12)
    bars = bars_from_closes(
        {
            name: np.exp(wave.cumsum() / 100)[:, None]
            for name, wave in zip(names, waves, strict=True)
        }
    )
    lines = [
        (2 * i + offset, f"list{i}", names[i + offset])
        for i in range(11)
        for offset in (0, 1)
    ]
    data_dir = invented.write(
        {"provider_bars": bars, "symbol_lines": [*lines, (99, "list0", "ALONE")]},
        tmp_path,
    )
    assert_same_rows(
        market.comovement_groups(spark, data_dir),
        [*((name, "S00", 12) for name in names), ("ALONE", "ALONE", 1)],
    )


@pytest.mark.parametrize("block_symbols", [700, 2048])
def test_comovement_groups_keep_all_edges_with_skewed_list_sizes(spark, block_symbols):
    rng = np.random.default_rng(6)
    log_returns = rng.normal(0, 0.01, (3600, 41, 1))
    log_returns[:600] += rng.normal(0, 0.03, (41, 1))
    bars = bars_from_closes(
        {
            f"S{i:04d}": np.exp(series.cumsum(axis=0))
            for i, series in enumerate(log_returns)
        }
    )
    list_ids = np.maximum(np.arange(3600) // 100, 11)
    member_rows = [(str(list_id), f"S{i:04d}") for i, list_id in enumerate(list_ids)]
    members_df = make_df(spark, member_rows, "list_name string, symbol string")
    actual_df = correlation.comovement_groups(
        members_df, make_df(spark, bars, schemas.PROVIDER_BARS), 0.5, block_symbols
    )

    adjacency = (np.corrcoef(np.expm1(log_returns[:, 1:, 0])) >= 0.5) & (
        list_ids[:, None] == list_ids
    )
    labels = np.arange(3600)
    while not np.array_equal(
        labels, new_labels := np.where(adjacency, labels, 3600).min(axis=1)
    ):
        labels = new_labels
    sizes = np.bincount(labels)
    assert_same_rows(
        actual_df,
        [
            (f"S{i:04d}", f"S{label:04d}", sizes[label])
            for i, label in enumerate(labels)
        ],
    )


def test_garch_matches_grid_search_with_split_series(spark, tight_limits):
    rng, variance, returns = np.random.default_rng(6), 1e-6, []
    for _ in range(1600):
        returns.append(rng.normal(0, math.sqrt(variance)))
        variance = 5e-8 + 0.15 * returns[-1] ** 2 + 0.8 * variance
    prices = np.exp(np.cumsum(returns))
    closes = {
        "LONG": prices.reshape(8, 200),
        "SHORT": prices[None, :150],
        "FEW": prices[None, :100],
        "FLAT": np.ones((1, 150)),
    }
    bars = bars_from_closes(closes)

    def evaluate_params(
        squared_returns: list[float], alpha: float, beta: float
    ) -> tuple:
        long_run_variance = variance = sum(squared_returns) / len(squared_returns)
        log_likelihood = 0.0
        for squared_return in squared_returns:
            log_likelihood -= 0.5 * (math.log(variance) + squared_return / variance)
            variance = (
                long_run_variance * (1 - alpha - beta)
                + alpha * squared_return
                + beta * variance
            )
        return alpha, beta, log_likelihood, math.sqrt(variance)

    expected = []
    for symbol in ("LONG", "SHORT"):
        squared_returns = [
            math.log(ratio) ** 2
            for ratio in brute_force.intraday_close_ratios(bars)[symbol]
        ]
        fits = (
            evaluate_params(squared_returns, alpha / 20, beta / 20)
            for alpha in range(20)
            for beta in range(20 - alpha)
        )
        expected.append(
            (symbol, len(squared_returns), *max(fits, key=lambda fit: fit[2]))
        )
    assert_same_rows(
        garch.fit_garch_volatility(make_df(spark, bars, schemas.PROVIDER_BARS)),
        expected,
    )


def area_under_roc(scores: list[float], labels: list[bool]) -> float:
    pos = np.array(scores)[labels]
    neg = np.sort(np.array(scores)[~np.array(labels)])
    return (
        (np.searchsorted(neg, pos, "left") + np.searchsorted(neg, pos, "right")).mean()
        / 2
        / len(neg)
    )


def test_next_move_classifier_is_no_worse_than_reversal_baseline(spark, sample_dir):
    holdout = {}
    for symbol, points in brute_force.latest_closes_by_symbol(
        brute_force.table(sample_dir, "raw_stock_data")
    ).items():
        for index, (time, close) in enumerate(points):
            next_close = points[min(index + 1, len(points) - 1)][1]
            if index >= 19 and time >= models.HOLDOUT_START:
                holdout[symbol, time] = (
                    None if next_close == close else next_close > close,
                    points[index - 1][1] / close,
                )
    scored_df = models.next_move_classifier(spark, sample_dir)
    actual = collect_rows(scored_df)
    assert_same_rows(
        [row[:3] for row in actual],
        [(*key, went_up) for key, (went_up, _) in holdout.items()],
    )

    labelled_rows = [row for row in actual if row[2] is not None]
    labels = [row[2] for row in labelled_rows]
    auc = next_move.evaluate_next_move(scored_df).area_under_roc
    assert auc == pytest.approx(
        area_under_roc([row[3] for row in labelled_rows], labels), abs=0.005
    )
    assert (
        auc
        >= area_under_roc([holdout[row[:2]][1] for row in labelled_rows], labels) - 0.02
    )
    assert np.mean([(row[3] - row[2]) ** 2 for row in labelled_rows]) <= 0.25


def test_volatility_forecast_beats_previous_day_baseline(spark, sample_dir):
    expected = []
    for symbol, bars in brute_force.deduplicate_bars(
        brute_force.table(sample_dir, "provider_bars")
    ).items():
        bars_by_day = brute_force.group_rows(
            bars, key=lambda bar: bar[1].astimezone(invented.NEW_YORK).date()
        )
        ratios_by_day = {
            day: brute_force.intraday_close_ratios(rows).get(symbol)
            for day, rows in bars_by_day.items()
        }
        volatilities = [
            (day, math.hypot(*map(math.log, ratios)))
            for day, ratios in ratios_by_day.items()
            if ratios
        ]
        pairs = zip(volatilities[5:], volatilities[4:], strict=False)
        expected += [
            (symbol, *curr, prev[1])
            for curr, prev in pairs
            if curr[0] >= models.HOLDOUT_START.date()
        ]
    forecasts_df = models.volatility_forecast(spark, sample_dir)
    assert_same_rows(forecasts_df.drop("forecast_volatility"), expected)
    assert all(
        0 <= row.forecast_volatility < math.inf for row in forecasts_df.collect()
    )
    metrics = forecast.evaluate_forecasts(forecasts_df)
    assert (
        metrics.rows_judged >= 200
        and metrics.mean_absolute_error < metrics.error_of_repeating
    )


def test_features_have_no_lookahead_bias(spark, odd_dir):
    cutoff = at("2024-03-15 13:40")
    bars_df = load(spark, odd_dir, "provider_bars")
    raw_df = load(spark, odd_dir, "raw_stock_data")

    def perturb_close(time_col):
        return F.when(
            time_col >= cutoff, F.col("close_price") * (1 + F.abs(F.hash("volume") % 3))
        ).otherwise(F.col("close_price"))

    def get_daily_features(prices_df):
        examples_df = forecast.build_volatility_examples(prices_df).where(
            F.col("session_date") <= cutoff.date()
        )
        return sorted(collect_rows(examples_df.drop("actual_volatility")))

    def get_move_features(prices_df):
        examples_df = next_move.build_next_move_examples(prices_df).where(
            F.col("event_time") < cutoff
        )
        return sorted(
            collect_rows(examples_df.select("symbol", "event_time", "signals"))
        )

    assert (
        get_daily_features(bars_df)
        == get_daily_features(
            bars_df.withColumn("close_price", perturb_close(F.col("bar_time")))
        )
        != []
    )
    event_time = parse_event_time(F.col("record_time"))
    assert (
        get_move_features(raw_df)
        == get_move_features(
            raw_df.withColumn("close_price", perturb_close(event_time))
        )
        != []
    )


def test_injected_anomalies_rank_first_for_review(spark, tight_limits):
    rng, rows = random.Random(8), []
    for symbol, sigma, base_volume in (("CALM", 0.002, 100), ("WILD", 0.04, 10**6)):
        for minute in range(200):
            close = 50 * math.exp(rng.gauss(0, sigma))
            row = make_raw_row(symbol, minute, close)
            rows.append(
                (
                    *row[:3],
                    close * (1 + sigma),
                    close * (1 - sigma),
                    close,
                    int(base_volume * rng.uniform(0.5, 2)),
                    row[7],
                )
            )
    injected = {
        "move": (*rows[50][:2], 55.0, 55.1, 54.9, 55.0, *rows[50][6:]),
        "range": (*rows[90][:3], 54.0, *rows[90][4:]),
        "volume": (*rows[130][:6], 10**6, rows[130][7]),
        "invalid_move": ("WILD", "oops", *rows[250][2:]),
    }
    scored_df = anomalies.score_quote_anomalies(
        make_df(spark, [*rows, *injected.values(), *rows[:3]], schemas.RAW)
    )
    ranked = scored_df.orderBy("review_rank").collect()
    assert [row.review_rank for row in ranked] == list(range(1, 405))
    assert sum(row.copies for row in ranked) == 407
    assert {row.main_cause: tuple(row[:7]) for row in ranked[:4]} == {
        cause: row[:7] for cause, row in injected.items()
    }


def test_detects_turbulent_regime_regardless_of_baseline_volatility(spark, tmp_path):
    rng = np.random.default_rng(9)
    is_turbulent = (np.arange(40) // 8) % 3 == 1
    scales = np.where(is_turbulent, 2.5, 1.0)[:, None]
    closes = {
        f"S{n}": np.exp(
            (rng.normal(0, 0.0005 * (n + 1), (40, 20)) * scales).cumsum(axis=1)
        )
        for n in range(10)
    }
    bars = bars_from_closes(closes | {"LONE": np.ones((1, 1))})
    labelled = regimes.detect_volatility_regimes(
        make_df(spark, bars, schemas.PROVIDER_BARS), str(tmp_path)
    ).collect()

    assert len(labelled) == 401
    first_day = min(row.session_date for row in labelled)
    is_correct = [
        (row.regime == "turbulent") == is_turbulent[(row.session_date - first_day).days]
        for row in labelled
    ]
    assert np.mean(is_correct) > 0.97
    model = {row.regime: row for row in read_table(spark, str(tmp_path)).collect()}
    assert (
        model["turbulent"].relative_volatility > 2 * model["calm"].relative_volatility
    )
    assert model["calm"].persistence > 0.8


def test_crash_is_turbulent_by_default_and_counted_as_outlier_with_max_move(
    spark, tmp_path
):
    closes = np.exp(np.random.default_rng(3).normal(0, 0.001, (30, 20)).cumsum(axis=1))
    closes[12, 10:] /= 2
    bars_df = make_df(spark, bars_from_closes({"A": closes}), schemas.PROVIDER_BARS)
    unfiltered, filtered = (
        regimes.detect_volatility_regimes(bars_df, str(tmp_path), **options)
        .orderBy("session_date")
        .collect()
        for options in ({}, {"max_move": 1.5})
    )
    assert (
        unfiltered[12].regime == "turbulent"
        and unfiltered[12].volatility > 0.69 > 0.01 > filtered[12].volatility
    )
    assert [row.outsized_moves for row in filtered] == [day == 12 for day in range(30)]
    with pytest.raises(ConvergenceError):
        regimes.detect_volatility_regimes(bars_df, str(tmp_path), max_steps=1)


def test_value_at_risk_is_calibrated_and_independent_of_block_size(spark, odd_dir):
    members_df = get_list_members(load(spark, odd_dir, "symbol_lines"))
    bars_df = load(spark, odd_dir, "provider_bars")
    actual = collect_rows(risk.value_at_risk(members_df, bars_df))
    assert_same_rows(risk.value_at_risk(members_df, bars_df, block_holdings=2), actual)
    returns = brute_force.daily_returns(brute_force.table(odd_dir, "provider_bars"))
    assert len(actual) == 2
    for list_name, num_holdings, *estimates in actual:
        holdings = [
            returns[sym]
            for name, sym in collect_rows(members_df)
            if name == list_name and len(returns.get(sym, ())) >= 20
        ]
        growth = 1 + np.clip(
            [
                [by_day.get(day, 0.0) for by_day in holdings]
                for day in set().union(*holdings)
            ],
            -0.2,
            0.2,
        )
        sampled_days = np.random.default_rng(5).integers(
            len(growth), size=(10, 300_000)
        )
        losses = 1 - growth[sampled_days].prod(axis=0).mean(axis=1)
        assert num_holdings == len(holdings)
        assert [(losses > estimate).mean() for estimate in estimates] == pytest.approx(
            [0.05, 0.01], rel=0.12
        )
