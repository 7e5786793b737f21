"""Fit a GARCH(1, 1) model to each symbol's bar-to-bar returns (Bollerslev, 1986).

With variance targeting, the conditional variance is the long-run variance plus ``alpha`` times a
sum of past shocks that decay by ``beta``. One recurrence per ``beta`` therefore covers every
``alpha``, and the likelihood of the whole parameter grid is computed in a single pass over the data.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.recurrence import scan
from tickloom.operators.returns import intraday_returns
from tickloom.operators.series import Series
from tickloom.operators.skew import attach
from tickloom.sources.scratch import materialize

MIN_RETURNS = 100
# A shock that has decayed to this weight is below double precision, so a long series can be
# fitted in segments that each replay just enough preceding returns as a warm-up.
NEGLIGIBLE_WEIGHT = 1e-28

_FIT_SCHEMA = "symbol string, alpha double, beta double, log_likelihood double, segment bigint, next_variance double"


def fit_garch_volatility(bars_df: DataFrame, grid_size: int = 20) -> DataFrame:
    """Return each symbol's maximum-likelihood ``alpha`` and ``beta``, and its one-step-ahead volatility.

    The parameters are found by grid search over the multiples of ``1 / grid_size``.
    """
    returns_df = materialize(
        intraday_returns(bars_df).select(
            "symbol", "bar_time", (F.col("log_return") ** 2).alias("square")
        )
    )
    stats_df = returns_df.groupBy("symbol").agg(
        F.count("*").alias("count"), F.avg("square").alias("variance")
    )
    stats_df = materialize(
        stats_df.where((F.col("count") >= MIN_RETURNS) & (F.col("variance") > 0))
    )
    joined_df = attach(returns_df, stats_df.drop("count"), ["symbol"], stored=True)
    warmup_rows = math.ceil(math.log(NEGLIGIBLE_WEIGHT) / math.log(1 - 1 / grid_size))
    segments_df = Series.of(
        joined_df, ["symbol"], ["bar_time"], sizes=stats_df
    ).segments(before=warmup_rows)

    def fit(segment: pa.Table) -> pa.Table:
        return _fit_segment(segment.sort_by("bar_time"), grid_size)

    candidates_df = (
        segments_df.groupBy("symbol", "segment")
        .applyInArrow(fit, _FIT_SCHEMA)
        .groupBy("symbol", "alpha", "beta")
        .agg(
            F.sum("log_likelihood").alias("log_likelihood"),
            F.sqrt(F.max_by("next_variance", F.coalesce("segment", F.lit(0)))).alias(
                "next_volatility"
            ),
        )
    )
    ranking_key = F.struct("log_likelihood", -F.col("alpha"), -F.col("beta"))
    best_df = candidates_df.groupBy("symbol").agg(
        F.max_by(
            F.struct("alpha", "beta", "log_likelihood", "next_volatility"), ranking_key
        ).alias("best")
    )
    return best_df.join(stats_df, "symbol").select(
        "symbol", F.col("count").alias("return_count"), "best.*"
    )


def _fit_segment(segment: pa.Table, grid_size: int) -> pa.Table:
    """Compute each candidate's log-likelihood over a segment, excluding its warm-up rows.

    If the series was not split into segments, only the best candidate is returned.
    """
    variance = segment["variance"][0].as_py()
    scaled_squares = segment["square"].to_numpy() / variance
    warmup_rows = int(segment["is_borrowed"].to_numpy().sum())
    grid = np.arange(grid_size) / grid_size
    shocks = np.append(0.0, scaled_squares - 1)[:, None].repeat(grid_size, axis=1)
    decayed_sums = scan(np.broadcast_to(grid, shocks.shape), shocks)[
        warmup_rows:
    ].T.copy()

    alphas = []
    betas = []
    log_likelihoods = []
    next_variances = []
    for index, beta in enumerate(grid):
        alpha = grid[: grid_size - index]
        variance_ratios = 1 + alpha[:, None] * decayed_sums[index]
        loss = (
            np.log(variance_ratios[:, :-1])
            + scaled_squares[warmup_rows:] / variance_ratios[:, :-1]
        ).sum(axis=1)
        alphas.append(alpha)
        betas.append(np.full_like(alpha, beta))
        log_likelihoods.append(
            -0.5 * (loss + (len(scaled_squares) - warmup_rows) * math.log(variance))
        )
        next_variances.append(variance * variance_ratios[:, -1])

    log_likelihoods = np.concatenate(log_likelihoods)
    first_row_indices = np.zeros(len(log_likelihoods), dtype=int)
    fits = pa.table(
        {
            "symbol": segment["symbol"].take(first_row_indices),
            "alpha": np.concatenate(alphas),
            "beta": np.concatenate(betas),
            "log_likelihood": log_likelihoods,
            "segment": segment["segment"].take(first_row_indices),
            "next_variance": np.concatenate(next_variances),
        }
    )
    if not segment["segment"][0].is_valid:
        return fits.slice(log_likelihoods.argmax(), 1)
    # Segments past the end of a series contain only warm-up rows, so they produce no output.
    return fits if warmup_rows < segment.num_rows else fits.slice(0, 0)
