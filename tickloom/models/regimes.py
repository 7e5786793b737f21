"""Classify trading days as calm or turbulent with a two-state hidden Markov model shared by all symbols.

Each observation (``levels``) is the log ratio of a day's volatility to the symbol's median, which
makes stocks comparable across price and volatility ranges. States tend to persist, so a day's label
also reflects neighbouring days, and a day with too few bars to measure still gets one. The model is
fitted with Baum-Welch (Rabiner, 1989), using one distributed pass over the symbols per iteration.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.frames import array_median
from tickloom.functions.prices import clip, log_return
from tickloom.models import ConvergenceError
from tickloom.operators.matrices import flatten_array_column, sum_over_batches
from tickloom.operators.returns import with_previous_intraday_close
from tickloom.sources.scratch import materialize
from tickloom.sources.versioned import replace_table

STATES = ("calm", "turbulent")
LEVEL_LIMIT = 1.0
# The fit has converged when an iteration improves the log-likelihood per day by less than this.
CONVERGENCE_TOLERANCE = 1e-3

_RESULT_SCHEMA = "symbol string, session_date date, volatility double, outsized_moves bigint, p_turbulent double"


@dataclass(frozen=True)
class RegimeModel:
    """HMM parameters: initial probabilities, transition matrix and emission means, with the calm state first.

    The states share one variance, so a higher observation always favours the turbulent state.
    """

    start: np.ndarray
    transitions: np.ndarray
    means: np.ndarray
    variance: float

    def smooth(
        self, observations: np.ndarray, day_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Run forward-backward on each row; return state posteriors, expected transition counts and log-likelihood."""
        density = np.exp(
            -((observations[..., None] - self.means) ** 2) / (2 * self.variance)
        )
        density = np.nan_to_num(
            density / math.sqrt(2 * math.pi * self.variance), nan=1.0
        )
        forward = np.empty_like(density)
        scale = np.empty(observations.shape)
        for day in range(observations.shape[1]):
            joint = (
                forward[:, day - 1] @ self.transitions if day else self.start
            ) * density[:, day]
            scale[:, day] = joint.sum(axis=1)
            forward[:, day] = joint / scale[:, day, None]
        backward = np.ones_like(density)
        transition_counts = np.zeros_like(self.transitions)
        for day in range(observations.shape[1] - 1, 0, -1):
            weighted = density[:, day] * backward[:, day] / scale[:, day, None]
            backward[:, day - 1] = weighted @ self.transitions.T
            transition_counts += self.transitions * (
                forward[day_mask[:, day], day - 1].T @ weighted[day_mask[:, day]]
            )
        return forward * backward, transition_counts, np.log(scale).sum()


_INITIAL_MODEL = RegimeModel(
    np.array([0.7, 0.3]), np.array([[0.9, 0.1], [0.2, 0.8]]), np.array([-0.1, 0.4]), 0.1
)


def detect_volatility_regimes(
    bars: DataFrame, model_table: str, max_move: float = math.inf, max_steps: int = 1000
) -> DataFrame:
    """Label each symbol's trading days with a ``regime`` and write the fitted model to ``model_table``.

    All returns are included by default, so both a crash and a misplaced decimal point count as turbulent.
    Price changes by a factor beyond ``max_move`` are excluded as data errors and counted in ``outsized_moves``.
    Raises ``ConvergenceError`` if the fit has not converged after ``max_steps`` iterations.
    """
    sequences = materialize(_build_sequences(bars, max_move))
    model = _fit_hmm(sequences, max_steps)
    summary = [
        (
            name,
            float(math.exp(model.means[state])),
            float(model.transitions[state, state]),
        )
        for state, name in enumerate(STATES)
    ]
    schema = "regime string, relative_volatility double, persistence double"
    replace_table(
        bars.sparkSession.createDataFrame(summary, schema).coalesce(1), model_table
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            observations, day_mask = _padded(batch)
            yield pa.record_batch(
                {
                    "symbol": batch["symbol"].take(np.nonzero(day_mask)[0]),
                    "session_date": pc.list_flatten(batch["session_date"]),
                    "volatility": pc.list_flatten(batch["volatility"]),
                    "outsized_moves": pc.list_flatten(batch["outsized_moves"]),
                    "p_turbulent": np.clip(
                        model.smooth(observations, day_mask)[0][day_mask][:, 1],
                        0.0,
                        1.0,
                    ),
                }
            )

    regime = F.when(F.col("p_turbulent") > 0.5, STATES[1]).otherwise(STATES[0])
    return sequences.mapInArrow(score_batches, _RESULT_SCHEMA).withColumn(
        "regime", regime
    )


def _build_sequences(bars: DataFrame, max_move: float) -> DataFrame:
    """Return one row per symbol with arrays of its trading days, volatilities and observations (``levels``)."""
    bar_return = log_return(F.col("close_price"), F.col("previous_close"))
    is_outlier = F.abs(bar_return) > math.log(max_move)
    daily = (
        with_previous_intraday_close(bars)
        .groupBy("symbol", "session_date")
        .agg(
            F.sqrt(F.sum(F.when(~is_outlier, bar_return * bar_return))).alias(
                "volatility"
            ),
            F.count_if(is_outlier).alias("outsized_moves"),
        )
    )
    per_symbol = daily.groupBy("symbol").agg(
        F.sort_array(
            F.collect_list(F.struct("session_date", "volatility", "outsized_moves"))
        ).alias("days")
    )
    sequences = per_symbol.select(
        "symbol", "days.session_date", "days.volatility", "days.outsized_moves"
    ).withColumn(
        "usual",
        F.explode(
            F.array(array_median(F.filter("volatility", lambda value: value > 0)))
        ),
    )
    # The epsilon avoids ln(0), so a day with no price change is clipped to the lower (calm) bound.
    observations = F.transform(
        "volatility",
        lambda value: clip(F.ln(value / F.col("usual") + 1e-9), LEVEL_LIMIT),
    )
    return sequences.withColumn("levels", observations).drop("usual")


def _padded(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the observation matrix, with NaN for missing values and padding, and a mask of non-padding cells."""
    lengths = pc.list_value_length(batch["levels"]).to_numpy()
    day_mask = np.arange(lengths.max()) < lengths[:, None]
    observations = np.full(day_mask.shape, np.nan)
    observations[day_mask] = flatten_array_column(batch, "levels")
    return observations, day_mask


def _fit_hmm(sequences: DataFrame, max_steps: int) -> RegimeModel:
    model = _INITIAL_MODEL
    prev_log_likelihood = -math.inf
    for _ in range(max_steps):
        model, log_likelihood = _baum_welch_step(sequences, model)
        if log_likelihood - prev_log_likelihood < CONVERGENCE_TOLERANCE:
            return model
        prev_log_likelihood = log_likelihood
    raise ConvergenceError(f"the regimes still improve after {max_steps} steps")


def _baum_welch_step(
    sequences: DataFrame, model: RegimeModel
) -> tuple[RegimeModel, float]:
    """Run one Baum-Welch iteration; return the updated model and the input model's log-likelihood per observed day."""

    def compute_sufficient_stats(batch: pa.RecordBatch) -> np.ndarray:
        observations, day_mask = _padded(batch)
        posteriors, transition_counts, log_likelihood = model.smooth(
            observations, day_mask
        )
        is_observed = ~np.isnan(observations)
        moments = [
            observations[is_observed] ** power @ posteriors[is_observed]
            for power in range(3)
        ]
        return np.vstack(
            [
                posteriors[:, 0].sum(axis=0),
                transition_counts,
                *moments,
                [log_likelihood, 0.0],
            ]
        )

    totals = sum_over_batches(sequences, compute_sufficient_stats, (7, len(STATES)))
    # The initial model acts as one pseudo-observation, which keeps every estimate defined.
    start_counts = totals[0] + _INITIAL_MODEL.start
    transition_counts = totals[1:3] + _INITIAL_MODEL.transitions
    counts = totals[3]
    sums = totals[4]
    sum_sq = totals[5]
    means = (sums + _INITIAL_MODEL.means) / (counts + 1)
    variance = (
        (sum_sq - 2 * means * sums + means**2 * counts).sum() + _INITIAL_MODEL.variance
    ) / (counts.sum() + 1)
    order = np.argsort(means)
    transitions = (transition_counts / transition_counts.sum(axis=1, keepdims=True))[
        np.ix_(order, order)
    ]
    updated = RegimeModel(
        (start_counts / start_counts.sum())[order],
        transitions,
        means[order],
        max(variance, 1e-2),
    )
    return updated, totals[6, 0] / max(counts.sum(), 1.0)
