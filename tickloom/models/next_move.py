"""Predict the probability that a symbol's next close is higher, using logistic regression on its indicators."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.frames import LONG_WINDOW_ROWS, standard_indicators
from tickloom.functions.prices import log_return
from tickloom.operators.quotes import build_close_series

log = logging.getLogger(__name__)

# Feature scales: typical magnitudes of a small, a moderate and an extreme close-to-close log return.
QUIET, LIVELY, EXTREME = 0.0005, 0.005, 0.05
# L2 regularization strength. The next move is nearly random, so coefficients are shrunk toward zero.
SHRINKAGE = 0.02


@dataclass(frozen=True)
class ClassifierMetrics:
    rows_judged: int
    area_under_roc: float | None
    mean_squared_error: float | None


def _feature_columns() -> list[Column]:
    """Return point-in-time features, each bounded to [-1, 1] so that a bad tick cannot dominate."""
    close = F.col("close_price")
    last_return = log_return(close, F.col("previous"))
    prev_return = log_return(F.col("previous"), F.col("before_that"))
    return [
        F.signum(last_return),
        *(F.tanh(last_return / scale) for scale in (QUIET, LIVELY, EXTREME)),
        F.tanh(prev_return / LIVELY),
        F.tanh(log_return(close, F.col("sma_5")) / LIVELY),
        F.tanh(log_return(close, F.col("sma_20")) / LIVELY),
        F.coalesce(
            F.tanh(F.try_divide(close - F.col("sma_5"), "volatility")), F.lit(0.0)
        ),
    ]


def build_next_move_examples(raw_quotes: DataFrame) -> DataFrame:
    """Return the features (``signals``), label and next close time for each close with a full 20-row window."""

    def window_columns(window: WindowSpec) -> dict[str, Column]:
        return standard_indicators(window) | {
            "position": F.row_number().over(window),
            "previous": F.lag("close_price").over(window),
            "before_that": F.lag("close_price", 2).over(window),
            "next_close": F.lead("close_price").over(window),
            "next_time": F.lead("event_time").over(window),
        }

    windowed = (
        build_close_series(raw_quotes)
        .with_frames(window_columns, before=LONG_WINDOW_ROWS, after=1)
        .rows()
    )
    close = F.col("close_price")
    next_close = F.col("next_close")
    return windowed.where(F.col("position") >= LONG_WINDOW_ROWS).select(
        "symbol",
        "event_time",
        "next_time",
        F.when(next_close != close, next_close > close).alias("went_up"),
        F.array(*_feature_columns()).alias("signals"),
    )


def train_next_move(
    examples: DataFrame, cutoff_time: datetime, model_path: str
) -> None:
    """Train on examples whose label was known before ``cutoff_time``, and save the model to a new path."""
    eligible = examples.where(
        (F.col("next_time") < cutoff_time) & F.col("went_up").isNotNull()
    )
    labelled = eligible.select(
        F.col("went_up").cast("double").alias("label"), "signals"
    )
    # Add one all-zero example per class so that the model predicts 0.5 when there is no training data.
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double"), F.array_repeat(F.lit(0.0), len(_feature_columns()))
    )
    training = labelled.union(prior).withColumn("features", array_to_vector("signals"))
    LogisticRegression(regParam=SHRINKAGE, tol=1e-5).fit(training).save(model_path)


def score_next_move(examples: DataFrame, model_path: str) -> DataFrame:
    """Score examples with the saved model, returning the predicted probability as ``p_up``."""
    scored = LogisticRegressionModel.load(model_path).transform(
        examples.withColumn("features", array_to_vector("signals"))
    )
    return scored.select(
        "symbol",
        "event_time",
        "went_up",
        vector_to_array("probability")[1].alias("p_up"),
    )


def evaluate_next_move(scored: DataFrame) -> ClassifierMetrics:
    """Compute the ROC AUC and mean squared error of ``p_up``. Always predicting 0.5 scores 0.5 and 0.25."""
    labelled = scored.where(F.col("went_up").isNotNull()).select(
        F.col("went_up").cast("double").alias("label"), "p_up"
    )
    count, mse = labelled.agg(
        F.count("*"), F.avg((F.col("p_up") - F.col("label")) ** 2)
    ).first()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="p_up").evaluate(labelled)
        if count
        else None
    )
    metrics = ClassifierMetrics(count, auc, mse)
    log.info("%s", metrics)
    return metrics
