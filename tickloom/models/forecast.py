"""Forecast each symbol's daily volatility from its preceding trading days.

The model follows Corsi's heterogeneous autoregressive (HAR) model (2009), which combines daily,
weekly and monthly lags. It uses logarithms and medians for robustness, because one bad tick can
inflate a day's volatility a hundredfold.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.frames import array_median, neighbor_values
from tickloom.functions.prices import clip
from tickloom.operators.returns import trading_day_window, realized_volatility

log = logging.getLogger(__name__)

WEEK_DAYS, MONTH_DAYS = 5, 20
# Added before taking logarithms, since a day without a price change has volatility 0.
VOLATILITY_EPSILON = 1e-4
# Clipping bound for the log ratio of a day's volatility to the trailing monthly median.
DEVIATION_LIMIT = 1.0


@dataclass(frozen=True)
class ForecastMetrics:
    rows_judged: int
    mean_absolute_error: float | None
    error_of_repeating: float | None


def _clipped_log_ratio(volatility: Column) -> Column:
    return clip(
        F.ln((volatility + VOLATILITY_EPSILON) / (F.col("usual") + VOLATILITY_EPSILON)),
        DEVIATION_LIMIT,
    )


def build_volatility_examples(bars_df: DataFrame) -> DataFrame:
    """Build one example per symbol and day that has a realized volatility and at least five earlier ones.

    The features in ``signals`` are computed from earlier days only.
    """
    daily_df = (
        realized_volatility(bars_df)
        .where(F.col("return_count") > 0)
        .select(
            "symbol",
            "session_date",
            F.col("realized_volatility").alias("actual_volatility"),
        )
    )
    trailing_month = neighbor_values(
        trading_day_window(), "actual_volatility", before=MONTH_DAYS, after=-1
    )
    history_df = daily_df.withColumn("month", trailing_month).withColumn(
        "week", F.slice("month", -WEEK_DAYS, WEEK_DAYS)
    )
    eligible_df = history_df.where(F.get("week", 0).isNotNull()).withColumns(
        {
            "usual": array_median(F.col("month")),
            "previous_volatility": F.get("week", WEEK_DAYS - 1),
        }
    )
    lag_features = (
        _clipped_log_ratio(F.get("week", WEEK_DAYS - lag)) for lag in (1, 2)
    )
    features = F.array(*lag_features, _clipped_log_ratio(array_median(F.col("week"))))
    return eligible_df.withColumn("signals", features).drop("month", "week")


def train_volatility_forecast(
    examples_df: DataFrame, cutoff_date: date, model_path: str
) -> None:
    """Train on the examples before ``cutoff_date`` and save the model to ``model_path``, which must not exist."""
    history_df = examples_df.where(F.col("session_date") < cutoff_date)
    labelled_df = history_df.select(
        _clipped_log_ratio(F.col("actual_volatility")).alias("label"), "signals"
    )
    # Add an all-zero example as a prior, so that with no training data the model predicts the monthly median.
    prior_df = examples_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(0.0), F.array_repeat(F.lit(0.0), 3)
    )
    training_df = labelled_df.union(prior_df).withColumn(
        "features", array_to_vector("signals")
    )
    LinearRegression(regParam=0.01, solver="normal").fit(training_df).save(model_path)


def forecast_volatility(examples_df: DataFrame, model_path: str) -> DataFrame:
    """Apply the saved model and return ``forecast_volatility`` alongside the actual and previous values."""
    predictions_df = LinearRegressionModel.load(model_path).transform(
        examples_df.withColumn("features", array_to_vector("signals"))
    )
    forecast = F.greatest(
        (F.col("usual") + VOLATILITY_EPSILON) * F.exp("prediction")
        - VOLATILITY_EPSILON,
        F.lit(0.0),
    )
    return predictions_df.select(
        "symbol",
        "session_date",
        "actual_volatility",
        "previous_volatility",
        forecast.alias("forecast_volatility"),
    )


def evaluate_forecasts(forecasts_df: DataFrame) -> ForecastMetrics:
    """Compute the mean absolute error of the forecasts and of a naive baseline that repeats the previous day."""
    errors = (
        F.avg(F.abs(F.col(prediction_column) - F.col("actual_volatility")))
        for prediction_column in ("forecast_volatility", "previous_volatility")
    )
    metrics = ForecastMetrics(*forecasts_df.agg(F.count("*"), *errors).first())
    log.info("%s", metrics)
    return metrics
