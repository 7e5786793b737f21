"""Queries that fit a model and apply it."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.models import (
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
from tickloom.operators.universe import get_list_members
from tickloom.sources.datasets import load
from tickloom.sources.scratch import materialize, create_scratch_folder

# Train/test split: predictive models are trained on data before this time and evaluated on the rest.
HOLDOUT_START = datetime(2024, 3, 25, tzinfo=UTC)


def market_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's exposure to the top three common factors in daily returns."""
    return factors.fit_market_factors(
        load(spark, data_dir, "provider_bars"), create_scratch_folder(spark, "factors")
    )


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into eight clusters with similar daily behaviour."""
    return clusters.cluster_symbols(
        load(spark, data_dir, "provider_bars"), create_scratch_folder(spark, "means")
    )


def approx_similar_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five approximate nearest neighbours by daily returns."""
    return neighbours.approx_similar_symbols(load(spark, data_dir, "provider_bars"))


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model for each symbol and forecast the next bar's volatility."""
    return garch.fit_garch_volatility(load(spark, data_dir, "provider_bars"))


def next_move_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier and predict, for each holdout close, the probability that the next close is higher."""
    examples = materialize(
        next_move.build_next_move_examples(load(spark, data_dir, "raw_stock_data"))
    )
    model_path = f"{create_scratch_folder(spark, 'model')}/next_move"
    next_move.train_next_move(examples, HOLDOUT_START, model_path)
    predictions = next_move.score_next_move(
        examples.where(F.col("event_time") >= HOLDOUT_START), model_path
    )
    next_move.evaluate_next_move(predictions)
    return predictions


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and return each holdout day's volatility forecast with the actual and previous values."""
    examples = materialize(
        forecast.build_volatility_examples(load(spark, data_dir, "provider_bars"))
    )
    model_path = f"{create_scratch_folder(spark, 'model')}/volatility"
    holdout_start_date = HOLDOUT_START.date()
    forecast.train_volatility_forecast(examples, holdout_start_date, model_path)
    forecasts = forecast.forecast_volatility(
        examples.where(F.col("session_date") >= holdout_start_date), model_path
    )
    forecast.evaluate_forecasts(forecasts)
    return forecasts


def quote_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank distinct raw quotes by how anomalous their price move, range and volume are for the symbol."""
    return anomalies.score_quote_anomalies(load(spark, data_dir, "raw_stock_data"))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-state regime model and label each symbol's trading days as calm or turbulent."""
    return regimes.detect_volatility_regimes(
        load(spark, data_dir, "provider_bars"), create_scratch_folder(spark, "regimes")
    )


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ten-day value at risk (VaR) from historical returns for each ticker file's equal-weighted portfolio."""
    members = get_list_members(load(spark, data_dir, "symbol_lines"))
    return risk.value_at_risk(members, load(spark, data_dir, "provider_bars"))
