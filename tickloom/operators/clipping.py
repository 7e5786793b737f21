"""Sigma clipping: iteratively remove outliers and compute statistics on the remaining values."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom import settings
from tickloom.operators import skew
from tickloom.operators.quotes import count_rows_per_symbol
from tickloom.operators.returns import intraday_returns
from tickloom.sources.scratch import materialize

CLIP_DEVIATIONS = 4.0
_STATS_SCHEMA = (
    "symbol string, return_count bigint, kept_count bigint, rounds int, "
    "mean_return double, return_stddev double"
)


def clipped_return_stats(
    bars: DataFrame, num_stddevs: float = CLIP_DEVIATIONS
) -> DataFrame:
    """Compute the mean and standard deviation of each symbol's returns after sigma clipping to convergence.

    A symbol whose returns fit in one task runs all iterations in that task. Larger symbols need
    one distributed aggregation per iteration.
    """
    returns = materialize(intraday_returns(bars).select("symbol", "log_return"))
    max_rows = settings.max_group_rows(bars.sparkSession)
    large_symbols = materialize(
        count_rows_per_symbol(returns).where(F.col("count") > max_rows)
    )

    def clip_group(group: pa.Table) -> pa.Table:
        inliers = group["log_return"].to_numpy()
        iterations = 0
        while len(inliers) > 1:
            in_bounds = np.abs(inliers - inliers.mean()) <= num_stddevs * inliers.std(
                ddof=1
            )
            if in_bounds.all():
                break
            inliers = inliers[in_bounds]
            iterations = iterations + 1
        return pa.table(
            {
                "symbol": group["symbol"][:1],
                "return_count": [group.num_rows],
                "kept_count": [len(inliers)],
                "rounds": pa.array([iterations], pa.int32()),
                "mean_return": [inliers.mean()],
                "return_stddev": pa.array(
                    [inliers.std(ddof=1) if len(inliers) > 1 else None], pa.float64()
                ),
            }
        )

    small_groups = skew.attach(
        returns, large_symbols, ["symbol"], "left_anti", stored=True
    )
    results = [small_groups.groupBy("symbol").applyInArrow(clip_group, _STATS_SCHEMA)]
    results += _clip_distributed(returns, large_symbols, num_stddevs)
    return reduce(DataFrame.unionByName, results)


def _clip_distributed(
    returns: DataFrame, symbols: DataFrame, num_stddevs: float
) -> list[DataFrame]:
    """Return one DataFrame per iteration, holding the statistics of the symbols that converged in it.

    The retained values always form an interval, so the only state per symbol is its lower and upper bound.
    """
    value = F.col("log_return")
    mean = F.col("mean_return")
    threshold = num_stddevs * F.col("return_stddev")
    has_converged = (F.col("least") == F.col("most")) | (
        (F.col("least") >= mean - threshold) & (F.col("most") <= mean + threshold)
    )
    bounds = symbols.select(
        "symbol",
        F.col("count").alias("return_count"),
        F.lit(-np.inf).alias("low"),
        F.lit(np.inf).alias("high"),
    )
    results: list[DataFrame] = []
    while not bounds.isEmpty():
        inliers = skew.attach(returns, bounds, ["symbol"], stored=True).where(
            value.between(F.col("low"), F.col("high"))
        )
        stats = materialize(
            inliers.groupBy("symbol", "return_count").agg(
                F.count("*").alias("kept_count"),
                F.lit(len(results)).alias("rounds"),
                F.avg(value).alias("mean_return"),
                F.stddev_samp(value).alias("return_stddev"),
                F.min(value).alias("least"),
                F.max(value).alias("most"),
            )
        )
        results.append(stats.where(has_converged).drop("least", "most"))
        bounds = stats.where(~has_converged).select(
            "symbol",
            "return_count",
            F.greatest("least", mean - threshold).alias("low"),
            F.least("most", mean + threshold).alias("high"),
        )
    return results
