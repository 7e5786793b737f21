"""Validation predicates and casts for prices and volumes."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.schemas import PRICE_COLUMNS


def is_finite(col_name: str) -> Column:
    """Check that a column is neither NaN nor infinite. Spark sorts NaN above infinity, so one bound excludes both."""
    return F.abs(col_name) < math.inf


def is_valid_price(*col_names: str) -> Column:
    """Check that all the named columns are finite and positive."""
    return reduce(
        and_, ((F.col(name) > 0) & (F.col(name) < math.inf) for name in col_names)
    )


def cast_close(close: Column) -> Column:
    """Cast a price of any source type to double. Non-numeric values become null."""
    return close.try_cast("double")


def cast_volume(volume: Column) -> Column:
    """Cast a volume to whole shares. Fractions are truncated; NaN and out-of-range values become null."""
    return volume.try_cast("bigint")


def coerce_ohlcv() -> dict[str, Column]:
    """Return expressions that cast the OHLCV columns to their schema types, keyed by column name."""
    price_casts = {name: cast_close(F.col(name)) for name in PRICE_COLUMNS}
    return price_casts | {"volume": cast_volume(F.col("volume"))}


def simple_return(close: Column, prev_close: Column) -> Column:
    """Compute the simple return between two positive prices."""
    return close / prev_close - 1


def log_return(close: Column, prev_close: Column) -> Column:
    """Compute the log return between two positive prices."""
    return F.ln(close / prev_close)


def clip(value: Column, limit: float) -> Column:
    """Clip a value to ``[-limit, limit]``, preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
