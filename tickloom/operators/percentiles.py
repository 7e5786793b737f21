"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.series import Series


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return one row per key with a column per quantile, interpolated at position ``quantile * (n - 1)``.

    The built-in ``percentile`` holds a group's values in one task's memory. This function sorts them
    instead, using a distributed sort for large groups, and reads only the required positions.
    """
    values = df.where(F.col(value_column).isNotNull()).select(*keys, value_column)
    ranked = Series.of(values, keys, [value_column], sizes=sizes).with_place().rows()
    # A row has a positive weight only if it is less than one position from the target.
    weights = {
        name: 1 - F.abs(F.col("place") - quantile * F.col("last_place"))
        for name, quantile in quantiles.items()
    }

    def interpolate(weight: Column) -> Column:
        adjacent_value = F.when(weight > 0, F.col(value_column))
        return F.when(
            F.min(adjacent_value) == F.max(adjacent_value), F.min(adjacent_value)
        ).otherwise(F.sum(adjacent_value * weight))

    adjacent_rows = ranked.where(F.greatest(F.lit(0), *weights.values()) > 0)
    return adjacent_rows.groupBy(*keys).agg(
        *(interpolate(weight).alias(name) for name, weight in weights.items())
    )
