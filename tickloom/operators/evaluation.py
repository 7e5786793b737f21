"""Helpers for steps in which parsing a row costs far more than shuffling it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row.

    Catalyst inlines a projected expression into every filter that references it. A generator's
    output is not inlined, and filters on other columns are still pushed down to the scan.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores. Larger scans are returned unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_underpartitioned = (
        len(df.inputFiles()) < parallelism
        and df.rdd.getNumPartitions() <= parallelism / 2
    )
    return df.repartition(parallelism) if is_underpartitioned else df
