"""Estimate value at risk for each ticker list's portfolio by bootstrapping historical market days.

Each list's holdings are hash-partitioned into blocks. All blocks of a list sample the same scenarios
from the same seed, so only their per-scenario sums need to be combined, however long the list is.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.models.vectors import TradingCalendar
from tickloom.operators.matrices import as_array_column, as_matrix
from tickloom.operators.returns import build_return_histories
from tickloom.operators.skew import attach
from tickloom.sources.scratch import materialize

# At this sample size, the exceedance probability of the 99% estimate has a relative standard error of 3%.
NUM_SCENARIOS = 100_000
SCENARIO_BATCH_SIZE = 1000
HOLDINGS_PER_BLOCK = 256
CONFIDENCE_LEVELS = {"var_95": 0.95, "var_99": 0.99}


def value_at_risk(
    members: DataFrame,
    bars: DataFrame,
    horizon_days: int = 10,
    num_scenarios: int = NUM_SCENARIOS,
    block_holdings: int = HOLDINGS_PER_BLOCK,
) -> DataFrame:
    """Compute the 95% and 99% value at risk over ``horizon_days`` for each list's equal-weighted portfolio."""
    holdings = materialize(attach(members, build_return_histories(bars), ["symbol"]))
    portfolios = (
        holdings.select("list_name", F.posexplode("days").alias("place", "day"))
        .groupBy("list_name")
        .agg(
            F.sort_array(F.collect_set("day")).alias("calendar"),
            F.ceil(F.count_if(F.col("place") == 0) / block_holdings).alias("blocks"),
        )
    )
    blocks = attach(holdings, portfolios, ["list_name"]).withColumn(
        "block", F.pmod(F.hash("symbol"), "blocks")
    )

    def simulate_block(block: pa.Table) -> pa.Table:
        factors = (
            1 + TradingCalendar(np.array(block["calendar"][0].as_py())).vectors(block)
        ).T.copy()
        sampled_days = np.random.default_rng(0).integers(
            len(factors), size=(num_scenarios, horizon_days)
        )
        chunks = np.split(
            sampled_days, range(SCENARIO_BATCH_SIZE, num_scenarios, SCENARIO_BATCH_SIZE)
        )
        growth = as_array_column(
            np.concatenate(
                [factors[chunk.T].prod(axis=0).sum(axis=1) for chunk in chunks]
            )[None]
        )
        return pa.table(
            {
                "list_name": block["list_name"][:1],
                "holdings": [len(block)],
                "growth": growth,
            }
        )

    def compute_loss_quantiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (batch[i : i + 1] for batch in batches for i in range(len(batch)))
        for list_name, list_rows in groupby(
            rows, lambda row: row["list_name"][0].as_py()
        ):
            count, growth = 0, 0.0
            for row in list_rows:
                count, growth = (
                    count + row["holdings"][0].as_py(),
                    growth + as_matrix(row, "growth")[0],
                )
            losses = {
                name: [np.quantile(1 - growth / count, level, method="higher")]
                for name, level in CONFIDENCE_LEVELS.items()
            }
            yield pa.record_batch(
                {
                    "list_name": pa.array([list_name], pa.string()),
                    "holdings": [count],
                    **losses,
                }
            )

    base_schema = "list_name string, holdings bigint"
    block_sums = blocks.groupBy("list_name", "block").applyInArrow(
        simulate_block, f"{base_schema}, growth array<double>"
    )
    sorted_sums = block_sums.repartition("list_name").sortWithinPartitions("list_name")
    return sorted_sums.mapInArrow(
        compute_loss_quantiles, f"{base_schema}, var_95 double, var_99 double"
    )
