"""Pairwise correlations of daily returns within ticker lists, and groups of correlated symbols.

Each list is hash-partitioned into blocks, and each pair of blocks forms one tile of its correlation
matrix. A tile is computed with a few matrix products in a single task, which avoids collecting a
large list in one place or shuffling daily rows for every pair.
"""

import math
from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.components import connected_components
from tickloom.operators.matrices import to_calendar_matrix, flatten_array_column
from tickloom.operators.returns import MIN_RETURN_DAYS, build_return_histories
from tickloom.operators.skew import attach
from tickloom.sources.scratch import materialize

SYMBOLS_PER_BLOCK = 256
# Grouping emits few edges, so it can use larger blocks and replicate each history to fewer tiles.
SYMBOLS_PER_LINK_BLOCK = 2048
LINK_CORRELATION_THRESHOLD = 0.7
# Below this fraction of the raw sum of squares, a one-pass variance suffers catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4

CorrelatedPairs = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def return_correlations(
    members: DataFrame, bars: DataFrame, block_symbols: int = SYMBOLS_PER_BLOCK
) -> DataFrame:
    """Compute the Pearson correlation of each symbol pair in a list with at least 20 days in common."""

    def build_correlation_table(tile: pa.Table) -> pa.Table:
        left_idx, right_idx, common_days, correlation = _correlate_tile_pairs(tile)
        return pa.table(
            {
                "list_name": tile["list_name"].take(left_idx),
                "symbol_a": tile["symbol"].take(left_idx),
                "symbol_b": tile["symbol"].take(right_idx),
                "common_days": common_days.astype(np.int64),
                "correlation": pa.array(correlation, mask=np.isnan(correlation)),
            }
        )

    schema = "list_name string, symbol_a string, symbol_b string, common_days bigint, correlation double"
    return _map_tiles(members, bars, block_symbols, build_correlation_table, schema)


def comovement_groups(
    members: DataFrame,
    bars: DataFrame,
    threshold: float = LINK_CORRELATION_THRESHOLD,
    block_symbols: int = SYMBOLS_PER_LINK_BLOCK,
) -> DataFrame:
    """Group listed symbols into connected components, using correlations of at least ``threshold`` as edges.

    A task skips pairs it has already connected, which does not change the groups. No other pair
    can be pruned, since two symbols may correlate over any 20 days they have in common.
    """

    def build_edges(tile: pa.Table) -> pa.Table:
        # Emit at most one edge per symbol, to the smallest symbol in its component within the tile.
        labels = _label_tile_components(tile, threshold)
        non_root_idx = np.flatnonzero(labels != np.arange(tile.num_rows))
        return pa.table(
            {
                "one": tile["symbol"].take(non_root_idx),
                "other": tile["symbol"].take(labels[non_root_idx]),
            }
        )

    components = connected_components(
        _map_tiles(
            members, bars, block_symbols, build_edges, "one string, other string"
        )
    )
    labels = components.toDF("symbol", "label")
    symbol_groups = (
        members.select("symbol")
        .distinct()
        .join(labels, "symbol", "left")
        .select("symbol", F.coalesce("label", "symbol").alias("group_label"))
    )
    group_sizes = labels.groupBy(F.col("label").alias("group_label")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    with_sizes = attach(symbol_groups, group_sizes, ["group_label"], "left")
    return with_sizes.fillna(1, ["group_size"]).select(
        "symbol", "group_label", "group_size"
    )


def _map_tiles(
    members: DataFrame,
    bars: DataFrame,
    block_symbols: int,
    tile_func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``tile_func`` to each tile, with its rows sorted by symbol."""
    members = materialize(members)
    block_counts = members.groupBy("list_name").agg(
        F.ceil(F.count("*") / block_symbols).cast("int").alias("blocks")
    )
    listings = attach(members, block_counts, ["list_name"])
    histories = attach(listings, build_return_histories(bars), ["symbol"])
    histories = histories.withColumn("block", F.pmod(F.hash("symbol"), "blocks"))
    tiles = histories.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).select(
        "list_name",
        F.least("block", "other").alias("low_block"),
        F.greatest("block", "other").alias("high_block"),
        "block",
        "symbol",
        "days",
        "returns",
    )

    def process_tile(tile: pa.Table) -> pa.Table:
        return tile_func(tile.sort_by("symbol"))

    return tiles.groupBy("list_name", "low_block", "high_block").applyInArrow(
        process_tile, schema
    )


def _label_tile_components(tile: pa.Table, threshold: float) -> np.ndarray:
    """Label each row with the smallest row index in its connected component within the tile."""
    labels = all_idx = np.arange(tile.num_rows)
    for chunk_idx in _parts(tile):
        if (labels[chunk_idx] != labels[chunk_idx[0]]).any():
            left_idx, right_idx, _, correlation = _correlate_tile_pairs(
                tile.take(chunk_idx)
            )
            is_edge = correlation >= threshold
            edges = np.append(all_idx, chunk_idx[left_idx[is_edge]]), np.append(
                labels, chunk_idx[right_idx[is_edge]]
            )
            labels = _label_components(tile.num_rows, *edges)
    return labels


def _parts(tile: pa.Table) -> Iterator[np.ndarray]:
    """Yield chunks of row indices that cover all of the tile's pairs, each small enough for one matrix."""
    low_idx, high_idx = (
        np.flatnonzero(tile["block"].to_numpy() == tile[name][0].as_py())
        for name in ("low_block", "high_block")
    )
    low_chunks, high_chunks = (
        np.array_split(idx, math.ceil(len(idx) / SYMBOLS_PER_BLOCK)) if len(idx) else []
        for idx in (low_idx, high_idx)
    )
    on_diagonal = tile["low_block"][0] == tile["high_block"][0]
    return (
        np.union1d(*pair)
        for pair in (
            combinations_with_replacement(low_chunks, 2)
            if on_diagonal
            else product(low_chunks, high_chunks)
        )
    )


def _correlate_tile_pairs(tile: pa.Table) -> CorrelatedPairs:
    """Return the lower row index, higher row index, common day count and correlation of the tile's pairs."""
    returns = to_calendar_matrix(
        tile, np.unique(flatten_array_column(tile, "days")), np.nan
    )
    present = (~np.isnan(returns)).astype(float)
    centred = np.where(
        present > 0, returns - np.nanmedian(returns, axis=1, keepdims=True), 0.0
    )
    common_days = present @ present.T
    sums = centred @ present.T
    sum_squares = centred**2 @ present.T

    block = tile["block"].to_numpy()
    on_diagonal = tile["low_block"][0] == tile["high_block"][0]
    is_tile_pair = on_diagonal | (block[:, None] != block)
    left_idx, right_idx = np.nonzero(
        np.triu(is_tile_pair & (common_days >= MIN_RETURN_DAYS), 1)
    )

    with np.errstate(invalid="ignore", divide="ignore"):
        squared_deviations = sum_squares - sums**2 / common_days
        cross_deviations = centred @ centred.T - sums * sums.T / common_days
        correlation = (
            cross_deviations / np.sqrt(squared_deviations * squared_deviations.T)
        )[left_idx, right_idx]
    is_unstable = ~(squared_deviations > _CANCELLATION_THRESHOLD * sum_squares)
    unstable_idx = np.flatnonzero((is_unstable | is_unstable.T)[left_idx, right_idx])
    correlation[unstable_idx] = _two_pass_correlation(
        returns[left_idx[unstable_idx]], returns[right_idx[unstable_idx]]
    )
    return (
        left_idx,
        right_idx,
        common_days[left_idx, right_idx],
        np.clip(correlation, -1, 1),
    )


def _two_pass_correlation(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise correlations over common days; NaN where either side is constant on those days."""
    is_missing = np.isnan(left) | np.isnan(right)

    def demean(values: np.ndarray) -> np.ndarray:
        values = np.where(is_missing, np.nan, values)
        values = values - np.nanmin(values, axis=1, keepdims=True)
        return np.nan_to_num(values - np.nanmean(values, axis=1, keepdims=True))

    left, right = demean(left), demean(right)
    with np.errstate(invalid="ignore", divide="ignore"):
        return (left * right).sum(axis=1) / np.sqrt(
            (left**2).sum(axis=1) * (right**2).sum(axis=1)
        )


def _label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its connected component, given undirected edges."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        min_labels = np.minimum(labels[src], labels[dst])
        np.minimum.at(labels, src, min_labels)
        np.minimum.at(labels, dst, min_labels)
        labels = labels[labels]
    return labels
