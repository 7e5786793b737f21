"""Approximate nearest-neighbour search over symbols, by cosine similarity of their daily returns.

An inverted file (IVF) index assigns symbols to cells around k-means centroids, and each symbol is
compared only with the members of its nearest cells. The number of cells to probe for a given recall
depends on the data, so it is tuned on a sample of symbols whose neighbours are computed exactly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.models.centres import (
    fit_centroids,
    find_nearest_centroids,
    squared_distances,
)
from tickloom.models.vectors import materialize_unit_vectors
from tickloom.operators.matrices import as_matrix, sum_over_batches
from tickloom.sources.appends import create_empty_df
from tickloom.sources.scratch import materialize

# A loose k-means tolerance is enough, since the probe count is tuned afterwards.
CELL_TOLERANCE = 0.05
RECALL_SAMPLE_SYMBOLS = 1000
# A task compares about this many queries with about as many members, however skewed the cell sizes are.
TILE_SYMBOLS = 3000

_MATCH_SCHEMA = "symbol string, peer string, similarity double, cell int"


@dataclass(frozen=True)
class _IvfIndex:
    """An IVF index: cell centroids and sizes, the number of cells to probe, and the number of peers to find."""

    centres: np.ndarray
    sizes: np.ndarray
    probes: int
    peers: int

    def visits(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (point, cell) index pairs to search.

        Each point probes its ``probes`` nearest cells, or more if those have too few members.
        """
        cell_order = squared_distances(points, self.centres).argsort(
            axis=1, kind="stable"
        )
        sizes = self.sizes[cell_order]
        should_probe = (np.arange(len(self.centres)) < self.probes) | (
            sizes.cumsum(axis=1) - sizes <= self.peers
        )
        point_indices, cell_ranks = np.nonzero(should_probe & (sizes > 0))
        return point_indices, cell_order[point_indices, cell_ranks]

    def count_visits(self, batch: pa.RecordBatch) -> np.ndarray:
        return np.bincount(
            self.visits(as_matrix(batch, "vector"))[1], minlength=len(self.centres)
        )

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replicate each query symbol to every cell it probes."""
        for batch in batches:
            point_indices, cell_ids = self.visits(as_matrix(batch, "vector"))
            yield batch.drop_columns("cell").take(point_indices).append_column(
                "cell", pa.array(cell_ids, pa.int32())
            )

    def search(self, tile: pa.Table) -> pa.Table:
        """Return the nearest members for each query in a tile."""
        queries = tile.filter(pc.field("is_visitor"))
        members = tile.filter(~pc.field("is_visitor"))
        return _find_nearest_members(
            queries["symbol"].combine_chunks(),
            as_matrix(queries, "vector"),
            members,
            self.peers,
        )


def approx_similar_symbols(
    bars_df: DataFrame,
    num_peers: int = 5,
    target_recall: float = 0.93,
    tile_symbols: int = TILE_SYMBOLS,
    sample_size: int = RECALL_SAMPLE_SYMBOLS,
    max_steps: int = 1000,
) -> DataFrame:
    """Return the ``num_peers`` approximate nearest neighbours by cosine of each symbol with non-zero returns.

    The index is fitted on all symbols and tuned to reach about ``target_recall``. Recall is estimated
    on ``sample_size`` random symbols, each compared with the whole market. A sample of 1,000 is
    accurate to about one percentage point, regardless of the number of symbols.
    """
    vectors_df, _ = materialize_unit_vectors(bars_df)
    if not (num_symbols := vectors_df.count()):
        return _select_top_matches(
            create_empty_df(bars_df.sparkSession, _MATCH_SCHEMA), num_peers
        ).drop("cell")

    centroids = fit_centroids(
        vectors_df, math.ceil(math.sqrt(num_symbols) / 2), 1, CELL_TOLERANCE, max_steps
    )
    assigned_df = materialize(_file(vectors_df, centroids))
    members_df = materialize(_prune_duplicate_vectors(assigned_df, num_peers))

    cell_sizes = dict(members_df.groupBy("cell").count().collect())
    sample = (
        vectors_df.orderBy(F.xxhash64("symbol"), "symbol").limit(sample_size).toArrow()
    )
    num_probes = _tune_probe_count(
        members_df,
        sample["symbol"].to_pylist(),
        as_matrix(sample, "vector"),
        centroids,
        num_peers,
        target_recall,
    )
    index = _IvfIndex(
        centroids,
        np.array([cell_sizes.get(cell, 0) for cell in range(len(centroids))]),
        num_probes,
        num_peers,
    )
    query_counts = sum_over_batches(assigned_df, index.count_visits, (len(centroids),))

    queries_df = assigned_df.mapInArrow(index.route, assigned_df.schema)
    tiles_df = _build_tiles(
        queries_df, members_df, query_counts / tile_symbols, index.sizes / tile_symbols
    )
    matches_df = tiles_df.groupBy("cell", "visitor_part", "member_part").applyInArrow(
        lambda tile: index.search(tile), _MATCH_SCHEMA
    )
    return _select_top_matches(matches_df, num_peers).drop("cell")


def _prune_duplicate_vectors(assigned_df: DataFrame, num_peers: int) -> DataFrame:
    """Keep the first ``num_peers + 1`` symbols per distinct vector; ties break by name, so the rest can never rank."""
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("symbol"))
    return (
        assigned_df.withColumn("rank", rank)
        .where(F.col("rank") <= num_peers + 1)
        .drop("rank")
    )


def _file(vectors_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add a ``cell`` column with the index of each symbol's nearest centroid."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell",
                pa.array(
                    find_nearest_centroids(as_matrix(batch, "vector"), centroids),
                    pa.int32(),
                ),
            )

    return vectors_df.mapInArrow(
        assign_cells, "symbol string, vector array<double>, cell int"
    )


def _tune_probe_count(
    members_df: DataFrame,
    symbols: list[str],
    points: np.ndarray,
    centroids: np.ndarray,
    num_peers: int,
    target_recall: float,
) -> int:
    """Return the number of cells to probe to reach ``target_recall`` on the sampled symbols."""

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_nearest_members(
                pa.array(symbols), points, pa.table(batch), num_peers
            ).to_batches()

    true_peers = (
        _select_top_matches(
            members_df.mapInArrow(search_exact, _MATCH_SCHEMA), num_peers
        )
        .select("symbol", "cell")
        .collect()
    )
    cell_ranks = (
        squared_distances(points, centroids)
        .argsort(axis=1, kind="stable")
        .argsort(axis=1)
    )
    cell_ranks_by_symbol = dict(zip(symbols, cell_ranks, strict=True))
    required_probes = [
        cell_ranks_by_symbol[symbol][cell] + 1 for symbol, cell in true_peers
    ]
    return int(np.quantile(required_probes or [1], target_recall, method="higher"))


def _build_tiles(
    queries_df: DataFrame,
    members_df: DataFrame,
    query_tiles: np.ndarray,
    member_tiles: np.ndarray,
) -> DataFrame:
    """Hash each cell's queries and members into buckets, and replicate each bucket to all of the other side's."""
    bucket_counts = {
        side: F.get(F.lit(np.maximum(np.ceil(tiles), 1).astype(int).tolist()), "cell")
        for side, tiles in (("visitor", query_tiles), ("member", member_tiles))
    }

    def bucket_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.select(
            "*",
            F.lit(side == "visitor").alias("is_visitor"),
            F.pmod(F.hash("symbol"), bucket_counts[side]).alias(f"{side}_part"),
            F.explode(F.sequence(F.lit(0), bucket_counts[other_side] - 1)).alias(
                f"{other_side}_part"
            ),
        )

    return bucket_and_replicate(queries_df, "visitor", "member").unionByName(
        bucket_and_replicate(members_df, "member", "visitor")
    )


def _find_nearest_members(
    symbols: pa.Array, points: np.ndarray, members: pa.Table, num_peers: int
) -> pa.Table:
    """Return up to ``num_peers + 1`` most similar members per point; the extra one allows for a self-match."""
    top_k = min(num_peers + 1, members.num_rows)
    if top_k and len(symbols):
        similarity = points @ as_matrix(members, "vector").T
        top_indices = np.argpartition(similarity, -top_k, axis=1)[:, -top_k:]
        top_similarities = np.take_along_axis(similarity, top_indices, axis=1).ravel()
    else:
        top_indices = np.zeros((len(symbols), 0), dtype=int)
        top_similarities = np.zeros(0)
    point_indices = np.repeat(np.arange(len(symbols)), top_indices.shape[1])
    member_indices = top_indices.ravel()
    return pa.table(
        {
            "symbol": symbols.take(point_indices),
            "peer": members["symbol"].take(member_indices),
            "similarity": top_similarities,
            "cell": members["cell"].take(member_indices),
        }
    )


def _select_top_matches(matches_df: DataFrame, num_peers: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("similarity"), "peer")
    )
    ranked_df = matches_df.where(F.col("symbol") != F.col("peer")).select(
        "symbol", rank.alias("place"), "peer", "similarity", "cell"
    )
    return ranked_df.where(F.col("place") <= num_peers)
