"""Exact top-k inner-product search, evaluated score-at-a-time on an impact-ordered index (Anh and Moffat, 2006).

Vectors are hash-partitioned into shards. Within a shard, each dimension's components are quantised,
and rows with the same level form a posting segment. A query adds segments to its accumulators in
descending order of impact. It terminates early once the upper bound on the unread segments leaves
only a few top-k candidates, which are then rescored exactly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom import settings
from tickloom.llm import arrays
from tickloom.operators import skew
from tickloom.sources.scratch import materialize

# Quantisation levels on either side of zero.
QUANTIZATION_LEVELS = 48
# Fractions of a query's postings after which to check for early termination.
PRUNING_CHECKPOINTS = (0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0)
# Rescoring this fraction of a shard is cheaper than scanning more postings.
RESCORE_FRACTION = 1 / 32
# Accumulators are doubles. This fraction of the maximum possible score bounds their total rounding error.
ROUNDING_TOLERANCE = 1e-9
SHARD_ARRAYS = (
    "vec_ids",
    "components",
    "dimensions",
    "lows",
    "highs",
    "sizes",
    "postings",
)
INDEX_SCHEMA = ", ".join(
    ["shard bigint", *(f"{name} array<bigint>" for name in SHARD_ARRAYS)]
)
SEARCH_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` holding floor(scale * x) for each component x of ``embedding``.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped.
    """
    is_valid = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where(F.col("vec_id").isNotNull() & is_valid).select(
        F.col("vec_id").cast("bigint"), vector.alias("vector")
    )


@dataclass(frozen=True)
class ImpactIndex:
    """An impact-ordered index with one row per shard, holding the shard's posting segments and exact vectors."""

    shards: DataFrame
    shard_count: int

    @classmethod
    def build(cls, vectors: DataFrame, shard_rows: int = 8192) -> "ImpactIndex":
        """Index the output of ``quantize_embeddings``. Rows are deduplicated and shorter vectors are zero-padded."""
        shard_count = max(math.ceil(vectors.count() / shard_rows), 1)
        sharded = vectors.select(_dealt(shard_count).alias("shard"), "vec_id", "vector")
        num_partitions = min(
            shard_count, settings.shuffle_partitions(vectors.sparkSession)
        )
        sharded = sharded.repartitionByRange(num_partitions, "shard").distinct()
        return cls(
            materialize(
                sharded.groupBy("shard").applyInArrow(_build_shard_index, INDEX_SCHEMA)
            ),
            shard_count,
        )

    def top_k(self, queries: DataFrame, k: int, block_rows: int = 8192) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for up to ``k`` best matches per query.

        ``queries`` must come from ``quantize_embeddings``. A query never matches its own id. Ties go to the
        smaller id, and vectors that share an id are ranked by their best score. Scores that may overflow
        64 bits raise an error. If the measured size of the queries allows, they are broadcast to avoid shuffling
        the index. Otherwise each shard is cogrouped with each block of about ``block_rows`` queries.
        """
        distinct_queries = materialize(queries.select("vec_id", "vector").distinct())
        matches = (
            self._in_place(distinct_queries, k)
            if skew.fits_broadcast(distinct_queries)
            else self._in_tiles(distinct_queries, k, block_rows)
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
            F.col("rank") <= k
        )

    def _in_place(self, queries: DataFrame, k: int) -> DataFrame:
        broadcast_queries = queries.sparkSession.sparkContext.broadcast(
            queries.toArrow()
        )

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in (
                pa.table(batch[row : row + 1])
                for batch in batches
                for row in range(len(batch))
            ):
                yield from _search_block(shard, broadcast_queries.value, k).to_batches()

        return self.shards.mapInArrow(search_shards, SEARCH_RESULT_SCHEMA)

    def _in_tiles(self, queries: DataFrame, k: int, block_rows: int) -> DataFrame:
        block_count = max(math.ceil(queries.count() / block_rows), 1)
        query_blocks = queries.withColumn("block", _dealt(block_count)).withColumn(
            "shard", _explode_range(self.shard_count)
        )
        shards = self.shards.withColumn("block", _explode_range(block_count))

        def search_block(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            return _search_block(shard, query_block, k)

        num_partitions = settings.shuffle_partitions(queries.sparkSession)
        tile_keys = ("shard", "block")
        shards, query_blocks = (
            df.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
            for df in (shards, query_blocks)
        )
        return shards.cogroup(query_blocks).applyInArrow(
            search_block, SEARCH_RESULT_SCHEMA
        )


def _dealt(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets))


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1)))


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack the vectors as matrix rows, truncated or zero-padded to a common width."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _build_shard_index(rows: pa.Table) -> pa.Table:
    matrix = _to_padded_matrix(rows["vector"])
    postings, dimensions = np.nonzero(matrix)
    values = matrix[postings, dimensions]
    magnitudes = np.abs(matrix.astype(float))
    levels = np.sign(values) * np.ceil(
        magnitudes[postings, dimensions]
        / magnitudes.max(axis=0)[dimensions]
        * QUANTIZATION_LEVELS
    ).astype(int)
    segment_ids = dimensions * (2 * QUANTIZATION_LEVELS + 1) + levels
    order = np.argsort(segment_ids, kind="stable")
    _, starts, counts = np.unique(
        segment_ids[order], return_index=True, return_counts=True
    )
    columns = {
        "vec_ids": rows["vec_id"].to_numpy(),
        "components": matrix.ravel(),
        "dimensions": dimensions[order][starts],
        "lows": np.minimum.reduceat(values[order], starts),
        "highs": np.maximum.reduceat(values[order], starts),
        "sizes": counts,
        "postings": postings[order],
    }
    list_columns = {
        name: arrays.lists(column, [0, len(column)]) for name, column in columns.items()
    }
    return pa.table({"shard": rows["shard"][:1], **list_columns})


class IndexShard:
    """One row of the index, unpacked into NumPy arrays for searching."""

    def __init__(self, row: pa.Table):
        columns = {
            name: row[name].combine_chunks().flatten().to_numpy()
            for name in SHARD_ARRAYS
        }
        self.ids = columns["vec_ids"]
        self.dimensions = columns["dimensions"]
        self.sizes = columns["sizes"]
        self.lows = columns["lows"].astype(float)
        self.highs = columns["highs"].astype(float)
        self.matrix = columns["components"].reshape(len(self.ids), -1)
        self.peaks = np.abs(self.matrix.astype(float)).max(axis=0)
        self.postings, self.starts = columns["postings"], arrays.lengths_to_offsets(
            self.sizes
        )
        self.postings_read = 0
        # Number of duplicate ids: any k + repeats rows contain at least k distinct ids.
        self.repeats = len(self.ids) - len(np.unique(self.ids))

    def possible_members(self, query: np.ndarray, query_id: int, k: int) -> np.ndarray:
        """Return the indices of candidate rows that are guaranteed to include the top ``k``."""
        max_score = np.abs(query.astype(float)) @ self.peaks
        if max_score >= 2.0**63:
            raise OverflowError(f"scores of vector {query_id} may not fit in 64 bits")
        is_eligible = self.ids != query_id
        min_candidates = k + self.repeats
        if is_eligible.sum() <= min_candidates:
            return np.flatnonzero(is_eligible)
        # A segment's impact is an upper bound on its contribution to any row, so accumulators never underestimate it.
        weights = query[self.dimensions]
        impacts = np.maximum(weights * self.lows, weights * self.highs)
        order = np.argsort(-np.abs(impacts))[: np.count_nonzero(impacts)]
        accumulators = np.where(is_eligible, 0.0, -np.inf)
        cursor = 0
        posting_offsets = arrays.lengths_to_offsets(self.sizes[order])
        for stop in np.searchsorted(
            posting_offsets, np.multiply(PRUNING_CHECKPOINTS, posting_offsets[-1])
        ):
            segments, cursor = order[cursor:stop], stop
            rows = self.postings.take(
                arrays.concat_ranges(self.starts[segments], self.sizes[segments])
            )
            accumulators += np.bincount(
                rows, np.repeat(impacts[segments], self.sizes[segments]), len(self.ids)
            )
            self.postings_read += len(rows)
            # A row is in one segment per dimension, so it gains at most each dimension's highest unread impact.
            max_unread = np.zeros(len(query))
            np.maximum.at(
                max_unread, self.dimensions[order[cursor:]], impacts[order[cursor:]]
            )
            top_rows = np.argpartition(accumulators, -min_candidates)[-min_candidates:]
            threshold = (self.matrix[top_rows] @ query).min()
            candidates = np.flatnonzero(
                accumulators + max_unread.sum() + max_score * ROUNDING_TOLERANCE
                >= threshold
            )
            if len(candidates) <= max(min_candidates, len(self.ids) * RESCORE_FRACTION):
                break
        return candidates


def _search_block(shard_row: pa.Table, query_block: pa.Table, k: int) -> pa.Table:
    def iter_top_matches() -> Iterator[tuple[int, int, int]]:
        shard = IndexShard(shard_row)
        query_ids = query_block["vec_id"].to_numpy()
        queries = _to_padded_matrix(query_block["vector"], shard.matrix.shape[1])
        for query_id in np.unique(query_ids):
            candidates = [
                (query, shard.possible_members(query, query_id, k))
                for query in queries[query_ids == query_id]
            ]
            ids = np.concatenate([shard.ids[rows] for _, rows in candidates])
            scores = np.concatenate(
                [shard.matrix[rows] @ query for query, rows in candidates]
            )
            order = np.lexsort((ids, -scores))
            top_rows = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
            yield from ((query_id, ids[row], scores[row]) for row in top_rows)

    matches = np.array(
        list(iter_top_matches()) if len(shard_row) and len(query_block) else [],
        np.int64,
    ).reshape(-1, 3)
    return pa.table(list(matches.T), names=["query_id", "vec_id", "score"])
