"""Minimal perfect hashing of integer keys, and count aggregation into dense vectors indexed by the hash."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import arrays

KEYS_PER_BUCKET = 2
# Each tree aggregation task sums at most FAN_IN vectors, received in blocks of BLOCK_SLOTS counts.
FAN_IN = 16
BLOCK_SLOTS = 2**16
_BLOCKS_SCHEMA = "node int, start bigint, counts binary"


class PerfectHash(NamedTuple):
    """Maps n keys to slots 0 to n - 1 using hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

    Each bucket has a seed and a shift that map its keys to slots without collisions. Unknown keys
    also hash to a slot, so ``keys`` stores the key in each slot to verify lookups.
    """

    seeds: np.ndarray
    shifts: np.ndarray
    keys: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash, placing the largest buckets first while most slots are free. Duplicates and key order are ignored."""
        keys = np.unique(keys).astype(np.int64)
        num_keys = len(keys)
        num_buckets = len(keys) // KEYS_PER_BUCKET + 1
        hashes = arrays.splitmix64(keys.view(np.uint64))
        buckets = _reduce_to_range(hashes, num_buckets)
        bucket_sizes = np.bincount(buckets, minlength=num_buckets)
        indices_by_bucket = np.argsort(buckets, kind="stable")
        offsets = arrays.lengths_to_offsets(bucket_sizes)
        seeds = np.zeros(num_buckets, np.uint32)
        shifts = np.zeros(num_buckets, np.int32)
        slot_to_key_index = np.full(num_keys, -1)

        for bucket_size in range(bucket_sizes.max(), 1, -1):
            pending = np.flatnonzero(bucket_sizes == bucket_size)
            while len(pending):
                seeds[pending] += 1
                key_indices = indices_by_bucket[
                    offsets[pending, None] + np.arange(bucket_size)
                ]
                slots = _reduce_to_range(
                    arrays.splitmix64(hashes[key_indices] + seeds[pending, None]),
                    num_keys,
                )
                is_first = np.zeros(slots.size, bool)
                is_first[np.unique(slots, return_index=True)[1]] = True
                is_collision_free = (
                    is_first.reshape(slots.shape) & (slot_to_key_index[slots] < 0)
                ).all(axis=1)
                slot_to_key_index[slots[is_collision_free]], pending = (
                    key_indices[is_collision_free],
                    pending[~is_collision_free],
                )

        # Single-key buckets are shifted directly to the remaining free slots.
        singletons = indices_by_bucket[offsets[:-1][bucket_sizes == 1]]
        free_slots = np.flatnonzero(slot_to_key_index < 0)
        shifts[bucket_sizes == 1], slot_to_key_index[free_slots] = (
            free_slots
            - _reduce_to_range(arrays.splitmix64(hashes[singletons]), num_keys),
            singletons,
        )
        return cls(seeds, shifts, keys[slot_to_key_index])

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each 64-bit key, or -1 for unknown keys."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        hashes = arrays.splitmix64(keys.view(np.uint64))
        buckets = _reduce_to_range(hashes, len(self.seeds))
        slots = _reduce_to_range(
            arrays.splitmix64(hashes + self.seeds.take(buckets)), len(self.keys)
        ) + self.shifts.take(buckets)
        return np.where(self.keys.take(slots, mode="clip") == keys, slots, -1)


def _reduce_to_range(hashes: np.ndarray, size: int) -> np.ndarray:
    """Map hashes to ``range(size)`` using multiply-shift, which avoids division."""
    return ((hashes >> 32) * size >> 32).view(np.int64)


def tree_aggregate_counts(
    key_counts: DataFrame, index: PerfectHash, fan_in: int = FAN_IN
) -> np.ndarray:
    """Sum ``count`` by ``key`` into a dense vector indexed by the slots of ``index``. Unknown keys are ignored.

    Each core builds one dense vector. The vectors are merged by tree aggregation, so neither a task
    nor the driver receives more than ``fan_in`` of them, and hot keys cause no skew.
    """
    sc = key_counts.sparkSession.sparkContext
    # Broadcast a plain tuple: pickling references classes by name, and executors may be unable to import them.
    broadcast_index = sc.broadcast(tuple(index))
    num_slots = len(index.keys)
    num_nodes = sc.defaultParallelism

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_slots + 1, np.int64)
        node = TaskContext.get().partitionId()
        for batch in batches:
            np.add.at(
                counts,
                PerfectHash(*broadcast_index.value).slots(batch["key"].to_numpy()),
                batch["count"].to_numpy(),
            )
        for start in range(0, num_slots, BLOCK_SLOTS):
            block = counts[start : min(start + BLOCK_SLOTS, num_slots)].tobytes()
            yield pa.record_batch(
                {
                    "node": pa.array([node], pa.int32()),
                    "start": [start],
                    "counts": [block],
                }
            )

    def merge_blocks(siblings: pa.Table) -> pa.Table:
        counts = (
            arrays.unpack(siblings["counts"], np.int64)[0]
            .reshape(len(siblings), -1)
            .sum(axis=0)
        )
        return (
            siblings[:1]
            .select(["node", "start"])
            .append_column("counts", pa.array([counts.tobytes()]))
        )

    blocks = (
        key_counts.select("key", "count")
        .coalesce(num_nodes)
        .mapInArrow(count_partition, _BLOCKS_SCHEMA)
    )
    while num_nodes > 1:
        parents = blocks.withColumn("node", F.floor(F.col("node") / fan_in).cast("int"))
        blocks = parents.groupBy("node", "start").applyInArrow(
            merge_blocks, _BLOCKS_SCHEMA
        )
        num_nodes = -(-num_nodes // fan_in)
    root = blocks.toArrow().sort_by("start")
    broadcast_index.unpersist()
    return (
        arrays.unpack(root["counts"], np.int64)[0]
        if len(root)
        else np.zeros(num_slots, np.int64)
    )
