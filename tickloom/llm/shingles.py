"""TF-IDF weights of word shingles, with document frequencies counted over the whole corpus.

Documents are hash-partitioned into blocks of bounded size. Each block pre-aggregates its shingles, sends
each distinct shingle and its local count to the shard that owns it, and receives the global totals. This
limits skew: even a shingle that occurs in every document adds only one entry per block to its shard.
Entries are packed as five-byte hashes for the shuffle.

There are as many shards as blocks, so one row per (block, shard) pair would grow quadratically with the
corpus. Large corpora therefore use two-level aggregation. A *relay* sums the counts from a group of blocks
for a range of shards, queries those shards as a block would, and returns the totals to the blocks.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import arrays

BLOCK_BYTES = 4 * 2**20
# Per-document overhead that counts towards the block size, in addition to the text.
ROW_BYTES = 64
# A shard holds about a million shingles at any corpus size, so this many hash bytes are enough to distinguish them.
CHECK_BYTES = 5
# Maximum number of shards a block queries directly, which covers 32 GiB. Relays cover 256 TiB at the same fan-out.
FAN_OUT = 8192
REQUESTS = "shard bigint, block bigint, checks binary, counts binary"
ANSWERS = "block bigint, shard bigint, frequencies binary"


class WeightedShingles(NamedTuple):
    """A block's shingles grouped by document, with their weights and whether each occurs in another document."""

    doc_ids: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray
    is_shared: np.ndarray


def weight(
    term_frequencies: np.ndarray, doc_frequencies: np.ndarray, doc_count: int
) -> np.ndarray:
    """Compute TF-IDF with logarithmic term frequency and an inverse document frequency between 1 and 2.

    Without the IDF floor, text shared by a large cluster of near duplicates would have negligible weight
    compared with each member's few edits, and the cluster would be missed simply because it is large.
    """
    return (1 + np.log(term_frequencies)) * (
        2 - np.log(doc_frequencies) / math.log(max(doc_count, 2))
    )


def map_weighted_shingles(
    documents: DataFrame,
    func: Callable[[WeightedShingles], pa.Table],
    schema: str,
    words: int,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Apply ``func`` to the weighted shingles of each block of documents (``doc_id`` and ``text``).

    Texts are lowercased and split on ASCII whitespace. A text with fewer than ``words`` words yields one shingle.
    With more than ``fan_out`` blocks, counts are aggregated through relays, which does not affect the weights.
    """
    sanitized = documents.select("doc_id", arrays.sanitize_text().alias("text"))
    doc_count, total_bytes = sanitized.agg(
        F.count("*"), F.sum(F.octet_length("text").cast("bigint") + ROW_BYTES)
    ).first()
    block_count = max(math.ceil((total_bytes or 0) / block_bytes), 1)
    range_size = 1 if block_count <= fan_out else math.ceil(math.sqrt(block_count))

    def build_requests(block: pa.Table) -> pa.Table:
        terms = count_shingle_terms(block["text"].combine_chunks(), words)
        return _requests(
            block["block"][0],
            terms.distinct,
            np.bincount(terms.index),
            block_count,
            range_size,
        )

    def process_block(block: pa.Table, answers: pa.Table) -> pa.Table:
        terms = count_shingle_terms(block["text"].combine_chunks(), words)
        doc_frequencies = _merge_shard_frequencies(answers)[terms.index]
        offsets = np.searchsorted(terms.rows, np.arange(len(block) + 1))
        hashes = terms.distinct[terms.index]
        weights = weight(terms.counts, doc_frequencies, doc_count)
        return func(
            WeightedShingles(
                block["doc_id"].to_numpy(),
                offsets,
                hashes,
                weights,
                doc_frequencies > 1,
            )
        )

    # Both passes reuse the same shuffle of the texts.
    blocks = sanitized.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.lit(block_count))
    ).groupBy("block")
    requests = blocks.applyInArrow(build_requests, REQUESTS)
    answers = (
        _answered(requests)
        if range_size == 1
        else _lookup_via_relays(requests, block_count, range_size)
    )
    return blocks.cogroup(answers.groupBy("block")).applyInArrow(process_block, schema)


def _requests(
    sender_id: pa.Scalar,
    hashes: np.ndarray,
    counts: np.ndarray,
    shard_count: int,
    range_size: int = 1,
) -> pa.Table:
    """Pack sorted hashes and counts into one row per ``range_size`` shards. Relays need full hashes to route them."""
    shards, starts = np.unique(
        ((hashes >> 32) * shard_count >> 32) // range_size, return_index=True
    )
    offsets = np.append(starts, len(hashes))
    hash_width = CHECK_BYTES if range_size == 1 else 8
    hash_bytes = (
        hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :hash_width].ravel()
    )
    columns = {
        "shard": shards.astype(np.int64),
        "block": pa.repeat(sender_id, len(shards)),
        "checks": arrays.pack(hash_bytes, offsets * hash_width),
        "counts": arrays.pack(_clip_to_uint32(counts), offsets),
    }
    return pa.table(columns)


def _clip_to_uint32(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32)


def _lookup_via_relays(
    requests: DataFrame, shard_count: int, range_size: int
) -> DataFrame:
    """Return ``ANSWERS`` rows for ranges of ``range_size`` shards.

    Each relay also serves ``range_size`` blocks, so it holds about one block's worth of shingles.
    """

    def deduplicate_hashes(relay_requests: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            arrays.unpack(relay_requests["checks"], "<u8")[0], return_inverse=True
        )

    def forward_requests(relay_requests: pa.Table) -> pa.Table:
        hashes, inverse = deduplicate_hashes(relay_requests)
        counts = np.bincount(
            inverse, arrays.unpack(relay_requests["counts"], np.uint32)[0]
        )
        return _requests(relay_requests["relay"][0], hashes, counts, shard_count)

    def distribute_totals(relay_requests: pa.Table, answers: pa.Table) -> pa.Table:
        totals = _merge_shard_frequencies(answers)[
            deduplicate_hashes(relay_requests)[1]
        ]
        offsets = arrays.unpack(relay_requests["counts"], np.uint32)[1]
        return relay_requests.select(["block", "shard"]).append_column(
            "frequencies", arrays.pack(totals, offsets)
        )

    relays = requests.withColumn(
        "relay", F.col("block") - F.col("block") % range_size + F.col("shard")
    ).groupBy("relay")
    answers = _answered(relays.applyInArrow(forward_requests, REQUESTS))
    return relays.cogroup(answers.groupBy("block")).applyInArrow(
        distribute_totals, ANSWERS
    )


def _merge_shard_frequencies(answers: pa.Table) -> np.ndarray:
    """Concatenate frequencies in shard order. Shards are hash ranges, so this matches the sender's sorted hashes."""
    return arrays.unpack(answers.sort_by("shard")["frequencies"], np.uint32)[0]


def _answered(requests: DataFrame) -> DataFrame:
    return requests.groupBy("shard").applyInArrow(_answer, ANSWERS)


def _answer(requests: pa.Table) -> pa.Table:
    counts, offsets = arrays.unpack(requests["counts"], np.uint32)
    hash_bytes = np.zeros((len(counts), 8), np.uint8)
    hash_bytes[:, :CHECK_BYTES] = arrays.unpack(requests["checks"])[0].reshape(
        -1, CHECK_BYTES
    )
    _, inverse = np.unique(hash_bytes.view(np.uint64).ravel(), return_inverse=True)
    totals = _clip_to_uint32(np.bincount(inverse, counts))
    return requests.select(["block", "shard"]).append_column(
        "frequencies", arrays.pack(totals[inverse], offsets)
    )


def count_shingle_terms(texts: pa.Array, words: int) -> arrays.TermCounts:
    """Count the occurrences of each 64-bit shingle hash per text, ordered by text."""
    hashed_chunks = [
        _hash_shingles(texts[chunk], words) for chunk in arrays.pieces(texts)
    ]
    hashes, counts = (
        np.concatenate(column) for column in zip(*hashed_chunks, strict=True)
    )
    distinct_hashes, inverse = np.unique(hashes, return_inverse=True)
    row_term_keys, occurrences = np.unique(
        arrays.offsets_to_row_indices(arrays.lengths_to_offsets(counts)) << 32
        | inverse,
        return_counts=True,
    )
    return arrays.TermCounts(
        distinct_hashes, row_term_keys & (2**32 - 1), row_term_keys >> 32, occurrences
    )


def _hash_shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in order, and the number of shingles per text."""
    data, offsets = arrays.concat_with_terminator(pc.utf8_lower(texts), b" ")
    starts, ends = arrays.find_token_spans(data, arrays.WHITESPACE_BYTES)
    word_counts = np.diff(np.searchsorted(starts, offsets))
    padded_offsets = arrays.lengths_to_offsets(np.maximum(word_counts, words))
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[arrays.concat_ranges(padded_offsets[:-1], word_counts)] = (
        arrays.hash_spans(data, starts, ends)
    )
    rolling_hashes = np.zeros(len(padded_hashes) - words + 1, np.uint64)
    for i in range(words):
        rolling_hashes = (
            rolling_hashes * 0x9E3779B97F4A7C15
            + padded_hashes[i : i + len(rolling_hashes)]
        )
    counts = np.diff(padded_offsets) - words + 1
    return (
        arrays.splitmix64(
            rolling_hashes[arrays.concat_ranges(padded_offsets[:-1], counts)]
        ),
        counts,
    )
