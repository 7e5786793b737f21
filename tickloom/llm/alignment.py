"""Align two tokenizations of each text and count corresponding tokens, for cross-tokenizer distillation.

A token from tokenizer A and a token from tokenizer B are *linked* if their byte spans overlap. Token
boundaries shared by both tokenizers split a text into *groups*. The first pass aligns all texts and
counts the linked id pairs. A minimal perfect hash over the distinct pairs indexes those counts. The
second pass realigns the texts and looks up each link, so texts and links are never shuffled.

If the pairs do not fit in one lookup table, the main table holds the most common ones. The few
unmatched links are extracted, and only those are resolved against the remaining tables, one at a time.
"""

from collections.abc import Iterator
from dataclasses import astuple
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import arrays
from tickloom.llm.perfect_hash import PerfectHash, tree_aggregate_counts
from tickloom.llm.tokenizer_pair import TokenizerPair
from tickloom.operators import skew
from tickloom.sources.scratch import materialize

# A pair key stores the A id in this many low bits and the B id in the bits above.
ID_BITS = 32
# At 21 bytes per pair, a lookup table takes at most 42 MiB.
TABLE_PAIRS = 2**21
# Large text chunks contain more repeated words, while small id chunks stay in the CPU cache.
TEXT_PIECE_BYTES = 16 * 2**20
ID_PIECE_BYTES = 2**17
# Number of buffered pairs above which a task merges its partial counts, flushing them if still large.
HELD_PAIRS = 2**20
# Pairs are ranked by how many partial counts contain them, on a log scale with this many levels per doubling.
LEVELS_PER_DOUBLING = 8

_TOKENS = "doc_id bigint, a_ids binary, b_ids binary"
_SUMS = "n_best bigint, count_sum bigint"
_ALIGNED = f"doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, {_SUMS}, groups string"
# Join key: a row's storage location is unique, even for duplicate rows and null ids.
_PLACE = ["file_name", "row_index"]
_SET_ASIDE = "file_name string, row_index bigint, keys binary"
_A_ENDS, _B_ENDS = 1, 2
# The separator after an id: within a list, after a group's A ids, after its B ids, and at the end of a text.
_SEPARATORS = (",", "|", ";", "")


class Alignment(NamedTuple):
    """The concatenated ids of a chunk of texts and, for each link, both token indices and which tokens end there."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_offsets: np.ndarray
    b_offsets: np.ndarray
    a_places: np.ndarray
    b_places: np.ndarray
    endings: np.ndarray

    def pair_keys(self) -> np.ndarray:
        return self.b_ids.take(self.b_places).astype(
            np.int64
        ) << ID_BITS | self.a_ids.take(self.a_places)

    def link_offsets(self) -> np.ndarray:
        """Return the start offset of each text's links, followed by the final end offset."""
        return np.searchsorted(self.a_places, self.a_offsets)

    def written_groups(self, id_strings: pa.Array) -> pa.Array:
        """Format each text as ``a1,a2|b1;a3|b2,b3``. ``id_strings`` holds every id combined with each separator."""
        closing_links = np.flatnonzero(self.endings == _A_ENDS | _B_ENDS)
        group_ends = np.column_stack(
            [self.a_places.take(closing_links), self.b_places.take(closing_links)]
        )
        list_sizes = np.diff(group_ends, axis=0, prepend=-1).ravel()
        is_a = np.repeat(np.tile([True, False], len(closing_links)), list_sizes)
        entries = np.empty(len(is_a), np.int32)
        entries[is_a], entries[~is_a] = self.a_ids, self.b_ids
        entries *= len(_SEPARATORS)
        entries[np.cumsum(list_sizes) - 1] += np.tile(
            np.int32([1, 2]), len(closing_links)
        )
        offsets = self.a_offsets + self.b_offsets
        entries[np.unique(offsets)[1:] - 1] += 1
        formatted, entry_offsets = arrays.unpack(id_strings.take(entries))
        return arrays.pack(formatted, entry_offsets[offsets]).view(pa.string())


class Aligner(NamedTuple):
    """Aligns packed token ids, given the byte length of each A and B token and the dtype of the ids."""

    a_lengths: np.ndarray
    b_lengths: np.ndarray
    id_type: np.dtype

    def pieces(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Alignment]]:
        """Yield small chunks of rows with their alignment. Each span between two token boundaries is exactly one link."""
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in arrays.pieces(batch["a_ids"], ID_PIECE_BYTES)
        ):
            a_ids, a_offsets = arrays.unpack(rows["a_ids"], self.id_type)
            b_ids, b_offsets = arrays.unpack(rows["b_ids"], self.id_type)
            a_ends = np.cumsum(self.a_lengths.take(a_ids))
            b_ends = np.cumsum(self.b_lengths.take(b_ids))
            byte_flags = np.zeros(a_ends.max(initial=0) + 1, np.uint8)
            byte_flags[a_ends] = _A_ENDS
            byte_flags[b_ends] |= _B_ENDS
            end_flags = byte_flags.compress(byte_flags > 0)
            a_indices, b_indices = (
                arrays.lengths_to_offsets(end_flags & flag > 0)[:-1]
                for flag in (_A_ENDS, _B_ENDS)
            )
            yield rows, Alignment(
                a_ids, b_ids, a_offsets, b_offsets, a_indices, b_indices, end_flags
            )


class PairCounts(NamedTuple):
    """A perfect hash over a set of pairs, with the corpus-wide link count for each slot."""

    slots: PerfectHash
    counts: np.ndarray

    @classmethod
    def of(cls, pairs: DataFrame, partial_counts: DataFrame) -> "PairCounts":
        perfect_hash = PerfectHash.build(
            pairs.select("key").toArrow()["key"].to_numpy()
        )
        return cls(perfect_hash, tree_aggregate_counts(partial_counts, perfect_hash))

    def highest(self, previous_max: np.ndarray) -> np.ndarray:
        """Return the maximum count per B id across these pairs and ``previous_max``."""
        max_counts = previous_max.copy()
        np.maximum.at(max_counts, self.slots.keys >> ID_BITS, self.counts)
        return max_counts

    def table(self, highest: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the hash arrays, counts and a mask of each B id's top counts. An extra last slot is for unknown pairs."""
        is_best = self.counts == highest[self.slots.keys >> ID_BITS]
        return *self.slots, np.append(self.counts, 0), np.append(is_best, False)


def align(
    documents: DataFrame, tokenizers: TokenizerPair, table_pairs: int = TABLE_PAIRS
) -> DataFrame:
    """Return each row's ``doc_id``, token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links`` and link statistics.

    ``count_sum`` is the sum, over the row's links, of the corpus-wide link count of the same id pair.
    ``n_best`` counts the links whose pair is the most frequent for its B id, including ties. ``groups``
    lists the ids, as in ``a1,a2|b1;a3|b2,b3``. Null or empty texts, and texts that a tokenizer cannot
    represent, have no tokens and yield zeros and an empty string. Duplicate rows and null ids are treated
    like any other row. A long text is aligned in a single task, in linear time and memory. Extra columns
    are ignored regardless of their names, and empty input produces empty output.

    Texts are tokenized once and the ids are materialized. The vocabularies bound the number of pairs. If it
    exceeds ``table_pairs``, by any amount, the ids are scanned one more time and joined to the sums of
    their rare links. The results are the same either way.
    """
    sc = documents.sparkSession.sparkContext
    aligner = Aligner(
        *(
            pc.binary_length(token_bytes).to_numpy()
            for token_bytes in tokenizers.spellings
        ),
        tokenizers.id_type,
    )
    tokens = materialize(_tokenize(documents, sc.broadcast(astuple(tokenizers))))
    partial_counts = materialize(_count_links(tokens, aligner))
    common_pairs, rare_partitions = _split_pairs(partial_counts, table_pairs)
    common_counts = PairCounts.of(common_pairs, partial_counts)
    max_counts = common_counts.highest(np.zeros(len(aligner.b_lengths), np.int64))

    rows = _with_zero_sums(tokens)
    if rare_partitions:
        keyed_tokens = tokens.select("*", *(f"_metadata.{name}" for name in _PLACE))
        unmatched = _with_zero_sums(
            _find_unmatched_links(
                keyed_tokens, aligner, sc.broadcast(tuple(common_counts.slots))
            )
        )
        for partition in rare_partitions:
            rare_counts = PairCounts.of(partition, partial_counts)
            # No other partition contains these B ids, so their maximum counts are final.
            max_counts = rare_counts.highest(max_counts)
            table = sc.broadcast(rare_counts.table(max_counts))
            unmatched = materialize(_resolve_unmatched_links(unmatched, table))
            table.unpersist()
        rows = skew.attach(
            keyed_tokens, unmatched.drop("keys"), _PLACE, "left", stored=True
        ).drop(*_PLACE)
        rows = rows.fillna(0, ["n_best", "count_sum"])
    return _build_alignment_rows(
        rows, aligner, sc.broadcast(common_counts.table(max_counts))
    )


def _tokenize(documents: DataFrame, tokenizers: Broadcast) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer_pair = TokenizerPair(*tokenizers.value)
        for batch in arrays.split_batches(batches, TEXT_PIECE_BYTES):
            a_ids, b_ids = tokenizer_pair.encode(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "a_ids": a_ids, "b_ids": b_ids}
            )
            pa.default_memory_pool().release_unused()

    rows = documents.select(
        F.col("doc_id").cast("bigint"), arrays.sanitize_text().alias("text")
    )
    return rows.mapInArrow(encode_batches, _TOKENS)


def _count_links(tokens: DataFrame, aligner: Aligner) -> DataFrame:
    """Return per-task partial counts: the ``key`` of each pair seen and the ``count`` of its links."""

    def merge_counts(
        buffer: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*buffer, strict=True))
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return unique_keys, np.bincount(inverse, counts).astype(np.int64)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for _, alignment in aligner.pieces(batches):
            buffer.append(np.unique(alignment.pair_keys(), return_counts=True))
            if sum(len(keys) for keys, _ in buffer) > HELD_PAIRS:
                buffer = [merge_counts(buffer)]
                if len(buffer[0][0]) > HELD_PAIRS // 2:
                    yield pa.record_batch(list(buffer.pop()), ["key", "count"])
        if buffer:
            yield pa.record_batch(list(merge_counts(buffer)), ["key", "count"])

    return tokens.mapInArrow(count_batches, "key bigint, count bigint")


def _split_pairs(
    partial_counts: DataFrame, max_pairs: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return up to ``max_pairs`` of the most common pairs, and any others split by ``_partition_pairs``."""
    level_expr = F.floor(LEVELS_PER_DOUBLING * F.log2(F.count("*")))
    pairs = materialize(partial_counts.groupBy("key").agg(level_expr.alias("level")))
    total = 0
    # Collects at most a few hundred rows.
    for level, count in sorted(pairs.groupBy("level").count().collect(), reverse=True):
        if (total := total + count) > max_pairs:
            return pairs.where(F.col("level") > level), _partition_pairs(
                pairs.where(F.col("level") <= level), max_pairs
            )
    return pairs, []


def _partition_pairs(pairs: DataFrame, max_pairs: int) -> list[DataFrame]:
    """Range-partition the pairs by B id. Each partition has at most ``max_pairs`` pairs or a single id."""
    b_id_expr, starts, partition_size = F.shiftright("key", ID_BITS), [0], 0
    # Collects at most one row per entry in B's vocabulary.
    for b_id, count in sorted(pairs.groupBy(b_id_expr).count().collect()):
        if partition_size and partition_size + count > max_pairs:
            starts, partition_size = [*starts, b_id], 0
        partition_size += count
    stops = [*starts[1:], 2**ID_BITS]
    return [
        pairs.where(b_id_expr.between(start, stop - 1))
        for start, stop in zip(starts, stops, strict=True)
    ]


def _with_zero_sums(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        dict.fromkeys(("n_best", "count_sum"), F.lit(0).cast("bigint"))
    )


def _row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(arrays.lengths_to_offsets(values)[offsets])


def _add_lookup_sums(
    table: Broadcast, rows: pa.RecordBatch, keys: np.ndarray, offsets: np.ndarray
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return each row's sums updated with the links found in the lookup table, and a mask of unmatched links."""
    *hash_arrays, counts, is_best = table.value
    slots = PerfectHash(*hash_arrays).slots(keys)
    increments = {"n_best": is_best.take(slots), "count_sum": counts.take(slots)}
    return {
        name: rows[name].to_numpy() + _row_sums(values, offsets)
        for name, values in increments.items()
    }, slots < 0


def _pack_unmatched_links(
    rows: pa.RecordBatch, keys: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> dict[str, pa.Array]:
    packed = arrays.pack(keys[mask], arrays.lengths_to_offsets(mask)[offsets])
    return {name: rows[name] for name in _PLACE} | {"keys": packed}


def _find_unmatched_links(
    keyed_tokens: DataFrame, aligner: Aligner, hash_arrays: Broadcast
) -> DataFrame:
    """Return the ``keys`` of links missing from the perfect hash, for each row that has any."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        perfect_hash = PerfectHash(*hash_arrays.value)
        for rows, alignment in aligner.pieces(batches):
            keys = alignment.pair_keys()
            yield pa.record_batch(
                _pack_unmatched_links(
                    rows, keys, alignment.link_offsets(), perfect_hash.slots(keys) < 0
                )
            )

    return keyed_tokens.mapInArrow(filter_batches, _SET_ASIDE).where(
        F.length("keys") > 0
    )


def _resolve_unmatched_links(unmatched: DataFrame, table: Broadcast) -> DataFrame:
    """Add the links found in the lookup table to each row's sums and remove them from its ``keys``."""

    def resolve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in arrays.pieces(batch["keys"])
        ):
            keys, offsets = arrays.unpack(rows["keys"], np.int64)
            sums, is_unmatched = _add_lookup_sums(table, rows, keys, offsets)
            yield pa.record_batch(
                _pack_unmatched_links(rows, keys, offsets, is_unmatched) | sums
            )

    return unmatched.mapInArrow(resolve_batches, f"{_SET_ASIDE}, {_SUMS}")


def _build_alignment_rows(
    tokens: DataFrame, aligner: Aligner, table: Broadcast
) -> DataFrame:
    """Realign each row, add the links found in the lookup table to its sums, and format its groups."""

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = range(max(len(aligner.a_lengths), len(aligner.b_lengths)))
        id_strings = pa.array(
            [f"{token_id}{separator}" for token_id in ids for separator in _SEPARATORS]
        )
        for rows, alignment in aligner.pieces(batches):
            offsets = alignment.link_offsets()
            sums, _ = _add_lookup_sums(table, rows, alignment.pair_keys(), offsets)
            sizes = {
                "n_a": np.diff(alignment.a_offsets),
                "n_b": np.diff(alignment.b_offsets),
                "n_groups": _row_sums(alignment.endings == _A_ENDS | _B_ENDS, offsets),
                "n_links": np.diff(offsets),
            }
            groups = alignment.written_groups(id_strings)
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], **sizes, **sums, "groups": groups}
            )

    return tokens.mapInArrow(align_batches, _ALIGNED)
