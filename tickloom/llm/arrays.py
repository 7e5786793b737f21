"""NumPy views of Arrow columns, for vectorized processing in tasks without per-character or per-word Python loops."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 2 * 2**20
ROW_BITS = 16
# Word separators: space, and the ASCII range from tab to carriage return.
WHITESPACE_BYTES = b" \t\n\v\f\r"


def sanitize_text(text: Column | str = "text") -> Column:
    """Make text safe to pass to Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def pieces(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``max_bytes`` bytes to bound task memory. A longer text gets its own slice."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        candidate_stop = np.searchsorted(
            ends, (ends[start - 1] if start else 0) + max_bytes, side="right"
        )
        stop = int(np.clip(candidate_stop, start + 1, start + 2**ROW_BITS))
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the byte size of their ``text`` column, using ``pieces``."""
    for batch in batches:
        for chunk in pieces(batch["text"], max_bytes):
            yield batch[chunk]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the row that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row's values into one binary value, which Spark transfers much faster than an array."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int64)),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a binary or string column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_with_terminator(
    texts: pa.Array, terminator: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, each followed by ``terminator``, and their offsets."""
    return unpack(
        pc.binary_join_element_wise(
            texts.cast(pa.binary()), pa.scalar(terminator), pa.scalar(b"")
        )
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, each text followed by a line feed, and their offsets."""
    data, _ = concat_with_terminator(texts, b"\n")
    points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    return points, lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)


def all_characters() -> np.ndarray:
    """Return every Unicode code point as a string, for building lookup tables."""
    return np.arange(0x110000, dtype=np.uint32).view("U1")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers that mixes all bits."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def find_token_spans(
    data: np.ndarray, separators: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of non-separator bytes. ``data`` must end with a separator."""
    is_token_byte = np.ones(256, bool)
    is_token_byte[list(separators)] = False
    boundaries = np.flatnonzero(np.diff(is_token_byte.take(data), prepend=False))
    return boundaries[0::2], boundaries[1::2]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    block_counts = (ends - starts + 7) // 8
    block_indices = concat_ranges(np.zeros_like(starts), block_counts)
    block_starts = np.repeat(starts, block_counts) + 8 * block_indices
    remaining_bytes = np.repeat(ends, block_counts) - block_starts
    blocks = windows[block_starts] << (64 - 8 * np.minimum(remaining_bytes, 8)).astype(
        np.uint64
    )
    salts = remaining_bytes.astype(np.uint64) * 0x9E3779B97F4A7C15
    return np.add.reduceat(
        splitmix64(blocks + salts), lengths_to_offsets(block_counts)[:-1]
    )


class TermCounts(NamedTuple):
    """A sparse document-term matrix: term ``distinct[index[i]]`` occurs ``counts[i]`` times in row ``rows[i]``."""

    distinct: np.ndarray | pa.Array
    index: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    def totals(self, row_mask: np.ndarray | None = None) -> np.ndarray:
        """Return each term's total count over all rows, or over the rows selected by ``row_mask``."""
        counts = self.counts if row_mask is None else self.counts * row_mask[self.rows]
        return np.bincount(self.index, counts, len(self.distinct)).astype(np.int64)

    def row_sums(self, row_count: int, values: np.ndarray | None = None) -> np.ndarray:
        """Return the sum of each row's term values, or its term count if ``values`` is omitted."""
        return np.bincount(
            self.rows,
            self.counts if values is None else self.counts * values[self.index],
            row_count,
        )


def count_keys_per_row(keys: np.ndarray, row_indices: np.ndarray) -> TermCounts:
    """Count keys of up to 48 bits in each row of a chunk. Terms are returned in ascending order."""
    pairs = keys.astype(np.int64, copy=False).view(np.uint64) << ROW_BITS
    pairs |= row_indices.view(np.uint64)
    pairs.sort()
    pair_offsets = _run_offsets(pairs)
    pairs = pairs.take(pair_offsets[:-1])
    row_indices = (pairs & (2**ROW_BITS - 1)).view(np.int64)
    pairs >>= ROW_BITS
    key_offsets = _run_offsets(pairs)
    return TermCounts(
        pairs.take(key_offsets[:-1]).view(np.int64),
        offsets_to_row_indices(key_offsets),
        row_indices,
        np.diff(pair_offsets),
    )


def _run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def grams(
    symbols: np.ndarray, offsets: np.ndarray, length: int, bits: int
) -> TermCounts:
    """Count n-grams per row, each packed into one integer with its first symbol highest. Texts are left-padded with zeros."""
    padded = np.concatenate([np.zeros(length - 1, symbols.dtype), symbols])
    keys = np.zeros(len(symbols), np.int64)
    for position in range(length):
        keys <<= bits
        keys |= padded[position : position + len(keys)]
    starts, sizes = offsets[:-1], np.diff(offsets)
    for position in range(length - 1):
        keys[starts[sizes > position] + position] &= 2 ** ((position + 1) * bits) - 1
    return count_keys_per_row(keys, offsets_to_row_indices(offsets))
