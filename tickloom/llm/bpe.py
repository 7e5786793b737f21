"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizer.json`` file.

A word is stored as a contiguous array of symbols and an array of merge ranks for adjacent symbols.
Each step finds the minimum rank, merges that pair and recomputes the two neighboring ranks.
The steps are vectorized across all distinct words in a batch, with one matrix row per word.

Null text is treated as empty and encodes to no ids. Each input row yields one output row, including duplicates.
"""

import heapq
import json
import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickloom.llm import arrays

# Scanning is quadratic in word length, so longer words keep their ranks in a heap.
SHORT_WORD_BYTES = 48
NO_MERGE = np.iinfo(np.int32).max
# Default split pattern of the byte-level pre-tokenizer, used when the file does not define one.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u021f]")


class Vocabulary:
    """A byte-level BPE tokenizer with an optional end-of-word suffix. Unsupported settings raise ``ValueError``.

    Special tokens in a text map to their own ids, and none are inserted. Truncation and padding are not applied.
    """

    def __init__(self, description: dict):
        model = description["model"]
        added_tokens = description.get("added_tokens") or []
        _require_supported(model["type"] == "BPE", "a model other than BPE")
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
            _require_supported(not model.get(option), option)
        self._normalizers = [
            _build_normalizer(step)
            for step in _flatten_steps(description.get("normalizer"), "normalizers")
        ]
        self._words = regex.compile(
            _word_pattern(
                _flatten_steps(description.get("pre_tokenizer"), "pretokenizers")
            )
        )
        empty_model_config = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._preparer = Tokenizer.from_str(
            json.dumps(description | empty_model_config)
        )

        for token in added_tokens:
            is_plain = not any(
                token.get(flag) for flag in ("single_word", "lstrip", "rstrip")
            )
            _require_supported(
                is_plain and not (token.get("normalized") and self._normalizers),
                "matching rules of added tokens",
            )
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        vocab, alphabet = model["vocab"], _byte_alphabet()
        suffix = model.get("end_of_word_suffix") or ""
        self._inner_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._final_ids = np.array(
            [vocab[char + suffix] for char in alphabet], np.int32
        )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        ranks = {
            vocab[left] << 32 | vocab[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self._pairs = pd.Index(np.fromiter(ranks, np.int64))
        self._pair_ranks = np.array([*ranks.values(), NO_MERGE], np.int32)
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )

        decoder = (description.get("decoder") or {}).get("type")
        _require_supported(decoder in (None, "ByteLevel"), f"the decoder {decoder}")
        self._separator = b"" if decoder else b" "
        self._spellings = build_decode_table(
            vocab | self._special_ids, as_bytes=decoder is not None
        )

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a local ``tokenizer.json``. The vocabulary is serialized with the tasks, so executors do not need the file."""
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text's ids."""
        words: list[str | None] = []
        special_ids, word_offsets = [], [0]
        for text in texts:
            for i, segment in enumerate(self._specials.split(text)):
                if i % 2:
                    words.append(None)
                    special_ids.append(self._special_ids[segment])
                else:
                    words += self._split(segment)
            word_offsets.append(len(words))

        dict_encoded = pa.array(words, pa.string()).dictionary_encode()
        ids, starts, lengths = self._encode_words(
            *arrays.unpack(dict_encoded.dictionary)
        )
        # Treat each special token as an additional word with a single id.
        word_indices = dict_encoded.indices.fill_null(-1).to_numpy().copy()
        special_indices = np.arange(len(special_ids))
        word_indices[word_indices < 0] = len(starts) + special_indices
        starts = np.concatenate([starts, len(ids) + special_indices])[word_indices]
        lengths = np.concatenate([lengths, np.ones_like(special_indices)])[word_indices]
        ids = np.concatenate([ids, np.array(special_ids, np.int32)])
        return (
            ids[arrays.concat_ranges(starts, lengths)],
            arrays.lengths_to_offsets(lengths)[word_offsets],
        )

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.encode(texts)[1])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row's ids to text, including special tokens. Unknown ids are skipped."""
        tokens = self._spellings.take(
            np.where(
                (ids >= 0) & (ids < len(self._spellings)), ids, len(self._spellings) - 1
            )
        )
        if tokens.null_count:
            offsets = arrays.lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        joined = pc.binary_join(
            arrays.lists(tokens.drop_null(), offsets), pa.scalar(self._separator)
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _split(self, text: str) -> list[str]:
        """Split text into words. Falls back to ``tokenizers`` for recent characters, on which Unicode versions disagree."""
        if any(map(_is_recent_unicode, set(_NON_LATIN_PATTERN.findall(text)))):
            text = (
                self._preparer.normalizer.normalize_str(text)
                if self._normalizers
                else text
            )
            return [
                text[start:end]
                for _, (start, end) in self._preparer.pre_tokenizer.pre_tokenize_str(
                    text
                )
            ]
        for normalize in self._normalizers:
            text = normalize(text)
        return self._words.findall(text)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return self._pair_ranks[self._pairs.get_indexer(pairs.ravel())].reshape(
            pairs.shape
        )

    def _encode_words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge each word's byte-level ids in place. Return the id array and each word's start offset and id count."""
        starts, sizes = offsets[:-1], np.diff(offsets)
        ids, lengths = self._inner_ids[data], sizes.copy()
        last_positions = offsets[1:][sizes > 0] - 1
        ids[last_positions] = self._final_ids[data[last_positions]]
        for word in np.flatnonzero(sizes > SHORT_WORD_BYTES):
            merged = self._merge_long(ids[starts[word] : offsets[word + 1]])
            ids[starts[word] : starts[word] + len(merged)], lengths[word] = merged, len(
                merged
            )

        # Each step shortens every word in the matrix by one symbol, so shorter words are added when the width matches.
        max_width = int(sizes[sizes <= SHORT_WORD_BYTES].max(initial=1))
        words = np.empty(0, int)
        symbols = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 0, -1):
            new_words = np.flatnonzero(sizes == width)
            new_symbols = ids[starts[new_words, None] + np.arange(width)]
            words = np.concatenate([words, new_words])
            symbols = np.concatenate([symbols, new_symbols])
            ranks = np.concatenate(
                [ranks, self._ranks(new_symbols[:, :-1], new_symbols[:, 1:])]
            )
            done = ranks.min(axis=1, initial=NO_MERGE) == NO_MERGE
            ids[starts[words[done], None] + np.arange(width)], lengths[words[done]] = (
                symbols[done],
                width,
            )
            if width > 1:
                words, (symbols, ranks) = words[~done], self._merge_lowest(
                    symbols[~done], ranks[~done]
                )
        return ids, starts, lengths

    def _merge_lowest(
        self, symbols: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the lowest-ranked pair in each row, choosing the leftmost on ties."""
        row_count, width = symbols.shape
        rows = np.arange(row_count)
        merge_pos = ranks.argmin(axis=1)
        symbols[rows, merge_pos + 1] = self._merged_ids[ranks[rows, merge_pos]]
        keep_mask = np.arange(width) != merge_pos[:, None]
        symbols = symbols[keep_mask].reshape(row_count, width - 1)
        ranks = ranks[keep_mask[:, :-1]].reshape(row_count, width - 2)
        for boundary in (merge_pos - 1, merge_pos):
            row = np.flatnonzero((boundary >= 0) & (boundary < width - 2))
            ranks[row, boundary[row]] = self._ranks(
                symbols[row, boundary[row]], symbols[row, boundary[row] + 1]
            )
        return symbols, ranks

    def _merge_long(self, word: np.ndarray) -> list[int]:
        """Merge a long word using a linked list and a min-heap of ranks, in the same order as ``_merge_lowest``."""
        symbols, end = word.tolist(), len(word)
        ranks = [*self._ranks(word[:-1], word[1:]).tolist(), NO_MERGE]
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank != NO_MERGE]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            symbols[pos], symbols[removed_pos], ranks[removed_pos] = (
                int(self._merged_ids[rank]),
                None,
                NO_MERGE,
            )
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for left in (prev_pos[pos], pos):
                if left >= 0:
                    pair = (
                        symbols[left] << 32 | symbols[next_pos[left]]
                        if next_pos[left] < end
                        else -1
                    )
                    ranks[left] = int(
                        self._pair_ranks[
                            self._pairs.get_loc(pair) if pair in self._pairs else -1
                        ]
                    )
                    if ranks[left] != NO_MERGE:
                        heapq.heappush(heap, (ranks[left], left))
        return [symbol for symbol in symbols if symbol is not None]


def encode(
    documents: DataFrame, vocabulary: Vocabulary, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each row's ``text``, returning the integer ``keys`` columns and a ``token_ids`` array."""

    def build_columns(ids: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
        return {"token_ids": arrays.lists(ids, offsets)}

    return _encode_documents(
        documents, vocabulary, build_columns, "token_ids array<int>", keys
    )


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``packed_ids`` as little-endian 32-bit integers, and the ``decoded`` text, in one pass."""

    def build_columns(ids: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
        return {
            "packed_ids": arrays.pack(ids.astype("<u4"), offsets),
            "decoded": vocabulary.decode(ids, offsets),
        }

    return _encode_documents(
        documents, vocabulary, build_columns, "packed_ids binary, decoded string"
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``. Null and unknown ids are skipped."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["token_ids"]).fill_null(0).to_numpy()
            texts = vocabulary.decode(
                batch["token_ids"].flatten().fill_null(-1).to_numpy(),
                arrays.lengths_to_offsets(lengths),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    rows = encoded.select(F.col("doc_id").cast("bigint"), "token_ids")
    return rows.mapInArrow(decode_batches, "doc_id bigint, text string")


def _encode_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    build_columns: Callable,
    schema: str,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            encoded = build_columns(*vocabulary.encode(batch["text"].to_pylist()))
            yield pa.record_batch({key: batch[key] for key in keys} | encoded)

    rows = documents.select(
        *(F.col(key).cast("bigint") for key in keys),
        arrays.sanitize_text().alias("text"),
    )
    return rows.mapInArrow(
        encode_batches, "".join(f"{key} bigint, " for key in keys) + schema
    )


def _is_recent_unicode(character: str) -> bool:
    """Return whether the character may be a letter, mark or number added after Unicode 3.2."""
    return (
        unicodedata.ucd_3_2_0.category(character) == "Cn"
        and unicodedata.category(character)[0] in "LMNC"
    )


def _require_supported(is_supported: bool, feature: str) -> None:
    if not is_supported:
        raise ValueError(f"the tokenizer uses {feature}, which is not supported")


def _flatten_steps(component: dict | None, children_key: str) -> list[dict]:
    """Flatten a normalizer or pre-tokenizer config into a list of steps."""
    if component is None:
        return []
    if component["type"] != "Sequence":
        return [component]
    return [
        step
        for child in component[children_key]
        for step in _flatten_steps(child, children_key)
    ]


def _extract_pattern(step: dict) -> str:
    return step["pattern"].get("Regex") or regex.escape(step["pattern"]["String"])


def _build_normalizer(step: dict) -> Callable[[str], str]:
    if step["type"] == "Lowercase":
        # The tokenizers library lowercases each character independently, so a capital sigma never becomes a final sigma.
        return lambda text: text.replace("Σ", "σ").lower()
    if step["type"] == "Replace":
        return partial(
            regex.compile(_extract_pattern(step)).sub,
            step["content"].replace("\\", r"\\"),
        )
    _require_supported(
        step["type"] in ("NFC", "NFD", "NFKC", "NFKD"), f"the normalizer {step['type']}"
    )
    return partial(unicodedata.normalize, step["type"])


def _word_pattern(steps: list[dict]) -> str:
    """Return the regex that matches words, given a byte-level step preceded by at most one split step."""
    _require_supported(
        bool(steps) and steps[-1]["type"] == "ByteLevel", "no byte-level pre-tokenizer"
    )
    *splits, byte_level = steps
    _require_supported(not byte_level.get("add_prefix_space"), "add_prefix_space")
    if byte_level.get("use_regex", True):
        _require_supported(not splits, "two splitting steps")
        return BYTE_LEVEL_PATTERN
    split_configs = [
        (step["type"], step.get("behavior"), step.get("invert")) for step in splits
    ]
    _require_supported(
        split_configs == [("Split", "Removed", True)],
        "a split that does not keep just its matches",
    )
    _require_supported(
        regex.compile(_extract_pattern(splits[0])).groups == 0,
        "a split with capturing groups",
    )
    return _extract_pattern(splits[0])


def _byte_alphabet() -> list[str]:
    """Return the character for each byte. Visible Latin-1 bytes map to themselves, the rest to U+0100 onward."""
    substitutes = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != 32 else next(substitutes))
        for byte in range(256)
    ]


def build_decode_table(vocab: dict[str, int], as_bytes: bool) -> pa.Array:
    """Build a lookup table from token id to decoded bytes, with nulls for unused ids and a trailing null sentinel."""
    char_to_byte = {char: byte for byte, char in enumerate(_byte_alphabet())}
    decode_table: list[bytes | None] = [None] * (max(vocab.values()) + 2)
    for token, token_id in vocab.items():
        is_byte_level = as_bytes and all(char in char_to_byte for char in token)
        decode_table[token_id] = (
            bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
        )
    return pa.array(decode_table, pa.binary())
