"""Encode the same bytes with both a byte-level BPE tokenizer and a SentencePiece tokenizer."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickloom.llm import arrays, bpe

WORDS_PER_CALL = 10_000
# All Unicode whitespace characters are below this code point.
_WHITESPACE_CODEPOINT_LIMIT = 0x3001


@dataclass(frozen=True)
class TokenizerPair:
    """A ``tokenizer.json`` (A) and a SentencePiece model (B), held in memory so executors need neither file."""

    a_json: str
    b_model: bytes

    @classmethod
    def from_files(cls, a_path: str, b_path: str) -> "TokenizerPair":
        """Load and validate both tokenizers. Each must start a new token at a space after a word, as nearly all do."""
        contents = Path(a_path).read_text(encoding="utf-8"), Path(b_path).read_bytes()
        config = json.loads(contents[0])
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
        ):
            raise ValueError(f"{a_path} is not a plain byte-level tokenizer")
        if any(
            b" " in piece.lstrip(b" ")
            for piece in cls(*contents).spellings[1].to_pylist()
        ):
            raise ValueError(f"{b_path} has pieces that span words")
        return cls(*contents)

    @cached_property
    def _a(self) -> Tokenizer:
        # Spark already runs one task per core, so extra threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.a_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _b(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.b_model)

    @cached_property
    def spellings(self) -> tuple[pa.Array, pa.Array]:
        """The decode tables of A and B, mapping each token id to its bytes."""

        def decode_piece(token_id: int) -> bytes:
            piece = self._b.id_to_piece(token_id)
            return (
                bytes.fromhex(piece[3:-1])
                if self._b.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )

        a_decode_table = bpe.build_decode_table(
            self._a.get_vocab(), as_bytes=True
        ).fill_null(b"")
        return a_decode_table, pa.array(
            map(decode_piece, range(self._b.vocab_size())), pa.binary()
        )

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype that can hold every token id of both tokenizers."""
        return np.min_scalar_type(max(map(len, self.spellings)))

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the packed token ids from A and B for each text, prefixed with a space.

        Special-token strings are treated as plain text. A text gets no tokens if it is empty, or if either
        tokenizer fails to round-trip its bytes. Words are deduplicated before tokenization, which avoids
        most of the work.
        """
        data, offsets = arrays.unpack(
            pc.binary_join_element_wise(b" ", texts.cast(pa.binary()), b"")
        )
        boundaries = _find_word_boundaries(data, offsets)
        words = arrays.pack(data, boundaries).dictionary_encode()
        first_word_indices = np.searchsorted(boundaries, offsets)
        encoders = (
            lambda batch: [
                encoding.ids
                for encoding in self._a.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ],
            # SentencePiece adds the leading space itself.
            lambda batch: self._b.encode([word[1:] for word in batch], num_threads=1),
        )
        encoded = [
            self._encode_words(words.dictionary, *codec)
            for codec in zip(encoders, self.spellings, strict=True)
        ]
        is_lossless = (encoded[0][1] & encoded[1][1]).take(words.indices.to_numpy())
        has_tokens = np.logical_and.reduceat(is_lossless, first_word_indices[:-1]) & (
            np.diff(offsets) > 1
        )

        def pack_ids_per_text(ids_per_word: pa.Array) -> pa.Array:
            ids, word_offsets = arrays.unpack(
                ids_per_word.take(words.indices), self.id_type
            )
            return pc.if_else(
                has_tokens, arrays.pack(ids, word_offsets[first_word_indices]), b""
            )

        return pack_ids_per_text(encoded[0][0]), pack_ids_per_text(encoded[1][0])

    def _encode_words(
        self, words: pa.Array, encode: Callable, decode_table: pa.Array
    ) -> tuple[pa.Array, np.ndarray]:
        """Return each word's packed token ids and whether they decode back to the word."""
        packed, is_lossless = [], []
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL]
            encoded = encode(batch.cast(pa.string()).to_pylist())
            ids = np.fromiter(chain.from_iterable(encoded), self.id_type)
            offsets = arrays.lengths_to_offsets(
                np.fromiter(map(len, encoded), np.int64)
            )
            decoded, token_offsets = arrays.unpack(decode_table.take(ids))
            packed.append(arrays.pack(ids, offsets))
            is_lossless.append(
                pc.equal(arrays.pack(decoded, token_offsets[offsets]), batch)
            )
        return pa.concat_arrays(packed), pa.concat_arrays(is_lossless).to_numpy(
            zero_copy_only=False
        )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of each interior space that follows a non-whitespace character.

    Splitting here is safe: no token of either tokenizer spans such a boundary or depends on context across it.
    """
    whitespace_sequences = [
        chr(code_point).encode()
        for code_point in range(_WHITESPACE_CODEPOINT_LIMIT)
        if chr(code_point).isspace()
    ]
    may_end_whitespace = np.isin(
        np.arange(256), [sequence[-1] for sequence in whitespace_sequences]
    )
    is_boundary = np.append(data == ord(" "), True)
    ambiguous_offsets = np.flatnonzero(is_boundary[1:] & may_end_whitespace[data]) + 1
    for sequence in whitespace_sequences:
        preceding_bytes = data.take(
            ambiguous_offsets[:, None] + np.arange(-len(sequence), 0), mode="clip"
        )
        is_boundary[
            ambiguous_offsets[(preceding_bytes == list(sequence)).all(axis=1)]
        ] = False
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
