"""Document-level statistics that distinguish prose from low-quality text in any whitespace-delimited language."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.llm import arrays

STATISTIC_NAMES = (
    "words",
    "mean_word_bytes",
    "short_word_share",
    "distinct_word_share",
    "stutter_share",
    "letter_share",
    "capital_share",
    "digit_share",
    "symbol_share",
    "punctuation_share",
    "sentences_per_word",
    "words_per_line",
    "distinct_line_share",
    "finished_line_share",
)
SHORT_WORD_BYTES = 3
SENTENCE_END_CHARS = ".!?"
PAUSE_PUNCTUATION = ",;:'\"()-"
SYMBOL, SMALL, CAPITAL, DIGIT, SPACE, SENTENCE_END, PAUSE = range(7)


def text_statistics(text: Column | str = "text") -> Column:
    """Return a struct with a finite double for each of ``STATISTIC_NAMES``; all are 0 for a null or empty text.

    Character ratios exclude whitespace, and ``capital_share`` is relative to the number of letters.
    ``stutter_share`` is the fraction of words that repeat the preceding word.
    """
    char_classes = _build_character_classes()

    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_measure(texts[chunk], char_classes) for chunk in arrays.pieces(texts)]
        )

    return F.arrow_udf(
        compute_batch_statistics,
        ", ".join(f"{name} double" for name in STATISTIC_NAMES),
    )(arrays.sanitize_text(text))


def _build_character_classes() -> np.ndarray:
    characters = arrays.all_characters()
    char_classes = np.full(len(characters), SYMBOL, np.uint8)
    char_classes[np.strings.isalpha(characters)] = SMALL
    char_classes[np.strings.isupper(characters)] = CAPITAL
    char_classes[np.strings.isdigit(characters)] = DIGIT
    char_classes[np.strings.isspace(characters)] = SPACE
    char_classes[list(SENTENCE_END_CHARS.encode())] = SENTENCE_END
    char_classes[list(PAUSE_PUNCTUATION.encode())] = PAUSE
    return char_classes


def _measure(texts: pa.Array, char_classes: np.ndarray) -> pa.StructArray:
    num_texts, num_classes = len(texts), PAUSE + 1
    code_points, code_point_offsets = arrays.code_points(texts)
    bin_indices = arrays.offsets_to_row_indices(
        code_point_offsets
    ) * num_classes + char_classes.take(code_points)
    class_counts = (
        np.bincount(bin_indices, minlength=num_texts * num_classes)
        .reshape(num_texts, num_classes)
        .T
    )
    non_space_counts = class_counts.sum(axis=0) - class_counts[SPACE]
    letter_counts = class_counts[SMALL] + class_counts[CAPITAL]
    data, offsets = arrays.concat_with_terminator(texts, b"\n")

    def tokenize(separators: bytes) -> tuple[np.ndarray, ...]:
        starts, ends = arrays.find_token_spans(data, separators)
        rows = arrays.offsets_to_row_indices(np.searchsorted(starts, offsets))
        return (
            rows,
            ends - starts,
            data[ends - 1],
            arrays.hash_spans(data, starts, ends),
        )

    def sum_per_text(rows: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(rows, values, num_texts)

    def count_distinct(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return sum_per_text(
            arrays.count_keys_per_row(hashes >> arrays.ROW_BITS, rows).rows
        )

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    word_rows, word_bytes, _, word_hashes = tokenize(arrays.WHITESPACE_BYTES)
    line_rows, _, line_last_bytes, line_hashes = tokenize(b"\r\n")
    word_counts = sum_per_text(word_rows)
    line_counts = sum_per_text(line_rows)
    repeats_previous = (word_hashes[1:] == word_hashes[:-1]) & (
        word_rows[1:] == word_rows[:-1]
    )
    stats = {
        "words": word_counts.astype(float),
        "mean_word_bytes": safe_divide(
            sum_per_text(word_rows, word_bytes), word_counts
        ),
        "short_word_share": safe_divide(
            sum_per_text(word_rows, word_bytes <= SHORT_WORD_BYTES), word_counts
        ),
        "distinct_word_share": safe_divide(
            count_distinct(word_rows, word_hashes), word_counts
        ),
        "stutter_share": safe_divide(
            sum_per_text(word_rows[1:], repeats_previous), word_counts
        ),
        "letter_share": safe_divide(letter_counts, non_space_counts),
        "capital_share": safe_divide(class_counts[CAPITAL], letter_counts),
        "digit_share": safe_divide(class_counts[DIGIT], non_space_counts),
        "symbol_share": safe_divide(class_counts[SYMBOL], non_space_counts),
        "punctuation_share": safe_divide(
            class_counts[SENTENCE_END] + class_counts[PAUSE], non_space_counts
        ),
        "sentences_per_word": safe_divide(class_counts[SENTENCE_END], word_counts),
        "words_per_line": safe_divide(word_counts, line_counts),
        "distinct_line_share": safe_divide(
            count_distinct(line_rows, line_hashes), line_counts
        ),
        "finished_line_share": safe_divide(
            sum_per_text(line_rows, char_classes[line_last_bytes] == SENTENCE_END),
            line_counts,
        ),
    }
    return pa.StructArray.from_arrays(
        [pa.array(stats[name]) for name in STATISTIC_NAMES], STATISTIC_NAMES
    )
