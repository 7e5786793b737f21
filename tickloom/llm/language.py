"""Language identification with interpolated Kneser-Ney character models (Chen and Goodman, 1998).

Text is normalized to lowercase letters and word boundaries. Each letter is hashed to twelve bits,
and an n-gram's hash concatenates its letter hashes, so a bit shift gives its context and a mask
gives its suffix. A model is stored as a few sorted arrays of these hashes. The language with the
lowest cross-entropy per character is predicted, and the text is rejected if that value is far
above the language's baseline.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import arrays
from tickloom.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
ORDER = 4
SYMBOL_BITS = 12
WORD_BOUNDARY = 0
# One in this many sampled texts is held out to estimate each language's cross-entropy on unseen text.
CALIBRATION_FOLDS = 4
# Text length at which sampling noise contributes as much cross-entropy variance as topic does.
SETTLING_CHARS = 200
# Texts within this many bits per character of the baseline are never rejected, however uniform the calibration set.
MIN_TOLERANCE = 1.0
PREDICTION_SCHEMA = (
    "lang string, score double, cross_entropy double, misfit double, rejected boolean"
)


class NgramLevel(NamedTuple):
    """The n-grams of one order with their probabilities, and their contexts with their backoff weights."""

    grams: np.ndarray
    probabilities: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, their baseline cross-entropies (``usual``) and the rejection threshold (``tolerance``)."""

    languages: list[str]
    models: list[list[NgramLevel]]
    usual: np.ndarray
    tolerance: float

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of ``lang``, ``score``, ``cross_entropy`` (bits per character), ``misfit`` and ``rejected``.

        ``lang`` is the most likely language even if the text is rejected; ties are broken alphabetically.
        ``score`` is its posterior probability, scaled down as the misfit approaches and exceeds the tolerance.
        Null text, text without letters, and any text when no models were trained is labeled ``und``, scores 0
        and is rejected. Long text is not truncated and needs tens of times its size in memory. No other column is read.
        """
        symbol_table = _build_symbol_table()

        def predict_batch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._predict(texts[chunk], symbol_table)
                    for chunk in arrays.pieces(texts)
                ]
            )

        return F.arrow_udf(predict_batch, PREDICTION_SCHEMA)(arrays.sanitize_text(text))

    def _predict(self, texts: pa.Array, symbol_table: np.ndarray) -> pa.StructArray:
        terms = _extract_ngrams(texts, symbol_table)
        lengths = terms.row_sums(len(texts))
        is_scorable = (lengths > 0) & bool(self.models)
        bits = np.zeros((max(len(self.models), 1), len(texts)))
        for row, model in zip(bits, self.models, strict=False):
            row += terms.row_sums(
                len(texts), -np.log2(_ngram_probabilities(model, terms.distinct))
            )
        best_index = bits.argmin(axis=0)
        min_bits = bits.min(axis=0)
        lengths = np.maximum(lengths, 1)
        posterior = 1 / np.exp2(min_bits - bits).sum(axis=0)
        baseline = self.usual[best_index] if self.models else np.nan
        misfit = np.nan_to_num(
            (min_bits / lengths - baseline) / np.sqrt(1 + SETTLING_CHARS / lengths)
        )
        fit_weight = 1 / (1 + (np.maximum(misfit, 0) / self.tolerance) ** 4)
        columns = {
            "lang": pa.array([*self.languages, UNDETERMINED]).take(
                np.where(is_scorable, best_index, len(self.languages))
            ),
            "score": pa.array(np.where(is_scorable, posterior * fit_weight, 0.0)),
            "cross_entropy": pa.array(min_bits / lengths, mask=~is_scorable),
            "misfit": pa.array(misfit, mask=~is_scorable),
            "rejected": pa.array(~is_scorable | (misfit > self.tolerance)),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))


def fit(
    documents: DataFrame,
    *,
    sample_rows: int = 4000,
    false_rejection_rate: float = 0.001,
    max_languages: int = 1000,
    max_grams: int = 8_000_000,
) -> LanguageIdentifier:
    """Train an identifier on the ``text`` of rows with a non-null ``lang``; ``doc_id`` is used only for sampling.

    About ``sample_rows`` full texts per language are sampled and deduplicated, and their n-grams are not
    pruned. The models are sent to every task, so exceeding ``max_languages`` or a total of ``max_grams``
    raises an error. The tolerance is calibrated to ``false_rejection_rate`` on held-out texts; a language
    too rare to have any is never rejected. Texts without letters do not contribute.
    """
    with scratch_scope():
        sample_df = _sample_training_rows(
            documents.where(F.col("lang").isNotNull()), sample_rows, max_languages
        )
        counts = _count_ngrams(sample_df, max_grams)
        calibration_model = _build_identifier(counts, "fitting")
        holdout_df = sample_df.where("held_back").select(
            "lang", calibration_model.predict().alias("found"), F.length("text")
        )
        holdout_df = holdout_df.toDF("lang", "found", "length").select(
            "lang",
            "found.cross_entropy",
            "length",
            (F.col("lang") == F.col("found.lang")).alias("is_right"),
        )
        predictions = holdout_df.toPandas().dropna()

    identifier = _build_identifier(counts, "count")
    baseline = (
        predictions[predictions["is_right"].astype(bool)]
        .groupby("lang")["cross_entropy"]
        .median()
    )
    excess = predictions["cross_entropy"] - predictions["lang"].map(baseline)
    misfits = (excess / np.sqrt(1 + SETTLING_CHARS / predictions["length"])).dropna()
    tolerance = (
        misfits.quantile(1 - false_rejection_rate, interpolation="higher")
        if len(misfits)
        else 0.0
    )
    baseline = baseline.reindex(identifier.languages).to_numpy(float)
    return replace(
        identifier, usual=baseline, tolerance=max(float(tolerance), MIN_TOLERANCE)
    )


def _sample_training_rows(
    labeled_df: DataFrame, sample_rows: int, max_languages: int
) -> DataFrame:
    lang_counts = labeled_df.groupBy("lang").count().limit(max_languages + 1).collect()
    if len(lang_counts) > max_languages:
        raise ValueError(
            f"there are more than {max_languages} languages; raise max_languages"
        )
    df = labeled_df.select("doc_id", "lang", arrays.sanitize_text().alias("text"))
    joined_df = df.join(
        F.broadcast(
            labeled_df.sparkSession.createDataFrame(
                lang_counts, "lang string, count bigint"
            )
        ),
        "lang",
    )
    sample_df = (
        joined_df.where(F.pmod(F.xxhash64("doc_id"), F.col("count")) < sample_rows)
        .select("lang", "text")
        .distinct()
    )
    return materialize(
        sample_df.withColumn(
            "held_back", F.pmod(F.xxhash64("text"), CALIBRATION_FOLDS) == 0
        )
    )


def _count_ngrams(sample_df: DataFrame, max_grams: int) -> pa.Table:
    """Count each language's n-grams in the full sample (``count``) and in the training split (``fitting``)."""
    symbol_table = _build_symbol_table()

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            for lang in batch["lang"].unique():
                lang_batch = batch.filter(pc.equal(batch["lang"], lang))
                terms = _extract_ngrams(lang_batch["text"], symbol_table)
                train_counts = terms.totals(
                    ~lang_batch["held_back"].to_numpy(zero_copy_only=False)
                )
                columns = [
                    pa.repeat(lang, len(train_counts)),
                    terms.distinct,
                    terms.totals(),
                    train_counts,
                ]
                yield pa.record_batch(
                    columns, names=["lang", "gram", "count", "fitting"]
                )

    partial_df = sample_df.mapInArrow(
        count_batches, "lang string, gram bigint, count bigint, fitting bigint"
    )
    counts_df = partial_df.groupBy("lang", "gram").agg(
        F.sum("count").alias("count"), F.sum("fitting").alias("fitting")
    )
    if (num_grams := (counts_df := materialize(counts_df)).count()) > max_grams:
        raise ValueError(
            f"the sample has {num_grams} n-grams; lower sample_rows or raise max_grams"
        )
    return counts_df.toArrow()


def _build_identifier(counts: pa.Table, count_col: str) -> LanguageIdentifier:
    """Build an uncalibrated identifier from the n-gram counts in ``count_col``."""
    counts = counts.filter(pc.field(count_col) > 0).sort_by("gram")
    languages = sorted(counts["lang"].unique().to_pylist())
    lang_tables = (counts.filter(pc.field("lang") == lang) for lang in languages)
    models = [
        fit_kneser_ney(table["gram"].to_numpy(), table[count_col].to_numpy())
        for table in lang_tables
    ]
    return LanguageIdentifier(
        languages, models, np.full(len(languages), np.nan), MIN_TOLERANCE
    )


def fit_kneser_ney(
    grams: np.ndarray, counts: np.ndarray, order: int = ORDER
) -> list[NgramLevel]:
    """Fit a model to sorted highest-order n-grams and their counts, and return its levels, lowest order first.

    Lower orders use continuation counts: the number of distinct letters that precede the n-gram.
    """
    if order == 0:
        return []
    suffixes = grams & (2 ** (SYMBOL_BITS * (order - 1)) - 1)
    lower_levels = fit_kneser_ney(*np.unique(suffixes, return_counts=True), order - 1)
    num_singletons = np.sum(counts == 1)
    num_doubletons = np.sum(counts == 2)
    discount = np.clip(
        num_singletons / max(num_singletons + 2 * num_doubletons, 1), 0.1, 0.9
    )
    contexts, context_indices, num_successors = np.unique(
        grams >> SYMBOL_BITS, return_inverse=True, return_counts=True
    )
    totals = np.bincount(context_indices, counts)
    backoffs = discount * num_successors / totals
    probabilities = (counts - discount) / totals[context_indices] + backoffs[
        context_indices
    ] * _ngram_probabilities(lower_levels, suffixes)
    return [*lower_levels, NgramLevel(grams, probabilities, contexts, backoffs)]


def _ngram_probabilities(model: list[NgramLevel], grams: np.ndarray) -> np.ndarray:
    """Return the conditional probability of each n-gram's last symbol given its context."""
    if not model:
        return np.full(len(grams), 2.0**-SYMBOL_BITS)
    *lower_levels, level = model
    probabilities = _lookup_sorted(level.grams, level.probabilities, grams, 0.0)
    unseen = grams[probabilities == 0]
    backoffs = _lookup_sorted(
        level.contexts, level.backoffs, unseen >> SYMBOL_BITS, 1.0
    )
    probabilities[probabilities == 0] = backoffs * _ngram_probabilities(
        lower_levels, unseen & (2 ** (SYMBOL_BITS * len(lower_levels)) - 1)
    )
    return probabilities


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def _build_symbol_table() -> np.ndarray:
    """Map each code point to a symbol. Letters below U+0800 get their own; others are hashed into the remaining range."""
    characters = arrays.all_characters()
    half_range = 2 ** (SYMBOL_BITS - 1)
    is_letter = np.strings.isalpha(characters)
    lowercase = np.strings.lower(characters[is_letter]).astype("U1").view(np.uint32)
    table = np.full(len(characters), WORD_BOUNDARY, np.uint16)
    table[is_letter] = np.where(
        lowercase < half_range,
        lowercase,
        half_range + arrays.splitmix64(lowercase.astype(np.uint64)) % half_range,
    )
    return table


def _extract_ngrams(texts: pa.Array, symbol_table: np.ndarray) -> arrays.TermCounts:
    """Extract character n-grams after normalizing the texts so that a single boundary follows each word."""
    code_points, offsets = arrays.code_points(texts)
    symbols = symbol_table.take(code_points)
    keep_mask = symbols != WORD_BOUNDARY
    keep_mask[1:] |= symbols[:-1] != WORD_BOUNDARY
    return arrays.grams(
        symbols[keep_mask],
        arrays.lengths_to_offsets(np.add.reduceat(keep_mask, offsets[:-1], dtype=int)),
        ORDER,
        SYMBOL_BITS,
    )
