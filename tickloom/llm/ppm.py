"""Language model scoring with prediction by partial matching (PPM) and a word unigram baseline.

Both models use the same tokens: a text's words with ASCII letters lowercased, followed by an end-of-text
marker. They are trained on rows where ``is_training`` is true and score all rows. To score one corpus
against another, pass their union. A null or empty text consists of the marker only. Each input row
produces one output row, and duplicate rows are counted each time. With no training rows, all bytes are
equally likely. A long text is scored in one piece, using tens of times its size in memory. Other
columns are ignored.

The byte-context trie is stored as one table per depth, with a key that packs a context and its next byte.
Dropping a key's oldest byte gives the parent node. A node has at most 256 children and 256 distinct
successors, so joins and windows over the trie have no hot keys, regardless of corpus size.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm import arrays, lookups
from tickloom.sources.scratch import materialize

MAX_ORDER = 5
SPACE_BYTE = ord(" ")
# This byte never occurs in valid UTF-8.
END_OF_TEXT = 0xFF


def ppm_scores(
    documents: DataFrame,
    is_training: Column,
    order: int = MAX_ORDER,
    broadcast_terms: int = lookups.MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``bits`` (the code length) and ``score`` (the text's log10 probability).

    Each byte is predicted from the preceding ``order`` bytes. ``broadcast_terms`` affects only performance.
    """
    (counts,) = lookups.count_terms(documents, [_byte_splitter(order)], is_training)
    return _with_score(
        lookups.sum_term_values(
            documents, [_build_byte_cost_lookup(counts, order)], broadcast_terms
        )
    )


def ppm_and_unigram_scores(
    documents: DataFrame, is_training: Column, order: int = MAX_ORDER
) -> DataFrame:
    """Return the columns of ``ppm_scores`` and ``unigram_scores``, sharing one counting pass and one scoring pass."""
    ngram_counts, word_counts = lookups.count_terms(
        documents, [_byte_splitter(order), _word_splitter()], is_training
    )
    sums = lookups.sum_term_values(
        documents,
        [
            _build_byte_cost_lookup(ngram_counts, order),
            _build_word_count_lookup(word_counts),
        ],
    )
    return _with_base_score(_with_score(sums), word_counts)


def _byte_splitter(order: int) -> lookups.TermSplitter:
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    return lookups.TermSplitter(
        lambda texts: arrays.grams(*_token_bytes(texts), order + 1, 8), "bigint"
    )


def _build_byte_cost_lookup(counts: DataFrame, order: int) -> lookups.Lookup:
    costs = with_byte_probabilities(counts, order).select(
        "term", "seen", (-F.log2("probability")).alias("bits")
    )
    return lookups.Lookup(
        _byte_splitter(order), materialize(costs), ["bits"], "n_bytes"
    )


def _with_score(sums: DataFrame) -> DataFrame:
    return sums.withColumn("score", F.col("bits") * -math.log10(2))


def with_byte_probabilities(nodes: DataFrame, order: int) -> DataFrame:
    """Add the ``probability`` of each ``term``'s last byte given its context, estimated from the training ``count``.

    Escape probabilities use method D (Howard, 1993): each distinct successor of a context contributes
    half a count to the escape. After an escape, those successors are excluded and the lower-order
    probabilities are renormalized over the remaining bytes. With update exclusion (Moffat, 1990), a
    lower-order context counts a byte only the first time it occurs in each higher-order context.
    """
    count = F.col("count")
    is_observed = F.col("count") > 0
    if order == 0:
        nodes = nodes.withColumn("shorter", F.lit(1 / 256))
    else:
        nodes = nodes.withColumn("parent", F.col("term").bitwiseAND(256**order - 1))
        parents = nodes.groupBy(F.col("parent").alias("term")).agg(
            F.count_if(is_observed).alias("count")
        )
        lower_order = with_byte_probabilities(materialize(parents), order - 1).select(
            "term", "probability"
        )
        nodes = nodes.join(lower_order.toDF("parent", "shorter"), "parent").drop(
            "parent"
        )

    context_window = Window.partitionBy(F.shiftright("term", 8)).orderBy("term")
    context_window = context_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    nodes = nodes.withColumns(
        {
            "total": F.sum(count).over(context_window),
            "followers": F.count_if(is_observed).over(context_window),
            "excluded": F.sum(F.when(is_observed, F.col("shorter"))).over(
                context_window
            ),
        }
    )
    total = F.col("total")
    lower_order = F.col("shorter")
    backoff_probability = (
        F.col("followers") / 2 / total * lower_order / (1 - F.col("excluded"))
    )
    probability = (
        F.when(is_observed, (count - 0.5) / total)
        .when(total > 0, backoff_probability)
        .otherwise(lower_order)
    )
    return nodes.withColumn("probability", probability).drop(
        "shorter", "total", "followers", "excluded"
    )


def unigram_scores(
    documents: DataFrame,
    is_training: Column,
    broadcast_terms: int = lookups.MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    The score is the sum of log10((c + 1) / (N + V + 1)) over a text's tokens, where N is the number of
    training tokens, V the vocabulary size and c the token's training count. A token is known if c > 0.
    """
    (counts,) = lookups.count_terms(documents, [_word_splitter()], is_training)
    return _with_base_score(
        lookups.sum_term_values(
            documents, [_build_word_count_lookup(counts)], broadcast_terms
        ),
        counts,
    )


def _word_splitter() -> lookups.TermSplitter:
    return lookups.TermSplitter(_count_tokens, "binary")


def _build_word_count_lookup(counts: DataFrame) -> lookups.Lookup:
    table = counts.where("count > 0").withColumns(
        {"n_known": F.lit(1.0), "log_count": F.log10(F.col("count") + 1)}
    )
    return lookups.Lookup(_word_splitter(), table, ["n_known", "log_count"], "n_tokens")


def _with_base_score(sums: DataFrame, counts: DataFrame) -> DataFrame:
    total_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)
    ).first()
    columns = {
        "n_known": F.col("n_known").cast("bigint"),
        "train_tokens": F.lit(total_tokens).cast("bigint"),
        "base_score": F.col("log_count")
        - F.col("n_tokens") * math.log10(total_tokens + vocab_size + 1),
    }
    return sums.withColumns(columns).drop("log_count")


def _token_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized bytes and per-text offsets. Each word ends in one space, each text in ``END_OF_TEXT``."""
    translation_table = np.frombuffer(bytes(range(256)).lower(), np.uint8).copy()
    translation_table[list(arrays.WHITESPACE_BYTES)] = SPACE_BYTE
    data = translation_table.take(
        arrays.concat_with_terminator(texts, bytes([SPACE_BYTE, END_OF_TEXT]))[0]
    )
    keep_mask = data != SPACE_BYTE
    keep_mask[1:] |= keep_mask[:-1] & (data[:-1] != END_OF_TEXT)
    data = data[keep_mask]
    return data, np.concatenate([[0], np.flatnonzero(data == END_OF_TEXT) + 1])


def _count_tokens(texts: pa.Array) -> arrays.TermCounts:
    tokens = pc.split_pattern(arrays.pack(*_token_bytes(texts)), b" ")
    encoded = tokens.flatten().dictionary_encode()
    term_counts = arrays.count_keys_per_row(
        encoded.indices.to_numpy(),
        arrays.offsets_to_row_indices(tokens.offsets.to_numpy()),
    )
    return term_counts._replace(distinct=encoded.dictionary)
