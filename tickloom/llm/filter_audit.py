"""Measure in a single pass what each of up to five filters removes, for every filter order.

Five filters have 32 subsets. Each document is encoded as a 32-bit mask in which bit ``s`` is set if
it passes subset ``s``, where filter ``i`` belongs to ``s`` if bit ``i`` of ``s`` is set. A positional
popcount over the masks gives the survivor counts of all subsets at once, and every metric for
every order is a difference of two of those counts.
"""

import json
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm import arrays
from tickloom.llm.mixing import WORD
from tickloom.operators import skew
from tickloom.sources.scratch import materialize

MAX_FILTERS = 5
NUM_SUBSETS = 2**MAX_FILTERS
# One less than a power of two, so that every level of adders gets an odd number of words.
BLOCK_WORDS = 31
_STEPS_TYPE = "array<struct<filter_order: array<string>, step: int, filter: string, own: int, before: int>>"


def flag_text_failures(
    documents: DataFrame,
    *,
    min_words: int = 200,
    min_distinct_percent: int = 50,
    max_capital_percent: int = 2,
    symbols: str = "[#$%&*|]",
) -> DataFrame:
    """Return ``doc_id``, ``source`` and the flags ``short``, ``repetitive``, ``shouting``, ``symbols`` and ``copy``.

    Words are split on ASCII whitespace and are case-sensitive. ``copy`` marks a row with the same text
    as a row with a smaller id, regardless of either row's other flags. Identical rows are therefore not
    copies of each other, and rows with a null id are ignored in duplicate detection. Null text is treated
    as empty, and long text is not truncated. A value exactly at its threshold passes. Extra columns are
    ignored regardless of their names, and empty input gives empty output.
    """
    df = documents.select("doc_id", "source", arrays.sanitize_text().alias("text"))
    df = df.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), 0))
    num_words, num_distinct, num_uppercase, num_chars = (
        count.cast("bigint")
        for count in (
            F.size("words"),
            F.size(F.array_distinct("words")),
            F.regexp_count("text", F.lit("[A-Z]")),
            F.length("text"),
        )
    )
    flagged_df = materialize(
        df.select(
            "doc_id",
            "source",
            (num_words < min_words).alias("short"),
            (100 * num_distinct < min_distinct_percent * num_words).alias("repetitive"),
            (100 * num_uppercase > max_capital_percent * num_chars).alias("shouting"),
            F.col("text").rlike(symbols).alias("symbols"),
            F.unhex(F.sha2("text", 256)).alias("digest"),
        )
    )
    id_ranges_df = flagged_df.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    joined_df = skew.attach(
        flagged_df, id_ranges_df.where("first < last").drop("last"), ["digest"], "left"
    )
    return joined_df.withColumn(
        "copy", (F.col("doc_id") > F.col("first")).eqNullSafe(True)
    ).drop("digest", "first")


def with_labels(rows: DataFrame, labels: DataFrame, **conditions: Column) -> DataFrame:
    """Add a boolean column per condition, true if any ``labels`` row with the same non-null ``doc_id`` satisfies it."""
    doc_labels = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        *(F.bool_or(condition).alias(name) for name, condition in conditions.items())
    )
    return skew.attach(rows.drop(*conditions), doc_labels, ["doc_id"], "left").fillna(
        False, list(conditions)
    )


def survival_bitmask(failures: Sequence[Column | str]) -> Column:
    """Return a bitmask of the filter subsets that a row passes.

    Each failure clears the bits of all subsets that contain its filter. Null counts as a pass.
    """
    if not 0 < len(failures) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters")
    full_mask = 2**NUM_SUBSETS - 1
    failure_masks = [
        sum(1 << subset for subset in range(NUM_SUBSETS) if not subset >> bit & 1)
        for bit in range(len(failures))
    ]
    masks = (
        F.when(
            F.col(failure) if isinstance(failure, str) else failure, failure_mask
        ).otherwise(full_mask)
        for failure, failure_mask in zip(failures, failure_masks, strict=True)
    )
    return reduce(lambda acc, mask: acc.bitwiseAND(mask), masks)


def positional_popcounts(words: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    """Count the set bits at each of the 32 positions for each contiguous, non-empty group of words.

    Carry-save adders reduce three words of equal weight to a sum word of that weight and a carry word
    of twice the weight. A block of 31 words thus becomes five, and only those are unpacked into bits
    (Klarqvist et al., 2021). The adders are vectorized across all blocks of all groups.
    """
    block_offsets = arrays.lengths_to_offsets(-(-group_sizes // BLOCK_WORDS))
    padded = np.zeros(block_offsets[-1] * BLOCK_WORDS, "<u4")
    padded[arrays.concat_ranges(block_offsets[:-1] * BLOCK_WORDS, group_sizes)] = words
    level = list(padded.reshape(-1, BLOCK_WORDS).T)
    weight = 1
    counts = np.zeros((len(group_sizes), NUM_SUBSETS), np.int64)
    while level:
        total, carries = level[0], []
        for left, right in zip(level[1::2], level[2::2], strict=True):
            half_sum = total ^ left
            carries.append(total & left | half_sum & right)
            total = half_sum ^ right
        bits = np.unpackbits(total.view(np.uint8), bitorder="little").reshape(
            -1, NUM_SUBSETS
        )
        counts += weight * np.add.reduceat(bits, block_offsets[:-1], dtype=np.int64)
        level, weight = carries, 2 * weight
    return counts


def count_subset_survivors(
    rows: DataFrame, filters: Sequence[str], group_col: str, labels: Sequence[str] = ()
) -> DataFrame:
    """Count the rows that pass each filter subset, grouped by ``group_col``.

    Returns the group key as ``part``, the counts as a ``survivors`` array, and a ``<label>_survivors``
    array per label. ``filters`` and ``labels`` name boolean columns, in which null is treated as false.
    A null group key becomes the empty string. Counts are pre-aggregated before the shuffle, so even a
    skewed group sends only one row per batch and label combination.
    """
    num_label_combinations = 2 ** len(labels)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            encoded_groups = batch["part"].dictionary_encode()
            keys = (
                encoded_groups.indices.to_numpy().astype(np.int64)
                * num_label_combinations
                + batch["mix"].to_numpy()
            )
            group_keys, group_sizes = np.unique(keys, return_counts=True)
            counts = positional_popcounts(
                batch["word"].to_numpy()[np.argsort(keys)], group_sizes
            )
            count_lists = arrays.lists(
                counts.ravel(), np.arange(len(group_keys) + 1) * NUM_SUBSETS
            )
            yield pa.record_batch(
                {
                    "part": encoded_groups.dictionary.take(
                        group_keys // num_label_combinations
                    ),
                    "mix": group_keys % num_label_combinations,
                    "n": count_lists,
                }
            )

    def sum_counts_where(condition: str) -> Column:
        return F.expr(
            f"array({', '.join(f'sum(if({condition}, n[{subset}], 0))' for subset in range(2 ** len(filters)))})"
        )

    label_mask = sum(
        (F.when(F.col(name), 1 << bit).otherwise(0) for bit, name in enumerate(labels)),
        F.lit(0),
    )
    masks_df = rows.select(
        arrays.sanitize_text(group_col).alias("part"),
        label_mask.alias("mix"),
        survival_bitmask(filters).alias("word"),
    )
    grouped_counts = masks_df.mapInArrow(
        count_batches, "part string, mix bigint, n array<bigint>"
    ).groupBy("part")
    label_aggs = (
        sum_counts_where(f"getbit(mix, {bit}) = 1").alias(f"{name}_survivors")
        for bit, name in enumerate(labels)
    )
    return grouped_counts.agg(sum_counts_where("true").alias("survivors"), *label_aggs)


def audit_filter_orders(
    rows: DataFrame, filters: Sequence[str], group_col: str, labels: Sequence[str] = ()
) -> DataFrame:
    """Return metrics per ``part``, ``filter_order`` and one-based ``step``, along with that step's ``filter``.

    ``kept`` counts the rows remaining after the step, ``removed`` the rows it drops, and ``<label>_lost``
    the dropped rows with that label. ``redundant`` counts rows that fail the filter but were already
    dropped, and ``unique_fails`` rows that fail only this filter. ``shapley`` is the filter's total
    removals over all orders, which is its Shapley value times the number of orders.

    Zero counts are included, input rows are not deduplicated, and empty input gives empty output.
    See ``count_subset_survivors`` for the arguments.
    """
    steps = [
        {
            "filter_order": [filters[bit] for bit in order],
            "step": position + 1,
            "filter": filters[order[position]],
            "own": 1 << order[position],
            "before": sum(1 << bit for bit in order[:position]),
        }
        for order in permutations(range(min(len(filters), MAX_FILTERS)))
        for position in range(len(order))
    ]
    filter_bit = F.col("own")
    prior_subset = F.col("before")

    def count_removed_after(subset: Column, counts_col: str = "survivors") -> Column:
        return F.get(counts_col, subset) - F.get(counts_col, subset + filter_bit)

    survivors_df = count_subset_survivors(rows, filters, group_col, labels)
    return survivors_df.select(
        "*", F.inline(F.from_json(F.lit(json.dumps(steps)), _STEPS_TYPE))
    ).select(
        "part",
        "filter_order",
        "step",
        "filter",
        F.get("survivors", prior_subset + filter_bit).alias("kept"),
        count_removed_after(prior_subset).alias("removed"),
        (count_removed_after(F.lit(0)) - count_removed_after(prior_subset)).alias(
            "redundant"
        ),
        count_removed_after(2 ** len(filters) - 1 - filter_bit).alias("unique_fails"),
        *(
            count_removed_after(prior_subset, f"{name}_survivors").alias(f"{name}_lost")
            for name in labels
        ),
        # Each window partition has one row per filter order and needs no additional shuffle.
        F.sum(count_removed_after(prior_subset))
        .over(Window.partitionBy("part", "filter"))
        .alias("shapley"),
    )
