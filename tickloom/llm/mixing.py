"""Mix data sources according to target weights that vary during training.

A source's schedule lists its weight at evenly spaced points from the start of training (0) to the
end (1), with linear interpolation in between. Its integral is the source's cumulative demand in words.
The source's documents are shuffled, concatenated and repeated for each epoch. A document's position
is the point at which the demand reaches its midpoint. Sorting by position gives the training order.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom import settings
from tickloom.operators import skew
from tickloom.operators.series import Series, running_count, running_sum
from tickloom.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
# Approximate maximum number of documents per segment of a shuffled source.
STRETCH_ROWS = 100_000
# Approximate maximum number of words per range partition, which is sorted by a single task.
RANGE_WORDS = 2**24
TRAINING_ORDER = ("position", "doc_id", "source", "epoch")


class MixPlan(NamedTuple):
    """Per-source word targets and the resulting training stream.

    ``targets`` has the columns ``source``, ``source_size``, ``weight`` and ``target``, with sizes in words.

    ``stream`` has one row per occurrence of a document: ``doc_id``, ``source``, ``size``, ``epoch``
    and ``position``. It is materialized as files range-partitioned and sorted by ``TRAINING_ORDER``.
    """

    targets: DataFrame
    stream: DataFrame


def document_sizes(documents: DataFrame) -> DataFrame:
    """Return ``size``, the total word count of ``text``, for each ``doc_id`` and ``source``.

    A null text has zero words. Null sources and ids are grouped like any other value.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
    return materialize(
        documents.groupBy("doc_id", "source").agg(F.sum(word_count).alias("size"))
    )


def assign_schedules_round_robin(
    sizes: DataFrame, patterns: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign each ``source`` a ``schedule`` from ``patterns``, round-robin in code point order with nulls last."""
    sources = (
        sizes.select("source")
        .distinct()
        .withColumns({"all": F.lit(0), "is_null": F.col("source").isNull()})
    )
    ranked = (
        Series.of(materialize(sources), ["all"], ["is_null", "source"])
        .with_running(rank=running_count())
        .rows()
    )
    pattern_array = F.array(
        *(F.lit([float(weight) for weight in pattern]) for pattern in patterns)
    )
    return ranked.select(
        "source",
        F.get(pattern_array, ((F.col("rank") - 1) % len(patterns)).cast("int")).alias(
            "schedule"
        ),
    )


def plan_mix(
    sizes: DataFrame,
    schedules: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> MixPlan:
    """Plan a run of ``share`` times the total word count of ``document_sizes``, given a ``schedule`` per ``source``.

    Targets are proportional to each schedule's mean weight. A target is capped at ``max_epochs`` times
    its source's size, and the excess is redistributed. Documents are never split, so a source can miss
    its target by up to half a document. Documents without words and sources without a schedule are
    excluded; null and negative weights are treated as 0. The stream is deterministic for a given seed.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    scheduled = skew.join_on(
        sources, _integrate_schedules(schedules), ["source"], "left"
    )
    scheduled = materialize(
        scheduled.fillna({"weight": 0.0}).withColumn(
            "most", F.col("source_size") * max_epochs
        )
    )
    targets = scheduled.withColumn("target", _target_words(scheduled, share))

    segmented = _assign_segments(sizes.where(F.col("size") > 0), seed)
    offsets = _segment_offsets(segmented)
    offsets = skew.join_on(
        offsets, targets.where(F.col("target") > 0), ["source"], "inner"
    )
    segment_window = (
        Window.partitionBy("source", "stretch")
        .orderBy("draw", "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = skew.join_on(
        segmented.withColumn("end", F.sum("size").over(segment_window)),
        offsets,
        ["source", "stretch"],
        "inner",
    )
    with_epochs = with_offsets.withColumn(
        "epoch",
        F.explode(F.sequence(F.lit(0), F.lit(max(math.ceil(max_epochs) - 1, 0)))),
    )
    midpoint = (
        F.col("epoch") * F.col("source_size")
        + F.col("start")
        + F.col("end")
        - F.col("size") / 2
    )
    selected = with_epochs.where(midpoint < F.col("target")).withColumn(
        "demand", midpoint / F.col("target") * F.array_max("areas")
    )
    stream = selected.select(
        "doc_id",
        "source",
        "size",
        "epoch",
        _invert_cumulative_demand(F.col("demand")).alias("position"),
    )
    stream = materialize(stream.orderBy(*TRAINING_ORDER))
    return MixPlan(targets.select("source", "source_size", "weight", "target"), stream)


def order_for_training(documents: DataFrame, stream: DataFrame) -> DataFrame:
    """Return the documents in training order, with all columns and one row per occurrence in ``stream``.

    Range boundaries are computed from the stream alone, since sampling the joined rows would read all text twice.
    """
    (total_words,) = stream.agg(F.sum("size")).first()
    num_partitions = max(
        math.ceil((total_words or 0) / RANGE_WORDS),
        settings.shuffle_partitions(stream.sparkSession),
    )
    partitioned = stream.select(*TRAINING_ORDER).repartitionByRange(
        num_partitions, *TRAINING_ORDER
    )
    with_partition_id = materialize(
        partitioned.withColumn("range", F.spark_partition_id())
    )
    packed = documents.select("doc_id", "source", F.struct("*").alias("document"))
    joined = skew.join_on(packed, with_partition_id, ["doc_id", "source"], "inner")
    return (
        joined.repartitionById(num_partitions, "range")
        .sortWithinPartitions(*TRAINING_ORDER)
        .select("document.*")
    )


def with_stored_position(ordered_docs: DataFrame) -> DataFrame:
    """Add or replace ``position``, the zero-based row index in the Parquet output of ``order_for_training``.

    Spark does not read files back in write order, so the order is recovered from file names and row
    indices. Input that is not read directly from files is first materialized in its current order.
    """
    try:
        metadata = ordered_docs.metadataColumn("_metadata")
    except AnalysisException:
        return with_stored_position(materialize(ordered_docs))
    rows = ordered_docs.select(
        F.struct("*"), metadata["file_path"], metadata["row_index"]
    ).toDF("document", "file", "row")
    file_sort_keys = {"task": r"part-(\d+)[^/]*$", "piece": r"c(\d+)\.[^/-]*$"}
    file_sort_keys = {
        name: F.regexp_extract("file", pattern, 1).try_cast("bigint")
        for name, pattern in file_sort_keys.items()
    }
    files = materialize(
        rows.groupBy("file").count().withColumns({"all": F.lit(0), **file_sort_keys})
    )
    end_offsets = (
        Series.of(files, ["all"], ["task", "piece", "file"])
        .with_running(end=running_sum(F.col("count")))
        .rows()
    )
    with_offsets = skew.attach(
        rows,
        end_offsets.select("file", (F.col("end") - F.col("count")).alias("start")),
        ["file"],
    )
    document = F.col("document").withField("position", F.col("start") + F.col("row"))
    return with_offsets.select(document.alias("document")).select("document.*")


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return each source's weights at the ``knots``, cumulative ``areas`` up to each knot, and mean ``weight``."""
    deduplicated = (
        schedules.where(F.size("schedule") > 0)
        .groupBy("source")
        .agg(F.max("schedule").alias("schedule"))
    )
    weights = F.transform(
        "schedule", lambda weight: F.greatest(weight.cast("double"), F.lit(0.0))
    )
    knots = F.when(F.size("schedule") == 1, F.concat(weights, weights)).otherwise(
        weights
    )

    def cumulative_area(knot: Column, index: Column) -> Column:
        total = F.aggregate(
            F.slice("knots", 1, index + 1), F.lit(0.0), lambda acc, weight: acc + weight
        )
        return total - (F.get("knots", 0) + knot) / 2

    integrated = deduplicated.select("source", knots.alias("knots")).withColumn(
        "areas", F.transform("knots", cumulative_area)
    )
    return integrated.withColumn("weight", F.array_max("areas") / (F.size("knots") - 1))


def _target_words(sources: DataFrame, share: float) -> Column:
    """Compute word targets by water-filling: raise the words per unit weight until uncapped sources cover the shortfall."""
    weight, max_words = F.col("weight"), F.col("most")
    words_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = (weight > 0) & (max_words <= weight * words_per_weight)
        capped_count, remaining_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * share
            - F.sum(F.when(is_capped, max_words).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return F.least(max_words, weight * words_per_weight)
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_capped_count = capped_count


def _assign_segments(sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``draw``, a random sort key that shuffles each source, and ``stretch``, a segment id that increases with it."""
    num_segments = max(
        sizes.count() / STRETCH_ROWS, settings.shuffle_partitions(sizes.sparkSession), 2
    )
    with_sort_key = sizes.withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
    return with_sort_key.withColumn(
        "stretch", F.shiftright("draw", 64 - math.ceil(math.log2(num_segments)))
    )


def _segment_offsets(segmented: DataFrame) -> DataFrame:
    totals = segmented.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
    cumulative_window = (
        Window.partitionBy("source")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return totals.select(
        "source",
        "stretch",
        (F.sum("words").over(cumulative_window) - F.col("words")).alias("start"),
    )


def _invert_cumulative_demand(demand: Column) -> Column:
    """Return the position at which the schedule's integral, which is quadratic between knots, reaches ``demand``."""
    num_intervals = F.size("knots") - 1
    interval = (
        F.least(F.size(F.filter("areas", lambda area: area <= demand)), num_intervals)
        - 1
    )
    start_weight = F.get("knots", interval)
    end_weight = F.get("knots", interval + 1)
    remaining = demand - F.get("areas", interval)
    weight_at_position = F.sqrt(
        F.greatest(
            start_weight * start_weight + 2 * (end_weight - start_weight) * remaining,
            F.lit(0.0),
        )
    )
    return (
        interval
        + F.coalesce(
            F.try_divide(2 * remaining, start_weight + weight_at_position), F.lit(0.0)
        )
    ) / num_intervals
