"""Test source mixing: per-source targets, sampled word counts and training order."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.comparing import assert_same_rows
from tests.llm.invented_texts import EDGE_CASE_TEXTS
from tickloom.llm import mixing, queries

SCHEDULES_SCHEMA = "source string, schedule array<double>"


def water_filling_targets(sizes, weights, budget):
    targets, uncapped = {}, set(sizes)
    while True:
        level = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        if not (
            capped := {
                source
                for source in uncapped
                if weights[source] * level > 3 * sizes[source]
            }
        ):
            return targets | {source: weights[source] * level for source in uncapped}
        targets |= {source: 3 * sizes[source] for source in capped}
        uncapped -= capped


def test_caps_targets_redistributes_excess_and_samples_whole_documents(documents):
    rng = random.Random(1)
    counts = {"Z": 4, "a": 300, "b": 40, "é": 30, "😀": 100, None: 60}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w " * rng.randint(1, 40), None, source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(1000 + i, text, None, "b") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2000, None, None, "wordless"),
        rows[5],
        (None, "no id", None, "a"),
        (2001, "w " * 3000, None, "a"),
    ]
    doc_sizes, source_sizes = Counter(), Counter()
    for doc_id, text, _, source in rows:
        doc_sizes[doc_id] += len(re.findall(mixing.WORD, text or ""))
        source_sizes[source] += len(re.findall(mixing.WORD, text or ""))
    weights = dict(
        zip(["Z", "a", "b", "wordless", "é", "😀", None], [5, 2, 1] * 3, strict=False)
    )
    expected = water_filling_targets(source_sizes, weights, source_sizes.total())
    assert expected["Z"] == 3 * source_sizes["Z"]

    df = documents(rows)
    sizes = mixing.document_sizes(df)
    targets, stream = queries.plan_curriculum(sizes)
    assert {row.doc_id: row.size for row in sizes.collect()} == doc_sizes
    assert {row.source: row.target for row in targets.collect()} == pytest.approx(
        expected
    )
    sampled = stream.collect()
    for source, target in expected.items():
        max_doc_size = max(doc_sizes[row[0]] for row in rows if row[3] == source)
        assert (
            abs(sum(row.size for row in sampled if row.source == source) - target)
            <= max_doc_size / 2
        )
    assert max(Counter(row.doc_id for row in sampled).values()) == 3

    ordered_df = mixing.order_for_training(df, stream)
    assert ordered_df.columns == df.columns
    planned_ids = [
        row.doc_id for row in stream.orderBy(*mixing.TRAINING_ORDER).collect()
    ]
    assert [row.doc_id for row in ordered_df.collect()] == [
        doc_id for doc_id in planned_ids for _ in range(1 + (doc_id == 5))
    ]


def test_cumulative_word_counts_follow_schedule(spark, documents):
    schedules = {
        "falls": [4.0, 0.0],
        "late": [0.0, 0.0, None, 2.0, 6.0],
        "steady": [1.0],
        "never": [0.0, -1.0],
    }
    rows = [
        (doc_id, "a b c", None, [*schedules, "unlisted"][doc_id % 5])
        for doc_id in range(3000)
    ]
    sizes = mixing.document_sizes(documents(rows))
    schedules_df = spark.createDataFrame(list(schedules.items()), SCHEDULES_SCHEMA)
    sampled = mixing.plan_mix(sizes, schedules_df, share=0.5).stream.collect()
    assert {row.source for row in sampled} == {"falls", "late", "steady"}

    time_grid = np.linspace(0, 1, 4001)
    for source, knots in list(schedules.items())[:3]:
        weights = np.interp(
            time_grid, np.linspace(0, 1, len(knots)), [knot or 0 for knot in knots]
        )
        expected_words = (
            np.concatenate([[0], np.cumsum(weights[1:] + weights[:-1]) / 2 / 4000])
            * 4500
            / 4.25
        )
        positions = np.sort([row.position for row in sampled if row.source == source])
        assert (
            np.abs(3 * np.searchsorted(positions, time_grid) - expected_words).max()
            <= 1.6
        )

    spark.conf.set("spark.sql.shuffle.partitions", 7)
    try:
        assert set(
            mixing.plan_mix(
                sizes.repartition(3), schedules_df, share=0.5
            ).stream.collect()
        ) == set(sampled)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 4)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_stream_is_empty_when_corpus_has_no_words(documents, rows):
    assert (
        queries.plan_curriculum(mixing.document_sizes(documents(rows))).stream.collect()
        == []
    )


def test_source_mix_meets_targets_and_uses_no_python_udfs(spark, sample_dir):
    mix_df = queries.source_mix(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas", mix_df._jdf.queryExecution().executedPlan().toString()
    )
    results = mix_df.toPandas()
    source_stats = results.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert (
        results["doc_id"].is_unique and (results["taken"] <= 3 * results["size"]).all()
    )
    assert source_stats["target"].sum() == pytest.approx(results["size"].sum())
    assert (
        (source_stats["taken"] - source_stats["target"]).abs()
        <= source_stats["size"] / 2
    ).all()


def test_source_mix_matches_per_source_cumulative_sum_reference(spark, sample_dir):
    def hash_sort_key(doc_id):
        hashed = xxhash.xxh64_intdigest(
            bytes(4), seed=xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little"), seed=42)
        )
        return hashed ^ 2**63

    rows = queries.load(spark, sample_dir, "documents").collect()
    sizes = {row.doc_id: len(row.text.encode().split()) for row in rows}
    source_sizes = Counter()
    midpoints = {}
    for row in sorted(rows, key=lambda row: hash_sort_key(row.doc_id)):
        source_sizes[row.source] += sizes[row.doc_id]
        midpoints[row.doc_id] = source_sizes[row.source] - sizes[row.doc_id] / 2
    weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(source_sizes))
    }
    targets = water_filling_targets(source_sizes, weights, source_sizes.total())
    expected = []
    for row in rows:
        size, total, target = (
            sizes[row.doc_id],
            source_sizes[row.source],
            float(targets[row.source]),
        )
        epochs = sum(
            epoch * total + midpoints[row.doc_id] < target for epoch in range(3)
        )
        expected.append((row.doc_id, size, total, target, epochs * size))
    assert_same_rows(
        queries.source_mix(spark, sample_dir).drop("source", "first_due"), expected
    )


def test_ordering_scans_input_once_and_scales_partitions_with_word_count(
    spark, documents, monkeypatch
):
    df = documents(
        [
            (doc_id, "word " * (1 + doc_id % 9), "abc"[doc_id % 3])
            for doc_id in range(180)
        ]
    )
    stream = queries.plan_curriculum(mixing.document_sizes(df)).stream
    rows_read = spark.sparkContext.accumulator(0)
    planned = stream.orderBy(*mixing.TRAINING_ORDER).collect()
    instrumented_df = df.mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        df.schema,
    )
    monkeypatch.setattr(
        mixing, "RANGE_WORDS", sum(row.size for row in planned) // 9 + 1
    )
    ordered = (
        mixing.order_for_training(instrumented_df, stream)
        .selectExpr("doc_id", "spark_partition_id() AS task")
        .collect()
    )
    assert [row.doc_id for row in ordered] == [row.doc_id for row in planned]
    assert rows_read.value == 180 and {row.task for row in ordered} == set(range(9))
