"""End-to-end tests of the pipeline stages on a synthetic corpus with injected data quality issues."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.invented_texts import generate_prose
from tickloom.llm import mixing, queries
from tickloom.sources.scratch import materialize


def write_data_dir(spark, data_dir, docs, labels):
    docs.write.parquet(str(data_dir / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(
    spark, documents, vocabulary, tmp_path
):
    rng = random.Random(1)
    sources = ["a", "b", None]
    languages = ["aa", "bb"] * 100
    clean = [
        (doc_id, generate_prose(rng, 150, lang), lang, sources[doc_id % 3])
        for doc_id, lang in enumerate(languages)
    ]
    clean += [
        (200, generate_prose(rng, 50_000), None, "b"),
        (None, generate_prose(rng, 150), "aa", "b"),
    ]
    low_quality = [
        (doc_id, generate_prose(rng, 150).upper().replace(" ", "!! "), "aa", "a")
        for doc_id in range(300, 360)
    ]
    duplicates = [
        (400 + i, f"{clean[i][1]} Kalo mina.", *clean[i][2:]) for i in range(20)
    ] + [(420, *clean[0][1:])]
    unknown_lang = [
        (500, None, "aa", "a"),
        (501, "", None, None),
        (502, "Why would anybody fix my quaint wax jug? " * 9),
    ]
    labels = (
        [(row[0], 1) for row in clean[:150]]
        + [(row[0], 0) for row in low_quality[:40]]
        + [(150, None)]
    )
    docs = documents([*clean, clean[50], *low_quality, *duplicates, *unknown_lang])
    data_dir = write_data_dir(spark, tmp_path, docs, labels)
    columns = docs.columns
    id_counts = []

    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir))
        id_counts.append(Counter(row.doc_id for row in docs.select("doc_id").collect()))
    assert set(id_counts[0]) == {row[0] for row in [*clean, *low_quality, *duplicates]}
    assert set(id_counts[1]) == {row[0] for row in [*clean, *duplicates]}
    assert set(id_counts[2]) == {row[0] for row in clean}
    assert (
        id_counts[3][0] == 3
        and set(id_counts[3]) <= set(id_counts[2])
        and id_counts[4] == id_counts[3]
    )
    assert (
        docs.where("doc_id = 0").first().token_ids
        == vocabulary.encode([clean[0][1]])[0].tolist()
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (None, None)]])
def test_corpus_without_text_returns_empty_output(spark, documents, tmp_path, rows):
    tokens_df = corpus_pipeline.run(
        spark, write_data_dir(spark, tmp_path, documents(rows), [])
    )
    assert (
        tokens_df.columns == ["doc_id", "position", "token_ids", "n_tokens"]
        and tokens_df.isEmpty()
    )


def test_position_preserves_training_order_across_multiple_files(
    spark, documents, tmp_path
):
    rng = random.Random(2)
    docs = documents(
        [
            (doc_id, generate_prose(rng, rng.randint(5, 200)), "aa", "abc"[doc_id % 3])
            for doc_id in range(300)
        ]
    )
    planned_rows = (
        queries.plan_curriculum(mixing.document_sizes(docs))
        .stream.orderBy(*mixing.TRAINING_ORDER)
        .collect()
    )
    mixed_df = corpus_pipeline.mix_sources(spark, docs, "")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        mixed_df.write.option("maxRecordsPerFile", 30).parquet(str(tmp_path / "mix"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        len((stored_df := spark.read.parquet(str(tmp_path / "mix"))).inputFiles()) > 8
    )
    for df in (stored_df, mixed_df):
        token_rows = (
            corpus_pipeline.encode_tokens(spark, df, "").orderBy("position").collect()
        )
        assert [(row.position, row.doc_id) for row in token_rows] == list(
            enumerate(row.doc_id for row in planned_rows)
        )
