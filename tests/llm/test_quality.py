"""Test text statistics against hand-computed values, and the rule ensemble on held-out data."""

import math
import random
import zlib

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.invented_texts import EDGE_CASE_TEXTS, generate_prose
from tickloom.llm import quality, queries, statistics
from tickloom.llm.quality import Condition

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_statistics_match_hand_computed_values(documents):
    texts = [
        (1, "Go go go, Zoë!\nx1 #\n\nx1 #"),
        *((2, text) for text in EDGE_CASE_TEXTS),
        (3, "word " * 500_000),
    ]
    stats_df = (
        documents(texts)
        .select("doc_id", statistics.text_statistics().alias("it"))
        .select("doc_id", "it.*")
    )
    rows = stats_df.collect()
    assert all(math.isfinite(value) for row in rows for value in row)
    assert rows[0].asDict() == pytest.approx(
        {
            "doc_id": 1,
            "words": 8,
            "mean_word_bytes": 18 / 8,
            "short_word_share": 7 / 8,
            "distinct_word_share": 6 / 8,
            "stutter_share": 0,
            "letter_share": 11 / 17,
            "capital_share": 2 / 11,
            "digit_share": 2 / 17,
            "symbol_share": 2 / 17,
            "punctuation_share": 2 / 17,
            "sentences_per_word": 1 / 8,
            "words_per_line": 8 / 3,
            "distinct_line_share": 2 / 3,
            "finished_line_share": 1 / 3,
        }
    )
    assert set(rows[1][1:]) == set(rows[2][1:]) == {0}
    assert (rows[-1].words, rows[-1].stutter_share) == (500_000, 499_999 / 500_000)


def test_parses_every_tree_path_into_a_rule():
    debug_string = """
  Tree 0 (weight 1.0):
    If (feature 0 <= 9.5)
     If (feature 0 <= 1.0E-4)
      Predict: 0.0
     Else (feature 0 > 1.0E-4)
      Predict: 1.0
    Else (feature 0 > 9.5)
     Predict: 0.0
"""
    assert list(quality.parse_tree_rules(debug_string)) == [
        (Condition("words", "<=", 9.5),),
        (Condition("words", "<=", 1e-4),),
        (Condition("words", "<=", 9.5), Condition("words", ">", 1e-4)),
        (Condition("words", ">", 9.5),),
    ]


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    features = rng.random((2000, 12)) < 0.4
    labels = rng.random(2000) < 1 / (
        1 + np.exp(1 - 3 * features[:, 0] + 2 * features[:, 1])
    )
    intercept, weights = quality.fit_lasso_logistic(features, labels, penalty=0.02)
    residuals = 1 / (1 + np.exp(-intercept - features @ weights)) - labels
    gradient = residuals @ features / len(labels)
    assert np.flatnonzero(weights).tolist() == [
        0,
        1,
    ] and residuals.mean() == pytest.approx(0, abs=1e-4)
    assert (
        gradient[:2] == pytest.approx([-0.02, 0.02], abs=1e-4)
        and np.abs(gradient[2:]).max() < 0.02
    )


def test_model_separates_unseen_low_quality_text_from_prose(spark, documents):
    rng = random.Random(1)
    # Synthetic low-quality text: all caps, a single repeated word, and symbols after every word.
    corruptions = [
        str.upper,
        lambda text: f"{text.split()[0]} " * 60,
        lambda text: text.replace(" ", "$$$ "),
    ]
    texts = [
        generate_prose(rng, rng.randint(20, 120), rng.choice(["aa", "bb", "cc"]))
        for _ in range(600)
    ]
    rows = [
        (doc_id, rng.choice(corruptions)(text) if doc_id % 4 == 0 else text)
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)] + [
        (400, None),
        (401, 7),
        (None, 1),
        (1, 1),
    ]
    df = documents(
        [*rows, rows[0], *((1000, text) for text in EDGE_CASE_TEXTS), (None, "no id")]
    )

    model = quality.fit(
        df, spark.createDataFrame(labels, LABELS_SCHEMA), sample_rows=300
    )
    assert (
        0 < len(model.weights) < 40
        and len(model.describe().splitlines()) == len(model.weights) + 1
    )
    scored_df = model.score(df)
    assert scored_df.columns == df.columns
    scores = scored_df.select("doc_id", "score").collect()
    assert len(scores) == df.count() and all(0 <= score <= 1 for _, score in scores)
    assert all(
        (score >= 0.5) == (doc_id % 4 > 0)
        for doc_id, score in scores
        if doc_id in range(400, 600)
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0), (2, 1)], 0.5)]
)
def test_score_falls_back_to_smoothed_class_prior_without_signal(
    spark, documents, labels, score
):
    df = documents([(1, "same"), (2, "same")])
    model = quality.fit(df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [row.score for row in model.score(df).collect()] == pytest.approx(
        [score] * 2
    )
    assert model.score(documents([])).collect() == []


def test_per_class_recall_on_held_out_labels(spark, sample_dir):
    labels_df = queries.load(spark, sample_dir, "labels")
    results = (
        queries.quality_scores(spark, sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (results["predicted"] == results["quality"]).groupby(
        results["quality"]
    ).mean().min() >= 0.9


def test_query_matches_row_by_row_scoring_and_ignores_held_out_labels(
    spark, sample_dir
):
    def is_held_out(doc_id):
        return zlib.crc32(b"%d" % doc_id) % 3 == 1

    df, labels_df = (
        queries.load(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_labels = [
        (row.doc_id, 1 - row.quality if is_held_out(row.doc_id) else row.quality)
        for row in labels_df.collect()
    ]
    model = queries.fit_quality_classifier(
        df, spark.createDataFrame(flipped_labels, LABELS_SCHEMA)
    )
    expected = []
    for doc_id, features in df.select("doc_id", statistics.text_statistics()).collect():
        matching_rules = (
            rule
            for rule in model.weights
            if all(
                (features[name] > threshold) == (op == ">")
                for name, op, threshold in rule
            )
        )
        score = 1 / (
            1 + math.exp(-model.intercept - sum(map(model.weights.get, matching_rules)))
        )
        expected.append((doc_id, is_held_out(doc_id), score, int(score >= 0.5)))
    assert_same_rows(queries.quality_scores(spark, sample_dir), expected)
