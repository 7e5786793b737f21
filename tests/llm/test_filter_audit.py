"""Test the filter audit against running the filters in every order. All texts and labels are synthetic."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.invented_texts import (
    EDGE_CASE_TEXTS,
    generate_prose,
    with_conflicting_columns,
)
from tickloom.llm import filter_audit, queries


def brute_force(rows, labels):
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[index] == 1} - {None} for index in (1, 2)
    )
    ids_by_text = defaultdict(list)
    docs_by_source = defaultdict(list)
    for doc_id, text, _ in rows:
        ids_by_text[text or ""] += [doc_id] * (doc_id is not None)
    for doc_id, text, source in rows:
        text = text or ""
        words = text.encode().split()
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": any(symbol in text for symbol in "#$%&*|"),
            "E": doc_id is not None and min(ids_by_text[text]) < doc_id,
        }
        docs_by_source[source or ""].append(
            (doc_id, {name for name in fails if fails[name]})
        )
    for part, docs in docs_by_source.items():
        steps, shapley = [], Counter()
        for order in permutations("ABCDE"):
            remaining, already_removed = docs, []
            for step, name in enumerate(order, 1):
                removed, remaining = [doc for doc in remaining if name in doc[1]], [
                    doc for doc in remaining if name not in doc[1]
                ]
                overlap = sum(name in doc[1] for doc in already_removed), sum(
                    doc[1] == {name} for doc in docs
                )
                removed_by_label = (
                    sum(doc_id in labelled_ids for doc_id, _ in removed)
                    for labelled_ids in (good_ids, toxic_ids)
                )
                steps.append(
                    (
                        name,
                        part,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        *overlap,
                        *removed_by_label,
                    )
                )
                already_removed, shapley[name] = already_removed + removed, shapley[
                    name
                ] + len(removed)
        yield from ((*row, shapley[name]) for name, *row in steps)


def assert_matches_brute_force(spark, data_dir):
    rows = collect_rows(
        queries.load(spark, data_dir, "documents").select("doc_id", "text", "source")
    )
    labels = collect_rows(
        queries.load(spark, data_dir, "labels").select("doc_id", "quality", "toxic")
    )
    assert_same_rows(
        queries.filter_interactions(spark, data_dir), brute_force(rows, labels)
    )


def write_data_dir(spark, data_dir, documents, labels):
    documents.write.parquet(str(data_dir / "documents.parquet"))
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    with_conflicting_columns(labels).write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


@given(
    st.lists(st.lists(st.integers(0, 2**32 - 1), min_size=1, max_size=70), max_size=5)
)
def test_carry_save_popcounts_match_naive_counts(runs):
    runs = [*runs, [2**32 - 1] * 1000]
    counts = filter_audit.positional_popcounts(
        np.concatenate(runs), np.array([len(run) for run in runs])
    )
    assert counts.tolist() == [
        [sum(word >> bit & 1 for word in run) for bit in range(32)] for run in runs
    ]


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    assert_matches_brute_force(spark, sample_dir)


def test_matches_brute_force_on_edge_cases_and_skewed_duplicates(
    spark, documents, tmp_path, tight_limits
):
    rng = random.Random(5)
    texts = [generate_prose(rng, count) for count in (199, 200, 201, 300_000)] + [
        "a b a b",
        "a b a b a",
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        "A" + "é" * 49,
        "A" + "é" * 48,
        "É" * 9,
        "a|b",
        generate_prose(rng, 300).upper(),
        "# x " * 200,
    ] + ["copy"] * 300
    rows = [
        (doc_id, text, None, rng.choice(["web", "web", "", None]))
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[1], (None, "copy", None, "rare"), (2, "same id", None, "rare")]
    labels = [
        (doc_id, rng.choice([0, 1, None]), rng.choice([0, 1, None]))
        for doc_id in [*range(60), 1, 2, 999]
    ]
    assert_matches_brute_force(
        spark, write_data_dir(spark, tmp_path, documents(rows), [*labels, (None, 1, 1)])
    )


def test_empty_input_returns_empty_report(spark, documents, tmp_path):
    assert queries.filter_interactions(
        spark, write_data_dir(spark, tmp_path, documents([]), [])
    ).isEmpty()


def test_custom_filters_match_hand_computed_report(spark):
    flags = [
        ("p", True, True),
        ("p", True, None),
        ("p", True, False),
        ("p", False, True),
        ("p", None, False),
    ]
    flags_df = spark.createDataFrame(flags, "site string, old boolean, spam boolean")
    report = filter_audit.audit_filter_orders(flags_df, ["old", "spam"], "site").drop(
        "part", "filter_order"
    )
    expected = [
        (1, "old", 2, 3, 0, 2, 5),
        (2, "spam", 1, 1, 1, 1, 3),
        (1, "spam", 3, 2, 0, 1, 3),
    ]
    assert_same_rows(report, [*expected, (2, "old", 1, 2, 1, 2, 5)])
    with pytest.raises(ValueError, match="1 to 5"):
        filter_audit.audit_filter_orders(flags_df, ["old"] * 6, "site")
