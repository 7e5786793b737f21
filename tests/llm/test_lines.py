"""Test common-line removal against a pure Python reference. All texts are synthetic."""

import random
from collections import defaultdict

import pytest

from tests.comparing import assert_same_rows
from tests.llm.invented_texts import EDGE_CASE_TEXTS, generate_prose
from tickloom.llm import lines, queries


def brute_force(rows, min_documents, min_chars):
    def normalize(line):
        return line.encode().strip().lower().decode()

    docs_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add((doc_id, text or ""))
    for doc_id, text in rows:
        doc_lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in doc_lines
            if len(normalize(line)) < min_chars
            or len(docs_by_line[normalize(line)]) < min_documents
        ]
        yield doc_id, "\n".join(kept_lines), len(doc_lines), len(doc_lines) - len(
            kept_lines
        )


def make_corpus():
    rng = random.Random(3)
    shared_lines = [
        "Menu",
        " MENU\t",
        "menu\r",
        " menu",
        "Écrit",
        "écrit",
        "ÉCRIT",
        "ok",
        "",
        " ",
        *EDGE_CASE_TEXTS[3:],
    ]
    rows = [
        (
            doc_id,
            "\n".join(
                [*rng.choices(shared_lines, k=2), generate_prose(rng, 25), "Home"]
            ),
        )
        for doc_id in range(300)
    ]
    rows += [(300 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "Home\nno id"),
        (None, "no id either\nHome"),
        (7, "Home\nsame id"),
        *[(400, "Home\nrow")] * 300,
    ]
    return [
        *rows,
        (401, "often\n" * 50),
        (402, "\n".join(f"Home\nline {i}" for i in range(100_000))),
    ]


@pytest.mark.parametrize(("min_documents", "min_chars"), [(10, 1), (45, 3), (2, 0)])
def test_matches_brute_force(documents, min_documents, min_chars):
    cleaned_df = lines.drop_common_lines(
        documents(make_corpus()), min_documents=min_documents, min_chars=min_chars
    )
    assert_same_rows(cleaned_df, brute_force(make_corpus(), min_documents, min_chars))


def test_handles_skewed_lines_and_rows_without_broadcast(documents, tight_limits):
    assert_same_rows(
        lines.drop_common_lines(documents(make_corpus())),
        brute_force(make_corpus(), 10, 1),
    )


def test_threshold_counts_documents_not_lines(documents):
    rows = [(1, "a\nb\nb\nb"), (2, " A \nb\n"), (3, "a"), (4, None)]
    expected = [(1, "b\nb\nb", 4, 1), (2, "b\n", 3, 1), (3, "", 1, 1), (4, "", 1, 0)]
    assert_same_rows(
        lines.drop_common_lines(documents(rows), min_documents=3), expected
    )


def test_passes_through_extra_columns_with_conflicting_names(documents):
    df = documents(
        [(1, "a\nb", "aa", None), (1, "a\nb", "bb", "web"), (2, "A", None, "web")]
    )
    df = df.selectExpr(
        "*", "1 AS lines", "2 AS kept_0", "map(3, 4) AS text_hash", "5 AS N_Lines"
    )
    keep_cols = ["text", "lang", "source", "lines", "kept_0", "text_hash", "N_Lines"]
    cleaned_df = lines.drop_common_lines(df, min_documents=2, keep=keep_cols)
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        "n_lines",
        "n_dropped",
        *keep_cols[1:-1],
    ]
    expected = [
        (1, "b", 2, 1, "aa", None),
        (1, "b", 2, 1, "bb", "web"),
        (2, "", 1, 1, None, "web"),
    ]
    assert_same_rows(cleaned_df, [(*row, 1, 2, [(3, 4)]) for row in expected])


def test_empty_input(documents):
    assert lines.drop_common_lines(documents([])).isEmpty()


def test_query_matches_sql_and_uses_no_python_udfs(spark, sample_dir, run_sql):
    digests_df = queries.deduplicated_lines(spark, sample_dir)
    assert_same_rows(digests_df, run_sql(queries.DEDUPLICATED_LINES_SQL, "documents"))
    plan = digests_df._jdf.queryExecution().executedPlan().toString()
    assert (
        not digests_df.where("n_dropped > 0").isEmpty()
        and "Python" not in plan
        and "Arrow" not in plan
    )
