"""Test Kneser-Ney smoothing against a reference implementation, and language identification on held-out data."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.invented_texts import EDGE_CASE_TEXTS, SYLLABLES, generate_prose
from tickloom.llm import language, queries


def reference_probability(counts, ngram):
    if not ngram:
        return 2.0**-language.SYMBOL_BITS
    lower_order_prob = reference_probability(
        Counter(key[1:] for key in counts), ngram[1:]
    )
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = min(max(n1 / max(n1 + 2 * n2, 1), 0.1), 0.9)
    if not (
        successor_counts := [
            count for key, count in counts.items() if key[:-1] == ngram[:-1]
        ]
    ):
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def pack_ngrams(ngrams):
    return np.array(
        [
            sum(
                symbol << language.SYMBOL_BITS * position
                for position, symbol in enumerate(ngram[::-1])
            )
            for ngram in ngrams
        ]
    )


def collect_predictions(identifier, df):
    return df.select(identifier.predict().alias("it")).select("it.*").collect()


def test_probabilities_match_reference_and_sum_to_one():
    rng = random.Random(1)
    text = rng.choices(range(6), weights=range(1, 7), k=400)
    counts = Counter(zip(text, text[1:], text[2:], text[3:], strict=False))
    model = language.fit_kneser_ney(
        pack_ngrams(sorted(counts)),
        np.array([counts[ngram] for ngram in sorted(counts)]),
    )
    query_ngrams = [tuple(rng.choices(range(8), k=4)) for _ in range(300)]
    expected = [reference_probability(counts, ngram) for ngram in query_ngrams]
    assert language._ngram_probabilities(
        model, pack_ngrams(query_ngrams)
    ) == pytest.approx(expected)
    for context in [(5, 5, 5), (7, 4, 5), (7, 7, 7)]:
        successors = pack_ngrams(
            (*context, symbol) for symbol in range(2**language.SYMBOL_BITS)
        )
        assert language._ngram_probabilities(model, successors).sum() == pytest.approx(
            1
        )


def test_identifies_known_languages_and_rejects_unknown_ones(documents):
    rng, langs = random.Random(2), list(SYLLABLES)
    rows = [
        (
            doc_id,
            generate_prose(rng, rng.randint(5, 80), langs[doc_id % 3]),
            langs[doc_id % 3],
        )
        for doc_id in range(450)
    ]
    rows += [
        rows[0],
        (500, None, "aa"),
        (501, "123", "digits"),
        (502, "unlabelled", None),
        (None, rows[1][1], "bb"),
    ]
    identifier = language.fit(documents(rows), sample_rows=100)
    assert identifier.languages == langs

    unseen = [
        (lang, generate_prose(rng, size, lang))
        for lang in langs
        for size in (4, 10, 50, 300)
    ]
    unseen.append(
        ("bb", generate_prose(rng, 100, "aa") + generate_prose(rng, 300_000, "bb"))
    )
    predictions = collect_predictions(
        identifier, documents([(0, text) for _, text in unseen])
    )
    assert [(row.lang, row.rejected) for row in predictions] == [
        (lang, False) for lang, _ in unseen
    ]
    assert all(row.score > 0.5 for row in predictions)

    unknown_lang_texts = [
        "The quick brown fox jumps over the lazy dog by the quay. " * 5,
        EDGE_CASE_TEXTS[5] * 5,
    ]
    for row in collect_predictions(
        identifier, documents([(0, text) for text in unknown_lang_texts])
    ):
        assert row.lang in langs and row.rejected and row.score < 0.5
    for text, row in zip(
        EDGE_CASE_TEXTS,
        collect_predictions(
            identifier, documents([(0, text) for text in EDGE_CASE_TEXTS])
        ),
        strict=True,
    ):
        assert (row.lang == "und") == (
            not any(map(str.isalpha, text or ""))
        ) and 0 <= row.score <= 1
    assert collect_predictions(identifier, documents([])) == []


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", True)), ([(1, "same", "yy"), (2, "same", "xx")], ("xx", False))],
)
def test_handles_empty_training_set_and_ties(documents, rows, expected):
    (row,) = collect_predictions(
        language.fit(documents(rows)), documents([(1, "same")])
    )
    assert (row.lang, row.rejected) == expected


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels_df = queries.load(spark, sample_dir, "documents").select("doc_id", "lang")
    results = (
        queries.languages(spark, sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (results["lang_pred"] == results["lang"]).mean() >= 0.97 and results[
        "rejected"
    ].mean() <= 0.02


def test_cross_entropy_matches_reference_over_all_sample_ngrams(documents):
    def extract_ngrams(text):
        normalized = "   " + "".join(
            f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
        )
        return [
            tuple(normalized[start : start + 4]) for start in range(len(normalized) - 3)
        ]

    rng = random.Random(3)
    rows = [
        (doc_id, generate_prose(rng, 30, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 4)
    ]
    counts = {
        lang: Counter(
            ngram for row in rows if row[2] == lang for ngram in extract_ngrams(row[1])
        )
        for lang in SYLLABLES
    }
    texts = [generate_prose(rng, 6, lang) for lang in SYLLABLES] + ["Kalo schber дане"]
    for text, row in zip(
        texts,
        collect_predictions(language.fit(documents(rows)), documents(enumerate(texts))),
        strict=True,
    ):
        bits_by_lang = {
            lang: -np.log2(
                [
                    reference_probability(lang_counts, ngram)
                    for ngram in extract_ngrams(text)
                ]
            )
            for lang, lang_counts in counts.items()
        }
        min_entropy, lang = min(
            (bits.mean(), lang) for lang, bits in bits_by_lang.items()
        )
        assert (row.lang, row.cross_entropy) == (lang, pytest.approx(min_entropy))
    for limit in (
        {"max_grams": sum(map(len, counts.values())) - 1},
        {"max_languages": 2},
    ):
        with pytest.raises(ValueError, match="raise max_"):
            language.fit(documents(rows), **limit)


def test_held_out_labels_do_not_affect_predictions(spark, documents, tmp_path):
    rng, predictions = random.Random(4), []
    rows = [
        (doc_id, generate_prose(rng, 30, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 20)
    ]
    held_out = [zlib.crc32(b"%d" % row[0]) % 4 == 2 for row in rows]
    for variant, variant_rows in (
        ("true", rows),
        ("false", [(*row[:2], "zz") if held_out[row[0]] else row for row in rows]),
    ):
        documents(variant_rows).write.parquet(
            str(tmp_path / variant / "documents.parquet")
        )
        predictions.append(
            queries.languages(spark, str(tmp_path / variant))
            .orderBy("doc_id")
            .collect()
        )
    assert_same_rows(*predictions)
    assert [row.held_out for row in predictions[0]] == held_out
