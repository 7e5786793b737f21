"""Test SimHash fingerprints against a bit-by-bit reference, and neighbour search against pairwise comparison."""

import random
import re
from collections import Counter

import pytest
import regex
import xxhash

from tests.comparing import assert_same_rows
from tests.llm.invented_texts import (
    EDGE_CASE_TEXTS,
    generate_prose,
    with_conflicting_columns,
)
from tickloom.llm import simhash


def to_signed_int64(value):
    return value - 2**64 if value >= 2**63 else value


def reference_simhash(text):
    votes = [0] * 64
    for term in {
        token.encode()
        for token in regex.split(simhash.SEPARATOR_PATTERN, (text or "").lower())
    }:
        term_hash = xxhash.xxh64_intdigest(term, seed=42)
        for bit in range(64):
            votes[bit] += min(len(term), simhash.MAX_TERM_WEIGHT) * (
                1 if term_hash >> bit & 1 else -1
            )
    return to_signed_int64(sum(1 << bit for bit in range(64) if votes[bit] > 0))


def test_fingerprints_match_reference(documents):
    rng = random.Random(1)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "tied vote",
                *(generate_prose(rng, size) for size in (3, 50, 400, 200_000)),
            ]
        )
    )
    fingerprints_df = simhash.compute_fingerprints(
        documents([*rows, rows[10], (None, "no id")])
    )
    assert not re.search(
        "Python|Arrow|Pandas",
        fingerprints_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert dict(fingerprints_df.collect()) == {
        doc_id: reference_simhash(text) for doc_id, text in [*rows, (None, "no id")]
    }
    assert (
        simhash.count_neighbours(simhash.compute_fingerprints(documents([]))).collect()
        == []
    )


@pytest.mark.parametrize("radius", [1, 3, 6])
def test_every_neighbour_is_found_exactly_once(spark, radius):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    fingerprints = [
        centre
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 1)))
        for centre in [*centres * 5, *centres[2:3] * 150]
    ]
    df = spark.createDataFrame(
        [(to_signed_int64(value),) for value in fingerprints] + [(None,)],
        "fingerprint bigint",
    )
    rows = simhash.neighbours(df, radius, chunk_size=20).collect()
    pairs = (
        (left, right)
        for left in set(fingerprints)
        for right in set(fingerprints)
        if 0 < (left ^ right).bit_count() <= radius
    )
    expected = Counter(
        (to_signed_int64(left), to_signed_int64(right)) for left, right in pairs
    )
    assert (
        Counter((row.fingerprint, neighbour) for row in rows for neighbour in row.near)
        == expected
    )


def test_finds_all_neighbours_in_bucket_too_large_for_one_task(spark, tight_limits):
    # Among all 10-bit values, each has 10 neighbours at Hamming distance 1, 45 at distance 2 and 120 at distance 3.
    counts = simhash.count_neighbours(spark.range(2**10).toDF("fingerprint"))
    assert sorted(counts.collect()) == [(value, 175, 1) for value in range(2**10)]


@pytest.mark.parametrize(
    ("count", "tables"), [(1000, 4), (10**6, 10), (10**8, 20), (10**10, 56)]
)
def test_table_masks_scale_with_corpus_size_without_false_negatives(count, tables):
    masks = simhash.choose_table_masks(3, count)
    rng = random.Random(1)
    assert len(masks) == tables
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_compares_edits_per_row_with_nulls_and_duplicates(spark):
    rows = [(1, 2, "a b c", "a b d")] * 2 + [
        (2, None, None, "x"),
        (2, 9, "same id", None),
        (None, 1, "no id", "no id"),
    ]
    min_fingerprints = {
        doc_id: min(reference_simhash(row[2]) for row in rows if row[0] == doc_id)
        for doc_id, *_ in rows
    }

    def similarity(left, right):
        return None if right is None else 1 - ((left ^ right) % 2**64).bit_count() / 64

    expected = [
        (
            doc_id,
            f"{reference_simhash(text) % 2**64:016x}",
            similarity(reference_simhash(text), reference_simhash(edited)),
            similarity(reference_simhash(text), min_fingerprints.get(next_id)),
        )
        for doc_id, next_id, text, edited in rows[1:]
    ]
    pairs_df = spark.createDataFrame(
        rows, "doc_id bigint, next_id bigint, text string, edited string"
    )
    result_df = simhash.compare_edits(with_conflicting_columns(pairs_df))
    assert_same_rows(
        result_df.select("doc_id", "fingerprint", "near_edited", "near_next"), expected
    )
    assert simhash.compare_edits(pairs_df.limit(0)).isEmpty()
