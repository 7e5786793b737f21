"""Test MinHash near-duplicate classes against a brute-force pairwise comparison."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.invented_texts import EDGE_CASE_TEXTS, words
from tickloom.llm import minhash, queries, shingles


def shingle_counts(text):
    tokens = (text or "").lower().encode().split()
    return Counter(
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )


def brute_force_classes(rows):
    counts = [shingle_counts(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for row_index, doc_counts in enumerate(counts):
        for shingle in doc_counts:
            inverted_index[shingle].append(row_index)
    idf = {
        shingle: 2 - math.log(len(postings), max(len(rows), 2))
        for shingle, postings in inverted_index.items()
    }
    vectors = [
        {
            shingle: (1 + math.log(count)) * idf[shingle]
            for shingle, count in doc_counts.items()
        }
        for doc_counts in counts
    ]
    totals, classes = [sum(vector.values()) for vector in vectors], {
        doc_id: doc_id for doc_id, _ in rows
    }
    for left, right in {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }:
        overlap = sum(
            min(vectors[left][shingle], vectors[right][shingle])
            for shingle in vectors[left].keys() & vectors[right].keys()
        )
        if overlap / (totals[left] + totals[right] - overlap) >= 0.8:
            min_label, max_label = sorted(
                (classes[rows[left][0]], classes[rows[right][0]])
            )
            classes = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in classes.items()
            }
    return classes


def edited(rng, text, num_edits):
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{rng.random()}"
    return " ".join(tokens)


def make_corpus():
    rng = random.Random(1)
    texts = [" ".join(words(rng, 200)) for _ in range(40)]
    # Add many variants on both sides of the threshold, an edit chain with dissimilar ends, and a shared passage.
    texts += [edited(rng, texts[0], rng.randint(0, 6)) for _ in range(120)]
    texts.append(texts[1])
    for _ in range(12):
        texts.append(edited(rng, texts[-1], 3))
    texts += [
        f"{texts[2]} {' '.join(words(rng, size))}"
        for size in (5, 15, 18, 30, 40, 80, 200)
    ]
    texts += [texts[3]] * 60 + [
        texts[4].upper().replace(" ", "\n"),
        "x",
        "two words",
        "Two  words",
        *EDGE_CASE_TEXTS,
    ]
    texts += [long_text := " ".join(words(rng, 60_000)), edited(rng, long_text, 200)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_collision_rate_approximates_weighted_jaccard_similarity():
    rng = np.random.default_rng(1)
    sampler = minhash.MinHashSampler(6000, seed=0)
    hashes = rng.integers(2**64, size=700, dtype=np.uint64)
    weights = rng.uniform(0.5, 4, 700).astype(np.float32)
    for other_weights in (weights, weights * np.float32(1.25), weights[::-1].copy()):
        similarity = (
            np.minimum(weights, other_weights).sum()
            / np.maximum(weights, other_weights).sum()
        )
        collision_rate = np.mean(
            sampler.sample(hashes, weights)
            == sampler.sample(hashes[::-1], other_weights[::-1])
        )
        assert collision_rate == pytest.approx(similarity, abs=0.025)


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 40_000, "tile_shingles": 3000}])
def test_classes_match_brute_force(documents, sizes):
    rows = make_corpus()
    expected = brute_force_classes(rows)
    assert 50 < len(set(expected.values())) < len(rows) - 120
    assert (
        dict(minhash.near_duplicate_classes(documents(rows), **sizes).collect())
        == expected
    )


def test_class_stays_intact_when_leader_spans_too_many_tiles_for_one_task(
    documents, tight_limits
):
    rng = random.Random(1)
    text = " ".join(words(rng, 200))
    rows = [
        (0, text),
        *((doc_id, edited(rng, text, 1)) for doc_id in range(1, 400)),
        (400, "unlike the others"),
    ]
    classes = minhash.near_duplicate_classes(documents(rows), tile_shingles=300)
    assert dict(classes.collect()) == dict.fromkeys(range(400), 0) | {400: 400}


def test_keeps_one_document_per_class(documents):
    df = documents(
        [(3, "a b"), (1, "A B"), (1, "A B"), (2, "c"), (None, "c"), (5, None), (4, " ")]
    )
    deduplicated_df = minhash.drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 1, 2, None, 4]
    )
    assert minhash.near_duplicate_classes(documents([])).collect() == []


def test_near_duplicates_match_brute_force_on_sample_data(spark, sample_dir):
    rows = (
        queries.load(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert dict(
        queries.near_duplicates(spark, sample_dir).collect()
    ) == brute_force_classes(rows)


def test_dissimilar_pages_sharing_a_template_are_pruned_before_verification(
    documents, monkeypatch
):
    rng = random.Random(2)
    candidate_counts = []
    original_verify = minhash._verified_links

    def count_and_verify(candidates_df, vectors, **options):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, vectors, **options)

    monkeypatch.setattr(minhash, "_verified_links", count_and_verify)
    template = " ".join(words(rng, 400))
    rows = [
        (doc_id, f"{template} {' '.join(words(rng, 20 if doc_id < 3 else 35))}")
        for doc_id in range(300)
    ]
    classes = dict(minhash.near_duplicate_classes(documents(rows)).collect())
    assert (
        classes == brute_force_classes(rows)
        and len(set(classes.values())) == 298
        and candidate_counts == [3, 0]
    )


def test_relays_preserve_weights_and_limit_shard_fan_in(documents, monkeypatch):
    rng = random.Random(3)
    max_requests_per_shard = []
    original_answer = shingles._answered
    passages = [" ".join(words(rng, 40)) for _ in range(30)]
    texts = [
        *(
            " ".join([passages[0], *rng.choices(passages, k=3), *words(rng, 40)])
            for _ in range(150)
        ),
        *EDGE_CASE_TEXTS,
    ]
    counts = list(map(shingle_counts, texts))
    doc_frequencies = Counter(
        shingle for doc_counts in counts for shingle in doc_counts
    )
    expected = [
        (
            doc_id,
            sum(
                (1 + math.log(count))
                * (2 - math.log(doc_frequencies[shingle], len(texts)))
                for shingle, count in doc_counts.items()
            ),
        )
        for doc_id, doc_counts in enumerate(counts)
    ]

    def sum_weights(block):
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "weight": np.add.reduceat(block.weights, block.offsets[:-1]),
            }
        )

    def count_and_answer(requests):
        max_requests_per_shard.append(
            requests.groupBy("shard").count().agg({"count": "max"}).first()[0]
        )
        return original_answer(requests)

    monkeypatch.setattr(shingles, "_answered", count_and_answer)
    block_bytes = (
        sum(len((text or "").encode()) + shingles.ROW_BYTES for text in texts) // 60 + 1
    )
    df = documents(enumerate(texts))
    for fan_out in (60, 59):
        args = sum_weights, "doc_id bigint, weight double", 5, block_bytes, fan_out
        assert_same_rows(shingles.map_weighted_shingles(df, *args), expected)
    non_empty_blocks = df.selectExpr("pmod(xxhash64(doc_id), 60)").distinct().count()
    assert max_requests_per_shard == [non_empty_blocks, 8] and non_empty_blocks > 50
